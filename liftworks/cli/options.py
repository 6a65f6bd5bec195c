"""Shared CLI options and helpers that resolve them to job inputs."""

import argparse
from collections.abc import Callable
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from liftworks.operators.experiments.significance import DecisionRules
from liftworks.sources import readers, schemas
from liftworks.sources.event_table import EventTable
from liftworks.streaming.runner import StreamRun
from liftworks.vocabulary import BATCH_ENDPOINT, SINGLE_ENDPOINT

Options = dict[str, dict]


def location(flag: str, help_text: str) -> Options:
    """Define a required path option."""
    return {flag: {"required": True, "metavar": "PATH", "help": help_text}}


EVENTS = location("--table", "an event table, or Parquet files of events")
TABLE = {
    **location("--table", "the event table; created if absent"),
    "--history": {
        "metavar": "PATH",
        "help": "Parquet events that a new table starts as",
    },
    "--archive": {
        "metavar": "PATH",
        "help": "a new table's archive; default: TABLE/archive",
    },
}
OUTPUT = location("--output", "the folder for the job's results")
SOURCE = {
    **location("--source", "the input files"),
    "--format": {"choices": ["parquet", "orc", "json"], "default": "parquet"},
}
BODY_LINES = {
    "--bodies-for": {
        "choices": [BATCH_ENDPOINT, SINGLE_ENDPOINT],
        "help": "read the source as text with one request body per line, sent to this endpoint",
    }
}
RETENTION = {"--retention-days": {"type": int, "default": 30, "metavar": "N"}}
RESULT = {
    "--output": {
        "metavar": "PATH",
        "help": "write the whole result here; default: show it",
    }
}
USERS = location("--users", "Parquet files of user profiles")
DEFINITIONS = location(
    "--definitions", "experiment definitions, as Parquet or as JSON Lines"
)
RULES = {
    f"--{rule.name.replace('_', '-')}": {
        "type": rule.type,
        "default": rule.default,
        "help": "default: %(default)s",
    }
    for rule in fields(DecisionRules)
}
STREAM = {
    **OUTPUT,
    "--progress": {
        "metavar": "PATH",
        "help": "where progress is kept; default: OUTPUT/progress",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "like '1 minute'; default: catch up, then end",
    },
    "--files-per-batch": {"type": int, "metavar": "N"},
}


@dataclass(frozen=True)
class CommandContext:
    """The Spark session and parsed arguments for one command invocation."""

    spark: SparkSession
    args: argparse.Namespace

    def events(self) -> DataFrame:
        return readers.read_events(self.spark, self.args.table)

    def event_stream(self) -> DataFrame:
        max_files = self.args.files_per_batch
        progress_dir = self.stream_run().progress_folder
        return readers.stream_events(
            self.spark, self.args.table, max_files, progress_dir
        )

    def table(self) -> EventTable:
        return EventTable(
            self.spark, self.args.table, self.args.history, self.args.archive
        )

    def source(self, schema: str) -> DataFrame:
        return readers.read_files(
            self.spark, self.args.source, schema, self.args.format
        )

    def source_stream(self, schema: str) -> DataFrame:
        return readers.stream_files(
            self.spark,
            self.args.source,
            schema,
            self.args.format,
            self.args.files_per_batch,
        )

    def requests(self) -> DataFrame:
        if self.args.bodies_for:
            return readers.read_request_lines(
                self.spark, self.args.source, self.args.bodies_for
            )
        return self.source(schemas.INGEST_REQUESTS)

    def users(self) -> DataFrame:
        return readers.read_files(self.spark, self.args.users, schemas.USER_PROFILES)

    def definitions(self) -> DataFrame:
        path = self.args.definitions
        file_format = "json" if path.endswith((".json", ".jsonl")) else "parquet"
        return readers.read_files(
            self.spark, path, schemas.EXPERIMENT_DEFS, file_format
        )

    def rules(self) -> DecisionRules:
        return DecisionRules(
            *(getattr(self.args, rule.name) for rule in fields(DecisionRules))
        )

    def stream_run(self) -> StreamRun:
        return StreamRun(self.args.output, self.args.every, self.args.progress)


class ChecksFailed(Exception):
    """Raised when a job completes but its data quality checks fail."""


@dataclass(frozen=True)
class Command:
    """A CLI command named after its handler function, whose docstring is the help text."""

    run: Callable[[CommandContext], None]
    options: Options


def command(*groups: Options) -> Callable[[Callable[[CommandContext], None]], Command]:
    """Return a decorator that wraps a function as a command with the given option groups."""
    options = {flag: spec for group in groups for flag, spec in group.items()}
    return lambda handler: Command(handler, options)
