"""Queries that export and read summary documents, including end-to-end export pipelines."""

from pyspark.sql import DataFrame, SparkSession

from liftworks.operators.experiments.significance import PAIR_COUNT_COLUMNS
from liftworks.operators.quality.documents import check_documents
from liftworks.operators.summary import reading
from liftworks.operators.summary.building import flatten_summary_documents
from liftworks.plans import full_runs
from liftworks.plans.export import export_summary, flatten_documents
from liftworks.plans.ingest import Collector
from liftworks.queries.workspace import Workspace
from liftworks.sources.readers import read_documents, read_table


def summary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the summary document, read it back and return its flattened values."""
    workspace = Workspace(spark, data_dir)
    return flatten_summary_documents(
        read_documents(spark, export_summary(workspace.event_log(), workspace.output))
    )


def load_export_analyze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new events, export the summary and return a decision for each experiment."""
    workspace = Workspace(spark, data_dir)
    analysis = full_runs.load_and_analyze(
        workspace.read("event_loads"), workspace.event_table(), workspace.output
    )
    return analysis.results.select(
        "experiment_id", *PAIR_COUNT_COLUMNS, "p_value", "decision"
    )


def load_export_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events into a new table, then export and validate its summary."""
    workspace = Workspace(spark, data_dir)
    return full_runs.load_and_validate(workspace.read("event_loads"), workspace.output)


def collect_transform_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest captured requests, build the marts, compute decisions and export the summary."""
    workspace = Workspace(spark, data_dir)
    collector = Collector(
        workspace.event_table(), workspace.output, with_receipts=False
    )
    return full_runs.collect_and_export(
        workspace.read("ingest_requests"), collector, workspace.output
    )


def read_summary_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the variants of all uploaded documents into one table."""
    workspace = Workspace(spark, data_dir)
    return flatten_documents(workspace.documents(), workspace.output)


def run_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals and decisions of each document that passes validation."""
    parsed = reading.parse_documents(read_table(spark, data_dir, "summary_documents"))
    return reading.digests(check_documents(parsed).filter("passed"))


def decision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find decisions that changed since the same site's previous export."""
    parsed = reading.parse_documents(read_table(spark, data_dir, "summary_documents"))
    return reading.changed_decisions(parsed)
