"""Argument parsing and command dispatch."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from liftworks.cli import batch, streams
from liftworks.cli.options import CommandContext, ChecksFailed, Command
from liftworks.session import build_session

COMMANDS = {
    name.replace("_", "-"): member
    for module in (batch, streams)
    for name, member in vars(module).items()
    if isinstance(member, Command)
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        "liftworks", description="Funnels and A/B decisions on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=lambda setting: setting.partition("=")[::2],
        metavar="KEY=VALUE",
        help="a Spark setting that overrides the library's defaults",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        help_text = command.run.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for flag, spec in command.options.items():
            subparser.add_argument(flag, **spec)
        subparser.set_defaults(run=command.run)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. The exit status is 1 if checks fail or an input is missing."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = spark or build_session(settings=dict(args.conf))
    try:
        args.run(CommandContext(spark, args))
    except (ChecksFailed, FileNotFoundError) as exc:
        print(f"Failed: {exc}", file=sys.stderr)
        return 1
    return 0
