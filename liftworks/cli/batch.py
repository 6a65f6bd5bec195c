"""Commands for the batch jobs."""

from pathlib import Path

from pyspark.sql import DataFrame

from liftworks.cli import options as opt
from liftworks.cli.options import CommandContext, ChecksFailed, command
from liftworks.operators.behavior.estimates import rolling_users
from liftworks.plans import (
    analysis,
    catalog,
    compaction,
    custom_sql,
    full_runs,
    incremental,
    ingest,
    marts,
    retention,
    scoring,
)
from liftworks.plans.export import export_summary, gate_documents
from liftworks.plans.outputs import publish
from liftworks.queries.catalog import QUERIES
from liftworks.sources import readers, schemas
from liftworks.sources.event_table import EventTable

_SHOWN_ROWS = 50


def _require_checks_passed(results: DataFrame, label: str) -> None:
    if results.isEmpty():
        raise ChecksFailed(f"there are no {label}")
    failures = results.filter("NOT passed")
    if failure_count := failures.count():
        failures.show(_SHOWN_ROWS, truncate=False)
        raise ChecksFailed(f"{failure_count} of {results.count()} {label} failed")
    results.show(_SHOWN_ROWS, truncate=False)
    print(f"All {label} passed.")


def _publish_or_show(result: DataFrame, call: CommandContext, name: str) -> None:
    if call.args.output:
        publish(result, call.args.output, name)
    else:
        result.show(_SHOWN_ROWS, truncate=False)


def _print_superseded(table: EventTable) -> None:
    for directory in table.superseded():
        print(f"No longer read: {directory}")


def _print_reports(reports: DataFrame) -> None:
    for row in reports.toLocalIterator():
        print(row.report, end="\n\n")


@command(opt.SOURCE, opt.BODY_LINES, opt.TABLE, opt.OUTPUT)
def collect(call: CommandContext) -> None:
    """Validate captured requests, append their new events and write receipts."""
    appended = ingest.Collector(call.table(), call.args.output).collect(call.requests())
    print(f"Appended {appended.count()} events.")


@command(opt.SOURCE, opt.TABLE, opt.OUTPUT)
def load(call: CommandContext) -> None:
    """Append typed events without validation, keeping the first record received per event ID."""
    report = ingest.load_events(
        call.source(schemas.EVENT_LOADS), call.table(), call.args.output
    )
    print(
        f"Inserted {report.inserted}, skipped {report.skipped}, stored {report.total_stored}."
    )


@command(opt.USERS, opt.DEFINITIONS, opt.TABLE)
def enrol(call: CommandContext) -> None:
    """Log an assignment event for every user in every valid experiment."""
    assignments = ingest.enrol_users(call.users(), call.definitions(), call.table())
    print(f"Logged {assignments.count()} assignments.")


@command(opt.TABLE, opt.RETENTION)
def archive(call: CommandContext) -> None:
    """Move old events from the live table to its archive."""
    table = call.table()
    print(f"Cutoff: {retention.archive_events(table, call.args.retention_days)}")
    _print_superseded(table)


@command(opt.TABLE)
def compact(call: CommandContext) -> None:
    """Compact the live table's small files within each event date and type partition."""
    table = call.table()
    report = compaction.compact_events(table)
    print(f"Before: {report.events_before} events in {report.files_before} files.")
    print(f"After: {report.events_after} events in {report.files_after} files.")
    _print_superseded(table)


@command(
    opt.SOURCE,
    opt.BODY_LINES,
    opt.location("--loads", "Parquet files of typed events"),
    opt.TABLE,
    opt.OUTPUT,
    opt.RETENTION,
)
def archive_and_ingest(call: CommandContext) -> None:
    """Apply retention, then ingest requests and events without reinserting archived events."""
    loads = readers.read_files(call.spark, call.args.loads, schemas.EVENT_LOADS)
    daily_counts = full_runs.archive_and_ingest(
        call.requests(), loads, call.table(), call.args.output, call.args.retention_days
    )
    publish(daily_counts, call.args.output, "stored_by_day")


@command(opt.TABLE, opt.OUTPUT, {"--database": {"required": True, "metavar": "NAME"}})
def publish_catalog(call: CommandContext) -> None:
    """Rebuild the marts and register them and the staging view in the session catalog."""
    catalog.publish_models(call.table(), call.args.output, call.args.database)


@command(opt.EVENTS, opt.OUTPUT)
def transform(call: CommandContext) -> None:
    """Rebuild the journey, funnel and experiment marts."""
    marts.build_models(call.events(), call.args.output)


@command(
    {"statement": {}},
    opt.EVENTS,
    opt.location("--marts", "the output folder of transform"),
    opt.RESULT,
)
def sql(call: CommandContext) -> None:
    """Run a Spark SQL query over the staging view and the marts."""
    marts.open_models(call.events(), call.args.marts)
    _publish_or_show(call.spark.sql(call.args.statement), call, "result")


@command(opt.EVENTS, opt.OUTPUT)
def check_models(call: CommandContext) -> None:
    """Rebuild the marts and run their data tests; exit with an error if any test fails."""
    _require_checks_passed(
        marts.build_and_check_models(call.events(), call.args.output), "checks"
    )


@command(
    opt.EVENTS,
    opt.OUTPUT,
    opt.location("--project", "a folder with models/ and tests/"),
)
def run_project(call: CommandContext) -> None:
    """Run custom SQL models and tests on top of the marts; fail if any test returns rows."""
    results = custom_sql.run_project(
        call.events(), Path(call.args.project), call.args.output
    )
    _require_checks_passed(results, "models and tests")


@command(opt.TABLE, opt.OUTPUT)
def update_journeys(call: CommandContext) -> None:
    """Merge the events appended since the last run into the journey table."""
    incremental.update_journeys(call.table(), call.args.output)


@command(opt.TABLE, opt.OUTPUT)
def update_rolling_users(call: CommandContext) -> None:
    """Merge new events into the daily sketches and estimate 1-, 7- and 28-day distinct users."""
    sketches = incremental.update_daily_sketches(call.table(), call.args.output)
    publish(rolling_users(sketches.read()), call.args.output, "rolling_users")


@command(
    opt.EVENTS,
    opt.RULES,
    {"--output": {"metavar": "PATH", "help": "keep the reports here"}},
)
def analyze(call: CommandContext) -> None:
    """Run significance tests and print a report for each experiment."""
    result = analysis.analyze_events(call.events(), call.rules())
    if call.args.output:
        analysis.write_reports(result, call.args.output)
    _print_reports(result.reports())


@command(opt.EVENTS, opt.OUTPUT, opt.RULES)
def export(call: CommandContext) -> None:
    """Write the funnel, the experiments and the event summary as one JSON document."""
    print(f"Wrote {export_summary(call.events(), call.args.output, call.rules())}")


@command(
    opt.location(
        "--source", "a summary document, a folder of them, or a table of their bodies"
    ),
    {"--format": {"choices": ["json", "parquet"], "default": "json"}},
    opt.OUTPUT,
)
def gate(call: CommandContext) -> None:
    """Validate summary documents and report violations or decisions; fail on any violation."""
    documents = readers.read_documents(call.spark, call.args.source, call.args.format)
    results = gate_documents(documents, call.args.output, report=True)
    for row in results.toLocalIterator():
        print(f"Document {row.document_id}", row.headline, row.findings, sep="\n")
    print(f"Violations were written to {call.args.output}/violations")
    _require_checks_passed(
        results.select("document_id", "passed", "error_count"), "documents"
    )


@command(opt.SOURCE, opt.TABLE, opt.OUTPUT, opt.RULES)
def load_and_analyze(call: CommandContext) -> None:
    """Load events, export the summary and report on every experiment."""
    loads = call.source(schemas.EVENT_LOADS)
    result = full_runs.load_and_analyze(
        loads, call.table(), call.args.output, call.rules()
    )
    _print_reports(result.reports())


@command(opt.SOURCE, opt.OUTPUT)
def load_and_validate(call: CommandContext) -> None:
    """Load events into a new table and export its summary; fail if the summary is invalid."""
    loads = call.source(schemas.EVENT_LOADS)
    _require_checks_passed(
        full_runs.load_and_validate(loads, call.args.output), "documents"
    )


@command(opt.SOURCE, opt.BODY_LINES, opt.TABLE, opt.OUTPUT)
def collect_and_export(call: CommandContext) -> None:
    """Collect requests, rebuild the marts and export the summary."""
    collector = ingest.Collector(call.table(), call.args.output)
    arms = full_runs.collect_and_export(call.requests(), collector, call.args.output)
    arms.show(_SHOWN_ROWS, truncate=False)


@command(opt.EVENTS, opt.USERS, opt.OUTPUT)
def train_propensity(call: CommandContext) -> None:
    """Train a purchase propensity model, save it and write its scores."""
    result = scoring.train_propensity(call.events(), call.users(), call.args.output)
    publish(result.scores, call.args.output, "propensity_scores")
    print(f"Saved {result.model_location}: {result.quality}")


@command(
    opt.EVENTS,
    opt.USERS,
    opt.OUTPUT,
    opt.location("--model", "a saved propensity model"),
)
def score_propensity(call: CommandContext) -> None:
    """Score users with a saved model."""
    scores = scoring.score_users(call.events(), call.users(), call.args.model)
    publish(scores, call.args.output, "propensity_scores")


@command(
    {
        "name": {
            "choices": sorted(QUERIES),
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        }
    },
    opt.location("--data", "a folder with the input tables as NAME.parquet"),
    opt.RESULT,
)
def query(call: CommandContext) -> None:
    """Run a predefined query on a data directory."""
    _publish_or_show(
        QUERIES[call.args.name](call.spark, call.args.data), call, call.args.name
    )
