"""Queries for event ingestion and event table maintenance."""

from pyspark.sql import DataFrame, SparkSession

from liftworks.functions.expressions import derive_columns, to_aliased_columns, text
from liftworks.functions.utc import utc_date
from liftworks.operators.ingest import loads, requests
from liftworks.plans.compaction import compact_events
from liftworks.plans.full_runs import archive_and_ingest
from liftworks.plans.ingest import Collector, enrol_users, load_events
from liftworks.plans.retention import archive_events
from liftworks.queries.workspace import Workspace
from liftworks.sources.event_table import EventTable
from liftworks.sources.readers import read_table
from liftworks.sources.schemas import EVENT_COLUMNS
from liftworks.vocabulary import BATCH_ENDPOINT, SINGLE_ENDPOINT


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submitted event with the envelope fields that fail validation."""
    return requests.validate_request_events(
        read_table(spark, data_dir, "ingest_requests")
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the structure, size and events of each captured request."""
    checked_requests = requests.check_requests(
        read_table(spark, data_dir, "ingest_requests")
    )
    return requests.summarize_requests(checked_requests).drop("errors")


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw requests that the collector would quarantine, with the rejection reason."""
    checked_requests = requests.check_requests(
        read_table(spark, data_dir, "ingest_requests")
    )
    return requests.get_rejected_requests(checked_requests)


def _collect_endpoint(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    collector = Collector(
        workspace.event_table(), workspace.output, with_receipts=False
    )
    return collector.collect(
        workspace.read("ingest_requests").filter(f"endpoint = {text(endpoint)}")
    )


def ingest_batch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the batch requests and return the appended events."""
    appended = _collect_endpoint(spark, data_dir, BATCH_ENDPOINT)
    return appended.select("request_id", "event_index", "sent_event_id", *EVENT_COLUMNS)


def ingest_single_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the single-event requests and return the appended events."""
    appended = _collect_endpoint(spark, data_dir, SINGLE_ENDPOINT)
    return appended.select("request_id", "sent_event_id", *EVENT_COLUMNS)


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all requests and return their receipts: accepted and duplicate events, or errors."""
    workspace = Workspace(spark, data_dir)
    collector = Collector(workspace.event_table(), workspace.output)
    collector.collect(workspace.read("ingest_requests"))
    return collector.receipts.read()


def bulk_load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the typed events and return the full event table."""
    workspace = Workspace(spark, data_dir)
    table = workspace.event_table()
    load_events(workspace.read("event_loads"), table, workspace.output)
    return table.read().select(*EVENT_COLUMNS)


def bulk_load_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted and skipped events per load."""
    workspace = Workspace(spark, data_dir)
    return loads.build_load_receipts(
        workspace.read("event_loads"), workspace.read("raw_events")
    )


def load_event_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per load and event type."""
    return loads.count_by_event_type(read_table(spark, data_dir, "event_loads"))


def duplicate_payload_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded events that are dropped as duplicates even though their payload differs."""
    workspace = Workspace(spark, data_dir)
    return loads.find_payload_conflicts(
        workspace.read("event_loads"), workspace.read("raw_events")
    )


def log_assignment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrol all profiles in every valid experiment and return the new assignment events."""
    workspace = Workspace(spark, data_dir)
    users = workspace.read("user_profiles")
    definitions = workspace.read("experiment_defs")
    assignment_events = enrol_users(users, definitions, workspace.event_table())
    return assignment_events.select(
        "experiment_id", "user_id", "variant", "event_type", "event_id"
    )


def archive_old_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a 30-day retention policy, then count live and archived events per day."""
    table = Workspace(spark, data_dir).event_table()
    archive_events(table)
    live = table.read().selectExpr(
        "'live' AS store", f"{utc_date('event_ts')} AS event_date"
    )
    archived = table.read_archive().selectExpr("'archive' AS store", "event_date")
    return (
        live.union(archived)
        .groupBy("store", "event_date")
        .agg(*to_aliased_columns(event_count="count(*)"))
    )


def ingest_after_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive, ingest and bulk load, then count stored, new and resent events per store and day."""
    workspace = Workspace(spark, data_dir)
    inputs = workspace.read("ingest_requests"), workspace.read("event_loads")
    return archive_and_ingest(*inputs, workspace.event_table(), workspace.output)


def compact_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a log partitioned by ingestion date and return each event with its new data file."""
    workspace = Workspace(spark, data_dir)
    events_with_day = derive_columns(
        workspace.read("raw_events"), day=utc_date("ingested_at")
    )
    events_with_day.hint("rebalance", "day").write.partitionBy("day").parquet(
        f"{workspace.output}/arrivals"
    )
    table = EventTable(
        spark, f"{workspace.output}/events", f"{workspace.output}/arrivals"
    )
    compact_events(table)
    return derive_columns(table.read(), data_file="input_file_name()")
