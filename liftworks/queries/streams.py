"""Streaming queries, each run until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession

from liftworks.plans.ingest import Collector
from liftworks.queries.workspace import Workspace
from liftworks.sources.schemas import EVENT_COLUMNS
from liftworks.streaming import behavior, experiments, ingest
from liftworks.streaming.runner import StreamRun


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector on the request stream and return the appended events."""
    workspace = Workspace(spark, data_dir)
    collector = Collector(
        workspace.event_table(), workspace.output, with_receipts=False
    )
    run = StreamRun(workspace.output)
    ingest.collect_continuously(
        workspace.stream("ingest_requests"), collector, run
    ).wait()
    appended = collector.collected()
    return appended.select("request_id", "event_index", "sent_event_id", *EVENT_COLUMNS)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of loaded events by event id."""
    workspace = Workspace(spark, data_dir)
    deduplicated = ingest.deduplicate(
        workspace.stream("event_loads"), StreamRun(workspace.output)
    ).result()
    return deduplicated.select(
        "event_id", "arrival_no", "user_id", "event_type", "event_ts", "properties"
    )


def stream_assign_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign visitors to all valid experiments as their first page view arrives."""
    workspace = Workspace(spark, data_dir)
    events = workspace.stream("raw_events")
    definitions = workspace.read("experiment_defs")
    return ingest.assign_visitors(
        events, definitions, StreamRun(workspace.output)
    ).result()


def stream_hourly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain event and distinct user counts per hour and type, including late events."""
    workspace = Workspace(spark, data_dir)
    return behavior.track_hours(
        workspace.stream("raw_events"), StreamRun(workspace.output)
    ).result()


def stream_user_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the journey mart incrementally, updating only users with new events."""
    workspace = Workspace(spark, data_dir)
    return behavior.track_journeys(
        workspace.stream("raw_events"), StreamRun(workspace.output)
    ).result()


def stream_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the three-step funnel as events arrive."""
    workspace = Workspace(spark, data_dir)
    return behavior.track_funnel(
        workspace.stream("raw_events"), StreamRun(workspace.output)
    ).result()


def stream_experiment_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each experiment's counts, p-value and decision as events arrive."""
    workspace = Workspace(spark, data_dir)
    monitor = experiments.ExperimentMonitor(
        workspace.stream("raw_events"), StreamRun(workspace.output)
    )
    return monitor.start().result()


def stream_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match assignments with the purchases that follow them within seven days."""
    workspace = Workspace(spark, data_dir)
    return experiments.match_conversions(
        workspace.stream("raw_events"), StreamRun(workspace.output)
    ).result()
