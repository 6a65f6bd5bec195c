"""End-to-end pipelines, from ingestion to experiment decisions, each run with a single call."""

from pyspark.sql import DataFrame

from liftworks.functions.expressions import derive_columns, to_aliased_columns
from liftworks.functions.utc import utc_date
from liftworks.operators.common.keys import join_null_safe
from liftworks.operators.experiments.outcomes import compute_arm_counts
from liftworks.operators.experiments.significance import (
    DEFAULT_RULES,
    DecisionRules,
    compute_decisions,
    pivot_arms,
)
from liftworks.operators.ingest.loads import get_valid_events
from liftworks.operators.ingest.requests import get_accepted_events, check_requests
from liftworks.plans.analysis import Analysis, analyze_arms, write_reports
from liftworks.plans.export import export_summary, gate_documents
from liftworks.plans.ingest import Collector, load_events
from liftworks.plans.marts import build_models
from liftworks.plans.retention import archive_events
from liftworks.session import materialize, create_temp_dir
from liftworks.sources.event_table import EventTable
from liftworks.sources.readers import read_documents


def load_and_analyze(
    loads: DataFrame,
    table: EventTable,
    output: str,
    rules: DecisionRules = DEFAULT_RULES,
) -> Analysis:
    """Load new events, then write the summary and reports for the full table."""
    load_events(loads, table, output)
    events = table.read()
    arms = materialize(compute_arm_counts(events, rules.conversion_event))
    export_summary(events, output, rules, arms=arms)
    analysis = analyze_arms(arms, rules)
    write_reports(analysis, output)
    return analysis


def load_and_validate(loads: DataFrame, output: str) -> DataFrame:
    """Load events into a new temporary table, export its summary and validate the export."""
    table = EventTable(
        loads.sparkSession, create_temp_dir(loads.sparkSession, "trial-events")
    )
    load_events(loads, table, output)
    summary_path = export_summary(table.read(), output)
    validation_result = gate_documents(
        read_documents(table.spark, summary_path), output
    )
    return validation_result.drop("document_id").fillna(0, ["total_events"])


def collect_and_export(
    requests: DataFrame, collector: Collector, output: str
) -> DataFrame:
    """Ingest requests, rebuild the marts, export the summary and return each arm's decision."""
    collector.collect(requests)
    events = collector.table.read()
    arms = build_models(events, output)["fct_experiment_results"]
    export_summary(events, output, arms=arms)
    decisions = compute_decisions(pivot_arms(arms)).select("experiment_id", "decision")
    return join_null_safe(arms, decisions, ["experiment_id"], "left")


def archive_and_ingest(
    requests: DataFrame,
    loads: DataFrame,
    table: EventTable,
    output: str,
    retention_days: int = 30,
) -> DataFrame:
    """Apply retention, then ingest requests and bulk loads.

    Returns, per store and date, the number of events, how many were ``appended``, and how many
    incoming events were dropped as duplicates of their IDs. Raises ``RuntimeError`` if an archived
    event is also in the live table afterwards.
    """
    archive_events(table, retention_days)
    start_version = table.version() or 0
    checked = materialize(check_requests(requests))
    Collector(table, output).collect(requests, checked=checked)
    load_events(loads, table, output)

    collected = get_accepted_events(checked)
    loaded = get_valid_events(loads)
    incoming_ids = collected.select("event_id").union(loaded.select("event_id"))
    daily_counts = materialize(_count_by_day(table, start_version, incoming_ids))
    if overlap_count := sum(
        row.returned for row in daily_counts.filter("returned > 0").collect()
    ):
        raise RuntimeError(
            f"{overlap_count} archived events are live in {table.location.path}"
        )
    return daily_counts.drop("returned")


def _count_by_day(
    table: EventTable, start_version: int, incoming_ids: DataFrame
) -> DataFrame:
    """Count events, appends since ``start_version`` and dropped duplicates per store and date.

    The same shuffle on event ID also computes ``returned``: live events that are also archived.
    """

    def tag_live_events(events: DataFrame, is_new: bool) -> DataFrame:
        date_expr = f"{utc_date('event_ts')} AS event_date"
        return events.selectExpr(
            "event_id", "'live' AS store", date_expr, f"{is_new} AS is_new"
        )

    stored = (
        tag_live_events(table.read(start_version), is_new=False)
        .union(
            tag_live_events(table.changes(start_version, table.version()), is_new=True)
        )
        .union(
            table.read_archive().selectExpr(
                "event_id", "'archive'", "event_date", "false"
            )
        )
    )
    flagged = derive_columns(
        stored, is_archived="bool_or(store = 'archive') OVER (PARTITION BY event_id)"
    )
    incoming_counts = incoming_ids.groupBy("event_id").agg(
        *to_aliased_columns(times_sent="count(*)")
    )
    aggregations = to_aliased_columns(
        event_count="count(*)",
        appended="count_if(is_new)",
        # Every incoming event that was not appended was dropped as a duplicate.
        resends_dropped="coalesce(sum(times_sent), 0) - count_if(is_new)",
        returned="count_if(store = 'live' AND is_archived AND event_id IS NOT NULL)",
    )
    return (
        flagged.join(incoming_counts, "event_id", "left")
        .groupBy("store", "event_date")
        .agg(*aggregations)
    )
