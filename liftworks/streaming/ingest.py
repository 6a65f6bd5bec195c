"""Streaming ingestion and variant assignment, with deduplication state that never expires.

For each ID, the earliest arrival in the first batch that contains it is kept.
"""

from pyspark.sql import DataFrame

from liftworks.operators.common.keys import deduplicate_by_key
from liftworks.operators.experiments.assignment import TrafficPlan
from liftworks.operators.ingest import loads as load_ops
from liftworks.operators.ingest.requests import extract_accepted_event_ids
from liftworks.plans.ingest import Collector, NewIds
from liftworks.session import materialize
from liftworks.sources import schemas
from liftworks.sources.readers import stream_events, stream_files
from liftworks.sources.tables import VersionedTable
from liftworks.streaming.runner import LiveTable, StreamRun, group_and_mark_new


def collect_continuously(
    requests: DataFrame, collector: Collector, run: StreamRun
) -> LiveTable:
    """Ingest a stream of requests through the collector.

    The state store holds every ID, so each batch deduplicates by key lookup instead of scanning the
    table. The state is seeded once with the stored IDs and then tracks the table, so IDs written by
    other jobs also count as duplicates. Only a batch replayed after a restart scans the table.
    """
    spark, table = requests.sparkSession, collector.table
    archived_events = stream_files(
        spark, f"{table.archive.path}/run=*/*/*.parquet", schemas.RAW_EVENTS
    )
    stored_events = stream_events(
        spark, table.location.path, progress=run.progress_folder
    ).union(archived_events)
    all_ids = (
        stored_events.selectExpr(
            "'event' AS kind", "event_id AS id", "true AS is_stored"
        )
        .union(
            extract_accepted_event_ids(requests).selectExpr(
                "'event'", "event_id", "false"
            )
        )
        .union(requests.selectExpr("'request'", "string(request_id)", "false"))
    )
    flagged_ids = group_and_mark_new(
        all_ids, ["kind", "id"], is_stored="bool_or(is_stored)"
    )
    is_replay, synced_version, written_versions = (
        run.was_interrupted(spark),
        table.version() or 0,
        set(),
    )

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        nonlocal is_replay, synced_version, written_versions
        batch_df = materialize(
            batch_df.filter("kind IS NULL OR is_new AND NOT is_stored")
        )
        new_request_ids = batch_df.filter("kind = 'request'").selectExpr(
            "bigint(id) AS request_id"
        )
        new_event_ids = batch_df.filter("kind = 'event'").selectExpr("id AS event_id")
        latest_version = table.version() or 0
        for version in (
            set(range(synced_version + 1, latest_version + 1)) - written_versions
        ):
            new_event_ids = new_event_ids.join(
                table.changes(version - 1, version), "event_id", "anti"
            )
        batch_requests = batch_df.filter("kind IS NULL").select(requests.columns)
        if is_replay:
            collector.collect(batch_requests)
        elif not batch_requests.isEmpty():
            collector.collect(
                batch_requests, NewIds(new_request_ids, new_event_ids, latest_version)
            )
            written_versions.add(latest_version + 1)
        is_replay = False
        # With a processing-time trigger, Spark re-lists the table's files for every batch.
        if run.every:
            synced_version, written_versions = table.version() or 0, set()

    return run.start(
        requests.unionByName(flagged_ids, allowMissingColumns=True), ingest_batch, table
    )


def deduplicate(loads: DataFrame, run: StreamRun) -> LiveTable:
    """Append the first complete row for each event ID, unchanged, to ``first_arrivals``.

    The state store holds only IDs. Full rows bypass it and are joined to the new IDs within each
    batch, so no payload is kept in state and no batch reads earlier output.
    """
    table = VersionedTable(
        loads.sparkSession, f"{run.output}/first_arrivals", schemas.EVENT_LOADS
    )
    complete_rows = loads.filter(load_ops.IS_COMPLETE)
    flagged_ids = group_and_mark_new(complete_rows, ["event_id"])

    def append_new_events(batch_df: DataFrame, version: int) -> None:
        batch_df = materialize(batch_df)
        events = batch_df.filter("is_new IS NULL")
        new_ids = batch_df.filter("is_new").select("event_id")
        deduplicated = deduplicate_by_key(events, ["event_id"], load_ops.ARRIVAL_ORDER)
        table.append(
            deduplicated.join(new_ids, "event_id", "left_semi").drop("is_new"), version
        )

    rows_and_ids = complete_rows.unionByName(flagged_ids, allowMissingColumns=True)
    return run.start_exactly_once(rows_and_ids, append_new_events, table)


def assign_visitors(
    events: DataFrame, definitions: DataFrame, run: StreamRun
) -> LiveTable:
    """Append a visitor's variants to ``assignments`` when their first page view arrives."""
    schema = "experiment_id string, user_id string, variant string"
    table = VersionedTable(events.sparkSession, f"{run.output}/assignments", schema)
    plan = TrafficPlan(materialize(definitions))
    visitors = group_and_mark_new(
        events.filter("event_type = 'page_view'"), ["user_id"]
    )

    def assign_new_visitors(batch_df: DataFrame, version: int) -> None:
        new_visitors = materialize(batch_df.filter("is_new"))
        table.append(plan.assign(new_visitors).drop("bucket"), version)

    return run.start_exactly_once(visitors, assign_new_visitors, table)
