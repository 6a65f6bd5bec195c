"""Tests for compaction and retention, and their effect on readers, streams and the catalog."""

from collections import Counter
from pathlib import Path

import pytest
from liftworks.plans.catalog import publish_models
from liftworks.plans.compaction import CompactionReport, compact_events
from liftworks.plans.retention import archive_events
from liftworks.queries import ingest, marts
from liftworks.queries.expected import load_expected_sql
from liftworks.sources import event_table, readers, schemas
from liftworks.sources.tables import VersionedTable
from liftworks.streaming.behavior import track_journeys
from liftworks.streaming.runner import StreamRun
from tests.building import (
    timestamp_at,
    counting_reads,
    make_event,
    make_events_df,
    stopped_at,
    collect_sorted_rows,
    write_table,
)
from tests.comparison import assert_matches_sql, connect, get_executed_plan


def list_data_files(table) -> set[Path]:
    return set(Path(table.location.path).glob("*-0*/**/*.parquet"))


def test_compaction_preserves_events_and_partitions_by_date(spark, data_dir):
    compacted_df = ingest.compact_event_table(spark, data_dir)
    assert_matches_sql(
        compacted_df.drop("data_file"), connect(data_dir), "FROM raw_events"
    )
    day_expr = "floor(unix_micros(event_ts) / 86400000000BD) AS day"
    file_partitions = set(
        collect_sorted_rows(
            compacted_df.selectExpr("data_file", day_expr, "event_type")
        )
    )
    assert len({row[:2] for row in file_partitions}) == len(
        {row[0] for row in file_partitions}
    )
    assert len({row[1:] for row in file_partitions}) == len(file_partitions)


@pytest.mark.parametrize("afterwards", [False, True])
def test_interrupted_compaction_can_be_retried(spark, table, afterwards):
    events = [make_event("u", "click"), make_event("u", "click"), make_event("u", "")]
    for row in events:
        table.append(make_events_df(spark, row).coalesce(1))
    with stopped_at(VersionedTable, "replace", afterwards=afterwards):
        compact_events(table)
    assert compact_events(table) == CompactionReport(2 if afterwards else 3, 3, 2, 3)
    assert collect_sorted_rows(table.read()) == events


def test_compaction_reads_events_once_to_count_and_once_to_rewrite(spark, table):
    table.append(
        make_events_df(spark, *(make_event("u", "click") for _ in range(5))).coalesce(1)
    )
    with counting_reads(table, "read") as rows_read:
        assert compact_events(table) == CompactionReport(1, 5, 1, 5)
    assert rows_read.value == 2 * 5


def test_compaction_handles_empty_table_and_preserves_null_and_duplicate_rows(
    spark, table
):
    assert compact_events(table) == CompactionReport(0, 0, 0, 0)
    events = [make_event("u", "click")] * 2 + [make_event("u", None), (None,) * 6]
    table.append(make_events_df(spark, *events).coalesce(1))
    assert compact_events(table) == CompactionReport(1, 4, 3, 4)
    assert collect_sorted_rows(table.read()) == events
    table.replace(table.read())
    assert collect_sorted_rows(table.read()) == events


def test_recompaction_preserves_concurrent_appends(spark, table, monkeypatch):
    existing_event = make_event("u", "click")
    concurrent_event = make_event("u", "click")
    table.append(make_events_df(spark, existing_event))
    compact_events(table)
    broadcast_if_small = event_table.broadcast_if_small

    def broadcast_with_concurrent_append(files_df):
        table.append(make_events_df(spark, concurrent_event))
        return broadcast_if_small(files_df)

    monkeypatch.setattr(
        event_table, "broadcast_if_small", broadcast_with_concurrent_append
    )
    assert compact_events(table) == CompactionReport(1, 1, 1, 1)
    assert collect_sorted_rows(table.read()) == [existing_event, concurrent_event]


def test_large_partition_is_split_into_multiple_files(spark, table, monkeypatch):
    monkeypatch.setattr(event_table, "EVENTS_PER_FILE", 10)
    table.append(make_events_df(spark, *(make_event("u", "click") for _ in range(50))))
    assert 1 < compact_events(table).files_after <= 5


def test_retention_rewrites_no_files_and_filters_prune_partitions(spark, table):
    events = [
        make_event("u", event_type, timestamp_at(days=day))
        for day in (0, 20, 40)
        for event_type in ("click", "signup")
    ]
    table.append(make_events_df(spark, *events))
    compact_events(table)
    files_before = list_data_files(table)
    for retention_days in (30, 10):
        archive_events(table, retention_days)

    assert (list_data_files(table), collect_sorted_rows(table.read())) == (
        files_before,
        events[4:],
    )
    assert [Path(partition_dir).name for partition_dir in table.superseded()][1:] == [
        "event_date=2025-03-03",
        "event_date=2025-03-23",
    ]
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = get_executed_plan(table.read().filter("event_type = 'signup'"))
    partition_filters = plan.split("PartitionFilters: ")[1].split("]")[0]
    assert ">= 2025-04-02" in partition_filters and "= signup" in partition_filters


def test_stream_starts_from_retained_events_and_resumes_after_compaction(
    spark, table, output
):
    def stream_event_counts_by_user():
        run = StreamRun(output)
        events_df = readers.stream_events(
            spark, table.location.path, progress=run.progress_folder
        )
        return dict(
            collect_sorted_rows(
                track_journeys(events_df, run).result(), "user_id", "total_events"
            )
        )

    table.append(
        make_events_df(
            spark,
            make_event("gone", "click"),
            make_event("kept", "click", timestamp_at(days=40)),
        )
    )
    compact_events(table)
    table.append(
        make_events_df(
            spark,
            make_event("gone", "click"),
            make_event("kept", "odd", timestamp_at(days=40)),
        )
    )
    archive_events(table)
    assert stream_event_counts_by_user() == {"kept": 2}
    table.append(make_events_df(spark, make_event("late", "click")))
    compact_events(table)
    assert stream_event_counts_by_user() == Counter(
        user_id for (user_id,) in collect_sorted_rows(table.read(), "user_id")
    )


def test_read_events_supports_globs_and_nested_directories(spark, tmp_path):
    for month in ("03", "04"):
        path = tmp_path / "logs" / "2025" / month / "part.parquet"
        write_table(path, schemas.RAW_EVENTS, [make_event(month, "click")])
    for path_pattern in ("logs", "logs/*", "logs/2025/0[34]/*.parquet"):
        assert readers.read_events(spark, f"{tmp_path}/{path_pattern}").count() == 2


def test_interrupted_publish_can_be_retried_with_same_table_names(spark, table, output):
    table.append(
        make_events_df(
            spark,
            make_event("gone", "click"),
            make_event("kept", "click", timestamp_at(days=40)),
        )
    )
    publish_models(table, output, "stopped_publishing")
    archive_events(table)
    compact_events(table)
    with stopped_at(VersionedTable, "replace", 2):
        publish_models(table, output, "stopped_publishing")
    publish_models(table, output, "stopped_publishing")
    for model in ("stg_events", "fct_user_journey"):
        published_df = spark.newSession().table(f"stopped_publishing.{model}")
        assert collect_sorted_rows(published_df, "user_id") == [("kept",)]


def test_merged_sketches_estimate_rolling_users_within_tolerance(spark, data_dir):
    exact_rows = connect(data_dir).sql(f"""WITH log AS (SELECT *, event_ts::DATE AS day
                         FROM ({load_expected_sql("parts/log_after_loads")}))
            SELECT d.event_type, d.day, count(*) FILTER (log.day = d.day),
                   count(DISTINCT user_id) FILTER (log.day = d.day),
                   count(DISTINCT user_id) FILTER (log.day > d.day - 7), count(DISTINCT user_id)
            FROM (SELECT DISTINCT event_type, day FROM log) d
            JOIN log ON log.event_type = d.event_type AND d.day - log.day BETWEEN 0 AND 27
            GROUP BY ALL ORDER BY ALL""").fetchall()
    assert collect_sorted_rows(marts.rolling_users_incremental(spark, data_dir)) == [
        (
            *row[:3],
            *(pytest.approx(user_count, rel=0.05, abs=2) for user_count in row[3:]),
        )
        for row in exact_rows
    ]
