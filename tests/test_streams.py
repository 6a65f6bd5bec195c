"""Check that streaming jobs match batch results across micro-batches, failures and restarts."""

import json
import os
from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrameReader

from liftworks.operators.experiments.significance import DecisionRules
from liftworks.plans.ingest import Collector
from liftworks.plans.retention import archive_events
from liftworks.queries.expected import load_expected_sql
from liftworks.sources import readers, schemas, tables
from liftworks.sources.event_table import EventTable
from liftworks.sources.files import Location
from liftworks.sources.tables import VersionedTable
from liftworks.streaming import behavior, experiments, ingest
from liftworks.streaming.runner import StreamRun
from tests.building import (
    make_arm_events,
    make_assignment,
    timestamp_at,
    make_event,
    make_events_df,
    stopped_at,
    collect_sorted_rows,
    write_table,
)
from tests.comparison import assert_matches_sql, connect
from tests.row_by_row import to_appended_events, run_reference_collector


class FileStreamSource:
    """An input directory whose files are streamed in arrival order, one per micro-batch."""

    def __init__(self, spark, base_dir, schema):
        self.spark = spark
        self.folder = base_dir / "inbox"
        self.schema = schema
        self.files = 0

    def deliver(self, *batches):
        for rows in batches:
            self.files += 1
            path = write_table(self.folder / f"{self.files}.parquet", self.schema, rows)
            os.utime(path, (self.files, self.files))

    def stream(self):
        return readers.stream_files(
            self.spark, str(self.folder), self.schema, files_per_batch=1
        )


def split_into_thirds(rows):
    size = len(rows) // 3
    return rows[:size], rows[size : 2 * size], rows[2 * size :]


def run_with_restart(source, batches, start_stream, stop_after_write):
    """Interrupt the stream after the given write, add the remaining batches, then restart it."""
    source.deliver(*batches[:2])
    with stopped_at(Location, "rename", stop_after_write, afterwards=True):
        start_stream(source.stream()).wait()
    source.deliver(*batches[2:])
    return start_stream(source.stream()).result()


def monitor(events, run):
    return experiments.ExperimentMonitor(events, run).start()


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)


@pytest.fixture
def shuffled_log(spark, odd_dir):
    rows = collect_sorted_rows(readers.read_table(spark, odd_dir, "raw_events"))
    Random(3).shuffle(rows)
    return rows


@pytest.mark.parametrize(
    ("job", "statement", "stop_after_write"),
    [
        (behavior.track_journeys, "user_journey", 2),
        (behavior.track_funnel, "funnel_mart", 3),
        (behavior.track_hours, "stream_hourly_events", 2),
        (monitor, "stream_experiment_monitor", 3),
        (experiments.match_conversions, "stream_conversions", 3),
    ],
    ids=["journeys", "funnel", "hours", "monitor", "conversions"],
)
def test_event_streams_match_reference_sql_after_restart(
    spark, odd_dir, shuffled_log, tmp_path, output, job, statement, stop_after_write
):
    result_df = run_with_restart(
        FileStreamSource(spark, tmp_path, schemas.RAW_EVENTS),
        split_into_thirds(shuffled_log),
        lambda events: job(events, StreamRun(output)),
        stop_after_write,
    )
    assert_matches_sql(result_df, connect(odd_dir), load_expected_sql(statement))


def test_visitors_are_assigned_once_despite_replays(
    spark, odd_dir, shuffled_log, tmp_path, output
):
    definitions_df = readers.read_table(spark, odd_dir, "experiment_defs")
    result_df = run_with_restart(
        FileStreamSource(spark, tmp_path, schemas.RAW_EVENTS),
        [*split_into_thirds(shuffled_log)[:2], shuffled_log],
        lambda events: ingest.assign_visitors(
            events, definitions_df, StreamRun(output)
        ),
        stop_after_write=2,
    )
    assert_matches_sql(
        result_df, connect(odd_dir), load_expected_sql("stream_assign_variants")
    )


def test_event_ids_are_deduplicated_across_replays(spark, odd_dir, tmp_path, output):
    loads = collect_sorted_rows(readers.read_table(spark, odd_dir, "event_loads"))
    result_df = run_with_restart(
        FileStreamSource(spark, tmp_path, schemas.EVENT_LOADS),
        [*split_into_thirds(loads)[:2], loads],
        lambda stream: ingest.deduplicate(stream, StreamRun(output)),
        stop_after_write=2,
    )
    actual_df = result_df.select("event_id", "arrival_no", *schemas.EVENT_COLUMNS[1:])
    assert_matches_sql(actual_df, connect(odd_dir), load_expected_sql("stream_dedup"))


def test_requests_are_stored_once_despite_replays(spark, odd_dir, tmp_path, output):
    requests = collect_sorted_rows(
        readers.read_table(spark, odd_dir, "ingest_requests")
    )
    requests.sort(key=lambda request: (request[1], request[0]))
    history_path = readers.table_path(odd_dir, "raw_events")
    collector = Collector(
        EventTable(spark, str(tmp_path / "events"), history_path), output
    )
    run_with_restart(
        FileStreamSource(spark, tmp_path, schemas.INGEST_REQUESTS),
        [*split_into_thirds(requests)[:2], requests],
        lambda stream: ingest.collect_continuously(
            stream, collector, StreamRun(output)
        ),
        stop_after_write=6,
    )

    expected = run_reference_collector(spark, odd_dir)
    collected = collector.collected().toArrow().to_pylist()
    assert (len(collected), to_appended_events(collected)) == (
        len(expected.appended),
        expected.appended,
    )
    assert collect_sorted_rows(
        collector.receipts.read(), "request_id", "accepted", "duplicate_count"
    ) == [
        (request_id, *(counts or (0, 0)))
        for request_id, counts in sorted(expected.receipts.items())
    ]


def test_collector_deduplicates_against_stored_ids_without_full_scan(
    spark, table, tmp_path, monkeypatch
):
    def make_stored_event_df(event_id, day):
        return make_events_df(
            spark,
            (event_id, *make_event("other job", "click", timestamp_at(days=day))[1:]),
        )

    def make_request_batch(request_id, *event_ids):
        events = [
            {"event_id": event_id, "user_id": "sender", "event_type": "click"}
            for event_id in event_ids
        ]
        return [
            (
                request_id,
                timestamp_at(days=41),
                "/ingest",
                json.dumps({"events": events}),
            )
        ]

    def store_with_concurrent_append(events, version):
        appended = EventTable.store(table, events, version)
        if version == 2:
            table.append(make_stored_event_df("meanwhile", 40))
        return appended

    table.append(
        make_stored_event_df("archived", 0).union(make_stored_event_df("live", 40))
    )
    archive_events(table)
    source = FileStreamSource(spark, tmp_path, schemas.INGEST_REQUESTS)
    run = StreamRun(str(tmp_path / "out"))
    source.deliver(
        make_request_batch(1, "archived", "live", "a"),
        make_request_batch(2, "a", "meanwhile", "b"),
    )
    source.deliver(make_request_batch(3, "c", None))
    collector = Collector(table, run.output)
    with monkeypatch.context() as patch:
        patch.setattr(tables, "COMPACT_AFTER", 50)
        patch.setattr(table, "store", store_with_concurrent_append)
        for table_class in (VersionedTable, EventTable):
            patch.delattr(table_class, "read")
        ingest.collect_continuously(source.stream(), collector, run).wait()
        source.deliver(make_request_batch(4, "b", "meanwhile", "c"))
        ingest.collect_continuously(source.stream(), collector, run).wait()
    assert collect_sorted_rows(collector.collected(), "request_id", "event_id") == [
        (1, "a"),
        (2, "b"),
        (4, "c"),
    ]


def test_monitor_emits_one_alert_per_decision_change(spark, tmp_path, output):
    batches = [
        [
            *make_arm_events("a", "control", 20, 0),
            *make_arm_events("a", "treatment", 19, 0),
        ],
        [
            make_event(
                "late", "experiment_assignment", experiment_id="a", variant="treatment"
            )
        ],
        [make_event("bystander", "click")],
        [make_event(f"a-treatment-{n}", "purchase") for n in range(15)],
    ]
    monitors = []

    def start_monitor(events):
        rules = DecisionRules(min_sample_size=20)
        monitors.append(experiments.ExperimentMonitor(events, StreamRun(output), rules))
        return monitors[-1].start()

    run_with_restart(
        FileStreamSource(spark, tmp_path, schemas.RAW_EVENTS),
        batches,
        start_monitor,
        stop_after_write=4,
    )
    assert collect_sorted_rows(
        monitors[-1].alerts.read(), "previous_decision", "decision"
    ) == [
        ("DO NOT SHIP", "SHIP"),
        ("INCONCLUSIVE", "DO NOT SHIP"),
    ]


@pytest.mark.parametrize("job", [monitor, experiments.match_conversions])
def test_rows_read_per_batch_stay_constant_as_history_grows(
    spark, tmp_path, output, monkeypatch, job
):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 50)
    source = FileStreamSource(spark, tmp_path, schemas.RAW_EVENTS)
    original_load = DataFrameReader.load
    rows_read = Counter()
    for week in range(6):
        users = [(f"{week}-{n}", ("control", "treatment")[n % 2]) for n in range(20)]
        assignments = [
            make_assignment(user_id, "a", variant, timestamp_at(weeks=week))
            for user_id, variant in users
        ]
        source.deliver(
            assignments
            + [
                make_event(user_id, "purchase", timestamp_at(weeks=week))
                for user_id, _ in users
            ]
        )

    def load_and_count_rows(*args, **kwargs):
        df = original_load(*args, **kwargs)
        rows_read[len(list(Path(output).glob("progress/commits/[0-9]*")))] += df.count()
        return df

    monkeypatch.setattr(DataFrameReader, "load", load_and_count_rows)
    job(source.stream(), StreamRun(output)).wait()
    assert 0 < rows_read[5] == rows_read[2]


def test_running_stream_processes_event_table_appends(spark, tmp_path, output):
    history_path = write_table(
        tmp_path / "old.parquet", schemas.RAW_EVENTS, [make_event("a", "page_view")]
    )
    table = EventTable(spark, str(tmp_path / "events"), history_path)
    events = readers.stream_events(spark, table.location.path)
    funnel_stream = behavior.track_funnel(
        events, StreamRun(output, every="100 milliseconds")
    )
    try:
        funnel_stream.query.processAllAvailable()
        table.store(
            make_events_df(
                spark, make_event("a", "page_view"), make_event("a", "signup")
            )
        )
        table.replace(table.read())
        funnel_stream.query.processAllAvailable()
    finally:
        funnel_stream.query.stop()
    assert collect_sorted_rows(
        funnel_stream.table.read(), "step_order", "users_reached"
    ) == [(1, 1), (2, 1), (3, 0)]


def test_lost_checkpoint_is_not_treated_as_replay(spark, tmp_path, output):
    source = FileStreamSource(spark, tmp_path, schemas.RAW_EVENTS)
    source.deliver([make_event("a", "click")])
    behavior.track_journeys(source.stream(), StreamRun(output)).wait()
    with pytest.raises(ValueError, match="progress"):
        behavior.track_journeys(
            source.stream(), StreamRun(output, progress=f"{output}/other")
        )
