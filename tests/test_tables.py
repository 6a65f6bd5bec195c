"""Tests for versioned tables, the event table, bulk loads and retention."""

from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from liftworks.plans.ingest import LoadReport, load_events
from liftworks.plans.retention import archive_events
from liftworks.sources import readers, schemas, tables
from liftworks.sources.event_table import EventTable
from liftworks.sources.files import Location
from liftworks.sources.tables import UpsertTable, VersionedTable
from tests.building import (
    START,
    make_load_rows,
    timestamp_at,
    make_event,
    make_df,
    stopped_at,
    collect_sorted_rows,
    write_table,
)

NAME_VALUE_SCHEMA = "name string, value int"


def load(spark, table, output, rows):
    return load_events(make_df(spark, schemas.EVENT_LOADS, rows), table, output)


def test_versioned_table_supports_time_travel_and_incremental_reads(spark, output):
    versioned_table = VersionedTable(spark, output, NAME_VALUE_SCHEMA)
    assert (versioned_table.version(), collect_sorted_rows(versioned_table.read())) == (
        None,
        [],
    )
    versioned_table.append(make_df(spark, NAME_VALUE_SCHEMA, [("a", 1)]))
    versioned_table.replace(make_df(spark, NAME_VALUE_SCHEMA, [("b", 2)]))
    versioned_table.append_new(
        make_df(spark, NAME_VALUE_SCHEMA, [("b", 9), ("c", 3)]), ["name"]
    )

    assert collect_sorted_rows(versioned_table.read()) == [("b", 2), ("c", 3)]
    assert collect_sorted_rows(versioned_table.read(1)) == [("a", 1)]
    assert collect_sorted_rows(versioned_table.changes(1, 3)) == [("c", 3)]
    assert [Path(directory).name for directory in versioned_table.superseded()] == [
        "changes-0000000001"
    ]


def test_interrupted_write_leaves_no_version_or_files(spark, output):
    versioned_table = VersionedTable(spark, output, NAME_VALUE_SCHEMA)
    with stopped_at(Location, "rename"):
        versioned_table.append(make_df(spark, NAME_VALUE_SCHEMA, [("a", 1)]))
    assert (versioned_table.version(), list(Path(output).iterdir())) == (None, [])


def test_orphaned_staging_files_are_ignored(spark, table, output):
    for directory in (table.location.path, table.archive.path):
        orphaned_file = Path(
            directory, "_staging-killed", "event_date=2025-03-03", "part.parquet"
        )
        write_table(orphaned_file, schemas.RAW_EVENTS, [make_event("u1", "click")])
    load(spark, table, output, make_load_rows([make_event("u2", "click")]))
    assert collect_sorted_rows(table.ever_stored(), "user_id") == [("u2",)]


def test_writing_existing_version_raises(spark, output):
    versioned_table = VersionedTable(spark, output, NAME_VALUE_SCHEMA)
    versioned_table.append(make_df(spark, NAME_VALUE_SCHEMA, [("a", 1)]), version=1)
    with pytest.raises(Py4JJavaError, match="already exists"):
        versioned_table.append(make_df(spark, NAME_VALUE_SCHEMA, [("b", 2)]), version=1)
    assert collect_sorted_rows(versioned_table.read()) == [("a", 1)]


def test_reading_changes_with_missing_versions_raises(spark, output):
    versioned_table = VersionedTable(spark, output, NAME_VALUE_SCHEMA)
    versioned_table.append(make_df(spark, NAME_VALUE_SCHEMA, [("a", 1)]), version=3)
    with pytest.raises(LookupError):
        versioned_table.changes(1, 3)


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, output, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 3)
    upsert_table = UpsertTable(spark, output, NAME_VALUE_SCHEMA, ["name"])
    expected = {}
    for value, names in enumerate(["ab", "bc", "d", "a", "ae"]):
        updates = dict.fromkeys(names, value)
        upsert_table.upsert(make_df(spark, NAME_VALUE_SCHEMA, updates.items()))
        expected |= updates
        assert collect_sorted_rows(upsert_table.read()) == sorted(expected.items())
    assert len(upsert_table.superseded()) == 3


def test_missing_or_new_event_table_reads_as_empty(spark, tmp_path, table):
    for location in (str(tmp_path / "nowhere"), table.location.path):
        events_df = readers.read_events(spark, location)
        assert (events_df.columns[-1], events_df.count()) == ("ingested_at", 0)


def test_event_table_persists_history_path_without_modifying_history(
    spark, tmp_path, output
):
    historical_event = make_event("u1", "click")
    new_event = make_event("u2", "click")
    write_table(
        tmp_path / "history" / "day=1" / "part.parquet",
        schemas.RAW_EVENTS,
        [historical_event],
    )
    history_path = str(tmp_path / "history")
    location = str(tmp_path / "with space")
    EventTable(spark, location, history_path)

    report = load(
        spark,
        EventTable(spark, location),
        output,
        make_load_rows([historical_event, new_event]),
    )
    assert report == LoadReport(inserted=1, skipped=1, total_stored=2)
    assert readers.read_events(spark, location).count() == 2
    assert readers.read_events(spark, history_path).count() == 1
    with pytest.raises(ValueError, match="was created with"):
        EventTable(spark, location, output)
    with pytest.raises(ValueError, match="holds other data"):
        EventTable(spark, history_path)


def test_load_keeps_first_complete_row_without_cleaning_it(spark, table, output):
    rows = [
        (3, 1, "a", "third", "click", START, "{}"),
        (1, 1, "a", None, "click", None, "{}"),
        (2, 1, "a", " second ", "Unknown", timestamp_at(days=9000), None),
    ]
    assert load(spark, table, output, rows) == LoadReport(1, 2, 1)
    assert load(spark, table, output, rows) == LoadReport(0, 3, 1)
    assert load(spark, table, output, []) == LoadReport(0, 0, 1)

    stored_rows = collect_sorted_rows(table.read(), *schemas.EVENT_COLUMNS)
    assert stored_rows == [("a", " second ", "Unknown", timestamp_at(days=9000), "{}")]
    rejected_table = VersionedTable(
        spark, f"{output}/refused_rows", schemas.REFUSED_ROWS
    )
    assert collect_sorted_rows(
        rejected_table.read(), "arrival_no", "missing_columns"
    ) == [(1, "user_id,event_ts")]


def test_retrying_interrupted_load_stores_events_in_timestamp_order(
    spark, table, output
):
    rows = make_load_rows(
        make_event("u1", "click", timestamp_at(hours=hour)) for hour in (5, 1, 3)
    )
    with stopped_at(EventTable, "store"):
        load(spark, table, output, rows)
    assert load(spark, table, output, rows) == LoadReport(3, 0, 3)
    assert [
        event_ts.hour for event_ts in table.read().toArrow()["event_ts"].to_pylist()
    ] == [1, 3, 5]


@pytest.mark.parametrize("afterwards", [False, True])
def test_interrupted_retention_does_not_lose_or_duplicate_events(
    spark, tmp_path, output, afterwards
):
    expired_events = [
        make_event("u1", "click", timestamp_at(days=9)),
        make_event("u1", "click", timestamp_at(days=10, microseconds=-1)),
    ]
    retained_events = [
        make_event("u1", "click", timestamp_at(days=10)),
        make_event("u1", "click", timestamp_at(days=40)),
    ]
    history_path = write_table(
        tmp_path / "history.parquet",
        schemas.RAW_EVENTS,
        expired_events + retained_events,
    )
    table = EventTable(spark, str(tmp_path / "events"), history_path)
    with stopped_at(EventTable, "expire", afterwards=afterwards):
        archive_events(table)

    assert archive_events(table) == date(2025, 3, 13)
    assert collect_sorted_rows(table.read()) == retained_events
    assert (
        collect_sorted_rows(table.read_archive().drop("event_date")) == expired_events
    )
    partition_dirs = {
        file.parent.name for file in Path(table.archive.path).rglob("*.parquet")
    }
    assert partition_dirs == {"event_date=2025-03-12"}
    assert load(spark, table, output, make_load_rows(expired_events)).inserted == 0


def test_retention_preserves_concurrently_appended_events(spark, table, monkeypatch):
    expired_event, recent_event, concurrent_event = (
        make_event("u1", "click", timestamp_at(days=day)) for day in (0, 39, 40)
    )
    table.append(make_df(spark, schemas.RAW_EVENTS, [expired_event, recent_event]))
    original_add_to_archive = table.add_to_archive

    def archive_with_concurrent_append(events):
        original_add_to_archive(events)
        table.append(make_df(spark, schemas.RAW_EVENTS, [concurrent_event]))

    with monkeypatch.context() as patch:
        patch.setattr(table, "add_to_archive", archive_with_concurrent_append)
        archive_events(table)
    assert collect_sorted_rows(table.read()) == [recent_event, concurrent_event]


def test_retention_period_can_be_shortened_without_new_events(spark, table):
    events = [make_event("u1", "click", timestamp_at(days=day)) for day in (0, 20, 40)]
    table.append(make_df(spark, schemas.RAW_EVENTS, events))
    for retention_days in (30, 10):
        archive_events(table, retention_days)
    assert collect_sorted_rows(table.read()) == events[2:]
    assert collect_sorted_rows(table.ever_stored()) == events
