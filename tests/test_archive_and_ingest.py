"""Tests for event collection and loading after the retention policy archives old events."""

import json
from datetime import date

import pytest

from liftworks.plans.full_runs import archive_and_ingest
from liftworks.sources import schemas
from tests.building import (
    make_load_rows,
    timestamp_at,
    with_read_counter,
    counting_reads,
    make_event,
    make_df,
    make_events_df,
    collect_sorted_rows,
)

OLD = timestamp_at(days=0)
RECENT = timestamp_at(days=40)
OLD_DAY = date(2025, 3, 3)
RECENT_DAY = date(2025, 4, 12)


def make_events_at(event_ts, *event_ids):
    return [
        (event_id, *make_event("u", "click", event_ts)[1:]) for event_id in event_ids
    ]


def make_requests_df(spark, *event_ids):
    # Build one synthetic request per event ID.
    bodies = (
        json.dumps({"event_id": event_id, "user_id": "u", "event_type": "click"})
        for event_id in event_ids
    )
    rows = [
        (request_id, RECENT, "/ingest/single", body)
        for request_id, body in enumerate(bodies)
    ]
    return make_df(spark, schemas.INGEST_REQUESTS, rows)


def make_loads_df(spark, *event_ids):
    return make_df(
        spark, schemas.EVENT_LOADS, make_load_rows(make_events_at(OLD, *event_ids))
    )


def test_parses_requests_once_and_shares_scan_for_validation_and_daily_counts(
    spark, table, output
):
    table.append(
        make_events_df(
            spark, *make_events_at(OLD, "old"), *make_events_at(RECENT, "kept")
        )
    )
    request_reads = spark.sparkContext.accumulator(0)
    requests = with_read_counter(make_requests_df(spark, "old"), request_reads)
    with counting_reads(table, "read_archive") as archive_reads:
        daily_counts = collect_sorted_rows(
            archive_and_ingest(requests, make_loads_df(spark, "kept"), table, output)
        )

    assert daily_counts == [
        ("archive", OLD_DAY, 1, 0, 1),
        ("live", RECENT_DAY, 1, 0, 1),
    ]
    # The collector and the loader each add one archive scan to look up their event IDs.
    assert (request_reads.value, archive_reads.value) == (1, 3)


def test_null_and_duplicate_ids_are_counted_per_row(spark, table, output):
    old_events = make_events_at(OLD, "old", "old", None)
    recent_events = make_events_at(RECENT, "kept", "kept", None)
    table.append(
        make_events_df(
            spark, *old_events, *recent_events, *make_events_at(None, "timeless")
        )
    )
    requests = make_requests_df(spark, "old", "new", "new", None)
    loads = make_loads_df(spark, "old", "kept", "new", "late", "late", "timeless", None)

    assert collect_sorted_rows(archive_and_ingest(requests, loads, table, output)) == [
        ("archive", OLD_DAY, 3, 0, 4),
        ("live", OLD_DAY, 1, 1, 1),
        ("live", RECENT_DAY, 4, 1, 4),
        ("live", None, 1, 0, 1),
    ]


def test_empty_input_produces_no_daily_counts(spark, table, output):
    assert archive_and_ingest(
        make_requests_df(spark), make_loads_df(spark), table, output
    ).isEmpty()


def test_raises_when_existing_or_new_live_events_have_archived_ids(
    spark, table, output, monkeypatch
):
    table.append(
        make_events_df(
            spark,
            *make_events_at(OLD, "a", "a", "b"),
            *make_events_at(RECENT, "a", "a", "c")
        )
    )
    monkeypatch.setattr(table, "ever_stored", table.read)
    with pytest.raises(RuntimeError, match="^3 archived events are live"):
        archive_and_ingest(
            make_requests_df(spark), make_loads_df(spark, "b"), table, output
        )
