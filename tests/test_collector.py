"""Tests for request validation and idempotent event ingestion."""

import json
import os
import re
from decimal import Decimal
from functools import partial

import pytest

from liftworks.operators.behavior.staging import stage_events
from liftworks.operators.ingest import requests as request_ops
from liftworks.plans.ingest import Collector
from liftworks.queries import ingest, streams
from liftworks.sources import readers, schemas
from liftworks.sources.tables import VersionedTable
from tests import row_by_row
from tests.building import make_df, stopped_at, collect_sorted_rows
from tests.odd_tables import RECEIVED_AT
from tests.row_by_row import to_appended_events, run_reference_collector


def make_requests_df(spark, *bodies, endpoint="/ingest"):
    """Build a DataFrame with one request per body, serializing lists as event batches."""
    serialized_bodies = [
        json.dumps({"events": body}) if isinstance(body, list) else body
        for body in bodies
    ]
    rows = [
        (request_id, RECEIVED_AT, endpoint, body)
        for request_id, body in enumerate(serialized_bodies)
    ]
    return make_df(spark, schemas.INGEST_REQUESTS, rows)


def make_event_payload(**fields):
    return {"user_id": "u1", "event_type": "click", **fields}


@pytest.mark.parametrize(
    ("query", "endpoints"),
    [
        (ingest.ingest_batch_requests, ["/ingest"]),
        (ingest.ingest_single_events, ["/ingest/single"]),
        (streams.stream_ingest, ["/ingest", "/ingest/single"]),
    ],
    ids=["batches", "single", "stream"],
)
def test_appended_events_match_reference_collector(spark, data_dir, query, endpoints):
    appended = query(spark, data_dir).toArrow().to_pylist()
    assert (
        to_appended_events(appended)
        == run_reference_collector(spark, data_dir, endpoints).appended
    )
    assert len({row["event_id"] for row in appended}) == len(appended)
    for row in appended:
        if row["sent_event_id"] is None:
            assert re.fullmatch("[0-9a-f]{32}", row["event_id"])
        else:
            assert row["event_id"] == row["sent_event_id"]


def test_receipts_match_reference_collector(spark, data_dir):
    expected = [
        (request_id, counts is None, *(counts or (0, 0)), counts is None)
        for request_id, counts in sorted(
            run_reference_collector(spark, data_dir).receipts.items()
        )
    ]
    receipts = collect_sorted_rows(ingest.ingest_receipts(spark, data_dir))
    assert [(*row[:4], row[4] != "") for row in receipts] == expected


def test_envelope_edge_cases(spark, table, output, distant_time_zone):
    # Synthetic boundary and malformed values.
    timestamps = [
        "2024-02-29",
        "2023-02-29",
        "2025-4-1",
        "20250401",
        "0000-01-01",
        "0001-01-02",
        "1582-10-10",
        "2025-04-01Z",
        "2025-04-01T",
        "2025-04-01T08",
        "2025-04-01t08:15",
        "2025-04-01T08:15Z",
        "2025-04-01T24:00",
        "2025-04-01T08:60",
        "2025-04-01T08:15:60",
        "2025-04-01T08:15:30.",
        "2025-04-01 08:15:30.123456789",
        "2025-04-01T08:15-00:30",
        "2025-04-01T08:15+23:59",
        "2025-04-01T08:15+24:00",
        "2025-04-01T08:15+0100",
        "2025-04-06T03:00",
        "2025-04-01\n",
        " 2025-04-01",
        "２０２５-04-01",
        "1700000000",
        "now",
        "2025-05-01T12:00:00.000001",
        -1.5,
        -1e15,
        2e10,
        20_000_000_001,
        1.7e9,
        1_700_000_000.000001,
        1e300,
        10**40,
        False,
        [],
        {},
    ]
    user_ids = [
        "\x85\N{IDEOGRAPHIC SPACE}",
        "\N{ZERO WIDTH SPACE}",
        "\x1ca b\N{LINE SEPARATOR}",
        {},
    ]
    envelopes = [
        *(make_event_payload(timestamp=timestamp) for timestamp in timestamps),
        *(make_event_payload(user_id=user_id) for user_id in user_ids),
        make_event_payload(EVENT_ID=7, extra={"user_id": None}),
        make_event_payload(properties={"big": 10**30, "whole": 99.0, "text": "🙂\x00"}),
        {"User_Id": "u1"},
    ]
    requests_df = make_requests_df(spark, *([envelope] for envelope in envelopes))

    errors = [
        row[1]
        for row in collect_sorted_rows(
            request_ops.validate_request_events(requests_df), "request_id", "errors"
        )
    ]
    assert list(zip(envelopes, errors)) == [
        (e, row_by_row.get_invalid_fields(e, RECEIVED_AT)) for e in envelopes
    ]
    appended = Collector(table, output).collect(requests_df).toArrow().to_pylist()
    assert (
        to_appended_events(appended)
        == row_by_row.collect(collect_sorted_rows(requests_df), []).appended
    )


def test_only_strict_json_is_accepted(spark):
    # Synthetic request bodies, including deliberately malformed JSON.
    fields = '"user_id": "u1", "event_type": "click"'
    valid_bodies = [
        f" \r\n{{{fields}}}\n",
        f'{{{fields}, "a": 1, "a": {{"b": 1, "b": 2}}}}',
    ]
    malformed_bodies = [
        f"{{{fields},}}",
        f'{{{fields}, "a": NaN}}',
        f'{{{fields}, "a": 01}}',
        f"{{{fields}}} {{}}",
        f'{{{fields}, "a": "raw\nbreak"}}',
        f"{{{fields}}} // note",
        f"{{{fields}}}, 1]",
        f"{{{fields}}}]",
        f"\N{ZERO WIDTH NO-BREAK SPACE}{{{fields}}}",
    ]
    requests_df = make_requests_df(
        spark, *valid_bodies, *malformed_bodies, endpoint="/ingest/single"
    )
    summaries = collect_sorted_rows(
        request_ops.summarize_requests(request_ops.check_requests(requests_df))
    )
    assert [row[1] for row in summaries] == ["ok"] * len(valid_bodies) + [
        "malformed"
    ] * len(malformed_bodies)


def test_rejected_request_is_fully_quarantined_and_excluded_from_deduplication(
    spark, table, output
):
    collector = Collector(table, output)
    requests_df = make_requests_df(
        spark,
        [make_event_payload(event_id="a"), make_event_payload(user_id=" ")],
        [make_event_payload(event_id="a", user_id="u2")],
    )
    collector.collect(requests_df)

    assert collect_sorted_rows(table.read(), "event_id", "user_id") == [("a", "u2")]
    (rejected,) = collect_sorted_rows(collector.rejected.read())
    assert rejected[:4] == collect_sorted_rows(requests_df)[0]
    assert rejected[4:] == (
        "invalid_event",
        "1 of 2 events are invalid; event 1 fails on user_id",
    )


def test_collector_sets_defaults_and_ingestion_timestamp(spark, table, output):
    Collector(table, output).collect(
        make_requests_df(spark, [make_event_payload(), make_event_payload()])
    )
    first, second = table.read().toArrow().to_pylist()
    assert first["event_id"] != second["event_id"]
    assert (first["event_ts"], first["properties"]) == (RECEIVED_AT, "{}")
    assert first["ingested_at"] > RECEIVED_AT


@pytest.mark.parametrize("finished_writes", [1, 2, 3])
def test_retry_after_interruption_is_idempotent(spark, table, output, finished_writes):
    collector = Collector(table, output)
    requests_df = make_requests_df(
        spark,
        [
            make_event_payload(event_id="a"),
            make_event_payload(event_id="a"),
            make_event_payload(),
        ],
        [],
        [make_event_payload()],
    )
    with stopped_at(VersionedTable, "append", finished_writes, afterwards=True):
        collector.collect(requests_df)
    collector.collect(requests_df)

    assert table.read().count() == 3
    assert collect_sorted_rows(collector.rejected.read(), "request_id", "status") == [
        (1, "empty")
    ]
    assert collect_sorted_rows(
        collector.receipts.read(), "request_id", "accepted", "duplicate_count"
    ) == [
        (0, 2, 1),
        (1, 0, 0),
        (2, 1, 0),
    ]


def test_spool_file_line_order_is_preserved(spark, table, output, tmp_path):
    lines = [
        json.dumps(make_event_payload(event_id="a", user_id=f"u{i}")) for i in range(20)
    ]
    spool_path = tmp_path / "events.jsonl"
    spool_path.write_text(
        "\r\n".join(
            [
                *lines,
                "",
                "oops",
                json.dumps(make_event_payload()),
                json.dumps(make_event_payload()),
                "",
            ]
        )
    )
    collector = Collector(table, output)
    for _ in range(2):
        collector.collect(
            readers.read_request_lines(spark, str(spool_path), "/ingest/single")
        )

    assert collect_sorted_rows(table.read(), "user_id") == [("u0",), ("u1",), ("u1",)]
    assert collector.rejected.read().count() == 1


def test_growing_spool_file_is_ingested_without_duplicates(
    spark, table, output, tmp_path
):
    spool_path = tmp_path / "events.jsonl"
    collector = Collector(table, output)
    for mtime, user_ids in enumerate(["a", "ab"], 10**9):
        spool_path.write_text(
            "\n".join(
                json.dumps(make_event_payload(user_id=user_id)) for user_id in user_ids
            )
        )
        os.utime(spool_path, (mtime, mtime))
        collector.collect(
            readers.read_request_lines(spark, str(spool_path), "/ingest/single")
        )
    assert collect_sorted_rows(table.read(), "user_id") == [("a",), ("b",)]


def test_ingestion_and_staging_preserve_numeric_precision(spark, table, output):
    numbers = [
        "12345678901234567.89",
        "1e-400",
        "-1E+400",
        "12345678.5",
        "0.0001",
        "9" * 50,
        "9.0",
    ]
    pages = [*numbers, f'{{"a":[{",".join(numbers)}],"b\\"":"1e400 \\\\"}}']
    body_template = json.dumps(
        make_event_payload(event_id="ID", properties={"page": "PAGE"})
    )
    bodies = [
        body_template.replace("ID", str(i)).replace('"PAGE"', page)
        for i, page in enumerate(pages)
    ]
    Collector(table, output).collect(
        make_requests_df(spark, f'{{"events": [{",".join(bodies)}]}}')
    )

    parse_exact_json = partial(json.loads, parse_float=Decimal)
    staged = collect_sorted_rows(
        stage_events(table.read()), "event_id", "properties", "page"
    )
    assert [parse_exact_json(row[1])["page"] for row in staged] == list(
        map(parse_exact_json, pages)
    )
    assert [row[2] for row in staged] == pages
