"""Sequential reference implementation of the collector, used to verify the Spark version."""

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from pyspark.sql import SparkSession

from liftworks.sources.readers import read_table
from liftworks.vocabulary import EVENT_TYPES
from tests.building import collect_sorted_rows

_ISO_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?", re.ASCII
)


def parse_strict_json(text: str | None) -> object:
    """Parse a JSON string, returning ``None`` if it is missing or invalid."""
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None


def _parse_timestamp(value: object) -> datetime | None:
    try:
        if type(value) in (int, float):
            micros = Decimal(str(value)) * (1000 if value > 2e10 else 1_000_000)
            return datetime.fromtimestamp(0, UTC) + timedelta(
                microseconds=round(micros)
            )
        if isinstance(value, str) and _ISO_TIMESTAMP_PATTERN.fullmatch(value):
            parsed = datetime.fromisoformat(value)
            return parsed.replace(tzinfo=parsed.tzinfo or UTC)
    except (OverflowError, ValueError):
        pass
    return None


def get_invalid_fields(payload: object, received_at: datetime) -> str:
    """Return the comma-separated names of the event fields that fail validation."""
    if not isinstance(payload, dict):
        return "not_object"
    event_ts = (
        _parse_timestamp(payload["timestamp"])
        if "timestamp" in payload
        else received_at
    )
    field_checks = {
        "event_id": isinstance(payload.get("event_id", ""), str),
        "user_id": isinstance(payload.get("user_id"), str)
        and payload["user_id"].strip(),
        "event_type": payload.get("event_type") in EVENT_TYPES,
        "timestamp": event_ts is not None and event_ts <= received_at,
        "properties": isinstance(payload.get("properties", {}), dict),
    }
    return ",".join(name for name, is_valid in field_checks.items() if not is_valid)


@dataclass
class Outcome:
    """Appended events and (accepted, duplicate) counts per request, or ``None`` if rejected."""

    receipts: dict[int, tuple[int, int] | None] = field(default_factory=dict)
    appended: dict[tuple[int, int], tuple] = field(default_factory=dict)


def collect(requests: Iterable[tuple], stored_ids: Iterable[str]) -> Outcome:
    outcome, seen_ids = Outcome(), set(stored_ids)
    for request_id, received_at, endpoint, body in sorted(
        set(requests), key=lambda r: (r[1], r[0])
    ):
        document = parse_strict_json(body)
        batches_by_endpoint = {"/ingest/single": [document]}
        if isinstance(document, dict) and isinstance(document.get("events"), list):
            batches_by_endpoint["/ingest"] = document["events"]
        batch = batches_by_endpoint.get(endpoint, [])
        if not 1 <= len(batch) <= 1000 or any(
            get_invalid_fields(payload, received_at) for payload in batch
        ):
            outcome.receipts[request_id] = None
            continue
        count_before = len(outcome.appended)
        for index, payload in enumerate(batch):
            if "event_id" not in payload or payload["event_id"] not in seen_ids:
                seen_ids.add(payload.get("event_id"))
                outcome.appended[request_id, index] = (
                    payload.get("event_id"),
                    payload["user_id"].strip(),
                    payload["event_type"],
                    _parse_timestamp(payload.get("timestamp")) or received_at,
                    payload.get("properties", {}),
                )
        accepted_count = len(outcome.appended) - count_before
        outcome.receipts[request_id] = (accepted_count, len(batch) - accepted_count)
    return outcome


def run_reference_collector(
    spark: SparkSession, data_dir: str, endpoints: list[str] | None = None
) -> Outcome:
    """Run ``collect`` on the requests in ``data_dir``, optionally filtered by endpoint."""
    requests = collect_sorted_rows(read_table(spark, data_dir, "ingest_requests"))
    stored_id_rows = collect_sorted_rows(
        read_table(spark, data_dir, "raw_events"), "event_id"
    )
    filtered_requests = [
        request for request in requests if not endpoints or request[2] in endpoints
    ]
    return collect(filtered_requests, (row[0] for row in stored_id_rows))


def to_appended_events(rows: list[dict]) -> dict[tuple[int, int], tuple]:
    """Convert the collector's output rows to the ``Outcome.appended`` format."""
    return {
        (row["request_id"], row.get("event_index", 0)): (
            row["sent_event_id"],
            row["user_id"],
            row["event_type"],
            row["event_ts"],
            json.loads(row["properties"]),
        )
        for row in rows
    }
