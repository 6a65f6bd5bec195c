"""Validation of captured collector requests and their events."""

from pyspark.sql import DataFrame

from liftworks.functions import json_values as js
from liftworks.functions.expressions import (
    derive_columns,
    to_aliased_columns,
    concat_matching_names,
    text,
    sql_string_list,
)
from liftworks.functions.formatting import format_template
from liftworks.functions.utc import parse_epoch, parse_iso
from liftworks.operators.common.skew import repartition_if_small
from liftworks.sources.schemas import EVENT_COLUMNS
from liftworks.vocabulary import BATCH_ENDPOINT, EVENT_TYPES, SINGLE_ENDPOINT

MAX_EVENTS_PER_REQUEST = 1000

# Sort order for deduplicating submitted events that share an ID.
ARRIVAL_ORDER = ("received_at", "request_id", "event_index")

# Characters trimmed from user IDs: Unicode whitespace and the separators U+001C to U+001F.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Variant fields preserve their JSON type and distinguish a missing field from an explicit null.
_ENVELOPE_SCHEMA = """struct<
    event_id: variant, user_id: variant, event_type: variant, timestamp: variant,
    properties: variant>"""

_REQUEST_METADATA_COLUMNS = ["request_id", "received_at"]
_IS_FIRST_ROW = "coalesce(event_index, 0) = 0"

# Default IDs are derived from the request and the event's index, so replays are idempotent.
# The receive time is excluded because a spool file's timestamp changes on every append.
_DEFAULT_EVENT_ID_EXPR = (
    "md5(concat_ws('/', 'request', request_id, body_hash, event_index))"
)


def _event_timestamp_expr(iso_time: str, epoch_time: str) -> str:
    return f"coalesce({parse_iso(iso_time)}, {parse_epoch(epoch_time)})"


_TIMESTAMP_EXPRS = {
    "iso_time": js.as_string("sent.timestamp"),
    "epoch_time": js.as_number("sent.timestamp", "decimal(28, 9)"),
}
_ENVELOPE_FIELD_EXPRS = {
    "sent_event_id": js.as_string("sent.event_id"),
    "user_id": f"btrim({js.as_string('sent.user_id')}, {text(WHITESPACE)})",
    "event_type": js.as_string("sent.event_type"),
    "sent_time": _event_timestamp_expr(**_TIMESTAMP_EXPRS),
}


def validate_request_events(requests: DataFrame) -> DataFrame:
    """Return one row per submitted event, listing its invalid envelope fields in ``errors``."""
    return (
        _parse_and_validate_events(requests)
        .filter("event_index IS NOT NULL")
        .selectExpr(
            "request_id", "event_index", "faults = '' AS is_valid", "faults AS errors"
        )
    )


def check_requests(requests: DataFrame) -> DataFrame:
    """Parse and validate requests once for reuse downstream.

    The result feeds ``summarize_requests``, ``get_rejected_requests`` and ``get_accepted_events``.
    It has one row per event, or a single row for a request with no events, and each row includes
    its request's status. A request's events are not shuffled after its body is parsed.
    """
    request_window = f"OVER (PARTITION BY {', '.join(_REQUEST_METADATA_COLUMNS)})"
    first_error_expr = (
        f"min(if(faults = '', NULL, struct(event_index, faults))) {request_window}"
    )
    with_error_summary = derive_columns(
        _parse_and_validate_events(requests),
        invalid_count=f"if(event_count IS NULL, NULL, count_if(faults != '') {request_window})",
        first_fault=first_error_expr,
    )
    too_large_message = format_template(
        "{count} events exceed the limit of {limit}",
        count="event_count",
        limit=str(MAX_EVENTS_PER_REQUEST),
    )
    invalid_event_message = format_template(
        "{invalid} of {count} events are invalid; event {index} fails on {faults}",
        invalid="invalid_count",
        count="event_count",
        index="first_fault.event_index",
        faults="first_fault.faults",
    )
    return derive_columns(
        with_error_summary,
        status=f"""
            CASE WHEN event_count IS NULL THEN 'malformed'
                 WHEN event_count = 0 THEN 'empty'
                 WHEN event_count > {MAX_EVENTS_PER_REQUEST} THEN 'too_large'
                 WHEN invalid_count > 0 THEN 'invalid_event'
                 ELSE 'ok' END""",
        errors=f"""
            CASE status
                WHEN 'malformed' THEN 'the body is not the JSON object that the endpoint takes'
                WHEN 'empty' THEN 'the request has no events'
                WHEN 'too_large' THEN {too_large_message}
                WHEN 'invalid_event' THEN {invalid_event_message}
                ELSE '' END""",
    ).drop("first_fault", "faults")


def summarize_requests(validated: DataFrame) -> DataFrame:
    """Return one row per request with its status, counts and errors."""
    return validated.filter(_IS_FIRST_ROW).select(
        "request_id", "status", "event_count", "invalid_count", "errors"
    )


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return rejected requests as captured, with the rejection reason, so they can be replayed."""
    return validated.filter(f"status != 'ok' AND {_IS_FIRST_ROW}").select(
        "request_id", "received_at", "endpoint", "body", "status", "errors"
    )


def get_accepted_events(validated: DataFrame) -> DataFrame:
    """Return the events of valid requests with defaults applied, without deduplicating them."""
    return validated.filter("status = 'ok'").select(
        *ARRIVAL_ORDER, "sent_event_id", *EVENT_COLUMNS
    )


def receipts(validated: DataFrame, new_events: DataFrame) -> DataFrame:
    """Build a receipt per request, counting accepted events (in ``new_events``) and duplicates."""
    inserted_counts = new_events.groupBy("request_id").agg(
        *to_aliased_columns(stored="count(*)")
    )
    return (
        summarize_requests(validated)
        .join(inserted_counts, "request_id", "left")
        .selectExpr(
            "request_id",
            "status != 'ok' AS is_rejected",
            "coalesce(stored, 0) AS accepted",
            "if(status = 'ok', event_count - coalesce(stored, 0), 0) AS duplicate_count",
            "errors",
        )
    )


def extract_accepted_event_ids(requests: DataFrame) -> DataFrame:
    """Return the ``event_id`` of each event that ``get_accepted_events`` would return.

    Each request is validated within its own row, so this works on streaming DataFrames.
    """
    is_valid_event = " AND ".join(
        f"({rule})" for rule in _rules(**_ENVELOPE_FIELD_EXPRS).values()
    )
    is_valid_request = f"""array_size(envelopes) <= {MAX_EVENTS_PER_REQUEST}
                   AND forall(envelopes, sent -> {is_valid_event})"""
    events = _with_envelopes(requests).selectExpr(
        "*",
        f"posexplode(if({is_valid_request}, envelopes, NULL)) AS (event_index, sent)",
    )
    return events.selectExpr(
        f"coalesce({_ENVELOPE_FIELD_EXPRS['sent_event_id']}, {_DEFAULT_EVENT_ID_EXPR}) AS event_id"
    )


def _with_envelopes(requests: DataFrame) -> DataFrame:
    js.allow_duplicate_keys(requests.sparkSession)
    return derive_columns(
        requests,
        document=js.parse_strict_object("body"),
        envelopes=f"""
            CASE WHEN endpoint = {text(BATCH_ENDPOINT)}
                     THEN try_variant_get(document, '$.events', 'array<{_ENVELOPE_SCHEMA}>')
                 WHEN endpoint = {text(SINGLE_ENDPOINT)} AND document IS NOT NULL
                     THEN array(try_cast(document AS {_ENVELOPE_SCHEMA}))
            END""",
        body_hash="xxhash64(body)",
    )


def _explode_events(requests: DataFrame) -> DataFrame:
    """Explode request bodies into envelopes. ``event_count`` is null for a malformed body."""
    escaped_body = js.escape_numbers("body")
    parsed = derive_columns(
        _with_envelopes(
            repartition_if_small(
                requests.dropDuplicates(_REQUEST_METADATA_COLUMNS), "request_id"
            )
        ),
        # Read properties as strings, because a variant would sort the keys and write 99.0 as 99.
        sent_properties=f"""
            if(endpoint = {text(BATCH_ENDPOINT)},
               from_json({escaped_body}, 'events array<struct<properties: string>>').events.properties,
               array(from_json({escaped_body}, 'properties string').properties))""",
    )
    return parsed.selectExpr(
        "*", "posexplode_outer(envelopes) AS (event_index, sent)"
    ).selectExpr(
        "request_id",
        "received_at",
        "endpoint",
        f"if({_IS_FIRST_ROW}, body, NULL) AS body",
        "bigint(array_size(envelopes)) AS event_count",
        "event_index",
        "sent",
        "body_hash",
        js.unescape_numbers("coalesce(get(sent_properties, event_index), '{}')")
        + " AS properties",
    )


def _rules(
    sent_event_id: str, user_id: str, event_type: str, sent_time: str
) -> dict[str, str]:
    """Return a validation predicate per field of the ``sent`` envelope, given its typed values."""
    return {
        "event_id": f"sent.event_id IS NULL OR {sent_event_id} IS NOT NULL",
        "user_id": f"{user_id} != ''",
        "event_type": f"{event_type} IN ({sql_string_list(EVENT_TYPES)})",
        "timestamp": f"sent.timestamp IS NULL OR {sent_time} <= received_at",
        "properties": f"sent.properties IS NULL OR {js.is_object('sent.properties')}",
    }


def _parse_and_validate_events(requests: DataFrame) -> DataFrame:
    """Parse each envelope's fields, apply defaults and list validation errors in ``faults``."""
    sent_time = _event_timestamp_expr(*_TIMESTAMP_EXPRS)
    parsed = derive_columns(
        _explode_events(requests),
        **_TIMESTAMP_EXPRS | _ENVELOPE_FIELD_EXPRS | {"sent_time": sent_time},
    )
    rules = _rules(*_ENVELOPE_FIELD_EXPRS)
    invalid_fields = concat_matching_names(
        {field: f"({rule}) IS NOT TRUE" for field, rule in rules.items()}
    )
    return derive_columns(
        parsed,
        event_id=f"coalesce(sent_event_id, {_DEFAULT_EVENT_ID_EXPR})",
        event_ts="coalesce(sent_time, received_at)",
        faults=f"""
            CASE WHEN event_index IS NULL THEN ''
                 WHEN sent IS NULL THEN 'not_object'
                 ELSE {invalid_fields} END""",
    ).drop("sent", "body_hash", "sent_time", *_TIMESTAMP_EXPRS)
