"""Bulk loads of typed events, which skip validation except for null checks on required columns."""

from pyspark.sql import DataFrame

from liftworks.functions.expressions import (
    derive_columns,
    to_aliased_columns,
    concat_matching_names,
)
from liftworks.operators.common.keys import prefilter_by_batch_keys, deduplicate_by_key
from liftworks.operators.common.skew import salted_join
from liftworks.sources.schemas import EVENT_COLUMNS
from liftworks.vocabulary import REQUIRED_EVENT_COLUMNS

ARRIVAL_ORDER = ("arrival_no",)

IS_COMPLETE = (
    "(" + " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_EVENT_COLUMNS) + ")"
)

_PAYLOAD_COLUMNS = ("user_id", "event_type", "event_ts", "properties")


def get_valid_events(loads: DataFrame) -> DataFrame:
    """Return complete rows as events, defaulting null properties to ``{}``. IDs may repeat."""
    return _with_default_properties(loads.filter(IS_COMPLETE)).select(
        "arrival_no", *EVENT_COLUMNS
    )


def get_rejected_rows(loads: DataFrame) -> DataFrame:
    """Return incomplete rows, listing their null required columns in ``missing_columns``."""
    missing_expr = concat_matching_names(
        {name: f"{name} IS NULL" for name in REQUIRED_EVENT_COLUMNS}
    )
    return derive_columns(
        loads.filter(f"NOT {IS_COMPLETE}"), missing_columns=missing_expr
    )


def build_load_receipts(loads: DataFrame, existing_events: DataFrame) -> DataFrame:
    """Count the submitted, inserted, skipped and incomplete rows of each load.

    The first complete row per event ID counts as inserted, unless the ID is in ``existing_events``.
    """
    complete_rows = loads.filter(IS_COMPLETE)
    new_events = (
        complete_rows.groupBy("event_id")
        .agg(*to_aliased_columns(load_id="min_by(load_id, arrival_no)"))
        .join(
            prefilter_by_batch_keys(existing_events, complete_rows, ["event_id"]),
            "event_id",
            "left_anti",
        )
    )
    inserted_counts = new_events.groupBy("load_id").agg(
        *to_aliased_columns(won="count(*)")
    )
    submitted_counts = loads.groupBy("load_id").agg(
        *to_aliased_columns(
            submitted="count(*)", incomplete=f"count_if(NOT {IS_COMPLETE})"
        )
    )
    return submitted_counts.join(inserted_counts, "load_id", "left").selectExpr(
        "load_id",
        "submitted",
        "coalesce(won, 0) AS inserted",
        "submitted - coalesce(won, 0) AS skipped",
        "incomplete",
    )


def count_by_event_type(loads: DataFrame) -> DataFrame:
    """Count rows per load and event type, before any are rejected or deduplicated."""
    return loads.groupBy("load_id", "event_type").agg(
        *to_aliased_columns(events="count(*)")
    )


def find_payload_conflicts(loads: DataFrame, existing_events: DataFrame) -> DataFrame:
    """Find duplicates whose payload differs from the retained event, listing the differing columns.

    ``kept_arrival_no`` is null when the retained event was already stored.
    """
    events = get_valid_events(loads)
    existing = _with_default_properties(
        prefilter_by_batch_keys(existing_events, events, ["event_id"])
    )
    candidates = events.unionByName(
        existing.select(*EVENT_COLUMNS), allowMissingColumns=True
    )
    deduplicated = deduplicate_by_key(
        candidates, ["event_id"], ["arrival_no NULLS FIRST"]
    ).selectExpr(
        "event_id",
        "arrival_no AS kept_arrival_no",
        f"struct({', '.join(_PAYLOAD_COLUMNS)}) AS kept",
    )
    diff_expr = concat_matching_names(
        {name: f"{name} != kept.{name}" for name in _PAYLOAD_COLUMNS}
    )
    compared = salted_join(
        events, deduplicated, ["event_id"], spread_by="arrival_no"
    ).selectExpr(
        "arrival_no", "event_id", "kept_arrival_no", f"{diff_expr} AS differing"
    )
    return compared.filter("differing != ''")


def _with_default_properties(events: DataFrame) -> DataFrame:
    return derive_columns(events, properties="coalesce(properties, '{}')")
