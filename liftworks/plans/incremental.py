"""Incremental tables that merge only the events appended since their last run.

Each table uses the version number of the event table it reflects. Its data and checkpoint are
therefore committed atomically, so every event is merged exactly once.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from liftworks.operators.behavior.estimates import (
    daily_sketches,
    merge_sketches,
    rolling_users,
)
from liftworks.operators.behavior.journeys import merge_journeys, user_journeys
from liftworks.operators.common.keys import prefilter_by_batch_keys
from liftworks.plans.outputs import publish, warn_about
from liftworks.session import materialize
from liftworks.sources import schemas
from liftworks.sources.event_table import EventTable
from liftworks.sources.tables import UpsertTable

log = logging.getLogger(__name__)


def get_journey_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the incrementally updated user journey mart at ``output/user_journeys``."""
    return UpsertTable(
        spark, f"{output}/user_journeys", schemas.USER_JOURNEYS, ["user_id"]
    )


def update_journeys(events: EventTable, output: str) -> UpsertTable:
    """Update the table from ``get_journey_table``, upserting only users with new events."""
    return _upsert_new_events(
        get_journey_table(events.spark, output), events, user_journeys, merge_journeys
    )


def update_daily_sketches(events: EventTable, output: str) -> UpsertTable:
    """Update ``output/daily_sketches``, merging late-arriving events into their event date."""
    key = ["event_type", "event_date"]
    sketches = UpsertTable(
        events.spark, f"{output}/daily_sketches", schemas.DAILY_SKETCHES, key
    )
    return _upsert_new_events(sketches, events, daily_sketches, merge_sketches)


def check_daily_sketches(
    sketches: DataFrame, events: DataFrame, output: str
) -> DataFrame:
    """Reconcile stored sketches against a full rebuild from ``events`` and return the mismatches.

    Event counts must match exactly. User counts have a tolerance of 5% or 2, whichever is larger.
    Mismatches are logged and written to ``output/sketch_differences``.
    """
    key = ["event_type", "event_date"]
    stored, rebuilt = (
        rolling_users(df).unpivot(key, None, "figure", name)
        for name, df in (("stored", sketches), ("rebuilt", daily_sketches(events)))
    )
    tolerance = "if(figure = 'event_count', 0, greatest(0.05 * rebuilt, 2))"
    joined = stored.join(rebuilt, [*key, "figure"], "full")
    mismatches = joined.filter(f"(abs(stored - rebuilt) <= {tolerance}) IS NOT TRUE")
    differences = publish(mismatches, output, "sketch_differences")
    warn_about(differences, log, "stored figure differs from a rebuild")
    return differences


def _upsert_new_events(
    target: UpsertTable,
    events: EventTable,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> UpsertTable:
    target_version = target.version()
    source_version = events.version() or 0
    if target_version is None:
        target.replace(aggregate_fn(events.read(source_version)), source_version)
    elif target_version > source_version:
        raise ValueError(
            f"{target.location.path} was not built from {events.location.path}"
        )
    elif target_version < source_version:
        updates = materialize(
            aggregate_fn(events.changes(target_version, source_version))
        )
        matched = prefilter_by_batch_keys(target.read(), updates, target.key).join(
            updates, target.key, "left_semi"
        )
        target.upsert(merge_fn(matched, updates), source_version)
    return target
