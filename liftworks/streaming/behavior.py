"""Stateful streaming aggregations for user journeys, the funnel and hourly traffic.

The cost of a micro-batch scales with its active users, not with the total number of users seen.
"""

from pyspark.sql import DataFrame

from liftworks.functions.expressions import derive_columns, to_aliased_columns
from liftworks.functions.utc import utc_hour
from liftworks.operators.behavior.funnels import (
    IS_FUNNEL_EVENT,
    build_event_type_funnel,
)
from liftworks.operators.behavior.journeys import user_journeys
from liftworks.plans.incremental import get_journey_table
from liftworks.sources import schemas
from liftworks.sources.tables import UpsertTable, VersionedTable
from liftworks.streaming.runner import LiveTable, StreamRun, group_and_mark_new


def track_journeys(events: DataFrame, run: StreamRun) -> LiveTable:
    """Upsert the journeys of each batch's active users into ``user_journeys``."""
    table = get_journey_table(events.sparkSession, run.output)
    return run.start_exactly_once(user_journeys(events), table.upsert, table)


def track_funnel(events: DataFrame, run: StreamRun) -> LiveTable:
    """Update ``funnel`` after each batch, adding users who reached a step for the first time."""
    table = VersionedTable(events.sparkSession, f"{run.output}/funnel", schemas.FUNNEL)
    user_steps = group_and_mark_new(
        events.filter(IS_FUNNEL_EVENT), ["user_id", "event_type"]
    )

    def read_step_counts() -> DataFrame:
        return table.read().selectExpr(
            "step AS event_type", "users_reached AS unique_users"
        )

    def update_funnel(batch_df: DataFrame, version: int) -> None:
        deltas = batch_df.filter("is_new").selectExpr(
            "event_type", "1L AS unique_users"
        )
        table.replace(
            build_event_type_funnel(deltas.union(read_step_counts())), version
        )

    if table.version() is None:
        table.replace(build_event_type_funnel(read_step_counts()), version=0)
    return run.start_exactly_once(user_steps, update_funnel, table)


def track_hours(events: DataFrame, run: StreamRun) -> LiveTable:
    """Upsert event counts and exact distinct user counts for changed hours into ``hourly_events``.

    Streaming aggregations do not support exact distinct counts. Instead, the state holds one group
    per hour, event type and user to detect new users, and one per hour and type to count events.
    """
    key = ["hour_start", "event_type"]
    schema = "hour_start timestamp, event_type string, event_count bigint, unique_users bigint"
    table = UpsertTable(events.sparkSession, f"{run.output}/hourly_events", schema, key)
    exploded = derive_columns(
        events, hour_start=utc_hour("event_ts"), who="explode(array(user_id, NULL))"
    )
    groups = group_and_mark_new(exploded, [*key, "who"], events="count(*)")

    def upsert_hourly_counts(batch_df: DataFrame, version: int) -> None:
        hourly_counts = batch_df.groupBy(*key).agg(
            *to_aliased_columns(
                event_count="sum(events) FILTER (WHERE who IS NULL)",
                new_users="count_if(who IS NOT NULL AND is_new)",
            )
        )
        updates = hourly_counts.join(
            table.read().drop("event_count"), key, "left"
        ).selectExpr(
            *key, "event_count", "coalesce(unique_users, 0) + new_users AS unique_users"
        )
        table.upsert(updates, version)

    return run.start_exactly_once(groups, upsert_hourly_counts, table)
