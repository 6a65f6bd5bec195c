"""Exact counts of events and users."""

from pyspark.sql import DataFrame

from liftworks.functions.expressions import to_aliased_columns


def summarize_event_types(events: DataFrame) -> DataFrame:
    """Count events and distinct users per event type."""
    agg_exprs = to_aliased_columns(
        event_count="count(*)", unique_users="count(DISTINCT user_id)"
    )
    return events.groupBy("event_type").agg(*agg_exprs)


def count_events_by_type(events: DataFrame) -> DataFrame:
    """Count events per type, ordered by ``event_type``.

    Unlike ``summarize_event_types``, this reads only one column.
    """
    return (
        events.groupBy("event_type")
        .agg(*to_aliased_columns(events="count(*)"))
        .orderBy("event_type")
    )


def compute_summary_metrics(type_summary: DataFrame) -> DataFrame:
    """Return the total event count and the highest distinct user count of any event type.

    ``unique_users`` is therefore a lower bound on the overall number of distinct users.
    """
    return type_summary.selectExpr(
        "coalesce(sum(event_count), 0) AS total_events",
        "coalesce(max(unique_users), 0) AS unique_users",
    )
