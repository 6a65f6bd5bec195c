"""Conversion funnels from page view to signup to purchase.

Except in ``ordered_funnel``, a user counts toward a step if they have any event of that type,
regardless of order or earlier steps. Rates can therefore exceed 100%, which suggests broken tracking.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftworks.functions.expressions import (
    derive_columns,
    to_aliased_columns,
    concat_matching_names,
    sql_string_list,
)
from liftworks.functions.json_values import extract_field
from liftworks.functions.utc import SECONDS_PER_HOUR, utc_date, within_seconds
from liftworks.operators.behavior.journeys import compute_step_flags
from liftworks.operators.common.running import NearestNonNull, with_running_aggregates
from liftworks.vocabulary import FUNNEL_STEPS, SEGMENT_DIMENSIONS

IS_FUNNEL_EVENT = f"event_type IN ({sql_string_list(FUNNEL_STEPS)})"


def count_users_by_step(step_flags: DataFrame, *group_cols: str) -> DataFrame:
    """Count users with each ``reached_*`` flag per group, in columns named after the steps."""
    count_exprs = {step: f"count_if(reached_{step})" for step in FUNNEL_STEPS}
    return step_flags.groupBy(*group_cols).agg(
        *to_aliased_columns(group_users="count(*)", **count_exprs)
    )


def _unpivot_steps(step_counts: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot counts to one row per step, including the first and previous steps' user counts."""
    prev_step_exprs = ["bigint(NULL)", *FUNNEL_STEPS]
    step_structs = ", ".join(
        f"""named_struct('step', '{step}', 'step_order', {index + 1}, 'users_reached', {step},
                         'total_users', {FUNNEL_STEPS[0]}, 'prev_step_users', {prev_step_exprs[index]})"""
        for index, step in enumerate(FUNNEL_STEPS)
    )
    return step_counts.selectExpr(*id_cols, f"inline(array({step_structs}))")


def _percent_of(denominator: str) -> str:
    return f"try_divide(100 * users_reached, {denominator})"


def build_mart_funnel(step_counts: DataFrame) -> DataFrame:
    """Build the three-step funnel from ungrouped ``count_users_by_step`` output.

    A conversion rate is null if its denominator is zero or null.
    """
    return (
        _unpivot_steps(step_counts)
        .selectExpr(
            "step",
            "step_order",
            "users_reached",
            "total_users",
            f"round({_percent_of('total_users')}, 2) AS conversion_rate_pct",
            "prev_step_users",
            f"round({_percent_of('prev_step_users')}, 2) AS step_conversion_rate_pct",
        )
        .orderBy("step_order")
    )


def build_event_funnel(events: DataFrame) -> DataFrame:
    """Build the mart funnel directly from events."""
    return build_mart_funnel(
        count_users_by_step(compute_step_flags(events.filter(IS_FUNNEL_EVENT)))
    )


def build_event_type_funnel(type_summary: DataFrame) -> DataFrame:
    """Build the mart funnel by summing ``unique_users`` per ``event_type``."""
    agg_exprs = {
        step: f"coalesce(sum(unique_users) FILTER (WHERE event_type = '{step}'), 0)"
        for step in FUNNEL_STEPS
    }
    return build_mart_funnel(type_summary.agg(*to_aliased_columns(**agg_exprs)))


def build_dashboard_funnel(funnel: DataFrame) -> DataFrame:
    """Format a mart funnel for the dashboard, with no null values.

    Returns no rows if there are no page views. Null step conversion rates default to 100 for the
    first step and 0 otherwise.
    """
    return funnel.filter("total_users > 0").selectExpr(
        "step",
        "step_order",
        "users_reached AS users",
        "conversion_rate_pct",
        "coalesce(step_conversion_rate_pct, if(step_order = 1, 100D, 0D))"
        " AS step_conversion_rate_pct",
    )


def ordered_funnel(events: DataFrame, window_hours: int = 168) -> DataFrame:
    """Count users who view, sign up and purchase in order, within ``window_hours`` of the view.

    The shortest path through a signup uses the latest preceding view and the earliest following
    purchase, so no self-join is needed. Events with equal timestamps count as being in order.
    """
    step_events = events.filter(IS_FUNNEL_EVENT).selectExpr(
        "user_id",
        "event_ts",
        f"array_position(array({sql_string_list(FUNNEL_STEPS)}), event_type) AS step",
    )
    # Duplicate events are interchangeable, so the input partition ID is a sufficient tiebreaker.
    conversion_paths = with_running_aggregates(
        derive_columns(step_events, copy="spark_partition_id()"),
        key=["user_id"],
        order=["event_ts", "step", "copy"],
        viewed_at=NearestNonNull("if(step = 1, event_ts, NULL)"),
        purchased_at=NearestNonNull("if(step = 3, event_ts, NULL)", after=True),
    )
    window_seconds = window_hours * SECONDS_PER_HOUR
    step_flags = conversion_paths.groupBy("user_id").agg(
        *to_aliased_columns(
            reached_page_view="bool_or(step = 1)",
            reached_signup=(
                f"bool_or(step = 2 AND {within_seconds('viewed_at', 'event_ts', window_seconds)})"
            ),
            reached_purchase=(
                f"bool_or(step = 2 AND {within_seconds('viewed_at', 'purchased_at', window_seconds)})"
            ),
        )
    )
    return _unpivot_steps(count_users_by_step(step_flags)).selectExpr(
        "step",
        "step_order",
        "users_reached AS users",
        f"{_percent_of('total_users')} AS conversion_rate_pct",
    )


def build_daily_funnel(events: DataFrame) -> DataFrame:
    """Build a funnel per UTC date with events, flagging steps with more users than the prior step."""
    step_flags = compute_step_flags(
        derive_columns(events, event_date=utc_date("event_ts")), "event_date"
    )
    return _unpivot_steps(
        count_users_by_step(step_flags, "event_date"), "event_date"
    ).selectExpr(
        "event_date",
        "step",
        "step_order",
        "users_reached",
        "prev_step_users AS prev_users",
        "coalesce(users_reached > prev_step_users, false) AS is_violation",
    )


def build_variant_funnels(events: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Build a funnel per variant. ``enrolments`` must have one row per experiment and user."""
    step_flags = enrolments.join(
        compute_step_flags(events.filter(IS_FUNNEL_EVENT)), "user_id", "left"
    )
    step_counts = count_users_by_step(step_flags, "experiment_id", "variant")
    return _unpivot_steps(
        step_counts, "experiment_id", "variant", "group_users"
    ).selectExpr(
        "experiment_id",
        "variant",
        "step",
        "step_order",
        "group_users AS assigned_users",
        "users_reached",
        f"{_percent_of('prev_step_users')} AS step_conversion_rate_pct",
    )


def build_segment_funnels(
    events: DataFrame,
    profiles: DataFrame,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
) -> DataFrame:
    """Compute funnel counts for every grouping set of ``dimensions``, labeled by ``grouped_by``.

    Counts are pre-aggregated at the finest grain so that the cube does not replicate each user row
    for every grouping set.
    """
    segment_counts = count_users_by_step(
        compute_step_flags(events).join(profiles, "user_id", "left"), *dimensions
    )
    agg_exprs = to_aliased_columns(
        grouped_by=concat_matching_names(
            {name: f"grouping({name}) = 0" for name in dimensions}
        ),
        users="sum(group_users)",
        viewers="sum(page_view)",
        signups="sum(signup)",
        purchasers="sum(purchase)",
    )
    cube = segment_counts.cube(*dimensions).agg(*agg_exprs)
    return cube.select(
        "grouped_by", *dimensions, "users", "viewers", "signups", "purchasers"
    )


def build_landing_page_funnels(events: DataFrame) -> DataFrame:
    """Group users by first page viewed and count those who sign up or purchase at any time."""
    view_expr = (
        "if(event_type = 'page_view', struct(event_ts, event_id, properties), NULL)"
    )
    users = (
        events.filter(IS_FUNNEL_EVENT)
        .selectExpr("user_id", "event_type", f"{view_expr} AS view")
        .groupBy("user_id")
        .agg(
            *to_aliased_columns(
                landing="min(view)",
                signed_up="bool_or(event_type = 'signup')",
                purchased="bool_or(event_type = 'purchase')",
            )
        )
    )
    agg_exprs = to_aliased_columns(
        users="count(*)",
        signups="count_if(signed_up)",
        purchasers="count_if(purchased)",
    )
    return (
        users.filter("landing IS NOT NULL")
        .groupBy(
            *to_aliased_columns(
                landing_page=extract_field("landing.properties", "page")
            )
        )
        .agg(*agg_exprs)
        .selectExpr("*", "purchasers / users AS conversion_rate")
    )
