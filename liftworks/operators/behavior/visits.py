"""User behavior over time: sessionization, weekly retention and time between funnel steps."""

from pyspark.sql import DataFrame

from liftworks.functions import utc
from liftworks.functions.expressions import derive_columns, to_aliased_columns
from liftworks.functions.json_values import extract_field
from liftworks.operators.behavior.funnels import IS_FUNNEL_EVENT
from liftworks.operators.common.quantiles import exact_quantiles


def sessionize_events(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each user's events into sessions wherever inactivity exceeds ``gap_minutes``.

    Events in the same ``gap_minutes``-long period always share a session. They are pre-aggregated
    before the shuffle, so even a shared user ID sends only one row per period to the window.
    """
    gap_seconds = gap_minutes * 60
    page_view_expr = (
        "if(event_type = 'page_view', struct(event_ts, event_id, properties), NULL)"
    )
    periods = (
        events.selectExpr(
            "user_id",
            f"{utc.period_number('event_ts', gap_seconds)} AS period",
            "event_ts",
            "event_type = 'purchase' AS is_purchase",
            f"{page_view_expr} AS view",
        )
        .groupBy("user_id", "period")
        .agg(
            *to_aliased_columns(
                started_at="min(event_ts)",
                ended_at="max(event_ts)",
                events="count(*)",
                page_views="count(view)",
                first_view="min(view)",
                has_purchase="bool_or(is_purchase)",
            )
        )
    )
    user_window = "OVER (PARTITION BY user_id ORDER BY period)"
    is_same_session = utc.within_seconds(
        f"lag(ended_at) {user_window}", "started_at", gap_seconds
    )
    flagged_periods = derive_columns(periods, is_start=f"if({is_same_session}, 0, 1)")
    sessions = (
        derive_columns(flagged_periods, session_no=f"sum(is_start) {user_window}")
        .groupBy("user_id", "session_no")
        .agg(
            *to_aliased_columns(
                started_at="min(started_at)",
                ended_at="max(ended_at)",
                events="sum(events)",
                page_views="sum(page_views)",
                landing_page="min(first_view).properties",
                has_purchase="bool_or(has_purchase)",
            )
        )
    )
    return derive_columns(sessions, landing_page=extract_field("landing_page", "page"))


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute retention and cumulative converted users by first active week and week offset."""
    active_weeks = events.groupBy(
        "user_id", *to_aliased_columns(week=utc.utc_week("event_ts"))
    ).agg(*to_aliased_columns(purchased="bool_or(event_type = 'purchase')"))
    cohort_activity = derive_columns(
        active_weeks,
        cohort_week="min(week) OVER (PARTITION BY user_id)",
        conversion_week="min(if(purchased, week, NULL)) OVER (PARTITION BY user_id)",
    )
    week_offset = to_aliased_columns(
        week_offset="int(datediff(week, cohort_week) div 7)"
    )
    weekly_counts = cohort_activity.groupBy("cohort_week", *week_offset).agg(
        *to_aliased_columns(
            active_users="count(*)", newly_converted="count_if(week = conversion_week)"
        )
    )
    cohort_window = "OVER (PARTITION BY cohort_week ORDER BY week_offset)"
    return weekly_counts.selectExpr(
        "cohort_week",
        "week_offset",
        f"first(active_users) {cohort_window} AS cohort_users",
        "active_users",
        f"active_users / first(active_users) {cohort_window} AS retention_rate",
        f"sum(newly_converted) {cohort_window} AS converted_users",
    )


def compute_time_between_steps(events: DataFrame) -> DataFrame:
    """Compute the mean, median and p90 time between funnel steps for each signup source.

    Uses each step's first event. Users with the steps reversed are excluded from that transition.
    """
    signup_expr = (
        "if(event_type = 'signup', struct(event_ts, event_id, properties), NULL)"
    )
    users = (
        events.filter(IS_FUNNEL_EVENT)
        .selectExpr("user_id", "event_type", "event_ts", f"{signup_expr} AS signup")
        .groupBy("user_id")
        .agg(
            *to_aliased_columns(
                viewed_at="min(if(event_type = 'page_view', event_ts, NULL))",
                signup="min(signup)",
                purchased_at="min(if(event_type = 'purchase', event_ts, NULL))",
            )
        )
        .filter("signup IS NOT NULL")
    )
    micros_to_signup = utc.micros_between("viewed_at", "signup.event_ts")
    micros_to_purchase = utc.micros_between("signup.event_ts", "purchased_at")
    durations = derive_columns(
        users, signup_source=extract_field("signup.properties", "source")
    ).selectExpr(
        "signup_source",
        f"""stack(2, 'page_view_to_signup', {micros_to_signup} / {utc.MICROS_PER_SECOND},
                     'signup_to_purchase', {micros_to_purchase} / {utc.MICROS_PER_SECOND})
            AS (transition, seconds)""",
    )
    summary = exact_quantiles(
        durations.filter("seconds >= 0"),
        ["signup_source", "transition"],
        "seconds",
        median_seconds=0.5,
        p90_seconds=0.9,
    )
    return summary.withColumnsRenamed({"count": "users", "mean": "mean_seconds"})
