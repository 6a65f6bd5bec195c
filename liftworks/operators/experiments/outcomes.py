"""Derive experiment assignments and their outcomes from the event log.

There are two counting methods. The standard analysis counts *assignments*: a user assigned twice
counts twice, null IDs form their own groups, and any purchase converts, even before assignment.
*Enrolments* count a user once per experiment, in the variant of their first complete assignment.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from liftworks.functions.expressions import derive_columns, to_aliased_columns, text
from liftworks.functions.json_values import extract_fields
from liftworks.functions.utc import SECONDS_PER_HOUR, within_seconds
from liftworks.operators.behavior.staging import with_purchase_details
from liftworks.operators.common.running import (
    NearestNonNull,
    RunningSum,
    with_running_aggregates,
)
from liftworks.operators.common.skew import will_auto_broadcast, salted_join

ARM_KEYS = ("experiment_id", "variant")

IS_ASSIGNMENT = "event_type = 'experiment_assignment'"
IS_ASSIGNMENT_OR_PURCHASE = "event_type IN ('experiment_assignment', 'purchase')"

_CONVERSION_RATE = "round(conversions / users, 6) AS conversion_rate"
_NEXT_PURCHASE = NearestNonNull(
    "if(event_type = 'purchase', event_ts, NULL)", after=True
)


def extract_assignments(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Return assignment events with their logged experiment and variant, null if absent."""
    return events.filter(IS_ASSIGNMENT).selectExpr(
        "event_id",
        extract_fields("properties", *ARM_KEYS),
        "user_id",
        "event_ts AS assigned_at",
        *extra_cols,
    )


def get_enrolments(assignments: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each user's earliest complete assignment per experiment; ties use the lowest event ID."""
    fields = ", ".join(["assigned_at", "event_id", "variant", *extra_cols])
    return (
        assignments.filter("experiment_id IS NOT NULL AND variant IS NOT NULL")
        .groupBy("experiment_id", "user_id")
        .agg(*to_aliased_columns(first=f"min(struct({fields}))"))
        .select("experiment_id", "user_id", "first.*")
        .drop("event_id")
    )


def get_converted_users(
    events: DataFrame, conversion_event: str = "purchase"
) -> DataFrame:
    """Return the distinct users with a conversion event, flagged as ``is_converted``."""
    users = (
        events.filter(f"event_type = {text(conversion_event)}")
        .select("user_id")
        .distinct()
    )
    return derive_columns(users, is_converted="true")


def join_user_facts(events: DataFrame, user_facts: DataFrame) -> DataFrame:
    """Left-join unparsed assignment events to ``user_facts``, which has one row per user."""
    return salted_join(
        events.filter(IS_ASSIGNMENT), user_facts, ["user_id"], spread_by="event_id"
    )


def get_assignment_outcomes(events: DataFrame, journeys: DataFrame) -> DataFrame:
    """Return each assignment with its user's purchase outcome."""
    outcome_cols = ["first_purchase_amount", "first_purchase_at"]
    joined = join_user_facts(
        events, journeys.filter("is_converted").select("user_id", *outcome_cols)
    )
    return extract_assignments(
        joined, "first_purchase_at IS NOT NULL AS is_converted", *outcome_cols
    )


def flag_converted_assignments(
    events: DataFrame, conversion_event: str = "purchase"
) -> DataFrame:
    """Return each assignment with an ``is_converted`` flag for its user."""
    joined = join_user_facts(events, get_converted_users(events, conversion_event))
    return extract_assignments(joined, "is_converted IS NOT NULL AS is_converted")


def aggregate_by_arm(
    events: DataFrame,
    user_facts: DataFrame,
    group_cols: Sequence[str] = (),
    **metrics: str,
) -> DataFrame:
    """Count assignments as ``users`` and ``conversions`` per arm, given one fact row per user.

    If ``user_facts`` is too large to broadcast, assignments are pre-aggregated by user before the
    join, reducing a shared user ID to one row per arm. Otherwise they are grouped by the raw
    ``properties`` string, so JSON is parsed once per group instead of once per event.
    """
    metrics = {"users": "1", "conversions": "if(is_converted, 1, 0)", **metrics}
    weighted_sums = to_aliased_columns(
        **{name: f"sum(times * {expr})" for name, expr in metrics.items()}
    )
    arm_expr = extract_fields("properties", *ARM_KEYS)
    assignments = events.filter(IS_ASSIGNMENT)
    if not will_auto_broadcast(user_facts):
        key = ["user_id", *(name for name in group_cols if name in events.columns)]
        per_user = (
            assignments.selectExpr(arm_expr, *key)
            .groupBy(*ARM_KEYS, *key)
            .agg(*to_aliased_columns(times="count(*)"))
        )
        return (
            per_user.join(user_facts, "user_id", "left")
            .groupBy(*ARM_KEYS, *group_cols)
            .agg(*weighted_sums)
        )
    joined = derive_columns(assignments, times="1L").join(user_facts, "user_id", "left")
    return (
        joined.groupBy("properties", *group_cols)
        .agg(*weighted_sums)
        .selectExpr(arm_expr, *group_cols, *metrics)
        .groupBy(*ARM_KEYS, *group_cols)
        .agg(*to_aliased_columns(**{name: f"sum({name})" for name in metrics}))
    )


def compute_arm_counts(
    events: DataFrame, conversion_event: str = "purchase"
) -> DataFrame:
    """Count total and converted assignments per arm, the inputs to a significance test."""
    arms = aggregate_by_arm(events, get_converted_users(events, conversion_event))
    return arms.selectExpr("*", _CONVERSION_RATE)


def compute_arm_results(events: DataFrame, journeys: DataFrame) -> DataFrame:
    """Return ``compute_arm_counts`` metrics from journeys, plus converters' mean minimum purchase."""
    arms = aggregate_by_arm(
        events,
        journeys.filter("is_converted"),
        revenue="first_purchase_amount",
        with_amount="if(first_purchase_amount IS NULL, 0, 1)",
    )
    avg_revenue_expr = "coalesce(try_divide(revenue, with_amount), 0) AS avg_revenue"
    return arms.selectExpr(
        *ARM_KEYS, "users", "conversions", _CONVERSION_RATE, avg_revenue_expr
    )


def sort_by_arm(arms: DataFrame) -> DataFrame:
    """Sort by experiment, then variant, nulls last."""
    return arms.orderBy(*map(asc_nulls_last, ARM_KEYS))


def with_rate_index(arms: DataFrame) -> DataFrame:
    """Express each arm's conversion rate as a percentage of its experiment's best; 0 if that is 0."""
    rates = arms.selectExpr(
        *ARM_KEYS,
        "conversion_rate",
        "max(conversion_rate) OVER (PARTITION BY experiment_id) AS best_rate",
    )
    return derive_columns(
        rates, pct_of_best="100 * coalesce(try_divide(conversion_rate, best_rate), 0)"
    )


def _build_assignment_timeline(
    events: DataFrame, **aggs: NearestNonNull | RunningSum
) -> DataFrame:
    """Return assignments with running aggregates of the user's purchases, which sort last on ties."""
    timeline_events = with_purchase_details(events.filter(IS_ASSIGNMENT_OR_PURCHASE))
    aggregated = with_running_aggregates(
        timeline_events.select(
            "event_id", "user_id", "event_type", "event_ts", "properties", "amount"
        ),
        key=["user_id"],
        order=["event_ts", "event_type", "event_id"],
        **aggs,
    )
    return extract_assignments(aggregated, *aggs)


def compute_enrolment_revenue(events: DataFrame) -> DataFrame:
    """Return each enrolment with the user's total ``revenue`` at or after assignment."""
    return get_enrolments(
        _build_assignment_timeline(events, revenue=RunningSum("amount", after=True)),
        "revenue",
    )


def get_enrolment_conversions(events: DataFrame) -> DataFrame:
    """Return each enrolment with ``converted_at``, the first purchase time at or after assignment."""
    return get_enrolments(
        _build_assignment_timeline(events, converted_at=_NEXT_PURCHASE), "converted_at"
    )


def get_conversions_within_window(
    events: DataFrame, window_hours: int = 168
) -> DataFrame:
    """Return assignments followed by a purchase within the window, with the earliest purchase time."""
    return (
        _build_assignment_timeline(events, converted_at=_NEXT_PURCHASE)
        .filter(
            within_seconds(
                "assigned_at", "converted_at", window_hours * SECONDS_PER_HOUR
            )
        )
        .select("event_id", "user_id", *ARM_KEYS, "assigned_at", "converted_at")
    )
