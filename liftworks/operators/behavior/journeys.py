"""User journeys: one row per user with the first timestamp of each step and event counts."""

from pyspark.sql import DataFrame

from liftworks.functions.expressions import to_aliased_columns
from liftworks.operators.behavior.staging import with_purchase_details
from liftworks.vocabulary import FUNNEL_STEPS


def _first_event_time_measure(event_type: str) -> tuple[str, str]:
    return "min", f"if(event_type = '{event_type}', event_ts, NULL)"


def _event_count_measure(event_type: str) -> tuple[str, str]:
    return "sum", f"if(event_type = '{event_type}', 1, 0)"


# Every measure is a min or a sum, so partial journeys can be merged with the same aggregate function.
_MEASURES = {
    "first_page_view_at": _first_event_time_measure("page_view"),
    "first_signup_at": _first_event_time_measure("signup"),
    "first_purchase_at": _first_event_time_measure("purchase"),
    "page_view_count": _event_count_measure("page_view"),
    "click_count": _event_count_measure("click"),
    "signup_count": _event_count_measure("signup"),
    "purchase_count": _event_count_measure("purchase"),
    "first_purchase_plan": ("min", "plan"),
    "first_purchase_amount": ("min", "amount"),
    "assigned_at": _first_event_time_measure("experiment_assignment"),
    "total_events": ("sum", "1"),
}


def user_journeys(events: DataFrame) -> DataFrame:
    """Aggregate batch or streaming events into one journey per user.

    ``first_purchase_plan`` and ``first_purchase_amount`` are independent minimums: buying "pro" at
    99 and then "starter" at 29 gives "pro" and 29. ``assigned_at`` is the earliest assignment
    across all experiments.
    """
    agg_exprs = {
        name: f"{agg_func}({expr})" for name, (agg_func, expr) in _MEASURES.items()
    }
    enriched_events = with_purchase_details(events)
    journeys = _aggregate_journeys(enriched_events, agg_exprs)
    if events.isStreaming:
        return journeys
    # Spark uses SortAggregate instead of HashAggregate for min() on strings, so aggregate the plan
    # separately to sort only the purchases.
    purchases = enriched_events.filter("event_type = 'purchase'")
    plans = purchases.groupBy("user_id").agg(
        *to_aliased_columns(first_purchase_plan="min(plan)")
    )
    joined = journeys.drop("first_purchase_plan").join(plans, "user_id", "left")
    return joined.select(*journeys.columns)


def merge_journeys(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge partial journeys built from disjoint sets of events into one journey per user."""
    agg_exprs = {
        name: f"{agg_func}({name})" for name, (agg_func, _) in _MEASURES.items()
    }
    return _aggregate_journeys(earlier.unionByName(later), agg_exprs)


def _aggregate_journeys(df: DataFrame, agg_exprs: dict[str, str]) -> DataFrame:
    flag_exprs = [
        f"first_{step}_at IS NOT NULL AS reached_{step}" for step in FUNNEL_STEPS
    ]
    journeys = df.groupBy("user_id").agg(*to_aliased_columns(**agg_exprs))
    return journeys.selectExpr(
        "*", *flag_exprs, "first_purchase_at IS NOT NULL AS is_converted"
    )


def compute_step_flags(events: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``reached_*`` flags per group and user without reading timestamps or properties."""
    flag_exprs = {
        f"reached_{step}": f"bool_or(event_type = '{step}')" for step in FUNNEL_STEPS
    }
    return events.groupBy(*group_cols, "user_id").agg(*to_aliased_columns(**flag_exprs))
