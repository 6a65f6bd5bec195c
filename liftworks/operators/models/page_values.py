"""Per-page conversion probabilities from a Markov chain of observed page transitions."""

from pyspark.sql import DataFrame

from liftworks.functions.expressions import derive_columns, to_aliased_columns
from liftworks.functions.json_values import extract_field
from liftworks.operators.common.running import (
    NearestNonNull,
    RunningSum,
    with_running_aggregates,
)
from liftworks.operators.models.absorption import (
    LOST,
    WON,
    compute_absorption_probabilities,
)
from liftworks.sources.scratch import store


def count_page_transitions(events: DataFrame) -> DataFrame:
    """Count the transitions from each ``page`` to each ``next_page`` across user paths.

    A path is a user's views with a non-null page, up to their first purchase. Its last view has a
    null ``next_page`` and counts toward ``conversions`` if the user purchased.
    """
    timeline = events.filter("event_type IN ('page_view', 'purchase')").selectExpr(
        "user_id",
        "event_ts",
        "event_type = 'purchase' AS is_purchase",
        "event_id",
        f"if(event_type = 'page_view', {extract_field('properties', 'page')}, NULL) AS page",
    )
    path_step_expr = (
        "if(is_purchase OR page IS NOT NULL, struct(is_purchase, page), NULL)"
    )
    path_views = with_running_aggregates(
        timeline,
        key=["user_id"],
        order=["event_ts", "is_purchase", "event_id"],
        earlier_purchases=RunningSum("int(is_purchase)"),
        next_stop=NearestNonNull(path_step_expr, after=True),
    ).filter("page IS NOT NULL AND earlier_purchases = 0")
    return path_views.groupBy(
        "page", *to_aliased_columns(next_page="next_stop.page")
    ).agg(
        *to_aliased_columns(
            moves="count(*)", conversions="count_if(next_stop.is_purchase)"
        )
    )


def compute_conversion_probabilities(transitions: DataFrame) -> DataFrame:
    """Compute ``views`` and ``conversion_probability`` per page from ``count_page_transitions``."""
    transitions = store(transitions)
    pages = transitions.groupBy("page").agg(*to_aliased_columns(views="sum(moves)"))
    pages = store(derive_columns(pages, state="monotonically_increasing_id()"))
    with_state_ids = transitions.join(pages, "page").join(
        pages.selectExpr("page AS next_page", "state AS target"), "next_page", "left"
    )
    chain = with_state_ids.selectExpr(
        "state",
        f"""stack(2, coalesce(target, {LOST}), double(moves - conversions),
                     bigint({WON}), double(conversions)) AS (target, weight)""",
    )
    probabilities = pages.join(
        compute_absorption_probabilities(chain.filter("weight > 0")), "state"
    )
    return probabilities.selectExpr("page", "views", "chance AS conversion_probability")
