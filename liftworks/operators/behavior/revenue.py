"""Revenue attribution and totals. Negative amounts are included; invalid or missing ones are not."""

from pyspark.sql import DataFrame

from liftworks.functions.expressions import derive_columns, to_aliased_columns
from liftworks.functions.json_values import extract_field
from liftworks.functions.utc import utc_date
from liftworks.operators.behavior.staging import with_purchase_details
from liftworks.operators.common.running import NearestNonNull, with_running_aggregates


def last_click_attribution(events: DataFrame) -> DataFrame:
    """Attribute each purchase to the target of the user's latest click at or before the purchase."""
    clicks_and_purchases = events.filter(
        "event_type IN ('click', 'purchase')"
    ).selectExpr("*", "event_type = 'purchase' AS is_purchase")
    purchases = with_running_aggregates(
        clicks_and_purchases,
        key=["user_id"],
        order=["event_ts", "is_purchase", "event_id"],
        click=NearestNonNull("if(is_purchase, NULL, coalesce(properties, '{}'))"),
    ).filter("is_purchase")
    group_cols = to_aliased_columns(
        has_click="click IS NOT NULL", click_target=extract_field("click", "target")
    )
    return (
        with_purchase_details(purchases)
        .groupBy(*group_cols)
        .agg(
            *to_aliased_columns(
                purchases="count(*)",
                buyers="count(DISTINCT user_id)",
                revenue="coalesce(sum(amount), 0)",
            )
        )
    )


def daily_plan_revenue(events: DataFrame) -> DataFrame:
    """Compute daily purchases, first-time buyers, revenue and cumulative revenue for each plan."""
    purchases = derive_columns(
        with_purchase_details(events.filter("event_type = 'purchase'")),
        event_date=utc_date("event_ts"),
        purchase_plan="plan",
    )
    first_purchases = (
        purchases.groupBy("user_id")
        .agg(
            *to_aliased_columns(
                first="min(struct(event_ts, event_id, event_date, purchase_plan))"
            )
        )
        .selectExpr("first.event_date", "first.purchase_plan", "true AS is_new_buyer")
    )
    daily_totals = (
        purchases.selectExpr(
            "event_date", "purchase_plan", "false AS is_new_buyer", "amount"
        )
        .unionByName(first_purchases, allowMissingColumns=True)
        .groupBy("event_date", "purchase_plan")
        .agg(
            *to_aliased_columns(
                purchases="count_if(NOT is_new_buyer)",
                new_buyers="count_if(is_new_buyer)",
                revenue="coalesce(sum(amount), 0)",
            )
        )
    )
    return derive_columns(
        daily_totals,
        running_revenue="sum(revenue) OVER (PARTITION BY purchase_plan ORDER BY event_date)",
    )
