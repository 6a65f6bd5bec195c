"""Typed access to the free-form ``properties`` of events."""

from pyspark.sql import DataFrame

from liftworks.functions import json_values as js
from liftworks.functions.expressions import derive_columns, to_aliased_columns

# The staged columns, and the property that each comes from.
STAGED_PROPERTIES = {
    "page": "page",
    "click_target": "target",
    "signup_source": "source",
    "purchase_plan": "plan",
    "purchase_amount": "amount",
}


def build_staging_projections() -> list[list[str]]:
    """``stage_events`` as SQL: select lists, each of which reads the result of the one before."""
    stored = (
        "event_id,user_id,event_type,event_ts AS event_timestamp,properties,ingested_at"
    )
    lifted = (
        f"{js.extract_field('properties', key, 'prepared')} AS {column}"
        for column, key in STAGED_PROPERTIES.items()
    )
    amount = f"{js.parse_decimal('purchase_amount')} AS purchase_amount"
    return [
        ["*", f"{js.prepare_for_extraction('properties')} AS prepared"],
        [*stored.split(","), *lifted],
        ["* EXCEPT (purchase_amount)", amount],
    ]


def stage_events(events: DataFrame) -> DataFrame:
    """Every event with its conventional properties as columns. Unused columns cost nothing."""
    for step in build_staging_projections():
        events = events.selectExpr(*step)
    return events


def with_purchase_details(events: DataFrame) -> DataFrame:
    """Add ``plan`` and ``amount``. Other events than purchases get nulls and are not parsed."""
    return derive_columns(
        events,
        plan=f"if(event_type = 'purchase', {js.extract_field('properties', 'plan')}, NULL)",
        amount_text=f"if(event_type = 'purchase', {js.extract_field('properties', 'amount')}, NULL)",
        amount=js.parse_decimal("amount_text"),
    ).drop("amount_text")


def profile_properties(events: DataFrame) -> DataFrame:
    """How often each event type carries each top-level key with each JSON type."""
    js.allow_duplicate_keys(events.sparkSession)
    pairs = f"try_cast({js.parse_strict_object('properties')} AS map<string, variant>)"
    found = (
        events.selectExpr("event_type", f"explode({pairs}) AS (property_key, value)")
        .groupBy(
            "event_type",
            "property_key",
            *to_aliased_columns(json_type=js.json_type("value")),
        )
        .agg(*to_aliased_columns(events="count(*)"))
    )
    totals = events.groupBy("event_type").agg(*to_aliased_columns(total="count(*)"))
    return found.join(totals, "event_type").selectExpr(
        *found.columns, "events / total AS share"
    )
