"""Build and test the staging view and the three marts."""

from pyspark.sql import DataFrame

from liftworks.operators.behavior.funnels import build_mart_funnel, count_users_by_step
from liftworks.operators.behavior.journeys import user_journeys
from liftworks.operators.behavior.staging import stage_events
from liftworks.operators.experiments.outcomes import compute_arm_results
from liftworks.operators.quality.tables import Expectations, check_models
from liftworks.plans.outputs import publish, published
from liftworks.vocabulary import EVENT_TYPES, FUNNEL_STEPS, REQUIRED_EVENT_COLUMNS

Models = dict[str, DataFrame]

MARTS = ("fct_user_journey", "fct_funnel", "fct_experiment_results")

EXPECTATIONS = {
    "raw_events": Expectations(
        not_null=REQUIRED_EVENT_COLUMNS,
        unique=["event_id"],
        accepted_values={"event_type": EVENT_TYPES},
    ),
    "stg_events": Expectations(
        not_null=["event_id", "user_id", "event_type", "event_timestamp"],
        unique=["event_id"],
        accepted_values={"event_type": EVENT_TYPES},
    ),
    "fct_user_journey": Expectations(
        not_null=[
            "user_id",
            "reached_page_view",
            "reached_signup",
            "reached_purchase",
            "is_converted",
            "total_events",
        ],
        unique=["user_id"],
    ),
    "fct_funnel": Expectations(
        not_null=["step", "step_order", "users_reached", "conversion_rate_pct"],
        unique=["step_order"],
        accepted_values={"step": FUNNEL_STEPS},
        monotonic={"users_reached": "step_order"},
    ),
}


def write_marts(events: DataFrame, output: str) -> list[DataFrame]:
    """Rebuild the ``MARTS`` under ``output``."""
    journeys = publish(user_journeys(events), output, "fct_user_journey")
    funnel = publish(
        build_mart_funnel(count_users_by_step(journeys)), output, "fct_funnel"
    )
    results = publish(
        compute_arm_results(events, journeys), output, "fct_experiment_results"
    )
    return [journeys, funnel, results]


def build_models(events: DataFrame, output: str) -> Models:
    """Rebuild the marts under ``output`` and register every model as a temporary view."""
    return _register_views(events, write_marts(events, output))


def open_models(events: DataFrame, output: str) -> Models:
    """Register the model views in a later session from the marts written by ``build_models``."""
    return _register_views(
        events, [published(events.sparkSession, output, name) for name in MARTS]
    )


def _register_views(events: DataFrame, marts: list[DataFrame]) -> Models:
    models = {
        "raw_events": events,
        "stg_events": stage_events(events),
        **dict(zip(MARTS, marts)),
    }
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    return models


def build_and_check_models(events: DataFrame, output: str) -> DataFrame:
    """Rebuild the models and write all data quality check results to ``output/model_checks``."""
    return publish(
        check_models(build_models(events, output), EXPECTATIONS), output, "model_checks"
    )
