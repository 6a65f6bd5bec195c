"""Queries for the staging view, the marts and the jobs that maintain them."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from liftworks.functions.expressions import to_aliased_columns, text
from liftworks.operators.behavior.estimates import rolling_users
from liftworks.operators.behavior.funnels import build_event_funnel
from liftworks.operators.behavior.journeys import user_journeys
from liftworks.operators.behavior.staging import stage_events
from liftworks.operators.experiments.outcomes import (
    compute_arm_results,
    get_assignment_outcomes,
)
from liftworks.plans.catalog import publish_models
from liftworks.plans.custom_sql import EXAMPLE_PROJECT, run_project
from liftworks.plans.incremental import (
    check_daily_sketches,
    update_daily_sketches,
    update_journeys,
)
from liftworks.plans.ingest import load_events
from liftworks.plans.marts import Models, build_and_check_models, build_models
from liftworks.plans.outputs import publish, published
from liftworks.queries.workspace import Workspace
from liftworks.sources.readers import read_table

# Each model's materialization type and the control total used to reconcile two builds of it.
_CONTROL_TOTALS = {
    "stg_events": ("view", "count(purchase_amount)"),
    "fct_user_journey": ("table", "sum(total_events)"),
    "fct_funnel": ("table", "sum(users_reached)"),
    "fct_experiment_results": ("table", "sum(conversions)"),
}


def stg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log with its five common properties as typed columns."""
    return stage_events(read_table(spark, data_dir, "raw_events"))


def user_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's first timestamp per step, event counts, purchase details and step flags."""
    return user_journeys(read_table(spark, data_dir, "raw_events"))


def funnel_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at page view, signup and purchase, with overall and step-to-step conversion."""
    return build_event_funnel(read_table(spark, data_dir, "raw_events"))


def _build_buyer_journeys(events: DataFrame) -> DataFrame:
    """Build journeys from purchase events only, as experiment outcomes read only purchase fields."""
    return user_journeys(events.filter("event_type = 'purchase'"))


def experiment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged assignment to its user's outcome, as an audit trail for the results."""
    events = read_table(spark, data_dir, "raw_events")
    return get_assignment_outcomes(events, _build_buyer_journeys(events))


def experiment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute users, conversions, conversion rate and average revenue per variant."""
    events = read_table(spark, data_dir, "raw_events")
    return compute_arm_results(events, _build_buyer_journeys(events))


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view and the three marts, and return their control totals."""
    workspace = Workspace(spark, data_dir)
    return _compute_control_totals(
        build_models(workspace.event_log(), workspace.output)
    )


def publish_catalog_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the models to the catalog, load new events and republish.

    Return the control totals that a separate session reads after each stage.
    """
    workspace = Workspace(spark, data_dir)
    table = workspace.event_table()
    database = f"liftworks_{uuid.uuid4().hex}"

    def snapshot_totals(stage: str) -> DataFrame:
        reader_session = spark.newSession()
        totals = _compute_control_totals(
            {
                name: reader_session.table(f"{database}.{name}")
                for name in _CONTROL_TOTALS
            }
        )
        publish(
            totals.selectExpr(f"{text(stage)} AS stage", "*"), workspace.output, stage
        )
        return published(spark, workspace.output, stage)

    publish_models(table, workspace.output, database)
    stage_totals = snapshot_totals("published")
    load_events(workspace.read("event_loads"), table, workspace.output)
    stage_totals = stage_totals.union(snapshot_totals("loaded"))
    publish_models(table, workspace.output, database)
    return stage_totals.union(snapshot_totals("rebuilt"))


def _compute_control_totals(models: Models) -> DataFrame:
    model_totals = (
        models[model].agg(
            *to_aliased_columns(
                model=text(model),
                kind=text(kind),
                row_count="count(*)",
                control_total=f"coalesce({total_expr}, 0)",
            )
        )
        for model, (kind, total_expr) in _CONTROL_TOTALS.items()
    )
    return reduce(DataFrame.union, model_totals)


def check_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and run their declared data tests."""
    workspace = Workspace(spark, data_dir)
    return build_and_check_models(workspace.event_log(), workspace.output)


def custom_models_and_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the example project's SQL models and tests on top of the marts."""
    workspace = Workspace(spark, data_dir)
    return run_project(workspace.event_log(), EXAMPLE_PROJECT, workspace.output)


def journey_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the journey table, load new events and merge them in incrementally."""
    workspace = Workspace(spark, data_dir)
    table = workspace.event_table()
    update_journeys(table, workspace.output)
    load_events(workspace.read("event_loads"), table, workspace.output)
    return update_journeys(table, workspace.output).read()


def rolling_users_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling users from incrementally merged daily sketches, checked against a rebuild."""
    workspace = Workspace(spark, data_dir)
    table = workspace.event_table()
    update_daily_sketches(table, workspace.output)
    load_events(workspace.read("event_loads"), table, workspace.output)
    sketches = update_daily_sketches(table, workspace.output).read()
    check_daily_sketches(sketches, table.read(), workspace.output)
    return rolling_users(sketches)
