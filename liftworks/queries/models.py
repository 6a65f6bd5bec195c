"""Queries that fit statistical and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from liftworks.operators.behavior.journeys import user_journeys
from liftworks.operators.models import adjustment, clusters, page_values, shrinkage
from liftworks.plans.scoring import train_propensity
from liftworks.queries.workspace import Workspace
from liftworks.sources.readers import read_table


def page_conversion_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of an eventual purchase from each page, using observed transitions."""
    transitions = page_values.count_page_transitions(
        read_table(spark, data_dir, "raw_events")
    )
    return page_values.compute_conversion_probabilities(transitions)


def shrunken_uplifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink submitted uplifts toward their common mean to correct for the winner's curse."""
    return shrinkage.shrink_uplifts(read_table(spark, data_dir, "arm_comparisons"))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a propensity model on first-hour activity and score users who have not yet purchased."""
    workspace = Workspace(spark, data_dir)
    return train_propensity(
        workspace.read("raw_events"), workspace.read("user_profiles"), workspace.output
    ).scores


def adjusted_treatment_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each treatment's effect on purchase odds, adjusted for device and channel."""
    workspace = Workspace(spark, data_dir)
    return adjustment.estimate_adjusted_effects(
        workspace.read("raw_events"), workspace.read("user_profiles")
    )


def user_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five behavioral segments by their journey event counts."""
    return clusters.segment_users(
        user_journeys(read_table(spark, data_dir, "raw_events"))
    )
