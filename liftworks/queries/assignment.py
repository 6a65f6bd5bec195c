"""Queries for experiment assignment and assignment diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from liftworks.operators.experiments import assignment, diagnostics, outcomes
from liftworks.operators.experiments.definitions import validate_definitions
from liftworks.queries.workspace import Workspace
from liftworks.sources.readers import read_table


def check_experiment_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each definition has weights summing to one and two or more uniquely named arms."""
    return validate_definitions(read_table(spark, data_dir, "experiment_defs"))


def assign_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user profile a bucket and variant in every valid experiment."""
    workspace = Workspace(spark, data_dir)
    return assignment.TrafficPlan(workspace.read("experiment_defs")).assign(
        workspace.read("user_profiles")
    )


def exclusive_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user profile a variant in exactly one valid experiment."""
    workspace = Workspace(spark, data_dir)
    plan = assignment.TrafficPlan(workspace.read("experiment_defs"))
    return plan.assign_exclusively(workspace.read("user_profiles"))


def assignment_split_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that hash-based assignment gives each variant its configured share of profiles."""
    workspace = Workspace(spark, data_dir)
    return assignment.check_traffic_split(
        workspace.read("user_profiles"), workspace.read("experiment_defs")
    )


def experiment_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged assignments with their experiment and variant."""
    return outcomes.extract_assignments(read_table(spark, data_dir, "raw_events"))


def assignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each logged assignment with the variant expected from the experiment definition."""
    definitions = read_table(spark, data_dir, "experiment_defs")
    return assignment.audit_assignments(
        experiment_assignments(spark, data_dir), definitions
    )


def assignment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who were assigned more than once in an experiment."""
    return diagnostics.find_duplicate_assignments(
        experiment_assignments(spark, data_dir)
    )


def sample_ratio_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each experiment's observed user split deviates from its configured weights."""
    enrolments = outcomes.get_enrolments(experiment_assignments(spark, data_dir))
    return diagnostics.check_sample_ratios(
        enrolments, read_table(spark, data_dir, "experiment_defs")
    )


def experiment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users shared by each pair of experiments, and those in both treatments."""
    return diagnostics.count_experiment_overlaps(
        outcomes.get_enrolments(experiment_assignments(spark, data_dir))
    )


def aa_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 100 A/A tests on real users to estimate the false positive rate."""
    return diagnostics.run_aa_tests(read_table(spark, data_dir, "raw_events"))
