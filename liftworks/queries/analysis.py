"""Experiment analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from liftworks.operators.experiments import (
    analyses,
    bayesian,
    outcomes,
    significance,
    stopping,
    wording,
)
from liftworks.operators.experiments.bootstrap import bootstrap_revenue
from liftworks.plans.analysis import analyze_events, write_reports
from liftworks.queries.workspace import Workspace
from liftworks.sources.readers import read_table


def _read_arm_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.compute_arm_counts(read_table(spark, data_dir, "raw_events"))


def assignment_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each logged assignment with whether its user ever made a purchase."""
    return outcomes.flag_converted_assignments(
        read_table(spark, data_dir, "raw_events")
    )


def variant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and conversions per experiment and variant, the input to every test."""
    return outcomes.sort_by_arm(_read_arm_counts(spark, data_dir))


def variant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot control and treatment counts to one row per experiment, with nulls for missing arms."""
    return significance.pivot_arms(_read_arm_counts(spark, data_dir))


def variant_rate_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's conversion rate as a percentage of the highest in its experiment."""
    return outcomes.with_rate_index(_read_arm_counts(spark, data_dir))


def experiment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's z-test, confidence interval and ship decision from the event log."""
    return analyze_events(Workspace(spark, data_dir).event_log()).results


def experiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text report for each analyzed experiment."""
    workspace = Workspace(spark, data_dir)
    return write_reports(analyze_events(workspace.event_log()), workspace.output)


def compare_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each submitted comparison at its own confidence level and minimum sample size."""
    return significance.compute_comparison_results(
        read_table(spark, data_dir, "arm_comparisons")
    )


def decision_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision and a one-sentence explanation for each valid comparison."""
    test_results = significance.z_test_comparisons(
        read_table(spark, data_dir, "arm_comparisons")
    )
    decisions = wording.with_reason(test_results.filter("is_valid"))
    return decisions.select("comparison_id", "decision", "reason")


def target_metric_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyze each experiment's declared target metric using only post-assignment events."""
    workspace = Workspace(spark, data_dir)
    return analyses.analyze_target_metrics(
        workspace.read("raw_events"), workspace.read("experiment_defs")
    )


def segmented_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each experiment's results by country, by device and by acquisition channel."""
    workspace = Workspace(spark, data_dir)
    return analyses.analyze_segments(
        workspace.read("raw_events"), workspace.read("user_profiles")
    )


def cumulative_daily_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative results and decisions as of the end of each day."""
    return analyses.analyze_each_day(read_table(spark, data_dir, "raw_events"))


def metric_degradation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each arm's daily conversion rate with the prior week and flag significant drops."""
    return analyses.degradation_alerts(read_table(spark, data_dir, "raw_events"))


def sequential_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each experiment's earliest stopping date using a sequential test with daily looks."""
    return stopping.run_sequential_test(cumulative_daily_analysis(spark, data_dir))


def experiment_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's power to detect a 10% uplift and the sample size for 80% power."""
    return stopping.run_power_analysis(variant_pairs(spark, data_dir))


def multi_arm_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each arm against its control, correcting for multiple comparisons."""
    return analyses.analyze_all_arms(_read_arm_counts(spark, data_dir))


def revenue_per_user_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each treatment changes revenue per assigned user."""
    return analyses.analyze_revenue(read_table(spark, data_dir, "raw_events"))


def bootstrap_revenue_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for each revenue uplift without assuming normality."""
    return bootstrap_revenue(read_table(spark, data_dir, "raw_events"))


def bayesian_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each treatment's posterior probability of beating control, with a credible interval."""
    return bayesian.compare_posteriors(_read_arm_counts(spark, data_dir))


def adaptive_traffic_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Thompson sampling traffic weights: each variant's probability of being the best."""
    definitions = read_table(spark, data_dir, "experiment_defs")
    return bayesian.thompson_weights(_read_arm_counts(spark, data_dir), definitions)
