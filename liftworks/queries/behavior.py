"""Queries for user behavior analytics."""

from pyspark.sql import DataFrame, SparkSession

from liftworks.operators.behavior import (
    estimates,
    funnels,
    journeys,
    revenue,
    traffic,
    visits,
)
from liftworks.operators.experiments.outcomes import extract_assignments, get_enrolments
from liftworks.plans.incremental import update_daily_sketches
from liftworks.queries.workspace import Workspace
from liftworks.sources.readers import read_table


def event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct users per event type, most frequent type first."""
    type_summary = traffic.summarize_event_types(
        read_table(spark, data_dir, "raw_events")
    )
    return type_summary.orderBy(["event_count", "event_type"], ascending=[False, True])


def event_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored events per event type, without the cost of a distinct user count."""
    return traffic.count_events_by_type(read_table(spark, data_dir, "raw_events"))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs: total events and the highest user count of any event type."""
    type_summary = traffic.summarize_event_types(
        read_table(spark, data_dir, "raw_events")
    )
    return traffic.compute_summary_metrics(type_summary)


def user_step_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the funnel steps that each user has reached."""
    return journeys.compute_step_flags(read_table(spark, data_dir, "raw_events"))


def funnel_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel in the dashboard's format, without null rates."""
    return funnels.build_dashboard_funnel(
        funnels.build_event_funnel(read_table(spark, data_dir, "raw_events"))
    )


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who view a page, then sign up, then purchase, all within seven days."""
    return funnels.ordered_funnel(read_table(spark, data_dir, "raw_events"))


def funnel_by_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a funnel per experiment variant to show which step a treatment affects."""
    events = read_table(spark, data_dir, "raw_events")
    return funnels.build_variant_funnels(
        events, get_enrolments(extract_assignments(events))
    )


def funnel_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel counts by country, device and channel, with all subtotals."""
    workspace = Workspace(spark, data_dir)
    return funnels.build_segment_funnels(
        workspace.read("raw_events"), workspace.read("user_profiles")
    )


def landing_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signup and purchase conversion by landing page."""
    return funnels.build_landing_page_funnels(read_table(spark, data_dir, "raw_events"))


def last_click_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases and revenue to the element that the buyer last clicked."""
    return revenue.last_click_attribution(read_table(spark, data_dir, "raw_events"))


def daily_revenue_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases, new buyers, revenue and cumulative revenue per day and plan."""
    return revenue.daily_plan_revenue(read_table(spark, data_dir, "raw_events"))


def time_to_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between consecutive funnel steps, by signup source."""
    return visits.compute_time_between_steps(read_table(spark, data_dir, "raw_events"))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build user sessions with landing page and outcome, using a 30-minute inactivity timeout."""
    return visits.sessionize_events(read_table(spark, data_dir, "raw_events"))


def weekly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative buyers for each weekly cohort of new users."""
    return visits.weekly_retention(read_table(spark, data_dir, "raw_events"))


def approx_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and estimate distinct users, per event type and overall."""
    return estimates.estimate_type_summary(read_table(spark, data_dir, "raw_events"))


def approx_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a user sketch per day and type, then estimate rolling 1-, 7- and 28-day users."""
    workspace = Workspace(spark, data_dir)
    return estimates.rolling_users(
        update_daily_sketches(workspace.event_table(), workspace.output).read()
    )


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingestion lag per day, with approximate quantiles."""
    return estimates.ingest_lag(read_table(spark, data_dir, "raw_events"))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, such as shared ids and bots, with at least 0.2% of all events."""
    return estimates.heavy_users(read_table(spark, data_dir, "raw_events"))
