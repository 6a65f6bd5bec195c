"""Check the physical plan properties that affect performance on large inputs."""

import re

import pytest

from liftworks.operators.ingest.loads import ARRIVAL_ORDER, get_valid_events
from liftworks.queries.catalog import QUERIES
from liftworks.queries.workspace import Workspace
from tests.comparison import get_executed_plan


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("stg_events", 1, 0),
        ("compare_arms", 1, 0),
        ("run_digest", 1, 0),
        ("validate_requests", 1, 1),
        ("user_journey", 2, 2),
        ("funnel_mart", 1, 2),
        ("user_sessions", 1, 2),
    ],
)
def test_scan_and_shuffle_counts(spark, sample_dir, as_if_large, name, scans, shuffles):
    plan = get_executed_plan(QUERIES[name](spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (scans, shuffles)


def test_funnel_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_executed_plan(QUERIES["funnel_mart"](spark, sample_dir))
    assert "PushedFilters: [In(event_type, [page_view,purchase,signup])]" in plan
    assert "ReadSchema: struct<user_id:string,event_type:string>" in plan


def test_journeys_skip_sort_when_first_purchase_plan_is_dropped(
    spark, sample_dir, as_if_large
):
    plan = get_executed_plan(
        QUERIES["user_journey"](spark, sample_dir).drop("first_purchase_plan")
    )
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Sort")) == (
        1,
        1,
        0,
    )


def test_staging_prunes_unused_properties_column(spark, sample_dir):
    assert "properties" not in get_executed_plan(
        QUERIES["stg_events"](spark, sample_dir).select("user_id")
    )


@pytest.mark.parametrize("name", ["validate_requests", "run_digest"])
def test_json_body_is_checked_for_trailing_text_and_parsed_once(
    spark, sample_dir, name
):
    plan = get_executed_plan(QUERIES[name](spark, sample_dir))
    parsers = ("get_json_object", "parseJson", "from_json", "json_tuple")
    assert [plan.count(parser) for parser in parsers] == [1, 1, 0, 0]


def test_variant_counts_preaggregate_by_user_without_hot_key_detection(
    spark, odd_dir, as_if_large
):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "planning")
    plan = get_executed_plan(QUERIES["variant_counts"](spark, odd_dir))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("planning") == []
    assert re.search(
        r"keys=\[experiment_id#\d+, variant#\d+, user_id#\d+\].*partial_count", plan
    )


@pytest.mark.parametrize("name", ["experiment_users", "duplicate_payload_conflicts"])
def test_joins_are_salted_for_hot_keys(spark, odd_dir, as_if_large, name):
    assert re.search(
        r"SortMergeJoin \[\w+#\d+, _salt",
        get_executed_plan(QUERIES[name](spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "name", ["ordered_funnel", "last_click_revenue", "revenue_per_user_test"]
)
def test_windows_are_range_partitioned_for_hot_keys(spark, odd_dir, as_if_large, name):
    plan = get_executed_plan(QUERIES[name](spark, odd_dir))
    assert re.search(r"windowspecdefinition\(user_id#\d+, _range", plan)


def test_load_deduplication_prefilters_stored_ids(spark, sample_dir):
    workspace = Workspace(spark, sample_dir)
    events_df = get_valid_events(workspace.read("event_loads"))
    plan = get_executed_plan(
        workspace.event_table().first_arrivals(events_df, ARRIVAL_ORDER)
    )
    assert plan.count("Exchange hashpartitioning(event_id") == 1
    assert re.search(
        r"BroadcastHashJoin .*_word.*\n.*Filter .*\n.*FileScan .*raw_events", plan
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert re.search(r"raw_events.parquet.*ReadSchema: struct<event_id:string>", plan)
