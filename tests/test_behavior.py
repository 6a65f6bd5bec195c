"""Tests for journey, funnel, session and revenue operators on small event logs."""

from datetime import date

import pytest

from liftworks.operators.behavior import funnels, revenue, traffic, visits
from liftworks.operators.behavior.journeys import merge_journeys, user_journeys
from liftworks.operators.behavior.staging import profile_properties, stage_events
from tests.building import (
    START,
    make_assignment,
    timestamp_at,
    make_event,
    make_events_df,
    collect_sorted_rows,
)


def make_step_events_df(spark, **steps_by_user):
    events = [
        make_event(user, event_type)
        for user, steps in steps_by_user.items()
        for event_type in steps.split()
    ]
    return make_events_df(spark, *events)


def test_staging_extracts_properties_for_any_event_type(spark):
    events_df = make_events_df(
        spark,
        make_event("u1", "page_view", page="/pricing"),
        make_event("u1", "click", target={"tag": "a", "index": 2}, amount=" 1e2 "),
        make_event("u1", "custom", source="web", plan="pro", amount="9,99"),
    )
    assert [row[6:] for row in collect_sorted_rows(stage_events(events_df))] == [
        ("/pricing", None, None, None, None),
        (None, '{"tag":"a","index":2}', None, None, 100.0),
        (None, None, "web", "pro", None),
    ]


def test_duplicate_property_key_is_counted_once(spark):
    events_df = make_events_df(
        spark, ("e", "u1", "click", START, '{"a": 1, "a": 2, "b": "3"}', None)
    )
    assert collect_sorted_rows(profile_properties(events_df)) == [
        ("click", "a", "number", 1, 1.0),
        ("click", "b", "string", 1, 1.0),
    ]


def test_plan_and_amount_are_independent_minimums(spark):
    events_df = make_events_df(
        spark,
        make_event("u1", "purchase", timestamp_at(hours=1), plan="pro", amount=99),
        make_event("u1", "purchase", timestamp_at(hours=2), plan="starter", amount=29),
        make_event("u1", "signup", plan="basic", amount=0),
    )
    columns = (
        "first_purchase_at",
        "first_purchase_plan",
        "first_purchase_amount",
        "total_events",
    )
    assert collect_sorted_rows(user_journeys(events_df), *columns) == [
        (timestamp_at(hours=1), "pro", 29.0, 3)
    ]


def test_merged_journeys_match_full_rebuild(spark):
    first_batch = [
        make_event("u1", "page_view", timestamp_at(days=2)),
        make_event("u2", "purchase", amount=5),
    ]
    second_batch = [
        make_event("u1", "page_view", timestamp_at(days=1)),
        make_assignment("u3", "a", "control"),
    ]
    merged_df = merge_journeys(
        *(
            user_journeys(make_events_df(spark, *batch))
            for batch in (first_batch, second_batch)
        )
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        user_journeys(make_events_df(spark, *first_batch, *second_batch))
    )


def test_funnel_rates_in_step_order(spark):
    all_steps = "page_view signup purchase"
    events_df = make_step_events_df(
        spark,
        a=all_steps,
        b="page_view signup",
        c="page_view",
        d=all_steps,
        e="page_view click",
    )
    assert [tuple(row) for row in funnels.build_event_funnel(events_df).collect()] == [
        ("page_view", 1, 5, 5, 100.0, None, None),
        ("signup", 2, 3, 5, 60.0, 5, 60.0),
        ("purchase", 3, 2, 5, 40.0, 3, 66.67),
    ]


def test_dashboard_funnel_has_no_nulls(spark):
    skipped_step_df = funnels.build_event_funnel(
        make_step_events_df(spark, a="page_view", b="purchase", c="purchase")
    )
    assert [
        tuple(row)[2:]
        for row in funnels.build_dashboard_funnel(skipped_step_df).collect()
    ] == [
        (1, 100.0, 100.0),
        (0, 0.0, 0.0),
        (2, 200.0, 0.0),
    ]
    no_page_views_df = funnels.build_event_funnel(
        make_step_events_df(spark, a="signup")
    )
    assert (
        no_page_views_df.count(),
        funnels.build_dashboard_funnel(no_page_views_df).count(),
    ) == (3, 0)


def test_conversion_rate_rounds_half_up(spark):
    counts_df = spark.sql("SELECT 20000L AS page_view, 201L AS signup, 0L AS purchase")
    assert funnels.build_mart_funnel(counts_df).collect()[1].conversion_rate_pct == 1.01


@pytest.mark.parametrize(
    ("hours", "reached"),
    [
        ({"page_view": [0], "signup": [0], "purchase": [0]}, [1, 1, 1]),
        ({"page_view": [0], "signup": [1], "purchase": [168]}, [1, 1, 1]),
        ({"page_view": [0, 100], "signup": [1], "purchase": [169]}, [1, 1, 0]),
        ({"page_view": [0, 400], "signup": [1, 401], "purchase": [402]}, [1, 1, 1]),
        ({"page_view": [1], "signup": [0, 170], "purchase": [2]}, [1, 0, 0]),
    ],
)
def test_ordered_funnel_requires_sequential_steps_within_window(spark, hours, reached):
    events_df = make_events_df(
        spark,
        *(
            make_event("u1", step, timestamp_at(hours=hour))
            for step, offsets in hours.items()
            for hour in offsets
        )
    )
    assert [
        row[1]
        for row in collect_sorted_rows(
            funnels.ordered_funnel(events_df), "step_order", "users"
        )
    ] == reached


def test_gap_of_exactly_30_minutes_continues_session(spark):
    events_df = make_events_df(
        spark,
        make_event("u1", "click", timestamp_at(minutes=10), page="/not-a-view"),
        make_event("u1", "page_view", timestamp_at(minutes=40), page="/first"),
        make_event("u1", "page_view", timestamp_at(minutes=40), page="/tied"),
        make_event("u1", "purchase", timestamp_at(minutes=70, microseconds=1)),
    )
    columns = ("session_no", "events", "page_views", "landing_page", "has_purchase")
    assert collect_sorted_rows(visits.sessionize_events(events_df), *columns) == [
        (1, 3, 2, "/first", False),
        (2, 1, 0, None, True),
    ]


def test_weeks_start_on_monday(spark):
    events_df = make_events_df(
        spark,
        make_event("u1", "click", timestamp_at(seconds=-1)),
        make_event("u1", "purchase", timestamp_at(days=7)),
    )
    assert collect_sorted_rows(visits.weekly_retention(events_df)) == [
        (date(2025, 2, 24), 0, 1, 1, 1.0, 0),
        (date(2025, 2, 24), 2, 1, 1, 1.0, 1),
    ]


def test_last_click_attribution_includes_clicks_without_target(spark):
    events_df = make_events_df(
        spark,
        make_event("u1", "purchase", timestamp_at(hours=0), amount=1),
        make_event("u1", "purchase", timestamp_at(hours=1), amount=10),
        make_event("u1", "click", timestamp_at(hours=1), target="smaller id"),
        make_event("u1", "click", timestamp_at(hours=1), target="larger id"),
        make_event("u1", "click", timestamp_at(hours=2)),
        make_event("u1", "purchase", timestamp_at(days=90), amount="junk"),
    )
    assert collect_sorted_rows(revenue.last_click_attribution(events_df)) == [
        (False, None, 1, 1, 1.0),
        (True, "larger id", 1, 1, 10.0),
        (True, None, 1, 1, 0.0),
    ]


def test_summary_user_count_is_max_across_event_types(spark):
    events_df = make_step_events_df(
        spark, a="signup signup signup", b="click", c="click"
    )
    summary_df = traffic.summarize_event_types(events_df)
    assert collect_sorted_rows(summary_df) == [("click", 2, 2), ("signup", 3, 1)]
    assert collect_sorted_rows(traffic.compute_summary_metrics(summary_df)) == [(5, 2)]
