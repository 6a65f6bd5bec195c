"""Tests for A/B test statistics, decision rules and per-arm outcomes."""

import logging

import pytest

from liftworks.operators.behavior.journeys import user_journeys
from liftworks.operators.experiments import outcomes, significance
from liftworks.operators.experiments.significance import DecisionRules
from liftworks.sources import schemas
from tests.building import (
    make_assignment,
    timestamp_at,
    make_event,
    make_df,
    make_events_df,
    collect_sorted_rows,
)

ARMS_SCHEMA = "experiment_id string, variant string, users bigint, conversions bigint"

# Maps (users and conversions per arm, confidence level) to (uplifts, p-value, CI bounds, decision).
REFERENCE_AB_TEST_RESULTS = {
    (980, 39, 1020, 47, 0.95): (
        0.006283,
        0.1579,
        0.488702,
        -0.011475,
        0.02404,
        "DO NOT SHIP",
    ),
    (5000, 500, 5000, 650, 0.95): (0.03, 0.3, 0.000003, 0.017508, 0.042492, "SHIP"),
    (5000, 500, 5000, 350, 0.95): (
        -0.03,
        -0.3,
        0.0,
        -0.040916,
        -0.019084,
        "DO NOT SHIP",
    ),
    (10000, 100, 100, 4, 0.95): (
        0.03,
        3.0,
        0.003106,
        -0.008457,
        0.068457,
        "DO NOT SHIP",
    ),
    (99, 0, 100, 30, 0.95): (0.3, 0.0, 1.0, 0.0, 0.0, "INCONCLUSIVE"),
    (1000, 100, 1000, 130, 0.99): (
        0.03,
        0.3,
        0.035488,
        -0.006709,
        0.066709,
        "DO NOT SHIP",
    ),
    (1000, 100, 1000, 130, 0.95): (0.03, 0.3, 0.035488, 0.002068, 0.057932, "SHIP"),
    (100, 10, 100, 30, 0.95): (0.2, 2.0, 0.000407, 0.092648, 0.307352, "SHIP"),
    (1000, 0, 1000, 20, 0.95): (0.02, 0.0, 0.000007, 0.011323, 0.028677, "SHIP"),
    (1000, 0, 1000, 0, 0.95): (0.0, 0.0, 1.0, 0.0, 0.0, "DO NOT SHIP"),
    (1000, 1000, 1000, 1000, 0.95): (0.0, 0.0, 1.0, 0.0, 0.0, "DO NOT SHIP"),
}


@pytest.fixture
def comparisons(spark):
    rows = [
        (comparison_id, None, *case, None)
        for comparison_id, case in enumerate(REFERENCE_AB_TEST_RESULTS)
    ]
    return make_df(spark, schemas.ARM_COMPARISONS, rows)


def test_statistics_match_reference_results(comparisons):
    results_df = significance.compute_comparison_results(comparisons)
    rows = collect_sorted_rows(results_df.drop("is_valid", "is_significant"))
    assert [row[1:] for row in rows] == list(REFERENCE_AB_TEST_RESULTS.values())


@pytest.mark.parametrize("rule", [{"confidence_level": 95}, {"min_sample_size": 0}])
def test_invalid_decision_rules_are_rejected(rule):
    with pytest.raises(ValueError):
        DecisionRules(**rule)


def test_arm_results_count_every_assignment_and_any_purchase_as_conversion(spark):
    events_df = make_events_df(
        spark,
        make_event("u1", "purchase", timestamp_at(hours=0), amount="junk"),
        make_assignment("u1", "a", "control", timestamp_at(hours=1)),
        make_assignment("u1", "a", "control", timestamp_at(hours=2)),
        make_assignment("u1", "a", "treatment", timestamp_at(hours=3)),
        make_assignment("u2", "a", "treatment"),
        make_event("u2", "purchase", amount=29),
        make_event("u2", "purchase", amount=99),
        make_event("u3", "experiment_assignment"),
    )
    results_df = outcomes.sort_by_arm(
        outcomes.compute_arm_results(events_df, user_journeys(events_df))
    )
    assert [tuple(row) for row in results_df.collect()] == [
        ("a", "control", 2, 2, 1.0, 0.0),
        ("a", "treatment", 2, 2, 1.0, 29.0),
        (None, None, 1, 0, 0.0, 0.0),
    ]
    assert collect_sorted_rows(
        outcomes.compute_enrolment_revenue(events_df), "user_id", "variant", "revenue"
    ) == [
        ("u1", "control", 0.0),
        ("u2", "treatment", 128.0),
    ]
