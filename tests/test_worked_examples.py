"""Query tests on small inputs with hand-computed results, covering ties, nulls and boundaries."""

import json
import math
from datetime import date
from hashlib import sha256

import pytest
from pytest import approx

from liftworks.queries.catalog import QUERIES
from liftworks.sources.schemas import INPUT_TABLES
from tests.building import (
    START,
    make_arm_events,
    make_assignment,
    timestamp_at,
    make_event,
    collect_sorted_rows,
    write_table,
)
from tests.odd_tables import make_valid_document

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (3, 4, 5))
INSUFFICIENT_SAMPLE_RESULT = (1.0, "INCONCLUSIVE")


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a query on the given tables; omitted tables are empty."""

    def run_query(name, raw_events=(), **rows_by_table):
        for table_name, schema in INPUT_TABLES.items():
            rows = (
                raw_events
                if table_name == "raw_events"
                else rows_by_table.get(table_name, [])
            )
            write_table(tmp_path / f"{table_name}.parquet", schema, rows)
        return collect_sorted_rows(QUERIES[name](spark, str(tmp_path)))

    return run_query


def make_experiment_definition(name, target=None, **weights):
    return (
        name,
        None,
        target,
        [{"name": variant, "weight": weight} for variant, weight in weights.items()],
    )


def test_run_digest_accepts_whole_numbers_in_float_notation(result):
    valid_document = make_valid_document()
    edge_case_document = make_valid_document()
    valid_document["event_summary"][0]["count"] = valid_document["funnel"][0][
        "users"
    ] = 80.0
    (
        edge_case_document["event_summary"][1]["count"],
        edge_case_document["funnel"][2]["users"],
    ) = (None, 19.5)
    del edge_case_document["experiments"][1]
    bodies = [
        json.dumps(valid_document),
        json.dumps(edge_case_document).replace('"count": 80', '"count": 8e1'),
        "{}",
    ]
    documents = [
        (document_id, None, None, body) for document_id, body in enumerate(bodies)
    ]
    assert result("run_digest", summary_documents=documents) == [
        (0, 0, 120, 80, 20, "first", "SHIP", 1.0),
        (0, 1, 120, 80, 20, "second", "SHIP", 1.0),
        (1, 0, 100, 80, None, "first", "SHIP", 1.0),
    ]


def test_decision_changes_skip_unknown_decisions_and_break_ties_by_id(result):
    def make_upload(document_id, site, day, decision):
        experiment = {"experiment_id": "a", "analysis": {"decision": decision}}
        return (
            document_id,
            site,
            timestamp_at(days=day),
            json.dumps({"experiments": [experiment]}),
        )

    uploads = [(9, "s", 0, "SHIP"), (1, "s", 1, "ship"), (3, "s", 2, "SHIP")]
    uploads += [
        (2, "s", 2, "DO NOT SHIP"),
        (4, "S", 3, "INCONCLUSIVE"),
        (5, None, 4, "SHIP"),
    ]
    assert result(
        "decision_changes", summary_documents=[make_upload(*row) for row in uploads]
    ) == [
        (2, 0, "s", "a", timestamp_at(days=2), "SHIP", "DO NOT SHIP", True),
        (3, 0, "s", "a", timestamp_at(days=2), "DO NOT SHIP", "SHIP", False),
    ]


def test_rate_index_handles_tied_and_zero_best_rates(result):
    events = [
        *make_arm_events("a", "x", 2, 1),
        *make_arm_events("a", "y", 4, 2),
        *make_arm_events("a", "z", 4, 1),
        *make_arm_events(None, "x", 1, 0),
    ]
    assert result("variant_rate_index", events) == [
        ("a", "x", 0.5, 0.5, 100),
        ("a", "y", 0.5, 0.5, 100),
        ("a", "z", 0.25, 0.5, 50),
        (None, "x", 0, 0, 0),
    ]


def test_any_purchase_converts_each_of_the_users_assignments_once(result):
    events = [
        make_event("u", "purchase"),
        make_event("u", "purchase"),
        make_assignment("U", "a", "x"),
    ]
    events += [
        make_assignment("u", "a", "x", timestamp_at(days=1)),
        make_assignment("u", "a", None, timestamp_at(days=1)),
    ]
    assert [row[-1] for row in result("assignment_conversions", events)] == [
        False,
        True,
        True,
    ]


def test_event_breakdown_groups_by_exact_event_type(result):
    events = [
        make_event("u", event_type) for event_type in ("click", "Click", "click", "")
    ]
    assert result("event_breakdown", events) == [("", 1), ("Click", 1), ("click", 2)]


EXISTING_EVENT = ("old", "u", "click", START, "{}", START)
INCOMING_EVENTS = [
    (1, 1, "new", "u", None, START, "{}"),
    (2, 1, "old", "u", "click", START, None),
    (3, 2, "new", "u", "click", START, "{}"),
    (4, 2, "new", "U", "click", timestamp_at(microseconds=1), "{}"),
    (5, 2, "old", "u", "signup", START, "{ }"),
]


def test_load_breakdown_includes_duplicates_and_nulls(result):
    assert result("load_event_breakdown", event_loads=INCOMING_EVENTS) == [
        (1, "click", 1),
        (1, None, 1),
        (2, "click", 2),
        (2, "signup", 1),
    ]


def test_incomplete_row_does_not_block_later_insert_with_same_id(result):
    assert result(
        "bulk_load_receipts", [EXISTING_EVENT], event_loads=INCOMING_EVENTS
    ) == [
        (1, 2, 0, 2, 1),
        (2, 3, 1, 2, 0),
    ]


def test_payload_conflicts_report_retained_row_and_differing_columns(result):
    assert result(
        "duplicate_payload_conflicts", [EXISTING_EVENT], event_loads=INCOMING_EVENTS
    ) == [
        (4, "new", 3, "user_id,event_ts"),
        (5, "old", None, "event_type,properties"),
    ]


def test_repeated_assignments_are_ordered_by_time_then_id(result):
    events = [
        make_assignment("u", "a", "x", timestamp_at(days=1)),
        make_assignment("u", "a", "z"),
        make_assignment("u", "a", "x"),
    ]
    events += [make_assignment("v", "a", "x"), make_assignment("v", "a", "x")]
    events += [make_assignment("w", "a", "x"), make_assignment("w", "a", None)]
    assert result("assignment_conflicts", events) == [
        ("a", "u", 3, 2, "z", "x", True),
        ("a", "v", 2, 1, "x", "x", False),
    ]


def test_sample_ratio_mismatch_includes_empty_arms_and_excludes_zero_weight_arms(
    result,
):
    events = [
        *make_arm_events("a", "x", 60, 0),
        *make_arm_events("a", "y", 40, 0),
        *make_arm_events("a", "z", 5, 0),
    ]
    events += make_arm_events("b", "x", 11, 0)
    equal_weights = {"x": 0.5, "y": 0.5}
    definitions = [
        make_experiment_definition("a", **equal_weights, z=0.0),
        *(
            make_experiment_definition(experiment_id, **equal_weights)
            for experiment_id in "bc"
        ),
    ]
    assert result("sample_ratio_mismatch", events, experiment_defs=definitions) == [
        ("a", 100, 4, 1, 0.0455, False),
        ("b", 11, 11, 1, 0.000911, True),
    ]


def test_overlap_uses_first_assignments(result):
    events = [
        make_assignment("v", "a", "control"),
        make_assignment("w", "a", "x"),
        make_assignment("x", "c", "x"),
    ]
    events += [
        make_assignment(user_id, experiment_id, "treatment")
        for user_id in "uv"
        for experiment_id in "aB"
    ]
    assert result("experiment_overlap", events) == [("B", "a", 2, 3, 2, 1, 2 / 3)]


def test_aa_calibration_buckets_users_by_first_hash_byte(result):
    def make_expected_row(experiment_id):
        buyer_in_control, non_buyer_in_control = (
            sha256(f"{experiment_id}:{user_id}".encode()).digest()[0] < 128
            for user_id in "üv"
        )
        return (
            experiment_id,
            buyer_in_control + non_buyer_in_control,
            buyer_in_control,
            2 - buyer_in_control - non_buyer_in_control,
            1 - buyer_in_control,
            *INSUFFICIENT_SAMPLE_RESULT,
        )

    events = [
        make_event("ü", "purchase"),
        make_event("ü", "purchase"),
        make_event("v", "custom"),
    ]
    assert result("aa_calibration", events) == sorted(
        make_expected_row(f"aa_{n}") for n in range(1, 101)
    )


def test_target_metric_counts_events_at_or_after_assignment(result):
    events = [make_assignment("u", experiment_id, "control") for experiment_id in "abc"]
    events += [
        make_assignment("v", experiment_id, "treatment") for experiment_id in "abc"
    ]
    events += [
        make_event("u", "signup"),
        make_event("v", "signup", timestamp_at(microseconds=-1)),
        make_event("v", "purchase"),
    ]
    definitions = [
        make_experiment_definition("a", "signup"),
        make_experiment_definition("b"),
    ]
    assert result("target_metric_analysis", events, experiment_defs=definitions) == [
        ("a", "signup", 1, 1, 1, 0, *INSUFFICIENT_SAMPLE_RESULT),
        ("b", "purchase", 1, 0, 1, 1, *INSUFFICIENT_SAMPLE_RESULT),
    ]


def test_user_without_profile_is_grouped_into_null_segment(result):
    events = [
        make_assignment("u", "a", "control"),
        make_assignment("u", "a", "control"),
        make_event("u", "purchase"),
    ]
    events += [
        make_assignment("v", "a", "treatment"),
        make_assignment("w", "a", "treatment"),
    ]
    profiles = [("u", None, "NA", None, "ads"), ("v", None, "NA", "phone", "Ads")]
    assert result("segmented_analysis", events, user_profiles=profiles) == [
        ("a", "country", "NA", 2, 2, 1, 0, *INSUFFICIENT_SAMPLE_RESULT),
        ("a", "device", None, 2, 2, 1, 0, *INSUFFICIENT_SAMPLE_RESULT),
    ]


def test_cumulative_daily_analysis_excludes_later_events(result):
    events = [
        make_assignment("u", "a", "control"),
        make_event("u", "purchase", timestamp_at(days=2)),
    ]
    events += [
        make_event("v", "purchase"),
        make_assignment("v", "a", "treatment", timestamp_at(days=2, microseconds=-1)),
    ]
    assert result("cumulative_daily_analysis", events) == [
        ("a", TUESDAY, 1, 0, 1, 1, *INSUFFICIENT_SAMPLE_RESULT),
        ("a", WEDNESDAY, 1, 1, 1, 1, *INSUFFICIENT_SAMPLE_RESULT),
    ]


def test_degradation_alerts_use_previous_seven_days_as_baseline(result):
    events = [
        *make_arm_events("a", "x", 100, 20),
        make_event("a-x-99", "purchase", timestamp_at(days=1)),
    ]
    events += [
        make_assignment(f"{day}-{n}", "a", "x", timestamp_at(days=day))
        for day in (7, 15)
        for n in range(100)
    ]
    p_value = round(math.erfc(0.2 / math.sqrt(0.1 * 0.9 * 0.02) / math.sqrt(2)), 6)
    assert [row[2:] for row in result("metric_degradation_alerts", events)] == [
        (MONDAY, 100, 20, 0, 0, 1, False),
        (date(2025, 3, 10), 100, 0, 100, 20, p_value, True),
        (date(2025, 3, 18), 100, 0, 0, 0, 1, False),
    ]


def test_revenue_significance_requires_100_users_per_arm(result):
    events = [
        *make_arm_events("a", "control", 100, 0),
        *make_arm_events("a", "treatment", 100, 1),
    ]
    events += [
        *make_arm_events("b", "control", 99, 0),
        *make_arm_events("b", "treatment", 100, 1),
    ]
    events += [
        make_event("a-treatment-0", "purchase", amount=amount)
        for amount in (" 95 ", -5, "9,99")
    ]
    events += [
        make_event("a-control-0", "purchase", timestamp_at(microseconds=-1), amount=7)
    ]
    assert result("revenue_per_user_test", events) == [
        ("a", 100, 100, 0, 1, approx(1), 0.317311),
        ("b", 99, 100, 0, approx(0.1), None, None),
    ]


def test_variant_funnel_step_can_exceed_previous_step(result):
    events = [
        make_assignment("u", "a", "x"),
        make_assignment("v", "a", "x"),
        make_assignment("v", "a", "y"),
    ]
    events += [
        make_event("u", "signup"),
        make_event("u", "purchase"),
        make_event("v", "purchase", timestamp_at(days=-1)),
    ]
    assert [row[1:] for row in result("funnel_by_variant", events)] == [
        ("x", "page_view", 1, 2, 0, None),
        ("x", "purchase", 3, 2, 2, 200),
        ("x", "signup", 2, 2, 1, None),
    ]


def test_null_segment_is_distinct_from_grand_total(result):
    events = [
        make_event("u", "page_view"),
        make_event("u", "page_view"),
        make_event("v", "purchase"),
    ]
    profiles = [("u", None, "NA", None, "ads"), ("idle", None, "DE", "phone", "ads")]
    rows = result("funnel_by_segment", events, user_profiles=profiles)
    assert len(rows) == 14
    assert [row for row in rows if row[0] in ("", "country", "device")] == [
        ("", None, None, None, 2, 1, 0, 1),
        ("country", "NA", None, None, 1, 1, 0, 0),
        ("country", None, None, None, 1, 0, 0, 1),
        ("device", None, None, None, 2, 1, 0, 1),
    ]


def test_landing_page_can_be_null(result):
    events = [
        make_event("u", "page_view", page="/z?a"),
        make_event("u", "page_view", page="/a"),
    ]
    events += [
        make_event("v", "page_view", timestamp_at(days=1), page="/a"),
        make_event("v", "page_view"),
    ]
    events += [
        make_event("u", "purchase", timestamp_at(days=-1)),
        make_event("v", "signup"),
        make_event("w", "purchase"),
    ]
    assert result("landing_page_conversion", events) == [
        ("/z?a", 1, 0, 1, 1),
        (None, 1, 1, 0, 0),
    ]


def test_new_buyer_is_counted_once_across_plans(result):
    events = [
        make_event("u", "purchase", plan="pro", amount="1e1"),
        make_event("u", "purchase", amount="free"),
    ]
    events += [make_event("u", "purchase", timestamp_at(days=2), plan="pro", amount=-4)]
    assert result("daily_revenue_by_plan", events) == [
        (MONDAY, "pro", 1, 1, 10, 10),
        (MONDAY, None, 1, 0, 0, 0),
        (WEDNESDAY, "pro", 1, 0, -4, 6),
    ]


def test_time_to_convert_includes_zero_and_excludes_negative_durations(result):
    signup_delays = {"a": 0, "b": 10, "c": 50, "d": -1}
    events = [make_event(user_id, "page_view") for user_id in signup_delays] + [
        make_event("d", "purchase", timestamp_at(seconds=0.5))
    ]
    events += [
        make_event(user_id, "signup", timestamp_at(seconds=delay))
        for user_id, delay in signup_delays.items()
    ]
    assert result("time_to_convert", events) == [
        (None, "page_view_to_signup", 3, 20, 10, approx(42)),
        (None, "signup_to_purchase", 1, 1.5, 1.5, 1.5),
    ]


def test_heavy_user_threshold_is_inclusive(result):
    user_ids = ["heavy"] * 4 + [f"u{n}" for n in range(1996)]
    assert result(
        "approx_heavy_users", [make_event(user_id, "click") for user_id in user_ids]
    ) == [("heavy", 4)]
