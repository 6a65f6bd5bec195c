"""Tests for experiment definitions, hash-based variant assignment and user enrolment."""

import logging
import math
from collections import Counter
from hashlib import md5
from pathlib import Path
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from liftworks.functions.hashing import assignment_bucket
from liftworks.operators.experiments import outcomes
from liftworks.operators.experiments.assignment import (
    TrafficPlan,
    audit_assignments,
    check_traffic_split,
)
from liftworks.operators.experiments.definitions import validate_definitions
from liftworks.plans.ingest import enrol_users
from liftworks.queries.expected import load_expected_sql
from liftworks.queries.ingest import log_assignment_events
from liftworks.sources import schemas
from liftworks.sources.event_table import EventTable
from tests.building import (
    make_assignment,
    with_read_counter,
    make_event,
    make_df,
    make_events_df,
    stopped_at,
    collect_sorted_rows,
)
from tests.comparison import assert_matches_sql, connect, get_executed_plan

EVEN_SPLIT = [("control", 0.5), ("treatment", 0.5)]


def make_definitions_df(spark, **variants):
    rows = [(name, None, None, arms) for name, arms in variants.items()]
    return make_df(spark, schemas.EXPERIMENT_DEFS, rows)


def make_users_df(spark, count):
    return spark.range(count).selectExpr("concat('user_', id) AS user_id")


def test_validation_reports_first_error_per_definition(spark):
    definitions = make_definitions_df(
        spark,
        a=[("x", 0.5)],
        b=[("x", 1.0)],
        c=[("x", 0.5), ("x", 0.5)],
        d=[("x", 1.5), ("X", -0.5)],
        e=[("x", 0.1), None],
    )
    assert [
        row[-1] for row in collect_sorted_rows(validate_definitions(definitions))
    ] == [
        "bad_weights",
        "too_few_variants",
        "repeated_name",
        "valid",
        "incomplete",
    ]


def test_traffic_split_matches_variant_weights(spark):
    definitions = make_definitions_df(
        spark, uneven=[("heavy", 0.9), ("unused", 0.0), ("light", 0.1)]
    )
    split_df = check_traffic_split(make_users_df(spark, 10_000), definitions)
    assert collect_sorted_rows(split_df, "variant", "users", "within_tolerance") == [
        ("heavy", 8967, True),
        ("light", 1033, True),
        ("unused", 0, True),
    ]


def test_adding_users_and_experiments_preserves_existing_assignments(spark):
    before_df = TrafficPlan(make_definitions_df(spark, a=EVEN_SPLIT)).assign(
        make_users_df(spark, 50)
    )
    after_df = TrafficPlan(
        make_definitions_df(spark, b=EVEN_SPLIT, a=EVEN_SPLIT)
    ).assign(make_users_df(spark, 80))
    assert set(collect_sorted_rows(before_df)) < set(collect_sorted_rows(after_df))


def test_exclusive_assignment_is_uniform_and_unbiased(spark):
    plan = TrafficPlan(
        make_definitions_df(
            spark, a=EVEN_SPLIT, b=EVEN_SPLIT, c=EVEN_SPLIT, d=EVEN_SPLIT, invalid=[]
        )
    )
    users = make_users_df(spark, 20_000)
    assignments = plan.assign_exclusively(users)

    assert (
        assignments.count()
        == assignments.select("user_id").distinct().count()
        == 20_000
    )
    assert assignments.exceptAll(
        plan.assign(users).select(*assignments.columns)
    ).isEmpty()
    is_low = f"{assignment_bucket('experiment_id', 'user_id')} < 0.5"
    group_sizes = Counter(
        collect_sorted_rows(
            assignments.selectExpr("experiment_id", f"{is_low} AS is_low")
        )
    )
    assert len(group_sizes) == 8
    assert all(abs(size - 2500) < 4 * math.sqrt(2500) for size in group_sizes.values())


def test_exclusive_assignment_only_reassigns_users_to_new_experiment(spark):
    users = make_users_df(spark, 500)
    before_df = TrafficPlan(
        make_definitions_df(spark, a=EVEN_SPLIT, b=EVEN_SPLIT)
    ).assign_exclusively(users)
    extended_definitions = make_definitions_df(
        spark, a=EVEN_SPLIT, b=EVEN_SPLIT, c=EVEN_SPLIT
    )
    after_df = TrafficPlan(extended_definitions).assign_exclusively(users)
    assert {
        row[1]
        for row in set(collect_sorted_rows(after_df))
        - set(collect_sorted_rows(before_df))
    } == {"c"}


def test_exclusive_assignment_is_empty_without_valid_definitions(spark):
    assert (
        TrafficPlan(make_definitions_df(spark, a=[]))
        .assign_exclusively(make_users_df(spark, 5))
        .isEmpty()
    )


def test_definitions_too_large_to_broadcast_produce_same_assignments(spark, request):
    definitions = make_definitions_df(spark, a=EVEN_SPLIT, b=EVEN_SPLIT, c=EVEN_SPLIT)
    users = make_users_df(spark, 300)
    expected = collect_sorted_rows(TrafficPlan(definitions).assign_exclusively(users))
    request.getfixturevalue("as_if_large")
    assert (
        collect_sorted_rows(TrafficPlan(definitions).assign_exclusively(users))
        == expected
    )


def test_enrolment_logs_exactly_the_missing_assignments(spark, data_dir):
    logged_events = log_assignment_events(spark, data_dir)
    missing_assignments_sql = f"""
        SELECT experiment_id, user_id, variant, 'experiment_assignment' AS event_type
        FROM ({load_expected_sql("assign_variants")})
        ANTI JOIN ({load_expected_sql("experiment_assignments")}) USING (experiment_id, user_id)"""
    assert_matches_sql(
        logged_events.drop("event_id"), connect(data_dir), missing_assignments_sql
    )
    assert logged_events.select("event_id").distinct().count() == logged_events.count()


@pytest.mark.parametrize("afterwards", [False, True])
def test_retrying_interrupted_enrolment_is_idempotent(spark, table, caplog, afterwards):
    table.store(make_events_df(spark, make_assignment("user_0", "a", None)))
    definitions = make_definitions_df(spark, a=EVEN_SPLIT, b=EVEN_SPLIT, broken=[])
    users = make_users_df(spark, 10)
    with stopped_at(EventTable, "store", afterwards=afterwards):
        enrol_users(users, definitions, table)
    with caplog.at_level(logging.WARNING):
        enrol_users(users, definitions, table)

    audit_df = audit_assignments(
        outcomes.extract_assignments(table.read()), definitions
    )
    assert collect_sorted_rows(audit_df.groupBy("status").count()) == [
        ("incomplete", 1),
        ("match", 19),
    ]
    assert table.read().dropna().count() == 20
    assert "broken: bad_weights" in caplog.text


def test_enrolment_avoids_collision_with_client_event_id(spark, table, tmp_path):
    definitions = make_definitions_df(spark, a=EVEN_SPLIT)
    users = make_users_df(spark, 2)
    baseline_events = enrol_users(
        users, definitions, EventTable(spark, str(tmp_path / "elsewhere"))
    )
    colliding_id_row = min(collect_sorted_rows(baseline_events, "event_id"))
    table.store(
        make_events_df(
            spark, (*colliding_id_row, *make_assignment("client", "b", "x")[1:])
        )
    )
    enrol_users(users, definitions, table)
    assert (
        len(set(collect_sorted_rows(table.read(), "event_id")))
        == table.read().count()
        == 3
    )


@pytest.mark.parametrize("taken_ids", [0, 1])
def test_enrolment_appends_without_sort_or_shuffle(spark, table, tmp_path, taken_ids):
    definitions = make_definitions_df(spark, a=EVEN_SPLIT, b=EVEN_SPLIT)
    users = make_users_df(spark, 10)
    baseline_events = enrol_users(
        users, definitions, EventTable(spark, str(tmp_path / "elsewhere"))
    )
    colliding_id_rows = collect_sorted_rows(baseline_events, "event_id")[:taken_ids]
    table.store(
        make_events_df(
            spark,
            *(
                (*id_row, *make_assignment("client", "c", "x")[1:])
                for id_row in colliding_id_rows
            ),
        )
    )
    with mock.patch.object(table, "append", wraps=table.append) as append_spy:
        logged_events = enrol_users(users, definitions, table)

    plan = get_executed_plan(append_spy.call_args.args[0])
    assert (plan.count("Sort"), plan.count("Exchange")) == (0, 0)
    ((event_ts, ingested_at, count),) = collect_sorted_rows(
        logged_events.groupBy("event_ts", "ingested_at").count()
    )
    assert (
        max(collect_sorted_rows(baseline_events, "ingested_at"))[0]
        < event_ts
        <= ingested_at
    )
    assert count == 20


def test_enrolment_writes_events_once_without_sorting(spark, table):
    original_parquet = DataFrameWriter.parquet
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_parquet
    ) as parquet_spy:
        enrol_users(
            make_users_df(spark, 10), make_definitions_df(spark, a=EVEN_SPLIT), table
        )

    written_dfs = [call.args[0]._df for call in parquet_spy.call_args_list]
    plans = [get_executed_plan(df) for df in written_dfs if "properties" in df.columns]
    assert len(plans) == 1
    assert "Sort [event_ts" not in plans[0]
    assert table.read().dropna().count() == 10


def test_id_lookup_reads_new_ids_once_and_matches_existing_ids_exactly(spark, table):
    def make_events_with_ids(*event_ids):
        return make_events_df(
            spark,
            *((event_id, *make_event("u", "click")[1:]) for event_id in event_ids),
        )

    table.store(make_events_with_ids("a", "a", "b", "", None))
    reads = spark.sparkContext.accumulator(0)
    assert (
        collect_sorted_rows(
            table.stored_ids(
                with_read_counter(make_events_with_ids("A", "b ", "c"), reads)
            )
        )
        == []
    )
    assert reads.value == 3
    assert collect_sorted_rows(
        table.stored_ids(make_events_with_ids("a", "a", "c", "", None))
    ) == [("",), ("a",)]


def test_enrolment_handles_duplicate_users_null_users_and_empty_input(spark, table):
    definitions = make_definitions_df(spark, a=EVEN_SPLIT)
    assert enrol_users(make_users_df(spark, 0), definitions, table).isEmpty()
    users = make_df(spark, "user_id string", [("u",), ("u",), (None,)])
    logged_events = enrol_users(users, definitions, table).selectExpr(
        "user_id", "variant IS NULL"
    )
    assert collect_sorted_rows(logged_events) == [
        ("u", False),
        ("u", False),
        (None, True),
    ]


def test_enrolment_rehashes_event_id_until_unique(spark, table):
    candidate_ids = [md5(b'["experiment_assignment","a","user_0"]').hexdigest()]
    for _ in range(2):
        candidate_ids.append(md5(candidate_ids[-1].encode()).hexdigest())
    table.store(
        make_events_df(
            spark,
            *(
                (event_id, *make_event("client", "click")[1:])
                for event_id in candidate_ids[:2]
            ),
        )
    )
    logged_events = enrol_users(
        make_users_df(spark, 1), make_definitions_df(spark, a=EVEN_SPLIT), table
    )
    assert collect_sorted_rows(logged_events, "event_id") == [(candidate_ids[2],)]
    assert list(Path(table.location.path).glob("_staging-*")) == []


def test_draft_is_invisible_to_readers_and_commit_fails_on_version_conflict(
    spark, table
):
    version = table.next_version()
    concurrent_event = make_event("other", "click")
    with table.draft(make_events_df(spark, make_event("drafted", "click"))) as draft:
        table.append(make_events_df(spark, concurrent_event))
        assert collect_sorted_rows(table.ever_stored()) == [concurrent_event]
        with pytest.raises(Py4JJavaError, match="already exists"):
            table.store(draft, version)
    assert collect_sorted_rows(table.read()) == [concurrent_event]
    assert list(Path(table.location.path).glob("_staging-*")) == []
