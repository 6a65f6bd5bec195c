"""Tests for mart builds, data quality checks, custom SQL projects and incremental updates."""

import pytest
from liftworks.operators.behavior.journeys import user_journeys
from liftworks.plans import custom_sql, incremental, marts
from liftworks.plans.retention import archive_events
from liftworks.sources.tables import UpsertTable
from tests.building import (
    START,
    timestamp_at,
    make_event,
    make_events_df,
    stopped_at,
    collect_sorted_rows,
)


def test_each_check_type_detects_violations(spark, output):
    duplicate_event = make_event("u1", "signup")
    events_df = make_events_df(
        spark,
        duplicate_event,
        duplicate_event,
        make_event("u2", "Click"),
        ("e", None, "click", START, None, None),
    )
    results_df = marts.build_and_check_models(events_df, output)

    assert results_df.count() == 26
    assert collect_sorted_rows(results_df.filter("NOT passed").drop("passed")) == [
        ("fct_funnel", "monotonic", "users_reached", 1),
        ("fct_funnel", "not_null", "conversion_rate_pct", 3),
        ("fct_user_journey", "not_null", "user_id", 1),
        ("raw_events", "accepted_values", "event_type", 1),
        ("raw_events", "not_null", "user_id", 1),
        ("raw_events", "unique", "event_id", 1),
        ("stg_events", "accepted_values", "event_type", 1),
        ("stg_events", "not_null", "user_id", 1),
        ("stg_events", "unique", "event_id", 1),
    ]


def write_project(project_dir, **statements):
    for path, statement in statements.items():
        sql_file = project_dir / f"{path.replace('__', '/')}.sql"
        sql_file.parent.mkdir(parents=True, exist_ok=True)
        sql_file.write_text(statement)
    return project_dir


def test_invalid_projects_are_rejected(spark, tmp_path, output):
    with pytest.raises(FileNotFoundError):
        custom_sql.run_project(make_events_df(spark), tmp_path / "nowhere", output)
    project_dir = write_project(tmp_path / "project", models__fct_funnel="SELECT 1")
    with pytest.raises(ValueError, match="fct_funnel"):
        custom_sql.run_project(make_events_df(spark), project_dir, output)


@pytest.mark.parametrize("afterwards", [False, True])
def test_incremental_journeys_match_full_rebuild_after_interruption(
    spark, table, output, afterwards
):
    first_batch = [
        make_event("a", "page_view", timestamp_at(days=2)),
        make_event("untouched", "signup"),
    ]
    second_batch = [
        make_event("a", "page_view", timestamp_at(days=1)),
        make_event("b", "purchase", plan="pro", amount=9),
    ]
    third_batch = [make_event("b", "purchase", plan="solo", amount=3)]
    table.store(make_events_df(spark, *first_batch))
    incremental.update_journeys(table, output)
    table.store(make_events_df(spark, *second_batch))
    with stopped_at(UpsertTable, "upsert", afterwards=afterwards):
        incremental.update_journeys(table, output)
    archive_events(table)
    table.store(make_events_df(spark, *third_batch))
    incremental.update_journeys(table, output)

    journeys_table = incremental.update_journeys(table, output)
    assert collect_sorted_rows(journeys_table.read()) == collect_sorted_rows(
        user_journeys(make_events_df(spark, *first_batch, *second_batch, *third_batch))
    )
    latest_changes_df = journeys_table.changes(
        journeys_table.version() - 1, journeys_table.version()
    )
    assert ("untouched",) not in collect_sorted_rows(latest_changes_df, "user_id")
