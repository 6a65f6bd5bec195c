"""Test summary document export and validation."""

import json
import logging
from pathlib import Path

import pytest

from liftworks.plans import full_runs
from liftworks.sources import schemas
from liftworks.sources.readers import read_documents
from tests.building import (
    make_arm_events,
    make_load_rows,
    make_df,
    stopped_at,
    collect_sorted_rows,
)

# Synthetic mutations of a valid summary document, each paired with its expected violations.
SUMMARY_MUTATION_CASES = {
    "nothing": (lambda doc: None, []),
    "no funnel": (
        lambda doc: doc.pop("funnel") and doc.update(experiments=[]),
        ["missing_section"],
    ),
    "null funnel": (lambda doc: doc.update(funnel=None), ["empty"]),
    "no signups": (lambda doc: doc["event_summary"].pop(1), ["missing_type"]),
    "zero count": (lambda doc: doc["event_summary"][0].update(count=0), ["bad_count"]),
    "text count": (lambda doc: doc["event_summary"][0].update(count="0"), []),
    "two steps": (lambda doc: doc["funnel"].pop(), ["wrong_steps"]),
    "rising": (lambda doc: doc["funnel"][2].update(users=21), ["not_decreasing"]),
    "over 100": (
        lambda doc: doc["funnel"][0].update(conversion_rate_pct=100.01),
        ["bad_rate"],
    ),
    "no variants": (
        lambda doc: doc["experiments"][0].update(variants=[], analysis=None),
        ["no_variants"],
    ),
    "no control": (
        lambda doc: doc["experiments"][0]["variants"].pop(0),
        ["missing_control"],
    ),
    "empty arm": (
        lambda doc: doc["experiments"][1]["variants"][1].update(users=0),
        ["no_users"],
    ),
    "no analysis": (
        lambda doc: doc["experiments"][0].pop("analysis"),
        ["missing_analysis"],
    ),
    "empty analysis": (
        lambda doc: doc["experiments"][0].update(analysis={}),
        ["bad_decision", "missing_fields"],
    ),
    "large p": (
        lambda doc: doc["experiments"][0]["analysis"].update(p_value=1.5),
        ["bad_p_value"],
    ),
    "null p": (lambda doc: doc["experiments"][0]["analysis"].update(p_value=None), []),
}


@pytest.mark.parametrize("stage", ["load_events", "export_summary", "write_reports"])
def test_full_run_recovers_from_interruption_after_any_stage(
    spark, table, output, stage
):
    events = [
        *make_arm_events("a", "control", 100, 10),
        *make_arm_events("a", "treatment", 100, 30),
    ]
    loads_df = make_df(spark, schemas.EVENT_LOADS, make_load_rows(events))
    with stopped_at(full_runs, stage, afterwards=True):
        full_runs.load_and_analyze(loads_df, table, output)
    analysis = full_runs.load_and_analyze(loads_df, table, output)

    assert table.read().count() == len(events)
    assert collect_sorted_rows(analysis.results, "p_value", "decision") == [
        (0.000407, "SHIP")
    ]
    (experiment,) = json.loads(Path(output, "summary.json").read_text())["experiments"]
    assert experiment["analysis"]["p_value"] == 0.000407
    assert Path(output, "reports.txt").read_text().count("DECISION: SHIP") == 1
