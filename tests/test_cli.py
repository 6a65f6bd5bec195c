"""Tests for CLI commands, their output files and exit codes."""

import json
import shlex
from pathlib import Path

import pytest

from liftworks.cli.main import main
from liftworks.sources import readers, schemas
from tests.building import make_arm_events, make_load_rows, make_event, write_table
from tests.odd_tables import RECEIVED_AT

EVENTS = [
    *make_arm_events("a", "control", 100, 10),
    *make_arm_events("a", "treatment", 100, 30),
]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""

    def run_command(command):
        exit_code = main(
            [arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)], spark
        )
        return exit_code, "".join(capsys.readouterr())

    write_table(
        tmp_path / "loads" / "1.parquet", schemas.EVENT_LOADS, make_load_rows(EVENTS)
    )
    write_table(tmp_path / "log" / "1.parquet", schemas.RAW_EVENTS, EVENTS)
    variants = [{"name": name, "weight": 0.5} for name in ("control", "treatment")]
    (tmp_path / "defs.json").write_text(
        json.dumps({"experiment_id": "b", "variants": variants})
    )
    return run_command


def test_pipeline_from_load_to_validated_summary(run):
    assert run("load --source @loads --table @events --output @out") == (
        0,
        "Inserted 480, skipped 0, stored 480.\n",
    )
    assert "DECISION: SHIP" in run("analyze --table @events")[1]
    assert (
        "DECISION: INCONCLUSIVE"
        in run("analyze --table @events --min-sample-size 101")[1]
    )
    assert run("check-models --table @events --output @out")[0] == 0
    assert (
        "|40 " in run("sql --table @events --marts @out 'SELECT * FROM fct_funnel'")[1]
    )
    assert run("update-journeys --table @events --output @out")[0] == 0
    assert run("update-rolling-users --table @events --output @out")[0] == 0
    assert run("export --table @events --output @site")[0] == 0
    exit_code, cli_output = run("gate --source @site --output @out")
    assert (
        exit_code == 0
        and "Experiment a: SHIP (p=0.0004)" in cli_output
        and "out/violations" in cli_output
    )
    assert "After: 480 events in 4 files" in run("compact --table @events")[1]
    assert run("publish-catalog --table @events --output @out --database shop")[0] == 0
    assert "event_date=2025-03-03" in run("archive --table @events")[1]


def test_end_to_end_commands(run, tmp_path):
    assert run("load-and-validate --source @loads --output @out")[0] == 0
    _, cli_output = run(
        "load-and-analyze --source @loads --table @events --output @out"
    )
    assert "DECISION: SHIP" in cli_output

    (tmp_path / "spool").write_text('{"user_id": "new", "event_type": "page_view"}\n')
    source_args = "--source @spool --bodies-for /ingest/single"
    assert (
        run(f"collect-and-export {source_args} --table @events --output @out")[0] == 0
    )
    assert run(f"collect {source_args} --table @events --output @out") == (
        0,
        "Appended 0 events.\n",
    )
    assert (
        json.loads((tmp_path / "out" / "summary.json").read_text())["funnel"][0][
            "users"
        ]
        == 201
    )


def test_validation_failures_exit_nonzero(run, tmp_path):
    rows_without_page_views = make_load_rows([make_event("u1", "signup")])
    write_table(
        tmp_path / "bad" / "1.parquet", schemas.EVENT_LOADS, rows_without_page_views
    )
    exit_code, cli_output = run("load-and-validate --source @bad --output @out")
    assert (exit_code, cli_output.splitlines()[-1]) == (
        1,
        "Failed: 1 of 1 documents failed",
    )
    exit_code, cli_output = run("check-models --table @bad --output @out")
    assert (exit_code, cli_output.splitlines()[-1]) == (
        1,
        "Failed: 2 of 26 checks failed",
    )


def test_gate_command_fails_without_documents(run, tmp_path):
    (tmp_path / "empty.json").touch()
    (tmp_path / "bare").mkdir()
    for source in ("nowhere", "empty.json", "bare"):
        assert run(f"gate --source @{source} --output @out")[0] == 1


def test_analyze_prints_nothing_for_missing_table(run):
    assert run("analyze --table @nowhere") == (0, "")


def test_streaming_collector_reads_json_lines(run, spark, tmp_path):
    body = json.dumps({"user_id": "u1", "event_type": "click"})
    request = {
        "request_id": 1,
        "received_at": RECEIVED_AT.isoformat(),
        "endpoint": "/ingest/single",
    }
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "1.json").write_text(json.dumps({**request, "body": body}))
    path_args = "--table @events --output @out --progress @p"
    command = f"stream-collect --source @inbox --format json {path_args}"
    assert run(command)[0] == 0
    assert readers.read_events(spark, f"{tmp_path}/events").count() == 1
    assert (tmp_path / "p" / "commits").is_dir()


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("stream-dedup --source @loads", "first_arrivals"),
        ("stream-assign --table @log --definitions @defs.json", "assignments"),
        ("stream-journeys --table @log", "user_journeys"),
        ("stream-funnel --table @log", "funnel"),
        ("stream-hours --table @log", "hourly_events"),
        ("stream-monitor --table @log", "decisions"),
        ("stream-conversions --table @log", "conversions"),
    ],
)
def test_stream_commands_publish_their_table(run, tmp_path, line, table):
    assert run(f"{line} --output @out")[0] == 0
    assert list(Path(tmp_path, "out", table).glob("*-0000000001/*.parquet"))
