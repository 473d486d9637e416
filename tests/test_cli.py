"""End-to-end CLI tests, from a synthetic raw log to a live alert."""

from __future__ import annotations

import json

import pytest

from floodgauge.cli import main
from tests.builders import log_line


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments) -> list[str]:
        assert main([str(argument) for argument in arguments]) == 0
        return capsys.readouterr().out.splitlines()

    return run_command


def test_raw_log_to_alert_end_to_end(run, tmp_path):
    log, events, topic, output = (
        tmp_path / name for name in ("a.log", "events", "topic", "out")
    )
    log.write_text("\n".join([log_line(0), "junk", log_line(4), log_line(4, "/a.png")]))
    trigger_args = ("--trigger", "available-now")

    assert run("preprocess", log, events) == ["4 lines read, 3 kept"]
    report = list(map(json.loads, run("report", events)))
    assert [row["request_count"] for row in report if row["section"] == "anomaly"] == [
        500
    ] * 5
    assert len(run("report-logs", log, events, "--threshold", 1)) == 3

    assert run("status", output) == []
    run("replay", events, topic, "--start", "2030-01-01T00:00:00")
    run("detect", topic, output, tmp_path / "checkpoint", *trigger_args)
    assert json.loads(run("status", output)[0])["state"] == "ok"
    run("inject", topic, "--start", "2030-01-01T00:00:03")
    run("detect", topic, output, tmp_path / "checkpoint", *trigger_args)
    assert json.loads(run("status", output)[0])["state"] == "alert"
    assert json.loads(run("status", output, "--series")[-1])["request_count"] == 501

    dirs = (tmp_path / "incidents", tmp_path / "other")
    (incident,) = run(
        "stream", "incidents", topic, *dirs, *trigger_args, "--set", "threshold=501"
    )
    assert {"window_count": 4, "peak_count": 502}.items() <= json.loads(
        incident
    ).items()
    drill_output = run(
        "drill", events, output, "--profile", "initial", "--start", "2031-01-01"
    )
    assert json.loads(drill_output[-1])["request_count"] == 1001
    assert len(run("status", output)) == 2


def test_detector_accepts_calibrated_settings_and_new_job_can_backfill(
    run, small_dir, tmp_path
):
    topic = tmp_path / "topic"
    trigger_args = ("--trigger", "available-now")
    detector_dirs = (topic, tmp_path / "metrics", tmp_path / "progress")
    assert run("calibrate", small_dir)[0].split()[::2] == ["--threshold", "--watermark"]
    run("inject", topic)
    run(
        "detect",
        *detector_dirs,
        *trigger_args,
        "--threshold",
        500,
        "--watermark",
        90,
        "--lookback",
        5,
    )
    run("detect", *detector_dirs, *trigger_args)
    status = json.loads(run("status", detector_dirs[1])[0])
    assert (status["latest_count"], status["state"]) == (500, "ok")

    totals_dirs = (topic, tmp_path / "totals", tmp_path / "checkpoint")
    assert run("stream", "totals", *totals_dirs, *trigger_args, "--from-newest") == []
    run("load-backlog", *totals_dirs)
    assert (
        json.loads(run("stream", "totals", *totals_dirs, *trigger_args)[0])[
            "backlog_count"
        ]
        == 500
    )


def test_named_query_can_be_listed_and_saved(spark, run, small_dir, tmp_path):
    assert any(line.startswith("burst_episodes ") for line in run("queries"))
    assert run("query", "event_validation_report", small_dir, "--save", tmp_path) == []
    assert spark.read.parquet(str(tmp_path)).count() == 6


@pytest.mark.parametrize(
    "arguments", [["report"], ["query", "burst_episodes"], ["query", "what"]]
)
def test_invalid_arguments_print_error_and_exit_nonzero(
    spark, capsys, tmp_path, arguments
):
    assert main([*arguments, str(tmp_path / "nowhere")]) == 1
    assert capsys.readouterr().err.startswith("error: ")
