"""Tests for CLI job dispatch and error reporting."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from tailback import cli
from tailback.models.store import ModelStore
from tailback.plans.catalogue import QUERIES
from tests.comparing import assert_same_rows


@pytest.fixture
def tailback(spark, capsys):
    """Provide a CLI runner that asserts success and returns the job's JSON report, if any."""

    def run_cli(command_line: str) -> dict | None:
        assert cli.main(command_line.split()) == 0
        stdout_lines = capsys.readouterr().out.splitlines()
        return json.loads(stdout_lines[-1]) if stdout_lines else None

    return run_cli


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0 and command in capsys.readouterr().out


def test_end_to_end_from_polls_to_forecast(spark, tailback, small_data, tmp_path):
    topic_arg = f"--topic {tmp_path}/topic"
    gold_arg = f"--gold {tmp_path}/gold"
    model_args = f"--models {tmp_path}/models --names Random_Forest"
    assert tailback(
        f"publish-polls --polls {small_data}/flow_polls.parquet {topic_arg}"
    )["published"]
    stream_args = f"--silver {tmp_path}/silver --progress {tmp_path}/progress --once"
    tailback(f"stream-silver-and-gold {topic_arg} {gold_arg} {stream_args}")
    assert tailback(f"roads {gold_arg}")["unreadable_files"] == []
    assert tailback(f"status {gold_arg} --since 2000-01-01") == {"no_data": False}
    assert tailback(f"history {gold_arg} --since 2999-01-01") == {"no_data": True}
    assert tailback(f"train {gold_arg} {model_args} --forest-trees 3")[
        "training_examples"
    ]
    assert ModelStore(spark, tmp_path / "models").load("Random_Forest").tree_count == 3
    report = tailback(
        f"forecast {gold_arg} {model_args} --inverse-scale --output {tmp_path}/forecasts"
    )
    assert pq.read_table(tmp_path / "forecasts").num_rows == report["forecasts"] > 0


def test_runs_catalogue_query_by_name(tailback, small_data):
    assert tailback(f"query road_list --data {small_data}") == {"query": "road_list"}


@pytest.mark.parametrize(
    "command, query, time",
    [
        ("report-gold daily-summary {gold}", "daily_road_summary", "window_date"),
        ("report-silver map {silver}", "congestion_map", "hour_start"),
        (
            "report-forecasts accuracy {gold} {forecasts}",
            "forecast_accuracy",
            "forecast_date",
        ),
        ("report-drift {gold} --models {data}", "scaler_drift", "window_date"),
        (
            "jams {gold} --points {data}/road_points.parquet",
            "congestion_clusters",
            "window_start",
        ),
    ],
)
def test_incremental_report_matches_last_day_of_full_report(
    spark, tailback, small_data, tmp_path, command, query, time
):
    full_df = QUERIES[query](spark, small_data)
    (last_day,) = full_df.selectExpr(f"max(date({time}))").first()
    command_line = command.format(
        data=small_data,
        gold=f"--gold {small_data}/road_windows.parquet",
        silver=f"--silver {small_data}/speed_readings.parquet",
        forecasts=f"--forecasts {small_data}/forecast_log.parquet",
    )
    tailback(f"{command_line} --since {last_day} --output {tmp_path}/report")
    incremental_df = spark.read.parquet(f"{tmp_path}/report")
    assert_same_rows(incremental_df, full_df.filter(f"date({time}) = '{last_day}'"))


def test_missing_model_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert (
        cli.main(["forecast", "--gold", str(tmp_path), "--models", str(tmp_path)]) == 1
    )
    assert (
        f"tailback forecast: there is no scaler in {tmp_path}"
        in capsys.readouterr().err
    )


def test_invalid_setting_fails_fast(spark, tmp_path, capsys):
    command_line = (
        f"train --gold {tmp_path}/gold --models {tmp_path}/models --forest-trees 0"
    )
    assert cli.main(command_line.split()) == 1
    assert "unusable forest settings" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())
