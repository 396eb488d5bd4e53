"""Command-line interface. Each command runs a job or stream and exposes its parameters as options.

Batch jobs print their report as one line of JSON. Streams log every micro-batch until stopped.
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tailback.errors import TailbackError
from tailback.jobs import (
    forecasts,
    gold,
    horizons,
    ingest,
    lookups,
    reports,
    training,
    views,
)
from tailback.jobs.results import JobResult
from tailback.models.fitting import TrainingSettings
from tailback.models.forecasting import INPUT_BUILDERS
from tailback.plans import catalogue
from tailback.session import build_session
from tailback.streaming import (
    activity,
    alerts,
    deduplication,
    feed,
    medallion,
    outcomes,
    retraining,
    sessions,
    system,
)
from tailback.streaming import forecasts as live_forecasts
from tailback.streaming.runner import TriggerConfig, await_queries

COMMANDS: dict[str, Callable] = {
    "publish-polls": ingest.publish_flow_polls,
    "quarantine": ingest.quarantine_messages,
    "backfill-silver": ingest.backfill_silver,
    "import-silver": ingest.import_silver,
    "replay-silver": ingest.replay_into_silver,
    "backfill-gold": gold.backfill_gold,
    "import-gold": gold.import_gold,
    "upsert-gold": gold.upsert_gold,
    "compact-gold": gold.compact_gold,
    "roll-up-gold": gold.roll_up_gold,
    "unite-legacy-gold": gold.unite_legacy_gold,
    "superseded": gold.list_superseded,
    "roads": lookups.list_roads,
    "status": lookups.current_status,
    "history": lookups.road_history,
    "latest-updates": lookups.latest_file_updates,
    "answer-status": lookups.serve_status_requests,
    "answer-history": lookups.serve_history_requests,
    "answer-forecasts": forecasts.serve_forecast_requests,
    "fit-scaler": training.fit_scaler,
    "train": training.train_forecasters,
    "train-road-forests": training.train_road_forests,
    "train-five-minute": horizons.train_five_minute_forecaster,
    "rank-features": training.rank_features,
    "walk-forward": horizons.walk_forward,
    "models": forecasts.list_models,
    "add-model": forecasts.add_own_model,
    "forecast": forecasts.forecast_roads,
    "issue-forecasts": forecasts.issue_forecasts,
    "forecast-steps": forecasts.forecast_steps,
    "forecast-five-minute": horizons.forecast_five_minutes,
    "backtest": forecasts.backtest_models,
    "messages-to-forecast": forecasts.messages_to_forecast,
    "report-gold": reports.report_on_gold,
    "report-silver": reports.report_on_silver,
    "report-forecasts": reports.report_on_forecasts,
    "report-drift": reports.report_drift,
    "jams": reports.find_jams,
    "query": catalogue.run_query,
    "view": views.show_view,
    "compact-view": views.compact_view,
    "stream-all": system.run_live_system,
    "stream-polls": system.start_polls,
    "stream-silver": medallion.start_silver,
    "stream-gold": medallion.start_gold,
    "stream-silver-and-gold": medallion.run_silver_and_gold,
    "stream-distinct": deduplication.start_deduplication,
    "stream-delivery-log": activity.start_delivery_log,
    "stream-sliding-averages": activity.start_sliding_averages,
    "stream-sessions": sessions.start_reporting_sessions,
    "stream-feed": feed.start_update_feed,
    "stream-alerts": alerts.start_category_alerts,
    "stream-forecasts": live_forecasts.start_live_forecasts,
    "stream-dashboard": live_forecasts.start_dashboard,
    "stream-outcomes": outcomes.start_forecast_outcomes,
    "stream-retraining": retraining.start_retraining,
}

# Parameters exposed as positional arguments with a fixed set of choices.
CHOICES = {
    "query": catalogue.QUERIES,
    "view": views.VIEWS,
    "gold_report": reports.GOLD_REPORTS,
    "silver_report": reports.SILVER_REPORTS,
    "forecast_report": reports.FORECAST_REPORTS,
}

# Option definitions shared by all commands. Defaults come from each function's signature.
OPTIONS: dict[str, dict[str, Any]] = {
    "topic": dict(help="the raw topic: kafka://host:port/name, or a Parquet folder"),
    "silver": dict(help="the table of cleaned readings"),
    "gold": dict(help="the table of road windows"),
    "models": dict(help="the folder of saved models"),
    "polls": dict(help="the log of calls to the flow service"),
    "points": dict(help="the list of roads with their positions"),
    "requests": dict(help="the log of dashboard requests"),
    "forecasts": dict(help="the table of issued forecasts"),
    "legacy": dict(help="gold as older writers left it"),
    "stored": dict(help="the table to copy from"),
    "target": dict(help="the table to write"),
    "unanswered": dict(help="the table that lists what gets no answer"),
    "messages": dict(help="the folder that receives the update messages"),
    "dashboard": dict(help="the table of every road's status and forecast"),
    "code": dict(help="a Python file that defines predict(steps)"),
    "progress": dict(help="where the stream keeps its position and state"),
    "table": dict(help="a table that a batch job or live view keeps"),
    "data": dict(help="a folder that holds the tables under their usual names"),
    "source": dict(help="the source that the messages name"),
    "road": dict(help="use this road alone"),
    "roads": dict(nargs="+", help="use these roads alone"),
    "model": dict(help="the name of a model"),
    "names": dict(nargs="+", help="the names of the models"),
    "fill": dict(
        choices=sorted(INPUT_BUILDERS), help="how gaps in the features are filled"
    ),
    "inverse_scale": dict(
        action="store_true", help="give the forecast as an unscaled index"
    ),
    "newest_file_only": dict(
        action="store_true", help="read only the file written last"
    ),
    "since": dict(
        type=datetime.date.fromisoformat, help="the first day to cover, as YYYY-MM-DD"
    ),
    "until": dict(
        type=datetime.datetime.fromisoformat, help="the latest end of a window to cover"
    ),
    "hours": dict(type=float, help="how far back from each road's newest window"),
    "metres": dict(type=float, help="how far apart two roads of a jam may be"),
    "minutes": dict(type=int, help="the length of a window"),
    "window_seconds": dict(type=int, help="the length of a window"),
    "delay_seconds": dict(type=int, help="how long a window waits for late readings"),
    "pause_seconds": dict(type=int, help="the longest pause within a session"),
    "steps": dict(type=int, help="how many windows to forecast"),
    "days": dict(
        type=int, help="how many of the last days to train on, by default all"
    ),
    "test_days": dict(type=int, help="how many of the last days to test"),
}


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the parameters after the session. Keyword-only ones are left to Python callers."""
    parameters = list(inspect.signature(function).parameters.values())[1:]
    return [param for param in parameters if param.kind is not param.KEYWORD_ONLY]


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_trigger_options(
    parser: argparse.ArgumentParser, default: TriggerConfig
) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--every", type=float, default=default.seconds, help="seconds per batch"
    )
    group.add_argument(
        "--once", action="store_true", help="work off what is there, then end"
    )
    parser.add_argument(
        "--max-files", type=int, help="the most files that one batch takes"
    )


def _add_model_settings(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("model settings")
    for section, settings in dataclasses.asdict(TrainingSettings()).items():
        for name, value in settings.items():
            flag = _to_flag(f"{section}_{name}")
            group.add_argument(
                flag, type=type(value), default=value, metavar=str(value)
            )


def _parse_model_settings(args: argparse.Namespace) -> TrainingSettings:
    sections = {
        section: type(settings)(
            **{key: getattr(args, f"{section}_{key}") for key in vars(settings)}
        )
        for section, settings in vars(TrainingSettings()).items()
    }
    return TrainingSettings(**sections)


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for param in _get_cli_parameters(function):
        name, default = param.name, param.default
        if name == "pace":
            _add_trigger_options(parser, default)
        elif name == "settings":
            _add_model_settings(parser)
        elif name in CHOICES:
            parser.add_argument(
                name, choices=CHOICES[name], metavar="NAME", help="%(choices)s"
            )
        elif default is param.empty:
            parser.add_argument(_to_flag(name), required=True, **OPTIONS[name])
        else:
            option = parser.add_argument(
                _to_flag(name), default=default, **OPTIONS[name]
            )
            option.help += " (default: %(default)s)" if default else ""
    if inspect.get_annotations(function, eval_str=True)["return"] is JobResult:
        parser.add_argument(
            "--output", help="write the job's rows to this new Parquet folder"
        )
        parser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry in :data:`COMMANDS`."""
    parser = argparse.ArgumentParser(
        "tailback", description="Road-speed analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="a Spark setting, which takes the place of the library's own",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_options(subparser, function)
    return parser


def _get_argument(args: argparse.Namespace, name: str) -> Any:
    if name == "pace":
        return TriggerConfig(None if args.once else args.every, args.max_files)
    return _parse_model_settings(args) if name == "settings" else getattr(args, name)


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command to completion."""
    function = COMMANDS[args.command]
    kwargs = {
        param.name: _get_argument(args, param.name)
        for param in _get_cli_parameters(function)
    }
    result = function(spark, **kwargs)
    if isinstance(result, StreamingQuery):
        await_queries(result)
    elif isinstance(result, JobResult):
        if args.output:
            result.rows.write.parquet(args.output)
        elif args.show:
            result.rows.show(args.show, truncate=60)
        print(json.dumps(result.report, default=str))


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, reusing the active session if there is one, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tailback").setLevel(logging.INFO)
    app_name = f"tailback {args.command}"
    spark_conf = dict(args.conf)
    spark = SparkSession.getActiveSession() or build_session(
        app_name, args.master, spark_conf
    )
    try:
        execute(spark, args)
    except TailbackError as error:
        print(f"{app_name}: {error}", file=sys.stderr)
        return 1
    return 0
