"""Jobs that read and compact the tables backing live views."""

from __future__ import annotations

import datetime

from pyspark.sql import SparkSession

from tailback.jobs.results import JobResult, finish_job
from tailback.streaming import activity, forecasts, outcomes, sessions

VIEWS = {
    "sliding-averages": activity.sliding_table,
    "sessions": sessions.sessions_table,
    "delivery-log": activity.delivery_log_table,
    "forecasts": forecasts.live_forecast_table,
    "dashboard": forecasts.dashboard_table,
    "outcomes": outcomes.outcome_table,
}


def show_view(spark: SparkSession, view: str, table: str) -> JobResult:
    """Return the current rows of a live view."""
    return finish_job("show view", VIEWS[view](spark, table).read(), view=view)


def compact_view(
    spark: SparkSession, view: str, table: str, since: datetime.date | None = None
) -> JobResult:
    """Drop a live view's superseded rows. Safe while it runs; schedule like gold compaction."""
    changelog = VIEWS[view](spark, table)
    files_replaced = changelog.compact(since)
    return finish_job(
        "compact view", changelog.read(), view=view, files_replaced=files_replaced
    )
