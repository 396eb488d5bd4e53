"""Traffic and forecast reports over the full history or, for nightly runs, recent days only."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from tailback import schemas
from tailback.jobs.results import JobResult, finish_job
from tailback.models.store import open_models
from tailback.operators import jams, monitoring, patterns, readings, windows
from tailback.sources.parquet import read_table
from tailback.sources.tables import read_gold, read_readings

GOLD_REPORTS = {
    "daily-summary": patterns.daily_summary,
    "weekly-profile": patterns.weekly_profile,
    "rush-hour-ranking": patterns.rush_hour_ranking,
    "episodes": patterns.congestion_episodes,
    "gaps": patterns.coverage_gaps,
    "spikes": patterns.congestion_spikes,
    "train-serve-skew": monitoring.train_serve_skew,
}
SILVER_REPORTS = {
    "speed-percentiles": readings.speed_percentiles,
    "travel-time-reliability": readings.travel_time_reliability,
    "active-roads": readings.active_roads,
    "map": readings.congestion_map,
    "source-agreement": readings.source_agreement,
    "late-readings": windows.late_reading_audit,
}
FORECAST_REPORTS = {
    "accuracy": monitoring.daily_accuracy,
    "best-model": monitoring.best_model_per_road,
    "confusion": monitoring.category_confusion,
    "calibration": monitoring.confidence_calibration,
}


def report_on_gold(
    spark: SparkSession,
    gold_report: str,
    gold: str,
    roads: Sequence[str] | None = None,
    since: datetime.date | None = None,
) -> JobResult:
    """Run one of ``GOLD_REPORTS`` on the aggregated traffic windows.

    With ``since``, every series is truncated to start on that date, as is any ongoing episode.
    """
    report_df = GOLD_REPORTS[gold_report](read_gold(spark, gold, roads, since))
    return finish_job("report on gold", report_df, report=gold_report, since=since)


def report_on_silver(
    spark: SparkSession,
    silver_report: str,
    silver: str,
    since: datetime.date | None = None,
) -> JobResult:
    """Run one of ``SILVER_REPORTS`` on the individual readings."""
    report_df = SILVER_REPORTS[silver_report](read_readings(spark, silver, since))
    return finish_job("report on silver", report_df, report=silver_report, since=since)


def report_on_forecasts(
    spark: SparkSession,
    forecast_report: str,
    forecasts: str,
    gold: str,
    since: datetime.date | None = None,
) -> JobResult:
    """Evaluate logged forecasts against the actual values of their target windows."""
    forecasts_df = read_table(spark, forecasts, schemas.FORECAST_LOG)
    if since is not None:
        forecasts_df = forecasts_df.filter(col("predicted_timestamp") >= lit(since))
    report_df = FORECAST_REPORTS[forecast_report](
        forecasts_df, read_gold(spark, gold, since=since)
    )
    return finish_job(
        "report on forecasts", report_df, report=forecast_report, since=since
    )


def find_jams(
    spark: SparkSession,
    gold: str,
    points: str,
    metres: float = jams.LINK_DISTANCE_METRES,
    since: datetime.date | None = None,
) -> JobResult:
    """Cluster neighbouring roads that are congested in the same window into traffic jams."""
    points_df = read_table(spark, points, schemas.ROAD_POINTS)
    clusters_df = jams.congestion_clusters(
        read_gold(spark, gold, since=since), points_df, metres
    )
    return finish_job("find jams", clusters_df, metres=metres, since=since)


def report_drift(
    spark: SparkSession, gold: str, models: str, since: datetime.date | None = None
) -> JobResult:
    """Report which features drift outside their training ranges each day, as a retraining signal.

    Features depend on earlier windows, so the full gold table is read even when ``since`` is set.
    """
    training_ranges = open_models(spark, models).overall_ranges()
    drift_df = monitoring.scaler_drift(read_gold(spark, gold), training_ranges)
    if since is not None:
        drift_df = drift_df.filter(col("window_date") >= since)
    return finish_job("report drift", drift_df, since=since)
