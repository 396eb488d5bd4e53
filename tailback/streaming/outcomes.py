"""Match issued forecasts to their actual values as forecasts and gold windows arrive."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import collect_set, expr, inline, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tailback.operators.examples import HORIZON_SECONDS
from tailback.schemas import INDEX_COL
from tailback.sources.changes import ChangelogTable
from tailback.sources.parquet import daily_partitioning
from tailback.sources.tables import stream_gold, stream_table
from tailback.streaming.runner import TriggerConfig, start_upsert_stream

# Trigger once per forecast horizon, since the actual value takes that long to arrive anyway.
EVERY_HORIZON = TriggerConfig(seconds=HORIZON_SECONDS)

_ISSUED_FORECAST_SCHEMA = (
    "forecast_id bigint, road_id string, model string, predicted_timestamp timestamp_ntz, "
    "predicted_congestion_index double"
)


def outcome_table(spark: SparkSession, path: str) -> ChangelogTable:
    """Return the table with one row per forecast; ``actual`` is null until its window arrives."""
    schema = f"{_ISSUED_FORECAST_SCHEMA}, actual double, forecast_error double"
    partitioning = daily_partitioning("forecast_date", "predicted_timestamp")
    return ChangelogTable(
        spark, path, schema, ["forecast_id", "predicted_timestamp"], partitioning
    )


def start_forecast_outcomes(
    spark: SparkSession,
    forecasts: str,
    gold: str,
    target: str,
    progress: str,
    pace: TriggerConfig = EVERY_HORIZON,
) -> StreamingQuery:
    """Maintain one row per issued forecast with its latest actual congestion index and error.

    Either side may arrive arbitrarily late, and an updated window corrects earlier rows. A
    stream-stream join supports neither, so both sides are unioned and aggregated by road and time.
    """
    forecasts_df = stream_table(
        spark, forecasts, _ISSUED_FORECAST_SCHEMA, pace.max_files
    ).select(
        "road_id",
        "predicted_timestamp",
        struct("forecast_id", "model", "predicted_congestion_index").alias("forecast"),
    )
    windows = stream_gold(spark, gold, pace.max_files).filter("road_id IS NOT NULL")
    actuals_df = windows.selectExpr(
        "road_id", "window_start AS predicted_timestamp", "row_id", INDEX_COL
    )
    outcomes_df = (
        forecasts_df.unionByName(actuals_df, allowMissingColumns=True)
        .groupBy("road_id", "predicted_timestamp")
        .agg(
            collect_set("forecast").alias("issued"),
            max_by(INDEX_COL, "row_id").alias("actual"),
        )
        .select("road_id", "predicted_timestamp", "actual", inline("issued"))
        .withColumn("forecast_error", expr("predicted_congestion_index - actual"))
    )
    return start_upsert_stream(
        outcomes_df, outcome_table(spark, target), progress, pace
    )
