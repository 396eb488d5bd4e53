"""Emit an alert whenever a road's live congestion category changes.

The state store holds each road's latest live window and emits it into the next micro-batch that
contains that road. The full micro-batch bypasses the store, so it can be partitioned by day like
any time series, whereas a per-key stateful function would process a hot key in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tailback.functions import clock
from tailback.operators.alerts import detect_category_changes, filter_live_windows
from tailback.schemas import INDEX_COL
from tailback.sources.parquet import ParquetTable, Partitioning
from tailback.sources.tables import stream_gold
from tailback.streaming.runner import (
    EVERY_WINDOW,
    MicroBatch,
    TriggerConfig,
    cached,
    start_foreach_batch,
)

_MIN_ROW_ID = -(2**63)
_WINDOW_SCHEMA = f"road_id string, window_start long, row_id long, {INDEX_COL} double"


def alerts_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the alerts table: one row per category change, with the window that triggered it."""
    schema = (
        "road_id string, window_start timestamp_ntz, row_id bigint, previous_level string, "
        "congestion_level string, avg_congestion_index double"
    )
    partitioning = Partitioning("window_month", "left(string(window_start), 7)")
    return ParquetTable(spark, path, schema, partitioning)


def _get_latest_per_road(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sorted_batch = batch.sort_by(
            [("window_start", "descending"), ("row_id", "ascending")]
        )
        road_codes = sorted_batch["road_id"].dictionary_encode().indices.to_numpy()
        yield sorted_batch.take(np.unique(road_codes, return_index=True)[1])


def _update_road_state(
    key: tuple, fresh: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Store the road's latest live window in state and emit the previously stored one, if any."""
    previous_rows = (
        [(*key, state.get[0], _MIN_ROW_ID, state.get[1])] if state.exists else []
    )
    new_rows = [row for pdf in fresh for row in pdf.itertuples(index=False, name=None)]
    _, window_start, _, congestion_index = min(
        previous_rows + new_rows, key=lambda row: (-row[1], row[2])
    )
    state.update((int(window_start), float(congestion_index)))
    if previous_rows:
        yield pd.DataFrame(
            previous_rows, columns=["road_id", "window_start", "row_id", INDEX_COL]
        )


def _get_previous_windows(windows: DataFrame) -> DataFrame:
    window_start = col("window_start")
    return (
        windows.withColumn("window_start", clock.to_micros(window_start))
        .mapInArrow(_get_latest_per_road, _WINDOW_SCHEMA)
        .groupBy("road_id")
        .applyInPandasWithState(
            _update_road_state,
            _WINDOW_SCHEMA,
            "start long, index double",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("window_start", clock.from_micros(window_start))
    )


def start_category_alerts(
    spark: SparkSession,
    gold: str,
    target: str,
    progress: str,
    pace: TriggerConfig = EVERY_WINDOW,
) -> StreamingQuery:
    """Append an alert whenever a road's latest window changes its congestion category."""
    table = alerts_table(spark, target)

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            batch.append(table, detect_category_changes(filter_live_windows(batch_df)))

    gold_df = stream_gold(spark, gold, pace.max_files)
    valid_df = gold_df.select("road_id", "window_start", "row_id", INDEX_COL).dropna()
    return start_foreach_batch(
        valid_df.unionByName(_get_previous_windows(valid_df)),
        progress,
        pace,
        process_batch,
    )
