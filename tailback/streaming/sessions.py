"""Sessionize each road's readings incrementally, allowing for arbitrarily late data.

Each task first pre-aggregates its readings into partial sessions, so a high-volume road reaches
Spark's state store as a few rows. These are merged with the road's existing sessions, and only
changed sessions are written.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, expr, try_divide
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tailback.errors import InvalidSetting
from tailback.functions import clock
from tailback.operators.readings import filter_valid_readings
from tailback.sources.changes import ChangelogTable
from tailback.sources.parquet import daily_partitioning
from tailback.sources.tables import stream_readings
from tailback.streaming.runner import EVERY_MINUTE, TriggerConfig, start_upsert_stream

SESSION_GAP_SECONDS = 120

_SESSION_SCHEMA = (
    "road_id string, first_event long, last_event long, reading_count long, index_sum double, "
    "index_count long"
)
_SUM_DTYPES = {"reading_count": "i8", "index_sum": "f8", "index_count": "i8"}
_SESSION_DTYPE = np.dtype(
    [("first_event", "i8"), ("last_event", "i8"), *_SUM_DTYPES.items()]
)


def sessions_table(spark: SparkSession, path: str) -> ChangelogTable:
    """Return the table with one row per session, partitioned by session start date."""
    schema = (
        "road_id string, first_event timestamp_ntz, last_event timestamp_ntz, "
        "reading_count bigint, mean_index double"
    )
    partitioning = daily_partitioning("first_date", "first_event")
    return ChangelogTable(spark, path, schema, ["road_id", "first_event"], partitioning)


def _to_session_array(rows: pa.RecordBatch | pd.DataFrame) -> np.ndarray:
    return np.asarray(
        np.rec.fromarrays(
            [rows[name].to_numpy() for name in _SESSION_DTYPE.names], _SESSION_DTYPE
        )
    )


def _merge_sessions(
    sessions: np.ndarray, road_indices: np.ndarray, pause: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each road's sessions that are at most ``pause`` microseconds apart.

    Return the merged sessions and their road indices.
    """
    sorted_ends = sessions["last_event"][
        np.lexsort((sessions["last_event"], road_indices))
    ]
    order = np.lexsort((sessions["first_event"], road_indices))
    sessions = sessions[order]
    road_indices = road_indices[order]
    is_new_session = (road_indices[1:] != road_indices[:-1]) | (
        sessions["first_event"][1:] > sorted_ends[:-1] + pause
    )
    start_indices = np.flatnonzero(np.append(True, is_new_session))
    merged = sessions[start_indices]
    merged["last_event"] = np.maximum.reduceat(sorted_ends, start_indices)
    for name in _SUM_DTYPES:
        merged[name] = np.add.reduceat(sessions[name], start_indices)
    return merged, road_indices[start_indices]


def _preaggregate_sessions(
    batches: Iterator[pa.RecordBatch], pause: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        encoded_roads = batch["road_id"].dictionary_encode()
        sessions, road_indices = _merge_sessions(
            _to_session_array(batch), encoded_roads.indices.to_numpy(), pause
        )
        columns = {name: sessions[name] for name in _SESSION_DTYPE.names}
        yield pa.record_batch(
            {"road_id": encoded_roads.dictionary.take(road_indices), **columns}
        )


def _emit_session_changes(
    key: tuple, fresh: Iterator[pd.DataFrame], state: GroupState, pause: int
) -> Iterator[pd.DataFrame]:
    existing = np.frombuffer(state.get[0] if state.exists else b"", _SESSION_DTYPE)
    sessions = np.concatenate([existing, *map(_to_session_array, fresh)])
    merged, _ = _merge_sessions(sessions, np.zeros(len(sessions)), pause)
    state.update((merged.tobytes(),))
    deleted = existing[~np.isin(existing["first_event"], merged["first_event"])]
    changes = np.concatenate([deleted, merged[~np.isin(merged, existing)]])
    is_deleted = np.arange(len(changes)) < len(deleted)
    yield pd.DataFrame(changes).assign(road_id=key[0], removed=is_deleted)


def start_reporting_sessions(
    spark: SparkSession,
    silver: str,
    target: str,
    progress: str,
    pace: TriggerConfig = EVERY_MINUTE,
    pause_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Maintain each road's reporting sessions, split at gaps longer than ``pause_seconds``.

    A late reading may merge two sessions into one.
    """
    if pause_seconds < 1:
        raise InvalidSetting(
            f"a pause must last at least a second, not {pause_seconds}"
        )
    gap_micros = pause_seconds * 1_000_000
    event_micros = clock.to_micros(col("timestamp_ist_ts"))
    readings = filter_valid_readings(
        stream_readings(spark, silver, pace.max_files)
    ).select(
        "road_id",
        event_micros.alias("first_event"),
        event_micros.alias("last_event"),
        expr("1L AS reading_count"),
        expr("coalesce(congestion_index, 0D) AS index_sum"),
        expr("bigint(congestion_index IS NOT NULL) AS index_count"),
    )
    changes = (
        readings.mapInArrow(
            partial(_preaggregate_sessions, pause=gap_micros), _SESSION_SCHEMA
        )
        .groupBy("road_id")
        .applyInPandasWithState(
            partial(_emit_session_changes, pause=gap_micros),
            f"{_SESSION_SCHEMA}, removed boolean",
            "sessions binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .withColumns(
            {
                name: clock.from_micros(col(name))
                for name in ("first_event", "last_event")
            }
        )
        .withColumn("mean_index", try_divide("index_sum", "index_count"))
    )
    return start_upsert_stream(changes, sessions_table(spark, target), progress, pace)
