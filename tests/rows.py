"""Schemas and row factories for building small test tables."""

from __future__ import annotations

import itertools
import json
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2026, 3, 6, 8)
STEP = timedelta(seconds=30)

_TIMESTAMP_TYPE = pa.timestamp("us")
_COLUMNS_BY_TYPE = {
    pa.string(): "segment_id road_id timestamp_utc source body endpoint model_name model",
    pa.binary(): "msg_key msg_value",
    pa.int32(): "http_status travel_time_sec history_hours",
    pa.int64(): "poll_id msg_offset batch_id row_id file_id request_id forecast_id",
    _TIMESTAMP_TYPE: "polled_at appended_at timestamp_ist_ts window_start window_end written_at "
    "requested_at predicted_timestamp last_update",
    pa.struct(
        [("start_ts", _TIMESTAMP_TYPE), ("end_ts", _TIMESTAMP_TYPE)]
    ): "time_window",
}
_TYPE_BY_COLUMN = {
    name: dtype for dtype, names in _COLUMNS_BY_TYPE.items() for name in names.split()
}


def _layout(columns: str) -> pa.Schema:
    return pa.schema(
        [(name, _TYPE_BY_COLUMN.get(name, pa.float64())) for name in columns.split()]
    )


POINTS_SCHEMA = _layout("segment_id lat lon")
POLLS_SCHEMA = _layout("poll_id segment_id lat lon polled_at http_status body")
TOPIC_SCHEMA = _layout("msg_offset msg_key msg_value appended_at")
READINGS_SCHEMA = _layout(
    "segment_id timestamp_utc timestamp_ist_ts lat lon speed_current_kmph speed_freeflow_kmph "
    "travel_time_sec congestion_index source batch_id"
)
GOLD_SCHEMA = _layout(
    "row_id road_id window_start window_end avg_speed avg_congestion_index mean_congestion_level "
    "file_id written_at"
)
LEGACY_SCHEMA = _layout("road_id avg_speed avg_congestion_index time_window").append(
    pa.field("window_start", pa.string())
)
REQUESTS_SCHEMA = _layout(
    "request_id requested_at endpoint road_id model_name history_hours"
)
FORECASTS_SCHEMA = _layout(
    "forecast_id road_id model predicted_timestamp predicted_congestion_index "
    "current_congestion_index current_speed last_update confidence_score"
)

# IDs increase monotonically, so creation order simulates write order.
_ids = itertools.count(1)


def time_at_step(step: float) -> datetime:
    """Return the timestamp ``step`` windows after :data:`START`."""
    return START + step * STEP


def window(road, start: datetime, index=0.5, speed=30.0, **others) -> dict:
    return {
        "row_id": next(_ids),
        "road_id": road,
        "window_start": start,
        "window_end": start + STEP,
        "avg_speed": speed,
        "avg_congestion_index": index,
        "mean_congestion_level": index,
        "file_id": 0,
        "written_at": START,
    } | others


def windows(road, indexes: Sequence, start: datetime = START) -> list[dict]:
    """Build consecutive window rows for a road, one per congestion index value."""
    return [
        window(road, start + step * STEP, index) for step, index in enumerate(indexes)
    ]


def make_reading(road, time: datetime | None, speed=30.0, index=0.5, **others) -> dict:
    return {
        "segment_id": road,
        "timestamp_ist_ts": time,
        "lat": 12.9,
        "lon": 77.6,
        "speed_current_kmph": speed,
        "speed_freeflow_kmph": 60.0,
        "travel_time_sec": 100,
        "congestion_index": index,
        "source": "probe",
        "batch_id": 0,
    } | others


def record(payload: bytes | str | None, appended_at: datetime = START) -> dict:
    """Build a raw topic record with the given payload."""
    value = payload.encode() if isinstance(payload, str) else payload
    return {
        "msg_offset": next(_ids),
        "msg_key": b"key",
        "msg_value": value,
        "appended_at": appended_at,
    }


def make_message(road="a", sent: datetime | str | None = START, **others) -> dict:
    """Build a well-formed record; ``sent`` is a UTC datetime or a raw ``timestamp_utc`` value."""
    fields = {
        "segment_id": road,
        "timestamp_utc": f"{sent.isoformat()}Z" if isinstance(sent, datetime) else sent,
        "speed_current_kmph": 30,
        "speed_freeflow_kmph": 60,
        "source": "probe",
    }
    return record(json.dumps(fields | others))


def make_poll(
    body: str | None, status: int | None = 200, road="a", time: datetime = START
) -> dict:
    location = {"segment_id": road, "lat": 12.9, "lon": 77.6}
    return {
        "poll_id": next(_ids),
        **location,
        "polled_at": time,
        "http_status": status,
        "body": body,
    }


def make_request(endpoint: str, road, time: datetime = START, **others) -> dict:
    fields = {"requested_at": time, "endpoint": endpoint, "road_id": road}
    return {"request_id": next(_ids), **fields, **others}


def issued(road, time: datetime, predicted=0.5, model="LSTM", confidence=0.8) -> dict:
    """Build a forecast log row."""
    return {
        "forecast_id": next(_ids),
        "road_id": road,
        "model": model,
        "predicted_timestamp": time,
        "predicted_congestion_index": predicted,
        "current_congestion_index": 0.4,
        "current_speed": 30.0,
        "last_update": time - 10 * STEP,
        "confidence_score": confidence,
    }


def append_parquet_file(table_dir, rows: Iterable[dict], schema: pa.Schema) -> str:
    """Atomically add one Parquet file to ``table_dir`` and return the directory path."""
    table_dir = Path(table_dir)
    name = uuid.uuid4().hex
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / f".{name}")
    (table_dir / f".{name}").rename(table_dir / f"{name}.parquet")
    return str(table_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
