"""Generators for a small test dataset consisting mostly of edge cases.

All data is synthetic, including the corrupted payloads.
"""

from __future__ import annotations

import json
import math
import shutil
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests import rows
from tests.rows import STEP

MIDNIGHT = datetime(2026, 3, 7)
# This wall-clock time does not exist in the test session's time zone (DST gap).
DST_TRANSITION = datetime(2026, 3, 8, 2, 30)

EDGE_CASE_IDS = (
    "",
    "a",
    "A",
    "a ",
    'rue d\'été, "nord"',
    "道路",
    "\U0001f6a6",
    "～",
    "x" * 300,
)
_INDEX_BOUNDARIES = (0.0, 0.3, 0.6, 0.8, 1.0)

MALFORMED_PAYLOADS = (
    None,
    b"",
    b" ",
    b"null",
    b"42",
    b'"text"',
    b"not json",
    b"<html>busy</html>",
    b'{"segment_id": "a", "timestamp_utc": "2026-03-06T18:3',
    b'[{"segment_id": "a", "timestamp_utc": "2026-03-06T18:30:00Z"}]',
    b'{"segment_id": "a", "timestamp_utc": "2026-03-06T18:30:00Z"} and more',
    b'{"segment_id": "a"},{"segment_id": "b"}',
    b'{"segment_id": "a", "timestamp_utc": "2026-03-06T18:30:00Z"}],"x":[1',
    b'{"segment_id": "a", "timestamp_utc": "2026-03-06T18:30:00Z"}],"intact":true} junk',
    b'{"segment_id": "a", "timestamp_utc": "2026-03-06T18:30:00Z"},{}] junk',
    b"{'segment_id': 'a'}",
    b'{"segment_id": "\xff\xfe", "timestamp_utc": "2026-03-06T18:30:00Z"}',
)
_EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "yesterday",
    "2026-03-06",
    "2026-02-30T10:00:00Z",
    "2026-03-06T25:00:00Z",
    "1970-01-01T00:00:00Z",
    "1969-06-01T00:00:10Z",
    "2026-03-06 18:31:05",
    "2026-03-06T18:31:05.250Z",
    "2026-03-07T00:01:05+05:30",
    "2026-03-06T10:31:05-08:00",
)
_EDGE_CASE_FIELDS = (
    {"congestion_index": 1.7},
    {"congestion_index": -0.2},
    {"congestion_index": "high"},
    {"speed_freeflow_kmph": 0},
    {"speed_freeflow_kmph": -5},
    {"speed_freeflow_kmph": None},
    {"speed_current_kmph": 70},
    {"speed_current_kmph": "31"},
    {"speed_current_kmph": [1, {"a": 2}]},
    {"travel_time_sec": 12.5},
    {"travel_time_sec": 2**40},
    {"source": None},
    {"source": "Probe", "extra": {"nested": True}},
)


def _maybe_missing(rng: Random, value: float, missing: float = 0.15) -> float | None:
    return rng.choice((None, math.nan)) if rng.random() < missing else value


def _random_congestion_index(rng: Random, missing: float = 0.15) -> float | None:
    value = (
        rng.choice(_INDEX_BOUNDARIES) if rng.random() < 0.15 else round(rng.random(), 4)
    )
    return _maybe_missing(rng, value, missing)


def _make_series(rng: Random, road, timestamps, missing: float = 0.15) -> list[dict]:
    def sample_speed() -> float | None:
        return _maybe_missing(rng, round(rng.uniform(3, 70), 3), missing)

    return [
        rows.window(road, time, _random_congestion_index(rng, missing), sample_speed())
        for time in timestamps
    ]


def _timestamps_around(
    time: datetime, steps_before: int, steps_after: int
) -> list[datetime]:
    return [time + step * STEP for step in range(-steps_before, steps_after)]


def gold(rng: Random) -> list[dict]:
    """Generate gold series with midnight crossings, date gaps, multi-day null runs and rewrites."""
    daily_times = [
        MIDNIGHT - timedelta(days=days) for days in (900, 400, *range(16, 0, -1))
    ]
    overnight_times = [
        time for day in daily_times[-4:] for time in _timestamps_around(day, 3, 2)
    ]
    table = [
        row
        for road in EDGE_CASE_IDS
        for row in _make_series(rng, road, _timestamps_around(MIDNIGHT, 17, 9))
    ]
    table += _make_series(rng, None, _timestamps_around(MIDNIGHT, 3, 3))
    table += _make_series(rng, "sparse", daily_times)
    table += _make_series(
        rng, "nights", overnight_times + _timestamps_around(DST_TRANSITION, 3, 3)
    )
    table += _make_series(rng, "holes", daily_times[:-5] + overnight_times, missing=0.6)
    for length in (1, 2, 5, 6, 7, 8):
        table += _make_series(
            rng,
            f"short {length}",
            _timestamps_around(MIDNIGHT, 1, length - 1),
            missing=0,
        )
    table += rows.windows("constant", [0.7] * 14, MIDNIGHT - 7 * STEP)
    table += rows.windows(
        "spike", [0.1, 0.11, None, 0.1, 0.12, 0.9, 0.1], MIDNIGHT - 5 * STEP
    )
    table += rows.windows("no index", [None] * 9, MIDNIGHT)
    table += rows.windows("one index", [None] * 4 + [0.4] + [None] * 4, MIDNIGHT)
    table += [rows.window("no speed", time, speed=None) for time in overnight_times]
    daily_indexes_by_road = {
        "fades": [0.2, 0.9, 0.4] + [None] * 15,
        "wakes": [None] * 16 + [0.5, 0.1],
    }
    for road, indexes in daily_indexes_by_road.items():
        table += [rows.window(road, *window) for window in zip(daily_times, indexes)]
    # Exceed the ranking's top-N limit with mostly tied roads at the end of the evening rush hour.
    for road in (*EDGE_CASE_IDS, *"vwxyz"):
        indexes = [*rng.sample((0.1, 0.2, 0.3), 3), rng.choice((0.4, 0.4, None)), 1.0]
        table += rows.windows(
            f"{road} in a rush", indexes, MIDNIGHT - timedelta(minutes=182)
        )

    for row in rng.sample(
        [row for row in table if row["road_id"] in (*EDGE_CASE_IDS, None)], 40
    ):
        table += _make_series(rng, row["road_id"], [row["window_start"]], missing=0.4)
    for row in rng.sample(table, 30):
        row["row_id"] += 1_000_000
    for row in table:
        row["file_id"] = rng.randrange(6)
        row["written_at"] = MIDNIGHT + timedelta(minutes=row["file_id"] % 3)
    return table


def road_points(rng: Random) -> list[dict]:
    """Generate points along a corridor for a subset of roads, some close enough to cluster."""
    roads = (*EDGE_CASE_IDS, "constant", "spike", "short 5", "never reported")
    return [
        {
            "segment_id": road,
            "lat": 12.9 + rng.uniform(0, 0.002),
            "lon": 77.6 + 0.003 * i,
        }
        for i, road in enumerate(roads)
    ]


def readings(rng: Random) -> list[dict]:
    """Generate three batches of readings spanning midnight, with late, duplicate and empty rows."""
    table = []
    for batch_id, minute in ((2, -8), (3, -2), (7, 6)):
        for _ in range(130):
            seconds = rng.choice((rng.uniform(-200, 300), 30 * rng.randrange(-6, 10)))
            row = rows.make_reading(
                rng.choice((*EDGE_CASE_IDS, None, "a", "a", "a")),
                MIDNIGHT + timedelta(minutes=minute, seconds=seconds),
                speed=_maybe_missing(
                    rng, rng.choice((0.0, -3.0, 999.0, rng.uniform(3, 70)))
                ),
                index=_random_congestion_index(rng),
                speed_freeflow_kmph=_maybe_missing(rng, rng.choice((0.0, 41.0, 57.0))),
                lat=_maybe_missing(rng, rng.choice((12.9, 12.905, 0.29, -0.01, 91.0))),
                travel_time_sec=rng.choice((None, 0, -1, *range(60, 600, 45))),
                source=rng.choice(("probe", "flow_api", "Probe", None)),
                batch_id=batch_id,
            )
            table += [row] * rng.choice((1, 1, 1, 3))
        table.append({"batch_id": batch_id})
    return [
        *table,
        {"batch_id": 5},
        rows.make_reading("a", datetime(1969, 6, 1), batch_id=2),
    ]


def messages(rng: Random) -> list[dict]:
    """Generate valid messages around local midnight, plus invalid and duplicate messages."""
    local_midnight_utc = MIDNIGHT - timedelta(hours=5, minutes=30)
    table = [
        rows.make_message(
            road, time, speed_current_kmph=rng.randrange(5, 60), speed_freeflow_kmph=57
        )
        for road in (*EDGE_CASE_IDS[:6], None)
        for time in _timestamps_around(local_midnight_utc, 6, 7)
    ]
    table += [
        rows.make_message("a", timestamp_str) for timestamp_str in _EDGE_CASE_TIMESTAMPS
    ]
    table += [
        rows.make_message("A", local_midnight_utc, **fields)
        for fields in _EDGE_CASE_FIELDS
    ]
    table += [
        rows.make_message("nights", DST_TRANSITION - timedelta(hours=hours))
        for hours in (0, 5.5)
    ]
    table += [
        rows.record(payload)
        for payload in (*MALFORMED_PAYLOADS, "{}", '{"Segment_ID": "a"}')
    ]
    table += [rows.record(row["msg_value"]) for row in rng.sample(table, 25)]
    for row in table:
        row["appended_at"] = local_midnight_utc + timedelta(
            seconds=rng.uniform(-300, 4000)
        )
    return table


def polls(rng: Random) -> list[dict]:
    flows = [{}, None, "none", [], {"currentspeed": 30}, {"currentSpeed": "fast"}]
    flows += [
        {
            "currentSpeed": current,
            "freeFlowSpeed": freeflow,
            "currentTravelTime": seconds,
        }
        for current in (30, 70.5, -4, None, "31")
        for freeflow, seconds in ((57, 90), (0, 12.5), (-1, 2**40), (None, "60"))
    ]
    bodies = [json.dumps({"flowSegmentData": flow, "version": 4}) for flow in flows]
    bodies += [None, "", "{}", "<html>busy</html>", bodies[-1][:-9], f"[{bodies[-1]}]"]
    poll_times = (MIDNIGHT + timedelta(seconds=0.999), DST_TRANSITION)
    return [
        rows.make_poll(body, status, rng.choice(EDGE_CASE_IDS), rng.choice(poll_times))
        for body in bodies
        for status in (200, rng.choice((200, 204, 429, None)))
    ]


def make_legacy_rows(rng: Random) -> list[dict]:
    window_starts = (
        "2026-03-06T18:00:30",
        "2026-03-08 02:30:00",
        "2026-02-30 10:00:00",
        "soon",
        "",
        None,
    )
    time_windows = (
        None,
        {"start_ts": None, "end_ts": MIDNIGHT},
        {"start_ts": MIDNIGHT, "end_ts": None},
    )
    return [
        {
            "road_id": rng.choice(("a", None)),
            "window_start": window_start,
            "time_window": time_window,
            "avg_speed": _maybe_missing(rng, 30.0, missing=0.5),
            "avg_congestion_index": _random_congestion_index(rng),
        }
        for window_start in window_starts * 2
        for time_window in time_windows
    ]


def requests(rng: Random, windows: list[dict]) -> list[dict]:
    roads = [*dict.fromkeys(row["road_id"] for row in windows), "unknown"]
    table = [
        rows.make_request("current", road, datetime(2000, 1, 1))
        for road in ("a", "unknown", None)
    ]
    for row in rng.sample(windows, 120):
        delay = timedelta(
            seconds=rng.choice((-0.000001, 0, 29.9, 4000, 90_000, 900_000))
        )
        table.append(
            rows.make_request("current", row["road_id"], row["window_end"] + delay)
        )
    for road in roads:
        for hours in rng.sample((None, -1, 0, 24, 48, 2**31 - 1), 3):
            table.append(rows.make_request("historical", road, history_hours=hours))
        for model in (None, "GRU_LSTM", "Random_Forest", "lstm", ""):
            table.append(rows.make_request("predict", road, model_name=model))
    return table


def forecast_log(rng: Random, windows: list[dict]) -> list[dict]:
    table = [
        rows.issued(
            row["road_id"],
            row["window_start"]
            + timedelta(seconds=rng.choice((0, 0, 0, 0, 1, 86_400))),
            rng.uniform(0, 1.2),
            rng.choice(("LSTM", "lstm", "GRU")),
            rng.choice((0.5, 0.6, 0.7, 0.79, 0.8, 0.9, 0.95)),
        )
        for row in windows
        if row["road_id"] is not None
    ]
    for model in ("tied b", "tied a"):
        table += [
            rows.issued("constant", time, 0.7, model)
            for time in _timestamps_around(MIDNIGHT, 3, 3)
        ]
    return table + rng.sample(table, 30)


def build_tables() -> dict[str, tuple]:
    """Return a mapping of table name to ``(rows, schema)``."""
    rng = Random(7)
    windows = gold(rng)
    return {
        "road_windows": (windows, rows.GOLD_SCHEMA),
        "road_points": (road_points(rng), rows.POINTS_SCHEMA),
        "speed_readings": (readings(rng), rows.READINGS_SCHEMA),
        "traffic_messages": (messages(rng), rows.TOPIC_SCHEMA),
        "flow_polls": (polls(rng), rows.POLLS_SCHEMA),
        "legacy_windows": (make_legacy_rows(rng), rows.LEGACY_SCHEMA),
        "api_requests": (requests(rng, windows), rows.REQUESTS_SCHEMA),
        "forecast_log": (forecast_log(rng, windows), rows.FORECASTS_SCHEMA),
    }


def write_dataset(data_dir: Path, models_from: str, empty: bool = False) -> str:
    """Write each table as two Parquet files in random row order, and copy the saved models."""
    for name, (table, schema) in build_tables().items():
        table = [] if empty else Random(1).sample(table, len(table))
        for file_rows in (table[::2], table[1::2]):
            rows.append_parquet_file(data_dir / f"{name}.parquet", file_rows, schema)
    for model_path in Path(models_from).glob("saved_*.parquet"):
        (shutil.copytree if model_path.is_dir() else shutil.copyfile)(
            model_path, data_dir / model_path.name
        )
    return str(data_dir)
