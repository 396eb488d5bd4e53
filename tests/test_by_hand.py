"""Tests for report queries on small boundary cases with hand-computed expected results."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from math import sqrt

import pytest

from tailback.operators.features import FEATURES
from tailback.plans.catalogue import QUERIES
from tailback.session import run_concurrently
from tests import rows
from tests.comparing import assert_same_rows
from tests.rows import START, time_at_step, issued, make_reading, window, windows

DAY = date(2026, 3, 6)
MIDNIGHT = datetime(2026, 3, 7)
FRIDAY = 4
TABLE_SCHEMAS = {
    "road_windows": rows.GOLD_SCHEMA,
    "speed_readings": rows.READINGS_SCHEMA,
    "forecast_log": rows.FORECASTS_SCHEMA,
    "road_points": rows.POINTS_SCHEMA,
    "traffic_messages": rows.TOPIC_SCHEMA,
    "flow_polls": rows.POLLS_SCHEMA,
}
_FLOW_RESPONSE_BODY = json.dumps({"flowSegmentData": {"currentSpeed": 10}})
# For road "a" below, training backfills the first row's change and rolling stds from the second.
_EXPECTED_FEATURE_SKEW = {"congestion_change": 0.4} | dict.fromkeys(
    ("congestion_rolling_std_3", "congestion_rolling_std_6"), sqrt(0.08)
)

# Query name -> (input tables, expected rows).
CASES = {
    "daily_road_summary": (
        {
            "road_windows": [
                window("a", time_at_step(0), 1.0),
                *windows("a", [0.2, 0.3, 0.6, 0.8, 0.8, None]),
                window("a", MIDNIGHT, None, None),
            ]
        },
        [
            ("a", DAY, 6, 30, 0.54, 0.8, time_at_step(3), 1, 1, 1, 2, 1),
            ("a", MIDNIGHT.date(), 1, None, None, None, None, 0, 0, 0, 0, 1),
        ],
    ),
    "weekly_congestion_profile": (
        {
            "road_windows": [
                window("a", time_at_step(119), 0.2),
                window("a", START + timedelta(days=7), 0.4, 50),
                window("a", time_at_step(120), 0.9),
            ]
        },
        [
            ("a", FRIDAY, 8, 2, 2, 40, 0.3, sqrt(0.02), -0.2),
            ("a", FRIDAY, 9, 1, 1, 30, 0.9, None, 0.4),
        ],
    ),
    "rush_hour_ranking": (
        {
            "road_windows": [
                *(window(road, START, 0.5) for road in "aBCDEFGHIJ"),
                *windows("z", [0.6, 0.0], datetime(2026, 3, 6, 10, 59, 30)),
                *windows("z", [1.0, 0.1, 0.3], datetime(2026, 3, 6, 16, 59, 30)),
            ]
        },
        [
            (DAY, "morning", 1, "z", 0.6, 1),
            *(
                (DAY, "morning", rank, road, 0.5, 1)
                for rank, road in enumerate("BCDEFGHIJ", 2)
            ),
            (DAY, "evening", 1, "z", 0.2, 2),
        ],
    ),
    "congestion_episodes": (
        {
            "road_windows": windows("a", [0.6, 0.59, 0.7, None, 0.9])
            + windows("a", [0.7, 0.8], MIDNIGHT - rows.STEP)
        },
        [
            ("a", time_at_step(0), time_at_step(1), 1, 0.6, 30, False),
            ("a", time_at_step(2), time_at_step(3), 1, 0.7, 30, False),
            ("a", time_at_step(4), time_at_step(5), 1, 0.9, 30, False),
            ("a", MIDNIGHT - rows.STEP, MIDNIGHT + rows.STEP, 2, 0.8, 30, True),
        ],
    ),
    "congestion_spikes": (
        {
            "road_windows": windows("spike", [0.1, 0.2, 0.3, None, None, None, 0.51])
            + windows("three deviations", [0.1, 0.2, 0.3, 0.5])
            + windows("least jump", [0.2, 0.2, 0.2, 0.3])
            + windows("stale baseline", [0.1, 0.1, 0.1, None, None, None, None, 0.9])
        },
        [("spike", time_at_step(6), 0.51, 3, 0.2, 0.1)],
    ),
    "coverage_gaps": (
        {
            "road_windows": [
                *windows("a", [0.5, None]),
                window("a", time_at_step(3)),
                window("b", time_at_step(9)),
            ]
        },
        [
            ("a", time_at_step(2), time_at_step(3), 1, False),
            ("a", time_at_step(4), time_at_step(10), 6, True),
        ],
    ),
    "congestion_map": (
        {
            "speed_readings": [
                *[make_reading("a", time_at_step(0), index=0.2)] * 3,
                make_reading("b", time_at_step(119), index=0.8, lat=12.909),
                make_reading("c", time_at_step(0), index=None, lat=-0.001),
                make_reading("d", time_at_step(0), lat=90.1),
            ]
        },
        [(1290, 7760, START, 4, 2, 0.5, 0.8), (-1, 7760, START, 1, 1, None, None)],
    ),
    "source_agreement": (
        {
            "speed_readings": [
                *(
                    make_reading("a", time_at_step(step), speed)
                    for step, speed in ((0, 10), (0.9, 30), (1, 40))
                ),
                *(
                    make_reading("a", time_at_step(step), 26, source="Flow")
                    for step in (0, 1, 2)
                ),
                make_reading("a", time_at_step(0), source=None),
            ]
        },
        [("a", "Flow", "probe", 2, -4, 10)],
    ),
    "best_model_per_road": (
        {
            "road_windows": windows("a", [0.5] * 5),
            "forecast_log": [
                issued("a", time_at_step(step), predicted, model)
                for model, predicted, steps in (
                    ("b", 0.75, 6),
                    ("a", 0.25, 5),
                    ("few", 0.5, 4),
                )
                for step in range(steps)
            ],
        },
        [("a", "a", 0.25, 5, 2)],
    ),
    "forecast_category_confusion": (
        {
            "road_windows": windows("a", [0.3, 0.3, 0.59, None]),
            "forecast_log": [issued("a", time_at_step(0), 1.2)] * 2
            + [issued("a", time_at_step(step), 0.3) for step in (1, 2, 3)],
        },
        [
            ("LSTM", "Medium", "Severe", 1, 1 / 3),
            ("LSTM", "Medium", "Medium", 2, 2 / 3),
        ],
    ),
    "confidence_calibration": (
        {
            "road_windows": windows("a", [0.5]),
            "forecast_log": [
                issued("a", START, predicted, confidence=confidence)
                for predicted, confidence in ((0.6, 0.9), (0.2, 0.95), (0.5, 0.59))
            ],
        },
        [("LSTM", 90, 2, 0.925, 0.2, sqrt(0.05)), ("LSTM", 50, 1, 0.59, 0, 0)],
    ),
    "smoothing_forecast": (
        {
            "road_windows": windows("a", [0.0, 1.0, None, 0.3])
            + windows("flat", [0.5] * 2)
            + windows("single", [0.5])
        },
        [("a", 3, 0.3, sqrt(0.5), 0.3), ("flat", 2, 0.1, 0, 0.5)],
    ),
    "train_serve_skew": (
        {"road_windows": windows("a", [0.2, 0.6]) + windows("flat", [0.5] * 2)},
        [
            (
                name,
                4,
                *[int(name in _EXPECTED_FEATURE_SKEW)] * 2,
                _EXPECTED_FEATURE_SKEW.get(name, 0.0),
            )
            for name in FEATURES
        ],
    ),
    "ingest_repair_report": (
        {
            "traffic_messages": [
                rows.make_message(sent=time_at_step(-2), congestion_index=1),
                rows.make_message(sent=time_at_step(-2.05), congestion_index=1.01),
                rows.make_message(sent=time_at_step(1)),
                rows.make_message(sent="never", speed_freeflow_kmph=0),
                rows.record(""),
            ]
        },
        [
            ("probe", START, 4, 1, 1, 1, 1, 1, 1, 61.5),
            (None, START, 1, 0, 0, 0, 1, 1, 0, None),
        ],
    ),
    "flow_poll_health": (
        {
            "flow_polls": [
                *(
                    rows.make_poll(_FLOW_RESPONSE_BODY, status)
                    for status in (200, None, 503)
                ),
                rows.make_poll("{}"),
            ]
        },
        [("a", START, 4, 1, 1, 1, 1)],
    ),
    "unscorable_roads": (
        {
            "road_windows": windows("six", [0.5] * 6)
            + windows("five", [0.5] * 5) * 2
            + windows("blank", [None] * 6),
            "road_points": [{"segment_id": road} for road in ("six", "five", "silent")],
        },
        [
            ("five", "not_enough_data", 5, time_at_step(4), True),
            ("blank", "no_values", 6, time_at_step(5), False),
            ("silent", "no_data", 0, None, True),
        ],
    ),
    "persistence_forecast": (
        {
            "road_windows": windows("a", [0.9, 0.2, 0.2, 0.2, None, 0.6, None])
            + windows("long silent", [0.7] + [None] * 20)
            + windows("five", [0.5] * 5)
        },
        [
            (
                "a",
                "persistence",
                time_at_step(16),
                0.6,
                0.6,
                30,
                time_at_step(6),
                1 - sqrt(0.048),
            ),
            (
                "long silent",
                "persistence",
                time_at_step(30),
                0.7,
                0.7,
                30,
                time_at_step(20),
                0.95,
            ),
        ],
    ),
    "persistence_metrics": (
        {"road_windows": windows("a", [0.2] * 6 + [0.4, None, 0.8])},
        [("a", "train", 2, 0.3, sqrt(0.1), -1.5), ("a", "test", 1, 0, 0, None)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dirs = {name: tmp_path_factory.mktemp(name) for name in CASES}

    def run_case(name: str):
        for table_name, input_rows in CASES[name][0].items():
            rows.append_parquet_file(
                data_dirs[name] / f"{table_name}.parquet",
                input_rows,
                TABLE_SCHEMAS[table_name],
            )
        return QUERIES[name](spark, str(data_dirs[name])).toArrow()

    tasks = [lambda name=name: run_case(name) for name in CASES]
    return dict(zip(CASES, run_concurrently(spark, tasks)))


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    columns = results[name].column_names
    expected = [dict(zip(columns, row, strict=True)) for row in CASES[name][1]]
    assert_same_rows(results[name], expected)
