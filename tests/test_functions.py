"""Boundary and edge-case tests for the column functions."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import array, col

from tailback.functions import clock, congestion, geo, numbers, seasons
from tailback.functions.payloads import parse_json_object
from tailback.sources.frames import create_small_df
from tests.odd_tables import MALFORMED_PAYLOADS, DST_TRANSITION


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against ``cases``, a mapping of arguments to expected results."""

    def check_cases(column_fn, arg_types: str, cases: dict) -> None:
        schema = ", ".join(
            f"argument_{i} {dtype}" for i, dtype in enumerate(arg_types.split())
        )
        arguments = [key if isinstance(key, tuple) else (key,) for key in cases]
        df = create_small_df(spark, arguments, schema)
        results = df.select(column_fn(*map(col, df.columns))).toArrow()[0].to_pylist()
        assert dict(zip(cases, results, strict=True)) == cases

    return check_cases


def test_iso_timestamps_are_parsed_to_utc(check):
    noon = datetime(2026, 3, 6, 12)
    valid_inputs = (
        "2026-03-06T12:00:00Z",
        "2026-03-06 12:00:00",
        "2026-03-06T17:30:00+05:30",
        "2026-03-06T17:30:00+0530",
        "2026-03-06T04:00:00.000-08",
    )
    invalid_inputs = (
        None,
        "",
        "2026-03-06",
        "2026-02-30T12:00:00Z",
        "2026-03-06T12:61:00Z",
        "2026-03-06T12:00:00+25:00",
        "2026-03-06T12:00:00 Asia/Kolkata",
        "2026-03-06T12:00:00Z\n",
    )
    cases = dict.fromkeys(valid_inputs, noon) | dict.fromkeys(invalid_inputs)
    cases["2026-03-08T02:30:00.25Z"] = DST_TRANSITION.replace(microsecond=250_000)
    check(clock.parse_utc, "string", cases)


def test_to_local_converts_utc_to_ist(check):
    cases = {datetime(2026, 3, 7, 21): DST_TRANSITION, None: None}
    check(clock.to_local, "timestamp_ntz", cases)


def test_iso_format_truncates_to_seconds(check):
    cases = {DST_TRANSITION.replace(microsecond=999_999): "2026-03-08T02:30:00"}
    check(clock.iso_text, "timestamp_ntz", cases)


def test_periods_are_start_inclusive_and_end_exclusive(check):
    cases = {
        DST_TRANSITION: DST_TRANSITION,
        DST_TRANSITION.replace(second=29, microsecond=999_999): DST_TRANSITION,
        DST_TRANSITION.replace(second=30): DST_TRANSITION.replace(second=30),
        datetime(1969, 12, 31, 23, 59, 45): datetime(1969, 12, 31, 23, 59, 30),
    }
    check(lambda ts: clock.period_start(ts, 30), "timestamp_ntz", cases)


def test_event_time_round_trip(check):
    timestamps = (
        datetime(1, 1, 1),
        datetime(1969, 6, 1),
        DST_TRANSITION,
        datetime(9999, 12, 31),
    )
    cases = dict(zip(timestamps, timestamps))
    check(
        lambda ts: clock.from_event_time(clock.to_event_time(ts)),
        "timestamp_ntz",
        cases,
    )


def test_category_lower_bounds_are_inclusive(check):
    cases = {
        0.0: "Low",
        0.2999: "Low",
        0.3: "Medium",
        0.6: "High",
        0.8: "Severe",
        1.4: "Severe",
    }
    check(congestion.category, "double", cases | {None: "Unknown"})


def test_congestion_index_is_clamped_and_requires_positive_free_flow_speed(check):
    cases = {(15.0, 60.0): 0.75, (90.0, 60.0): 0.0, (-6.0, 60.0): 1.0}
    cases |= dict.fromkeys([(15.0, 0.0), (15.0, -60.0), (None, 60.0), (15.0, None)])
    check(congestion.index_from_speeds, "double double", cases)


def test_congestion_level_is_not_clamped(check):
    cases = {
        (90.0, 60.0): -0.5,
        (-30.0, 60.0): 1.5,
        (30.0, -60.0): 1.5,
        (15.0, 0.0): None,
    }
    check(congestion.level_from_speeds, "double double", cases)


def test_trend_requires_three_windows_and_over_ten_percent_change(check):
    cases = {
        (0.5, 0.56, 3): "increasing",
        (0.5, 0.55, 3): "stable",
        (0.5, 0.45, 3): "stable",
        (0.5, 0.44, 3): "decreasing",
        (0.5, 0.9, 2): "stable",
        (None, 0.1, 3): "increasing",
        (0.1, None, 3): "decreasing",
        (None, None, 3): "stable",
    }
    check(congestion.trend, "double double int", cases)


def test_confidence_decreases_as_recent_deviation_increases(check):
    check(congestion.confidence, "double", {0.0: 0.95, 0.25: 0.75, 0.6: 0.5})


def test_rush_hour_ranges_are_end_inclusive(check):
    rush_period_by_hour = dict.fromkeys(range(7, 11), "morning") | dict.fromkeys(
        range(17, 21), "evening"
    )
    cases = {
        datetime(2026, 3, 8, hour, 59): rush_period_by_hour.get(hour)
        for hour in range(24)
    }
    check(seasons.rush, "timestamp_ntz", cases)


def test_week_starts_on_monday(check):
    def get_day_and_weekend_flag(ts):
        calendar_cols = seasons.calendar_columns(ts)
        return array(calendar_cols["day_of_week"], calendar_cols["is_weekend"])

    cases = {datetime(2026, 3, 2 + day): [day, int(day >= 5)] for day in range(7)}
    check(get_day_and_weekend_flag, "timestamp_ntz", cases)


def test_non_finite_numbers_become_null(check):
    check(
        numbers.finite,
        "double",
        {-1.5: -1.5} | dict.fromkeys([math.nan, math.inf, -math.inf]),
    )


def test_regression_metrics(spark):
    predictions = [("varies", 1.0, 2.0), ("varies", 5.0, 2.0), ("constant", 1.0, 2.0)]
    schema = "case string, actual double, predicted double"
    grouped = create_small_df(spark, predictions, schema).groupBy("case")
    metrics_df = grouped.agg(
        *numbers.regression_metrics(col("actual"), col("predicted"))
    )
    assert sorted(map(tuple, metrics_df.collect())) == [
        ("constant", 1.0, 1.0, None),
        ("varies", 2.0, math.sqrt(5), -0.25),
    ]


def test_json_parsing_requires_a_single_complete_object(check):
    cases = dict.fromkeys(MALFORMED_PAYLOADS) | {
        b"{}": {"segment_id": None, "lat": None},
        b' {"lat": 1, "more": [], "segment_id": "a"}\n': {
            "segment_id": "a",
            "lat": 1.0,
        },
        b'{"lat": "north", "segment_id": "a"}': {"segment_id": "a", "lat": None},
    }
    check(
        lambda payload: parse_json_object(payload, "segment_id string, lat double"),
        "binary",
        cases,
    )


def test_distance_check_handles_antimeridian_and_pole(check):
    def is_within_500m(lat, lon, other_lat, other_lon):
        return geo.is_within_distance(
            geo.to_cartesian(lat, lon), geo.to_cartesian(other_lat, other_lon), 500
        )

    cases = {
        (0.0, 0.0, 0.00449, 0.0): True,
        (0.0, 0.0, 0.0045, 0.0): False,
        (0.0, 179.999, 0.0, -179.999): True,
        (89.999, 0.0, 89.999, 180.0): True,
    }
    check(is_within_500m, "double double double double", cases)
