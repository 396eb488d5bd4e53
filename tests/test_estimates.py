"""Check that sketch-based estimates are within their error bounds of the exact results."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import pandas as pd
import pytest

from tailback.plans import patterns
from tests import odd_tables, rows


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write the edge-case readings, plus enough rows for one road and one hour to force sketch compression."""
    rng = Random(5)
    base_dir = tmp_path_factory.mktemp("busy")
    bulk_readings = [
        rows.make_reading(
            road,
            rows.START
            + timedelta(hours=rng.choice((0, 5, 24)), seconds=rng.randrange(3600)),
            speed=rng.lognormvariate(3, 1),
            index=rng.random(),
            travel_time_sec=rng.randrange(1, 5000),
        )
        for road in ["busy"] * 30_000 + [f"road {i}" for i in range(15_000)]
    ]
    readings = odd_tables.readings(rng) + bulk_readings
    for file_index in range(3):
        rows.append_parquet_file(
            base_dir / "speed_readings.parquet",
            readings[file_index::3],
            rows.READINGS_SCHEMA,
        )
    return str(base_dir)


@pytest.fixture(scope="module")
def readings(data_dir) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{data_dir}/speed_readings.parquet")
    pdf = pdf.dropna(subset=["segment_id", "timestamp_ist_ts"])
    timestamps = pdf["timestamp_ist_ts"].dt
    is_rush_hour = timestamps.hour.isin((7, 8, 9, 10, 17, 18, 19, 20)).astype(int)
    days = timestamps.floor("D")
    return pdf.assign(
        hour=timestamps.floor("h"), day=days, all=days.min(), in_rush=is_rush_hour
    )


def _assert_quantile(estimate: float, quantile: float, values: list[float]) -> None:
    assert estimate in values
    assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(values)
    assert sum(value <= estimate for value in values) >= (quantile - 0.01) * len(values)


def test_speed_percentiles(spark, data_dir, readings):
    valid_readings = readings.dropna(subset=["speed_current_kmph"])
    speeds = (
        valid_readings.groupby(["segment_id", "hour"])["speed_current_kmph"]
        .agg(list)
        .to_dict()
    )
    for row in patterns.speed_percentiles(spark, data_dir).collect():
        values = speeds.pop((row.road_id, row.hour_start))
        assert row.reading_count == len(values)
        for percentile in (15, 50, 85):
            _assert_quantile(row[f"p{percentile}_speed"], percentile / 100, values)
    assert not speeds


def test_travel_time_reliability(spark, data_dir, readings):
    valid_readings = readings[readings["travel_time_sec"] > 0]
    travel_times = (
        valid_readings.groupby(["segment_id", "in_rush"])["travel_time_sec"]
        .agg(list)
        .to_dict()
    )
    for row in patterns.travel_time_reliability(spark, data_dir).collect():
        values = travel_times.pop((row.road_id, row.is_rush_hour))
        assert row.reading_count == len(values)
        assert row.mean_seconds == pytest.approx(sum(values) / len(values))
        assert row.buffer_ratio == row.p95_seconds / row.p50_seconds >= 1
        for percentile in (50, 95):
            _assert_quantile(row[f"p{percentile}_seconds"], percentile / 100, values)
    assert not travel_times


def test_active_roads(spark, data_dir, readings):
    readings_by_period = {
        (grain, start): group
        for grain in ("hour", "day", "all")
        for start, group in readings.groupby(grain)
    }
    for row in patterns.active_roads_estimate(spark, data_dir).collect():
        group = readings_by_period.pop((row.grain, row.period_start))
        congested = group[group["congestion_index"] >= 0.6]
        assert row.reading_count == len(group)
        assert row.active_roads == pytest.approx(
            group["segment_id"].nunique(), rel=0.03
        )
        assert row.congested_roads == pytest.approx(
            congested["segment_id"].nunique(), rel=0.03
        )
    assert not readings_by_period
