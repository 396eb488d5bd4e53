"""Scalability tests for scan pruning, join explosion and data skew."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tailback.operators import examples, features, lookups, patterns, scaling
from tailback.operators.series import prefilter_latest_windows, get_road_series
from tailback.plans.catalogue import QUERIES
from tailback.session import materialize, session_settings
from tailback.sources.tables import Dataset, read_gold
from tests import odd_tables, rows
from tests.comparing import assert_same_rows
from tests.planning import (
    LARGE_SCALE_CONF,
    get_physical_plan,
    capture_plans,
    count_shuffled_rows,
)

# Queries that build a single lazy plan using only built-in operators.
SIMPLE_PLAN_QUERIES = """
    flow_poll_health ingest_repair_report current_status road_history status_at_request_time
    calendar_features training_features serving_features scaled_features lookback_sequences
    leak_free_scaling inference_windows persistence_metrics smoothing_forecast forecast_accuracy
    best_model_per_road train_serve_skew rush_hour_ranking congestion_episodes congestion_spikes
    source_agreement speed_percentiles active_roads_estimate
""".split()
# Queries that need only the latest rows for each road.
LATEST_ROW_QUERIES = """
    current_status road_history persistence_forecast inference_windows saved_forest_forecast
    saved_network_forecast own_model_forecast recursive_forecast serve_forecast_requests
""".split()


@pytest.fixture(autouse=True)
def as_at_scale(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.mark.parametrize("name", SIMPLE_PLAN_QUERIES)
def test_plan_is_distributed_and_jvm_only(spark, small_data, name):
    plan = get_physical_plan(QUERIES[name](spark, small_data))
    assert not re.findall(
        "CartesianProduct|NestedLoop|SinglePartition|Python|InArrow", plan
    )


@pytest.mark.parametrize(
    "name, columns",
    [
        ("calendar_features", {"road_id", "window_start"}),
        (
            "congestion_spikes",
            {"road_id", "window_start", "row_id", "avg_congestion_index"},
        ),
        ("speed_percentiles", {"segment_id", "timestamp_ist_ts", "speed_current_kmph"}),
    ],
)
def test_scans_prune_unused_columns(spark, small_data, name, columns):
    schemas = re.findall(
        "ReadSchema: struct<(.*)>", get_physical_plan(QUERIES[name](spark, small_data))
    )
    assert set(re.findall(r"\b([a-z]\w*):", ",".join(schemas))) == columns


def test_road_list_scans_single_column_once(spark, small_data):
    plans = capture_plans(
        spark, lambda: QUERIES["road_list"](spark, small_data).collect()
    )
    read_schemas = [set(re.findall("ReadSchema: struct<(.+)>", plan)) for plan in plans]
    assert [columns for columns in read_schemas if columns] == [{"road_id:string"}]


def test_road_filter_is_pushed_down(spark, small_data):
    gold = read_gold(spark, Dataset(spark, small_data).gold_path, roads=["a", "b"])
    assert re.search(
        r"PushedFilters: .*In\(road_id, \[a,b\]\)",
        get_physical_plan(lookups.get_history(gold)),
    )


def test_latest_file_filter_is_pushed_down(spark, small_data):
    plan = get_physical_plan(QUERIES["latest_file_updates"](spark, small_data))
    assert re.search(r"PushedFilters: .*EqualTo\(file_id,", plan)


def test_messages_are_parsed_once(spark, small_data):
    plan = get_physical_plan(QUERIES["ingest_repair_report"](spark, small_data))
    assert plan.count("from_json(") == 1


@pytest.fixture(scope="module")
def long_histories(tmp_path_factory, small_data) -> str:
    """Write two roads with 20,000 windows each and one with trailing null congestion indexes."""
    data_dir = odd_tables.write_dataset(
        tmp_path_factory.mktemp("histories"), small_data, empty=True
    )
    windows = [
        rows.window(road, rows.time_at_step(10 * step))
        for road in "ab"
        for step in range(20_000)
    ]
    windows += rows.windows("silent", [0.5] + [None] * 30)
    rows.append_parquet_file(
        f"{data_dir}/road_windows.parquet", windows, rows.GOLD_SCHEMA
    )
    rows.append_parquet_file(
        f"{data_dir}/api_requests.parquet",
        [rows.make_request("predict", "a")],
        rows.REQUESTS_SCHEMA,
    )
    return data_dir


@pytest.mark.parametrize("name", LATEST_ROW_QUERIES)
def test_full_history_is_not_shuffled(spark, long_histories, name):
    def run_query() -> None:
        assert QUERIES[name](spark, long_histories).collect()

    assert 0 < count_shuffled_rows(spark, run_query) < 4000


def test_duplicates_of_latest_window_do_not_skew_partitions(spark, gold_of):
    duplicates_df = gold_of(
        [rows.window("a", rows.START, index / 4000) for index in range(4000)]
    )
    filtered_df = prefilter_latest_windows(
        materialize(duplicates_df.repartition(16)), 3
    )
    partition_ids = filtered_df.select(spark_partition_id()).toPandas()
    assert (
        len(partition_ids) == 4000
        and partition_ids.value_counts(normalize=True).max() < 0.4
    )
    assert (
        lookups.get_current_status(duplicates_df.repartition(16)).first()[3]
        == 3999 / 4000
    )


def test_history_requests_limit_scans_and_shuffles(spark, small_data):
    dataset = Dataset(spark, small_data)
    plan = get_physical_plan(
        lookups.answer_history_requests(dataset.requests(), dataset.gold())
    )
    assert plan.count(") Scan parquet") <= 3 and plan.count(") Exchange") <= 8


@pytest.fixture(scope="module")
def one_long_road(spark, tmp_path_factory):
    windows = [
        rows.window("long", rows.time_at_step(hour * 120), hour % 10 / 10)
        for hour in range(24 * 90)
    ]
    return read_gold(
        spark,
        rows.append_parquet_file(
            tmp_path_factory.mktemp("long"), windows, rows.GOLD_SCHEMA
        ),
    )


def _build_serving_examples(gold):
    series = get_road_series(gold)
    return examples.build_serving_examples(
        series, scaling.RoadScaler(scaling.fit_ranges(series))
    )


@pytest.mark.parametrize(
    "build",
    [
        features.training_features,
        _build_serving_examples,
        patterns.coverage_gaps,
        patterns.congestion_episodes,
        pytest.param(
            lambda gold: lookups.get_history(gold, hours=10_000), id="history"
        ),
        pytest.param(
            lambda gold: examples.build_lookback_examples(get_road_series(gold)),
            id="examples",
        ),
        pytest.param(
            lambda gold: examples.chronological_split(get_road_series(gold)), id="split"
        ),
    ],
)
def test_skewed_road_is_distributed_across_partitions(one_long_road, build):
    partition_ids = (
        build(one_long_road).withColumn("task", spark_partition_id()).toArrow()["task"]
    )
    assert partition_ids.to_pandas().value_counts(normalize=True).max() < 0.3


def _simulate_executor_loss(spark) -> None:
    """Drop all shuffle outputs and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name", ["congestion_clusters", "silver_replay_merge", "serve_forecast_requests"]
)
def test_result_survives_executor_loss(spark, odd_data, name):
    result = QUERIES[name](spark, odd_data)
    expected = result.toArrow()
    _simulate_executor_loss(spark)
    assert_same_rows(result, expected)
