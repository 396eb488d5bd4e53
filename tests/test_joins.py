"""Check that skew-resistant joins and graph operators match their naive equivalents."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, collect_list, count_if, spark_partition_id

from tailback import schemas
from tailback.operators import jams, lookups
from tailback.operators.components import connected_components
from tailback.operators.joins import (
    as_of_join,
    broadcast_if_small,
    filter_by_keys,
    salted_join,
)
from tailback.operators.spans import merge_spans
from tailback.plans.lookups import SERVE_HISTORY_REQUESTS_SQL
from tailback.plans.patterns import CONGESTION_CLUSTERS_SQL
from tailback.session import session_settings
from tailback.sources.frames import create_small_df
from tailback.sources.tables import Dataset
from tests import rows
from tests.comparing import assert_same_rows, run_sql
from tests.odd_tables import MIDNIGHT
from tests.planning import LARGE_SCALE_CONF, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows have join key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 50 END AS key"
    return spark.range(2000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = spark.range(60).selectExpr("id % 30 AS key", "id AS partner")
    joined_df = salted_join(skewed, right_df, ["key"], "id", how, rows_per_salt=20)
    assert_same_rows(joined_df, skewed.join(right_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    right_df = spark.range(50).toDF("key")
    with session_settings(spark, LARGE_SCALE_CONF):
        joined_df = salted_join(skewed, right_df, ["key"], "id", rows_per_salt=20)
        partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
            count_if(col("key") == 0)
        )
        assert max(count for _, count in partition_counts_df.collect()) < 1000 / 3


def test_broadcast_if_small_respects_max_rows(spark):
    left_df = spark.range(100)
    with session_settings(spark, LARGE_SCALE_CONF):
        for row_count, is_broadcast in ((10, True), (11, False)):
            joined_df = left_df.join(
                broadcast_if_small(spark.range(row_count), max_rows=10), "id"
            )
            assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
            assert joined_df.count() == row_count


def test_filter_by_keys_is_skipped_above_max_keys(spark, gold_of):
    gold_df = gold_of([rows.window(road, MIDNIGHT) for road in "abc"])
    keys_df = create_small_df(spark, [("a",), ("a",), ("b",)], "road_id string")
    assert [
        filter_by_keys(gold_df, keys_df, max_keys=limit).count() for limit in (2, 1)
    ] == [2, 3]
    assert filter_by_keys(gold_df, gold_df, "window_start").columns == gold_df.columns


def test_as_of_join_matches_latest_fact_at_or_before_timestamp(spark):
    day = timedelta(days=1)
    facts = [("a", MIDNIGHT - 9 * day, "old"), ("a", MIDNIGHT + rows.STEP, "new")]
    expected = [
        ("a", MIDNIGHT - 10 * day, None),
        ("a", MIDNIGHT, "old"),
        ("a", MIDNIGHT + rows.STEP, "new"),
        ("a", MIDNIGHT + 400 * day, "new"),
        ("b", MIDNIGHT, None),
    ]
    schema = "road_id string, moment timestamp_ntz, fact string"
    joined_df = as_of_join(
        create_small_df(spark, expected * 2, schema),
        create_small_df(spark, facts, schema),
    )
    assert sorted(joined_df.collect()) == expected


def test_history_requests_match_reference_sql_with_batch_size_one(spark, odd_data):
    dataset = Dataset(spark, odd_data)
    responses_df = lookups.answer_history_requests(
        dataset.requests(), dataset.gold(), per_bundle=1
    )
    assert_same_rows(responses_df, run_sql(SERVE_HISTORY_REQUESTS_SQL, odd_data))


def test_spans_merge_across_multiple_day_boundaries(spark):
    def make_span(start_minute: int, end_minute: int, count: int) -> tuple:
        return (
            "a",
            *(MIDNIGHT + timedelta(minutes=m) for m in (start_minute, end_minute)),
            count,
        )

    schema = (
        "road_id string, span_start timestamp_ntz, span_end timestamp_ntz, parts bigint"
    )
    spans = [
        make_span(*bounds, 1)
        for bounds in ((-9, -8), (-5, -1), (1, 4000), (70, 80), (4002, 4003))
    ]
    merged_df = merge_spans(
        create_small_df(spark, spans, schema), 120, {"parts": "sum"}
    )
    assert sorted(merged_df.collect()) == [make_span(-9, -8, 1), make_span(-5, 4003, 4)]


@pytest.mark.parametrize(
    "max_edges", [1000, 20], ids=["in one task", "contracted first"]
)
def test_connected_components_of_chain_and_star_graphs(spark, max_edges):
    chain = [(1, f"n{i}", f"n{i + 1}") for i in range(60) if i != 24]
    star = [(2, "n0", f"n{i}") for i in range(1, 40)]
    edges_df = create_small_df(
        spark, chain + star, "graph int, one string, other string"
    )
    grouped = connected_components(edges_df, max_edges).groupBy("graph", "component")
    components = [
        (row.graph, row[-1]) for row in grouped.agg(collect_list("node")).collect()
    ]
    assert sorted(
        (graph, sorted(int(node[1:]) for node in nodes)) for graph, nodes in components
    ) == [
        (1, list(range(25))),
        (1, list(range(25, 61))),
        (2, list(range(40))),
    ]


def test_component_labels_are_independent_of_edge_order(spark):
    chain = [(1, f"n{i}", f"n{i + 1}") for i in range(9)]
    schema = "graph int, one string, other string"
    label_dfs = (
        connected_components(create_small_df(spark, edges, schema))
        for edges in (chain, chain[::-1])
    )
    assert_same_rows(*label_dfs)


def test_congestion_clusters_in_dense_area_across_antimeridian(spark, tmp_path):
    rng, points, windows = Random(3), [], []
    for road in map(str, range(240)):
        spread = 0.001 if int(road) < 80 else 0.025
        lat, lon_offset = (rng.uniform(-spread, spread) for _ in range(2))
        points.append({"segment_id": road, "lat": lat, "lon": lon_offset % 360 - 180})
        windows += rows.windows(road, [rng.choice((0.1, 0.6, 0.9)) for _ in range(2)])
    rows.append_parquet_file(
        tmp_path / "road_points.parquet", points, rows.POINTS_SCHEMA
    )
    rows.append_parquet_file(
        tmp_path / "road_windows.parquet", windows, rows.GOLD_SCHEMA
    )
    dataset = Dataset(spark, tmp_path)
    clusters_df = jams.congestion_clusters(
        dataset.gold(), dataset.road_points(), places_per_slice=4, max_edges=40
    )
    assert_same_rows(clusters_df, run_sql(CONGESTION_CLUSTERS_SQL, tmp_path))


def test_dense_clusters_merge_through_a_single_bridge_edge(spark, gold_of):
    cluster_points = [
        (f"{lon} {i}", i * 1e-6, lon) for lon in (0.0001, 0.005) for i in range(150)
    ]
    bridge_points = [("west end", 0.0, 0.0003), ("east end", 0.0, 0.00479)]
    windows = [
        rows.window(road, rows.time_at_step(0), 0.9)
        for road, *_ in cluster_points + bridge_points
    ]
    windows += [
        rows.window(road, rows.time_at_step(1), 0.9)
        for road, *_ in cluster_points + bridge_points[:1]
    ]
    points_df = create_small_df(
        spark, cluster_points + bridge_points, schemas.ROAD_POINTS
    )
    clusters_df = jams.congestion_clusters(
        gold_of(windows), points_df, places_per_slice=4
    )
    sizes = clusters_df.select("window_start", "jam_size").distinct().collect()
    assert sorted(sizes) == [
        (rows.time_at_step(0), 302),
        (rows.time_at_step(1), 150),
        (rows.time_at_step(1), 151),
    ]


def test_cluster_distance_threshold_is_configurable(spark, gold_of):
    gold_df = gold_of(rows.windows("a", [0.9]) + rows.windows("b", [0.7]))
    points_df = create_small_df(
        spark, [("a", 0.0, 0.0), ("b", 0.009, 0.0)], schemas.ROAD_POINTS
    )
    clusters_df = jams.congestion_clusters(gold_df, points_df, metres=1001)
    assert {(row.jam_id, row.jam_size) for row in clusters_df.collect()} == {("a", 2)}
    with pytest.raises(ValueError, match="positive"):
        jams.congestion_clusters(gold_df, points_df, metres=0)
