"""Detect jams: connected components of nearby roads that are congested in the same window.

Roads are indexed in a 3D grid whose cubes are small enough that any two roads in one cube are
within the linking distance. Each cube is a single graph node, which avoids pairwise edges at dense
junctions, and only nearby cubes are checked for edges.

Dense cubes are split into slices. The first pass compares one slice per cube, which nearly always
connects a dense area. The second pass compares all slices, but only for cubes still in different
components and only for locations within the linking distance of the other cube's bounding box.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    exists,
    floor,
    isnan,
    min_by,
    when,
)

from tailback.errors import InvalidSetting
from tailback.functions import geo
from tailback.functions.congestion import HIGH_THRESHOLD
from tailback.operators.components import MAX_EDGES_PER_TASK, connected_components
from tailback.operators.joins import salted_join
from tailback.operators.series import (
    ROAD_DAY_KEYS,
    replicate_per_day,
    get_road_series,
    add_day,
)
from tailback.schemas import INDEX_COL
from tailback.session import materialize

LINK_DISTANCE_METRES = 500.0
# Approximate number of distinct locations in each slice of a dense cube.
LOCATIONS_PER_SLICE = 256

_CUBE_KEYS = ["window_start", "cube"]
_OTHER_CUBE_KEYS = ["window_start", "other_cube"]


def congestion_clusters(
    gold: DataFrame,
    road_points: DataFrame,
    metres: float = LINK_DISTANCE_METRES,
    threshold: float = HIGH_THRESHOLD,
    places_per_slice: int = LOCATIONS_PER_SLICE,
    max_edges: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Return the jam ID (lowest road ID), size and mean index per congested road and window."""
    if metres <= 0:
        raise InvalidSetting("the linking distance must be positive")
    roads = materialize(_assign_grid_cubes(road_points, metres, places_per_slice))
    congested = get_road_series(gold, [INDEX_COL]).filter(col(INDEX_COL) >= threshold)
    locations = replicate_per_day(roads.drop("corner"), congested)
    congested = materialize(add_day(congested).join(locations, ROAD_DAY_KEYS))

    labels = _label_cubes(congested, roads, metres, max_edges)
    members = materialize(
        salted_join(congested, labels, _CUBE_KEYS, "road_id", "left").selectExpr(
            "window_start", "road_id", INDEX_COL, "coalesce(jam, cube) AS jam"
        )
    )
    jam_stats = members.groupBy("window_start", "jam").agg(
        F.min("road_id").alias("jam_id"),
        count("*").alias("jam_size"),
        avg(INDEX_COL).alias("jam_index"),
    )
    return salted_join(members, jam_stats, ["window_start", "jam"], "road_id").select(
        "window_start", "road_id", "jam_id", "jam_size", "jam_index"
    )


def _assign_grid_cubes(
    road_points: DataFrame, metres: float, places_per_slice: int
) -> DataFrame:
    """Return each road's Cartesian ``place``, grid ``cube``, cube ``corner`` and ``slice``."""
    side_length = 0.999 * geo.chord_length(metres) / math.sqrt(3)
    roads = (
        road_points.select(
            col("segment_id").alias("road_id"),
            geo.to_cartesian(col("lat"), col("lon")).alias("place"),
        )
        .withColumn(
            "corner",
            array(*(floor(col("place")[axis] / side_length) for axis in geo.AXES)),
        )
        # A road without valid coordinates has no neighbours, so it gets its own cube.
        .withColumn("corner", when(~isnan("place.x"), col("corner")))
        .selectExpr(
            "*", "coalesce(string(corner), concat('nowhere ', road_id)) AS cube"
        )
    )
    slice_counts = roads.groupBy("cube").agg(
        ceil(count_distinct("place") / places_per_slice).alias("slices")
    )
    return salted_join(roads, slice_counts, ["cube"], "road_id").selectExpr(
        "road_id", "place", "corner", "cube", "pmod(xxhash64(place), slices) AS slice"
    )


def _label_cubes(
    congested: DataFrame, roads: DataFrame, metres: float, max_edges: int
) -> DataFrame:
    """Return the component label (``jam``) of every cube with at least one edge, per window."""

    def label_components(edges: DataFrame) -> DataFrame:
        return connected_components(edges, max_edges).toDF(*_CUBE_KEYS, "jam")

    slices = congested.groupBy(*_CUBE_KEYS, "slice").agg(
        collect_set("place").alias("places")
    )
    cubes = slices.groupBy(*_CUBE_KEYS).agg(
        min_by("places", "slice").alias("places"), F.max("slice").alias("last_slice")
    )
    pairs = salted_join(cubes, _find_nearby_cube_pairs(roads), ["cube"], "window_start")
    pairs = pairs.join(_add_other_prefix(cubes), _OTHER_CUBE_KEYS)
    if roads.filter("slice > 0").isEmpty():
        return label_components(_build_edges(pairs, metres))
    initial_edges = materialize(_build_edges(pairs, metres))
    unconnected_pairs = _filter_unconnected_pairs(
        pairs.filter("last_slice + other_last_slice > 0"),
        label_components(initial_edges),
    )
    boxes = congested.groupBy(*_CUBE_KEYS).agg(
        geo.bounding_box(col("place")).alias("box")
    )
    pairs_with_boxes = unconnected_pairs.join(boxes, _CUBE_KEYS).join(
        _add_other_prefix(boxes), _OTHER_CUBE_KEYS
    )
    return label_components(
        initial_edges.unionByName(
            _build_edges(_expand_slice_pairs(pairs_with_boxes, slices, metres), metres)
        )
    )


def _add_other_prefix(cubes: DataFrame) -> DataFrame:
    """Prefix all columns except ``window_start`` with ``other_``, for a pair's second cube."""
    names = (name for name in cubes.columns if name != "window_start")
    return cubes.withColumnsRenamed({name: f"other_{name}" for name in names})


def _find_nearby_cube_pairs(roads: DataFrame) -> DataFrame:
    """Return the unique pairs of distinct cubes that could contain neighbouring roads.

    Neighbours are at most two cubes apart on every axis, so in the same or adjacent 2x2x2 blocks.
    """
    cubes = adjacent_blocks = (
        roads.filter("corner IS NOT NULL").select("corner", "cube").distinct()
    )
    for axis_index, axis in enumerate(geo.AXES):
        block = f"shiftright(corner[{axis_index}], 1)"
        cubes = cubes.selectExpr("*", f"{block} AS {axis}")
        adjacent_blocks = adjacent_blocks.selectExpr(
            "*", f"explode(sequence({block} - 1, {block} + 1)) AS {axis}"
        )
    is_nearby = " AND ".join(
        f"abs(corner[{n}] - other_corner[{n}]) <= 2" for n in range(3)
    )
    return (
        adjacent_blocks.join(
            cubes.toDF("other_corner", "other_cube", *geo.AXES), list(geo.AXES)
        )
        .filter(f"cube < other_cube AND {is_nearby}")
        .select("cube", "other_cube")
    )


def _build_edges(pairs: DataFrame, metres: float) -> DataFrame:
    """Return an edge where any of ``places`` is within ``metres`` of any of ``other_places``."""
    is_linked = exists(
        "places",
        lambda point: exists(
            "other_places", lambda other: geo.is_within_distance(point, other, metres)
        ),
    )
    return (
        pairs.filter(is_linked)
        .select(*_CUBE_KEYS, "other_cube")
        .toDF("graph", "one", "other")
    )


def _filter_unconnected_pairs(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = pairs.join(labels, _CUBE_KEYS, "left").join(
        _add_other_prefix(labels), _OTHER_CUBE_KEYS, "left"
    )
    return labelled.filter("(jam = other_jam) IS NOT TRUE")


def _expand_slice_pairs(
    pairs: DataFrame, slices: DataFrame, metres: float
) -> DataFrame:
    """Expand cube pairs into slice pairs, keeping locations near the other cube's bounding box."""

    def join_nearby_slices(
        df: DataFrame, prefix: str, cube_slices: DataFrame, box: Column
    ) -> DataFrame:
        exploded = df.selectExpr(
            "*", f"explode(sequence(0L, {prefix}last_slice)) AS {prefix}slice"
        )
        joined = exploded.join(
            cube_slices, ["window_start", f"{prefix}cube", f"{prefix}slice"]
        )
        nearby_points = F.filter(
            f"{prefix}places", lambda point: geo.is_near_box(point, box, metres)
        )
        return joined.withColumn(f"{prefix}places", nearby_points).filter(
            f"size({prefix}places) > 0"
        )

    left_expanded = join_nearby_slices(
        pairs.drop("places", "other_places"), "", slices, col("other_box")
    )
    return join_nearby_slices(
        left_expanded, "other_", _add_other_prefix(slices), col("box")
    )
