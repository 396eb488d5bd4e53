"""Geospatial helpers. 3D Cartesian coordinates avoid special cases at the poles and date line."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import cos, greatest, least, radians, sin, struct

EARTH_RADIUS_METRES = 6_371_000.0
AXES = ("x", "y", "z")


def to_cartesian(lat: Column, lon: Column) -> Column:
    """Convert latitude and longitude to an Earth-centred ``x``, ``y``, ``z`` struct in metres."""
    lat, lon = radians(lat), radians(lon)
    xy_radius = cos(lat) * EARTH_RADIUS_METRES
    return struct(
        (xy_radius * cos(lon)).alias("x"),
        (xy_radius * sin(lon)).alias("y"),
        (sin(lat) * EARTH_RADIUS_METRES).alias("z"),
    )


def chord_length(metres: float) -> float:
    """Convert a great-circle distance in metres to the corresponding chord length."""
    angle = min(metres / EARTH_RADIUS_METRES, math.pi)
    return 2 * EARTH_RADIUS_METRES * math.sin(angle / 2)


def is_within_distance(point_a: Column, point_b: Column, metres: float) -> Column:
    """Check whether two points are at most ``metres`` apart by great-circle distance."""
    dx, dy, dz = (point_a[axis] - point_b[axis] for axis in AXES)
    return dx * dx + dy * dy + dz * dz <= chord_length(metres) ** 2


def bounding_box(points: Column) -> Column:
    """Aggregate points into an axis-aligned bounding box with ``low`` and ``high`` corners."""
    low, high = (
        struct(*(agg(points[a]).alias(a) for a in AXES)) for agg in (F.min, F.max)
    )
    return struct(low.alias("low"), high.alias("high"))


def is_near_box(point: Column, box: Column, metres: float) -> Column:
    """Check whether any point in a :func:`bounding_box` could be within ``metres`` of ``point``."""
    nearest = (
        least(greatest(point[a], box["low"][a]), box["high"][a]).alias(a) for a in AXES
    )
    return is_within_distance(point, struct(*nearest), metres)
