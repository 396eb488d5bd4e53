"""Congestion metrics derived from speeds: index, level, category, trend and confidence."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when

from tailback.functions.numbers import clamp

# Inclusive lower bound of each category; an index below the first is 'Low'.
MEDIUM_THRESHOLD = 0.3
HIGH_THRESHOLD = 0.6
SEVERE_THRESHOLD = 0.8
CATEGORIES = ("Low", "Medium", "High", "Severe")
UNKNOWN = "Unknown"

# A trend spans three windows and requires a change of more than 10%.
TREND_WINDOWS = 3
RISING_FACTOR = 1.1
FALLING_FACTOR = 0.9

INDEX_DECIMALS = 3
CONFIDENCE_RANGE = (0.5, 0.95)


def index_from_speeds(current: Column, freeflow: Column) -> Column:
    """Compute the unrounded congestion index, from 0 (free flow) to 1 (standstill).

    Returns null unless ``freeflow`` is positive.
    """
    return when(freeflow > 0, clamp(1.0 - try_divide(current, freeflow)))


def level_from_speeds(current: Column, freeflow: Column) -> Column:
    """Compute the relative drop from free-flow speed; negative when traffic is faster."""
    return try_divide(freeflow - current, freeflow)


def category(index: Column) -> Column:
    """Map a congestion index to its dashboard category label."""
    low, medium, high, severe = CATEGORIES
    return (
        when(index.isNull(), UNKNOWN)
        .when(index < MEDIUM_THRESHOLD, low)
        .when(index < HIGH_THRESHOLD, medium)
        .when(index < SEVERE_THRESHOLD, high)
        .otherwise(severe)
    )


def trend(first: Column, last: Column, windows_seen: Column) -> Column:
    """Classify the index trend from ``first`` to ``last``, treating a null index as 0."""
    first = coalesce(first, lit(0.0))
    last = coalesce(last, lit(0.0))
    return (
        when(windows_seen < TREND_WINDOWS, "stable")
        .when(last > first * RISING_FACTOR, "increasing")
        .when(last < first * FALLING_FACTOR, "decreasing")
        .otherwise("stable")
    )


def confidence(recent_deviation: Column) -> Column:
    """Compute forecast confidence, which decreases as the index's recent deviation increases."""
    return clamp(1.0 - recent_deviation, *CONFIDENCE_RANGE)
