"""Numeric cleaning helpers and error metrics."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, nanvl, sqrt, var_pop, when

# Differences below this are floating-point noise.
TOLERANCE = 1e-9
# Errors within this tolerance are tied, and a sum of squares below it is treated as zero.
TIE_TOLERANCE = 1e-12


def nan_to_null(value: Column | str) -> Column:
    """Convert NaN to null on input, since this library represents missing values only as null."""
    return nanvl(value, lit(None).cast("double"))


def finite(value: Column) -> Column:
    """Return ``value``, or null if it is NaN or infinite."""
    return when(F.abs(value) < math.inf, value)


def clamp(value: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Clamp ``value`` to ``[low, high]``. Unlike ``greatest``/``least``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def regression_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return ``mae``, ``rmse`` and ``r2`` aggregates. ``r2`` is null if ``actual`` is constant."""
    error = predicted - actual
    ss_total = var_pop(actual) * count(actual)
    return [
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        when(ss_total >= TIE_TOLERANCE, 1 - F.sum(error * error) / ss_total).alias(
            "r2"
        ),
    ]
