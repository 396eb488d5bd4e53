"""Min-max feature scaling, using either per-road ranges or ranges shared by all roads.

A constant feature scales to 0 (Spark ML's scaler would give 0.5), and values are not clipped.

Scaling adds the array column ``step``, which holds a row's scaled features in model order. Ranges
are also stored in a single array, because one column per bound makes the generated code too large
for the JVM to compile.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from tailback.errors import ModelMismatch, ModelUnavailable
from tailback.functions.numbers import TOLERANCE
from tailback.operators.features import (
    FEATURE_ARRAY_SQL,
    FEATURES,
    build_training_rows,
    build_unfilled_rows,
)
from tailback.operators.series import (
    ALL_DAYS_WINDOW,
    ROAD_DAY_KEYS,
    CrossDayAggregate,
    replicate_per_day,
    drop_overlap_rows,
)
from tailback.schemas import INDEX_COL

INDEX_FEATURE_POSITION = FEATURES.index(INDEX_COL)


def feature_name(position_col: str) -> Column:
    """Return the name of the feature at the position stored in ``position_col``."""
    return expr(f"array{FEATURES!r}[{position_col}] AS feature_name")


def _range_sql(low: str, high: str) -> str:
    return f"struct({low} AS low, if({high} - {low} < {TOLERANCE}, 1D, {high} - {low}) AS span)"


def _bounds_sql(fit_condition: str | None = None) -> str:
    values = (
        f"if({fit_condition}, {name}, NULL)" if fit_condition else name
        for name in FEATURES
    )
    bounds = (
        f"struct(double(min({v})) AS data_min, double(max({v})) AS data_max)"
        for v in values
    )
    return f"array({', '.join(bounds)})"


def range_aggregates(fit_condition: str | None = None) -> dict[str, CrossDayAggregate]:
    """Build the per-road ``ranges`` aggregate, optionally filtered by the SQL ``fit_condition``."""
    mins_sql, maxes_sql = (
        ", ".join(
            f"{agg}({{0}}[{i}].data_{agg}) OVER ({ALL_DAYS_WINDOW})"
            for i in range(len(FEATURES))
        )
        for agg in ("min", "max")
    )
    ranges_sql = f"zip_with(array({mins_sql}), array({maxes_sql}), (low, high) -> {_range_sql('low', 'high')})"
    return {"ranges": CrossDayAggregate(_bounds_sql(fit_condition), ranges_sql)}


def apply_ranges(df: DataFrame) -> DataFrame:
    """Replace ``ranges`` with the scaled ``step`` and the index range used by :func:`unscaled`."""
    return df.selectExpr(
        "* EXCEPT (ranges)",
        f"zip_with({FEATURE_ARRAY_SQL}, ranges, (x, range) -> (x - range.low) / range.span) AS step",
        f"ranges[{INDEX_FEATURE_POSITION}].low AS index_low",
        f"ranges[{INDEX_FEATURE_POSITION}].span AS index_span",
    )


def unscaled(scaled_index: Column) -> Column:
    """Inverse-transform a scaled index or model output to the congestion index scale."""
    return scaled_index * col("index_span") + col("index_low")


def build_self_scaled_rows(series: DataFrame, lead_in: int = 0) -> DataFrame:
    """Build day-partitioned training features, scaled by each road's own ranges."""
    # Filling nulls only repeats existing values, so ranges can be computed first, in the same pass.
    return apply_ranges(build_training_rows(series, lead_in, range_aggregates()))


def to_scaled_table(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop overlap rows and expand ``step`` into one column per scaled feature."""
    feature_exprs = (f"step[{i}] AS {name}" for i, name in enumerate(FEATURES))
    return drop_overlap_rows(df).selectExpr(
        "road_id", "window_start", *extra_cols, *feature_exprs
    )


def fit_ranges(series: DataFrame) -> DataFrame:
    """Return the minimum and maximum training value, with one row per road and feature."""
    return (
        drop_overlap_rows(build_unfilled_rows(series))
        .groupBy("road_id")
        .agg(expr(f"{_bounds_sql()} AS ranges"))
        .selectExpr("road_id", "posexplode(ranges) AS (feature_no, bounds)")
        .select("road_id", feature_name("feature_no"), "feature_no", "bounds.*")
    )


class Scaler(ABC):
    """Base class for scalers that apply previously fitted ranges."""

    @abstractmethod
    def with_ranges(self, df: DataFrame) -> DataFrame:
        """Add ``ranges`` (each feature's ``low`` and ``span``). Expects few rows per road."""

    def scale(self, df: DataFrame) -> DataFrame:
        """Add the scaled features as ``step``. Expects few rows per road."""
        return apply_ranges(self.with_ranges(df))

    def scale_days(self, df: DataFrame, series: DataFrame) -> DataFrame:
        """Add ``step`` to the day-partitioned features of a full ``series``."""
        return self.scale(df)


@dataclass(frozen=True, eq=False)
class RoadScaler(Scaler):
    """Scaler that uses the per-road ranges from :func:`fit_ranges`.

    The ranges are joined because they grow with the number of roads. A road not seen during
    fitting falls back to the global ranges, or is dropped if the scaler is ``exclusive``.
    """

    ranges: DataFrame
    exclusive: bool = False

    def of_road(self, road_id: str) -> RoadScaler:
        """Return an exclusive scaler restricted to one road."""
        return RoadScaler(self.ranges.filter(col("road_id") == road_id), exclusive=True)

    @cached_property
    def overall(self) -> SharedScaler:
        """Each feature's global range across all roads, or (0, 0) if no road has a value."""
        bounds = (
            coalesce(bound, lit(0.0))
            for bound in (F.min("data_min"), F.max("data_max"))
        )
        bounds_df = self.ranges.groupBy("feature_no").agg(*bounds)
        bounds_by_feature = {i: (low, high) for i, low, high in bounds_df.collect()}
        return SharedScaler(
            *zip(*(bounds_by_feature.get(i, (0.0, 0.0)) for i in range(len(FEATURES))))
        )

    def _per_road(self) -> DataFrame:
        indexed_range_sql = (
            f"struct(feature_no, {_range_sql('data_min', 'data_max')} AS range)"
        )
        return self.ranges.groupBy("road_id").agg(
            expr(f"sort_array(collect_list({indexed_range_sql})).range AS ranges")
        )

    def _joined(
        self, df: DataFrame, ranges_df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if self.exclusive:
            return df.join(ranges_df, join_keys)
        joined_df = df.join(ranges_df, join_keys, "left")
        return joined_df.withColumn(
            "ranges", coalesce("ranges", self.overall.as_column())
        )

    def with_ranges(self, df: DataFrame) -> DataFrame:
        return self._joined(df, self._per_road(), ["road_id"])

    def scale_days(self, df: DataFrame, series: DataFrame) -> DataFrame:
        return apply_ranges(
            self._joined(df, replicate_per_day(self._per_road(), series), ROAD_DAY_KEYS)
        )


@dataclass(frozen=True)
class SharedScaler(Scaler):
    """Scaler with one range per feature, in feature order, shared by all roads.

    The ranges are small enough to inline in the query plan as literals.
    """

    lows: tuple[float, ...]
    highs: tuple[float, ...]

    @classmethod
    def from_table(cls, ranges_df: DataFrame) -> SharedScaler:
        """Load saved ranges, validating that they exactly match the library's features."""
        rows = ranges_df.limit(len(FEATURES) + 1).collect()
        if not rows:
            raise ModelUnavailable("the scaler holds no ranges")
        non_null_rows = (row for row in rows if None not in row)
        valid_features = {
            (row.feature_no, row.feature_name)
            for row in non_null_rows
            if math.isfinite(row.data_max - row.data_min)
        }
        if len(rows) != len(FEATURES) or valid_features != set(enumerate(FEATURES)):
            raise ModelMismatch(
                f"the scaler must hold one range for each of the {len(FEATURES)} features, in "
                f"order; it differs at {sorted(valid_features ^ set(enumerate(FEATURES)))}"
            )
        rows.sort(key=lambda row: row.feature_no)
        return cls(
            tuple(row.data_min for row in rows), tuple(row.data_max for row in rows)
        )

    @property
    def spans(self) -> tuple[float, ...]:
        return tuple(high - low or 1.0 for low, high in zip(self.lows, self.highs))

    def as_column(self) -> Column:
        """Return the ranges as a literal array column."""
        bounds = zip(self.lows, self.spans)
        ranges_sql = ", ".join(
            f"struct({low!r}D AS low, {span!r}D AS span)" for low, span in bounds
        )
        return expr(f"array({ranges_sql})")

    def with_ranges(self, df: DataFrame) -> DataFrame:
        return df.withColumn("ranges", self.as_column())
