"""Build the 21 model features per window: measures, calendar, differences and rolling statistics.

Rolling windows are row-based rather than time-based, so a gap in a series does not leave them
empty. Nulls are imputed only after the statistics are computed, in one of two ways:

* training: each column is backfilled within its road, and trailing nulls are forward-filled;
* serving: null differences and standard deviations become 0; the rest is filled as in training.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tailback.functions.seasons import CALENDAR_FEATURES, calendar_columns
from tailback.operators.series import (
    INTRADAY_WINDOW,
    CrossDayAggregate,
    add_cross_day_aggregates,
    fallback_aggregate,
    partition_by_day,
    intraday_backfill_sql,
    drop_overlap_rows,
    get_road_series,
)
from tailback.schemas import INDEX_COL, MEASURES, SPEED_COL

ROLLING_WINDOW_SIZES = (3, 6)
# Number of preceding rows needed to compute a row's features.
FEATURE_LOOKBACK_ROWS = max(ROLLING_WINDOW_SIZES) - 1

MEASURE_BY_PREFIX = {"speed": SPEED_COL, "congestion": INDEX_COL}

TREND_FEATURES = (
    *(f"{prefix}_change" for prefix in MEASURE_BY_PREFIX),
    *(
        f"{prefix}_rolling_{statistic}_{size}"
        for size in ROLLING_WINDOW_SIZES
        for prefix in MEASURE_BY_PREFIX
        for statistic in ("mean", "std")
    ),
)
# Feature order expected by the models.
FEATURES = (SPEED_COL, INDEX_COL, *CALENDAR_FEATURES, *TREND_FEATURES)
FEATURE_ARRAY_SQL = f"array({', '.join(FEATURES)})"

_ROLLING_MEANS = tuple(name for name in TREND_FEATURES if "_mean_" in name)
# Features that are imputed differently for training and serving.
CHANGE_AND_STD_FEATURES = tuple(
    name for name in TREND_FEATURES if name not in _ROLLING_MEANS
)


def add_calendar_features(df: DataFrame) -> DataFrame:
    """Add calendar features derived from ``window_start``."""
    return df.withColumns(calendar_columns(col("window_start")))


def add_trend_features(df: DataFrame, window_spec: str = INTRADAY_WINDOW) -> DataFrame:
    """Add differences and rolling statistics over the SQL ``window_spec``, without imputation."""
    exprs = {}
    for prefix, measure in MEASURE_BY_PREFIX.items():
        exprs[f"{prefix}_change"] = f"{measure} - lag({measure}) OVER ({window_spec})"
        for size in ROLLING_WINDOW_SIZES:
            over_clause = f"OVER ({window_spec} ROWS {size - 1} PRECEDING)"
            exprs[f"{prefix}_rolling_mean_{size}"] = f"avg({measure}) {over_clause}"
            exprs[f"{prefix}_rolling_std_{size}"] = (
                f"stddev_samp({measure}) {over_clause}"
            )
    return df.selectExpr("*", *(f"{exprs[name]} AS {name}" for name in TREND_FEATURES))


def _add_sql_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    return df.withColumns({name: expr(sql) for name, sql in exprs.items()})


def _measure_fill_exprs() -> dict[str, str]:
    """Return SQL expressions that impute measures and rolling means from the ``filled_*`` columns.

    A rolling mean is null only when its whole frame is null. The next non-null mean then equals
    the next non-null value, and the last mean before trailing nulls equals the last non-null
    value, so the imputed measure is also the correct fill for the mean.
    """
    fill_exprs = {
        measure: f"filled_{measure}" for measure in MEASURE_BY_PREFIX.values()
    }
    for name in _ROLLING_MEANS:
        fill_exprs[name] = (
            f"coalesce({name}, filled_{MEASURE_BY_PREFIX[name.partition('_')[0]]})"
        )
    return fill_exprs


_SERVING_FILLS = {name: f"coalesce({name}, 0D)" for name in CHANGE_AND_STD_FEATURES}
_TRAINING_FILLS = {
    name: f"coalesce(next_{name}, fallback_{name})" for name in _SERVING_FILLS
}


def fill_for_serving(df: DataFrame) -> DataFrame:
    """Impute nulls for serving. ``df`` must have the raw features and ``filled_*`` measures."""
    return _add_sql_columns(df, _measure_fill_exprs() | _SERVING_FILLS)


def build_unfilled_rows(series: DataFrame, lead_in: int = 0) -> DataFrame:
    """Build day-partitioned rows with all features, before imputation."""
    return add_calendar_features(
        add_trend_features(partition_by_day(series, FEATURE_LOOKBACK_ROWS + lead_in))
    )


def _add_training_context(
    df: DataFrame, extra_aggs: Mapping[str, CrossDayAggregate]
) -> DataFrame:
    df = _add_sql_columns(
        df, {f"next_{name}": intraday_backfill_sql(name) for name in _TRAINING_FILLS}
    )
    fallback_aggs = {
        f"fallback_{name}": fallback_aggregate(name) for name in _TRAINING_FILLS
    }
    return add_cross_day_aggregates(df, fallback_aggs | dict(extra_aggs))


def build_serving_rows(series: DataFrame, lead_in: int = 0) -> DataFrame:
    """Build day-partitioned serving features, also valid on the last ``lead_in`` overlap rows."""
    return fill_for_serving(build_unfilled_rows(series, lead_in))


def build_training_rows(
    series: DataFrame,
    lead_in: int = 0,
    extra_aggs: Mapping[str, CrossDayAggregate] | None = None,
) -> DataFrame:
    """Build day-partitioned training features, also valid on the last ``lead_in`` overlap rows.

    Imputation needs a pass over daily aggregates; ``extra_aggs`` on the raw features share it.
    """
    df = _add_training_context(build_unfilled_rows(series, lead_in), extra_aggs or {})
    return _add_sql_columns(df, _measure_fill_exprs() | _TRAINING_FILLS)


def _to_feature_table(df: DataFrame) -> DataFrame:
    return drop_overlap_rows(df).select("road_id", "window_start", *FEATURES)


def calendar_features(gold: DataFrame) -> DataFrame:
    """Return time-of-day and day-of-week features for each window."""
    windows_df = (
        gold.filter("road_id IS NOT NULL").select("road_id", "window_start").distinct()
    )
    return add_calendar_features(windows_df)


def build_trend_features(gold: DataFrame) -> DataFrame:
    """Return differences and rolling statistics for each window, without imputation."""
    df = add_trend_features(
        partition_by_day(get_road_series(gold), FEATURE_LOOKBACK_ROWS)
    )
    return drop_overlap_rows(df).select("road_id", "window_start", *TREND_FEATURES)


def fill_missing_measures(gold: DataFrame) -> DataFrame:
    """Impute each window's missing measures and count the imputed values in ``filled_count``."""
    filled_count_sql = " + ".join(
        f"int({name} IS NULL AND filled_{name} IS NOT NULL)" for name in MEASURES
    )
    return partition_by_day(get_road_series(gold, MEASURES)).selectExpr(
        "road_id",
        "window_start",
        *(f"filled_{name} AS {name}" for name in MEASURES),
        f"{filled_count_sql} AS filled_count",
    )


def training_features(gold: DataFrame) -> DataFrame:
    """Return each window's features, imputed for training."""
    return _to_feature_table(build_training_rows(get_road_series(gold)))


def build_serving_features(gold: DataFrame) -> DataFrame:
    """Return each window's features, imputed for serving."""
    return _to_feature_table(build_serving_rows(get_road_series(gold)))


def build_training_and_serving_features(gold: DataFrame) -> DataFrame:
    """Build the ``training`` and ``serving`` feature arrays for each window in a single pass."""
    df = _add_training_context(build_unfilled_rows(get_road_series(gold)), {})

    def build_array_sql(fill_exprs: Mapping[str, str]) -> str:
        fill_exprs = _measure_fill_exprs() | dict(fill_exprs)
        return f"array({', '.join(f'double({fill_exprs.get(name, name)})' for name in FEATURES)})"

    return drop_overlap_rows(df).selectExpr(
        "road_id",
        f"{build_array_sql(_TRAINING_FILLS)} AS training",
        f"{build_array_sql(_SERVING_FILLS)} AS serving",
    )
