"""Build train and test examples that pair lagged features with a later congestion index."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tailback.errors import InvalidSetting
from tailback.functions import clock
from tailback.functions.seasons import CALENDAR_FEATURES
from tailback.operators.features import (
    FEATURES,
    build_serving_rows,
    build_training_rows,
    add_calendar_features,
)
from tailback.operators.scaling import (
    INDEX_FEATURE_POSITION,
    Scaler,
    apply_ranges,
    range_aggregates,
    to_scaled_table,
    build_self_scaled_rows,
)
from tailback.operators.series import (
    INTRADAY_WINDOW,
    add_cross_day_aggregates,
    partition_by_day,
    add_row_numbers,
    drop_overlap_rows,
    add_day,
)
from tailback.schemas import INDEX_COL

LOOKBACK = 6
INPUT_SIZE = LOOKBACK * len(FEATURES)
TEST_FRACTION = 0.2
HORIZON_SECONDS = 300


def training_count(count_sql: str, test_fraction: float = TEST_FRACTION) -> str:
    """Return SQL for a road's number of training examples, using exact integer arithmetic."""
    if not 0 <= test_fraction <= 1:
        raise InvalidSetting(
            f"the test share must lie between 0 and 1, not {test_fraction}"
        )
    train_fraction = 1 - Fraction(test_fraction).limit_denominator(1_000_000)
    return (
        f"({count_sql}) * {train_fraction.numerator} DIV {train_fraction.denominator}"
    )


def _split(lookback: int, test_fraction: float) -> Column:
    """Label each road's earliest rows 'train' and the rest 'test', without shuffling."""
    train_count_sql = training_count(f"series_length - {lookback}", test_fraction)
    return F.expr(
        f"if(position - {lookback} <= {train_count_sql}, 'train', 'test') AS split"
    )


def chronological_split(
    series: DataFrame, lookback: int = LOOKBACK, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Return each example's sequence number within its road and its train/test assignment."""
    df = add_row_numbers(add_day(series.select("road_id", "window_start")))
    return df.filter(f"position > {lookback}").select(
        "road_id",
        col("window_start").alias("target_ts"),
        F.expr(f"position - {lookback} AS example_no"),
        _split(lookback, test_fraction),
    )


def _lagged_steps_sql(step_col: str, lookback: int) -> str:
    lag_exprs = (
        f"lag({step_col}, {offset}) OVER ({INTRADAY_WINDOW})"
        for offset in range(lookback, 0, -1)
    )
    return f"concat({', '.join(lag_exprs)})"


def _is_complete_sql(step_col: str) -> str:
    # After imputation, a feature is null either on all of a road's rows or on none.
    return " AND ".join(f"{step_col}[{i}] IS NOT NULL" for i in range(len(FEATURES)))


def _build_sequences(
    scaled_df: DataFrame, lookback: int, test_fraction: float, **extra_cols: str
) -> DataFrame:
    examples_df = scaled_df.selectExpr(
        "*",
        f"{_lagged_steps_sql('step', lookback)} AS inputs",
        f"lag(window_start, {lookback}) OVER ({INTRADAY_WINDOW}) AS first_ts",
        *(f"{sql} AS {name}" for name, sql in extra_cols.items()),
    )
    valid_df = drop_overlap_rows(examples_df).filter(
        f"position > {lookback} AND {_is_complete_sql('step')}"
    )
    return valid_df.select(
        "road_id",
        col("window_start").alias("target_ts"),
        "first_ts",
        "inputs",
        col("step")[INDEX_FEATURE_POSITION].alias("target"),
        _split(lookback, test_fraction),
        F.expr(f"position - {lookback} AS example_no"),
        F.expr(f"series_length - {lookback} AS example_count"),
        F.expr(
            f"{training_count(f'series_length - {lookback}', test_fraction)} AS training_count"
        ),
        col(f"filled_{INDEX_COL}").alias("target_index"),
        "index_low",
        "index_span",
        *extra_cols,
    )


def build_lookback_examples(
    series: DataFrame,
    scaler: Scaler | None = None,
    lookback: int = LOOKBACK,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Build examples from training features, scaled by ``scaler`` or each road's own ranges.

    ``inputs`` holds the features of the ``lookback`` rows before ``target_ts``, oldest first.
    ``target`` is the scaled index at ``target_ts`` and ``target_index`` is its unscaled value.
    """
    if scaler is None:
        return _build_sequences(
            build_self_scaled_rows(series, lookback), lookback, test_fraction
        )
    scaled_df = scaler.scale_days(build_training_rows(series, lookback), series)
    return _build_sequences(scaled_df, lookback, test_fraction)


def build_comparison_examples(
    series: DataFrame, comparison_scaler: Scaler
) -> DataFrame:
    """Like self-scaled :func:`build_lookback_examples`, with a second scaling of the test set.

    The ``rival`` struct holds ``inputs``, ``index_low`` and ``index_span`` from
    ``comparison_scaler``. It is null for training examples and where that scaler has no range.
    Features are computed only once, so the scaler must not filter out any road.
    """
    temp_names = {name: f"own_{name}" for name in ("step", "index_low", "index_span")}
    self_scaled_df = build_self_scaled_rows(series, LOOKBACK).withColumnsRenamed(
        temp_names
    )
    is_test_input = f"position > {training_count(f'series_length - {LOOKBACK}')}"
    combined_df = comparison_scaler.scale_days(self_scaled_df, series).selectExpr(
        f"* EXCEPT ({', '.join(temp_names)})",
        f"if({is_test_input}, step, NULL) AS rival_step",
        "index_low AS rival_low",
        "index_span AS rival_span",
        *(f"{temp_name} AS {name}" for name, temp_name in temp_names.items()),
    )
    inputs_sql = _lagged_steps_sql("rival_step", LOOKBACK)
    struct_sql = f"struct({inputs_sql} AS inputs, rival_low AS index_low, rival_span AS index_span)"
    is_valid = f"{is_test_input} + {LOOKBACK} AND {_is_complete_sql('rival_step')}"
    return _build_sequences(
        combined_df,
        LOOKBACK,
        TEST_FRACTION,
        rival=f"if({is_valid}, {struct_sql}, NULL)",
    )


def build_serving_examples(
    series: DataFrame, scaler: Scaler, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Like :func:`build_lookback_examples`, but with serving-time feature preprocessing."""
    scaled_df = scaler.scale_days(build_serving_rows(series, LOOKBACK), series)
    return _build_sequences(scaled_df, LOOKBACK, test_fraction)


def build_leak_free_features(
    series: DataFrame, lookback: int = LOOKBACK, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Build serving features scaled by ranges fitted only on each road's training split."""
    df = (
        drop_overlap_rows(build_serving_rows(series))
        .filter(f"{training_count(f'series_length - {lookback}', test_fraction)} >= 1")
        .withColumn("split", _split(lookback, test_fraction))
    )
    with_ranges_df = add_cross_day_aggregates(df, range_aggregates("split = 'train'"))
    return to_scaled_table(apply_ranges(with_ranges_df), "split")


def build_persistence_examples(
    series: DataFrame, lookback: int = LOOKBACK, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Return each example's imputed index as ``actual`` and the previous index as ``predicted``."""
    df = partition_by_day(
        series.select("road_id", "window_start", INDEX_COL), lead_in=1
    ).selectExpr(
        "*",
        f"filled_{INDEX_COL} AS actual",
        f"lag(filled_{INDEX_COL}) OVER ({INTRADAY_WINDOW}) AS predicted",
    )
    valid_df = drop_overlap_rows(df).filter(
        f"position > {lookback} AND actual IS NOT NULL"
    )
    return valid_df.select(
        "road_id", _split(lookback, test_fraction), "actual", "predicted"
    )


def _causal_inputs_sql(index_exprs: list[str], extra_exprs: list[str]) -> str:
    """Return SQL for ``inputs``: recent indexes, extras, calendar and a rush-hour interaction."""
    calendar_cols = [
        name
        for name in CALENDAR_FEATURES
        if name not in ("hour", "minute", "day_of_week")
    ]
    exprs = [
        *index_exprs,
        *extra_exprs,
        *calendar_cols,
        f"is_rush_hour * {index_exprs[0]}",
    ]
    return f"array({', '.join(f'double({expr})' for expr in exprs)}) AS inputs"


def _select_non_null_indexes(series: DataFrame) -> DataFrame:
    return series.select("road_id", "window_start", INDEX_COL).filter(
        f"{INDEX_COL} IS NOT NULL"
    )


def build_horizon_inputs(series: DataFrame, lead_in: int = 0) -> DataFrame:
    """Return day-partitioned windows with a non-null index and ``inputs`` free of look-ahead."""
    df = add_calendar_features(
        partition_by_day(_select_non_null_indexes(series), LOOKBACK - 1 + lead_in)
    )
    # Pad a short history with the current index, since backfilling would leak future data.
    lag_exprs = [
        f"coalesce(lag({INDEX_COL}, {offset}) OVER ({INTRADAY_WINDOW}), {INDEX_COL})"
        for offset in range(1, LOOKBACK)
    ]
    return df.selectExpr("*", _causal_inputs_sql([INDEX_COL, *lag_exprs], []))


def build_horizon_examples(
    series: DataFrame,
    horizon_seconds: int = HORIZON_SECONDS,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Build unscaled examples with ``target`` exactly ``horizon_seconds`` after ``last_update``."""
    df = build_horizon_inputs(series, lead_in=horizon_seconds // clock.WINDOW_SECONDS)
    frame_bound = f"INTERVAL {horizon_seconds} SECONDS PRECEDING"
    origin_window = (
        f"OVER ({INTRADAY_WINDOW} RANGE BETWEEN {frame_bound} AND {frame_bound})"
    )
    paired_df = df.selectExpr(
        "* EXCEPT (inputs)",
        f"first(window_start) {origin_window} AS last_update",
        f"first(inputs) {origin_window} AS inputs",
    )
    return add_row_numbers(
        drop_overlap_rows(paired_df).filter("last_update IS NOT NULL")
    ).select(
        "road_id",
        "last_update",
        col("window_start").alias("predicted_timestamp"),
        col("inputs")[0].alias("current_congestion_index"),
        "inputs",
        col(INDEX_COL).alias("target"),
        _split(0, test_fraction),
    )


def build_next_step_examples(series: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Build unscaled examples using only a road's lagged indexes and the target timestamp."""
    df = add_calendar_features(
        partition_by_day(_select_non_null_indexes(series), lookback)
    )
    lag_exprs = [
        f"lag({INDEX_COL}, {offset}) OVER ({INTRADAY_WINDOW})"
        for offset in range(1, lookback + 1)
    ]
    # The last index is stale after a long gap; a flag and interaction term let a model discount it.
    gap_threshold = f"INTERVAL {HORIZON_SECONDS} SECONDS"
    gap_flag = f"int(window_start > lag(window_start) OVER ({INTRADAY_WINDOW}) + {gap_threshold})"
    examples_df = df.selectExpr(
        "*",
        f"{lag_exprs[0]} AS previous_index",
        _causal_inputs_sql(lag_exprs, [gap_flag, f"{gap_flag} * {lag_exprs[0]}"]),
    )
    return (
        drop_overlap_rows(examples_df)
        .filter(f"position > {lookback}")
        .selectExpr(
            "road_id",
            "window_start AS target_ts",
            "day",
            "previous_index",
            "inputs",
            f"{INDEX_COL} AS target",
        )
    )
