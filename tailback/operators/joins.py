"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit

from tailback.operators.series import (
    PRECEDING_DAYS_WINDOW,
    CrossDayAggregate,
    add_cross_day_aggregates,
    add_day,
)

# Caps the size of the hot-key broadcast. Any remaining key has under 1/100,000 of the rows, which
# is less than one task's share, so it is joined without salting.
MAX_HOT_KEYS = 100_000
MAX_SALTS = 4096
ROWS_PER_SALT = 200_000
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform an inner or left equi-join, salting the hot keys of ``left`` to reduce skew.

    Keys with more than ``rows_per_salt`` rows are salted with a hash of the ``spread_by`` column,
    and only their matching rows in ``right`` are replicated. The result is the same as that of an
    unsalted join.
    """
    keys = list(keys)
    hot_keys = broadcast(
        left.groupBy(*keys)
        .count()
        .filter(f"count > {rows_per_salt}")
        .orderBy(desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            *keys, f"least(ceil(count / {rows_per_salt}), {MAX_SALTS}) AS salts"
        )
    )
    # Null join keys never match, so those rows can be spread across all salts.
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salt = f"pmod(xxhash64({spread_by}), if({has_null_key}, {MAX_SALTS}, coalesce(salts, 1)))"
    all_salts = "explode(sequence(0L, coalesce(salts, 1) - 1))"
    salted_left = (
        left.join(hot_keys, keys, "left").withColumn("salt", expr(salt)).drop("salts")
    )
    replicated_right = (
        right.join(hot_keys, keys, "left")
        .withColumn("salt", expr(all_salts))
        .drop("salts")
    )
    return salted_left.join(replicated_right, [*keys, "salt"], how).drop("salt")


def _try_broadcast(df: DataFrame, max_rows: int) -> DataFrame | None:
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows or arrow_table.nbytes > MAX_BROADCAST_BYTES:
        return None
    return broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` with a broadcast hint if it fits the row and byte limits, else unchanged."""
    broadcast_df = _try_broadcast(df, max_rows)
    return df if broadcast_df is None else broadcast_df


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left join ``lookup``, broadcasting it if small and using :func:`salted_join` otherwise."""
    broadcast_lookup = _try_broadcast(lookup, MAX_BROADCAST_ROWS)
    if broadcast_lookup is None:
        return salted_join(df, lookup, keys, spread_by, "left")
    return df.join(broadcast_lookup, list(keys), "left")


def filter_by_keys(
    df: DataFrame,
    allowed_keys: DataFrame,
    key: str = "road_id",
    max_keys: int = MAX_BROADCAST_ROWS,
    exact: bool = False,
) -> DataFrame:
    """Keep rows whose ``key`` is in ``allowed_keys``, using a broadcast semi join at the scan.

    Above ``max_keys`` or the broadcast byte limit, filtering requires the shuffle it is meant to
    avoid, so ``df`` is returned unfiltered unless ``exact`` is set.
    """
    keys = allowed_keys.select(key).distinct()
    broadcast_keys = _try_broadcast(keys, max_keys)
    if broadcast_keys is None and not exact:
        return df
    return df.join(
        keys if broadcast_keys is None else broadcast_keys, key, "semi"
    ).select(df.columns)


def as_of_join(query_times: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the road's latest fact at or before each distinct ``road_id`` and ``moment``.

    Both ``facts`` and the result have the columns ``road_id``, ``moment`` and ``fact``; ``fact`` is
    null where there is no match. The inputs are unioned and forward-filled in time order within
    each day, and each day's last fact is carried forward to later days.
    """
    queries = (
        query_times.select("road_id", "moment")
        .distinct()
        .withColumn("asked", lit(True))
    )
    combined = facts.withColumn("asked", lit(False)).unionByName(
        queries, allowMissingColumns=True
    )
    running_window = (
        "PARTITION BY road_id, day ORDER BY moment, asked ROWS UNBOUNDED PRECEDING"
    )
    filled = add_day(combined.filter("road_id IS NOT NULL"), "moment").withColumn(
        "fact", expr(f"last(fact) IGNORE NULLS OVER ({running_window})")
    )
    carry_forward = CrossDayAggregate(
        "max_by(fact, moment)",
        f"last({{0}}) IGNORE NULLS OVER ({PRECEDING_DAYS_WINDOW})",
    )
    return (
        add_cross_day_aggregates(filled, {"earlier_fact": carry_forward})
        .filter("asked")
        .selectExpr("road_id", "moment", "coalesce(fact, earlier_fact) AS fact")
    )
