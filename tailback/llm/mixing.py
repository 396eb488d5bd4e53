"""Mix data sources to target weights, with a cap on the number of epochs per source.

A word budget is allocated to the sources by weight. Any allocation above ``max_epochs`` times the
source's size is clamped, and the excess is redistributed by weight until none exceeds its cap.
Each source is then repeated for as many full epochs as its target allows, and the remainder is
filled by sampling whole documents in seeded hash order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tailback.errors import InvalidSetting
from tailback.llm.frames import unique_column_name
from tailback.llm.scratch import ScratchDir
from tailback.operators.joins import lookup_join
from tailback.session import materialize

# Hash prefix length for each pass of the cutoff search. Even with a trillion documents in a
# source, no pass puts more than about 65,000 of its bin totals in one window partition.
_SAMPLE_HASH_BITS = (8, 24, 62)


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    num_words = regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(num_words, lit(0)).cast("long")


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    cases = (
        when(col("source").eqNullSafe(source), float(weights[source]))
        for source in weights
    )
    return coalesce(*cases, lit(float(default)))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last.

    The sources, one row each, are ranked in a single task.
    """
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` size for each source, based on its ``source_size`` and ``weight``.

    The budget is ``budget_share`` times the total size. Zero-weight sources get a target of 0. If
    the others cannot fill the budget, each gets its maximum and the mix falls short of the budget.
    """
    if not (0 <= budget_share < math.inf and 0 < max_epochs < math.inf):
        raise InvalidSetting(
            "need a budget of at least 0 and a positive number of epochs"
        )
    weight = col("weight")
    max_target = col("source_size") * float(max_epochs)
    is_valid = coalesce((weight >= 0) & (weight < math.inf), lit(False))
    total_size, num_invalid = sources.agg(
        F.sum("source_size"), count_if(~is_valid)
    ).first()
    if num_invalid:
        raise InvalidSetting("weights must be finite and not negative")

    # The scale is in words per unit of weight. It never decreases as more sources are clamped.
    scale, prev_num_clamped = 0.0, None
    while True:
        is_clamped = weight * scale > max_target
        num_clamped, clamped_size, unclamped_weight = sources.agg(
            count_if(is_clamped),
            F.sum(when(is_clamped, max_target)),
            F.sum(when(~is_clamped, weight)),
        ).first()
        if num_clamped == prev_num_clamped or not unclamped_weight:
            return sources.withColumn("target", least(weight * scale, max_target))
        scale = max(
            scale, (budget_share * total_size - (clamped_size or 0)) / unclamped_weight
        )
        prev_num_clamped = num_clamped


def _sample_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64("doc_id", lit(seed)), 64 - _SAMPLE_HASH_BITS[-1])


def _join_source_plan(
    df: DataFrame, salt: Column, plans: DataFrame, plan_col: str = "plan"
) -> DataFrame:
    """Join each row of ``df`` to its source's row in ``plans``, added as the struct ``plan_col``.

    If there are too many sources to broadcast, ``salt`` spreads large sources across tasks.
    """
    # Wrapping the source in an array makes the join key null-safe.
    join_key = array("source").alias("key")
    keyed = df.select(join_key, salt.alias("draw"), struct("*").alias("own"))
    joined = lookup_join(
        keyed, plans.select(join_key, struct("*").alias(plan_col)), ["key"], "draw"
    )
    return joined.select("own.*", plan_col)


def _with_sampling_cutoffs(
    doc_sizes: DataFrame, targets: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Add each source's full ``epochs`` and the hash ``cut`` below which rows get an extra copy.

    The cutoff is found by radix selection: each pass sums the sizes by the next bits of the hash,
    then narrows to the bin where the cumulative size exceeds the ``missing`` word count.
    """
    epochs = expr("coalesce(floor(try_divide(target, source_size)), 0)")
    remainder = col("target") - epochs * col("source_size")
    plans = targets.withColumns({"epochs": epochs, "missing": remainder, "cut": lit(0)})
    passthrough_cols = [
        name for name in plans.columns if name not in ("missing", "cut")
    ]
    remaining_bits = _SAMPLE_HASH_BITS[-1]
    for prefix_bits in _SAMPLE_HASH_BITS:
        candidates = _join_source_plan(doc_sizes, col("draw"), plans).filter(
            f"draw >> {remaining_bits} = plan.cut"
        )
        remaining_bits = _SAMPLE_HASH_BITS[-1] - prefix_bits
        bins = candidates.groupBy("plan", expr(f"draw >> {remaining_bits} AS bin")).agg(
            F.sum("size").alias("words")
        )
        over_clause = "OVER (PARTITION BY plan.source ORDER BY bin)"
        running_totals = bins.selectExpr(
            "*",
            f"sum(words) {over_clause} AS through",
            f"lead(bin) {over_clause} IS NULL AS is_last",
        )
        cutoff_bins = running_totals.filter(
            "through - words <= plan.missing AND (through > plan.missing OR is_last)"
        )
        updated_cols = [
            "plan.missing - (through - words) AS missing",
            "bin AS cut",
            "words",
        ]
        plans = scratch.store(
            cutoff_bins.selectExpr(
                *(f"plan.{name}" for name in passthrough_cols), *updated_cols
            )
        )
    rounded_cutoff = (
        "if(target > epochs * source_size, cut + int(2 * missing > words), 0) AS cut"
    )
    return plans.selectExpr(*passthrough_cols, rounded_cutoff)


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    size: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """Add each row's number of ``copies`` in the mix, plus its ``source_size`` and ``target``.

    ``weight`` is an expression over one row per ``source`` with its ``source_size``, such as
    :func:`weights_by_source`. ``size`` measures a row and defaults to :func:`word_count`. Each
    source ends up within half a document of its target, and the result is deterministic regardless
    of partitioning.

    A null source is treated as a separate source. Null and blank texts have size 0. Rows sharing a
    ``doc_id``, including null, are all counted and sampled together. Other columns are preserved
    unless an output column of the same name replaces them.
    """
    size = coalesce(word_count() if size is None else size, lit(0)).alias("size")
    with ScratchDir(docs.sparkSession, "mixing") as scratch:
        doc_sizes = scratch.store(
            docs.select("source", size, _sample_hash(seed).alias("draw"))
        )
        sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = scratch.store(sources.withColumn("weight", weight))
        targets = allocate_budget(sources, budget_share, max_epochs)
        plans = materialize(_with_sampling_cutoffs(doc_sizes, targets, scratch))
    plan_col = unique_column_name(docs, "plan")
    plan = col(plan_col)
    output_cols = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": plan["epochs"] + (_sample_hash(seed) < plan["cut"]).cast("int"),
    }
    return (
        _join_source_plan(docs, _sample_hash(seed), plans, plan_col)
        .withColumns(output_cols)
        .drop(plan_col)
    )


def explode_copies(planned_docs: DataFrame) -> DataFrame:
    """Build the mix by repeating each row ``copies`` times, with a zero-based ``epoch`` column."""
    epochs = explode(sequence(lit(0), col("copies") - 1))
    return planned_docs.filter("copies > 0").withColumn("epoch", epochs)
