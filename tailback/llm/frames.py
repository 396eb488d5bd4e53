"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tailback.errors import InvalidSetting
from tailback.llm.arrays import slice_texts_by_bytes, rebatch_by_group
from tailback.session import get_parallelism

BLOCK_BYTES = 1 << 20
# At eight bytes per key, this caps the broadcast of skewed keys at 8 MB.
MAX_BROADCAST_KEYS = 1_000_000


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_computed_columns(
    docs: DataFrame,
    input_cols: Sequence[Column | str],
    kernel_factory: Callable[[], Callable[..., Sequence]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF, without a shuffle.

    Each task calls ``kernel_factory`` once. The returned kernel takes a batch of ``input_cols`` as
    Arrow arrays and returns one array per new column. The first input must be a text column; each
    call receives at most ``block_bytes`` of it, or a single text that exceeds the limit.
    """
    output_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_type)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel, columns = kernel or kernel_factory(), batch.flatten()
            for row_slice in slice_texts_by_bytes(columns[0], block_bytes):
                results = kernel(*(column[row_slice] for column in columns))
                yield pa.record_batch(
                    list(results), schema=arrow_schema
                ).to_struct_array()

    # Spark would inline a deterministic UDF into every filter on its result and evaluate it twice.
    compute_udf = arrow_udf(compute, output_type).asNondeterministic()
    result_col = unique_column_name(docs, "computed")
    computed = docs.withColumn(result_col, compute_udf(struct(*input_cols))).drop(
        *output_type.names
    )
    return computed.select("*", f"{result_col}.*").drop(result_col)


def map_groups(
    df: DataFrame,
    key: str,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to batches of complete groups. The caller must bound the group size."""
    partitioned = df.repartition(
        get_parallelism(df.sparkSession), key
    ).sortWithinPartitions(key)
    return partitioned.mapInArrow(
        lambda batches: map(kernel, rebatch_by_group(batches, key)), schema
    )


def split_skewed_keys(
    df: DataFrame, key: str, max_rows: int, store: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-skewed and skewed rows; the latter is None if no key is skewed.

    An integer ``key`` is skewed if it has more than ``max_rows`` rows. With too many skewed keys to
    broadcast, this falls back to a shuffle join and relies on Spark to split skewed partitions.
    """
    skewed_keys = store(
        df.groupBy(key).count().where(col("count") > max_rows).select(key)
    )
    num_skewed_keys = skewed_keys.count()
    if not num_skewed_keys:
        return df, None
    if num_skewed_keys <= MAX_BROADCAST_KEYS:
        skewed_keys = broadcast(skewed_keys)
    return df.join(skewed_keys, key, "anti"), df.join(skewed_keys, key, "semi")


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return the maximum ``label`` per non-null ``doc_id``, ignoring labels other than 0 and 1."""
    valid_labels = labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents by hash, returning ``draw``, ``text`` and ``label``.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored. Rows
    sharing an id are deduplicated to one example with the maximum label and text.
    """
    if max_examples < 1:
        raise InvalidSetting("max_examples must be positive")
    sampled_labels = (
        get_valid_labels(labels)
        .withColumn("draw", xxhash64("doc_id", lit(seed)))
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("draw", "label").agg(F.max("text").alias("text"))
