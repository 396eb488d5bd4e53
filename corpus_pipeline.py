"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes a session, the previous stage's output and the dataset directory. All stages but
the last preserve their input columns. Each stage's output is materialized to shared storage, so
losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tailback.llm import bpe, mixing, quality, queries, repeats, simhash
from tailback.llm.scratch import ScratchDir, materialize
from tailback.session import build_session, new_work_dir


def _nest_columns(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Nest all but ``input_cols`` in a ``rest`` struct, so operators cannot overwrite them."""
    other_cols = [docs[f"`{name}`"] for name in docs.columns if name not in input_cols]
    return docs.select(*input_cols, struct(*other_cols).alias("rest"))


def _restore_columns(df: DataFrame, original: DataFrame) -> DataFrame:
    """Unnest ``rest`` and select the columns of ``original`` in the same order."""
    nested = df.schema["rest"].dataType.names
    columns = (
        df["rest"][name].alias(name) if name in nested else name
        for name in original.columns
    )
    return df.select(*columns)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the dataset's labels.

    Without labels, all documents are kept. Null and blank texts are scored by the classifier's
    bias term, and duplicate rows are scored independently.
    """
    scored = quality.score(
        _nest_columns(docs, "text"), queries.train_quality_model(spark, sf_dir)
    )
    return _restore_columns(scored.filter("predicted = 1"), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates.

    Null and blank texts form one cluster. Identical rows are deduplicated, and rows with a null id
    are dropped.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_LENGTH, queries.MAX_DIFFERING_BITS
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated passage of at least 200 bytes and recompute ``n_chars``.

    Documents whose entire text is removed are dropped. Documents without repeats are returned
    unchanged, even if their text is null or empty.
    """
    deduped = repeats.remove_repeats(
        _nest_columns(docs, "doc_id", "text"), whole_characters=True
    )
    unchanged = col("n_removed") == 0
    text = when(unchanged, col("text")).otherwise(col("kept").cast("string"))
    df = deduped.filter(unchanged | (col("n_removed") < col("n_bytes"))).withColumn(
        "text", text
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(unchanged, col("rest.n_chars")).otherwise(length)
        df = df.withColumn("rest", col("rest").withField("n_chars", n_chars))
    return _restore_columns(df, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard mix, emitting zero, one or two copies of each.

    Copies keep their ``doc_id``. A null source is treated as a separate source.
    """
    mix_plan = queries.plan_standard_mix(
        _nest_columns(docs, "doc_id", "text", "source")
    )
    return _restore_columns(mixing.explode_copies(mix_plan), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids and digests for round-trip verification.

    Null or empty text produces no token ids.
    """
    return bpe.encode(docs).drop("text")


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the dataset's documents and write to the new Parquet directory ``output``.

    Without ``output``, the result is written to shared storage. Intermediate tables are deleted.
    """
    docs = queries.read(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with ScratchDir(spark, "corpus-stages") as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(
            final_stage(spark, docs, sf_dir), output or new_work_dir(spark, "corpus")
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="a folder with the documents and labels"
    )
    parser.add_argument("--output", required=True, help="a new Parquet folder")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data, options.output)
