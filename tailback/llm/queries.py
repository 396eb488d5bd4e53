"""Predefined corpus queries over a dataset folder. Each query takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from tailback.llm import (
    bpe,
    embedding_dedup,
    mixing,
    neighbours,
    quality,
    records,
    repeats,
    simhash,
    toxicity,
    urls,
)
from tailback.session import materialize, new_work_dir
from tailback.sources.tables import Dataset

URL_RULES = (
    urls.Rule(urls.BLOCK, "net"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)
SHINGLE_LENGTH, MAX_DIFFERING_BITS = 3, 2
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
# The number of folds, and the index of the fold held out from training.
QUALITY_FOLDS, TOXICITY_FOLDS = (3, 1), (5, 0)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the dataset."""
    return spark.read.parquet(Dataset(spark, data_dir).path(table))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out(num_folds: int, held_out_fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds == held_out_fold).alias(
        "held_out"
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, fold_spec: tuple
) -> DataFrame:
    labels = read(spark, data_dir, "labels").filter(~_is_held_out(*fold_spec))
    return labels.select("doc_id", col(label_col).alias("label"))


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents, excluding the held-out fold."""
    labels = _read_training_labels(spark, data_dir, "quality", QUALITY_FOLDS)
    return quality.train(_read_documents(spark, data_dir), labels)


def plan_standard_mix(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Return ``docs`` with each document's number of copies in the standard source mix."""
    weight = mixing.round_robin_weights(SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weight, BUDGET_SHARE, MAX_EPOCHS, size)


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, and give each one's place and checksum as read back."""
    folder = new_work_dir(spark, "token-records")
    records.write_records(_read_documents(spark, data_dir), folder, end_id=0)
    stored_records = records.read_records(spark, folder, packed=True)
    return stored_records.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out."""
    scored_docs = quality.score(
        _read_documents(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return scored_docs.select(
        "doc_id", _is_held_out(*QUALITY_FOLDS), "score", "predicted"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read(spark, data_dir, "embeddings")
    index = neighbours.build_index(embeddings)
    return neighbours.find_nearest_neighbours(
        index, embeddings.filter("vec_id % 100 = 0"), neighbours.Search(k=10)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by URL rule, falling back to its host's position in the link graph."""
    return urls.classify_urls(read(spark, data_dir, "pages"), URL_RULES)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated passages of 200 bytes or more and return per-document statistics."""
    deduplicated_docs = repeats.remove_repeats(_read_documents(spark, data_dir))
    span_count_expr = "bigint(size(spans)) AS n_spans"
    digest_expr = "sha2(kept, 256) AS kept_sha256"
    return deduplicated_docs.selectExpr(
        "doc_id", "n_bytes", "n_removed", span_count_expr, digest_expr
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = _read_documents(spark, data_dir)
    groups = simhash.find_near_duplicate_groups(
        docs, SHINGLE_LENGTH, MAX_DIFFERING_BITS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return bpe.encode(_read_documents(spark, data_dir), keep_ids=False).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words sampled."""
    docs = read(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count().alias("size"))
    )
    return plan_standard_mix(doc_sizes, col("size")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links (cosine similarity >= 0.9) and near-duplicate group."""
    return embedding_dedup.find_near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), 0.9
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and hits, and whether its label was held out."""
    docs = _read_documents(spark, data_dir)
    model = toxicity.train(
        docs, _read_training_labels(spark, data_dir, "toxic", TOXICITY_FOLDS)
    )
    scored_docs = toxicity.score(
        docs.select("doc_id", _is_held_out(*TOXICITY_FOLDS), "text"), model
    )
    return scored_docs.drop("text")


QUERIES = {
    query.__name__: query
    for query in (
        token_records,
        quality_scores,
        nearest_neighbours,
        url_verdicts,
        repeated_passages,
        simhash_groups,
        bpe_round_trip,
        source_mix,
        embedding_groups,
        toxicity_scores,
    )
}
