"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Features are n-grams of words and of word shapes. A shape encodes a word's character classes and
whether it repeats the previous word, so shapes generalise to words not seen in training. Each
feature value is the square root of its relative frequency, which gives every text unit L2 norm.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod

from tailback.errors import InvalidSetting
from tailback.llm import arrays
from tailback.llm.frames import sample_labelled_docs, with_computed_columns
from tailback.llm.scratch import ScratchDir
from tailback.sources.files import Folder

MODEL_FILE = "quality.npy"
_BIAS = 0
_BLANK = arrays.byte_lookup_table(b" \t\n\x0b\x0c\r")
# One bit per character class: lowercase or non-ASCII, uppercase, digit, common punctuation,
# exclamation mark, any other symbol.
_KIND = np.select(
    [
        arrays.byte_lookup_table(
            string.ascii_lowercase.encode() + bytes(range(128, 256))
        ),
        arrays.byte_lookup_table(string.ascii_uppercase.encode()),
        arrays.byte_lookup_table(string.digits.encode()),
        arrays.byte_lookup_table(b".,;:?'\"()-"),
        arrays.byte_lookup_table(b"!"),
    ],
    [1, 2, 4, 8, 16],
    32,
).astype(np.uint8)
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_PLACE_FACTORS = arrays.mix64(np.arange(256))


@dataclass(frozen=True)
class QualityTrainingSettings:
    """Hyperparameters for training the quality classifier.

    At most ``max_examples`` labelled documents are used, in shards of about ``shard_examples``.
    In each round, every shard runs that many updates from the shared state, and Spark averages the
    deltas. Shards are assigned by hash, so the model does not depend on the cluster size.
    """

    bits: int = 18
    order: int = 2
    max_examples: int = 20_000
    shard_examples: int = 4_000
    rounds: int = 3
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.001
    l2: float = 0.001
    seed: int = 42

    def __post_init__(self):
        # The 24-bit limit caps the broadcast state at 256 MB and the model at 128 MB.
        if (
            not 1 <= self.bits <= 24
            or min(self.order, self.shard_examples, self.rounds) < 1
        ):
            raise InvalidSetting(
                "need 1 to 24 bits and a positive order, shard size and rounds"
            )
        if min(self.alpha, self.beta) <= 0 or min(self.l1, self.l2) < 0:
            raise InvalidSetting(
                "alpha and beta must be positive, l1 and l2 not negative"
            )


class QualityModel(NamedTuple):
    """A trained classifier: one weight per hashed feature, and the maximum n-gram order."""

    weights: np.ndarray
    order: int

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to ``folder``, which must not already contain one."""
        Folder(spark, folder).write(
            MODEL_FILE, arrays.serialize_arrays(map(np.asarray, self))
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QualityModel:
        weights, order = arrays.deserialize_arrays(
            Folder(spark, folder).read(MODEL_FILE)
        )
        return cls(weights, int(order))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts on whitespace and return each word's row index, lowercased hash and shape."""
    data, offsets = arrays.to_byte_buffer(texts)
    word_mask = ~_BLANK[data]
    starts, stops = arrays.mask_to_spans(word_mask, offsets)
    word_bytes = data[word_mask]
    word_offsets = arrays.lengths_to_offsets(stops - starts)
    word_starts = word_offsets[:-1]
    row_ids = arrays.offsets_to_segment_ids(np.searchsorted(starts, offsets))
    positions = np.arange(len(word_bytes)).astype(np.uint8)
    positions -= np.repeat(word_starts.astype(np.uint8), stops - starts)
    word_hashes = np.add.reduceat(
        _PLACE_FACTORS[positions] * _LOWER[word_bytes], word_starts
    )
    char_classes = _KIND[word_bytes]
    is_repeat = np.zeros(len(word_hashes), bool)
    is_repeat[1:] = (word_hashes[1:] == word_hashes[:-1]) & (
        row_ids[1:] == row_ids[:-1]
    )
    shape_parts = (
        np.bitwise_or.reduceat(char_classes, word_starts),
        char_classes[word_starts],
        char_classes[word_offsets[1:] - 1],
        is_repeat,
    )
    return (
        row_ids,
        word_hashes,
        sum(part.astype(np.uint64) << 8 * i for i, part in enumerate(shape_parts)),
    )


def features(
    texts: pa.Array, bits: int, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-gram features as CSR offsets, indices and values. Feature 0 is the bias."""
    row_ids, *sequences = _words(texts)
    keys = [np.arange(len(texts)) << bits | _BIAS]
    for sequence in sequences:
        ngrams = np.zeros(len(sequence), np.uint64)
        for shift in range(min(order, len(sequence))):
            ngrams = arrays.mix64(ngrams[: len(sequence) - shift] + sequence[shift:])
            indices = np.maximum((ngrams >> (64 - bits)).astype(np.int64), 1)
            keys.append(
                (row_ids[shift:] << bits | indices)[
                    row_ids[: len(ngrams)] == row_ids[shift:]
                ]
            )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    row_ids = keys >> bits
    indices = keys & ((1 << bits) - 1)
    totals = np.maximum(np.bincount(row_ids, counts) - 1, 1)
    values = np.where(indices == _BIAS, 1.0, np.sqrt(counts / totals[row_ids]))
    return np.append(np.flatnonzero(indices == _BIAS), len(keys)), indices, values


def _ftrl_weights(
    z: np.ndarray, n: np.ndarray, settings: QualityTrainingSettings
) -> np.ndarray:
    """Compute FTRL-Proximal weights from the adjusted (``z``) and squared (``n``) gradient sums."""
    numerator = np.clip(z, -settings.l1, settings.l1) - z
    return numerator / ((settings.beta + np.sqrt(n)) / settings.alpha + settings.l2)


def _train_shard(
    examples: pa.Table, state: Broadcast, settings: QualityTrainingSettings, turn: int
) -> pa.Table:
    """Apply per-example FTRL updates to a copy of the state and return the non-zero deltas."""
    examples = examples.sort_by("draw")
    indices, values = (examples[name].combine_chunks() for name in ("slots", "values"))
    offsets = indices.offsets.to_numpy()
    labels = examples["label"].to_numpy()
    indices = indices.values.to_numpy()
    values = values.values.to_numpy()
    z, n = local_state = state.value.copy()
    shuffled_rows = np.random.default_rng([settings.seed, turn]).permutation(
        len(labels)
    )
    for row in np.resize(shuffled_rows, max(len(labels), settings.shard_examples)):
        idx = indices[offsets[row] : offsets[row + 1]]
        x = values[offsets[row] : offsets[row + 1]]
        old_n = n[idx]
        weights = _ftrl_weights(z[idx], old_n, settings)
        gradient = (arrays.sigmoid(weights @ x) - labels[row]) * x
        n[idx] = new_n = old_n + gradient**2
        z[idx] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / settings.alpha * weights
        )
    delta = local_state - state.value
    changed_indices = np.flatnonzero(delta.any(axis=0))
    return pa.table(
        {
            "slot": changed_indices,
            "z": delta[0, changed_indices],
            "n": delta[1, changed_indices],
        }
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualityTrainingSettings = QualityTrainingSettings(),
) -> QualityModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, ``label`` 0 or 1).

    Features come from ``text`` only. With no examples, all weights are zero and every score is 0.5.
    """

    def vectorize(texts: pa.Array) -> list:
        offsets, indices, values = features(texts, settings.bits, settings.order)
        columns = (indices.astype(np.int32), values.astype(np.float32))
        return [pa.ListArray.from_arrays(offsets, column) for column in columns]

    spark = docs.sparkSession
    state = np.zeros((2, 1 << settings.bits))
    sample = sample_labelled_docs(docs, labels, settings.max_examples, settings.seed)
    schema = "slots array<int>, values array<float>"
    examples = with_computed_columns(sample, ["text"], lambda: vectorize, schema).drop(
        "text"
    )
    with ScratchDir(spark, "quality") as scratch:
        examples = scratch.store(examples)
        num_shards = math.ceil(examples.count() / settings.shard_examples)
        # Decimal sums are exact, so the result does not depend on the order of the shards.
        sum_exprs = [
            expr(f"double(sum(CAST({name} AS decimal(28, 15)))) {name}")
            for name in "zn"
        ]
        for round_index in range(settings.rounds if num_shards else 0):
            broadcast_state = spark.sparkContext.broadcast(state)
            train_shard = partial(
                _train_shard, state=broadcast_state, settings=settings, turn=round_index
            )
            deltas = (
                examples.groupBy(pmod("draw", lit(num_shards)))
                .applyInArrow(
                    lambda shard: train_shard(shard), "slot long, z double, n double"
                )
                .groupBy("slot")
                .agg(*sum_exprs)
                .toArrow()
            )
            broadcast_state.destroy()
            state[:, deltas["slot"].to_numpy()] += (
                np.array([deltas["z"], deltas["n"]]) / num_shards
            )
    return QualityModel(_ftrl_weights(*state, settings), settings.order)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full ``text``, and ``predicted`` (1 if score >= 0.5).

    Null or blank texts are scored using only the bias. Rows are scored independently, so duplicate
    rows and null ids are preserved. Existing columns are kept unless a new one has the same name.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    order = model.order

    def score_batch(texts: pa.Array) -> list:
        weights = broadcast_weights.value
        offsets, indices, values = features(texts, len(weights).bit_length() - 1, order)
        scores = arrays.sigmoid(
            np.add.reduceat(weights[indices] * values, offsets[:-1])
        )
        return [scores, (scores >= 0.5).astype(np.int32)]

    return with_computed_columns(
        docs, ["text"], lambda: score_batch, "score double, predicted int"
    )
