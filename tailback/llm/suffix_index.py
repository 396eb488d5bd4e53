"""An incremental index of sparse suffix arrays, organised in levels like an LSM tree.

Each array stores the anchored suffixes (see :mod:`tailback.llm.anchors`) of one or more batches:
each suffix's prefix and the location of its span. It is a Parquet table, bucketed and sorted by
prefix, so Spark can sort-merge join two arrays bucket by bucket without a shuffle.

Each new batch gets its own array, which is joined against every level and then compacted with
levels of similar size. After n batches there are about log n levels, and each suffix has been
rewritten about log n times.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    isnull,
    lag,
    lead,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tailback.errors import InvalidSetting
from tailback.llm.anchors import AnchorSpans, WindowSettings, iter_anchor_spans
from tailback.llm.arrays import to_byte_buffer, from_bytes, merge_spans
from tailback.llm.scratch import eager_shuffle_cleanup, materialize
from tailback.session import get_parallelism
from tailback.sources.files import Folder
from tailback.sources.frames import create_empty_df

PASSAGE_SCHEMA = "doc long, start int, size int"
# Number of suffixes a task sorts at once. Each run is deduplicated, so even a very common suffix
# contributes at most one row per run to the shuffle.
SUFFIXES_PER_RUN = 100_000
# A level joins a compaction if it is at most this many times the total size already being merged.
LEVEL_RATIO = 1.5

_SUFFIX_SCHEMA = f"prefix binary, {PASSAGE_SCHEMA}"
_PASSAGE_COLUMNS = ("doc", "start", "size")


def document_key() -> Column:
    """Return a document's index key: its ``doc_id``, or a hash of its text if the id is null."""
    return coalesce(col("doc_id").cast("long"), xxhash64("text"))


def _build_sorted_run(
    data: np.ndarray,
    offsets: np.ndarray,
    doc_keys: np.ndarray,
    spans: AnchorSpans,
    depth: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the sorted distinct suffixes, then the passages of duplicates, with a null prefix."""

    def to_record_batch(
        prefixes: pa.Array, row: np.ndarray, start: np.ndarray, stop: np.ndarray
    ):
        span_columns = [
            (start - offsets[row]).astype(np.int32),
            (stop - start).astype(np.int32),
        ]
        return pa.record_batch(
            [prefixes, doc_keys[row], *span_columns], ["prefix", *_PASSAGE_COLUMNS]
        )

    prefixes = sliding_window_view(data, depth)[spans.anchor].view(f"S{depth}").ravel()
    _, first_indices, inverse, counts = np.unique(
        prefixes, return_index=True, return_inverse=True, return_counts=True
    )
    distinct = from_bytes(
        prefixes[first_indices].view(np.uint8),
        depth * np.arange(len(first_indices) + 1),
    )
    yield to_record_batch(distinct, *spans.take(first_indices)[:3])
    row, start, stop = merge_spans(*spans.take(counts[inverse] > 1)[:3])
    yield to_record_batch(pa.nulls(len(row), pa.binary()), row, start, stop)


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch], windows: WindowSettings
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = to_byte_buffer(batch["text"])
        for spans in iter_anchor_spans(
            data, offsets, windows, windows.reach, SUFFIXES_PER_RUN
        ):
            yield from _build_sorted_run(
                data, offsets, batch["doc"].to_numpy(), spans, windows.depth
            )


class SuffixIndex:
    """A suffix index stored at ``path``, created if missing. Supports one writer at a time.

    ``windows`` and ``buckets`` are fixed by the first batch. The bucket count defaults to the number
    of shuffle partitions; choose it for the expected final size of the corpus.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        windows: WindowSettings = WindowSettings(),
        buckets: int | None = None,
    ):
        self.spark = spark
        self.windows = windows
        self._folder = Folder(spark, path)
        self._own_arrays: set[str] = set()
        window_params = [windows.length, windows.depth]
        if latest_state_file := self._folder.last_match("state-*.json"):
            self._state = json.loads(self._folder.read(latest_state_file))
        else:
            buckets = buckets or get_parallelism(spark)
            self._state = {
                "windows": window_params,
                "buckets": buckets,
                "levels": [],
                "matches": [],
            }
        if self._state["windows"] != window_params:
            raise InvalidSetting(
                f"{path} has the length and depth {self._state['windows']}"
            )

    @property
    def level_sizes(self) -> list[int]:
        """The number of suffixes that went into each level, oldest and largest first."""
        return [size for _, size in self._state["levels"]]

    def levels(self) -> list[DataFrame]:
        """Return the suffix array of each level, oldest and largest first."""
        return [self._read_array(name) for name, _ in self._state["levels"]]

    def matches(self) -> DataFrame:
        """Return the passages (``doc``, ``start``, ``size``) whose suffixes have a duplicate.

        Every window that occurs more than once in the indexed batches lies in such a passage.
        """
        paths = [f"{self._folder.path}/{name}" for name in self._state["matches"]]
        if not paths:
            return create_empty_df(self.spark, PASSAGE_SCHEMA)
        return self.spark.read.schema(PASSAGE_SCHEMA).parquet(*paths)

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return the resulting matched passages, from it and earlier batches.

        The batch is committed once its state file exists; if interrupted before that, add it again.
        """
        levels = list(self._state["levels"])
        array_name = self._sort_batch(docs)
        array = self._read_array(array_name)
        match_dfs = [array.filter("repeated").select(*_PASSAGE_COLUMNS)]
        match_dfs += [self.merge_scan(array, level) for level in self.levels()]
        matches_name = f"matches-{uuid.uuid4().hex}"
        passages = materialize(
            reduce(DataFrame.union, match_dfs), f"{self._folder.path}/{matches_name}"
        )

        to_merge, size = [array_name], array.count()
        while levels and levels[-1][1] <= LEVEL_RATIO * size:
            level, level_size = levels.pop()
            to_merge = [level, *to_merge]
            size = size + level_size
        levels.append(
            [self._merge(to_merge) if len(to_merge) > 1 else array_name, size]
        )
        self._commit(
            {"levels": levels, "matches": [*self._state["matches"], matches_name]}
        )
        return passages

    def _sort_batch(self, docs: DataFrame) -> str:
        """Write a batch's array. ``stands`` flags one representative per suffix for later joins."""
        texts = docs.select(document_key().alias("doc"), col("text").cast("binary"))
        runs = texts.mapInArrow(
            partial(_build_sorted_runs, windows=self.windows), _SUFFIX_SCHEMA
        )
        # Passages matched within a run get a four-byte salt as their prefix, purely to avoid skew.
        salt = substring(unhex(F.hex(xxhash64(*_PASSAGE_COLUMNS))), -4, 4)
        keyed = runs.select(
            coalesce("prefix", salt).alias("prefix"),
            *_PASSAGE_COLUMNS,
            isnull("prefix").alias("met"),
        )
        prefix_window = Window.partitionBy("prefix").orderBy("prefix")
        has_previous, has_next = (
            shift("doc").over(prefix_window).isNotNull() for shift in (lag, lead)
        )
        array = keyed.repartition(self._state["buckets"], "prefix").select(
            "prefix",
            *_PASSAGE_COLUMNS,
            (col("met") | has_previous | has_next).alias("repeated"),
            (~col("met") & ~has_previous).alias("stands"),
        )
        return self._write_array(array)

    @staticmethod
    def merge_scan(array: DataFrame, level: DataFrame) -> DataFrame:
        """Sort-merge join two arrays on prefix and return the matched passages from both sides."""
        new, old = (
            side.filter("stands").select(
                "prefix", struct(*_PASSAGE_COLUMNS).alias(name)
            )
            for side, name in ((array, "new"), (level, "old"))
        )
        return new.join(old.hint("merge"), "prefix").select(
            inline(F.array("new", "old"))
        )

    def _merge(self, names: list[str]) -> str:
        """Compact arrays into one, deduplicating suffixes since their matches are already recorded."""
        arrays = (self._read_array(name).filter("stands") for name in names)
        return self._write_array(
            reduce(DataFrame.union, arrays).dropDuplicates(["prefix"])
        )

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, since Spark tracks bucketing only in its catalog.

        The catalog entry is dropped on exit; the data files are kept.
        """
        table = f"suffix_array_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _write_array(self, array: DataFrame) -> str:
        name = f"array-{uuid.uuid4().hex}"
        self._own_arrays.add(name)
        writer = array.write.bucketBy(self._state["buckets"], "prefix").sortBy("prefix")
        with self._table_name() as table, eager_shuffle_cleanup(self.spark):
            path = f"{self._folder.uri}/{name}"
            writer.saveAsTable(table, "parquet", path=path, compression="zstd")
        return name

    def _read_array(self, name: str) -> DataFrame:
        path = f"{self._folder.uri}/{name}".replace("'", r"\'")
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({_SUFFIX_SCHEMA}, repeated boolean, stands boolean) "
                "USING parquet CLUSTERED BY (prefix) SORTED BY (prefix) "
                f"INTO {self._state['buckets']} BUCKETS LOCATION '{path}'"
            )
            return self.spark.table(table)

    def _commit(self, changes: dict) -> None:
        """Commit a new state and delete arrays written by this instance that it no longer needs."""
        state = self._state | changes
        temp_file = f".draft-{uuid.uuid4().hex}"
        self._folder.write(temp_file, json.dumps(state).encode())
        self._folder.rename(temp_file, f"state-{len(state['matches']):08d}.json")
        self._state = state
        for name in self._own_arrays - {level for level, _ in state["levels"]}:
            self._folder.remove(name)
            self._own_arrays.remove(name)
