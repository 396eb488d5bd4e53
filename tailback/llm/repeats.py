"""Byte-exact substring deduplication: remove every passage that occurs more than once in a corpus.

The suffix index finds passages whose anchored suffixes match. This module extends those candidates
into exact matches: passages are split into *segments* (``pieces``), one per anchor, and segments
with the same *core* are compared window by window. The core is the byte range shared by all windows
of a segment.

Common lines or passages cause skew, because many distinct segments share one core. Instead of being
compared in a single task, a skewed group is split into narrower segments with longer, more
selective cores, and finally into single windows, which only need to be counted.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    length,
    percentile_approx,
    struct,
    xxhash64,
)

from tailback.errors import InvalidSetting
from tailback.llm.anchors import WindowSettings, iter_anchor_spans
from tailback.llm.arrays import (
    to_byte_buffer,
    spans_to_mask,
    from_bytes,
    merge_spans,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from tailback.llm.frames import (
    unique_column_name,
    map_groups,
    split_skewed_keys,
    with_computed_columns,
)
from tailback.llm.scratch import ScratchDir
from tailback.llm.suffix_index import SuffixIndex, document_key
from tailback.session import materialize, get_parallelism

# The skew threshold is the average number of segments per task, clamped to these bounds.
MIN_CROWD, MAX_CROWD = 256, 50_000
_SPLIT_BATCH_SIZE = 20_000
_SPAN_COLUMNS = ("doc", "text_hash", "start", "stop")
_SPAN_SCHEMA = "doc long, text_hash long, start int, stop int"
_SEGMENT_SCHEMA = f"{_SPAN_SCHEMA}, bytes binary, lead int"


def _gather_byte_windows(
    data: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a matrix of ``width`` bytes from each start, zero-padded past the ends of ``data``."""
    return sliding_window_view(np.pad(data, width), width)[starts + width]


def _flatten_spans(spans: pa.ListArray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge each row's spans and return their row ids, starts and stops in the flat byte buffer."""
    row_ids = offsets_to_segment_ids(
        lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    )
    return merge_spans(
        row_ids,
        *(
            offsets[row_ids] + endpoint.to_numpy()
            for endpoint in spans.flatten().flatten()
        ),
    )


def _build_span_batch(
    source: pa.RecordBatch,
    row_ids: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    **extra_columns: pa.Array,
) -> pa.RecordBatch:
    keys = {name: source[name].take(row_ids) for name in ("doc", "text_hash")}
    bounds = {"start": start.astype(np.int32), "stop": stop.astype(np.int32)}
    return pa.record_batch(keys | bounds | extra_columns)


def _extract_passages(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Extract matched passages from documents, merging overlaps so no window is emitted twice."""
    data, offsets = to_byte_buffer(docs["bytes"])
    row_ids, start, stop = _flatten_spans(docs["spans"], offsets)
    passages = from_bytes(
        data[spans_to_mask(len(data), start, stop)], lengths_to_offsets(stop - start)
    )
    return _build_span_batch(
        docs, row_ids, start - offsets[row_ids], stop - offsets[row_ids], bytes=passages
    )


def _split_passages(
    passages: Iterator[pa.RecordBatch], windows: WindowSettings, band: int
) -> Iterator[pa.RecordBatch]:
    """Split passages into segments, deduplicated within each batch.

    Spans covered by identical segments are confirmed repeats, and are emitted with null ``bytes``
    and ``lead``.
    """
    for batch in passages:
        data, offsets = to_byte_buffer(batch["bytes"])
        shift = batch["start"].to_numpy() - offsets[:-1]
        for anchor_spans in iter_anchor_spans(
            data, offsets, windows, band, _SPLIT_BATCH_SIZE
        ):
            base_offset = anchor_spans.start[0]
            sizes = anchor_spans.stop - anchor_spans.start
            padded = _gather_byte_windows(
                data[base_offset : anchor_spans.stop[-1]],
                anchor_spans.start - base_offset,
                sizes.max(),
            )
            segments = from_bytes(
                padded[np.arange(sizes.max()) < sizes[:, None]],
                lengths_to_offsets(sizes),
            )
            group_ids = segments.dictionary_encode().indices.to_numpy()
            _, first_indices, counts = np.unique(
                group_ids, return_index=True, return_counts=True
            )

            row_ids, start, stop, anchor = anchor_spans.take(first_indices)
            extra_columns = {
                "bytes": segments.take(first_indices),
                "lead": (anchor - start).astype(np.int32),
            }
            yield _build_span_batch(
                batch,
                row_ids,
                start + shift[row_ids],
                stop + shift[row_ids],
                **extra_columns,
            )
            row_ids, start, stop = merge_spans(
                *anchor_spans.take(counts[group_ids] > 1)[:3]
            )
            nulls = pa.nulls(len(row_ids))
            extra_columns = {
                "bytes": nulls.cast(pa.binary()),
                "lead": nulls.cast(pa.int32()),
            }
            yield _build_span_batch(
                batch,
                row_ids,
                start + shift[row_ids],
                stop + shift[row_ids],
                **extra_columns,
            )


def _ranks_and_lcp(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sort rank and the longest common prefix (LCP) array of the sorted rows."""
    order = np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel())
    mismatches = rows[order[1:]] != rows[order[:-1]]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1])
    return np.argsort(order), np.concatenate([[0], lcp])


def _match_segments(pieces: pa.RecordBatch, windows: WindowSettings) -> pa.RecordBatch:
    """Return the span of each segment covered by windows that also occur in another segment.

    A window's ``lead`` is the offset of its anchor from its start. Two windows with the same lead
    are equal if their segments match for that many bytes before the anchor, and for the remaining
    bytes from the anchor on. One sort in each direction is enough to check all leads.
    """
    data, offsets = to_byte_buffer(pieces["bytes"])
    first_lead = pieces["lead"].to_numpy()
    last_lead = first_lead - (np.diff(offsets) - windows.length)
    anchors = offsets[:-1] + first_lead
    reversed_prefixes = _gather_byte_windows(
        data, anchors - windows.reach, windows.reach
    )[:, ::-1]
    backward_ranks, backward_lcp = _ranks_and_lcp(reversed_prefixes)
    forward_ranks, forward_lcp = _ranks_and_lcp(
        _gather_byte_windows(data, anchors, windows.length)
    )

    min_lead = np.full(len(pieces), windows.reach)
    max_lead = np.full(len(pieces), -1)
    for lead in range(windows.reach):
        active_rows = np.flatnonzero((last_lead <= lead) & (lead <= first_lead))
        backward_groups = np.cumsum(backward_lcp < lead)[backward_ranks[active_rows]]
        forward_groups = np.cumsum(forward_lcp < windows.length - lead)[
            forward_ranks[active_rows]
        ]
        _, group_ids, counts = np.unique(
            backward_groups << 32 | forward_groups,
            return_inverse=True,
            return_counts=True,
        )
        repeated_rows = active_rows[counts[group_ids] > 1]
        min_lead[repeated_rows], max_lead[repeated_rows] = (
            np.minimum(min_lead[repeated_rows], lead),
            lead,
        )
    row_ids = np.flatnonzero(max_lead >= 0)
    doc_anchors = (pieces["start"].to_numpy() + first_lead)[row_ids]
    return _build_span_batch(
        pieces,
        row_ids,
        doc_anchors - max_lead[row_ids],
        doc_anchors - min_lead[row_ids] + windows.length,
    )


def _with_core_key(pieces: DataFrame, windows: WindowSettings, band: int) -> DataFrame:
    band_start_expr = f"(lead - lead % {band})"
    core_size_expr = (
        f"{windows.length} - least({band - 1}, {windows.reach - 1} - {band_start_expr})"
    )
    core_key_expr = f"xxhash64(substring(bytes, lead % {band} + 1, {core_size_expr}), {band_start_expr})"
    return pieces.withColumn("core", expr(core_key_expr))


def _extend_matches(
    matched_docs: DataFrame,
    windows: WindowSettings,
    max_crowd: int,
    scratch: ScratchDir,
) -> Iterator[DataFrame]:
    """Yield DataFrames of exact repeats within the candidate ``spans`` of each row's ``bytes``."""
    split_passages = partial(_split_passages, windows=windows)
    segments = matched_docs.mapInArrow(
        lambda docs: split_passages(map(_extract_passages, docs), band=windows.reach),
        _SEGMENT_SCHEMA,
    )
    for band, next_band in itertools.pairwise(
        [windows.reach, math.isqrt(windows.reach), 1]
    ):
        segments = scratch.store(segments)
        yield segments.filter("lead IS NULL")
        segments = _with_core_key(segments.filter("lead IS NOT NULL"), windows, band)
        segments_per_task = segments.count() // get_parallelism(segments.sparkSession)
        skew_threshold = min(max(segments_per_task, MIN_CROWD), max_crowd)
        non_skewed, skewed = split_skewed_keys(
            segments, "core", skew_threshold, scratch.store
        )
        yield scratch.store(
            map_groups(
                non_skewed,
                "core",
                partial(_match_segments, windows=windows),
                _SPAN_SCHEMA,
            )
        )
        if skewed is None:
            return
        segments = skewed.mapInArrow(
            partial(split_passages, band=next_band), _SEGMENT_SCHEMA
        )
    # Splitting deduplicates windows per batch, so even the most frequent one forms a small group.
    segments = scratch.store(segments)
    yield segments.filter("lead IS NULL")
    occurrence_count = count("*").over(Window.partitionBy("bytes"))
    yield segments.filter("lead IS NOT NULL").withColumn(
        "copies", occurrence_count
    ).filter("copies > 1")


def _split_by_id_range(docs: DataFrame, num_ranges: int) -> Iterator[DataFrame]:
    """Split documents into at most ``num_ranges`` id ranges with roughly equal row counts."""
    quantiles = [i / num_ranges for i in range(1, num_ranges + 1)]
    bounds = sorted(
        set(docs.agg(percentile_approx("doc_id", quantiles)).first()[0] or [])
    )[:-1]
    doc_id = col("doc_id")
    for lower_bound, upper_bound in itertools.pairwise([None, *bounds, None]):
        batch = docs if lower_bound is None else docs.filter(doc_id > lower_bound)
        yield (
            batch
            if upper_bound is None
            else batch.filter(doc_id.isNull() | (doc_id <= upper_bound))
        )


def with_repeated_spans(
    docs: DataFrame, index: SuffixIndex, max_crowd: int = MAX_CROWD
) -> DataFrame:
    """Add ``spans``: the unmerged (start, stop) byte ranges covered by repeated windows.

    ``docs`` must contain the rows of every batch added to ``index``. ``max_crowd`` limits how many
    segments with the same core are compared in one task; it does not affect the result.
    """
    join_keys = [document_key().alias("doc"), xxhash64("text").alias("text_hash")]
    passage_span = expr("struct(start, start + size AS stop)")
    passages = (
        index.matches().groupBy("doc").agg(collect_set(passage_span).alias("spans"))
    )
    texts = docs.select(*join_keys, col("text").cast("binary").alias("bytes"))
    # Rows that share an id also receive each other's candidate spans; drop those out of bounds.
    matched_docs = (
        texts.join(passages.hint("shuffle_hash"), "doc")
        .withColumn("size", length("bytes"))
        .withColumn(
            "spans", F.filter("spans", lambda span: span["stop"] <= col("size"))
        )
    )
    with ScratchDir(docs.sparkSession, "repeats") as scratch:
        span_dfs = _extend_matches(matched_docs, index.windows, max_crowd, scratch)
        spans = reduce(DataFrame.union, (df.select(*_SPAN_COLUMNS) for df in span_dfs))
        match_col = unique_column_name(docs, "found")
        spans_by_doc = spans.groupBy("doc", "text_hash").agg(
            struct(
                "doc", "text_hash", collect_set(struct("start", "stop")).alias("spans")
            ).alias(match_col)
        )
        spans_by_doc = materialize(spans_by_doc.select(match_col))
    join_condition = (col(f"{match_col}.doc") == join_keys[0]) & (
        col(f"{match_col}.text_hash") == join_keys[1]
    )
    joined = docs.join(spans_by_doc.hint("shuffle_hash"), join_condition, "left")
    return joined.withColumn("spans", col(f"{match_col}.spans")).drop(match_col)


def _remove_span_bytes(
    texts: pa.Array, spans: pa.ListArray, whole_characters: bool
) -> list:
    data, offsets = to_byte_buffer(texts)
    row_ids, start, stop = _flatten_spans(spans, offsets)
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        is_continuation[offsets] = False
        while is_continuation[start].any() or is_continuation[stop].any():
            start = start - is_continuation[start]
            stop = stop + is_continuation[stop]
        row_ids, start, stop = merge_spans(row_ids, start, stop)
    span_offsets = np.searchsorted(row_ids, np.arange(len(offsets)))
    cumulative_removed = lengths_to_offsets(stop - start)[span_offsets]
    remaining_bytes = from_bytes(
        data[~spans_to_mask(len(data), start, stop)], offsets - cumulative_removed
    )
    relative_spans = pa.record_batch(
        {"start": start - offsets[row_ids], "stop": stop - offsets[row_ids]}
    )
    spans_by_row = pa.ListArray.from_arrays(
        span_offsets, relative_spans.to_struct_array()
    )
    return [
        np.diff(offsets),
        np.diff(cumulative_removed),
        spans_by_row,
        remaining_bytes,
    ]


def remove_spans(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Merge the ``spans`` of each ``text`` and add ``kept``, the bytes left after removing them.

    ``n_bytes`` is the original byte count and ``n_removed`` is the number of bytes removed. With
    ``whole_characters``, spans are expanded to character boundaries so ``kept`` is valid UTF-8.
    """
    process_batch = partial(_remove_span_bytes, whole_characters=whole_characters)
    spans_field = "spans array<struct<start: long, stop: long>>"
    schema = f"n_bytes long, n_removed long, {spans_field}, kept binary"
    return with_computed_columns(docs, ["text", "spans"], lambda: process_batch, schema)


def remove_repeats(
    docs: DataFrame,
    windows: WindowSettings = WindowSettings(),
    batches: int = 4,
    whole_characters: bool = False,
    max_crowd: int = MAX_CROWD,
) -> DataFrame:
    """Remove every byte covered by a window that also occurs elsewhere in the corpus.

    Documents are added to a temporary :class:`SuffixIndex` in ``batches`` id ranges; the number of
    batches does not affect the result. The output includes the columns from :func:`remove_spans`.

    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. Matches within a
    text count, including overlapping ones, and all occurrences are removed. Null texts are treated
    as empty. Duplicate rows count as repeats of each other; rows with a null or shared ``doc_id``
    are each evaluated on their own text. Existing columns are kept unless a new one has the same
    name.
    """
    if batches < 1:
        raise InvalidSetting("batches must be positive")
    with ScratchDir(docs.sparkSession, "suffix-index") as scratch:
        index = SuffixIndex(docs.sparkSession, scratch.path, windows)
        for batch in _split_by_id_range(docs, batches):
            index.add(batch)
        return remove_spans(
            with_repeated_spans(docs, index, max_crowd), whole_characters
        )
