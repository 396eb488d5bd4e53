"""Array helpers for the code that runs inside tasks."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_byte_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column, and the offsets of its rows. Null is empty."""
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The binary column whose rows lie between neighbouring ``offsets`` of ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """The number of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each start and length, end to end."""
    offsets = lengths_to_offsets(lengths)
    result = np.repeat(starts - offsets[:-1], lengths)
    result += np.arange(offsets[-1])
    return result


def merge_spans(
    row: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge the half-open spans that overlap or touch within a row, and put them in order.

    Places are counted through the bytes of all rows.
    """
    # Adding the row opens a gap between neighbours, so that no run crosses a border.
    order = np.argsort(start + row)
    row, start, stop = row[order], (start + row)[order], np.sort(stop + row)
    opens = np.ones(len(row), bool)
    opens[1:] = start[1:] > stop[:-1]
    return row[opens], start[opens] - row[opens], stop[np.roll(opens, -1)] - row[opens]


def spans_to_mask(size: int, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """For each of ``size`` places, whether it lies in one of some disjoint, ordered spans."""
    borders = np.concatenate([[0], np.column_stack([start, stop]).ravel(), [size]])
    return np.repeat(np.arange(len(borders) - 1) % 2 == 1, np.diff(borders))


def mask_to_spans(
    inside: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The start and stop of each run of true values; a run also ends where its row does."""
    padded = np.concatenate([[False], inside, [False]])
    breaks = padded[1:] != padded[:-1]
    breaks[offsets] = True
    return np.flatnonzero(breaks & padded[1:]), np.flatnonzero(breaks & padded[:-1])


def byte_lookup_table(members: bytes) -> np.ndarray:
    """A table that says of each byte whether it is one of ``members``."""
    return np.isin(np.arange(256), list(members))


def sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    """The logistic function, in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A seeded one-to-one mixing of 64-bit integers, with the constants of SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> 31)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive rows whose sizes sum to at most ``limit``; a larger row stands alone."""
    offsets, first = lengths_to_offsets(sizes), 0
    while first < len(sizes):
        stop = max(
            first + 1,
            int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1,
        )
        yield slice(first, stop)
        first = stop


def slice_texts_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Consecutive texts of at most ``max_bytes`` together; a longer text stands alone."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def rebatch(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``rows``; only the last one is shorter."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += len(batch)
        while count >= rows:
            whole = pa.concat_batches(held)
            yield whole[:rows]
            held, count = [whole[rows:]], count - rows
    if count:
        yield pa.concat_batches(held)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rows that arrive sorted by the integer ``key``, in batches that cut through no group."""
    held = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*held, batch])
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group:
            yield batch[:last_group]
        held = [batch[last_group:]]
    yield from held


def serialize_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    """Several arrays as one binary value."""
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, array, allow_pickle=False)
    return stream.getvalue()


def deserialize_arrays(packed: bytes) -> Iterator[np.ndarray]:
    """The arrays that :func:`pack` was given."""
    stream = io.BytesIO(packed)
    while stream.tell() < len(packed):
        yield np.load(stream, allow_pickle=False)
