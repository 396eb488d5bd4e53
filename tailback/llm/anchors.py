"""Minimizer sampling: select which suffixes to index without missing any repeated window.

Each window of ``length`` bytes selects one of its positions as its *anchor* (minimizer), based only
on its own bytes. Identical windows therefore select the same position, and the suffixes there share
a prefix of at least ``depth`` bytes. Consecutive windows usually share an anchor and together form
an *anchor span*. The default settings yield about one anchor per 85 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tailback.errors import InvalidSetting

BLOCK_WINDOWS = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)


@dataclass(frozen=True)
class WindowSettings:
    """``length`` is the minimum repeat length; suffixes sort by their first ``depth`` bytes."""

    length: int = 200
    depth: int = 32

    def __post_init__(self):
        if not 8 <= self.depth <= self.length <= BLOCK_WINDOWS:
            raise InvalidSetting(f"need 8 <= depth <= length <= {BLOCK_WINDOWS}")

    @property
    def reach(self) -> int:
        """The number of candidate anchor positions in a window."""
        return self.length - self.depth + 1


class AnchorSpans(NamedTuple):
    """Runs of windows that share an anchor, stored as row index, byte range and anchor position."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray

    def take(self, selection: np.ndarray | slice) -> AnchorSpans:
        return AnchorSpans(*(field[selection] for field in self))


def _select_anchors(block: np.ndarray, windows: WindowSettings) -> np.ndarray:
    """Return each window's anchor: the leftmost candidate position with the lowest 8-byte hash."""
    num_positions = len(block) - windows.depth + 1
    keys = np.ndarray(num_positions, "<u8", block, strides=(1,)) * np.uint64(
        0x9E3779B97F4A7C15
    )
    keys &= ~_POSITION_MASK
    keys |= np.arange(num_positions, dtype=np.uint64)
    width = 1
    while width < windows.reach:
        step = min(width, windows.reach - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width = width + step
    return (keys & _POSITION_MASK).view(np.int64)


def _find_block_anchor_spans(
    data: np.ndarray,
    offsets: np.ndarray,
    block_start: int,
    windows: WindowSettings,
    band: int,
) -> AnchorSpans:
    anchors = _select_anchors(
        data[block_start : block_start + BLOCK_WINDOWS + windows.length - 1], windows
    )
    is_start = np.ones(len(anchors), bool)
    is_start[1:] = anchors[1:] != anchors[:-1]
    if band < windows.reach:
        is_start |= (anchors - np.arange(len(anchors))) % band == band - 1
    block_rows = slice(
        *np.searchsorted(
            offsets, [block_start, block_start + len(anchors) + windows.length]
        )
    )
    boundaries = (
        np.concatenate([offsets[block_rows], offsets[block_rows] - windows.length + 1])
        - block_start
    )
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(anchors))]] = True
    starts = np.flatnonzero(is_start)
    stops = block_start + np.append(starts[1:], len(anchors)) + windows.length - 1
    rows = np.searchsorted(offsets, block_start + starts, "right") - 1
    return AnchorSpans(
        rows, block_start + starts, stops, block_start + anchors[starts]
    ).take(stops <= offsets[rows + 1])


def iter_anchor_spans(
    data: np.ndarray,
    offsets: np.ndarray,
    windows: WindowSettings,
    band: int,
    batch_size: int,
) -> Iterator[AnchorSpans]:
    """Yield anchor spans for all windows contained in a row, in batches of about ``batch_size``.

    The anchor's offset within its window is bucketed into bands of width ``band``, and a span is
    split wherever the band changes. Memory usage is independent of row length.
    """
    pending, span_count = [], 0
    block_starts = range(0, len(data) - windows.length + 1, BLOCK_WINDOWS)
    for block_start in block_starts:
        pending.append(
            _find_block_anchor_spans(data, offsets, block_start, windows, band)
        )
        span_count += len(pending[-1].row)
        if span_count >= batch_size or (span_count and block_start == block_starts[-1]):
            yield AnchorSpans(*map(np.concatenate, zip(*pending)))
            pending, span_count = [], 0
