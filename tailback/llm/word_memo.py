"""Word-level token caching for encoders that use the standard byte-level pre-tokenization."""

from __future__ import annotations

import itertools
import os
import string
from collections.abc import Callable, Iterable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tailback.errors import InvalidSetting
from tailback.llm.arrays import (
    to_byte_buffer,
    byte_lookup_table,
    from_bytes,
    lengths_to_offsets,
    slice_texts_by_bytes,
)

# Pre-tokenization regex that byte-level BPE tokenizers apply before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TOKEN_IDS_TYPE = pa.list_(pa.int32())
BLOCK_BYTES = 4 << 20
MAX_CACHE_BYTES = 8 << 20
# Batching of uncached words: bytes per encoder call, and words per concatenated string.
_CALL_BYTES, _RUN_WORDS = 128 << 10, 500

T = TypeVar("T")


_ALPHANUMERIC = byte_lookup_table((string.ascii_letters + string.digits).encode())
_PUNCTUATION = byte_lookup_table(b'.,;:!?")*#$%&')
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_UNICODE_SPACE_BYTES = byte_lookup_table(b"\xc2\x80\x81\x9a\xa0")


def vocabulary_path(path: str | None, default_name: str) -> str:
    """Return ``path``, falling back to the file ``default_name`` under TOKENIZER_DIR."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InvalidSetting("name a vocabulary file or set TOKENIZER_DIR")
    return path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)


def cache_per_worker(
    spark: SparkSession, tables: tuple, factory: Callable[..., T]
) -> Callable[[], T]:
    """Broadcast ``tables`` and return a loader that caches ``factory(*tables)`` per worker."""
    broadcast = spark.sparkContext.broadcast((tables, []))

    def load() -> T:
        worker_tables, cache = broadcast.value
        if not cache:
            cache.append(factory(*worker_tables))
        return cache[0]

    return load


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where texts can be split without changing :data:`SPLIT_PATTERN` matches.

    No match extends from a visible character into whitespace, or from a letter or digit into
    punctuation, and only whitespace uses lookahead. The result includes the texts' ``offsets``.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    space_positions = (
        np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) + 1
    )
    prev_bytes = data[space_positions - 1]
    is_boundary[space_positions] = (prev_bytes > ord(" ")) & (
        (prev_bytes < 0x80) | ~_UNICODE_SPACE_BYTES[data[space_positions - 2]]
    )
    candidates = np.flatnonzero((data[1:] > ord(" ")) & (data[1:] < ord("A"))) + 1
    is_boundary[candidates] = (
        _PUNCTUATION[data[candidates]] & _ALPHANUMERIC[data[candidates - 1]]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class WordTokenCache:
    """Tokenizes text columns, calling ``encode`` only for uncached words.

    The cache holds the first :data:`MAX_CACHE_BYTES` of distinct words, which covers the frequent
    ones. Caching requires ``token_sizes`` in bytes. Without them, e.g. for an encoder with
    different pre-tokenization, texts are encoded whole.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[list[int]]],
        token_sizes: np.ndarray | None,
    ):
        self._encode = encode
        self._token_sizes = token_sizes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._token_sizes is None:
            return pa.array(
                list(self._encode(texts.fill_null("").to_pylist())), TOKEN_IDS_TYPE
            )
        data, offsets = to_byte_buffer(texts)
        boundaries = find_word_boundaries(data, offsets)
        num_cached = len(self._words)
        words = pa.concat_arrays(
            [self._words, from_bytes(data, boundaries)]
        ).dictionary_encode()
        new_words = words.dictionary[num_cached:]
        new_ids = (
            self._encode_words(new_words[batch])
            for batch in slice_texts_by_bytes(new_words, _CALL_BYTES)
        )
        ids = pa.concat_arrays([self._ids, *new_ids])
        cache_slice = next(
            slice_texts_by_bytes(words.dictionary, MAX_CACHE_BYTES), slice(0)
        )
        self._words, self._ids = words.dictionary[cache_slice], ids[cache_slice]
        ordered_ids = ids.take(words.indices[num_cached:])
        token_offsets = ordered_ids.offsets.take(np.searchsorted(boundaries, offsets))
        return pa.ListArray.from_arrays(token_offsets, ordered_ids.values)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Concatenate words at safe boundaries, encode them, and split the ids by byte length."""
        data, offsets = to_byte_buffer(words)
        is_split = ~np.isin(offsets, find_word_boundaries(data, offsets[:0]))
        is_split[::_RUN_WORDS] = True
        chunks = from_bytes(data, offsets[is_split]).cast(pa.string()).to_pylist()
        ids = np.fromiter(itertools.chain.from_iterable(self._encode(chunks)), np.int32)
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_sizes[ids]), offsets
        )
        return pa.ListArray.from_arrays(token_offsets, ids)
