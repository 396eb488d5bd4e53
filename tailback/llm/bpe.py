"""Linear-time byte-level BPE, using longest-match search with backtracking.

A token sequence matches the output of rank-ordered merging if and only if every adjacent pair is
*compatible*: encoding the pair's bytes in isolation yields the same two tokens. The encoder picks
the longest token compatible with the previous one and backtracks when there is none. Only one valid
sequence can end at a given position, so a dead-end position is never retried.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import math
from collections.abc import Mapping
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tailback.errors import InvalidSetting
from tailback.llm.arrays import to_byte_buffer, from_bytes, lengths_to_offsets
from tailback.llm.frames import with_computed_columns
from tailback.llm.word_memo import (
    BLOCK_BYTES,
    SPLIT_PATTERN,
    WordTokenCache,
    cache_per_worker,
    vocabulary_path,
)

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
MAX_CACHED_PAIRS = 500_000
# This byte never occurs in UTF-8, so it is a safe delimiter between pre-tokenized pieces.
_SEPARATOR = "\xff"
_NO_TOKEN = -1
_MATCH_BATCH_SIZE = 100_000


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a rank file in which each line holds a base64-encoded token and its rank."""
    lines = Path(vocabulary_path(path, DEFAULT_RANKS)).read_bytes().splitlines()
    entries = (line.split() for line in lines if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class Vocabulary(NamedTuple):
    """Encoder lookup tables. Tokens are Latin-1 strings (one character per byte); ids are ranks."""

    automaton: ahocorasick.Automaton
    # Maps a token id to the pair of ids that merge into it.
    halves: dict[int, tuple[int, int]]
    # Indexed by token id: its byte length, and the longest token that is a proper prefix of it.
    sizes: list[int]
    shorter: list[int]

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        """Build the tables. ``ranks`` must cover all bytes and rank each token after its parts."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise InvalidSetting(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        token_to_id = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        automaton = ahocorasick.Automaton()
        merge_pairs = {}
        vocab_size = max(ranks.values()) + 1
        sizes = [0] * vocab_size
        prefix_ids = [_NO_TOKEN] * vocab_size
        for token in sorted(
            (token for token in token_to_id if _SEPARATOR not in token), key=len
        ):
            token_id, parts = token_to_id[token], _find_final_merge(token, token_to_id)
            sizes[token_id] = len(token)
            if len(parts) == 2:
                if any(
                    len(part) > 1 and token_to_id[part] > token_id for part in parts
                ):
                    raise InvalidSetting(
                        f"token {token_id} ranks before one of its parts"
                    )
                merge_pairs[token_id] = (token_to_id[parts[0]], token_to_id[parts[1]])
                prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
                prefix_ids[token_id] = token_to_id[
                    next(filter(automaton.exists, prefixes))
                ]
            # A token that is unreachable by merging can only match an entire piece.
            automaton.add_word(
                token if len(parts) <= 2 else f"{_SEPARATOR}{token}{_SEPARATOR}",
                token_id,
            )
        automaton.make_automaton()
        return cls(automaton, merge_pairs, sizes, prefix_ids)


def _find_final_merge(token: str, token_to_id: Mapping[str, int]) -> list[str]:
    """Merge a token's bytes in rank order until two parts remain or no merge applies."""
    parts = list(token)
    while len(parts) > 2:
        ranks = [
            token_to_id.get(left + right, math.inf)
            for left, right in itertools.pairwise(parts)
        ]
        if min(ranks) == math.inf:
            break
        pos = ranks.index(min(ranks))
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


class _CompatibilityCache(dict):
    """Lazily computed cache of token pair compatibility, keyed by ``left << 32 | right``."""

    def __init__(self, merge_pairs: Mapping[int, tuple[int, int]]):
        self._halves = merge_pairs
        self._merges = {pair: token_id for token_id, pair in merge_pairs.items()}

    def __missing__(self, pair_key: int) -> bool:
        if len(self) >= MAX_CACHED_PAIRS:
            self.clear()
        self[pair_key] = is_compatible = self._seam_holds(*divmod(pair_key, 1 << 32))
        return is_compatible

    def _seam_holds(self, left: int, right: int) -> bool:
        """Undo merges at the token boundary, latest first; check none across it has priority."""
        merge_pairs = self._halves
        merges = self._merges
        rank_limit = math.inf
        while merges.get((left, right), rank_limit) >= rank_limit:
            if left in merge_pairs and (left > right or right not in merge_pairs):
                rank_limit, left = left, merge_pairs[left][1]
            elif right in merge_pairs:
                # Rank ties go to the leftmost merge, which here is the one across the boundary.
                rank_limit = right + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False


class Encoder:
    """Encodes each match of ``pattern`` independently, treating special tokens as plain text."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        self._vocabulary = vocabulary
        self._split = regex.compile(pattern).findall
        self._compatible = _CompatibilityCache(vocabulary.halves)
        self.token_sizes = np.array(vocabulary.sizes)

    def encode(self, text: str) -> list[int]:
        """Encode ``text`` as token ids."""
        longest_matches = self._longest_tokens(text).data
        compatible = self._compatible
        sizes = self._vocabulary.sizes
        prefix_ids = self._vocabulary.shorter
        token_ids = []
        is_dead_end = bytearray(len(longest_matches))
        pos = 0
        end = len(longest_matches)
        previous_id = _NO_TOKEN
        while pos < end:
            token_id = longest_matches[pos]
            if token_id == _NO_TOKEN:
                pos, previous_id = pos + 1, _NO_TOKEN
                continue
            while is_dead_end[pos + sizes[token_id]] or (
                previous_id != _NO_TOKEN
                and not compatible[previous_id << 32 | token_id]
            ):
                while prefix_ids[token_id] == _NO_TOKEN:
                    is_dead_end[pos] = True
                    token_id = token_ids.pop()
                    pos -= sizes[token_id]
                    previous_id = (
                        _NO_TOKEN
                        if longest_matches[pos - 1] == _NO_TOKEN
                        else token_ids[-1]
                    )
                token_id = prefix_ids[token_id]
            token_ids.append(token_id)
            pos, previous_id = pos + sizes[token_id], token_id
        return token_ids

    def _longest_tokens(self, text: str) -> np.ndarray:
        """Return the longest token starting at each byte, or ``_NO_TOKEN`` at piece separators."""
        pieces = map(str.encode, ["", *self._split(text), ""])
        data = _SEPARATOR.encode("latin-1").join(pieces)
        in_piece = np.frombuffer(data, np.uint8) != ord(_SEPARATOR)
        matches = self._vocabulary.automaton.iter(data.decode("latin-1"))
        flat_matches = itertools.chain.from_iterable(matches)
        longest_matches = np.full(len(data), _NO_TOKEN)
        while len(
            batch := np.fromiter(
                itertools.islice(flat_matches, 2 * _MATCH_BATCH_SIZE), np.int64
            )
        ):
            match_ends, token_ids = batch.reshape(-1, 2).T
            sizes = self.token_sizes[token_ids]
            np.maximum.at(
                longest_matches,
                match_ends + in_piece[match_ends] - sizes,
                sizes << 32 | token_ids,
            )
        return longest_matches.astype(np.int32)


def _build_decode_table(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build an array of token bytes indexed by id, with nulls for unused ids."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())


def _decode_ids(token_ids: pa.ListArray, decode_table: pa.Array) -> pa.Array:
    """Decode each list of token ids by concatenating its entries from ``decode_table``."""
    tokens = decode_table.take(token_ids.flatten())
    if tokens.null_count:
        raise ValueError("an id is null or not in the vocabulary")
    data, offsets = to_byte_buffer(tokens)
    return from_bytes(
        data,
        offsets[lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())],
    )


def _sha256_digests(values: pa.Array, skip: int = 0) -> list[str]:
    return [hashlib.sha256(value[skip:]).hexdigest() for value in values.to_pylist()]


def encode(
    docs_df: DataFrame,
    ranks_file: str | None = None,
    pattern: str = SPLIT_PATTERN,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize the full ``text`` of each row, adding ``ids`` and audit columns.

    ``n_tokens`` is the token count, and ``ids_sha256`` is the digest of the space-separated decimal
    ids. As a round-trip check, ``decoded_sha256`` is the digest of the decoded ids and must equal
    that of the text. Set ``keep_ids=False`` to add only these three audit columns.

    Null and empty texts produce no tokens. Rows are encoded independently, so duplicate rows and
    rows with null ids are preserved. Existing columns are kept unless a new one has the same name.
    """

    def build_kernel(vocabulary: tuple, decode_table: pa.Array):
        encoder = Encoder(Vocabulary(*vocabulary), pattern)
        sizes = encoder.token_sizes if pattern == SPLIT_PATTERN else None
        token_cache = WordTokenCache(lambda texts: map(encoder.encode, texts), sizes)
        id_strings = pa.array(
            [b" %d" % token_id for token_id in range(len(decode_table))]
        )

        def encode_batch(texts: pa.Array) -> list:
            token_ids = token_cache(texts)
            digests = _sha256_digests(
                _decode_ids(token_ids, id_strings), skip=1
            ), _sha256_digests(_decode_ids(token_ids, decode_table))
            return [
                *([token_ids] if keep_ids else []),
                token_ids.value_lengths(),
                *digests,
            ]

        return encode_batch

    ranks = read_ranks(ranks_file)
    tables = (tuple(Vocabulary.of(ranks)), _build_decode_table(ranks))
    get_kernel = cache_per_worker(docs_df.sparkSession, tables, build_kernel)
    audit_schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema = f"ids array<int>, {audit_schema}" if keep_ids else audit_schema
    return with_computed_columns(docs_df, ["text"], get_kernel, schema, BLOCK_BYTES)


def decode(token_ids: Column | str, ranks_file: str | None = None) -> Column:
    """Decode a column of token id arrays to bytes. A truncated sequence may not be valid UTF-8.

    A null array decodes to empty bytes. A null or out-of-vocabulary id fails the job.
    """
    decode_table = _build_decode_table(read_ranks(ranks_file))

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _decode_ids(id_lists, decode_table)

    return arrow_udf(decode_batch, "binary")(token_ids)
