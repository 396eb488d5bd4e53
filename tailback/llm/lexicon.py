"""Vectorized fuzzy matching of words against a lexicon.

Each word's Levenshtein automaton has states of (characters read, edits used). It is intersected
with the lexicon's trie by traversing both together, for a whole batch of words at once, so only
the branches that a word can still match are visited.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tailback.llm.arrays import (
    to_byte_buffer,
    byte_lookup_table,
    from_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    mask_to_spans,
    slice_texts_by_bytes,
)

# A term allows one edit per this many letters, so short terms must match exactly.
LETTERS_PER_EDIT = 4
# A term ending in this character is a stem and matches any suffix. Words never contain it.
STEM_WILDCARD = "-"
_WORD_BATCH_SIZE = 4096
MAX_REMEMBERED_BYTES = 8 << 20

_WORD_BYTES = byte_lookup_table(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)
# Symbols treated as obfuscated letters when they appear inside a word.
_OBFUSCATION_BYTES = byte_lookup_table(b"*@$!")
# Maps common leetspeak digits and symbols back to letters.
_DEOBFUSCATION_TABLE = np.frombuffer(
    bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8
)


class Words(NamedTuple):
    """Tokenized texts: each word's row, starting byte offset and index into ``distinct``."""

    row: np.ndarray
    start: np.ndarray
    number: np.ndarray
    distinct: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercased, deobfuscated runs of letters and digits."""
    data, offsets = to_byte_buffer(texts)
    in_word = np.append(_WORD_BYTES[data], [False, False])
    # These UTF-8 prefixes start Latin-1 (two-byte), general and CJK (three-byte) punctuation.
    two_byte = np.flatnonzero(data == 0xC2)
    three_byte = np.flatnonzero((data[:-1] | 1 == 0xE3) & (data[1:] == 0x80))
    in_word[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = False
    symbol_pos = np.setdiff1d(
        np.flatnonzero(_OBFUSCATION_BYTES[data]), np.append(offsets, offsets - 1)
    )
    in_word[symbol_pos] = in_word[symbol_pos - 1] & in_word[symbol_pos + 1]
    # Consecutive symbols each replace one letter, but a run of exclamation marks ends a sentence.
    symbol_pos = symbol_pos[data[symbol_pos] != ord("!")]
    first = symbol_pos[np.diff(symbol_pos, prepend=-2) != 1]
    last = symbol_pos[np.diff(symbol_pos, append=-2) != 1]
    enclosed = in_word[first - 1] & in_word[last + 1]
    in_word[ranges(first[enclosed], (last + 1 - first)[enclosed])] = True

    starts, stops = mask_to_spans(in_word[:-2], offsets)
    tokens = from_bytes(
        _DEOBFUSCATION_TABLE[data[in_word[:-2]]], lengths_to_offsets(stops - starts)
    )
    tokens = tokens.dictionary_encode()
    lowercased = pc.utf8_lower(tokens.dictionary.cast(pa.string())).dictionary_encode()
    word_ids = lowercased.indices.to_numpy()[tokens.indices.to_numpy()]
    return Words(
        offsets_to_segment_ids(np.searchsorted(starts, offsets)),
        starts,
        word_ids,
        lowercased.dictionary,
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)


def _bigram_bitmasks(letters: np.ndarray) -> np.ndarray:
    """Return a bitmask for each pair of adjacent letters. Different letters may share a bit."""
    bits = 1 << letters % 31
    return bits[:-1] | bits[1:]


class Lexicon:
    """A trie of distinct terms, each of which matches with up to ``max_edits`` edits.

    An edit is an insertion, deletion, substitution or adjacent transposition. A stem, such as
    ``blockhead-``, matches any word with a matching prefix.
    """

    def __init__(self, terms: Sequence[str], max_edits: int = 1):
        is_stem = [int(term.endswith(STEM_WILDCARD)) for term in terms]
        terms = [term.removesuffix(STEM_WILDCARD) for term in terms]
        self._allowed = np.array(
            [min(len(term) // LETTERS_PER_EDIT, max_edits) for term in terms]
        )
        self._max_edits = int(self._allowed.max(initial=0))
        self._longest = max(map(len, terms), default=0) + self._max_edits
        # Trie nodes are term prefixes, ordered so that each node's children are contiguous.
        prefixes = {
            term[:length] for term in terms for length in range(1, len(term) + 1)
        }
        prefixes = ["", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = np.array(
            [node_by_prefix[prefix[:-1]] for prefix in prefixes[1:]], np.int64
        )
        self._children = np.bincount(parents, minlength=len(prefixes))
        self._first_child = 1 + lengths_to_offsets(self._children)[:-1]
        self._whole_term, self._stem = term_by_node = np.full(
            (2, len(prefixes)), -1, np.int32
        )
        term_by_node[is_stem, [node_by_prefix[term] for term in terms]] = np.arange(
            len(terms)
        )

        # Letter 0 represents any letter not in a term. The last transition row is the dead state.
        last_letters = _code_points("".join(prefix[-1:] for prefix in prefixes))
        alphabet, letters = np.unique(last_letters, return_inverse=True)
        self._letter = np.zeros(alphabet.max(initial=0) + 2, np.int32)
        self._letter[alphabet] = 1 + np.arange(len(alphabet))
        self._step = np.full((len(prefixes) + 1, len(alphabet) + 1), -1, np.int32)
        self._step[parents, 1 + letters] = np.arange(1, len(prefixes))

        # Minimum remaining letters a word needs to match a term, indexed by edits used and node.
        self._needed = np.full(
            (self._max_edits + 1, len(prefixes)), self._longest + 2, np.int32
        )
        # Lookahead: at a term's last edit, one of its next two letters is in the word's next two.
        self._ahead = np.zeros(self._needed.shape, np.int32)
        for term, allowed_edits in zip(terms, self._allowed):
            path = [
                node_by_prefix[term[:length]] for length in range(len(term), -1, -1)
            ]
            min_remaining = (
                np.arange(len(path)) - np.arange(allowed_edits, -1, -1)[:, None]
            )
            bounds = self._needed[: allowed_edits + 1]
            bounds[:, path] = np.minimum(bounds[:, path], min_remaining)
            bigrams = _bigram_bitmasks(self._letter[_code_points(term)])
            self._ahead[allowed_edits, path[2:]] |= bigrams[::-1]
            self._ahead[allowed_edits, path[:2]] = self._ahead[:allowed_edits, path] = (
                -1
            )

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (-1 if none) and its edit distance.

        Ties go to the earlier term.
        """
        best_terms = np.full(len(words), -1)
        best_edits = np.zeros(len(words), np.int64)
        # The traversal never reads past this length, so longer words can be truncated.
        words = pc.utf8_slice_codeunits(words, 0, self._longest + 1)
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            word_ids, term_ids, edits = self._walk(
                words[start : start + _WORD_BATCH_SIZE]
            )
            order = np.lexsort((term_ids, edits))
            best = order[np.unique(word_ids[order], return_index=True)[1]]
            best_terms[start + word_ids[best]], best_edits[start + word_ids[best]] = (
                term_ids[best],
                edits[best],
            )
        return best_terms, best_edits

    def _walk(self, words: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the word index, term index and edit count of every match both automata accept."""
        # Words are concatenated and space-terminated, so a position also identifies its word.
        code_points = _code_points(" ".join(words.to_pylist()) + "  ")
        letters = self._letter.take(code_points, mode="clip")
        at_end = code_points == ord(" ")
        ends = np.flatnonzero(at_end)[:-1]
        pos = np.append(0, ends[:-1] + 1)
        node = np.zeros(len(ends), np.int32)
        remaining = np.repeat(ends, ends + 1 - pos) - np.arange(ends[-1] + 1)
        bigrams, matches = _bigram_bitmasks(letters), []
        for edits, (min_remaining, lookahead) in enumerate(
            zip(self._needed, self._ahead)
        ):
            if edits:
                viable = np.flatnonzero(bigrams[pos] & lookahead[node] != 0)
                # The edit itself may account for one missing letter.
                viable = viable[
                    remaining[pos[viable]] + 1 >= min_remaining[node[viable]]
                ]
                pos, node = self._edit(pos[viable], node[viable], letters, at_end)
                viable = np.flatnonzero(remaining[pos] >= min_remaining[node])
                pos, node = pos[viable], node[viable]
            pos, node = self._read_on(pos, node, letters)
            for term_ids in (
                np.where(at_end[pos], self._whole_term[node], -1),
                self._stem[node],
            ):
                accepted = np.flatnonzero(term_ids >= 0)
                accepted = accepted[self._allowed[term_ids[accepted]] >= edits]
                word_ids = np.searchsorted(ends, pos[accepted])
                matches.append(
                    (word_ids, term_ids[accepted], np.full(len(accepted), edits))
                )
        return tuple(map(np.concatenate, zip(*matches)))

    def _read_on(self, pos: np.ndarray, node: np.ndarray, letters: np.ndarray) -> tuple:
        """Return the given states and all states reachable from them without another edit."""
        reachable = [(pos, node)]
        while len(pos):
            node = self._step[node, letters[pos]]
            active = np.flatnonzero(node >= 0)
            pos, node = pos[active] + 1, node[active]
            reachable.append((pos, node))
        return tuple(map(np.concatenate, zip(*reachable)))

    def _edit(
        self, pos: np.ndarray, node: np.ndarray, letters: np.ndarray, at_end: np.ndarray
    ) -> tuple:
        """Return the states reachable by one deletion, substitution, insertion or transposition."""
        child = ranges(self._first_child[node], self._children[node])
        child_pos = np.repeat(pos, self._children[node])
        can_substitute = ~at_end[child_pos]
        pos, node = pos[~at_end[pos]], node[~at_end[pos]]
        transposed = self._step[self._step[node, letters[pos + 1]], letters[pos]]
        next_positions = [
            child_pos,
            child_pos[can_substitute] + 1,
            pos + 1,
            pos[transposed >= 0] + 2,
        ]
        next_nodes = [child, child[can_substitute], node, transposed[transposed >= 0]]
        return np.concatenate(next_positions), np.concatenate(next_nodes)


class CachedLexicon(Lexicon):
    """A lexicon that caches matches across batches and traverses the trie only on cache misses.

    It caches the first :data:`MAX_REMEMBERED_BYTES` of words seen, which cover the frequent ones.
    """

    def __init__(self, terms: Sequence[str], max_edits: int = 1):
        super().__init__(terms, max_edits)
        self._words = pa.array([], pa.string())
        self._matches = np.zeros((2, 0), np.int32)

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Look up the cached words in the much smaller input to keep the hash table small.
        pos = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(pos >= 0)
        matches = np.empty((2, len(words)), np.int64)
        is_new = np.ones(len(words), bool)
        matches[:, pos[cache_hits]], is_new[pos[cache_hits]] = (
            self._matches[:, cache_hits],
            False,
        )
        new_words = words.filter(is_new)
        matches[:, is_new] = new_matches = np.array(super().match(new_words), np.int32)

        seen = pa.concat_arrays([self._words, new_words])
        cache_slice = next(slice_texts_by_bytes(seen, MAX_REMEMBERED_BYTES), slice(0))
        self._words, self._matches = (
            seen[cache_slice],
            np.hstack([self._matches, new_matches])[:, cache_slice],
        )
        return tuple(matches)
