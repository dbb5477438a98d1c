"""A trie over words' letter-group counts, searched depth-first for words at edit distance 1.

An edit removes at most one letter and inserts at most one. The path from a probe to a matching
word therefore has at most one level with a *surplus*, where the match has one letter fewer, and at
most one with a *deficit*, where it has one more. The search is vectorized: each recursive call
handles all probes that have used their edit budget at the same levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfwatch.llm.ragged import Ragged, mix64, concat_ranges

NUM_LETTER_GROUPS = 15
COUNT_BITS = 4
MAX_LETTER_COUNT = 2**COUNT_BITS - 1

_GROUP_SHIFTS = COUNT_BITS * np.arange(NUM_LETTER_GROUPS)[::-1]
# Each node has one child slot per count, plus an empty padding slot at each end for out-of-range lookups.
_FANOUT = MAX_LETTER_COUNT + 3
_LETTERS_PER_COMPARISON = 1 << 20


def to_code_points(words: pa.Array) -> Ragged:
    """Convert each word to its Unicode code points."""
    utf8 = Ragged.of_bytes(words)
    code_points = np.frombuffer(
        utf8.values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return Ragged(code_points, utf8.where(utf8.values & 0xC0 != 0x80).bounds)


def pack_count_vectors(groups: Ragged) -> np.ndarray:
    """Bit-pack each sequence's letter-group counts into one integer, with the first group in the highest bits.

    Counts are capped at ``MAX_LETTER_COUNT``. This can only reduce the distance between words, so no pair is missed.
    """
    counts = np.bincount(
        groups.owners * NUM_LETTER_GROUPS + groups.values,
        minlength=len(groups) * NUM_LETTER_GROUPS,
    ).reshape(-1, NUM_LETTER_GROUPS)
    return (np.minimum(counts, MAX_LETTER_COUNT) << _GROUP_SHIFTS).sum(axis=1)


def _child_indices(vectors: np.ndarray) -> np.ndarray:
    """Return the child slot index for each vector's count, with one row per trie level."""
    return ((vectors >> _GROUP_SHIFTS[:, None] & MAX_LETTER_COUNT) + 1).astype(np.uint8)


class CountTrie:
    """A forest of tries. ``roots`` gives each word's root index, and ``leaves`` holds its leaf index."""

    def __init__(self, roots: np.ndarray, vectors: np.ndarray, num_roots: int):
        self._children: list[np.ndarray] = []
        nodes, num_nodes = roots, num_roots
        for child_indices in _child_indices(vectors):
            is_occupied = np.zeros(num_nodes * _FANOUT, bool)
            edges = nodes * _FANOUT + child_indices
            is_occupied[edges] = True
            occupied_slots = np.flatnonzero(is_occupied)
            children = np.full(len(is_occupied), -1, np.int32)
            children[occupied_slots] = np.arange(len(occupied_slots))
            self._children.append(children)
            nodes = children[edges]
            num_nodes = len(occupied_slots)
        self.leaves = nodes

    def reachable(
        self, roots: np.ndarray, vectors: np.ndarray, deficit: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield probe indices and the leaves they reach with at most one surplus and the given ``deficit`` budget.

        A deficit is only allowed after the surplus. The reverse order is the same pair, found from its other word.
        """
        child_indices = _child_indices(vectors)

        def descend(
            level: int,
            probes: np.ndarray,
            nodes: np.ndarray,
            surplus: int,
            deficit: int,
        ) -> Iterator:
            if level == NUM_LETTER_GROUPS:
                yield probes, nodes
                return
            exact_slots = nodes * _FANOUT + child_indices[level].take(probes)
            for delta in (0, -1) if surplus else (0, 1) if deficit else (0,):
                children = self._children[level].take(exact_slots + delta)
                if len(matched := np.flatnonzero(children >= 0)):
                    remaining_budget = surplus - (delta < 0), deficit - (delta > 0)
                    yield from descend(
                        level + 1,
                        probes.take(matched),
                        children.take(matched),
                        *remaining_budget,
                    )

        return descend(0, np.arange(len(roots)), roots, 1, deficit)


@dataclass(frozen=True)
class Tiles:
    """Words grouped into tiles. ``stored`` words have the tile's ``length``; probes may be one letter longer."""

    tile: np.ndarray
    length: np.ndarray
    stored: np.ndarray
    vectors: np.ndarray
    letters: Ragged

    def _half_hashes(self) -> np.ndarray:
        """Hash each word's prefix (row 0) and suffix (row 1), sized as the two halves of the tile's word length."""
        letters, midpoint = self.letters, self.length // 2
        starts = np.concatenate(
            [letters.bounds[:-1], letters.bounds[1:] - (self.length - midpoint)]
        )
        lengths = np.concatenate([midpoint, self.length - midpoint])
        position_encoded = letters.values.take(concat_ranges(starts, lengths)) + (
            concat_ranges(1, lengths) << 32
        )
        cumulative_hashes = np.append(
            np.uint64(0), np.cumsum(mix64(position_encoded.view(np.uint64)))
        )
        return np.diff(cumulative_hashes[np.append(0, np.cumsum(lengths))]).reshape(
            2, -1
        )

    def _candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs of probes and stored words from the leaves they reach.

        A single edit leaves one half of a word unchanged. Each leaf's words are indexed by their half
        hashes, so probes avoid a full scan of leaves with many anagrams.
        """
        stored_rows = np.flatnonzero(self.stored)
        half_hashes = self._half_hashes()
        trie = CountTrie(
            self.tile[stored_rows], self.vectors[stored_rows], self.tile.max() + 1
        )
        hash_indexes = [
            _RowIndex(hashes[stored_rows] + trie.leaves.astype(np.uint64), stored_rows)
            for hashes in half_hashes
        ]
        for is_longer in (False, True):
            probes = np.flatnonzero(
                ~self.stored & ((self.letters.lengths > self.length) == is_longer)
            )
            for probe_indices, leaves in trie.reachable(
                self.tile[probes], self.vectors[probes], deficit=1 - is_longer
            ):
                leaf_probes = probes.take(probe_indices)
                for half, index in enumerate(hash_indexes):
                    probe_rows, word_rows = index.matches(
                        half_hashes[half].take(leaf_probes) + leaves.astype(np.uint64),
                        leaf_probes,
                    )
                    is_new = (
                        half_hashes[0].take(probe_rows)
                        != half_hashes[0].take(word_rows)
                        if half
                        else slice(None)
                    )
                    yield probe_rows[is_new], word_rows[is_new]

    def _are_near(self, probes: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Verify candidates: a common prefix and suffix with the word must cover all but one letter of the probe."""
        letters = self.letters
        lengths = self.length[words]
        starts = np.cumsum(lengths) - lengths
        positions = concat_ranges(letters.bounds[probes], lengths)
        probe_chars = letters.values.take(positions)
        word_chars = letters.values.take(concat_ranges(letters.bounds[words], lengths))
        right_aligned_chars = letters.values.take(
            positions + np.repeat(letters.lengths[probes] - lengths, lengths)
        )
        prefix_mismatches = np.append(
            np.flatnonzero(probe_chars != word_chars), len(probe_chars)
        )
        suffix_mismatches = np.append(
            -1, np.flatnonzero(right_aligned_chars != word_chars)
        )
        first_mismatch = np.minimum(
            prefix_mismatches[np.searchsorted(prefix_mismatches, starts)],
            starts + lengths,
        )
        last_mismatch = np.maximum(
            suffix_mismatches[np.searchsorted(suffix_mismatches, starts + lengths) - 1],
            starts - 1,
        )
        # Words in the same leaf match in both directions. Deduplicate by keeping the pair whose probe sorts last.
        is_canonical = (self.vectors[probes] != self.vectors[words]) | np.append(
            probe_chars > word_chars, False
        )[first_mismatch]
        return np.where(
            letters.lengths[probes] > lengths,
            last_mismatch < first_mismatch,
            (last_mismatch == first_mismatch) & is_canonical,
        )

    def near_rows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of unique (probe, stored word) pairs at edit distance 1 within each tile."""
        pairs = [np.empty((2, 0), np.int64)]
        for probes, words in self._candidates():
            if len(probes):
                splits = (
                    np.flatnonzero(
                        np.diff(
                            np.cumsum(self.length[words]) // _LETTERS_PER_COMPARISON
                        )
                    )
                    + 1
                )
                pairs += [
                    chunk[:, self._are_near(*chunk)]
                    for chunk in np.split(np.array([probes, words]), splits, axis=1)
                ]
        return tuple(np.hstack(pairs))


class _RowIndex:
    """An index for looking up rows by a 64-bit key."""

    def __init__(self, keys: np.ndarray, rows: np.ndarray):
        order = np.argsort(keys)
        unique_keys, self._starts, self._counts = np.unique(
            keys[order], return_index=True, return_counts=True
        )
        self._keys = pd.Index(unique_keys)
        self._rows = rows[order]

    def matches(
        self, keys: np.ndarray, probes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Inner join ``probes`` to the index on ``keys``, returning parallel arrays of probes and matching rows."""
        positions = self._keys.get_indexer(keys)
        probes = probes[positions >= 0]
        positions = positions[positions >= 0]
        counts = self._counts[positions]
        return np.repeat(probes, counts), self._rows.take(
            concat_ranges(self._starts[positions], counts)
        )
