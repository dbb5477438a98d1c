"""Jaccard similarity join between two blocks of sets, using a prefix tree built on one block."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from shelfwatch.llm.ragged import Ragged


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


class Probes:
    """A batch of probe-side sets. Each is an ascending array of ranks, with its full cardinality in ``sizes``."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, ranks: int):
        members = Ragged.of_lengths(np.concatenate(sets), list(map(len, sets)))
        self.sizes = sizes
        self._ranks = ranks
        self._ends = members.bounds[1:]
        self._keys = members.owners * ranks + members.values
        self._holders = np.zeros((ranks, len(sets) // 8 + 1), np.uint8)
        bits = (128 >> members.owners % 8).astype(np.uint8)
        np.add.at(
            self._holders.reshape(-1),
            members.values * self._holders.shape[1] + members.owners // 8,
            bits,
        )

    def overlaps(self, active: np.ndarray, edge: np.ndarray) -> np.ndarray:
        """Count the ranks that each active probe shares with ``edge``."""
        return np.unpackbits(self._holders[edge], axis=1).sum(axis=0, dtype=np.int32)[
            active
        ]

    def remaining(self, active: np.ndarray, rank: int) -> np.ndarray:
        """Count the ranks greater than ``rank`` in each active probe."""
        return self._ends[active] - np.searchsorted(
            self._keys, active * self._ranks + rank, side="right"
        )


class PrefixTree:
    """A path-compressed trie of sets whose members are ranks in a global ordering.

    The sets are sorted lexicographically, so each node is a contiguous range of sets, and the common
    prefix lengths of adjacent sets determine where it branches. A set may omit members that occur in
    no other set; those count only toward its entry in ``sizes``.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        self._numbers = sorted(
            range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes()
        )
        self._sets, self._sizes = [sets[i] for i in self._numbers], sizes[
            self._numbers
        ].tolist()
        self._lengths = list(map(len, self._sets))
        self._shared = [
            0,
            *(_common_prefix_length(*pair) for pair in pairwise(self._sets)),
        ]

    def similar(
        self, probes: Probes, min_pct: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (set index, probe indices, similarities) for probes at least ``min_pct`` percent similar to a set.

        The overlap with an edge is computed once for its whole subtree. A probe is pruned when its
        overlap upper bound, limited by its own remaining ranks and those of the subtree's longest set,
        cannot meet the threshold for the subtree's smallest set. Subtrees with no active probes are skipped.
        """
        all_probes = np.arange(len(probes.sizes))
        stack = [(0, len(self._sets), 0, all_probes, np.zeros_like(all_probes))]
        while stack:
            start, end, start_depth, active, overlaps = stack.pop()
            path, depth = self._sets[start], min(
                self._shared[start + 1 : end], default=self._lengths[start]
            )
            remaining_counts = probes.remaining(
                active, path[start_depth - 1] if start_depth else -1
            )
            upper_bound = overlaps + np.minimum(
                remaining_counts, max(self._lengths[start:end]) - start_depth
            )
            can_match = (100 + min_pct) * upper_bound >= min_pct * (
                probes.sizes[active] + min(self._sizes[start:end])
            )
            if not can_match.any():
                continue
            active = active[can_match]
            overlaps = overlaps[can_match] + probes.overlaps(
                active, path[start_depth:depth]
            )
            if end - start > 1:
                child_bounds = [
                    start,
                    *(i for i in range(start + 1, end) if self._shared[i] == depth),
                    end,
                ]
                stack += [
                    (*child, depth, active, overlaps)
                    for child in pairwise(child_bounds)
                ]
            else:
                union_sizes = probes.sizes[active] + self._sizes[start] - overlaps
                is_match = 100 * overlaps >= min_pct * union_sizes
                yield self._numbers[start], active[is_match], overlaps[
                    is_match
                ] / union_sizes[is_match]
