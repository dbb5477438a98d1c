"""Byte-pair encoding (BPE) merges in time linear in the pre-token length, using a bucket queue keyed by rank."""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from shelfwatch.llm.ragged import Ragged

_WORD_SHIFT, _BIT_MASK = 6, 63
_NONE = -1


class RankQueue:
    """A bucket queue of positions keyed by rank, with a hierarchical bitmap tracking non-empty buckets.

    Finding the lowest rank takes one find-first-set per bitmap level. Three levels cover 260,000 ranks.
    """

    def __init__(self, ranks: int):
        self._buckets = [array("i") for _ in range(ranks)]
        self._levels: list[list[int]] = []
        while not self._levels or ranks > 1:
            ranks = (ranks + _BIT_MASK) >> _WORD_SHIFT
            self._levels.append([0] * ranks)
        self._lowest = _NONE

    def push(self, rank: int, position: int) -> None:
        """Enqueue a position. During iteration, ``rank`` must not refer to a partially consumed bucket."""
        bucket = self._buckets[rank]
        if not bucket:
            self._mark(rank)
        bucket.append(position)

    def push_all(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue positions in bulk, one bucket at a time."""
        order = np.argsort(ranks)
        unique_ranks, starts = np.unique(ranks[order], return_index=True)
        for rank, bucket_positions in zip(
            unique_ranks.tolist(),
            np.split(positions[order].astype(np.intc), starts[1:]),
        ):
            self._mark(rank)
            self._buckets[rank].frombytes(bucket_positions.tobytes())

    def _mark(self, rank: int) -> None:
        self._lowest = min(self._lowest, rank)
        for words in self._levels:
            rank, bit = rank >> _WORD_SHIFT, 1 << (rank & _BIT_MASK)
            words[rank] |= bit
            if words[rank] != bit:
                return

    def _unmark(self, rank: int) -> None:
        for words in self._levels:
            rank, bit = rank >> _WORD_SHIFT, 1 << (rank & _BIT_MASK)
            words[rank] ^= bit
            if words[rank]:
                return

    def _first_set(self) -> int:
        rank = 0
        for words in reversed(self._levels):
            word = words[rank]
            rank = (rank << _WORD_SHIFT) + (word & -word).bit_length() - 1
        return rank

    def __iter__(self) -> Iterator[tuple[int, int]]:
        """Drain the queue, lowest ``(rank, position)`` first, including entries pushed during iteration."""
        interrupted_ranks = set()
        while self._levels[-1][0]:
            rank = self._lowest = self._first_set()
            bucket = self._buckets[rank]
            if len(bucket) > 1 and rank not in interrupted_ranks:
                np.frombuffer(bucket, np.intc)[::-1].sort()
            while bucket and self._lowest == rank:
                yield rank, bucket.pop()
            if bucket:
                interrupted_ranks.add(rank)
            else:
                interrupted_ranks.discard(rank)
                self._unmark(rank)


class PairMerger:
    """Repeatedly merges the adjacent token pair whose concatenation has the lowest rank, leftmost first on ties."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._queue = RankQueue(max(ranks.values()) + 1)
        self._of_bytes = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.intc
        )
        self._of_byte_pairs = np.array(
            [ranks.get(pair.to_bytes(2), _NONE) for pair in range(1 << 16)], np.intc
        )

    def __call__(self, pretokens: Sequence[bytes]) -> Ragged:
        """Return the token ranks of each pre-token after merging. Pre-tokens must be non-empty.

        All pre-tokens share one queue. Each is a doubly linked list of tokens indexed by their starting
        byte offset. A queue entry is stale if the rank of the pair at its position has since changed.
        """
        data = b"".join(pretokens)
        lengths = list(map(len, pretokens))
        pretoken_bytes = Ragged.of_lengths(
            np.frombuffer(data, np.uint8).astype(np.intc), lengths
        )
        positions = np.arange(len(data) + 1, dtype=np.intc)
        tokens = self._of_bytes[pretoken_bytes.values]
        prev_positions = positions - 1
        pairs = self._of_byte_pairs[
            pretoken_bytes.values << 8 | np.roll(pretoken_bytes.values, -1)
        ]
        prev_positions[pretoken_bytes.bounds] = pairs[pretoken_bytes.bounds[1:] - 1] = (
            _NONE
        )

        token_ranks, pair_ranks, prev_links, next_links = map(
            memoryview, (tokens, pairs, prev_positions, positions + 1)
        )
        push, get_rank = self._queue.push, self._ranks.get
        self._queue.push_all(pairs[pairs != _NONE], np.flatnonzero(pairs != _NONE))
        for rank, position in self._queue:
            if pair_ranks[position] != rank:
                continue
            removed_position = next_links[position]
            left = prev_links[position]
            right = next_links[removed_position]
            token_ranks[position], next_links[position] = rank, right
            token_ranks[removed_position] = pair_ranks[removed_position] = pair_ranks[
                position
            ] = _NONE
            if left != _NONE:
                pair_ranks[left] = new_rank = get_rank(data[left:right], _NONE)
                if new_rank != _NONE:
                    push(new_rank, left)
            if prev_links[right] != _NONE:
                prev_links[right] = position
                pair_ranks[position] = new_rank = get_rank(
                    data[position : next_links[right]], _NONE
                )
                if new_rank != _NONE:
                    push(new_rank, position)
        return Ragged(tokens, pretoken_bytes.bounds).where(tokens != _NONE)
