"""Per-word tokenization cache. Most words in a corpus repeat, and a lookup is far cheaper than tokenizing."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from shelfwatch.llm.ragged import Ragged, Words, mix64, concat_ranges

_ENTRY_DTYPE = np.dtype(
    [("hash", np.uint64), ("start", np.int32), ("length", np.int32)]
)


class WordCache:
    """A fixed-size, direct-mapped cache of the integers that ``encode`` returns for each word.

    Each word maps to one slot and evicts its previous entry. The slot also depends on bytes that the
    word's 64-bit hash does not determine, so a false hit requires both a hash and a slot collision.
    The cache is cleared once it holds at least ``room`` integers.
    """

    def __init__(
        self,
        encode: Callable[[list[bytes]], Ragged],
        slot_bits: int = 22,
        room: int = 1 << 24,
        dtype: type = np.int32,
    ):
        self._encode = encode
        self._shift = np.uint64(64 - slot_bits)
        self._entries = np.zeros(1 << slot_bits, _ENTRY_DTYPE)
        self._values = np.empty(room, dtype)
        self._used = 0
        self._room = room

    def _stored(self, hashes: np.ndarray, encoded: Ragged) -> np.ndarray:
        start, self._used = self._used, self._used + len(encoded.values)
        if self._used > len(self._values):
            self._values = np.concatenate([self._values[:start], encoded.values])
        self._values[start : self._used] = encoded.values
        return np.rec.fromarrays(
            [hashes, start + encoded.bounds[:-1], encoded.lengths], _ENTRY_DTYPE
        )

    def encoded(self, words: Words) -> Ragged:
        """Return the concatenated word encodings for each text."""
        if self._used >= self._room:
            self._entries[:], self._used = 0, 0
        hashes = words.hashes().values
        slots = (mix64(hashes + words.heads) >> self._shift).view(np.int64)
        entries = self._entries.take(slots)
        misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_idx, inverse_idx = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        if len(misses):
            new_entries = self._stored(
                new_hashes, self._encode(words.spellings(misses[first_idx]))
            )
            self._entries[slots[misses[first_idx]]] = new_entries
            entries[misses] = new_entries[inverse_idx]
        encodings = Ragged.of_lengths(
            self._values.take(concat_ranges(entries["start"], entries["length"])),
            entries["length"],
        )
        return Ragged(encodings.values, encodings.bounds[words.bounds])
