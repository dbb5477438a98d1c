"""NumPy-backed ragged arrays, with vectorized word tokenization and n-gram extraction."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * _GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    values *= _GOLDEN_RATIO_64
    values ^= values >> np.uint64(29)
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


@dataclass(frozen=True)
class Ragged:
    """Variable-length sequences in a flat array. Sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> Ragged:
        """Split flat values into sequences of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_sequences(cls, sequences: Sequence[Sequence[int]], dtype: type) -> Ragged:
        """Build a ragged array from Python sequences."""
        return cls.of_lengths(
            np.fromiter(chain.from_iterable(sequences), dtype),
            list(map(len, sequences)),
        )

    @classmethod
    def of_rows(cls, matrix: np.ndarray) -> Ragged:
        """Build a ragged array with one sequence per matrix row."""
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> Ragged:
        """Return a zero-copy byte view of an Arrow string or binary array. Nulls become empty sequences."""
        _, offsets, data = (
            strings := strings.cast(pa.large_binary()).fill_null(b"")
        ).buffers()
        bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Ragged:
        """Build a ragged array from a numeric Arrow list array. Nulls become empty sequences."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(lists.flatten().to_numpy(zero_copy_only=False), lengths)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the per-value weights within each sequence."""
        sums = np.zeros(len(self))
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            weights, self.bounds[:-1][non_empty], dtype=np.float64
        )
        return sums

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter values by a boolean mask, preserving the number of sequences."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def to_lists(self) -> pa.ListArray:
        """Convert each sequence to an Arrow list."""
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def to_binaries(self) -> pa.BinaryArray:
        """Convert each sequence to an Arrow binary value containing its raw bytes."""
        offsets = pa.py_buffer((self.bounds * self.values.itemsize).astype(np.int32))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, pa.py_buffer(self.values)]
        )


def binaries_to_matrix(
    binaries: pa.Array | pa.ChunkedArray, dtype: type, width: int
) -> np.ndarray:
    """Decode rows serialized by :meth:`Ragged.to_binaries` into a matrix."""
    combined = (
        binaries.combine_chunks() if isinstance(binaries, pa.ChunkedArray) else binaries
    )
    return Ragged.of_bytes(combined).values.view(dtype).reshape(-1, width)


@dataclass(frozen=True)
class Words:
    """Byte spans of the words in a batch of texts. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    texts: Ragged
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> Words:
        """Split texts on ASCII whitespace (space, and tab through carriage return)."""
        is_word_byte = (texts.values != 0x20) & (texts.values - np.uint8(0x09) > 4)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[texts.bounds] = False
        return cls(
            texts,
            np.flatnonzero(is_word_byte & ~continues_word[:-1]),
            np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
        )

    @cached_property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.texts.bounds)

    @cached_property
    def _padded(self) -> bytes:
        return self.texts.values.tobytes() + bytes(8)

    def _eight_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        windows = np.ndarray(len(self._padded) - 7, "<u8", self._padded, strides=(1,))
        return windows[starts] & _LOW_BYTE_MASKS.take(ends - starts, mode="clip")

    @cached_property
    def heads(self) -> np.ndarray:
        """The first eight bytes of each word, as a zero-padded little-endian uint64."""
        return self._eight_bytes(self.starts, self.ends)

    def spellings(self, indices: np.ndarray) -> list[bytes]:
        """Return the bytes of the words at the given indices."""
        data = self._padded
        return [
            data[start:end]
            for start, end in zip(
                self.starts[indices].tolist(), self.ends[indices].tolist()
            )
        ]

    def hashes(self) -> Ragged:
        """Compute a 64-bit hash of each full word, grouped by text."""
        lengths = self.ends - self.starts
        hashes = mix64(mix64(self.heads) + lengths.astype(np.uint64))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            hashes[pending] = mix64(
                hashes[pending]
                ^ self._eight_bytes(self.starts[pending] + offset, self.ends[pending])
            )
            pending = pending[lengths[pending] > offset + 8]
        hashes[pending] = np.fromiter(
            map(xxh3_64_intdigest, self.spellings(pending)), np.uint64
        )
        return Ragged(hashes, self.bounds)


def byte_ngrams(texts: Ragged, order: int) -> np.ndarray:
    """Pack the n-gram starting at each byte into a uint32 (``order`` <= 4), zero-padding past the end of a text."""
    ngrams = texts.values.astype(np.uint32)
    for offset in range(1, order):
        next_bytes = np.zeros_like(texts.values)
        next_bytes[:-offset] = texts.values[offset:]
        pad_lengths = np.minimum(offset, texts.lengths)
        next_bytes[concat_ranges(texts.bounds[1:] - pad_lengths, pad_lengths)] = 0
        ngrams <<= 8
        ngrams |= next_bytes
    return ngrams


def bucket_counts(sequences: Ragged, bits: int) -> np.ndarray:
    """Hash unsigned values into ``2 ** bits`` buckets and return one row of counts per sequence."""
    buckets = sequences.values.astype(np.uint32, copy=False) * np.uint32(
        0x9E3779B1
    ) >> np.uint32(32 - bits)
    flat_indices = np.repeat(np.arange(len(sequences)) << bits, sequences.lengths)
    flat_indices += buckets
    return np.bincount(flat_indices, minlength=len(sequences) << bits).reshape(
        len(sequences), 1 << bits
    )


def sqrt_normalize(counts: np.ndarray) -> np.ndarray:
    """L1-normalize each row and take square roots, giving unit vectors that down-weight frequent items."""
    counts = counts.astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
