"""Vectorized SentencePiece normalization that tracks the source offset of every byte."""

from __future__ import annotations

import codecs
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from shelfwatch.llm.ragged import Ragged, concat_ranges

SPACE, MARKER = b" ", "▁".encode()


class Replacements(NamedTuple):
    """Sorted, non-overlapping byte ranges and the replacement for each."""

    starts: np.ndarray
    lengths: np.ndarray
    replacements: Ragged

    @classmethod
    def with_constant(cls, starts: np.ndarray, replacement: bytes) -> Replacements:
        """Map the single byte at each of ``starts`` to the same replacement."""
        repeated = np.tile(np.frombuffer(replacement, np.uint8), (len(starts), 1))
        return cls(starts, np.ones(len(starts), np.int64), Ragged.of_rows(repeated))


@dataclass(frozen=True)
class AlignedTexts:
    """Texts with the source offset of every byte and of each text's end."""

    texts: Ragged
    origins: np.ndarray
    end_origins: np.ndarray

    def rewritten(self, edits: Replacements) -> AlignedTexts:
        """Apply the edits, aligning every replacement byte to the start of the range it replaces."""
        if not len(edits.starts):
            return self
        repeat_counts = np.ones(len(self.origins), np.int64)
        repeat_counts[concat_ranges(edits.starts, edits.lengths)] = 0
        repeat_counts[edits.starts] = edits.replacements.lengths
        shifts = np.concatenate(
            [[0], np.cumsum(edits.replacements.lengths - edits.lengths)]
        )
        values = np.repeat(self.texts.values, repeat_counts)
        values[
            concat_ranges(edits.starts + shifts[:-1], edits.replacements.lengths)
        ] = edits.replacements.values
        bounds = (
            self.texts.bounds + shifts[np.searchsorted(edits.starts, self.texts.bounds)]
        )
        return AlignedTexts(
            Ragged(values, bounds),
            np.repeat(self.origins, repeat_counts),
            self.end_origins,
        )

    def prefixed(self, mask: np.ndarray, origins: np.ndarray) -> AlignedTexts:
        """Prepend a space to the texts selected by ``mask``."""
        starts = self.texts.bounds[:-1]
        values = np.insert(self.texts.values, starts[mask], ord(SPACE))
        texts = Ragged.of_lengths(values, self.texts.lengths + mask)
        return AlignedTexts(
            texts,
            np.insert(self.origins, starts[mask], origins[mask]),
            self.end_origins,
        )

    def squeezed(self) -> AlignedTexts:
        """Strip leading spaces and collapse consecutive spaces."""
        is_space = self.texts.values == ord(SPACE)
        follows_space_or_start = np.append(True, is_space)
        follows_space_or_start[self.texts.bounds] = True
        keep = ~(is_space & follows_space_or_start[:-1])
        return AlignedTexts(
            self.texts.where(keep), self.origins[keep], self.end_origins
        )

    def without_trailing(self, space: bytes) -> AlignedTexts:
        """Strip trailing spaces and move each text's end offset back to where they started."""
        data = self.texts.values.tobytes()
        keep = np.ones(len(self.origins), bool)
        end_origins = self.end_origins.copy()
        for text_idx, (start, end) in enumerate(pairwise(self.texts.bounds.tolist())):
            while data.endswith(space, start, end):
                end -= len(space)
                keep[end : end + len(space)], end_origins[text_idx] = (
                    False,
                    self.origins[end],
                )
        return AlignedTexts(self.texts.where(keep), self.origins[keep], end_origins)


class CharacterMap:
    """A model's precompiled rules: a double-array trie of source strings, followed by null-terminated replacements."""

    def __init__(self, charsmap: bytes):
        trie_bytes = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self._labels = units & 0x800000FF
        self._values = units & 0x7FFFFFFF
        self._ends_key = units & 0x100 > 0
        self._children = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        self._replacements = np.frombuffer(charsmap, np.uint8, offset=4 + trie_bytes)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def _longest_keys(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and value of the longest key at each byte offset, in one vectorized trie traversal."""
        lengths, values = np.zeros((2, len(texts.values)), np.int64)
        starts = np.arange(len(texts.values))
        text_ends = texts.bounds[1:][texts.owners]
        nodes, depth = np.zeros_like(starts), 0
        while len(starts):
            labels = texts.values[starts + depth]
            nodes = self._children[nodes] ^ labels
            depth = depth + 1
            exists = self._labels[nodes] == labels
            starts, nodes = starts[exists], nodes[exists]
            is_key = self._ends_key[nodes]
            lengths[starts[is_key]], values[starts[is_key]] = (
                depth,
                self._values[self._children[nodes[is_key]]],
            )
            has_next_byte = starts + depth < text_ends[starts]
            starts = starts[has_next_byte]
            nodes = nodes[has_next_byte]
        return lengths, values

    def rewrites(self, texts: Ragged) -> Replacements:
        """Return the replacements for each text, using leftmost-longest matching."""
        lengths, values = self._longest_keys(texts)
        match_starts, last_end = [], 0
        for start, length in zip(
            np.flatnonzero(lengths).tolist(), lengths[lengths > 0].tolist()
        ):
            if start >= last_end:
                match_starts.append(start)
                last_end = start + length
        starts = np.array(match_starts, np.int64)
        sizes = (
            self._terminators[np.searchsorted(self._terminators, values[starts])]
            - values[starts]
        )
        replacements = Ragged.of_lengths(
            self._replacements[concat_ranges(values[starts], sizes)], sizes
        )
        return Replacements(starts, lengths[starts], replacements)


def _find_malformed_bytes(texts: Ragged) -> np.ndarray:
    """Return the offsets of bytes that are not part of a valid UTF-8 sequence."""
    offsets = [np.empty(0, np.int64)]
    for start, text in zip(texts.bounds, texts):
        try:
            codecs.decode(text)
        except UnicodeDecodeError:
            sanitized = codecs.decode(text, errors="surrogateescape").encode(
                errors="replace"
            )
            offsets.append(
                start + np.flatnonzero(np.frombuffer(sanitized, np.uint8) != text)
            )
    return np.concatenate(offsets)


def _align_to_characters(source: Ragged) -> AlignedTexts:
    """Align each byte to the start of its character. A malformed byte counts as one character and becomes 0xFF."""
    values = source.values.copy()
    origins = np.arange(len(source.values), dtype=np.int32)
    values[_find_malformed_bytes(source)] = 0xFF
    continuation_offsets = np.flatnonzero(values & 0xC0 == 0x80)
    for _ in range(3):
        origins[continuation_offsets] = origins[continuation_offsets - 1]
    return AlignedTexts(Ragged(values, source.bounds), origins, source.bounds[1:])


@dataclass(frozen=True)
class Normalizer:
    """Applies a model's character map (``None`` for the identity mapping) and whitespace options."""

    characters: CharacterMap | None
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool
    escape_whitespaces: bool

    def __call__(self, source: Ragged) -> AlignedTexts:
        """Normalize the texts. The returned origins are offsets into ``source.values``."""
        result = _align_to_characters(source)
        is_blank = source.values == ord(SPACE)
        if self.characters is not None:
            starts, lengths, replacements = edits = self.characters.rewrites(
                result.texts
            )
            maps_to_space = (replacements.lengths == 1) & (
                replacements.sums(replacements.values) == ord(SPACE)
            )
            is_blank[concat_ranges(starts, lengths)] = np.repeat(maps_to_space, lengths)
            result = result.rewritten(edits)
        # Convert malformed bytes to U+FFFD after the character map, which must not apply to them.
        result = result.rewritten(
            Replacements.with_constant(
                np.flatnonzero(result.texts.values == 0xFF), "�".encode()
            )
        )
        content_starts = source.bounds[:-1]
        if self.remove_extra_whitespaces:
            non_blank = np.append(np.flatnonzero(~is_blank), len(is_blank))
            content_starts = np.minimum(
                non_blank[np.searchsorted(non_blank, content_starts)], source.bounds[1:]
            )
            result = result.squeezed()
        if self.add_dummy_prefix:
            result = result.prefixed(source.lengths > 0, content_starts)
        if self.escape_whitespaces:
            result = result.rewritten(
                Replacements.with_constant(
                    np.flatnonzero(result.texts.values == ord(SPACE)), MARKER
                )
            )
        if self.remove_extra_whitespaces:
            result = result.without_trailing(
                MARKER if self.escape_whitespaces else SPACE
            )
        return result
