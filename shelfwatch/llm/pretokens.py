"""Batch pre-tokenization: split texts into the spans within which BPE merges can apply.

Whether the standard pattern starts a match at a character depends only on nearby characters.
Its boundaries are therefore computed for the whole batch with vectorized comparisons, without
allocating a string per pre-token. Any other pattern is matched one text at a time.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from shelfwatch.llm.ragged import Ragged, Words

# The published split pattern for byte-level BPE, and the contraction suffixes it matches after an apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _WHITE: r"\s"}
_SURROGATES = range(0xD800, 0xE000)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _decode_utf8(texts: Ragged) -> list[str]:
    return [text.tobytes().decode(errors="replace") for text in texts]


@cache
def _build_char_class_table() -> bytes:
    """Build a lookup table from code point to character class, using tiktoken's regex engine.

    Libraries ship different Unicode versions, and each treats letters newer than its version as symbols.
    """
    characters = (
        np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
        .tobytes()
        .decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        matcher = tiktoken.Encoding(
            "sieve", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        char_classes[
            _to_code_points(bytes(matcher.encode_ordinary(characters)).decode())
        ] = char_class
    return char_classes.tobytes()


@dataclass(frozen=True)
class StandardSplitter:
    """Vectorized splitter for ``SPLIT_PATTERN``. ``kinds`` maps each code point to its character class."""

    kinds: bytes

    def __call__(self, texts: Ragged) -> Words:
        strings = _decode_utf8(texts)
        joined = "".join(strings)
        code_points = Ragged.of_lengths(
            _to_code_points(joined), list(map(len, strings))
        )
        is_boundary = self._run_begins(code_points)
        _split_contractions(code_points, is_boundary)

        data = np.frombuffer(joined.encode(), np.uint8)
        byte_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
        boundaries = byte_offsets.take(np.flatnonzero(is_boundary))
        return Words(
            Ragged(data, byte_offsets.take(code_points.bounds)),
            boundaries[:-1],
            boundaries[1:],
        )

    def _run_begins(self, code_points: Ragged) -> np.ndarray:
        """Return a mask marking the start of each run of one character class, plus the end position.

        The last whitespace character before non-whitespace starts a new run. If it is a space, it joins the next run.
        """
        char_classes = np.frombuffer(self.kinds, np.uint8).take(code_points.values)
        is_boundary = np.zeros(len(char_classes) + 1, bool)
        is_boundary[code_points.bounds] = True
        class_changes = char_classes[:-1] != char_classes[1:]
        is_last_whitespace = (
            class_changes & (char_classes[:-1] == _WHITE) & ~is_boundary[1:-1]
        )
        is_boundary[1:-1] |= class_changes & ~(
            is_last_whitespace & (code_points.values[:-1] == ord(" "))
        )
        is_boundary[:-2] |= is_last_whitespace
        return is_boundary


def _split_contractions(code_points: Ragged, is_boundary: np.ndarray) -> None:
    """Update ``is_boundary`` in place so that each contraction whose apostrophe starts a run is its own pre-token."""
    apostrophes = np.flatnonzero((code_points.values == ord("'")) & is_boundary[:-1])
    text_ends = code_points.bounds.take(
        np.searchsorted(code_points.bounds, apostrophes, "right")
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < text_ends]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[code_points.values.take(matches + offset) == ord(letter)]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True


@dataclass(frozen=True)
class PatternSplitter:
    """Splitter for an arbitrary ``pattern``, using the Unicode tables of the ``regex`` package."""

    pattern: str

    @cached_property
    def _compiled(self) -> regex.Pattern:
        return regex.compile(self.pattern)

    def __call__(self, texts: Ragged) -> Words:
        matches, match_bounds = [], [0]
        for text in _decode_utf8(texts):
            matches += self._compiled.findall(text)
            match_bounds.append(len(matches))
        pretokens = Ragged.of_bytes(pa.array(matches, pa.large_string()))
        starts, ends = (
            offsets[pretokens.lengths > 0]
            for offsets in (pretokens.bounds[:-1], pretokens.bounds[1:])
        )
        return Words(
            Ragged(pretokens.values, pretokens.bounds[match_bounds]), starts, ends
        )


Splitter = StandardSplitter | PatternSplitter


def get_splitter(pattern: str = SPLIT_PATTERN) -> Splitter:
    """Return a splitter that extracts the pattern's non-empty matches. Invalid UTF-8 is decoded as U+FFFD."""
    if regex.compile(pattern).groups:
        raise ValueError("the split pattern must not have capturing groups")
    return (
        StandardSplitter(_build_char_class_table())
        if pattern == SPLIT_PATTERN
        else PatternSplitter(pattern)
    )
