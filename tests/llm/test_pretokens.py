"""Test that vectorised pre-tokenization matches the regex split pattern."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import regex

from shelfwatch.llm.pretokens import SPLIT_PATTERN, get_splitter
from shelfwatch.llm.ragged import Ragged
from tests.llm.corpus import EDGE_CASE_TEXTS


def _pretokenize(texts, pattern=SPLIT_PATTERN):
    words = get_splitter(pattern)(Ragged.of_sequences(texts, np.uint8))
    return [
        list(map(bytes.decode, words.spellings(np.arange(*span))))
        for span in pairwise(words.bounds)
    ]


def test_splitter_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("'sle é\n1.", repeat=length)
    ]
    texts += [
        f"I'{contraction}{suffix}"
        for contraction in ("t", "re", "ve", "m", "d", "S", "r")
        for suffix in ("", "x", "'d")
    ]
    texts += [text or "" for text in EDGE_CASE_TEXTS]
    assert _pretokenize([text.encode() for text in texts]) == [
        regex.findall(SPLIT_PATTERN, text) for text in texts
    ]


def test_handles_empty_inputs_and_multibyte_character_split_across_texts():
    assert _pretokenize([]) == [] and _pretokenize([b"", b""]) == [[], []]
    # Deliberately invalid UTF-8: a two-byte character is split across two texts.
    assert _pretokenize([b"a\xc3", b"\xa9b"]) == [["a", "\ufffd"], ["\ufffd", "b"]]


def test_custom_pattern_skips_unmatched_text():
    assert _pretokenize([b"ab 12 c", b"", b"3"], "[a-z]*") == [["ab", "c"], [], []]
