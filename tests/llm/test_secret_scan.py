"""Test the indexed secret scan against brute-force regex matching. All credentials are fake."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from shelfwatch.llm.trigrams import build_trigram_query
from shelfwatch.sources.scratch import stored
from tests.llm.corpus import table

FAKE_SECRET_TEXTS = [
    "😀 Api_Key' : \"" + "ab12" * 5 + '" end',
    "token=short, PASSWD=" + "x" * 12 + " secret: " + "x" * 11,
    "AKIA" + "Z" * 14 + " AKIA" + "Z" * 13 + " akia" + "Z" * 20,
    "f" * 15 + " " + "0" * 16,
    "ſecret=" + "x" * 20,
    "ghp_" + "X" * 36 + " xoxb-" + "1" * 10 + " ftp://user:made-up@host.example",
    "-----BEGIN RSA PRIVATE KEY-----\n"
    + "Q" * 64
    + "\nQQ==\n-----END RSA PRIVATE KEY----- after",
    "z " * 400_000 + "apikey=" + "k" * 12,
]
PATTERNS = st.recursive(
    st.sampled_from(
        [
            "a",
            "B",
            "ab",
            "bca",
            "é",
            "[ab]",
            "[^a]",
            ".",
            r"\b",
            "(?=ab)",
            "(?!c)",
            "(?i:abc)",
        ]
    ),
    lambda parts: st.builds("{}{}".format, parts, parts)
    | st.builds("({}|{})".format, parts, parts)
    | st.builds(
        "(?:{}){}".format,
        parts,
        st.sampled_from(["?", "*", "+", "{2}", "{2,3}", "{4}"]),
    ),
    max_leaves=8,
)


def _matches_term(term, text: bytes) -> bool:
    if isinstance(term, int):
        return term.to_bytes(3) in text.lower()
    return (all if term.needs_all else any)(
        _matches_term(subterm, text) for subterm in term.terms
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    PATTERNS,
    st.lists(
        st.lists(st.sampled_from(["a", "B", "ab", "bca", "é", "ABC"]), max_size=6).map(
            "".join
        )
    ),
)
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    assert all(
        _matches_term(query, text.encode())
        for text in texts
        if re.search(pattern, text, re.ASCII)
    )
