"""Test trie search and variant grouping against brute-force enumeration of single edits."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.llm.count_trie import (
    NUM_LETTER_GROUPS,
    Tiles,
    to_code_points,
    pack_count_vectors,
)
from shelfwatch.llm.ragged import Ragged
from shelfwatch.llm.spelling import group_variants, extract_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df_with_duplicates_and_conflicts,
    documents,
)
from tests.llm.plain_spelling import (
    generate_single_edits,
    compute_reference_groups,
    extract_letter_runs,
)


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.sets(st.text("abcp😀", max_size=4), min_size=1, max_size=40),
    st.sampled_from(["", "a" * 14]),
)
def test_trie_search_finds_each_single_edit_pair_once(suffixes, prefix):
    # "a" and "p" share a letter group, and the long prefix pushes its count to the saturation limit.
    words = [prefix + suffix for suffix in suffixes]
    roles = ((True, 0), (False, 0), (False, 1))
    rows = [
        (word, is_indexed, len(word) - length_delta)
        for word in words
        for is_indexed, length_delta in roles
        if len(word) >= length_delta
    ]
    row_words, indexed_flags, lengths = zip(*rows)
    code_points = to_code_points(pa.array(row_words))
    vectors = pack_count_vectors(
        Ragged(code_points.values % NUM_LETTER_GROUPS, code_points.bounds)
    )
    matches = Tiles(
        np.array(lengths),
        np.array(lengths),
        np.array(indexed_flags),
        vectors,
        code_points,
    ).near_rows()
    pairs = sorted(
        tuple(sorted((row_words[probe_idx], row_words[match_idx])))
        for probe_idx, match_idx in zip(*matches)
    )
    assert pairs == sorted(
        (a, b)
        for a in words
        for b in generate_single_edits(a, "abcp😀") & set(words)
        if a < b
    )


def test_grouping_handles_chains_ties_anagrams_and_edge_cases_with_small_blocks(spark):
    rng = random.Random(6)
    word_counts = {
        "spelling": 1000,
        "speling": 100,
        "spelinx": 10,
        "spélinx": 1,
        "tiedword": 1,
        "y" * 4999: 10,
    }
    word_counts |= {"tiedworÿ": 10, "tiedworz": 10, "justshort": 2, "justshorts": 19}
    word_counts |= dict.fromkeys(map("".join, list(permutations("abcdefg"))[::4]), 1)
    word_counts |= {
        "".join(rng.choices("abcÀ", k=rng.randint(7, 8))): rng.choice([1, 12])
        for _ in range(1500)
    }
    texts = [
        *EDGE_CASE_TEXTS,
        "SPELLING,Àbcdefgh×1àBCDEFGH×",
        " ".join(Counter(word_counts).elements()),
    ]
    words_df = extract_words(
        create_df_with_duplicates_and_conflicts(documents(spark, texts), "word", "n")
    )
    occurrences_df = words_df.union(spark.sql("SELECT 1L, string(NULL)")).selectExpr(
        "*", "'extra' AS n", "0 AS vector"
    )
    actual = {
        row.word: tuple(row)
        for row in group_variants(occurrences_df, block_size=50).collect()
    }

    assert actual == compute_reference_groups(
        2 * [word for text in texts for word in extract_letter_runs(text)]
    )
    assert (
        actual["spélinx"][1:3] == ("spelinx", "spelling")
        and actual["y" * 5000][1] == "y" * 4999
    )
    assert actual["tiedword"][1] == "tiedworz" and actual["justshort"][1:] == (
        None,
        "justshort",
        4,
        1,
        None,
    )


def test_handles_empty_input_and_rejects_invalid_dominance(spark):
    empty_df = extract_words(documents(spark, []))
    assert group_variants(empty_df).collect() == []
    with pytest.raises(ValueError, match="more frequent"):
        group_variants(empty_df, dominance=1)
