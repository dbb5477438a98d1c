"""Test the prefix-tree Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.llm.jaccard import JaccardJoin, near_duplicate_components
from shelfwatch.llm.prefix_tree import PrefixTree, Probes
from shelfwatch.sources.scratch import scratch_scope
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_df_with_duplicates_and_conflicts,
    documents,
    generate_text,
    table,
    split_words,
)
from tests.support import data_dir

SET_LISTS = st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12)


def _build_shingles(text, shingle_size):
    words = split_words(text, lower=True)
    return frozenset(
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def _brute_force_components(texts, shingle_size, threshold_percent):
    """Return the connected component rows, and the edges between the first documents of distinct shingle sets."""
    shingle_sets = [_build_shingles(text, shingle_size) for text in texts]
    roots, edges = list(range(len(shingle_sets))), {}
    for (left_id, left_set), (right_id, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= threshold_percent * (
            union_size := len(left_set) + len(right_set) - overlap
        ):
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = [min_root if root == max_root else root for root in roots]
            if (shingle_sets.index(left_set), shingle_sets.index(right_set)) == (
                left_id,
                right_id,
            ):
                edges[left_id, right_id] = overlap / union_size
    return list(zip(range(len(shingle_sets)), map(len, shingle_sets), roots)), edges


def _generate_near_duplicates(rng):
    """Generate duplicates, edits on both sides of any threshold, a chain of overlapping texts, and a shared passage."""
    base_words = generate_text(rng, 60).split()
    chain_words = generate_text(rng, 200).split()
    shared_passage = generate_text(rng, 50)
    texts = [" ".join(base_words)] * 10 + [
        " ".join(base_words).upper(),
        "a b",
        "A  B",
        "a b c",
    ]
    for _ in range(80):
        edited_words = list(base_words)
        for _ in range(rng.randint(1, 3)):
            edited_words[rng.randrange(0, 60, 5)] = rng.choice(["", "x"])
        texts.append(" ".join(edited_words))
    texts += [" ".join(chain_words[start : start + 50]) for start in range(0, 150, 4)]
    texts += [
        f"{shared_passage} {generate_text(rng, rng.randint(1, 25))}" for _ in range(30)
    ]
    texts += [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + " z"]
    rng.shuffle(texts)
    return texts


@settings(deadline=None, database=None, max_examples=300)
@given(SET_LISTS, SET_LISTS, st.integers(1, 100))
def test_pruning_preserves_all_similar_pairs(
    indexed_sets, probe_sets, threshold_percent
):
    def to_arrays(sets):
        return [np.array(sorted(members)) for members in sets], np.array(
            list(map(len, sets))
        )

    matches = PrefixTree(*to_arrays(indexed_sets)).similar(
        Probes(*to_arrays(probe_sets), ranks=10), threshold_percent
    )
    assert {
        (indexed_id, probe_id)
        for indexed_id, probe_ids, _ in matches
        for probe_id in probe_ids
    } == {
        (indexed_id, probe_id)
        for indexed_id, indexed_set in enumerate(indexed_sets)
        for probe_id, probe_set in enumerate(probe_sets)
        if 100 * len(indexed_set & probe_set)
        >= threshold_percent * len(indexed_set | probe_set)
    }


def test_links_and_components_when_groups_exceed_block_size(spark):
    texts = _generate_near_duplicates(random.Random(9))
    join = JaccardJoin(
        create_df_with_duplicates_and_conflicts(
            documents(spark, texts), "shingles", "pivot", "root"
        ),
        4,
        80,
        block_size=6,
    )
    expected_components, expected_edges = _brute_force_components(texts, 4, 80)
    assert sorted(map(tuple, join.components().collect())) == expected_components
    assert {
        (row.left_id, row.right_id): row.similarity for row in join.links().collect()
    } == expected_edges


def test_large_input_plans_handle_hot_shingles(spark, large_inputs):
    texts = (
        [" ".join(map(str, range(40 + extra_words))) for extra_words in range(12)]
        + ["the same"] * 12
        + ["another"]
    )
    actual = JaccardJoin(documents(spark, texts)).components().collect()
    assert sorted(map(tuple, actual)) == _brute_force_components(texts, 5, 80)[0]


def test_threshold_is_inclusive_and_duplicate_ids_use_largest_shingle_set(spark):
    def build_number_text(count):
        return " ".join(map(str, range(count)))

    rows = [
        (1, build_number_text(20)),
        (1, "a b c d e f g h"),
        (2, build_number_text(17)),
        (3, build_number_text(14)),
        (None, build_number_text(20)),
    ]
    docs_df = spark.createDataFrame(
        [(*row, None, None, None) for row in rows], DOCUMENT_SCHEMA
    ).coalesce(1)
    assert sorted(map(tuple, JaccardJoin(docs_df, 1, 85).components().collect())) == [
        (1, 20, 1),
        (2, 17, 1),
        (3, 14, 3),
    ]


def test_membership_is_readable_after_shingle_tables_are_deleted(spark):
    with scratch_scope() as scratch_folders:
        membership_df = JaccardJoin(
            documents(spark, ["a b", "c", "A  B", None, ""])
        ).membership
        assert sorted(map(tuple, membership_df.collect())) == [
            (0, 1, 0),
            (1, 1, 1),
            (2, 1, 0),
            (3, 0, 3),
            (4, 0, 4),
        ]
        assert not [
            folder
            for folder in scratch_folders
            if "shingles" in spark.read.parquet(folder.path).columns
        ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert JaccardJoin(documents(spark, [])).components().collect() == []
    with pytest.raises(ValueError):
        JaccardJoin(documents(spark, []), percent=0)


def test_near_duplicate_components_match_brute_force(spark):
    texts = [
        doc["text"] for doc in sorted(table("documents"), key=lambda doc: doc["doc_id"])
    ]
    actual = near_duplicate_components(spark, data_dir("sf0.001")).collect()
    assert sorted(map(tuple, actual)) == _brute_force_components(texts, 4, 85)[0]
