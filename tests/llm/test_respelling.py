"""Test spelling correction against handwritten cases and per-word replacement. All misspellings are synthetic."""

from __future__ import annotations

import re

from shelfwatch.llm.respelling import respell
from shelfwatch.llm.spelling import group_variants, extract_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df_with_duplicates_and_conflicts,
    documents,
)
from tests.llm.plain_spelling import compute_reference_groups, extract_letter_runs

SPELLING_GROUPS = [
    ("speling", "spelling"),
    ("spelling", "spelling"),
    ("éclaire", "éclairé"),
    ("y" * 5000, "y" * 4999),
]
EXPECTED_CORRECTIONS = {
    "speling, Speling\nSPELING-spelings 1speling2": (
        "spelling, Spelling\nSPELLING-spelings 1spelling2",
        4,
    ),
    "éclaire Éclaire éCLAIRE spelling": ("éclairé Éclaire éCLAIRé spelling", 2),
    "speling " * 50_000: ("spelling " * 50_000, 50_000),
    "y" * 5000: ("y" * 4999, 1),
}


def test_replaces_whole_words_preserving_case_and_leaves_other_texts_unchanged(
    spark, either_size
):
    texts = [*EDGE_CASE_TEXTS, *EXPECTED_CORRECTIONS]
    groups_df = spark.createDataFrame(
        [*SPELLING_GROUPS, (None, None)], "word string, root string"
    )
    docs_df = create_df_with_duplicates_and_conflicts(
        documents(spark, texts), "word", "root", "variants", "n_respelt"
    )
    result_df = respell(docs_df, groups_df)
    actual = {
        row.text: (row.respelt_text, row.n_respelt, row.variants)
        for row in collect_by_id(result_df).values()
    }
    assert actual == {
        text: (*EXPECTED_CORRECTIONS.get(text, (text, 0)), "extra") for text in texts
    }
    assert result_df.count() == 2 * len(texts)


def test_empty_documents_or_variants(spark):
    groups_df = spark.createDataFrame(SPELLING_GROUPS, "word string, root string")
    assert respell(documents(spark, []), groups_df).collect() == []
    assert (
        respell(documents(spark, ["speling"]), groups_df.limit(0)).first().respelt_text
        == "speling"
    )


def test_resolves_variant_chain_to_root(spark):
    texts = [
        "spelling " * 200,
        "speling. " * 20,
        "a spelinx and a spelinx",
        "spelinq stands alone",
    ]
    docs_df = documents(spark, texts)
    groups = compute_reference_groups(
        word for text in texts for word in extract_letter_runs(text)
    )
    roots = {word: root for word, _, root, *_ in groups.values()}
    rows_by_id = collect_by_id(respell(docs_df, group_variants(extract_words(docs_df))))
    expected = [
        re.sub("[a-z]+", lambda match: roots.get(match[0], match[0]), text)
        for text in texts
    ]
    assert [rows_by_id[doc_id].respelt_text for doc_id in range(len(texts))] == expected
    assert expected[2:] == ["a spelling and a spelling", texts[3]]
