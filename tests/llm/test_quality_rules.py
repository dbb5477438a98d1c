"""Tests for line-level cleaning and document quality filtering. The low-quality text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from zlib import crc32

from shelfwatch.llm.quality_rules import (
    WORD_AND_LINE_COUNTS_SQL,
    QualityRules,
    apply_quality_rules,
    document_rule_verdicts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_agrees_with_sql,
    collect_by_id,
    create_df_with_duplicates_and_conflicts,
    documents,
    generate_text,
    table,
    split_words,
)
from tests.support import data_dir, get_physical_plan


def _counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_with_edge_cases_duplicates_and_conflicting_columns(spark):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(["a ", "b ", "#\n", "\r"], k=size)) for size in range(60)
    ]
    result_df = apply_quality_rules(
        create_df_with_duplicates_and_conflicts(
            documents(spark, texts), "kept", "N_Words", "words"
        )
    )
    assert result_df.count() == 2 * len(texts)
    for doc_id, row in collect_by_id(result_df).items():
        actual = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert actual == _counts(texts[doc_id])
        assert row.words == "extra" and row.kept in (False, not row.base_failed)


def test_hash_collisions_are_not_counted_as_repeated_ngrams(spark):
    assert crc32(b"plumless") == crc32(b"buckeroo")
    ngram = "a b plumless c d"
    colliding_ngram = "a b buckeroo c d"
    rows_by_id = collect_by_id(
        apply_quality_rules(
            documents(
                spark,
                [
                    f"{ngram} {colliding_ngram}",
                    f"{ngram} x {colliding_ngram} y {ngram}",
                ],
            )
        )
    )
    assert [row.n_repeat_words for row in rows_by_id.values()] == [0, 10]


def test_removes_failing_lines_and_rejects_documents_over_removal_threshold(spark):
    body = generate_text(random.Random(2), 150)
    bad_lines = [
        "Home | News | Shop",
        "Start » Garden » Tools",
        "We use cookies.",
        "BUY!!! NOW!!! $$$",
        "Read more",
    ]
    texts = [
        f"{body}\n\nThe end.\n",
        "\n".join([*bad_lines[:2], body, *bad_lines[2:]]),
        "\n".join([body[:90], *bad_lines]),
    ]
    unchanged, cleaned, rejected = collect_by_id(
        apply_quality_rules(documents(spark, texts))
    ).values()
    assert (
        unchanged.kept
        and unchanged.clean_text == texts[0]
        and unchanged.lost_share == 0
    )
    assert cleaned.kept and cleaned.clean_text == body
    assert (
        cleaned.n_navigation_lines,
        cleaned.n_boilerplate_lines,
        cleaned.n_punctuation_lines,
    ) == (2, 1, 2)
    assert not rejected.kept and not rejected.base_failed


def _fails_quality_rules(line):
    def count_chars(chars):
        return sum(map(line.count, chars))

    return (
        count_chars("|»›•>") >= max(2, len(line) / 25)
        or (
            len(line) <= 200
            and any(phrase in line.lower() for phrase in QualityRules.boilerplate)
        )
        or count_chars("#*$%&<!^~{}") > max(2, 0.12 * len(line))
        or (len(line) < 40 and split_words(line) and not count_chars(".!?:…。！？।؟"))
    )


def test_query_matches_per_line_reference(spark):
    rows_by_id = collect_by_id(document_rule_verdicts(spark, data_dir("sf0.001")))
    for doc in table("documents"):
        text, row = doc["text"], rows_by_id[doc["doc_id"]]
        removed_fraction = (
            len(text)
            - len(
                "\n".join(
                    line for line in text.split("\n") if not _fails_quality_rules(line)
                )
            )
        ) / len(text)
        assert (row.lost_share, row.kept) == (
            removed_fraction,
            removed_fraction <= 0.3 and not _counts(text)[-1],
        )
    assert {row.kept for row in rows_by_id.values() if not row.base_failed} == {
        False,
        True,
    }


def test_empty_input(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_query_matches_sql_without_python_udfs_or_shuffles(spark):
    result_df = document_rule_verdicts(spark, data_dir("sf0.001"))
    assert_agrees_with_sql(result_df, WORD_AND_LINE_COUNTS_SQL, "documents")
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
