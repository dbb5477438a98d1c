"""Tests for language identification on synthetic languages and held-out documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from shelfwatch.llm.frames import read_table
from shelfwatch.llm.language import (
    LanguageClassifier,
    generate_codewords,
    document_languages,
    fit_language_classifier,
    identify_languages,
)
from shelfwatch.llm.linear import LinearModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df_with_duplicates_and_conflicts,
    documents,
    generate_text,
    table,
)
from tests.support import data_dir

ALPHABETS = {"aa": "aeiklmn", "bb": "ouprstv", "cc": "абвгдеж"}


@pytest.mark.parametrize("classes", [4, 6, 7, 40])
def test_corrects_single_bit_errors(classes):
    code = generate_codewords(classes)
    model = LanguageClassifier(
        np.arange(classes), code, trust=np.full(code.shape, 1 / code.shape[1])
    )
    for flips in 1 - 2 * np.eye(code.shape[1]):
        assert model.losses(3.0 * code * flips).argmin(axis=1).tolist() == list(
            range(classes)
        )


def test_held_out_accuracy(spark):
    rows_by_id = collect_by_id(document_languages(spark, data_dir("sf0.01")))
    held_out_docs = [
        doc
        for doc in table("documents", "sf0.01")
        if rows_by_id[doc["doc_id"]].held_out
    ]
    is_correct = [
        rows_by_id[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out_docs
    ]
    assert len(is_correct) > 250 and np.mean(is_correct) > 0.98


def _compute_reference_losses(model, text):
    """Compute the loss for each language by counting n-grams in plain Python."""
    normalised = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text} ".lower().encode())
    ngrams = (
        normalised[i : i + order].ljust(order, b"\0")
        for order in (1, 2, 3)
        for i in range(len(normalised))
    )
    buckets = Counter(
        int.from_bytes(ngram) * 0x9E3779B1 % 2**32 >> 20 for ngram in ngrams
    )
    logits = model.bits.bias + sum(
        math.sqrt(n / 3 / len(normalised)) * model.bits.weights[bucket]
        for bucket, n in buckets.items()
    )
    return [
        sum(
            weight * math.exp(-sign * logit / 2)
            for weight, sign, logit in zip(bit_weights, codeword, logits)
        )
        for bit_weights, codeword in zip(model.trust, model.code)
    ]


def test_query_matches_per_document_reference(spark):
    docs = table("documents")
    rows_by_id = collect_by_id(document_languages(spark, data_dir("sf0.001")))
    train_ids = [
        doc["doc_id"] for doc in docs if crc32(str(doc["doc_id"]).encode()) % 3 != 1
    ]
    model = fit_language_classifier(
        read_table(spark, data_dir("sf0.001"), "documents").where(
            f"doc_id IN {tuple(train_ids)}"
        )
    )
    for doc in docs:
        inverse_losses = 1 / np.array(_compute_reference_losses(model, doc["text"]))
        row = rows_by_id[doc["doc_id"]]
        assert (row.held_out, row.lang_pred) == (
            doc["doc_id"] not in train_ids,
            model.languages[inverse_losses.argmax()],
        )
        assert row.score == pytest.approx(
            inverse_losses.max() / inverse_losses.sum(), rel=1e-3
        )


def test_breaks_ties_by_language_sort_order(spark):
    zero_model = LinearModel(np.zeros((4096, 1)), np.zeros(1))
    model = LanguageClassifier(
        np.array(["aa", "bb"], object),
        generate_codewords(2),
        zero_model,
        np.ones((2, 1)),
    )
    row = identify_languages(documents(spark, ["text"]), model).first()
    assert (row.lang_pred, row.runner_up, row.score, row.ambiguous) == (
        "aa",
        "bb",
        0.5,
        True,
    )


def test_sampling_retains_rare_language_and_prediction_handles_edge_cases(spark):
    rng = random.Random(3)
    langs = ["aa"] * 200 + ["bb"] * 200 + ["cc"] * 5
    texts = [generate_text(rng, 30, ALPHABETS[lang]) for lang in langs]
    model = fit_language_classifier(
        documents(spark, [*texts, None, "..", "text"], [*langs, "dd", "dd"]),
        max_examples=60,
    )
    assert model.languages.tolist() == list(ALPHABETS)

    mostly_cc_text = generate_text(rng, 200, ALPHABETS["aa"]) + generate_text(
        rng, 4000, ALPHABETS["cc"]
    )
    mixed_texts = [
        f"{texts[0][:split]} {texts[200][split:150]}" for split in range(40, 110, 2)
    ]
    eval_texts = [mostly_cc_text, *EDGE_CASE_TEXTS, *mixed_texts]
    rows_by_id = collect_by_id(
        identify_languages(
            create_df_with_duplicates_and_conflicts(
                documents(spark, eval_texts), "score", "lang_pred"
            ),
            model,
        )
    )
    assert (rows_by_id[0].lang_pred, rows_by_id[0].ambiguous) == ("cc", False)
    ambiguous_pairs = [
        {row.lang_pred, row.runner_up}
        for row in rows_by_id.values()
        if row.ambiguous and row.text in mixed_texts
    ]
    assert {"aa", "bb"} in ambiguous_pairs
    for row in rows_by_id.values():
        assert (row.lang_pred != "und") == any(
            map(str.isalpha, row.text or "")
        ) and 0 <= row.score <= 1


@pytest.mark.parametrize(
    ("langs", "expected"), [([], ("und", 0.0)), (["aa"], ("aa", 1.0))]
)
def test_empty_or_single_language_training_set(spark, langs, expected):
    model = fit_language_classifier(documents(spark, ["some text"] * len(langs), langs))
    assert (
        tuple(
            identify_languages(documents(spark, ["text"]), model)
            .select("lang_pred", "score")
            .first()
        )
        == expected
    )
    assert identify_languages(documents(spark, []), model).collect() == []
