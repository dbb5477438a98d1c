"""Tests for the co-trained quality classifier. The low-quality pages are synthetic."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm.cotraining import (
    FEATURE_VIEWS,
    cotrain,
    document_quality_scores,
    score_quality,
)
from shelfwatch.llm.frames import read_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df_with_duplicates_and_conflicts,
    documents,
    generate_text,
    table,
)
from tests.support import data_dir

LABEL_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy_and_edge_case_scores(spark):
    docs_df, labels_df = (
        read_table(spark, data_dir("sf0.01"), name) for name in ("documents", "labels")
    )
    model = cotrain(
        create_df_with_duplicates_and_conflicts(docs_df, "content", "good"),
        labels_df.where("doc_id % 2 = 0"),
        max_labelled=150,
        exchanges=2,
    )
    rows_by_id = collect_by_id(score_quality(docs_df, model))
    held_out = [
        (rows_by_id[row["doc_id"]], row["quality"])
        for row in table("labels", "sf0.01")
        if row["doc_id"] % 2
    ]
    assert np.mean([row.kept for row, label in held_out if label]) > 0.98
    assert np.mean([row.kept for row, label in held_out if not label]) < 0.15
    assert np.mean([(row.score - label) ** 2 for row, label in held_out]) < 0.03

    edge_case_rows = collect_by_id(
        score_quality(
            create_df_with_duplicates_and_conflicts(
                documents(spark, EDGE_CASE_TEXTS), "score", "kept"
            ),
            model,
        )
    )
    assert len(edge_case_rows) == len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 for row in edge_case_rows.values()
    )


def test_metadata_view_learns_unlabelled_source_from_pseudo_labels(spark):
    rng = random.Random(8)
    library_specs = [("abcde", "library")] * 100
    doc_specs = (
        library_specs
        + [("vwxyz", "farm")] * 50
        + library_specs
        + [("vwxyz", "mill")] * 50
    )
    rows = [
        (doc_id, generate_text(rng, 200, alphabet), "en", source, None)
        for doc_id, (alphabet, source) in enumerate(doc_specs)
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 100)) for doc_id in range(150)], LABEL_SCHEMA
    ).coalesce(1)

    def score_unlabelled_source(exchanges):
        scored_df = score_quality(
            docs_df.where("source = 'mill'"),
            cotrain(docs_df, labels_df, exchanges=exchanges),
        )
        return scored_df.groupBy().avg("metadata_score").first()[0]

    assert score_unlabelled_source(1) < 0.1 < score_unlabelled_source(0)


def _count_pseudo_labels(
    spark, num_positive, num_negative, unlabelled_spam, **cotrain_kwargs
):
    rng = random.Random(9)
    pages = [(generate_text(rng, 200, "abcde"), "library") for _ in range(num_positive)]
    pages += [
        (generate_text(rng, 200, "vwxyz"), "farm") for _ in range(num_negative)
    ] + [(text, "farm") for text in unlabelled_spam]
    docs_df = spark.createDataFrame(
        [
            (doc_id, text, "en", source, None)
            for doc_id, (text, source) in enumerate(pages)
        ],
        DOCUMENT_SCHEMA,
    )
    labels_df = spark.createDataFrame(
        [
            (doc_id, int(doc_id < num_positive))
            for doc_id in range(num_positive + num_negative)
        ],
        LABEL_SCHEMA,
    )
    return list(
        cotrain(
            docs_df.coalesce(2), labels_df.coalesce(1), **cotrain_kwargs
        ).pseudo_labels.values()
    )


def test_minority_class_receives_pseudo_labels(spark):
    spam_texts = [
        generate_text(random.Random(seed), 200, "vwxyz") for seed in range(20)
    ]
    assert _count_pseudo_labels(
        spark, 500, 50, spam_texts, exchanges=1, per_exchange=10
    ) == [1, 1]


def test_pseudo_labels_are_deduplicated_across_exchanges(spark):
    spam_texts = [generate_text(random.Random(seed), 200, "vwxyz") for seed in range(5)]
    assert _count_pseudo_labels(
        spark, 100, 50, spam_texts[:1] * 400 + spam_texts, exchanges=2
    ) == [5, 5]


@pytest.mark.parametrize(
    ("texts", "labels", "score"),
    [
        ([], [], 0.5),
        (["a", "b", None], [(0, 1), (1, 1), (2, None), (None, 0), (99, 0)], 0.75),
    ],
)
def test_falls_back_to_prior_with_too_few_labels(spark, caplog, texts, labels, score):
    model = cotrain(
        documents(spark, texts),
        spark.createDataFrame(labels, LABEL_SCHEMA).coalesce(1),
        exchanges=1,
    )
    assert "0 bad labels" in caplog.text
    row = score_quality(documents(spark, ["text"]), model).first()
    assert row.kept and row.score == pytest.approx(score)
    assert score_quality(documents(spark, []), model).collect() == []


def test_learns_from_single_negative_label_and_combines_view_scores(spark):
    rng = random.Random(12)
    docs_df = documents(
        spark,
        [
            generate_text(rng, 200, alphabet)
            for alphabet in ["vwxyz"] * 2 + ["abcde"] * 9
        ],
    )
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id > 1)) for doc_id in range(1, 10)], LABEL_SCHEMA
    ).coalesce(1)
    model = cotrain(docs_df, labels_df, exchanges=0)
    hashed_df = docs_df.selectExpr(
        "*",
        "xxhash64('source', source) AS source_hash",
        "xxhash64('lang', lang) AS lang_hash",
    )
    rows_by_id = collect_by_id(score_quality(hashed_df, model))
    # With calibration, a single negative example can lower a score but never yields a confident negative.
    assert rows_by_id[0].score < 0.6 < 0.85 < rows_by_id[10].score

    for row in rows_by_id.values():
        batch = pa.RecordBatch.from_pylist([row.asDict()])
        log_odds = -model.prior
        for view in FEATURE_VIEWS:
            classifier = model.classifiers[view]
            features = view.matrix(view.encoded(batch))[0]
            log_odds += (
                math.fsum(features * classifier.weights[:, 0]) + classifier.bias[0]
            )
        assert row.score == pytest.approx(1 / (1 + math.exp(-log_odds)), rel=1e-4)
    assert collect_by_id(
        score_quality(hashed_df, model, threshold=rows_by_id[0].score)
    )[0].kept


def test_document_quality_scores_cover_all_documents_and_match_labels(spark):
    rows_by_id = collect_by_id(document_quality_scores(spark, data_dir("sf0.01")))
    assert rows_by_id.keys() == {row["doc_id"] for row in table("documents", "sf0.01")}
    assert (
        np.mean(
            [
                rows_by_id[row["doc_id"]].kept == row["quality"]
                for row in table("labels", "sf0.01")
            ]
        )
        > 0.98
    )
