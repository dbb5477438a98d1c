"""Test the effect of each corpus pipeline stage. The low-quality texts and the credential are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from shelfwatch.llm.frames import read_table
from shelfwatch.sources.scratch import scratch_scope, stored
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_df_with_duplicates_and_conflicts,
    documents,
    generate_text,
    table,
)
from tests.support import data_dir

LABEL_SCHEMA = "doc_id long, quality int"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(10)
    good_texts = [generate_text(rng, 120) for _ in range(29)] + [
        generate_text(rng, 30_000)
    ]
    gibberish_texts = [generate_text(rng, 120, "QXZ0189") for _ in range(12)]
    injected_texts = {
        50: None,
        51: "",
        52: " | ".join(good_texts[0].split()),
        53: good_texts[1],
        54: good_texts[2] + " One more.",
        55: "Home | Shop | Help\n" + generate_text(rng, 120),
        56: generate_text(rng, 120) + " password = " + "k" * 14 + " Done.",
    }
    texts = dict(enumerate(good_texts + gibberish_texts)) | injected_texts
    labels = [(doc_id, 1) for doc_id in range(20)] + [
        (doc_id, 0) for doc_id in range(30, 38)
    ]
    spark.createDataFrame(labels, LABEL_SCHEMA).coalesce(1).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    rows = [(doc_id, text, None, "web", None) for doc_id, text in texts.items()]
    docs_df = create_df_with_duplicates_and_conflicts(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(1),
        "kept",
        "score",
        "secrets",
        "drop",
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    remaining_ids = set(texts)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{50, 51, 52}, set(range(30, 42)), {53, 54}, set()]
    ):
        input_df, docs_df = docs_df, stored(stage(spark, docs_df, str(tmp_path)))
        remaining_ids -= removed_ids
        assert (
            docs_df.dtypes == input_df.dtypes
            and {row.doc_id for row in docs_df.select("doc_id").collect()}
            == remaining_ids
        )
    rows_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert (
        docs_df.count() == len(rows_by_id)
        and [rows_by_id[doc_id].text for doc_id in range(30)] == good_texts
    )
    assert rows_by_id[55].text == injected_texts[55].split("\n")[1] and rows_by_id[
        56
    ].text.endswith("password = [REDACTED] Done.")
    assert all(
        row.n_chars == len(row.text) and row.kept == row.secrets == "extra"
        for row in rows_by_id.values()
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(
            spark, docs_df, str(tmp_path)
        ).collect()
    } == remaining_ids


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], LABEL_SCHEMA).coalesce(1).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    with scratch_scope() as scratch_folders:
        assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
        assert [folder.has("") for folder in scratch_folders] == [False] * 4 + [True]


def test_classifier_rejects_spam_that_passes_quality_rules(spark):
    input_dir = data_dir("sf0.01")
    rng = random.Random(11)
    # Synthetic all-caps spam, with words long enough to keep the punctuation ratio below the rules' threshold.
    syllables = ["TH", "ER", "ON", "AN", "RE", "HE", "IN", "ED", "ND", "TION"]
    spam_texts = [
        " ".join("".join(rng.choices(syllables, k=7)) + "!!" for _ in range(80))
        for _ in range(10)
    ]
    spam_df = spark.createDataFrame(
        [(-index, text, "en", None, None) for index, text in enumerate(spam_texts, 1)],
        DOCUMENT_SCHEMA,
    )
    cleaned_df = stored(
        corpus_pipeline.clean_lines(
            spark, read_table(spark, input_dir, "documents").union(spam_df), input_dir
        )
    )
    cleaned_ids = {row.doc_id for row in cleaned_df.select("doc_id").collect()}
    accepted_ids = {
        row.doc_id
        for row in corpus_pipeline.keep_good_documents(
            spark, cleaned_df, input_dir
        ).collect()
    }
    positive_ids = cleaned_ids & {
        row["doc_id"] for row in table("labels", "sf0.01") if row["quality"]
    }
    assert set(range(-len(spam_texts), 0)) <= cleaned_ids - accepted_ids
    assert len(positive_ids & accepted_ids) >= 0.99 * len(positive_ids)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_each_stage_handles_edge_cases_in_isolation(spark, name):
    texts = {row["doc_id"]: row["text"] for row in table("documents", "sf0.01")}
    positive_texts = (
        texts[row["doc_id"]] for row in table("labels", "sf0.01") if row["quality"]
    )
    short_text, long_text = sorted(
        (text for text in positive_texts if len(text) > 1500), key=len
    )[:20:19]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, short_text),
        (77, short_text),
        (77, f"{short_text} {long_text}"),
    ]
    base_df = spark.createDataFrame(
        [(*row, None, None, None) for row in rows], DOCUMENT_SCHEMA
    ).coalesce(1)
    docs_df = create_df_with_duplicates_and_conflicts(
        base_df, "kept", "is_copy", "digest", "changed_text", "ids"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir("sf0.01"))
    input_counts = Counter(2 * rows)
    if name == "packing":
        first_segments = result_df.where("start = 0").collect()
        assert Counter(row.doc_id for row in first_segments) == Counter(
            doc_id for doc_id, _ in input_counts.elements()
        )
        assert {row.doc_tokens for row in first_segments if row.doc_id in (0, 1)} == {1}
        return
    assert result_df.dtypes == docs_df.dtypes
    output_counts = Counter(map(tuple, result_df.select("doc_id", "text").collect()))
    if name == "secret_scan":
        assert output_counts == input_counts
    elif name == "near_duplicates":
        assert output_counts == Counter(
            [
                *enumerate(EDGE_CASE_TEXTS),
                (None, short_text),
                (None, short_text),
                rows[-1],
            ]
        )
    elif name == "quality_rules":
        assert not {0, 1, 2} & {doc_id for doc_id, _ in output_counts} and set(
            output_counts.values()
        ) == {2}
    else:
        assert (
            output_counts <= input_counts
            and output_counts[None, short_text] == 2
            and set(output_counts.values()) == {2}
        )
