"""Test language model counts against brute force, and the network against its mathematical definition."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm.lm_scoring import (
    document_log_probabilities,
    fit_language_model,
    score_texts,
    compute_token_keys,
)
from shelfwatch.llm.log_bilinear import LogBilinear, Trainer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df_with_duplicates_and_conflicts,
    documents,
    generate_text,
    table,
    split_words,
)
from tests.support import data_dir


def _tokenize(text):
    return [*split_words(text, lower=True), None]


def _score_outcomes(model, prev1, prev2):
    """Score every outcome given the previous two symbols, most recent first."""
    width = model.parameters.shape[1]
    targets, prev1_weights, prev2_weights, embeddings = np.split(
        model.parameters, len(model.unigram) + width * np.arange(3)
    )
    return targets @ np.append(
        (embeddings[prev1] @ prev1_weights + embeddings[prev2] @ prev2_weights)[:-1], 1
    )


def test_contrastive_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    base_model = LogBilinear.untrained(np.full(4, 1 / 4), width=4, classes=2)
    model = replace(
        base_model, parameters=rng.normal(0, 0.5, base_model.parameters.shape)
    )
    ngrams = np.dstack(
        [rng.integers(0, 5, (2, 6, 2)), rng.integers(0, 2, (2, 6)) + [[0], [2]]]
    )
    weights = np.array([[1.0] * 6, [1, 1, 1, 1, 0, 0]])
    noise = np.array([[4, 5, 5, 0, 1, 1], [4, 4, 5, 2, 2, 3]])

    def compute_loss(parameters):
        total = 0
        for i, j in zip(*np.nonzero(weights)):
            prev1, prev2, target = ngrams[i, j]
            logits = _score_outcomes(
                replace(model, parameters=parameters), prev1, prev2
            ) - math.log(3)
            total += (
                np.logaddexp(0, -logits[[target, 4 + i]]).sum()
                + np.logaddexp(0, logits[noise[i]]).sum()
            )
        return total

    steps = 1e-5 * np.eye(model.parameters.size).reshape(-1, *model.parameters.shape)
    numerical_gradient = [
        (compute_loss(model.parameters + step) - compute_loss(model.parameters - step))
        / 2e-5
        for step in steps
    ]
    (rows, row_gradients), gradient = model.contrastive_gradient(
        ngrams, weights, noise
    ), np.zeros_like(model.parameters)
    gradient[rows] = row_gradients
    assert np.allclose(gradient.ravel(), numerical_gradient, atol=1e-5)


def test_contrastive_training_learns_both_context_positions_and_stays_normalised():
    contexts = np.random.default_rng(0).integers(0, 8, (200_000, 2))
    ngrams = np.column_stack([contexts, contexts[:, 0] % 2 + 2 * (contexts[:, 1] % 4)])
    trainer = Trainer(
        LogBilinear.untrained(np.full(8, 1 / 8), width=8, classes=2), seed=0
    )
    for _ in range(4):
        trainer.learn(ngrams)
    assert np.exp(trainer.model.log_probabilities(ngrams[:500]).mean()) > 0.9
    all_ngrams = np.indices((8, 8, 8)).reshape(3, -1).T
    assert np.allclose(
        np.exp(trainer.model.log_probabilities(all_ngrams)).reshape(64, 8).sum(axis=1),
        1,
        atol=1e-4,
    )


@pytest.mark.parametrize("broadcast_words", [20, 1_000_000])
def test_counts_are_exact_whether_broadcast_or_joined(spark, broadcast_words):
    rng = random.Random(7)
    train_texts = [generate_text(rng, 60, "abAB") for _ in range(30)] + EDGE_CASE_TEXTS[
        :7
    ]
    texts = [generate_text(rng, 40, "abc") for _ in range(10)] + EDGE_CASE_TEXTS
    model = fit_language_model(
        documents(spark, train_texts),
        modelled_words=10,
        broadcast_words=broadcast_words,
    )
    assert len(model.lexicon.value.keys) <= broadcast_words
    counts = Counter(token for text in train_texts for token in _tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    rows = score_texts(
        create_df_with_duplicates_and_conflicts(
            documents(spark, texts), "score", "row", "key"
        ),
        model,
    ).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        token_counts = [counts[token] for token in _tokenize(texts[row.doc_id])]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 0.1) / smoothed_total) for count in token_counts),
            rel=1e-9,
        )
        assert -math.inf < row.score < 0


def test_large_vocabulary_model_distinguishes_words_and_stays_normalised(spark):
    # The synthetic word pairs share a suffix and are less frequent than 600 other words.
    common_text = " ".join(f"common{i}x" for i in range(600))
    pairs, mismatched = (
        [f"left{i}x right{(i + shift) % 40}x" for i in range(40)] for shift in (0, 7)
    )
    model = fit_language_model(
        documents(spark, [common_text] * 201 + pairs * 200), epochs=2
    )
    lexicon = model.lexicon.value
    network = model.network.value
    assert lexicon.counts[: lexicon.modelled].sum() >= 0.95 * model.tokens
    scores = np.array(
        [
            row.score
            for row in sorted(
                score_texts(documents(spark, pairs + mismatched), model).collect()
            )
        ]
    )
    assert np.mean(scores[:40] > scores[40:] + 0.01) > 0.9

    symbols = lexicon.symbols
    for context in (symbols[[0, 300]], symbols[[-1, -2]]):
        ngrams = np.column_stack([np.tile(context, (len(symbols), 1)), symbols])
        assert np.exp(network.log_probabilities(ngrams)).sum() == pytest.approx(
            1, abs=1e-4
        )


def test_empty_training_set(spark):
    model = fit_language_model(documents(spark, []))
    row = score_texts(documents(spark, ["two words"]), model).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        3,
        0,
        0,
        pytest.approx(0),
    )
    assert score_texts(documents(spark, []), model).collect() == []
    assert (
        model.network.value.parameters.shape
        == LogBilinear.untrained(np.ones(16_384), 16).parameters.shape
    )


def test_scores_match_per_token_reference_regardless_of_partitioning(spark):
    rng = random.Random(8)
    texts = [generate_text(rng, 80, rng.choice(["abc", "xyz"])) for _ in range(150)]
    model, multi_partition_model = (
        fit_language_model(
            documents(spark, texts).repartition(num_partitions),
            modelled_words=50,
            shard_tokens=4000,
        )
        for num_partitions in (1, 32)
    )
    lexicon = model.lexicon.value
    network = model.network.value
    assert np.allclose(
        network.parameters, multi_partition_model.network.value.parameters, atol=1e-6
    )

    counts = Counter(token for text in texts for token in _tokenize(text))
    eval_texts = [texts[0], "Unseen abc words", None]
    for row in score_texts(documents(spark, eval_texts), model).collect():
        symbols = lexicon.look_up(
            compute_token_keys(pa.array([eval_texts[row.doc_id] or ""]))
        )[1].values.tolist()
        padded_symbols = [network.room] * 2 + symbols
        expected = 0
        for token, symbol, prev1, prev2 in zip(
            _tokenize(eval_texts[row.doc_id]),
            symbols,
            padded_symbols[1:],
            padded_symbols,
        ):
            scores = _score_outcomes(network, prev1, prev2)
            weights = network.unigram * np.exp(scores)
            class_id = int(network.classes[symbol])
            class_prob = (
                weights[network.room + class_id] / weights[network.room :].sum()
            )
            symbol_prob = (
                weights[symbol]
                / weights[network.bounds[class_id] : network.bounds[class_id + 1]].sum()
            )
            expected += math.log10(
                class_prob
                * symbol_prob
                * (counts[token] + 0.1)
                / lexicon.masses[symbol]
            )
        assert row.score == pytest.approx(expected, rel=1e-5)


def test_network_outperforms_unigram_baseline_on_held_out_documents(spark):
    rows_by_id = collect_by_id(document_log_probabilities(spark, data_dir("sf0.01")))
    docs = table("documents", "sf0.01")
    train_texts = {
        row["doc_id"]: row["text"]
        for row in docs
        if crc32(str(row["doc_id"]).encode()) % 10
    }
    assert {
        doc_id for doc_id, row in rows_by_id.items() if not row.held_out
    } == train_texts.keys()
    assert {row.train_tokens for row in rows_by_id.values()} == {
        sum(len(_tokenize(text)) for text in train_texts.values())
    }
    held_out = [row for row in rows_by_id.values() if row.held_out]
    assert (
        len(held_out) > 50
        and np.mean([row.score > row.base_score for row in held_out]) > 0.95
    )
