"""Language identification with error-correcting output codes.

Each language has a codeword. Each bit splits the languages into two groups and has a binary classifier
over hashed byte n-grams. A text is assigned the language whose codeword is nearest to the classifiers'
outputs by loss-weighted decoding (Escalera, Pujol and Radeva, "On the Decoding Process in Ternary
Error-Correcting Output Codes", 2010), which tolerates a few misclassified bits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.batches import ColumnDict, with_batch_columns
from shelfwatch.llm.frames import fold, read_table
from shelfwatch.llm.linear import LinearModel, fit_logistic
from shelfwatch.llm.ragged import (
    Ragged,
    bucket_counts,
    byte_ngrams,
    binaries_to_matrix,
    sqrt_normalize,
)
from shelfwatch.operators.skew import lookup
from shelfwatch.sources.scratch import stored

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_NGRAM_ORDERS = (1, 2, 3)
_FEATURE_BITS = 12
_EXCERPT_CHARS = (6, 60)


def generate_codewords(num_classes: int) -> np.ndarray:
    """Return a +1/-1 codeword per class: an exhaustive code for up to six classes, else the best of 100 random codes."""
    if num_classes <= 6:
        splits = np.arange(1, 2 ** (num_classes - 1))
        return np.where(splits >> np.arange(num_classes)[:, None] & 1, 1, -1)
    rng = np.random.default_rng(0)
    balanced_splits = np.tile(
        np.resize([1, -1], num_classes)[:, None], math.ceil(10 * math.log2(num_classes))
    )
    candidate_codes = (rng.permuted(balanced_splits, axis=0) for _ in range(100))
    return min(
        candidate_codes,
        key=lambda code: (code @ code.T)[np.triu_indices(num_classes, 1)].max(),
    )


def build_ngram_profiles(texts: pa.Array) -> np.ndarray:
    """Return a unit vector of hashed lowercase n-grams per text. Runs of ASCII non-letters collapse to one space."""
    lowercased = Ragged.of_bytes(
        pc.utf8_lower(
            pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
        )
    )
    is_letter = (lowercased.values >= 0x80) | (
        lowercased.values - np.uint8(ord("a")) < 26
    )
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[lowercased.bounds[:-1][lowercased.lengths > 0]] = True
    normalized = Ragged(
        np.maximum(lowercased.values * is_letter, ord(" ")), lowercased.bounds
    ).where(keep_mask)
    max_order_ngrams = byte_ngrams(normalized, max(_NGRAM_ORDERS))
    ngrams_by_order = (
        Ragged(max_order_ngrams >> 8 * (max(_NGRAM_ORDERS) - order), normalized.bounds)
        for order in _NGRAM_ORDERS
    )
    return sqrt_normalize(
        sum(bucket_counts(ngrams, _FEATURE_BITS) for ngrams in ngrams_by_order)
    )


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted model: language labels, their codewords, and one binary classifier per bit.

    ``trust`` holds the decoding weight of each bit for each language, based on its training accuracy on that language.
    """

    languages: np.ndarray
    code: np.ndarray | None = None
    bits: LinearModel | None = None
    trust: np.ndarray | None = None

    def losses(self, log_odds: np.ndarray) -> np.ndarray:
        """Return the weighted exponential loss of each text's bit predictions against each language's codeword."""
        positive_loss = np.exp(-np.clip(log_odds, -60, 60).astype(np.float64) / 2)
        return (
            positive_loss @ (self.trust * (self.code > 0)).T
            + (1 / positive_loss) @ (self.trust * (self.code < 0)).T
        )

    def closeness(self, texts: pa.Array) -> np.ndarray:
        """Return each text's per-language scores, inversely proportional to the losses and normalized to sum to 1."""
        if self.bits is None:
            return np.ones((len(texts), len(self.languages)))
        inverse_losses = 1 / self.losses(
            self.bits.log_odds(build_ngram_profiles(texts))
        )
        return inverse_losses / inverse_losses.sum(axis=1, keepdims=True)


def _sample_balanced(labelled_docs: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by hash, roughly balanced across languages. Rare languages keep all their rows."""
    language_counts = stored(labelled_docs.groupBy("lang").count())
    rows_per_language = max_rows / max(1, language_counts.count())
    approx_rank = F.col("count") * (F.xxhash64("doc_id", "lang") / 2.0**64 + 0.5)
    ranked_docs = lookup(labelled_docs, language_counts, ["lang"], "inner").withColumn(
        "place", approx_rank
    )
    return (
        ranked_docs.where(F.col("place") <= rows_per_language)
        .orderBy("place", "doc_id")
        .limit(max_rows)
    )


def fit_language_classifier(
    docs: DataFrame, max_examples: int = 3000
) -> LanguageClassifier:
    """Fit a classifier on the ``text`` and ``lang`` of up to ``max_examples`` documents, sampled by ``doc_id`` hash.

    Each document contributes its full text and a short excerpt, so the model also handles short texts.
    Documents with a null language or no letters are ignored.
    """
    labelled_docs = docs.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    min_chars, max_chars = _EXCERPT_CHARS
    doc_hash = F.xxhash64("doc_id")
    excerpt = F.col("text").substr(
        F.pmod(doc_hash, F.length("text")),
        min_chars + F.pmod(doc_hash, max_chars - min_chars),
    )
    examples = _sample_balanced(labelled_docs, max_examples).select(
        "lang", F.explode(F.array("text", excerpt)).alias("text")
    )

    def extract_features(batch: pa.RecordBatch) -> ColumnDict:
        return {
            "profile": Ragged.of_rows(
                build_ngram_profiles(batch["text"]).astype(np.float16)
            ).to_binaries()
        }

    training_data = (
        with_batch_columns(examples, ["text"], extract_features, "profile binary")
        .select("lang", "profile")
        .toArrow()
    )
    languages, labels = np.unique(training_data["lang"].to_numpy(), return_inverse=True)
    if len(languages) < 2:
        return LanguageClassifier(languages)
    codewords = generate_codewords(len(languages))
    features = binaries_to_matrix(
        training_data["profile"], np.float16, 1 << _FEATURE_BITS
    )
    bit_classifiers = fit_logistic(
        features, codewords[labels] > 0, penalty=0.05, steps=40
    )
    is_correct = bit_classifiers.log_odds(features) * codewords[labels] > 0
    correct_counts = 1 + np.array(
        [is_correct[labels == label].sum(axis=0) for label in range(len(languages))]
    )
    return LanguageClassifier(
        languages,
        codewords,
        bit_classifiers,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame, model: LanguageClassifier, ambiguity_ratio: float = 2.0
) -> DataFrame:
    """Predict each document's language from its full ``text``, without a shuffle.

    Adds ``lang_pred``, its ``score`` from 0 to 1, ``runner_up``, and ``ambiguous``, which is true when the
    runner-up's loss is within ``ambiguity_ratio`` times the lowest loss. Ties go to the language that
    sorts first. Texts that are null or contain no letters are labelled ``und`` with score 0 and flagged
    as ambiguous, as are all texts if the model has no languages.
    """

    def predict_batch(batch: pa.RecordBatch) -> ColumnDict:
        has_letter = (
            pc.match_substring_regex(batch["text"], _LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        # Prepend two zero columns so the prediction and runner-up fall back to "und" when they have no positive score.
        labels = np.array([UNDETERMINED, UNDETERMINED, *model.languages], object)
        scores = np.pad(
            model.closeness(batch["text"]) * has_letter[:, None], ((0, 0), (2, 0))
        )
        top_two = np.argsort(-scores, axis=1, kind="stable")[:, :2]
        top_score, runner_up_score = np.take_along_axis(scores, top_two, axis=1).T
        return {
            "lang_pred": labels[top_two[:, 0]],
            "score": top_score,
            "runner_up": labels[top_two[:, 1]],
            "ambiguous": top_score <= ambiguity_ratio * runner_up_score,
        }

    return with_batch_columns(
        docs,
        ["text"],
        predict_batch,
        "lang_pred string, score double, runner_up string, ambiguous boolean",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third of them from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (fold(3) == 1).alias("held_out")
    )
    model = fit_language_classifier(docs.where("NOT held_out"))
    return identify_languages(docs.drop("lang"), model).drop("text")
