"""Semi-supervised document quality classification using co-training (Blum and Mitchell, 1998).

Two classifiers are trained on different feature views of a page. The *content* view uses words and
character n-grams. The *metadata* view uses only source, language, size, layout and compression
ratio. In each round, each view pseudo-labels the unlabelled documents it is most confident about,
and these are added to the other view's training set. The two calibrated views are then combined.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from zstandard import ZstdCompressor

from shelfwatch.llm.batches import ColumnDict, with_batch_columns
from shelfwatch.llm.frames import read_table
from shelfwatch.llm.linear import LinearModel, fit_logistic, sigmoid
from shelfwatch.llm.ragged import (
    Ragged,
    Words,
    bucket_counts,
    byte_ngrams,
    binaries_to_matrix,
    sqrt_normalize,
)
from shelfwatch.sources.scratch import scratch_scope, stored

_WORD_BITS, _BIGRAM_BITS, _CATEGORY_BITS = 8, 9, 6
_BYTE_CLASSES = (
    b"\n",
    b" ",
    b"0123456789",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b".,",
    b"!\"#$%&'()*+/:;<=>?@[\\]^_`{|}~",
)
_NUM_FOLDS = 3
_MIN_CLASS_FRACTION = 0.1

_log = logging.getLogger(__name__)


def content_features(pages: pa.RecordBatch) -> np.ndarray:
    """Extract hashed word and byte-bigram counts, and the fraction of words that repeat the previous word."""
    words = Words.of(Ragged.of_bytes(pc.ascii_lower(pages["text"]))).hashes()
    texts = Ragged.of_bytes(pages["text"])
    is_repeat = (np.diff(words.values, prepend=np.uint64(0)) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    return np.column_stack(
        [
            sqrt_normalize(bucket_counts(words, _WORD_BITS)),
            sqrt_normalize(
                bucket_counts(Ragged(byte_ngrams(texts, 2), texts.bounds), _BIGRAM_BITS)
            ),
            words.sums(is_repeat) / np.maximum(words.lengths, 1),
        ]
    )


def metadata_features(pages: pa.RecordBatch) -> np.ndarray:
    """Extract hashed source and language, page size, compression ratio and byte-class frequencies."""
    texts = Ragged.of_bytes(pages["text"])
    compress = ZstdCompressor(level=1).compress
    categories = Ragged.of_rows(
        np.column_stack([pages["source_hash"], pages["lang_hash"]])
    )
    byte_freqs = np.array([np.bincount(text, minlength=256) for text in texts]) / (
        1 + texts.lengths[:, None]
    )
    return np.column_stack(
        [
            sqrt_normalize(bucket_counts(categories, _CATEGORY_BITS)) / 10,
            np.log2(1 + texts.lengths) / 32,
            [len(compress(text)) / (1 + len(text)) for text in texts],
            *(
                np.sqrt(byte_freqs[:, list(byte_class)].sum(axis=1))
                for byte_class in _BYTE_CLASSES
            ),
        ]
    )


@dataclass(frozen=True)
class FeatureView:
    """A co-training view of a page: ``width`` features in [0, 1], each quantized to one byte."""

    name: str
    width: int
    extract: Callable[[pa.RecordBatch], np.ndarray]

    def encoded(self, pages: pa.RecordBatch) -> pa.Array:
        """Extract and quantize the features into one binary value per page."""
        return Ragged.of_rows(
            np.rint(255 * np.minimum(self.extract(pages), 1)).astype(np.uint8)
        ).to_binaries()

    def matrix(self, encoded: pa.Array) -> np.ndarray:
        """Dequantize encoded features into a matrix with one row per binary value."""
        return binaries_to_matrix(encoded, np.uint8, self.width) * np.float32(1 / 255)


FEATURE_VIEWS = (
    FeatureView("content", 2**_WORD_BITS + 2**_BIGRAM_BITS + 1, content_features),
    FeatureView(
        "metadata", 2**_CATEGORY_BITS + 2 + len(_BYTE_CLASSES), metadata_features
    ),
)


def _with_page_columns(
    docs_df: DataFrame, func: Callable[[pa.RecordBatch], ColumnDict], schema: str
) -> DataFrame:
    hashes = (
        F.xxhash64(F.lit(name), name).alias(f"{name}_hash")
        for name in ("source", "lang")
    )
    return with_batch_columns(docs_df, ["text", *hashes], func, schema)


@dataclass(frozen=True)
class QualityModel:
    """The prior log-odds of a good document, plus a calibrated classifier and pseudo-label count per view."""

    prior: float
    classifiers: dict[FeatureView, LinearModel]
    pseudo_labels: dict[FeatureView, int]


def _fit_calibrated_classifier(
    view: FeatureView, labelled: pa.Table, pseudo_labelled: pa.Table, prior: float
) -> LinearModel:
    """Fit on true and pseudo-labels, then apply Platt scaling using out-of-fold predictions for the true labels.

    If a class has only one example, it cannot be held out and is included in every fold's training set.
    """
    features = view.matrix(labelled[view.name])
    labels = labelled["good"].to_numpy()
    class_counts = np.bincount(labels, minlength=2)
    if not class_counts.all():
        return LinearModel(np.zeros((view.width, 1), np.float32), np.array([prior]))
    folds = np.argsort(np.argsort(labels, kind="stable")) % _NUM_FOLDS
    models = []
    oof_log_odds = np.zeros((len(labels), 1))
    for holdout_mask in (folds == fold for fold in range(_NUM_FOLDS)):
        train_mask = ~holdout_mask | (class_counts[labels.astype(int)] == 1)
        x_train = np.vstack(
            [features[train_mask], view.matrix(pseudo_labelled[view.name])]
        )
        models.append(
            fit_logistic(
                x_train,
                np.append(labels[train_mask], pseudo_labelled["good"])[:, None],
                penalty=0.01,
                steps=40,
            )
        )
        oof_log_odds[holdout_mask] = models[-1].log_odds(features[holdout_mask])
    smoothed_labels = np.where(
        labels, (class_counts[1] + 1) / (class_counts[1] + 2), 1 / (class_counts[0] + 2)
    )
    calibrator = fit_logistic(oof_log_odds, smoothed_labels[:, None], penalty=0.01)
    weights = np.mean([m.weights for m in models], axis=0)
    bias = np.mean([m.bias for m in models], axis=0)
    return LinearModel(weights @ calibrator.weights, calibrator.log_odds(bias))


def _predict_view_log_odds(
    features_df: DataFrame, classifiers: dict[FeatureView, LinearModel]
) -> DataFrame:
    """Replace each view's feature column with the document's calibrated log-odds for that view."""

    def predict(batch: pa.RecordBatch) -> ColumnDict:
        return {
            view.name: clf.log_odds(view.matrix(batch[view.name]))[:, 0]
            for view, clf in classifiers.items()
        }

    return with_batch_columns(
        features_df,
        [view.name for view in FEATURE_VIEWS],
        predict,
        "content double, metadata double",
    )


def _with_features(docs_df: DataFrame) -> DataFrame:
    def encode_batch(pages: pa.RecordBatch) -> ColumnDict:
        return {view.name: view.encoded(pages) for view in FEATURE_VIEWS}

    return _with_page_columns(docs_df, encode_batch, "content binary, metadata binary")


def _collect_features(examples_df: DataFrame, *keys: str) -> pa.Table:
    """Collect the features of a bounded set of examples to the driver, deduplicated by ``keys``."""
    deduplicated_df = examples_df.groupBy(*keys).agg(
        *(F.min(view.name).alias(view.name) for view in FEATURE_VIEWS)
    )
    return deduplicated_df.toArrow().sort_by("doc_id")


def _sample_labelled(
    docs_df: DataFrame, ground_truth_df: DataFrame, sample_size: int
) -> pa.Table:
    pages_df = docs_df.select("doc_id", "text", "source", "lang")
    sample_df = (
        ground_truth_df.join(pages_df, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_size)
    )
    return _collect_features(
        _with_features(pages_df.join(F.broadcast(sample_df), "doc_id")),
        "doc_id",
        "good",
    )


def _allocate_class_quotas(total: int, good_fraction: float) -> dict[bool, int]:
    """Split a round's pseudo-label budget by class proportion, reserving a minimum for the minority class."""
    min_quota = math.ceil(_MIN_CLASS_FRACTION * total)
    good_quota = min(max(int(total * good_fraction), min_quota), total - min_quota)
    return {True: good_quota, False: total - good_quota}


def _select_most_confident(
    log_odds_df: DataFrame,
    teacher: FeatureView,
    quotas: dict[bool, int],
    min_confidence: float,
) -> DataFrame:
    """Select the ``teacher`` view's most confident documents for each class, deduplicated by ``text_key``."""

    def select_for_class(label: bool) -> DataFrame:
        margin = F.col(teacher.name) * (1 if label else -1)
        confident_df = log_odds_df.where(
            margin >= np.log(min_confidence / (1 - min_confidence))
        )
        distinct_df = confident_df.groupBy("text_key").agg(
            F.min(F.struct((-margin).alias("doubt"), "doc_id")).alias("best")
        )
        return (
            distinct_df.orderBy("best")
            .limit(quotas[label])
            .select("best.doc_id", "text_key", F.lit(label).alias("good"))
        )

    return (
        select_for_class(True)
        .union(select_for_class(False))
        .withColumn("teacher", F.lit(teacher.name))
    )


def cotrain(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_labelled: int = 8000,
    exchanges: int = 3,
    per_exchange: int = 500,
    min_confidence: float = 0.95,
    labelled_docs: DataFrame | None = None,
) -> QualityModel:
    """Train on documents (``doc_id``, ``text``, ``source``, ``lang``) and labels (``doc_id``, ``quality`` 0 or 1).

    Null labels and labels with no matching document are ignored; conflicting labels resolve to the minimum.
    If either class has no labels, no classifier can be fitted: a warning is logged, and every document's
    score is the smoothed fraction of good labels, or 0.5 if there are no labels at all.

    Args:
        max_labelled: Maximum number of labelled documents to train on, sampled by hash.
        exchanges: Number of co-training rounds. All unlabelled documents are candidates in every round.
            Documents with identical content features count as one text, which is used in at most one round.
        per_exchange: Maximum number of pseudo-labels per view and round, split by the labels' class proportions.
            Each class gets at least 10% of this budget.
        min_confidence: Minimum calibrated probability for a pseudo-label. Ties are broken by lowest id.
        labelled_docs: Source of the labelled documents, if not ``docs_df``. If ``docs_df`` was filtered upstream,
            pass the unfiltered input, since the filter will have removed most negative examples.
    """
    ground_truth_df = (
        labels_df.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
    )
    labelled = _sample_labelled(
        docs_df if labelled_docs is None else labelled_docs,
        ground_truth_df,
        max_labelled,
    )
    num_bad, num_good = np.bincount(labelled["good"].to_numpy(), minlength=2)
    if not num_bad or not num_good:
        _log.warning(
            "%d good and %d bad labels: all documents will score alike",
            num_good,
            num_bad,
        )
    prior = math.log((num_good + 1) / (num_bad + 1))
    quotas = _allocate_class_quotas(per_exchange, (num_good + 1) / (len(labelled) + 2))

    with scratch_scope():
        encoded_df = _with_features(docs_df.where("doc_id IS NOT NULL"))
        features_df = stored(
            encoded_df.select(
                "doc_id", F.xxhash64("content").alias("text_key"), "content", "metadata"
            )
        )
        pseudo_labelled = dict.fromkeys(FEATURE_VIEWS, labelled.slice(0, 0))
        classifiers = {
            view: _fit_calibrated_classifier(
                view, labelled, pseudo_labelled[view], prior
            )
            for view in FEATURE_VIEWS
        }
        used_keys = pa.table({"text_key": pa.array([], pa.int64())})
        for _ in range(exchanges):
            unused_df = features_df.join(
                F.broadcast(docs_df.sparkSession.createDataFrame(used_keys)),
                "text_key",
                "left_anti",
            )
            log_odds_df = stored(
                _predict_view_log_odds(unused_df, classifiers).join(
                    ground_truth_df, "doc_id", "left_anti"
                )
            )
            selected_df = reduce(
                DataFrame.union,
                (
                    _select_most_confident(log_odds_df, view, quotas, min_confidence)
                    for view in FEATURE_VIEWS
                ),
            )
            new_examples = _collect_features(
                features_df.join(F.broadcast(selected_df), ["doc_id", "text_key"]),
                *selected_df.columns,
            )
            used_keys = pa.concat_tables(
                [used_keys, new_examples.select(["text_key"]).cast(used_keys.schema)]
            )
            for view in FEATURE_VIEWS:
                other_view_examples = new_examples.filter(
                    pc.field("teacher") != view.name
                ).select(labelled.column_names)
                pseudo_labelled[view] = pa.concat_tables(
                    [pseudo_labelled[view], other_view_examples.cast(labelled.schema)]
                )
                classifiers[view] = _fit_calibrated_classifier(
                    view, labelled, pseudo_labelled[view], prior
                )
    return QualityModel(
        prior,
        classifiers,
        {view: len(examples) for view, examples in pseudo_labelled.items()},
    )


def score_quality(
    docs_df: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each document on its full text, without a shuffle.

    Adds ``content_score`` and ``metadata_score`` (each view's probability that the document is good),
    ``score`` (both combined as independent evidence) and ``kept`` (``score >= threshold``).
    Null text is treated as empty, and a null source or language as a separate category.
    """

    def score_batch(pages: pa.RecordBatch) -> ColumnDict:
        log_odds = {
            view: clf.log_odds(view.matrix(view.encoded(pages)))[:, 0]
            for view, clf in model.classifiers.items()
        }
        combined = sigmoid(
            model.prior
            + sum(
                logits.astype(np.float64) - model.prior for logits in log_odds.values()
            )
        )
        scores = {
            f"{view.name}_score": sigmoid(logits.astype(np.float64))
            for view, logits in log_odds.items()
        }
        return scores | {"score": combined, "kept": combined >= threshold}

    return _with_page_columns(
        docs_df,
        score_batch,
        "score double, kept boolean, content_score double, metadata_score double",
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-train a quality model from the labelled documents and predict the probability that each document is good."""
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source", "lang"
    )
    return score_quality(
        docs_df, cotrain(docs_df, read_table(spark, data_dir, "labels"))
    ).drop("text", "source", "lang")
