"""Score texts with a log-bilinear neural language model over the full corpus vocabulary.

Each text is tokenized into ASCII-lowercased words followed by an end token. Every word maps to one of
a fixed number of *symbols*, so the network size is independent of the corpus. The most frequent words
get dedicated symbols. All others are bucketed by a hash of their *suffix*, which captures language,
inflection and punctuation. A word's probability within its symbol comes from exact corpus counts.
These are stored for every word, so the counts table does grow with the corpus.

Each word is identified by a 64-bit key: the word hash with its lowest bits replaced by the suffix hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.batches import (
    ColumnDict,
    BatchIterator,
    repartition_by_index,
    map_slices,
    with_batch_columns,
)
from shelfwatch.llm.frames import fold, read_table, checkpoint_df
from shelfwatch.llm.log_bilinear import CONTEXT_SIZE, LogBilinear, Trainer
from shelfwatch.llm.ragged import Ragged, Words
from shelfwatch.operators.skew import lookup

SMOOTHING = 0.1

_ENDING_BYTES, _ENDING_BITS = 3, 12
_NUM_SUFFIXES = 1 << _ENDING_BITS
_END_TOKEN_KEY = 0
_SYMBOL_DTYPE = np.uint16
_TOKENS_PER_PARTIAL_COUNT = 1 << 22
_SHUFFLE_CHUNK_BYTES = 1 << 20


def compute_token_keys(texts: pa.Array) -> Ragged:
    """Tokenize each text and return its word keys, followed by the end token key."""
    words = Words.of(Ragged.of_bytes(pc.ascii_lower(texts)))
    suffix_bytes = np.zeros(len(words.ends), np.uint32)
    for offset in range(_ENDING_BYTES):
        suffix_bytes = suffix_bytes << 8 | words.texts.values.take(
            np.maximum(words.ends - 1 - offset, words.starts)
        )
    suffix_hashes = suffix_bytes * np.uint32(0x9E3779B1) >> 32 - _ENDING_BITS
    keys = words.hashes().values.view(np.int64) & -_NUM_SUFFIXES | suffix_hashes
    return Ragged(
        np.insert(keys, words.bounds[1:], _END_TOKEN_KEY),
        words.bounds + np.arange(len(words.bounds)),
    )


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of each token ``key``. Tasks pre-aggregate millions of tokens before the shuffle."""

    def count_keys(buffer: list[np.ndarray]) -> ColumnDict:
        return dict(
            zip(("key", "count"), np.unique(np.concatenate(buffer), return_counts=True))
        )

    def count_partition(batches: BatchIterator) -> Iterator[ColumnDict]:
        buffer = []
        for batch in batches:
            buffer.append(compute_token_keys(batch["text"]).values)
            if sum(map(len, buffer)) >= _TOKENS_PER_PARTIAL_COUNT:
                yield count_keys(buffer)
                buffer = []
        if buffer:
            yield count_keys(buffer)

    partial_counts = map_slices(
        docs.select("text"), count_partition, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class Lexicon:
    """The most frequent tokens by descending count, and the ``symbols`` for each suffix bucket and modelled token.

    A symbol's mass is the sum of its words' smoothed counts. Each suffix bucket also reserves mass for one unseen word.
    """

    keys: pd.Index
    counts: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray

    @property
    def modelled(self) -> int:
        """The number of most frequent tokens that have dedicated symbols."""
        return len(self.symbols) - _NUM_SUFFIXES

    def look_up(self, tokens: Ragged) -> tuple[np.ndarray, Ragged]:
        """Return each token's index in ``keys`` (-1 if missing) and each text's symbols."""
        indices = self.keys.get_indexer(tokens.values)
        is_modelled = (indices >= 0) & (indices < self.modelled)
        symbols = self.symbols.take(
            np.where(
                is_modelled, _NUM_SUFFIXES + indices, tokens.values & _NUM_SUFFIXES - 1
            )
        )
        return indices, Ragged(symbols, tokens.bounds)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the full token counts, plus a broadcast lexicon and network of bounded size.

    ``tokens`` is the total number of training tokens and ``types`` is the number of distinct ones.
    """

    counts: DataFrame
    tokens: int
    types: int
    lexicon: Broadcast[Lexicon]
    network: Broadcast[LogBilinear]


def _pad_with_start_symbols(texts: Ragged, start_symbol: int) -> Ragged:
    """Left-pad each text's symbols with ``CONTEXT_SIZE`` copies of ``start_symbol``."""
    values = np.insert(
        texts.values, np.repeat(texts.bounds[:-1], CONTEXT_SIZE), start_symbol
    )
    return Ragged.of_lengths(values, texts.lengths + CONTEXT_SIZE)


def _extract_ngrams(padded: np.ndarray, start_symbol: int) -> np.ndarray:
    return padded.take(
        np.flatnonzero(padded != start_symbol)[:, None]
        - [*range(1, CONTEXT_SIZE + 1), 0]
    )


def _build_lexicon(
    counts: DataFrame, modelled_words: int, broadcast_words: int
) -> tuple[Lexicon, int, int]:
    """Return the lexicon, the total token count and the vocabulary size.

    A log-scale histogram of the counts determines which words to collect to the driver.
    """
    band = F.floor(4 * F.log2("count")).alias("band")
    grouped = counts.groupBy(band, F.pmod("key", _NUM_SUFFIXES).alias("ending"))
    histogram = (
        grouped.agg(F.count("*").alias("types"), F.sum("count").alias("tokens"))
        .toArrow()
        .to_pandas()
    )
    band_sizes = histogram.groupby("band").types.sum()[::-1]
    fits_broadcast = band_sizes.cumsum() <= broadcast_words
    is_required = band_sizes.cumsum() - band_sizes < modelled_words
    frequent = counts.where(
        band.isin(band_sizes.index[fits_broadcast | is_required].tolist())
    )
    if (is_required & ~fits_broadcast).any():
        frequent = frequent.orderBy(F.desc("count"), "key").limit(
            max(modelled_words, int(band_sizes[fits_broadcast].sum()))
        )
    table = frequent.toArrow().sort_by([("count", "descending"), ("key", "ascending")])
    keys = table["key"].to_numpy()
    key_counts = table["count"].to_numpy()

    def sum_unmodelled(
        totals: pd.Series, modelled_weights: np.ndarray | None
    ) -> np.ndarray:
        modelled_totals = np.bincount(
            keys[:modelled_words] % _NUM_SUFFIXES, modelled_weights, _NUM_SUFFIXES
        )
        return np.bincount(histogram.ending, totals, _NUM_SUFFIXES) - modelled_totals

    suffix_masses = sum_unmodelled(
        histogram.tokens, key_counts[:modelled_words]
    ) + SMOOTHING * (sum_unmodelled(histogram.types, None) + 1)
    masses = np.append(suffix_masses, key_counts[:modelled_words] + SMOOTHING)
    order = np.argsort(-masses, kind="stable")
    lexicon = Lexicon(
        pd.Index(keys),
        key_counts,
        np.argsort(order).astype(_SYMBOL_DTYPE),
        masses[order],
    )
    return lexicon, int(histogram.tokens.sum()), int(band_sizes.sum())


def _build_shards(
    sharded_docs: DataFrame,
    shard_ids: range,
    lexicon: Broadcast[Lexicon],
    start_symbol: int,
) -> DataFrame:
    """Encode the given shards' texts as two-byte symbols, partitioned by shard and sorted by the ``lot`` hash."""

    def encode(batch: pa.RecordBatch) -> ColumnDict:
        return {
            "symbols": _pad_with_start_symbols(
                lexicon.value.look_up(compute_token_keys(batch["text"]))[1],
                start_symbol,
            ).to_binaries()
        }

    selected = sharded_docs.where(F.col("shard").between(shard_ids[0], shard_ids[-1]))
    encoded = with_batch_columns(selected, ["text"], encode, "symbols binary").drop(
        "text"
    )
    return repartition_by_index(
        encoded, F.col("shard"), len(shard_ids)
    ).sortWithinPartitions("shard", "lot")


def _train_on_shards(shards: DataFrame, network: Broadcast[LogBilinear]) -> LogBilinear:
    """Train one model replica per shard, then average each parameter row over the replicas that updated it."""

    def train_partition(batches: BatchIterator) -> Iterator[ColumnDict]:
        texts = (
            text
            for batch in batches
            for text in zip(batch["shard"].to_pylist(), batch["symbols"].to_pylist())
        )
        for shard, shard_texts in groupby(texts, itemgetter(0)):
            trainer = Trainer(network.value, seed=shard)
            buffer = bytearray()
            for _, symbols in shard_texts:
                if len(buffer) >= _SHUFFLE_CHUNK_BYTES:
                    trainer.learn(
                        _extract_ngrams(
                            np.frombuffer(buffer, _SYMBOL_DTYPE), network.value.room
                        )
                    )
                    buffer = bytearray()
                buffer += symbols
            trainer.learn(
                _extract_ngrams(
                    np.frombuffer(buffer, _SYMBOL_DTYPE), network.value.room
                )
            )
            delta = trainer.model.parameters - network.value.parameters
            rows = np.flatnonzero(delta.any(axis=1))
            yield {"row": rows, "change": Ragged.of_rows(delta[rows]).to_lists()}

    parameters = network.value.parameters.copy()
    mean_exprs = (
        F.expr(f"sum(change[{dim}]) / count(*) AS mean_{dim}")
        for dim in range(parameters.shape[1])
    )
    mean_deltas = (
        map_slices(shards, train_partition, "row long, change array<float>")
        .groupBy("row")
        .agg(*mean_exprs)
    )
    rows, *columns = checkpoint_df(mean_deltas).toArrow().columns
    parameters[rows.to_numpy()] += np.column_stack(columns)
    return replace(network.value, parameters=parameters)


def fit_language_model(
    docs: DataFrame,
    modelled_words: int = 12_288,
    dimensions: int = 16,
    epochs: int = 1,
    broadcast_words: int = 1_000_000,
    shard_tokens: int = 2_000_000,
) -> LanguageModel:
    """Count all tokens in the ``text`` column, then train the model on them. Null texts are treated as empty.

    Rows are assigned to shards, and ordered within them, by a hash of ``doc_id`` and text. The model is
    therefore independent of the input partitioning, apart from floating-point rounding when averaging.
    The first shard is trained alone as a warm start, which keeps the replicas similar enough to average.

    Args:
        modelled_words: Number of most frequent tokens that get dedicated symbols. Ties are broken by key.
        broadcast_words: Maximum number of token counts to broadcast, raised to ``modelled_words`` if that
            is larger. The remaining counts are looked up with a join.
        shard_tokens: Approximate number of tokens used to train each replica of the network.
    """
    if (max_symbols := _NUM_SUFFIXES + modelled_words) > np.iinfo(_SYMBOL_DTYPE).max:
        raise ValueError(
            f"at most {np.iinfo(_SYMBOL_DTYPE).max - _NUM_SUFFIXES} words can be modelled"
        )
    docs, broadcast = (
        docs.select("doc_id", "text"),
        docs.sparkSession.sparkContext.broadcast,
    )
    counts = checkpoint_df(count_tokens(docs))
    local_lexicon, num_tokens, vocab_size = _build_lexicon(
        counts, modelled_words, broadcast_words
    )
    lexicon = broadcast(local_lexicon)
    network = broadcast(
        LogBilinear.untrained(local_lexicon.masses, dimensions, max_symbols)
    )
    shards = range(max(1, math.ceil(num_tokens / shard_tokens)))
    sharded_docs = docs.selectExpr(
        "text", "xxhash64(doc_id, text) AS lot", f"pmod(lot, {len(shards)}) AS shard"
    )
    for shard_ids in filter(None, [shards[:1], shards[1:]] * epochs):
        network = broadcast(
            _train_on_shards(
                _build_shards(sharded_docs, shard_ids, lexicon, max_symbols), network
            )
        )
    return LanguageModel(counts, num_tokens, vocab_size, lexicon, network)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each ``text`` in full. Columns other than ``doc_id`` and ``text`` are ignored.

    A null text is treated as empty, so it contains only the end token.

    Returns:
        One row per input row, with ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
        ``train_tokens``, ``base_score`` (log10 probability under the smoothed unigram counts) and
        ``score`` (log10 probability under the model).
    """
    broadcasts = model.lexicon, model.network

    def compute_partial_scores(batch: pa.RecordBatch) -> ColumnDict:
        lexicon, network = (broadcast.value for broadcast in broadcasts)
        tokens = compute_token_keys(batch["text"])
        indices, symbols = lexicon.look_up(tokens)
        symbol_log_probs = network.log_probabilities(
            _extract_ngrams(
                _pad_with_start_symbols(symbols, network.room).values, network.room
            )
        )
        matched_indices = Ragged(indices, tokens.bounds).where(indices >= 0)
        return {
            "n_tokens": tokens.lengths,
            "log_counts": matched_indices.sums(
                np.log10(lexicon.counts.take(matched_indices.values) + SMOOTHING)
            ),
            "log_factors": tokens.sums(
                symbol_log_probs / np.log(10)
                - np.log10(lexicon.masses).take(symbols.values)
            ),
            "rare": tokens.where(indices < 0).to_lists(),
        }

    schema = "n_tokens long, log_counts double, log_factors double, rare array<long>"
    scored = with_batch_columns(
        docs.select("doc_id", "text"), ["text"], compute_partial_scores, schema
    ).drop("text")
    scored = checkpoint_df(scored.withColumn("row", F.monotonically_increasing_id()))
    rare_token_stats = (
        lookup(
            scored.select("row", F.explode("rare").alias("key")), model.counts, ["key"]
        )
        .groupBy("row")
        .agg(
            F.count_if(F.isnull("count")).alias("unknown"),
            F.sum(F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias(
                "rare_log_counts"
            ),
        )
    )
    all_log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0))
    log_total = float(np.log10(model.tokens + SMOOTHING * (model.types + 1)))
    return scored.join(rare_token_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (all_log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (all_log_counts + F.col("log_factors")).alias("score"),
    )


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's log probability under a model trained with 10% of the documents held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = fold(10) == 0
    scores = score_texts(docs, fit_language_model(docs.where(~is_held_out)))
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])
