"""Byte-level BPE: encode text to token ids using a rank file, and decode ids to bytes, without a shuffle.

A regex splits each text into pre-tokens. Most are repeats and are served from a fixed-size cache.
Cache misses are merged using a :class:`RankQueue`, so a million-byte pre-token costs no more per
byte than an ordinary word.
"""

from __future__ import annotations

from base64 import b64decode
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.batches import ColumnDict, with_batch_columns
from shelfwatch.llm.frames import read_table, resolve_tokenizer_path
from shelfwatch.llm.pretokens import SPLIT_PATTERN, Splitter, get_splitter
from shelfwatch.llm.ragged import Ragged, concat_ranges
from shelfwatch.llm.rank_queue import PairMerger
from shelfwatch.llm.word_cache import WordCache

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

_TOKEN_ID_DTYPE = np.dtype("<u4")
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse and validate a rank file with one Base64-encoded token and its rank per line."""
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.strip().splitlines())
    }
    if any(bytes([byte]) not in ranks for byte in range(256)) or len(
        set(ranks.values())
    ) < len(ranks):
        raise ValueError(
            "a byte-level vocabulary needs all 256 single bytes, and a rank of its own for each token"
        )
    return ranks


class ByteCodec:
    """Byte-level BPE encoder and decoder. A token's rank is also its id."""

    def __init__(self, ranks: dict[bytes, int], split: Splitter | None = None):
        self._ranks = ranks
        self._merged = PairMerger(ranks)
        self._split = split or get_splitter()
        self._cache = WordCache(self._ids, slot_bits=21, room=1 << 23)
        id_to_token = [_REPLACEMENT_BYTES] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            id_to_token[rank] = token
        self._spellings = Ragged.of_bytes(pa.array(id_to_token))

    def _ids(self, pretokens: list[bytes]) -> Ragged:
        """Encode pre-tokens. An exact vocabulary match is a single token, even if merges would not produce it."""
        vocab_ids = np.array(
            [self._ranks.get(pretoken, -1) for pretoken in pretokens], np.int32
        )
        merged = self._merged(
            [pretokens[i] for i in np.flatnonzero(vocab_ids < 0).tolist()]
        )
        lengths = np.ones(len(vocab_ids), np.int64)
        lengths[vocab_ids < 0] = merged.lengths
        ids = np.repeat(vocab_ids, lengths)
        ids[ids < 0] = merged.values
        return Ragged.of_lengths(ids, lengths)

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each text to token ids."""
        ids = self._cache.encoded(self._split(texts))
        return Ragged(ids.values.astype(_TOKEN_ID_DTYPE), ids.bounds)

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each sequence of token ids to bytes."""
        clipped_ids = np.minimum(ids.values, len(self._spellings) - 1)
        starts = self._spellings.bounds.take(clipped_ids)
        lengths = self._spellings.lengths.take(clipped_ids)
        token_bytes = Ragged.of_lengths(
            self._spellings.values.take(concat_ranges(starts, lengths)), lengths
        )
        return Ragged(token_bytes.values, token_bytes.bounds[ids.bounds])


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes, split: Splitter) -> ByteCodec:
    """Return one codec per worker process, so that its pre-token cache is reused across tasks."""
    return ByteCodec(parse_ranks(rank_file), split)


def _load_validated_ranks(ranks: str | Path) -> bytes:
    parse_ranks(rank_file := Path(ranks).read_bytes())
    return rank_file


def encode_bytes(
    docs_df: DataFrame,
    ranks: str | Path,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each ``text`` in full, producing the same ids as tiktoken without special tokens.

    Adds ``n_tokens`` and ``ids``, packed as little-endian unsigned 32-bit integers. With ``round_trip``,
    also adds ``decoded``, the ids decoded back to bytes. Among pairs of equal rank, the leftmost is merged
    first. Null text is treated as empty and produces no ids; invalid UTF-8 is replaced with U+FFFD.

    Args:
        pattern: Pre-tokenization regex. Matches are encoded separately, and unmatched text is skipped. The
            default uses tiktoken's letter and digit classes; other patterns use those of the ``regex`` package.
    """
    rank_file = _load_validated_ranks(ranks)
    split = get_splitter(pattern)

    def encode_batch(batch: pa.RecordBatch) -> ColumnDict:
        codec = _get_codec(rank_file, split)
        ids = codec.encode(Ragged.of_bytes(batch["text"]))
        columns = {"n_tokens": ids.lengths, "ids": ids.to_binaries()}
        return (
            columns | {"decoded": codec.decode(ids).to_binaries()}
            if round_trip
            else columns
        )

    return with_batch_columns(
        docs_df,
        ["text"],
        encode_batch,
        "n_tokens long, ids binary" + ", decoded binary" * round_trip,
    )


def decode_bytes(df: DataFrame, ranks: str | Path) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. A slice of a text's ids may start or end mid-character.

    Null ``ids`` are treated as empty. Out-of-vocabulary ids decode to U+FFFD, and a truncated last id is ignored.
    """
    rank_file = _load_validated_ranks(ranks)
    split = get_splitter()

    def decode_batch(batch: pa.RecordBatch) -> ColumnDict:
        packed = Ragged.of_bytes(batch["ids"])
        ids = Ragged(
            packed.values.view(_TOKEN_ID_DTYPE),
            packed.bounds // _TOKEN_ID_DTYPE.itemsize,
        )
        return {"decoded": _get_codec(rank_file, split).decode(ids).to_binaries()}

    complete_ids = F.substring(
        "ids", 1, F.length("ids") - F.length("ids") % _TOKEN_ID_DTYPE.itemsize
    )
    return with_batch_columns(
        df, [complete_ids.alias("ids")], decode_batch, "decoded binary"
    )


def document_byte_pair_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's byte-level BPE token count and SHA-256 digests of its ids and decoded bytes."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_bytes(
        docs_df,
        resolve_tokenizer_path(DEFAULT_RANKS_FILE, tokenizer_dir),
        round_trip=True,
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
