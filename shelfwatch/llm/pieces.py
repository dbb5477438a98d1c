"""SentencePiece encoding with source offsets, and decoding.

This module normalizes text with the model's precompiled character map, tracking the source offset of
every normalized byte. The sentencepiece library only segments the normalized words. Each piece's
position in the normalized text is then mapped back to a span of the original bytes.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)

from shelfwatch.llm.batches import ColumnDict, with_batch_columns
from shelfwatch.llm.frames import read_table, resolve_tokenizer_path
from shelfwatch.llm.normalizer import MARKER, CharacterMap, Normalizer
from shelfwatch.llm.ragged import Ragged, Words
from shelfwatch.llm.word_cache import WordCache

DEFAULT_MODEL = "piece_bpe_32k.model"


def _split_at_space_markers(texts: Ragged) -> Words:
    """Split normalized texts before each run of space markers."""
    data = texts.values
    markers = np.flatnonzero(
        (data[:-2] == MARKER[0]) & (data[1:-1] == MARKER[1]) & (data[2:] == MARKER[2])
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[markers] = True
    is_boundary[markers + len(MARKER)] = False
    is_boundary[texts.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words(texts, boundaries[:-1], boundaries[1:])


class PieceCodec:
    """Batch encoder and decoder for a SentencePiece model."""

    def __init__(self, serialized: bytes):
        model = ModelProto.FromString(serialized)
        spec = model.normalizer_spec
        trainer_spec = model.trainer_spec
        has_user_symbols = any(
            piece.type == piece.USER_DEFINED for piece in model.pieces
        )
        if trainer_spec.treat_whitespace_as_suffix or (
            has_user_symbols and spec.precompiled_charsmap
        ):
            raise ValueError(
                "models with space suffixes, or with symbols exempt from the character map, do not align"
            )
        char_map = (
            CharacterMap(spec.precompiled_charsmap)
            if spec.precompiled_charsmap
            else None
        )
        self.normalize = Normalizer(
            char_map,
            spec.add_dummy_prefix,
            spec.remove_extra_whitespaces,
            spec.escape_whitespaces,
        )
        self.library = SentencePieceProcessor(model_proto=serialized)
        spec.CopyFrom(
            NormalizerSpec(
                add_dummy_prefix=False,
                remove_extra_whitespaces=False,
                escape_whitespaces=False,
            )
        )
        self._segmenter = SentencePieceProcessor(model_proto=model.SerializeToString())
        self._widths = np.array(
            [1 if p.type == p.BYTE else len(p.piece.encode()) for p in model.pieces]
        )
        spans_words = any("▁" in piece.piece.lstrip("▁") for piece in model.pieces)
        can_cache_words = (
            trainer_spec.model_type == TrainerSpec.BPE
            and trainer_spec.byte_fallback
            and not spans_words
        )
        self._cache = WordCache(self._ids) if can_cache_words else None

    def _ids(self, strings: list[bytes]) -> Ragged:
        return Ragged.of_sequences(
            self._segmenter.encode(strings, num_threads=1), np.int32
        )

    def _segmented(self, normalized: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return each text's token ids and each token's width in normalized bytes. Unknown pieces vary in width."""
        if self._cache is not None:
            ids = self._cache.encoded(_split_at_space_markers(normalized))
            return ids, self._widths.take(ids.values)
        strings = [text.tobytes() for text in normalized]
        ids = self._ids(strings)
        piece_lists = (
            self._segmenter.encode(text.decode(), out_type=str) for text in strings
        )
        piece_widths = np.array(
            [len(piece.encode()) for pieces in piece_lists for piece in pieces],
            np.int64,
        )
        return ids, np.where(
            ids.values == self.library.unk_id(), piece_widths, self._widths[ids.values]
        )

    def encode(self, source: Ragged, add_end: bool) -> tuple[Ragged, Ragged, Ragged]:
        """Return each text's token ids, with their start and end byte offsets in that text."""
        aligned = self.normalize(source)
        ids, widths = self._segmented(aligned.texts)
        text_starts = source.bounds[:-1].astype(np.int32)
        has_tokens = ids.lengths > 0
        begins = aligned.origins.take(np.cumsum(widths) - widths) - np.repeat(
            text_starts, ids.lengths
        )
        ends = np.roll(begins, -1)
        ends[ids.bounds[1:][has_tokens] - 1] = (aligned.end_origins - text_starts)[
            has_tokens
        ]
        if not add_end:
            return ids, Ragged(begins, ids.bounds), Ragged(ends, ids.bounds)
        columns = (
            (ids.values, self.library.eos_id()),
            (begins, source.lengths),
            (ends, source.lengths),
        )
        return tuple(
            Ragged.of_lengths(np.insert(col, ids.bounds[1:], eos), ids.lengths + 1)
            for col, eos in columns
        )

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each sequence to text. Out-of-vocabulary ids decode as the unknown piece."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self._widths))
        valid_ids = Ragged(
            np.where(in_vocab, ids.values, self.library.unk_id()).astype(np.int32),
            ids.bounds,
        )
        return [
            self.library.decode(sequence) if len(sequence) else ""
            for sequence in valid_ids
        ]


@lru_cache(maxsize=1)
def _get_codec(serialized: bytes) -> PieceCodec:
    """Return the worker process's shared codec, so that its word cache is reused across tasks."""
    return PieceCodec(serialized)


def encode_pieces(
    docs: DataFrame,
    model_file: str | Path,
    add_end: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each full ``text`` to the same token ids as the sentencepiece library, without a shuffle.

    Adds the array columns ``ids``, ``begins`` and ``ends``; the last two give each piece's UTF-8 byte
    span in the text, end exclusive. When several pieces share a character, the last gets its span and
    the others get an empty span, as does the EOS token. With ``round_trip``, also adds ``decoded``, the
    text decoded from the ids. A null text is treated as empty and produces only the EOS token.
    """
    serialized = Path(model_file).read_bytes()
    if PieceCodec(serialized).library.eos_id() < 0 and add_end:
        raise ValueError(f"{model_file} has no end id")

    def encode_batch(batch: pa.RecordBatch) -> ColumnDict:
        codec = _get_codec(serialized)
        ids, begins, ends = codec.encode(Ragged.of_bytes(batch["text"]), add_end)
        columns = {
            "ids": ids.to_lists(),
            "begins": begins.to_lists(),
            "ends": ends.to_lists(),
        }
        return columns | {"decoded": codec.decode(ids)} if round_trip else columns

    schema = "ids array<int>, begins array<int>, ends array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return with_batch_columns(docs, ["text"], encode_batch, schema)


def decode_pieces(df: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null arrays are treated as empty, and null ids as the unknown piece."""
    serialized = Path(model_file).read_bytes()

    def decode_batch(batch: pa.RecordBatch) -> ColumnDict:
        return {"decoded": _get_codec(serialized).decode(Ragged.of_lists(batch["ids"]))}

    return with_batch_columns(df, ["ids"], decode_batch, "decoded string")


def document_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(
        docs, resolve_tokenizer_path(DEFAULT_MODEL, tokenizer_dir), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(
            F.try_element_at("ends", F.lit(-2)) - F.col("begins")[0], F.lit(0)
        ).alias("spanned_bytes"),
    )
