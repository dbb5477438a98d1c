"""Pack examples into training sequences using vector bin packing.

Each sequence has three capacity limits: tokens, segments and loss tokens. It is filled using the
dot-product heuristic (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011): among the
pending pieces that fit, select the one whose demand has the largest weighted dot product with the
remaining capacity. Each task packs its own partition from a bounded pool, so no tokens are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import lru_cache, partial
from itertools import accumulate, batched, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwatch.llm.batches import ColumnDict, BatchIterator, map_slices
from shelfwatch.llm.frames import read_table, resolve_tokenizer_path
from shelfwatch.llm.ragged import Ragged, Words
from shelfwatch.llm.word_cache import WordCache

DEFAULT_TOKENIZER = "word_bpe_49k.json"
SEQUENCES_PER_PARTITION = 1 << 33

_PROBE_TEXT = b" It's  One,\tor\r\n2 unwieldily words.\x0b\x0c"
_LOWER_CASE_BIT = 0x20
_SLOT_BITS, _CACHED_IDS = 21, 1 << 23
_OUTPUT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "loss_tokens",
    "ids",
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single training sequence."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


class Piece(NamedTuple):
    """A slice of an example's token ids from ``start``. The first ``prompt_tokens`` are excluded from the loss."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray
    prompt_tokens: int

    @property
    def demand(self) -> tuple[int, int, int]:
        """The required capacity, as (tokens, segments, loss tokens)."""
        return len(self.ids), 1, len(self.ids) - self.prompt_tokens

    def fitting_length(self, max_tokens: int, max_loss_tokens: int) -> int:
        """Return the length of the longest prefix that fits within both limits."""
        return min(len(self.ids), max_tokens, self.prompt_tokens + max_loss_tokens)

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        head = self._replace(
            ids=self.ids[:length], prompt_tokens=min(length, self.prompt_tokens)
        )
        tail_prompt_tokens = self.prompt_tokens - head.prompt_tokens
        return head, self._replace(
            start=self.start + length,
            ids=self.ids[length:],
            prompt_tokens=tail_prompt_tokens,
        )


def _split_to_limits(
    examples: Iterable[Piece], limits: SequenceLimits
) -> Iterator[Piece]:
    for piece in examples:
        while (length := piece.fitting_length(limits.tokens, limits.loss_tokens)) < len(
            piece.ids
        ):
            head, piece = piece.cut(length)
            yield head
        yield piece


class _PiecePool:
    """A fixed-size buffer of pieces to pack. Free slots have an over-capacity demand, so they never fit."""

    def __init__(self, limits: SequenceLimits, size: int):
        self.capacity = np.array(astuple(limits), np.float64)
        self.pieces: list[Piece | None] = [None] * size
        self.demands = np.tile(2 * self.capacity[:, None], size)
        self.free = list(range(size))[::-1]
        self.total = np.zeros(3)

    def add(self, piece: Piece) -> None:
        slot = self.free.pop()
        # Copy the ids so that a long-lived piece does not keep its whole batch in memory.
        self.pieces[slot], self.demands[:, slot] = (
            piece._replace(ids=piece.ids.copy()),
            piece.demand,
        )
        self.total += self.demands[:, slot]

    def take(self, slot: int) -> Piece:
        self.total -= self.demands[:, slot]
        self.demands[:, slot] = 2 * self.capacity
        self.free.append(slot)
        return self.pieces[slot]

    def fill_sequence(self, top_up: bool) -> list[Piece]:
        """Fill one sequence, normalizing each dimension by its capacity and weighting it by the pool's total demand."""
        weights = self.total / self.capacity**3
        remaining, sequence = self.capacity.copy(), []
        while (fits := (self.demands <= remaining[:, None]).all(axis=0)).any():
            sequence.append(
                self.take(np.argmax(weights * remaining @ self.demands * fits))
            )
            remaining -= sequence[-1].demand
        if top_up and remaining.all() and self.total.any():
            tokens, segments, _ = self.demands
            piece = self.take(np.argmin(np.where(segments == 1, tokens, np.inf)))
            head, tail = piece.cut(
                piece.fitting_length(int(remaining[0]), int(remaining[2]))
            )
            sequence.append(head)
            self.add(tail)
        return sequence


def pack_by_dot_product(
    examples: Iterable[Piece],
    limits: SequenceLimits,
    top_up: bool = False,
    pool_size: int = 1024,
) -> Iterator[list[Piece]]:
    """Pack a stream of examples, refilling the pool after every sequence."""
    pending = _split_to_limits(examples, limits)
    pool = _PiecePool(limits, pool_size)
    while True:
        for piece in islice(pending, len(pool.free)):
            pool.add(piece)
        if not pool.total.any():
            return
        yield pool.fill_sequence(top_up)


def _split_normalized_words(texts: Ragged) -> Words:
    """Split texts into words, lowercasing a leading capital and splitting off a trailing period or comma.

    This greatly reduces the number of distinct words. Both steps apply only next to an ASCII letter,
    so neither can affect a combining mark or a run of symbols.
    """
    words = Words.of(texts)
    values = texts.values.copy()
    first_pos, last_pos = (
        offsets[words.ends - words.starts > 1]
        for offsets in (words.starts, words.ends - 1)
    )

    def is_ascii_letter(offsets: np.ndarray) -> np.ndarray:
        return (values.take(offsets) | _LOWER_CASE_BIT) - np.uint8(ord("a")) < 26

    values[
        first_pos[is_ascii_letter(first_pos) & is_ascii_letter(first_pos + 1)]
    ] |= _LOWER_CASE_BIT
    punct_pos = last_pos[
        np.isin(values.take(last_pos), list(b".,")) & is_ascii_letter(last_pos - 1)
    ]
    starts, ends = (
        np.sort(np.append(offsets, punct_pos), kind="stable")
        for offsets in (words.starts, words.ends)
    )
    return Words(Ragged(values, texts.bounds), starts, ends)


class _TextEncoder:
    """Wraps a ``tokenizers`` tokenizer with an optional per-word cache.

    The cache is enabled if encoding a probe text word by word, with normalized or raw words,
    produces the same ids as encoding it whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._id_type = np.min_scalar_type(
            max(self._tokenizer.get_vocab().values())
        ).type
        strategies = (
            (_split_normalized_words, self._of_bare_word),
            (Words.of, self._of_text),
        )
        self._words_of, encode_word = next(
            (s for s in strategies if self._passes_probe(*s)), (None, None)
        )
        self._cache = encode_word and WordCache(
            partial(self._ids, encode_word), _SLOT_BITS, _CACHED_IDS, self._id_type
        )

    def _of_text(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids

    def _of_bare_word(self, word: bytes) -> list[int]:
        """Encode a word. Lowercase ASCII words skip normalization and pre-tokenization, which dominate the cost."""
        if word.isalpha() and word.islower():
            return [token.id for token in self._model.tokenize(word.decode())]
        return self._of_text(word)

    def _passes_probe(
        self, splitter: Callable[[Ragged], Words], encode: Callable[[bytes], list[int]]
    ) -> bool:
        added_tokens = (
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = b" ".join([_PROBE_TEXT, *added_tokens])
        words = splitter(Ragged.of_sequences([probe], np.uint8))
        return self._ids(
            encode, words.spellings(np.arange(len(words.starts)))
        ).values.tolist() == self._of_text(probe)

    def _ids(
        self, encode: Callable[[bytes], list[int]], strings: list[bytes]
    ) -> Ragged:
        return Ragged.of_sequences(list(map(encode, strings)), self._id_type)

    def __call__(self, strings: pa.Array) -> Ragged:
        texts = Ragged.of_bytes(strings)
        if self._cache is None:
            return self._ids(self._of_text, [text.tobytes() for text in texts])
        return self._cache.encoded(self._words_of(texts))


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> _TextEncoder:
    """Return the worker process's shared encoder, so that its word cache is reused across tasks."""
    return _TextEncoder(definition)


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt_column: str | None = None,
    top_up: bool = False,
) -> DataFrame:
    """Tokenize rows of ``doc_id`` and ``text``, and pack them into sequences that satisfy ``limits``.

    An example consists of its prompt (excluded from the loss), its text and ``end_id``. By default it
    is split only if it exceeds a limit on its own. Null texts and prompts are treated as empty, duplicate
    rows are each packed, and other columns are ignored. Dot-product ties go to the lowest pool slot, which
    initially holds the earliest piece, so the output is deterministic for a given partitioning and row order.

    Args:
        top_up: When no whole piece fits, split one to fill the sequence. This suits plain
            documents, and leaves padding only in the last sequence of a partition.

    Returns:
        One row per piece: ``doc_id``, its ``start`` and ``length`` within the example's ``doc_tokens``,
        ``sequence_id`` and the ``offset`` in that sequence, the number of trailing ``loss_tokens``, and
        the ``ids`` as little-endian 32-bit integers.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_batches(batches: BatchIterator) -> Iterator[Piece]:
        encode = text_encoder(definition)
        eos = np.array([end_id], "<i4")
        for batch in batches:
            prompts = encode(batch["prompt"])
            texts = encode(batch["text"])
            for doc_id, prompt_ids, text_ids in zip(
                batch["doc_id"].to_pylist(), prompts, texts
            ):
                ids = np.concatenate([prompt_ids, text_ids, eos], dtype="<i4")
                yield Piece(doc_id, len(ids), 0, ids, len(prompt_ids))

    def generate_rows(batches: BatchIterator) -> Iterator[tuple]:
        first_id = TaskContext.get().partitionId() * SEQUENCES_PER_PARTITION
        for sequence_id, pieces in enumerate(
            pack_by_dot_product(tokenize_batches(batches), limits, top_up), first_id
        ):
            for piece, offset in zip(
                pieces, accumulate((len(piece.ids) for piece in pieces), initial=0)
            ):
                (length, _, loss_tokens), ids = piece.demand, piece.ids.tobytes()
                yield piece.doc_id, piece.start, length, piece.doc_tokens, sequence_id, offset, loss_tokens, ids

    def pack_partition(batches: BatchIterator) -> Iterator[ColumnDict]:
        return (
            dict(zip(_OUTPUT_COLUMNS, zip(*rows)))
            for rows in batched(generate_rows(batches), 1024)
        )

    prompts = F.lit("") if prompt_column is None else F.col(prompt_column)
    schema = ", ".join(
        f"{name} {'binary' if name == 'ids' else 'long'}" for name in _OUTPUT_COLUMNS
    )
    return map_slices(
        examples.select("doc_id", prompts.alias("prompt"), "text"),
        pack_partition,
        schema,
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack plain documents into full 2,048-token sequences, adding an ``ids_crc32`` checksum for each piece."""
    pieces = pack_examples(
        docs,
        resolve_tokenizer_path(DEFAULT_TOKENIZER, tokenizer_dir),
        end_id=1,
        top_up=True,
    )
    return pieces.select(
        *_OUTPUT_COLUMNS[:3], F.crc32("ids").alias("ids_crc32"), *_OUTPUT_COLUMNS[3:]
    )


def document_packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each piece of every document."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )
