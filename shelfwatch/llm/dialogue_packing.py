"""Vector bin packing for multi-turn instruction data, where only some roles' tokens contribute to the loss.

Turns are tokenized without a shuffle. A running sum gives each turn's offset in its conversation, which is
then assembled in chunks of at most one sequence. No task has to hold an entire conversation, however long.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.batches import (
    SLICE_ROWS,
    ColumnDict,
    BatchIterator,
    map_slices,
    with_batch_columns,
)
from shelfwatch.llm.frames import read_table, resolve_tokenizer_path
from shelfwatch.llm.packing import (
    DEFAULT_TOKENIZER,
    SEQUENCES_PER_PARTITION,
    SequenceLimits,
    pack_by_dot_product,
    text_encoder,
)
from shelfwatch.llm.ragged import Ragged, concat_ranges
from shelfwatch.operators.groups import GroupedRows, RunningSum

INSTRUCTION_LIMITS = SequenceLimits(tokens=2048, segments=8, loss_tokens=1792)

# Until packing is complete, the loss mask is stored in the highest bit of each token id.
_ID = np.dtype("<u4")
_LOSS_BIT = np.uint32(1 << 31)
_OUTPUT_COLUMNS = (
    "conv_id",
    "start",
    "length",
    "sequence_id",
    "offset",
    "loss_tokens",
    "ids",
    "loss_mask",
)


class ConversationChunk(NamedTuple):
    """A contiguous span of a conversation's token ids, with loss bits, at offset ``start``. Packed like a ``Piece``."""

    conv_id: int | None
    start: int
    ids: np.ndarray

    @property
    def bears_loss(self) -> np.ndarray:
        """Boolean mask of the tokens that contribute to the loss."""
        return self.ids >= _LOSS_BIT

    @property
    def demand(self) -> tuple[int, int, int]:
        """Required capacity as (tokens, segments, loss tokens)."""
        return len(self.ids), 1, int(np.count_nonzero(self.bears_loss))

    def fitting_length(self, max_tokens: int, max_loss_tokens: int) -> int:
        """Return the length of the longest prefix that fits within both limits."""
        return min(
            max_tokens,
            int(np.searchsorted(np.cumsum(self.bears_loss), max_loss_tokens, "right")),
        )

    def cut(self, length: int) -> tuple[ConversationChunk, ConversationChunk]:
        """Split the chunk into its first ``length`` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def _tokenize_turns(
    turns: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    loss_roles: Collection[str],
) -> DataFrame:
    """Tokenize each turn into ``ids``, with loss bits set, and add their ``length``."""
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize(batch: pa.RecordBatch) -> ColumnDict:
        role_tokens, text_tokens = map(
            text_encoder(tokenizer_definition), (batch["role"], batch["text"])
        )
        lengths = role_tokens.lengths + text_tokens.lengths + 1
        ids = Ragged.of_lengths(np.full(lengths.sum(), end_id, _ID), lengths)
        text_starts = ids.bounds[:-1] + role_tokens.lengths
        is_loss_role = batch["trained"].to_numpy(zero_copy_only=False)
        ids.values[concat_ranges(ids.bounds[:-1], role_tokens.lengths)] = (
            role_tokens.values
        )
        ids.values[concat_ranges(text_starts, text_tokens.lengths)] = text_tokens.values
        ids.values[
            concat_ranges(
                text_starts[is_loss_role], text_tokens.lengths[is_loss_role] + 1
            )
        ] |= _LOSS_BIT
        return {"ids": ids.to_binaries(), "length": lengths}

    input_cols = [
        "role",
        "text",
        F.col("role").isin(list(loss_roles)).eqNullSafe(True).alias("trained"),
    ]
    projected = turns.select("conv_id", "turn", "role", "text")
    return with_batch_columns(
        projected, input_cols, tokenize, "ids binary, length long"
    ).drop("role", "text")


def _chunk_conversations(turns: DataFrame, chunk_size: int) -> DataFrame:
    """Assemble each conversation's ``ids`` into chunks whose ``start`` offsets are multiples of ``chunk_size``."""
    ordered_turns = GroupedRows.of_costly(turns, ["conv_id"]).ordered(
        ["turn", F.xxhash64("ids")]
    )
    with_offsets = (
        ordered_turns.scan(until=RunningSum("length"))
        .rows()
        .withColumn("since", F.expr("until - length"))
    )
    turn_slices = with_offsets.withColumn(
        "start",
        F.expr(
            f"explode(sequence(since - since % {chunk_size}, until - 1, {chunk_size}))"
        ),
    )
    slice_start = F.greatest("since", "start")
    slice_end = F.least("until", F.col("start") + chunk_size)
    slice_ids = F.substring(
        "ids",
        _ID.itemsize * (slice_start - F.col("since")) + 1,
        _ID.itemsize * (slice_end - slice_start),
    )
    return (
        turn_slices.select("conv_id", "start", "since", slice_ids.alias("part"))
        .groupBy("conv_id", "start")
        .agg(F.expr("listagg(part) WITHIN GROUP (ORDER BY since) AS ids"))
    )


def pack_conversations(
    turns: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    limits: SequenceLimits = INSTRUCTION_LIMITS,
    loss_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """Pack conversations (``conv_id``, ``turn``, ``role``, ``text``) into sequences that satisfy ``limits``.

    Each turn is encoded as its role name, its text and ``end_id``. The last two contribute to the loss if
    the role is in ``loss_roles``. A conversation is split only if it exceeds a limit on its own.

    Null roles and texts are treated as empty, and null turn numbers sort first. Rows with a null id form
    one conversation. Rows that share a turn number, including duplicates, are all packed, ordered by
    a hash of their token ids. Other columns are ignored, and empty input produces empty output.

    Returns:
        One row per chunk: ``conv_id``, the chunk's ``start`` and ``length`` in the conversation's tokens,
        ``sequence_id``, the ``offset`` in that sequence, ``loss_tokens``, the ``ids`` as little-endian 32-bit
        integers, and a ``loss_mask`` with one byte (0 or 1) per token.
    """

    def iter_chunks(batches: BatchIterator) -> Iterator[ConversationChunk]:
        for batch in batches:
            for conv_id, start, ids in zip(
                *(batch[name].to_pylist() for name in ConversationChunk._fields)
            ):
                yield ConversationChunk(conv_id, start, np.frombuffer(ids, _ID))

    def iter_packed_rows(batches: BatchIterator) -> Iterator[tuple]:
        first_sequence_id = TaskContext.get().partitionId() * SEQUENCES_PER_PARTITION
        for sequence_id, sequence in enumerate(
            pack_by_dot_product(iter_chunks(batches), limits), first_sequence_id
        ):
            offset = 0
            for chunk in sequence:
                (length, _, loss_tokens), ids = (
                    chunk.demand,
                    (chunk.ids & ~_LOSS_BIT).tobytes(),
                )
                yield chunk.conv_id, chunk.start, length, sequence_id, offset, loss_tokens, ids, chunk.bears_loss.tobytes()
                offset += length

    def pack_partition(batches: BatchIterator) -> Iterator[ColumnDict]:
        return (
            dict(zip(_OUTPUT_COLUMNS, zip(*rows)))
            for rows in batched(iter_packed_rows(batches), SLICE_ROWS)
        )

    chunks = _chunk_conversations(
        _tokenize_turns(turns, tokenizer_path, end_id, loss_roles), limits.tokens
    )
    schema = ", ".join(
        f"{name} {'binary' if name in ('ids', 'loss_mask') else 'long'}"
        for name in _OUTPUT_COLUMNS
    )
    # Sort so that a retried task produces the same sequences.
    return map_slices(
        chunks.sortWithinPartitions("conv_id", "start"), pack_partition, schema
    )


def packed_conversations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all conversations into training sequences, with a loss mask that selects the assistant's tokens."""
    turns = read_table(spark, data_dir, "conversations")
    return pack_conversations(
        turns, resolve_tokenizer_path(DEFAULT_TOKENIZER, tokenizer_dir), end_id=1
    )
