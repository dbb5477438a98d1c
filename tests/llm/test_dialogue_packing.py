"""Test that conversation packing preserves token ids and loss masks within all limits. The chat turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from dataclasses import astuple

import numpy as np
from tokenizers import Tokenizer

from shelfwatch.llm.dialogue_packing import (
    INSTRUCTION_LIMITS,
    pack_conversations,
    packed_conversations,
)
from shelfwatch.llm.frames import resolve_tokenizer_path
from shelfwatch.llm.packing import DEFAULT_TOKENIZER, SequenceLimits
from shelfwatch.sources.scratch import stored
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df_with_duplicates_and_conflicts,
    generate_text,
    table,
)
from tests.support import data_dir

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def _tokenize_with_loss_mask(turns):
    """Return the (token id, loss mask) pairs for each conversation."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(DEFAULT_TOKENIZER)))
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        turns, key=lambda row: -1 if row[1] is None else row[1]
    ):
        role_ids, text_ids = (
            tokenizer.encode(part or "", add_special_tokens=False).ids
            for part in (role, text)
        )
        conversations[conv_id] += [(token, False) for token in role_ids]
        conversations[conv_id] += [
            (token, role == "assistant") for token in [*text_ids, 1]
        ]
    return conversations


def _validate_and_summarize_sequences(rows, turns, limits):
    """Validate packed segments against the turns, and return each sequence's token, segment and loss token counts."""
    expected = _tokenize_with_loss_mask(turns)
    actual = defaultdict(list)
    sequence_totals = defaultdict(lambda: np.zeros(3, int))
    for row in sorted(rows, key=lambda row: row.start):
        assert (row.start, row.length) == (len(actual[row.conv_id]), len(row.loss_mask))
        actual[row.conv_id] += zip(
            np.frombuffer(row.ids, "<u4").tolist(), row.loss_mask, strict=True
        )
        conversation = expected[row.conv_id]
        assert (
            not row.start
            or len(conversation) > limits.tokens
            or sum(has_loss for _, has_loss in conversation) > limits.loss_tokens
        )
    assert actual == expected
    for row in sorted(rows, key=lambda row: row.offset):
        assert (row.offset, row.loss_tokens) == (
            sequence_totals[row.sequence_id][0],
            sum(row.loss_mask),
        )
        sequence_totals[row.sequence_id] += (row.length, 1, row.loss_tokens)
    assert all((totals <= astuple(limits)).all() for totals in sequence_totals.values())
    return np.array(list(sequence_totals.values()))


def test_packing_handles_edge_cases_duplicates_column_conflicts_and_skew(
    spark, either_size
):
    rng = random.Random(2)
    roles = ["system", "user", "assistant", None]
    limits = SequenceLimits(128, 4, 64)
    turns = [
        (
            rng.randrange(80),
            index,
            rng.choice(roles),
            generate_text(rng, rng.randint(1, 5)),
        )
        for index in range(120)
    ]
    turns += [
        (100, index, roles[1 + index % 2], generate_text(rng, 9)) for index in range(70)
    ]
    turns += [
        (None, index, rng.choice(roles), text)
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(100, None, None, None)]
    turns_df = create_df_with_duplicates_and_conflicts(
        stored(spark.createDataFrame(turns, TURN_SCHEMA)),
        "ids",
        "length",
        "start",
        "trained",
    )
    rows = pack_conversations(
        turns_df, resolve_tokenizer_path(DEFAULT_TOKENIZER), 1, limits
    ).collect()
    assert tuple(
        _validate_and_summarize_sequences(rows, 2 * turns, limits).max(axis=0)
    ) == astuple(limits)


def test_tie_breaking_is_deterministic_and_empty_input_yields_no_segments(spark):
    tied_turns = [(1, 0, "user", "one"), (1, 0, "assistant", "two")]
    tokenizer_path = resolve_tokenizer_path(DEFAULT_TOKENIZER)
    forward_result, reversed_result, empty_result = (
        pack_conversations(
            spark.createDataFrame(turns, TURN_SCHEMA).coalesce(1), tokenizer_path, 1
        )
        .select("ids")
        .collect()
        for turns in (tied_turns, tied_turns[::-1], [])
    )
    assert (
        forward_result == reversed_result
        and len(forward_result) == 1
        and empty_result == []
    )


def test_packed_conversations_sequence_count_is_near_lower_bound(spark):
    turns = [tuple(row.values()) for row in table("conversations", "sf0.01")]
    sequence_totals = _validate_and_summarize_sequences(
        packed_conversations(spark, data_dir("sf0.01")).collect(),
        turns,
        INSTRUCTION_LIMITS,
    )
    assert (
        len(sequence_totals)
        <= 1.05 * max(sequence_totals.sum(axis=0) / astuple(INSTRUCTION_LIMITS)) + 1
    )
