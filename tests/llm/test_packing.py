"""Test that sequence packing preserves all token IDs and respects limits. Prompts and answers are synthetic."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from dataclasses import astuple

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwatch.llm.frames import resolve_tokenizer_path
from shelfwatch.llm.packing import (
    DEFAULT_TOKENIZER,
    SequenceLimits,
    Piece,
    document_packing_plan,
    pack_by_dot_product,
    pack_examples,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df_with_duplicates_and_conflicts,
    documents,
    generate_text,
    table,
)
from tests.support import data_dir


def _make_examples(lengths):
    return [
        Piece(doc_id, sum(length_pair), 0, np.arange(sum(length_pair)), length_pair[0])
        for doc_id, length_pair in enumerate(lengths)
    ]


def _group_rows(rows, group_by, order_by):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: getattr(row, order_by)):
        groups[getattr(row, group_by)].append(row)
    return groups


def _ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(1, 30)), max_size=40),
    st.builds(
        SequenceLimits, st.integers(1, 50), st.integers(1, 5), st.integers(1, 50)
    ),
    st.booleans(),
)
def test_packs_each_token_once_within_limits(lengths, limits, top_up):
    sequences = list(
        pack_by_dot_product(_make_examples(lengths), limits, top_up, pool_size=8)
    )
    for pieces in sequences:
        assert all(np.sum([piece.demand for piece in pieces], 0) <= astuple(limits))
    by_example = _group_rows(
        [piece for pieces in sequences for piece in pieces], "doc_id", "start"
    )
    for doc_id, (prompt_len, answer_len) in enumerate(lengths):
        assert np.concatenate(
            [piece.ids for piece in by_example[doc_id]]
        ).tolist() == list(range(prompt_len + answer_len))
        assert sum(piece.prompt_tokens for piece in by_example[doc_id]) == prompt_len
        assert (
            len(by_example[doc_id]) == 1
            or top_up
            or prompt_len + answer_len > limits.tokens
            or answer_len > limits.loss_tokens
        )


def test_examples_with_complementary_demands_are_paired():
    lengths = [(45, 5)] * 20 + [(5, 45)] * 20
    assert (
        len(
            list(
                pack_by_dot_product(_make_examples(lengths), SequenceLimits(100, 8, 50))
            )
        )
        == 20
    )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_packs_instruction_data_and_edge_case_texts(spark, name):
    rng = random.Random(6)
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    texts = EDGE_CASE_TEXTS + [
        generate_text(rng, rng.randint(1, 30)) for _ in range(60)
    ]
    prompts = [None] + [generate_text(rng, rng.randint(1, 30)) for _ in texts[1:]]
    examples_df = documents(spark, texts, prompts).withColumnRenamed("lang", "question")
    rows = pack_examples(
        examples_df,
        resolve_tokenizer_path(name),
        7,
        SequenceLimits(256, 4, 128),
        "question",
    ).collect()
    by_example = _group_rows(rows, "doc_id", "start")
    for doc_id, (prompt, text) in enumerate(zip(prompts, texts)):
        ids = np.frombuffer(b"".join(row.ids for row in by_example[doc_id]), "<u4")
        assert ids.tolist() == [*_ids(tokenizer, prompt), *_ids(tokenizer, text), 7]
        assert sum(row.length - row.loss_tokens for row in by_example[doc_id]) == len(
            _ids(tokenizer, prompt)
        )
    for pieces in _group_rows(rows, "sequence_id", "offset").values():
        assert len(pieces) <= 4 and sum(row.loss_tokens for row in pieces) <= 128


def test_handles_duplicates_conflicting_columns_and_empty_input(spark):
    docs_df = create_df_with_duplicates_and_conflicts(
        documents(spark, ["one two", None]), "ids", "prompt", "offset"
    )
    path = resolve_tokenizer_path(DEFAULT_TOKENIZER)
    assert Counter(
        (row.doc_id, row.length) for row in pack_examples(docs_df, path, 1).collect()
    ) == {(0, 3): 2, (1, 1): 2}
    assert pack_examples(documents(spark, []), path, 1).collect() == []


def test_packing_plan_covers_all_documents_without_padding(spark):
    rows = document_packing_plan(spark, data_dir("sf0.001")).collect()
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(DEFAULT_TOKENIZER)))
    by_document = _group_rows(rows, "doc_id", "start")
    for doc in table("documents"):
        ids = np.array([*_ids(tokenizer, doc["text"]), 1], "<u4")
        start = 0
        for row in by_document[doc["doc_id"]]:
            assert (row.start, row.doc_tokens, row.ids_crc32) == (
                start,
                len(ids),
                zlib.crc32(ids[start:][: row.length]),
            )
            start += row.length
        assert start == len(ids)
    sequence_lengths = []
    for pieces in _group_rows(rows, "sequence_id", "offset").values():
        *offsets, sequence_length = np.cumsum([0, *(row.length for row in pieces)])
        assert [row.offset for row in pieces] == offsets
        sequence_lengths.append(sequence_length)
    assert set(sorted(sequence_lengths)[1:]) == {2048}


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 16), st.integers(1, 16)), max_size=30))
def test_packing_matches_reference_and_breaks_ties_by_input_order(lengths):
    capacity, expected = (64, 4, 32), []
    pending = {
        doc_id: (prompt_len + answer_len, 1, answer_len)
        for doc_id, (prompt_len, answer_len) in enumerate(lengths)
    }
    while pending:
        weights = [
            sum(demands) / limit**3
            for demands, limit in zip(zip(*pending.values()), capacity)
        ]
        remaining_capacity, sequence = np.array(capacity), []
        while candidates := [
            doc_id
            for doc_id, demand in pending.items()
            if all(demand <= remaining_capacity)
        ]:
            sequence.append(
                max(
                    candidates,
                    key=lambda doc_id: sum(
                        weights * remaining_capacity * pending[doc_id]
                    ),
                )
            )
            remaining_capacity -= pending.pop(sequence[-1])
        expected.append(sequence)
    packed = pack_by_dot_product(_make_examples(lengths), SequenceLimits(*capacity))
    assert [[piece.doc_id for piece in pieces] for pieces in packed] == expected


def test_word_cache_matches_full_text_tokenization(spark):
    rng = random.Random(13)
    path = resolve_tokenizer_path(DEFAULT_TOKENIZER)
    fragments = [*"aJSΣé.,,.!' 1\u030c   ", "'s", "'LL", "<|endoftext|>", "Endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=300)) for _ in range(100)]
    tokenizer = Tokenizer.from_file(str(path))
    rows = pack_examples(documents(spark, texts), path, 1).collect()
    actual = {row.doc_id: np.frombuffer(row.ids, "<i4").tolist() for row in rows}
    assert actual == {
        doc_id: [*_ids(tokenizer, text), 1] for doc_id, text in enumerate(texts)
    }
