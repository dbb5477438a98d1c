"""Test the rank queue against a naive BPE reference implementation, and the encoder against tiktoken."""

from __future__ import annotations

import random
import sys
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.llm.byte_pairs import (
    DEFAULT_RANKS_FILE,
    ByteCodec,
    decode_bytes,
    document_byte_pair_digests,
    encode_bytes,
    parse_ranks,
)
from shelfwatch.llm.frames import resolve_tokenizer_path
from shelfwatch.llm.pretokens import SPLIT_PATTERN
from shelfwatch.llm.ragged import Ragged
from shelfwatch.llm.rank_queue import PairMerger, RankQueue
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df_with_duplicates_and_conflicts,
    documents,
    table,
)
from tests.support import data_dir


def _build_vocabulary(tokens):
    return {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }


def _byte_strings(min_size, max_size):
    return st.text("ab", min_size=min_size, max_size=max_size).map(str.encode)


def _reference_bpe_encode(pretoken, ranks):
    parts = [bytes([byte]) for byte in pretoken]
    while pairs := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        index = min(pairs)[1]
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [ranks[part] for part in parts]


@pytest.fixture(scope="module")
def library_ids():
    ranks = parse_ranks(resolve_tokenizer_path(DEFAULT_RANKS_FILE).read_bytes())
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def test_queue_orders_by_rank_and_position_with_push_during_iteration():
    queue, popped = RankQueue(300_000), []
    for entry in [(299_999, 1), (4096, 9), (63, 5), (4096, 2), (64, 0), (4096, 4)]:
        queue.push(*entry)
    for entry in queue:
        popped.append(entry)
        if entry == (4096, 2):
            queue.push(0, 7)
    assert popped == [
        (63, 5),
        (64, 0),
        (4096, 2),
        (0, 7),
        (4096, 4),
        (4096, 9),
        (299_999, 1),
    ] and not list(queue)


@settings(deadline=None, database=None, max_examples=120)
@given(
    st.lists(_byte_strings(2, 5), unique=True, max_size=25),
    st.lists(_byte_strings(1, 40), max_size=8),
)
def test_merges_match_reference_for_any_rank_order(tokens, pretokens):
    ranks = _build_vocabulary(tokens)
    merged = PairMerger(ranks)(pretokens)
    assert [ids.tolist() for ids in merged] == [
        _reference_bpe_encode(pretoken, ranks) for pretoken in pretokens
    ]


def test_pretoken_in_vocabulary_is_encoded_without_merges():
    texts = Ragged.of_sequences([b"abc", b"", b"abcd"], np.uint8)
    assert [
        ids.tolist() for ids in ByteCodec(_build_vocabulary([b"abc"])).encode(texts)
    ] == [[256], [], list(b"abcd")]


def test_edge_cases_and_long_pretokens_match_tiktoken_and_round_trip(
    spark, library_ids
):
    rng = random.Random(3)
    long_texts = [
        "".join(rng.choices("etaoinshré", k=60_000)),
        "=" * 30_001,
        " " * 3000 + "x",
        "語" * 5000,
    ]
    random_texts = [
        "".join(rng.choices("'stredvml \n\t 　\x1c1٣.éД😀", k=300)) for _ in range(40)
    ]
    texts = EDGE_CASE_TEXTS + long_texts + random_texts
    ranks_path = resolve_tokenizer_path(DEFAULT_RANKS_FILE)
    encoded_df = encode_bytes(
        create_df_with_duplicates_and_conflicts(
            documents(spark, texts), "ids", "n_tokens", "decoded"
        ),
        ranks_path,
    )
    rows_by_id = collect_by_id(decode_bytes(encoded_df, ranks_path))
    assert len(rows_by_id) == len(texts)
    for row in rows_by_id.values():
        assert (row.ids, 4 * row.n_tokens) == (library_ids(row.text), len(row.ids))
        assert row.decoded == (row.text or "").encode()
    assert (
        encode_bytes(documents(spark, []), ranks_path, round_trip=True).collect() == []
    )


def test_character_classes_match_tiktoken_for_all_assigned_code_points():
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    # A character's last byte merges with the next character only if both are in the same pre-token.
    ranks = _build_vocabulary(
        bytes([byte, next_byte]) for byte in range(256) for next_byte in b"a1"
    )
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    codec = ByteCodec(ranks)
    assigned_chars = regex.findall(r"[^\p{Cn}\p{Co}]", "".join(characters))
    for separator in ("a ", "1 "):
        text = separator.join(assigned_chars + characters[::997])
        assert codec.encode(
            Ragged.of_bytes(pa.array([text]))
        ).values.tolist() == encoding.encode_ordinary(text)


def test_handles_corrupt_input_and_rejects_invalid_arguments(spark, tmp_path):
    ranks_path = resolve_tokenizer_path(DEFAULT_RANKS_FILE)
    # Deliberately corrupt input: null ids, an unknown id with a trailing byte, and invalid UTF-8 text.
    ids_df = spark.sql("SELECT explode(array(NULL, X'FFFFFFFF00')) AS ids")
    assert [
        row.decoded.decode() for row in decode_bytes(ids_df, ranks_path).collect()
    ] == ["", "�"]
    text_df = spark.sql("SELECT string(X'61FF') AS text")
    assert (
        encode_bytes(text_df, ranks_path, round_trip=True).first().decoded.decode()
        == "a�"
    )
    with pytest.raises(ValueError, match="groups"):
        encode_bytes(text_df, ranks_path, "(a)|b")
    (tmp_path / "ranks").write_bytes(b"YQ== 0\n")
    with pytest.raises(ValueError, match="256"):
        encode_bytes(text_df, tmp_path / "ranks")


def test_document_byte_pair_digests_match_tiktoken(spark, library_ids):
    expected = [
        (
            row["doc_id"],
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(row["text"].encode()).hexdigest(),
        )
        for row in table("documents")
        for ids in [library_ids(row["text"])]
    ]
    assert sorted(
        map(tuple, document_byte_pair_digests(spark, data_dir("sf0.001")).collect())
    ) == sorted(expected)
