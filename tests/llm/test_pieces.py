"""Test encoding, offsets and decoding against the sentencepiece library. Malformed bytes are synthetic."""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from shelfwatch.llm.frames import resolve_tokenizer_path
from shelfwatch.llm.pieces import (
    DEFAULT_MODEL,
    PieceCodec,
    decode_pieces,
    document_piece_digests,
    encode_pieces,
)
from shelfwatch.llm.ragged import Ragged
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df_with_duplicates_and_conflicts,
    documents,
    table,
)
from tests.support import data_dir

EDGE_CASE_FRAGMENTS = [
    *"ab  \t\n▁é\u0301\u0323eﬁ½㍿ｶﾞ각\u3000\u200b\x00\x07¨😀𐎀�",
    "the",
    "<s>",
    "<0x41>",
]
TEXT = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map(
    "".join
) | st.text(max_size=12)
TEXTS = st.lists(TEXT, min_size=1, max_size=4)


@cache
def _make_codec_variant(
    rules: str | None, squeeze: bool = False, prefix: bool = True, fallback: bool = True
) -> PieceCodec:
    """Build a codec from the public vocabulary with custom settings and an optional built-in character map."""
    model = ModelProto.FromString(resolve_tokenizer_path(DEFAULT_MODEL).read_bytes())
    spec = model.normalizer_spec
    if rules:
        compiled = NormalizerSpec.FromString(
            SentencePieceNormalizer(rule_name=rules).serialized_normalizer_spec()
        )
        spec.precompiled_charsmap = compiled.precompiled_charsmap
    (
        spec.remove_extra_whitespaces,
        spec.add_dummy_prefix,
        model.trainer_spec.byte_fallback,
    ) = (squeeze, prefix, fallback)
    for piece in model.pieces:
        if piece.type == piece.BYTE and not fallback:
            piece.type = piece.CONTROL
    return PieceCodec(model.SerializeToString())


@pytest.mark.parametrize(
    "variant",
    [
        (None,),
        (None, True),
        ("nmt_nfkc", True),
        ("nfkc_cf", False, False),
        ("nmt_nfkc", False, True, False),
    ],
)
@settings(deadline=None, database=None, max_examples=200)
@given(texts=TEXTS)
def test_ids_and_offsets_match_sentencepiece(variant, texts):
    codec = _make_codec_variant(*variant)
    text_bytes = Ragged.of_sequences([text.encode() for text in texts], np.uint8)
    for text, ids, begins, ends in zip(texts, *codec.encode(text_bytes, add_end=False)):
        expected = codec.library.encode(
            text, out_type="offset_mapping", return_bytes=True
        )
        assert ids.tolist() == expected["ids"]
        assert list(zip(begins.tolist(), ends.tolist())) == expected["offsets"]


@pytest.mark.parametrize("rules", [None, "nmt_nfkc"])
def test_malformed_bytes(rules):
    texts = [b"a\xffb ?", b"\xe2\x96", b"\x81 \xed\xa0\x80 \xef\xbf\xbd"]
    ids, _, _ = _make_codec_variant(rules).encode(
        Ragged.of_sequences(texts, np.uint8), add_end=False
    )
    assert [sequence.tolist() for sequence in ids] == _make_codec_variant(
        rules
    ).library.encode(texts)


def test_edge_case_texts_round_trip_with_contiguous_spans(spark):
    model_path = resolve_tokenizer_path(DEFAULT_MODEL)
    processor = _make_codec_variant(None).library
    encoded_df = encode_pieces(
        create_df_with_duplicates_and_conflicts(
            documents(spark, EDGE_CASE_TEXTS), "ids", "decoded"
        ),
        model_path,
    )
    rows_by_id = collect_by_id(decode_pieces(encoded_df, model_path))
    for doc_id, text in enumerate(text or "" for text in EDGE_CASE_TEXTS):
        row = rows_by_id[doc_id]
        assert row.ids == processor.encode(
            text, add_eos=True
        ) and row.decoded == text.replace("▁", " ")
        assert [*row.begins, len(text.encode())] == [0, *row.ends]
    assert encode_pieces(documents(spark, []), model_path).collect() == []


def test_decodes_null_and_out_of_range_ids(spark):
    ids_df = spark.sql(
        "SELECT * FROM VALUES (NULL), (array(NULL, 99999, -1)) AS given(ids)"
    )
    decoded = [
        row.decoded
        for row in decode_pieces(
            ids_df, resolve_tokenizer_path(DEFAULT_MODEL)
        ).collect()
    ]
    assert decoded == ["", _make_codec_variant(None).library.decode([0, 0, 0])]


def test_query_digests_match_sentencepiece(spark):
    rows_by_id = collect_by_id(document_piece_digests(spark, data_dir("sf0.01")))
    processor = _make_codec_variant(None).library
    for doc in table("documents", "sf0.01"):
        ids = processor.encode(doc["text"], add_eos=True)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), processor.decode(ids))
        )
        assert tuple(rows_by_id[doc["doc_id"]])[1:] == (
            len(ids),
            *digests,
            len(doc["text"].encode()),
        )
