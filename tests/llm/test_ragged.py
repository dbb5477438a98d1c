"""Test the NumPy helpers against plain Python reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.llm.batches import SLICE_BYTES, SLICE_ROWS, map_groups, slice_batches
from shelfwatch.llm.linear import fit_logistic, sigmoid
from shelfwatch.llm.ragged import Ragged, Words, byte_ngrams
from shelfwatch.llm.word_cache import WordCache
from tests.llm.corpus import split_words

TEXT = (
    st.none()
    | st.text("ab \t\n\x00\x1cé", max_size=30)
    | st.text("ab", min_size=7, max_size=40)
)
TEXTS = st.lists(TEXT, max_size=6)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


def _to_ragged_bytes(texts) -> Ragged:
    return Ragged.of_bytes(pa.array(["skipped", *texts], pa.string())[1:])


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_hashes_match_only_for_equal_words(texts):
    hashes = Words.of(_to_ragged_bytes(texts)).hashes()
    assert hashes.lengths.tolist() == [len(split_words(text)) for text in texts]
    words = [word for text in texts for word in split_words(text)]
    assert (
        len(set(words))
        == len(set(hashes.values))
        == len(set(zip(words, hashes.values)))
    )


def test_word_hash_depends_on_every_byte():
    words = [
        "a" * i + "b" + "a" * (length - i)
        for length in range(45)
        for i in range(length + 1)
    ]
    assert len(set(Words.of(_to_ragged_bytes(words)).hashes().values)) == len(words)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_ngrams_do_not_cross_text_boundaries(texts):
    encoded = [(text or "").encode() for text in texts]
    expected = [
        int.from_bytes((text + bytes(2))[i : i + 3])
        for text in encoded
        for i in range(len(text))
    ]
    assert byte_ngrams(_to_ragged_bytes(texts), 3).tolist() == expected


@HYPOTHESIS_SETTINGS
@given(st.lists(TEXTS, max_size=5))
def test_undersized_cache_returns_correct_results(batches):
    cache = WordCache(
        lambda words: Ragged.of_sequences(words, np.int32), slot_bits=2, room=16
    )
    for texts in batches:
        actual = [
            bytes(ids.tolist())
            for ids in cache.encoded(Words.of(_to_ragged_bytes(texts)))
        ]
        assert actual == ["".join(split_words(text)).encode() for text in texts]


def test_slice_batches_respects_row_limit_and_preserves_rows():
    batch = pa.record_batch(
        {"text": [None] * 3000 + ["z" * 3 * SLICE_BYTES] + ["z" * 1000] * 2000}
    )
    slices = list(slice_batches([batch, batch[:0]]))
    assert pa.concat_batches(slices) == batch
    assert max(batch_slice.num_rows for batch_slice in slices) <= SLICE_ROWS


def test_map_groups_does_not_split_groups_across_slices(spark):
    def get_group_sizes(batch, groups):
        return {"size": [group.stop - group.start for group in groups]}

    df = spark.range(10_000).selectExpr("if(id < 3000, -1, id % 1000) AS key")
    assert sorted(
        row.size
        for row in map_groups(df, "key", get_group_sizes, "size long").collect()
    ) == [7] * 1000 + [3000]


def test_logistic_regression_recovers_true_weights():
    features = np.random.default_rng(0).normal(1, 1, (500, 3))
    weights = np.array([[2.0], [-1.0], [0.0]])
    model = fit_logistic(features, sigmoid(features @ weights + 0.5), penalty=1e-6)
    assert np.allclose(model.weights, weights, atol=0.02) and np.allclose(
        model.bias, 0.5, atol=0.02
    )
