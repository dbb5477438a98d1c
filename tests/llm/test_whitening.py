"""Tests for whitening, checked against exact rational arithmetic and NumPy's covariance."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.llm.whitening import (
    DEVIATIONS_FROM_THE_MEAN_SQL,
    QuantizationGrid,
    fit_whitening,
    whiten,
    whitened_embeddings,
)
from tests.llm.corpus import (
    assert_agrees_with_sql,
    collect_by_id,
    create_df_with_duplicates_and_conflicts,
    table,
)
from tests.support import data_dir

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [-math.inf],
    [0.0, math.inf],
    [None],
]


def _create_vectors_df(spark, embeddings):
    return spark.createDataFrame(list(enumerate(embeddings)), VECTOR_SCHEMA).coalesce(2)


def _quantize(vector, dimensions):
    return tuple(
        math.floor(64 * entry) + 1_000_000
        for entry in [*vector, *[0] * (dimensions - len(vector))]
    )


@pytest.mark.parametrize(("centre", "spread"), [(0, 1), (1e12, 0.1), (0, 1e14)])
def test_covariance_is_exact_for_large_means_and_beyond_int64_range(
    spark, centre, spread
):
    mixing_matrix = np.array([[1, 0.9, 0], [0, 0.5, -0.3], [0, 0, 0.2]])
    valid_embeddings = (
        centre + spread * np.random.default_rng(2).normal(size=(40, 3)) @ mixing_matrix
    ).tolist()
    valid_embeddings += valid_embeddings[:1] * 20 + ([[], [0.5]] if spread == 1 else [])
    vectors_df = create_df_with_duplicates_and_conflicts(
        _create_vectors_df(spark, valid_embeddings + INVALID_EMBEDDINGS),
        "point",
        "whitened",
        "deviation",
    )
    model = fit_whitening(vectors_df)

    points = {_quantize(vector, 3) for vector in valid_embeddings}
    n = len(points)
    sums = list(map(sum, zip(*points)))
    scaled_deviations = [
        [n * entry - total for entry, total in zip(point, sums)] for point in points
    ]
    expected_covariance = [
        [
            float(Fraction(sum(row[a] * row[b] for row in scaled_deviations), n**3))
            for b in range(3)
        ]
        for a in range(3)
    ]
    assert (
        model.covariance.tolist() == expected_covariance and model.identity_error < 1e-9
    )

    rows_by_id = collect_by_id(whiten(vectors_df, model).drop("whitened"), "vec_id")
    assert {
        vec_id: (row.deviation, row.point) for vec_id, row in rows_by_id.items()
    } == {
        vec_id: (
            sum(
                (n * entry - total) ** 2
                for entry, total in zip(_quantize(vector, 3), sums)
            ),
            "extra",
        )
        for vec_id, vector in enumerate(valid_embeddings)
    }


@pytest.mark.parametrize(
    ("embeddings", "whitened", "explained"),
    [
        ([], [], [0]),
        ([[2.0, 3.0]] * 2, [[None, None]] * 2, [0, 0]),
        ([[1.0, 1.0], [3.0, 3.0]], [[-1, None], [1, None]], [1, 0]),
        ([[-1e300], [1e300]], [[-1], [1]], [1]),
    ],
)
def test_handles_zero_variance_components_and_out_of_range_values(
    spark, embeddings, whitened, explained
):
    vectors_df = _create_vectors_df(
        spark, embeddings + INVALID_EMBEDDINGS * bool(embeddings)
    )
    model = fit_whitening(vectors_df)
    assert model.explained == pytest.approx(explained) and model.identity_error < 1e-9
    assert [
        row.whitened for row in sorted(whiten(vectors_df, model).collect())
    ] == list(map(pytest.approx, whitened))


BOUNDARY_INTEGERS = [
    sign * (2**bits + step)
    for sign in (1, -1)
    for bits in (0, 7, 15, 31, 62)
    for step in (-1, 0)
]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(*[st.sampled_from(BOUNDARY_INTEGERS)] * 2), min_size=1))
def test_packing_round_trips_and_is_independent_of_batch(steps):
    grid = QuantizationGrid()
    points = np.array(steps) + grid.offset
    packed = grid.packed(points)
    assert grid.unpacked(packed, 2).tolist() == points.tolist()
    assert packed.to_pylist() == [
        grid.packed(point[None])[0].as_py() for point in points
    ]


def test_equal_eigenvalues_yield_identity_covariance(spark):
    vectors_df = _create_vectors_df(
        spark, [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]]
    )
    whitened = np.array(
        [
            row.whitened
            for row in whiten(vectors_df, fit_whitening(vectors_df)).collect()
        ]
    )
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(2))


def test_whitened_embeddings_match_reference_pca(spark):
    result_df = whitened_embeddings(spark, data_dir("sf0.001"))
    assert_agrees_with_sql(
        result_df.where("component = 1"), DEVIATIONS_FROM_THE_MEAN_SQL, "embeddings"
    )

    rows = sorted(table("embeddings"), key=lambda row: row["vec_id"])
    points = np.array([_quantize(row["embedding"], 64) for row in rows])
    unique_points = np.unique(points, axis=0)
    eigenvalues, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(unique_points.T, bias=True))
    )
    expected = (
        (points - unique_points.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    )[:, :16]
    actual = result_df.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    whitened = actual["whitened"].to_numpy().reshape(-1, 16)
    assert np.allclose(
        whitened * np.sign(whitened[0] * expected[0]), expected, atol=1e-8
    )
    assert np.allclose(
        actual["explained"].to_numpy().reshape(-1, 16),
        eigenvalues[:16] / eigenvalues.sum(),
        rtol=1e-10,
    )
    assert actual["identity_error"].to_numpy().max() < 1e-10
