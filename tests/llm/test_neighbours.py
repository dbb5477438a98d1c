"""Test graph-based nearest neighbour search against brute force."""

from __future__ import annotations

import logging
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfwatch.llm.descent import VectorSpace, build_neighbourhoods
from shelfwatch.llm.neighbours import NeighbourGraph, nearest_embeddings
from shelfwatch.sources.scratch import stored
from tests.llm.corpus import create_df_with_duplicates_and_conflicts

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def test_high_in_degree_node_keeps_only_top_reverse_edges(spark, either_size):
    adjacency = {node: [0, node % 29 + 1] for node in range(1, 30)} | {0: [1, 7]}
    graph_rows = [
        (node, neighbours, [float(node % 5), -1.0], neighbours[: node % 3])
        for node, neighbours in adjacency.items()
    ]
    top_sources = sorted(range(1, 30), key=lambda node: (-(node % 5), node))[:4]
    expected_hubs = {node: {node} for node in adjacency}
    expected_new_hubs = {node: set() for node in adjacency}
    for node, neighbours, _, new_neighbours in graph_rows:
        for neighbour in (
            neighbour for neighbour in neighbours if neighbour or node in top_sources
        ):
            for hubs in (
                (expected_hubs, expected_new_hubs)
                if neighbour in new_neighbours
                else (expected_hubs,)
            ):
                hubs[node].add(neighbour)
                hubs[neighbour].add(node)
    graph_df = stored(
        spark.createDataFrame(
            graph_rows,
            "node long, near array<int>, scores array<double>, fresh array<int>",
        )
    )
    rows = build_neighbourhoods(
        graph_df, VectorSpace(1, "<f4", "int", 30, 2), degree=2
    ).collect()
    assert {
        row.node: (sorted(row.hubs), set(row.hubs[: row.new_hubs]), row.floor)
        for row in rows
    } == {
        node: (sorted(expected_hubs[node]), expected_new_hubs[node], -1)
        for node in adjacency
    }


def test_recall_with_unequal_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(4500, 24)) * rng.lognormal(0, 0.3, (4500, 1))).astype(
        np.float32
    )
    matrix[::3] = matrix[0]
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(matrix)), "embedding": list(matrix)})
    )
    graph = NeighbourGraph.build(vectors_df, degree=16)
    assert graph.hubs.count() == 3001
    rows = graph.search(
        vectors_df.where("vec_id % 50 = 0"), beam_width=64, other_ids_only=True
    ).collect()

    dot_products = matrix.astype(np.float64) @ matrix.astype(np.float64).T
    np.fill_diagonal(dot_products, -np.inf)
    exact_top_k = np.argsort(-dot_products[::50].round(9), stable=True)[:, :20]
    expected_pairs = {
        (50 * i, neighbour)
        for i, neighbours in enumerate(exact_top_k)
        for neighbour in neighbours
    }
    assert len(rows) == len(expected_pairs)
    assert len(
        expected_pairs & {(row.query_id, row.vec_id) for row in rows}
    ) >= 0.95 * len(expected_pairs)
    assert all(
        row.score == pytest.approx(dot_products[row.query_id, row.vec_id], rel=1e-12)
        for row in rows
    )


def test_beam_width_increases_until_target_recall_is_met(spark):
    matrix = np.random.default_rng(1).normal(size=(3000, 48)).astype(np.float32)
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(matrix)), "embedding": list(matrix)})
    )
    graph = NeighbourGraph.build(vectors_df, degree=10)
    rows = graph.search(
        vectors_df.where("vec_id % 5 = 0"), beam_width=24, other_ids_only=True
    ).collect()

    dot_products = matrix.astype(np.float64) @ matrix.astype(np.float64).T
    np.fill_diagonal(dot_products, -np.inf)
    exact_top_k = np.argsort(-dot_products[::5])[:, :20]
    assert len(rows) == exact_top_k.size
    assert (
        np.mean([row.vec_id in exact_top_k[row.query_id // 5] for row in rows]) >= 0.9
    )
    assert graph.search(vectors_df.limit(0)).collect() == []


def test_query_distinguishes_near_duplicates_and_logs_recall_by_id(
    spark, tmp_path, caplog
):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(2000, 64)) / 8
    matrix[:600] = matrix[0] + 1e-5 * rng.normal(size=(600, 64))
    matrix = matrix.astype(np.float32)
    pq.write_table(
        pa.table({"vec_id": np.arange(2000), "embedding": list(matrix)}),
        tmp_path / "embeddings.parquet",
    )
    with caplog.at_level(logging.INFO, "shelfwatch"):
        rows = nearest_embeddings(spark, str(tmp_path)).collect()

    dot_products = matrix.astype(np.float64) @ matrix.astype(np.float64).T
    np.fill_diagonal(dot_products, -np.inf)
    exact_top_k = np.argsort(-dot_products[::20])[:, :20]
    hits = np.array(
        [row.vec_id in exact_top_k[row.query_id // 20] for row in sorted(rows)]
    )
    assert len(hits) == exact_top_k.size and min(hits.mean(), hits[:600].mean()) >= 0.9
    assert f"recall {hits.mean():.3f}" in caplog.text


def test_handles_edge_case_vectors_ties_and_unindexed_queries(spark, either_size):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (3, [1.0, 5.0]),
        (4, [-2.0]),
        (5 << 40, [3e38, 0.0]),
    ]
    invalid_rows = [
        (6, None),
        (7, []),
        (8, [0.0, -0.0]),
        (9, [1.0, None]),
        (None, [1.0]),
    ]
    invalid_rows += [(10, [math.nan, 1.0]), (11, [math.inf])]
    vectors_df = create_df_with_duplicates_and_conflicts(
        spark.createDataFrame(valid_rows + invalid_rows, VECTOR_SCHEMA).coalesce(1),
        "node",
        "score",
        "place",
    )
    queries_df = spark.createDataFrame(
        [(20, [2.0, 0.0, 9.0])] * 2 + invalid_rows, VECTOR_SCHEMA
    ).coalesce(1)
    rows = NeighbourGraph.build(vectors_df).search(queries_df).orderBy("rank").collect()
    assert [row[:3] for row in rows] == [
        (20, 1, 5 << 40),
        (20, 2, 1),
        (20, 3, 2),
        (20, 4, 3),
        (20, 5, 4),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_when_index_has_no_other_vectors(spark, rows):
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA).coalesce(1)
    queries_df = spark.sql("SELECT 0L AS vec_id, array(1f) AS embedding")
    assert (
        NeighbourGraph.build(vectors_df)
        .search(queries_df, other_ids_only=True)
        .collect()
        == []
    )
