"""NN-descent (Dong, Charikar and Li, 2011): build an approximate k-NN graph by inner product using local joins.

The graph is a table of *neighbour lists*. Each ``node`` has its current nearest neighbours (``near``), their
``scores``, and the subset added in the last iteration (``fresh``). Each iteration joins every node's forward
and reverse links to their vectors and compares the members of each neighbourhood pairwise. All scores
are computed exactly, in double precision, so that near-duplicates can be distinguished.

Neighbourhoods are partitioned into *cells* of bounded size, and each vector is shuffled at most once per cell.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.batches import (
    ColumnDict,
    BatchIterator,
    repartition_by_index,
    map_groups,
    map_slices,
    align_batches_to_groups,
    with_batch_columns,
)
from shelfwatch.llm.frames import eager_shuffle_cleanup
from shelfwatch.llm.ragged import Ragged, binaries_to_matrix, concat_ranges
from shelfwatch.operators.sets import union_by_name
from shelfwatch.operators.sizing import is_small
from shelfwatch.sources.scratch import iterate_until_converged, stored

MAX_ITERATIONS = 200
# Maximum reverse links per node, as a multiple of the graph degree.
REVERSE_LINK_FACTOR = 2

_CELL_BYTES = 128 << 20
_INIT_ROUNDS = 2
_ROWS_PER_MATMUL = 128
_CANDIDATES_PER_PRUNE = 1 << 20
# Constants for a multiplicative hash that gives identical results in Spark and NumPy.
_PRIME, _MULTIPLIER = 2**31 - 1, 1_103_515_245

Candidates = tuple[np.ndarray, np.ndarray, np.ndarray]
"""Parallel arrays of source node ids, candidate neighbour ids and scores."""


def infer_vector_dtype(df: DataFrame) -> str:
    """Return the NumPy dtype that represents the elements of the ``embedding`` column losslessly."""
    return "<f4" if dict(df.dtypes)["embedding"] == "array<float>" else "<f8"


@dataclass(frozen=True)
class VectorSpace:
    """Serialization layout of an index: vectors as bytes at source precision, node ids in the narrowest type that fits."""

    dimensions: int
    precision: str
    node_type: str
    nodes: int
    cells: int

    @classmethod
    def of(cls, nodes: DataFrame, degree: int) -> VectorSpace:
        """Infer the layout from ``node`` and ``embedding``. Cells are sized to fit in memory, with at least one per core."""
        agg_exprs = (
            F.max(F.size("embedding")),
            F.count("*"),
            F.count(F.col("node").try_cast("int")),
        )
        dimensions, num_nodes, num_int_ids = nodes.agg(*agg_exprs).first()
        precision = infer_vector_dtype(nodes)
        shuffle_bytes = (
            num_nodes * 2 * degree * (dimensions or 1) * np.dtype(precision).itemsize
        )
        num_cells = max(
            math.ceil(shuffle_bytes / _CELL_BYTES),
            nodes.sparkSession.sparkContext.defaultParallelism,
        )
        return cls(
            dimensions or 1,
            precision,
            "int" if num_int_ids == num_nodes else "long",
            num_nodes,
            num_cells,
        )

    @property
    def offers(self) -> str:
        """The DDL schema of candidate neighbour rows."""
        return f"node long, near array<{self.node_type}>, scores array<double>"

    def cell(self, node_col: str) -> Column:
        """Return an expression that hashes the node id in ``node_col`` to its cell."""
        return (
            F.pmod(F.col(node_col).cast("long"), _PRIME)
            * _MULTIPLIER
            % _PRIME
            % self.cells
        ).alias("cell")

    def cells_of(self, node_ids: np.ndarray) -> np.ndarray:
        """Hash each node id to its cell."""
        return node_ids.astype(np.int64) % _PRIME * _MULTIPLIER % _PRIME % self.cells

    def with_vectors(self, df: DataFrame) -> DataFrame:
        """Replace ``embedding`` with a binary ``vector`` column, truncated or zero-padded to ``dimensions``."""

        def serialize(batch: pa.RecordBatch) -> ColumnDict:
            embeddings = Ragged.of_lists(batch["cut"])
            vectors = np.zeros((batch.num_rows, self.dimensions), self.precision)
            vectors[embeddings.owners, concat_ranges(0, embeddings.lengths)] = (
                embeddings.values
            )
            return {"vector": Ragged.of_rows(vectors).to_binaries()}

        truncated = F.slice("embedding", 1, self.dimensions).alias("cut")
        return with_batch_columns(df, [truncated], serialize, "vector binary").drop(
            "embedding"
        )

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Deserialize binary vectors into a matrix with one row per vector."""
        return binaries_to_matrix(vectors, self.precision, self.dimensions)

    def empty_lists(
        self, df: DataFrame, *passthrough_cols: str, fresh: str = "array()"
    ) -> DataFrame:
        """Create an empty neighbour list for each ``node``, preserving ``passthrough_cols``."""
        return df.selectExpr(
            "node",
            *passthrough_cols,
            f"CAST(array() AS array<{self.node_type}>) AS near",
            "CAST(array() AS array<double>) AS scores",
            f"CAST({fresh} AS array<{self.node_type}>) AS fresh",
        )


def floor(k: int) -> Column:
    """Return the score threshold for entering a top-``k`` neighbour list, or -inf if the list is not full."""
    return F.coalesce(F.get("scores", k - 1), F.lit(-math.inf)).alias("floor")


def _top_k_per_group(
    groups: Iterable[np.ndarray], neighbours: np.ndarray, scores: np.ndarray, k: int
) -> Ragged:
    """Return each group's top-``k`` indices. Ties go to the lower node id; duplicates keep their first occurrence."""
    top_indices = []
    for indices in groups:
        indices = indices[np.unique(neighbours[indices], return_index=True)[1]]
        top_indices.append(indices[np.argsort(-scores[indices], kind="stable")[:k]])
    return Ragged.of_lengths(np.concatenate(top_indices), list(map(len, top_indices)))


def merge_candidates(
    neighbour_lists: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Merge candidates into the neighbour lists, keeping the top ``k`` per node."""
    passthrough_cols = neighbour_lists.drop("near", "scores", "fresh").columns

    def merge_batch(batch: pa.RecordBatch, groups: list[slice]) -> ColumnDict:
        neighbours = Ragged.of_lists(batch["near"])
        scores = Ragged.of_lists(batch["scores"]).values
        is_list = batch["is_list"].is_valid()
        is_new = ~is_list.to_numpy(zero_copy_only=False)[neighbours.owners]
        group_indices = (
            np.arange(neighbours.bounds[group.start], neighbours.bounds[group.stop])
            for group in groups
        )
        top_k = _top_k_per_group(
            (idx[np.argsort(is_new[idx], kind="stable")] for idx in group_indices),
            neighbours.values,
            scores,
            k,
        )
        top_neighbours = Ragged(neighbours.values[top_k.values], top_k.bounds)
        return {
            **{name: batch[name].filter(is_list) for name in passthrough_cols},
            "near": top_neighbours.to_lists(),
            "scores": Ragged(scores[top_k.values], top_k.bounds).to_lists(),
            "fresh": top_neighbours.where(is_new[top_k.values]).to_lists(),
        }

    combined = union_by_name(
        neighbour_lists.drop("fresh").withColumn("is_list", F.lit(True)), candidates
    )
    return map_groups(
        combined, "node", merge_batch, ", ".join(map(" ".join, neighbour_lists.dtypes))
    )


def _prune_candidates(candidates: list[Candidates], degree: int) -> ColumnDict:
    """Return one row per source node with its top ``degree`` candidates."""
    sources, neighbours, scores = map(np.concatenate, zip(*candidates))
    order = np.argsort(sources)
    unique_sources, starts = np.unique(sources[order], return_index=True)
    top_k = _top_k_per_group(np.split(order, starts[1:]), neighbours, scores, degree)
    neighbours, scores = (
        Ragged(values[top_k.values], top_k.bounds).to_lists()
        for values in (neighbours, scores)
    )
    return {"node": unique_sources, "near": neighbours, "scores": scores}


def _generate_candidates_by_cell(
    members: DataFrame,
    num_cells: int,
    join_fn: Callable[[pa.RecordBatch], Iterator[Candidates]],
    space: VectorSpace,
    degree: int,
) -> DataFrame:
    """Repartition by ``cell`` and apply ``join_fn`` to each cell to generate candidates."""

    def generate_candidates(batches: BatchIterator) -> Iterator[ColumnDict]:
        buffer, num_buffered = [], 0
        for batch in align_batches_to_groups(batches, "cell"):
            starts = np.unique(batch["cell"].to_numpy(), return_index=True)[1]
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                for candidates in join_fn(batch[start:end]):
                    buffer.append(candidates)
                    if (
                        num_buffered := num_buffered + len(candidates[0])
                    ) >= _CANDIDATES_PER_PRUNE:
                        yield _prune_candidates(buffer, degree)
                        buffer, num_buffered = [], 0
        if num_buffered:
            yield _prune_candidates(buffer, degree)

    return map_slices(
        repartition_by_index(members, F.col("cell"), num_cells).sortWithinPartitions(
            "cell"
        ),
        generate_candidates,
        space.offers,
    )


def _generate_initial_candidates(
    nodes: DataFrame, space: VectorSpace, degree: int, bucket_size: int
) -> DataFrame:
    """Find each node's top candidates in random buckets. A permanent ring per bucket keeps every node reachable."""

    def join_bucket(bucket: pa.RecordBatch) -> Iterator[Candidates]:
        bucket = bucket.sort_by("node")
        node_ids = bucket["node"].to_numpy()
        vectors = space.matrix(bucket["vector"]).astype(float)
        for rows in np.array_split(
            np.arange(len(node_ids)), math.ceil(len(node_ids) / _ROWS_PER_MATMUL)
        ):
            scores = vectors[rows] @ vectors.T
            scores[rows - rows[0], (rows + 1) % len(node_ids)] = np.inf
            scores[rows - rows[0], rows] = -np.inf
            top_k = np.argpartition(scores, -min(degree, len(node_ids)))[:, -degree:]
            src_idx, top_idx = np.nonzero(top_k != rows[:, None])
            yield node_ids[rows[src_idx]], node_ids[top_k[src_idx, top_idx]], scores[
                src_idx, top_k[src_idx, top_idx]
            ]

    num_buckets = max(1, math.ceil(space.nodes / bucket_size))
    bucket_ids = (
        F.pmod(F.xxhash64("node", F.lit(round_idx)), num_buckets)
        + round_idx * num_buckets
        for round_idx in range(_INIT_ROUNDS)
    )
    members = nodes.select(
        "node", "vector", F.explode(F.array(*bucket_ids)).alias("cell")
    )
    return _generate_candidates_by_cell(
        members, _INIT_ROUNDS * num_buckets, join_bucket, space, degree
    )


def _prune_reverse_links(graph: DataFrame, degree: int) -> DataFrame:
    """Return the ``hub`` to ``near`` links, capping each node's reverse links, as in the paper, to the top-scoring ones.

    If few nodes exceed the cap, only their incoming links are shuffled for ranking.
    """
    links = graph.selectExpr(
        "node AS hub", "fresh", "inline(arrays_zip(near, scores))"
    ).selectExpr(
        "hub", "bigint(near) AS near", "scores", "array_contains(fresh, near) AS is_new"
    )

    def keep_top_links(df: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("near").orderBy(F.desc("scores"), "hub")
        )
        return (
            df.withColumn("place", rank)
            .where(F.col("place") <= REVERSE_LINK_FACTOR * degree)
            .drop("place")
        )

    hot_nodes = stored(
        links.groupBy("near")
        .count()
        .where(F.col("count") > REVERSE_LINK_FACTOR * degree)
        .select("near")
    )
    if not is_small(hot_nodes):
        return keep_top_links(links)
    hot_links, other_links = (
        links.join(F.broadcast(hot_nodes), "near", how)
        for how in ("left_semi", "left_anti")
    )
    return other_links.unionByName(keep_top_links(hot_links))


def build_neighbourhoods(
    graph: DataFrame, space: VectorSpace, degree: int
) -> DataFrame:
    """Return each ``node`` with its score threshold (``floor``) and ``hubs``: itself and its forward and reverse neighbours.

    The first ``new_hubs`` entries of ``hubs`` come from links added in the last iteration.
    """
    bidirectional_expr = (
        "inline(array((hub, near AS node), (near AS hub, hub AS node)))"
    )
    self_links = graph.select("node", F.col("node").alias("hub"), floor(degree))
    pairs = union_by_name(
        _prune_reverse_links(graph, degree).selectExpr(bidirectional_expr, "is_new"),
        self_links,
    )
    hub = F.col("hub").cast(space.node_type)
    is_new = F.col("is_new").eqNullSafe(True)
    new_hubs, old_hubs = (
        F.collect_list(F.when(condition, hub)) for condition in (is_new, ~is_new)
    )
    return pairs.groupBy("node").agg(
        F.max("floor").alias("floor"),
        F.array_union(new_hubs, old_hubs).alias("hubs"),
        F.size(F.array_distinct(new_hubs)).alias("new_hubs"),
    )


def _group_hubs_by_cell(members: DataFrame, space: VectorSpace) -> DataFrame:
    """Group each node's hubs by ``cell``, returning one row of ``new_hubs`` and ``old_hubs`` per node and cell."""

    def split_by_cell(batch: pa.RecordBatch) -> ColumnDict:
        hubs = Ragged.of_lists(batch["hubs"])
        order = np.argsort(
            keys := hubs.owners * space.cells + space.cells_of(hubs.values)
        )
        unique_keys, counts = np.unique(keys, return_counts=True)
        hubs_by_cell = Ragged.of_lengths(hubs.values[order], counts)
        is_new = (
            concat_ranges(0, hubs.lengths) < batch["new_hubs"].to_numpy()[hubs.owners]
        )[order]
        return {
            "cell": unique_keys % space.cells,
            "new_hubs": hubs_by_cell.where(is_new).to_lists(),
            "old_hubs": hubs_by_cell.where(~is_new).to_lists(),
            **{
                name: batch[name].take(unique_keys // space.cells)
                for name in ("node", "vector", "floor")
            },
        }

    hubs_schema = ", ".join(
        f"{name} array<{space.node_type}>" for name in ("new_hubs", "old_hubs")
    )
    return map_slices(
        members,
        partial(map, split_by_cell),
        f"cell long, node long, vector binary, floor double, {hubs_schema}",
    )


def _run_local_joins(
    graph: DataFrame, nodes: DataFrame, space: VectorSpace, degree: int
) -> DataFrame:
    """Find candidates above each node's threshold within its neighbourhoods, skipping old pairs as already compared."""

    def join_cell(cell: pa.RecordBatch) -> Iterator[Candidates]:
        node_ids = cell["node"].to_numpy()
        thresholds = cell["floor"].to_numpy()
        vectors = space.matrix(cell["vector"])
        new_hubs, old_hubs = (
            Ragged.of_lists(cell[name]) for name in ("new_hubs", "old_hubs")
        )
        hubs = np.append(new_hubs.values, old_hubs.values)
        row_indices = np.append(new_hubs.owners, old_hubs.owners)
        order = np.argsort(hubs, kind="stable")
        for indices in np.split(order, np.flatnonzero(np.diff(hubs[order])) + 1):
            if not (num_new := np.searchsorted(indices, len(new_hubs.values))):
                continue
            member_vectors = vectors[rows := row_indices[indices]].astype(float)
            scores = member_vectors @ member_vectors.T
            scores[num_new:, num_new:] = -np.inf
            np.fill_diagonal(scores, -np.inf)
            src_idx, dst_idx = np.nonzero(scores > thresholds[rows, None])
            yield node_ids[rows[src_idx]], node_ids[rows[dst_idx]], scores[
                src_idx, dst_idx
            ]

    members = build_neighbourhoods(graph, space, degree).join(
        nodes.select("node", "vector").hint("merge"), "node"
    )
    return _generate_candidates_by_cell(
        _group_hubs_by_cell(members, space), space.cells, join_cell, space, degree
    )


def run_nn_descent(
    nodes: DataFrame,
    space: VectorSpace,
    degree: int,
    tolerance: float,
    bucket_size: int,
) -> DataFrame:
    """Build neighbour lists from checkpointed ``node`` and ``vector`` rows, until the link update rate is within ``tolerance``."""

    def run_iteration(graph: DataFrame) -> DataFrame:
        return merge_candidates(
            graph, _run_local_joins(graph, nodes, space, degree), degree
        )

    def changes_above_tolerance(graph: DataFrame) -> DataFrame:
        return graph.agg(F.avg(F.size("fresh")).alias("changes")).where(
            F.col("changes") > tolerance * degree
        )

    with eager_shuffle_cleanup(nodes.sparkSession):
        initial_graph = merge_candidates(
            space.empty_lists(nodes),
            _generate_initial_candidates(nodes, space, degree, bucket_size),
            degree,
        )
        return iterate_until_converged(
            initial_graph, run_iteration, changes_above_tolerance, MAX_ITERATIONS
        )
