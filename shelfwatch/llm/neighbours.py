"""Approximate nearest neighbour search by inner product, using a single neighbour graph over all vectors.

The graph is built with NN-descent and searched with a greedy beam search, for all queries at once. Each
query's *beam* has the same schema as the graph's neighbour lists. Each step joins a beam's unexpanded
(``fresh``) nodes to their neighbours and routes the query to the cells that hold those neighbours'
vectors for exact scoring. A sample of the queries is also answered by brute force, and the beams are
widened until recall by id on that sample meets the target.

Identical vectors are deduplicated into one node, identified by their lowest id, so a heavily
duplicated vector costs no more than any other.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.batches import (
    ColumnDict,
    BatchIterator,
    repartition_by_index,
    map_groups,
    map_slices,
    with_batch_columns,
)
from shelfwatch.llm.descent import (
    MAX_ITERATIONS,
    REVERSE_LINK_FACTOR,
    VectorSpace,
    run_nn_descent,
    floor,
    merge_candidates,
    build_neighbourhoods,
    infer_vector_dtype,
)
from shelfwatch.llm.frames import (
    eager_shuffle_cleanup,
    read_table,
    checkpoint_df,
    checkpoint_with_cleanup,
)
from shelfwatch.llm.ragged import Ragged
from shelfwatch.operators.sets import union_by_name
from shelfwatch.operators.sizing import is_small, materialize_if_large
from shelfwatch.operators.skew import hot_key_condition, lookup, get_shuffle_partitions
from shelfwatch.operators.versions import get_first_version
from shelfwatch.sources.scratch import iterate_until_converged

_ENTRY_NODES = 1024
_ENTRIES_PER_QUERY = 4
_MAX_BROADCAST_NODES = 1_000_000
_SAMPLED_QUERIES = 256
_STANDARD_ERRORS = 3

_log = logging.getLogger(__name__)


def _deduplicate_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid vectors and return one row per ``vec_id``, with the ``hash`` of its ``embedding``."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_vectors = vectors.where(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    hashed = valid_vectors.select(
        F.col("vec_id").cast("long"), "embedding", F.xxhash64("embedding").alias("hash")
    )
    return get_first_version(hashed, ["vec_id"], ["hash"])


def _filter_active_beams(beams: DataFrame) -> DataFrame:
    return beams.where("size(fresh) > 0")


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _compute_recall(results: DataFrame, ground_truth: DataFrame) -> tuple[float, float]:
    """Return the mean per-query recall, matching neighbours by id, and its standard error."""
    retrieved = results.selectExpr("query_id", "vec_id", "1 AS found")
    by_query = ground_truth.join(retrieved, ["query_id", "vec_id"], "left").groupBy(
        "query_id"
    )
    recalls = (
        by_query.agg(F.expr("count(found) / count(*) AS share"))
        .toArrow()["share"]
        .to_numpy()
    )
    return (
        (recalls.mean(), recalls.std() / math.sqrt(len(recalls)))
        if len(recalls)
        else (1.0, 0.0)
    )


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return Ragged.of_lengths(np.concatenate(arrays), list(map(len, arrays))).to_lists()


@dataclass(frozen=True)
class NeighbourGraph:
    """A vector index backed by checkpointed tables that store each vector once.

    Attributes:
        nodes: One row per distinct vector, with up to ``max_results + 1`` of its lowest ``ids``.
        hubs: Adjacency lists: the ``members`` of each node's neighbourhood, at most ``max_members`` per node.
    """

    space: VectorSpace
    max_results: int
    nodes: DataFrame
    hubs: DataFrame
    max_members: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        max_results: int = 20,
        degree: int = 34,
        convergence_threshold: float = 0.3,
        initial_bucket_size: int = 1024,
    ) -> NeighbourGraph:
        """Index every ``vec_id`` by its ``embedding``; other columns are ignored.

        Rows with a null id are dropped, as are vectors that are null, all zero, or contain a null or
        non-finite component. For duplicate ids, the vector with the lowest hash is kept. Shorter
        vectors are padded with zeros.

        Args:
            degree: Number of outgoing edges per node.
            convergence_threshold: NN-descent stops once an iteration replaces at most this fraction of the edges.
            initial_bucket_size: Approximate size of the two random buckets from which each node's best
                matches are taken as its initial neighbours.
        """
        id_rank = F.row_number().over(Window.partitionBy("hash").orderBy("vec_id"))
        lowest_id_rows = (
            _deduplicate_valid_vectors(vectors)
            .withColumn("place", id_rank)
            .where(F.col("place") <= max_results + 1)
        )
        agg_exprs = (
            "min(vec_id) AS node",
            "collect_list(vec_id) AS ids",
            "first(embedding) AS embedding",
        )
        distinct_vectors = checkpoint_df(
            lowest_id_rows.groupBy("hash").agg(*map(F.expr, agg_exprs))
        )
        space = VectorSpace.of(distinct_vectors, degree)
        nodes = checkpoint_df(space.with_vectors(distinct_vectors))

        def build_adjacency_lists() -> DataFrame:
            graph = run_nn_descent(
                nodes, space, degree, convergence_threshold, initial_bucket_size
            )
            return build_neighbourhoods(graph, space, degree).selectExpr(
                "node AS hub", "hubs AS members"
            )

        max_members = (1 + REVERSE_LINK_FACTOR) * degree + 1
        return cls(
            space,
            max_results,
            nodes,
            checkpoint_with_cleanup(vectors.sparkSession, build_adjacency_lists),
            max_members,
        )

    def _at_entries(self, queries: DataFrame, asking: VectorSpace) -> DataFrame:
        """Initialize each beam with the best of a fixed set of entry nodes, plus the query's own node if indexed."""
        entry_nodes = (
            self.nodes.orderBy("hash")
            .limit(_ENTRY_NODES)
            .select("node", "vector")
            .toArrow()
        )
        node_ids = entry_nodes["node"].to_numpy()
        vectors = self.space.matrix(entry_nodes["vector"]).astype(float)

        def find_nearest_entries(batch: pa.RecordBatch) -> ColumnDict:
            top_indices = np.argsort(-asking.matrix(batch["vector"]) @ vectors.T)[
                :, :_ENTRIES_PER_QUERY
            ]
            return {"entries": Ragged.of_rows(node_ids[top_indices]).to_lists()}

        with_own_node = queries.join(
            self.nodes.selectExpr("hash", "node AS own"), "hash", "left"
        )
        with_entries = with_batch_columns(
            with_own_node.withColumnRenamed("hash", "node"),
            ["vector"],
            find_nearest_entries,
            "entries array<long>",
        )
        return asking.empty_lists(
            with_entries,
            "vector",
            fresh="array_compact(array_union(entries, array(own)))",
        )

    def _within_reach(self, beams: DataFrame) -> NeighbourGraph:
        """Prune the index to the subgraph reachable in the next step, to avoid shuffling the rest.

        Return the full index if that subgraph could exceed the broadcast limit or cover every node.
        """
        frontier = beams.selectExpr("explode(CAST(fresh AS array<long>)) AS hub")
        if frontier.count() * self.max_members > min(
            self.space.nodes, _MAX_BROADCAST_NODES
        ):
            return self
        hubs = self.hubs.join(F.broadcast(frontier), "hub", "left_semi")
        reachable = hubs.selectExpr("explode(CAST(members AS array<long>)) AS node")
        return replace(
            self,
            hubs=hubs,
            nodes=self.nodes.join(F.broadcast(reachable), "node", "left_semi"),
        )

    def _requests(self, beams: DataFrame, width: int) -> DataFrame:
        """Build one scoring request per beam and ``cell``.

        ``members`` lists the cell's nodes that neighbour the beam's unexpanded nodes and are not already in the beam.
        """
        space = self.space

        def build_requests(batch: pa.RecordBatch, groups: list[slice]) -> ColumnDict:
            members = Ragged.of_lists(batch["members"])
            queries = batch.filter(batch["vector"].is_valid())
            neighbours = (
                members.values[members.bounds[group.start] : members.bounds[group.stop]]
                for group in groups
            )
            new_neighbours = list(
                map(np.setdiff1d, neighbours, Ragged.of_lists(queries["near"]))
            )
            candidates = Ragged.of_lengths(
                np.concatenate(new_neighbours), list(map(len, new_neighbours))
            )
            order = np.argsort(
                keys := candidates.owners * space.cells
                + space.cells_of(candidates.values),
                kind="stable",
            )
            unique_keys, counts = np.unique(keys, return_counts=True)
            return {
                "cell": unique_keys % space.cells,
                "members": Ragged.of_lengths(
                    candidates.values[order], counts
                ).to_lists(),
                **{
                    name: queries[name].take(unique_keys // space.cells)
                    for name in ("node", "vector", "floor")
                },
            }

        # Only a beam's first exploded row carries its state. A broadcast join keeps each beam's rows contiguous.
        state_cols = (
            F.when(F.col("place") == 0, F.col(name)).alias(name)
            for name in ("vector", "near", "floor")
        )
        frontier = beams.select(
            "*", floor(width), F.posexplode("fresh").alias("place", "hub")
        )
        frontier = frontier.select("node", F.col("hub").cast("long"), *state_cols)
        can_broadcast = is_small(self.hubs)
        expanded = frontier.join(
            self.hubs.hint("broadcast" if can_broadcast else "merge"), "hub"
        )
        schema = f"cell long, node long, vector binary, floor double, members array<{space.node_type}>"
        return map_groups(
            expanded, "node", build_requests, schema, shuffle=not can_broadcast
        )

    def _beside_their_cells(self, requests: DataFrame) -> DataFrame:
        """Co-partition nodes and requests by cell, with each cell's sorted nodes ahead of its requests.

        Hot cells are salted: their requests are spread across tasks and their nodes are replicated to each one.
        """
        requests = materialize_if_large(requests)
        combined = union_by_name(
            requests, self.nodes.select(self.space.cell("node"), "node", "vector")
        )
        num_salts = get_shuffle_partitions(combined.sparkSession)
        salts = F.array(F.lit(0))
        if (is_hot := hot_key_condition(requests, ["cell"])) is not None:
            salt_expr = f"if(members IS NULL, sequence(0, {num_salts - 1}), array(int(pmod(node, {num_salts}))))"
            salts = F.when(is_hot, F.expr(salt_expr)).otherwise(salts)
        salted = combined.withColumn("salt", F.explode(salts))
        partitioned = repartition_by_index(
            salted,
            F.col("cell") + F.col("salt"),
            self.space.cells + num_salts * (is_hot is not None),
        )
        return partitioned.sortWithinPartitions(
            "cell", "salt", F.isnotnull("members"), "node"
        )

    def _step(self, beams: DataFrame, asking: VectorSpace, width: int) -> DataFrame:
        """Score the neighbours of each beam's unexpanded nodes and keep the top ``width`` nodes per beam."""
        space = self.space

        def score_partition(batches: BatchIterator) -> Iterator[ColumnDict]:
            current_cell_key, node_rows = None, []
            for batch in batches:
                candidates = []
                columns = (
                    batch[name].to_pylist()
                    for name in ("cell", "salt", "node", "vector", "floor")
                )
                for *cell_key, node, vector, min_score, members in zip(
                    *columns, Ragged.of_lists(batch["members"])
                ):
                    if cell_key != current_cell_key:
                        current_cell_key, node_rows = cell_key, []
                    if min_score is None:
                        node_rows.append((node, np.frombuffer(vector, space.precision)))
                        continue
                    if node_rows:
                        (node_ids, vectors), node_rows = (
                            map(np.array, zip(*node_rows), (np.int64, float)),
                            [],
                        )
                    query = np.frombuffer(vector, asking.precision).astype(float)
                    scores = np.einsum(
                        "md,d->m",
                        vectors.take(node_ids.searchsorted(members), axis=0),
                        query,
                    )
                    if len(eligible := np.flatnonzero(scores >= min_score)):
                        top_indices = eligible[
                            np.argsort(-scores[eligible], kind="stable")[:width]
                        ]
                        candidates.append(
                            (node, members[top_indices], scores[top_indices])
                        )
                if candidates:
                    beam_ids, neighbour_ids, scores = zip(*candidates)
                    yield {
                        "node": beam_ids,
                        "near": _to_list_array(neighbour_ids),
                        "scores": _to_list_array(scores),
                    }

        active_beams = _filter_active_beams(beams)
        subgraph = self._within_reach(active_beams)
        scored_candidates = map_slices(
            subgraph._beside_their_cells(subgraph._requests(active_beams, width)),
            score_partition,
            space.offers,
        )
        return merge_candidates(active_beams, scored_candidates, width).union(
            beams.where("size(fresh) = 0")
        )

    def _ranked(
        self, queries: DataFrame, beams: DataFrame, other_ids_only: bool
    ) -> DataFrame:
        """Return each query's ranked results. Beams are already in rank order, so only their first nodes are needed."""
        top_nodes = F.slice(F.arrays_zip("near", "scores"), 1, self.max_results + 1)
        with_top_nodes = lookup(
            queries,
            beams.select(F.col("node").alias("hash"), top_nodes.alias("first")),
            ["hash"],
            "inner",
        )
        candidate_nodes = with_top_nodes.select("vec_id", F.inline("first")).selectExpr(
            "vec_id AS query_id", "bigint(near) AS node", "scores AS score"
        )
        with_ids = lookup(
            candidate_nodes, self.nodes.select("node", "ids"), ["node"], "inner"
        )
        candidates = with_ids.withColumn("vec_id", F.explode("ids"))
        return _top_k_per_query(
            candidates.where("vec_id != query_id") if other_ids_only else candidates,
            self.max_results,
        )

    def _true_neighbours(
        self, sample: DataFrame, asking: VectorSpace, other_ids_only: bool
    ) -> DataFrame:
        """Compute the exact nearest neighbours of a small query sample with a brute-force scan of all nodes."""
        space = self.space
        k = self.max_results
        table = sample.toArrow()
        query_ids = table["vec_id"].to_numpy()
        queries = asking.matrix(table["vector"]).astype(float)

        def scan_partition(batches: BatchIterator) -> Iterator[ColumnDict]:
            top_ids = np.empty((len(queries), 0), np.int64)
            top_scores = np.empty((len(queries), 0))
            for batch in batches:
                ids = Ragged.of_lists(batch["ids"])
                scores = (queries @ space.matrix(batch["vector"]).T).take(
                    ids.owners, axis=1
                )
                if other_ids_only:
                    scores[query_ids[:, None] == ids.values] = -np.inf
                all_ids, scores = np.hstack(
                    [top_ids, np.tile(ids.values, (len(top_scores), 1))]
                ), np.hstack([top_scores, scores])
                order = np.lexsort((all_ids, -scores))[:, :k]
                top_ids, top_scores = (
                    np.take_along_axis(values, order, axis=1)
                    for values in (all_ids, scores)
                )
            rows, cols = np.nonzero(top_scores > -np.inf)
            yield {
                "query_id": query_ids[rows],
                "vec_id": top_ids[rows, cols],
                "score": top_scores[rows, cols],
            }

        partition_top_k = map_slices(
            self.nodes.select("vector", "ids"),
            scan_partition,
            "query_id long, vec_id long, score double",
        )
        return _top_k_per_query(partition_top_k, k)

    def search(
        self,
        queries: DataFrame,
        beam_width: int = 128,
        other_ids_only: bool = False,
        min_recall: float = 0.9,
    ) -> DataFrame:
        """Find up to ``max_results`` approximate nearest neighbours for each row of ``vec_id`` and ``embedding``.

        Each query keeps a beam of its best nodes and expands their neighbours until the beam stops improving.
        Invalid queries (see :meth:`build`) return no results. Queries are deduplicated by id.

        Args:
            beam_width: Initial number of nodes per beam.
            min_recall: Target recall by id, averaged over the queries. It is measured on a query sample
                against a brute-force search, and logged. The beam width doubles until the sample recall
                exceeds the target by three standard errors, or until a beam can hold the whole index.

        Returns:
            ``query_id``, ``rank`` (starting at 1), ``vec_id`` and ``score``, the inner product of the original
            vectors in double precision. Ties are broken by lowest id.
        """
        asking = replace(self.space, precision=infer_vector_dtype(queries))
        valid_queries = checkpoint_df(
            asking.with_vectors(_deduplicate_valid_vectors(queries))
        )
        sample = checkpoint_df(
            valid_queries.orderBy(F.xxhash64("vec_id")).limit(_SAMPLED_QUERIES)
        )
        ground_truth = checkpoint_df(
            self._true_neighbours(sample, asking, other_ids_only)
        )
        beams = self._at_entries(valid_queries.drop("vec_id").distinct(), asking)
        width = max(beam_width, self.max_results + 1)
        while True:
            with eager_shuffle_cleanup(beams.sparkSession):
                beams = iterate_until_converged(
                    beams,
                    partial(self._step, asking=asking, width=width),
                    _filter_active_beams,
                    MAX_ITERATIONS,
                )
            recall, std_error = _compute_recall(
                self._ranked(sample, beams, other_ids_only), ground_truth
            )
            _log.info(
                "recall %.3f (standard error %.3f) with beams of %d nodes",
                recall,
                std_error,
                width,
            )
            if (
                recall - _STANDARD_ERRORS * std_error >= min_recall
                or width >= self.space.nodes
            ):
                return self._ranked(valid_queries, beams, other_ids_only)
            # Expand every node again, since the wider beam can hold neighbours that were previously pruned.
            beams = beams.withColumn("fresh", F.col("near"))
            width = 2 * width


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product, excluding self-matches, for each ``vec_id`` divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return NeighbourGraph.build(vectors).search(
        vectors.where("vec_id % 20 = 0"), other_ids_only=True
    )
