"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.sizing import materialize_if_large
from shelfwatch.operators.skew import lookup
from shelfwatch.sources.scratch import iterate_until_converged

# This many doublings cover more nodes than any table can hold.
_MAX_DOUBLING_ITERATIONS = 64


def _with_min_node(edges: DataFrame) -> DataFrame:
    """Add each hub's minimum node as ``least``. With map-side aggregation, no task needs all of a hub's edges."""
    return lookup(
        edges, edges.groupBy("hub").agg(F.min("node").alias("least")), ["hub"], "inner"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(root AS hub, node), struct(node AS hub, root AS node)))"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    return (
        _with_min_node(_symmetrize_edges(edges))
        .where("node > hub")
        .selectExpr("node", "least(hub, least) AS root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    smaller_neighbours = _with_min_node(edges.selectExpr("node AS hub", "root AS node"))
    return smaller_neighbours.selectExpr(
        "if(node = least, hub, node) AS node", "least AS root"
    ).distinct()


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return the unconverged nodes: those with a smaller neighbour and more than one edge."""
    neighbourhoods = (
        _symmetrize_edges(edges)
        .groupBy("hub")
        .agg(F.expr("bool_or(node < hub) AND count(*) > 1 AS unsettled"))
    )
    return neighbourhoods.where("unsettled")


def connected_components(memberships: DataFrame) -> DataFrame:
    """Find the connected components formed by nodes that share links.

    Members of a link are connected to its minimum member rather than pairwise. The graph is then
    reduced to stars by alternating large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014), neither of which increases the number of edges.

    Args:
        memberships: Rows of ``node`` and ``link``, of any orderable types. Null links are ignored.

    Returns:
        One row per non-root ``node`` with its ``root``, the minimum node in its component.
    """
    members = _with_min_node(
        materialize_if_large(memberships.selectExpr("link AS hub", "node").distinct())
    )
    edges = (
        members.where("node != least").selectExpr("node", "least AS root").distinct()
    )
    return iterate_until_converged(
        edges,
        lambda edges: _small_star(materialize_if_large(_large_star(edges))),
        _find_non_star_nodes,
        _MAX_DOUBLING_ITERATIONS**2,
    )


def _pointer_jumping_step(reach: DataFrame) -> DataFrame:
    next_pointers = reach.selectExpr(
        "node AS last", "struct(last, hops, ended) AS onward"
    )
    joined = lookup(reach.where("NOT ended"), next_pointers, ["last"], "inner")
    return reach.where("ended").union(
        joined.selectExpr("node", "onward.last", "hops + onward.hops", "onward.ended")
    )


def resolve_successor_chains(successors: DataFrame) -> DataFrame:
    """Resolve each node to the end of its chain by pointer jumping, doubling the distance each iteration.

    Args:
        successors: One row per ``node`` with its ``successor``, which is null at the end of a chain
            and must otherwise have its own row. Chains may merge, but must not form cycles.

    Returns:
        ``node``, the ``last`` node of its chain, and the number of ``hops`` to it.
    """
    reach = successors.selectExpr(
        "node",
        "coalesce(successor, node) AS last",
        "bigint(successor IS NOT NULL) AS hops",
        "successor IS NULL AS ended",
    )
    return iterate_until_converged(
        reach,
        _pointer_jumping_step,
        lambda reach: reach.where("NOT ended"),
        _MAX_DOUBLING_ITERATIONS,
    ).drop("ended")
