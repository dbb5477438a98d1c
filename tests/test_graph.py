"""Tests for connected components and successor chains against brute-force references."""

from __future__ import annotations

import random
import shutil
from collections import defaultdict

import pyarrow.compute as pc
import pyarrow.parquet as pq

from shelfwatch.operators.graph import connected_components, resolve_successor_chains
from shelfwatch.reports.lots import lot_recall_groups
from shelfwatch.sources.scratch import stored
from tests.support import assert_same_rows, collect_rows, run_duckdb_sql


def find_component_min_ids(memberships):
    """Map each node to the minimum ID in its component, using union-find over nodes that share a link."""
    parent, first_node_by_link = {}, {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for node, link in memberships:
        min_root, max_root = sorted(
            [find_root(node), find_root(first_node_by_link.setdefault(link, node))]
        )
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def test_connected_components_with_long_path_hub_and_isolated_nodes(spark, either_size):
    path = random.Random(7).sample(range(40), 40)
    memberships = [
        (node, link) for index, node in enumerate(path) for link in (index, index + 1)
    ]
    memberships += [(node, 1000) for node in range(100, 160)] * 2 + [
        (node, 2000 + node) for node in range(200, 210)
    ]
    expected = [
        (node, root)
        for node, root in find_component_min_ids(memberships).items()
        if node != root
    ]
    components_df = connected_components(
        stored(spark.createDataFrame(memberships, "node int, link int"))
    )
    assert_same_rows(collect_rows(components_df), expected)


def test_connected_components_ignores_null_links(spark):
    memberships_df = spark.createDataFrame(
        [(1, None), (2, None), (3, 7), (4, 7)], "node int, link int"
    )
    assert_same_rows(collect_rows(connected_components(memberships_df)), [(4, 3)])


def test_resolves_converging_successor_chains(spark, either_size):
    successors = (
        {node: node + 1 for node in range(37)}
        | {37: None, 99: None}
        | dict.fromkeys(range(50, 90), 20)
    )
    expected = []
    for node in successors:
        last_node, hops = node, 0
        while successors[last_node] is not None:
            last_node, hops = successors[last_node], hops + 1
        expected.append((node, last_node, hops))
    chains_df = resolve_successor_chains(
        spark.createDataFrame(list(successors.items()), "node int, successor int")
    )
    assert_same_rows(collect_rows(chains_df), expected)


def test_recall_groups_match_union_find(spark, tangled):
    columns = "country_code, store_no, task_id, article_no, lot_no, sub_article_no, best_before"
    versions = run_duckdb_sql(tangled, f"SELECT {columns} FROM task_versions")
    memberships = []
    for country, store, task_id, article, lot, sub_article, best_before in versions:
        task = (country, store, task_id)
        memberships.append((task, task))
        if lot := (lot or "").strip(" ").encode().upper():
            memberships.append((task, (country, article, lot)))
        if sub_article is not None and best_before is not None:
            memberships.append((task, (country, store, sub_article, best_before)))
    groups = defaultdict(list)
    for task, root in find_component_min_ids(memberships).items():
        groups[root].append(task)
    expected = [
        (*task, *root[1:], len(tasks), len({store for _, store, _ in tasks}))
        for root, tasks in groups.items()
        for task in tasks
    ]
    assert max(row[-1] for row in expected) > 1
    assert_same_rows(collect_rows(lot_recall_groups(spark, tangled)), expected)


def test_recall_groups_are_independent_of_lot_number_length(spark, tangled, tmp_path):
    tasks_path = (
        shutil.copytree(tangled, tmp_path / "long_lots") / "task_versions.parquet"
    )
    versions = pq.read_table(tasks_path)
    padded_lots = pc.replace_substring_regex(
        versions["lot_no"], "^( *)([^ ])", rf"\1{'x' * 5000}\2"
    )
    pq.write_table(
        versions.set_column(
            versions.column_names.index("lot_no"), "lot_no", padded_lots
        ),
        tasks_path,
    )
    assert_same_rows(
        collect_rows(lot_recall_groups(spark, str(tasks_path.parent))),
        collect_rows(lot_recall_groups(spark, tangled)),
    )
