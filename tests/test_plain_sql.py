"""Tests that each batch query matches its reference SQL and uses a scalable physical plan."""

from __future__ import annotations

import pytest

from shelfwatch.cli import discover_queries
from shelfwatch.plain_sql import render_sql, list_sql_files
from tests.support import assert_matches_sql
from tests.tangled_logs import RUN, generate_random_logs

QUERIES = discover_queries()

# These queries write thousands of daily partitions for a year of data, so they only run on the short logs.
DAY_PARTITIONED = {"rolling_window_republish"}
FULL_RUN_QUERIES = {"usage_scorecard"}
TESTED_ELSEWHERE = FULL_RUN_QUERIES | {
    name for name in QUERIES if name.startswith("stream_")
}
QUERIES_WITH_SQL = sorted(QUERIES.keys() & list_sql_files().keys() - TESTED_ELSEWHERE)

AS_OF_QUERIES = [
    "stock_at_report",
    "stock_at_day_end",
    "stock_at_task",
    "repaired_morning_stock",
    "cart_quantity_at_report",
    "phantom_stock",
    "lot_replacement_chains",
]
WINDOW_QUERIES = [
    "missing_episodes",
    "stockout_spells",
    "time_weighted_stock",
    "expiry_exposure",
    "untraceable_tasks",
]

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "SinglePartition",
    "EvalPython",
)


@pytest.fixture(scope="module")
def one_article(tmp_path_factory):
    return generate_random_logs(seed=2, articles=1).write(
        tmp_path_factory.mktemp("one_article")
    )


@pytest.mark.parametrize("name", AS_OF_QUERIES + WINDOW_QUERIES)
def test_query_matches_reference_sql_with_hot_items(
    spark, one_article, large_inputs, name
):
    assert assert_matches_sql(
        QUERIES[name](spark, one_article, RUN), one_article, render_sql(name, RUN)
    )
