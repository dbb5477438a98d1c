"""Tests for reading sources from partitioned directories and the catalog."""

from __future__ import annotations

import pytest

from shelfwatch.config import DEFAULT_RUN
from shelfwatch.plans.stock import filter_settled_stock
from shelfwatch.reports.checks import check_outcomes
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.schemas import SchemaError
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def test_partitions_are_pruned_by_date_range_and_country(spark, tangled, tmp_path):
    stock_df = Sources(spark, tangled).stock.limit(10)
    stock_df.write.partitionBy("country_code", "partition_time").parquet(
        str(tmp_path / "stock_events.parquet")
    )
    sources = Sources(spark, tmp_path, ["RO"])
    sources.verify(["stock_events"])
    plan = get_physical_plan(
        filter_settled_stock(sources.stock, DEFAULT_RUN).select("total_quantity")
    )
    (partition_filters,) = [
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    ]
    assert all(
        predicate in partition_filters
        for predicate in ["= RO", ">= 2024-03-15", "< 2025-03-15"]
    )
    assert "ReadSchema: struct<total_quantity:decimal(18,3)>" in plan


def test_reads_and_verifies_catalog_tables(spark, tangled):
    spark.read.parquet(
        f"{tangled}/check_versions.parquet"
    ).createOrReplaceGlobalTempView("check_versions")
    assert_same_rows(
        collect_rows(check_outcomes(spark, "catalog:global_temp")),
        collect_rows(check_outcomes(spark, tangled)),
    )
    with pytest.raises(SchemaError, match="^articles cannot be read"):
        Sources(spark, "catalog:global_temp").verify(["check_versions", "articles"])
