"""Tests that skew-aware operators match native windows and joins while distributing hot keys across tasks."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwatch.operators.groups import (
    GroupMax,
    GroupedRows,
    LastNonNull,
    GroupMin,
    Lead,
    Lag,
    RunningSum,
)
from shelfwatch.operators.sizing import (
    SMALL_ROWS_SETTING,
    broadcast_if_small,
    is_small,
    materialize_if_large,
)
from shelfwatch.operators.skew import (
    HotKeys,
    hot_key_condition,
    find_hot_keys,
    lookup,
    filter_by_scope,
)
from shelfwatch.operators.versions import get_first_version
from shelfwatch.session import default_setting
from shelfwatch.sources.scratch import scratch_scope, stored
from tests.support import assert_same_rows, get_physical_plan, collect_rows

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def skewed(spark):
    """Build skewed data: a third of the rows share one key, a third have a null key, and values have long null runs."""
    return stored(
        spark.range(NUM_ROWS).selectExpr(
            "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 200) END AS key",
            "if(id % 7 = 0, NULL, id % 2) AS part",
            "id * 7919 % 3001 AS time",
            "if(time BETWEEN 400 AND 2200 OR id % 5 = 0, NULL, id % 11 - 5) AS value",
        )
    )


def test_hot_key_condition_matches_only_partition_sized_groups(skewed, large_inputs):
    assert {
        row.key for row in skewed.where(hot_key_condition(skewed, ["key"])).collect()
    } == {"hot", None}
    assert hot_key_condition(skewed, ["time"]) is None
    assert hot_key_condition(skewed.where("false"), ["key"]) is None


@pytest.mark.parametrize("within", [[], ["part"]])
def test_scan_and_share_match_native_window_functions(skewed, large_inputs, within):
    group_window = Window.partitionBy("key", *within)
    ordered_window = group_window.orderBy(F.desc("time"))
    expected_df = skewed.withColumns(
        {
            "total": F.sum("value").over(ordered_window),
            "latest": F.last("value", ignorenulls=True).over(ordered_window),
            "before": F.lag("value").over(ordered_window),
            "after": F.lead("value").over(ordered_window),
        }
    ).where("time % 4 > 0")
    expected_df = expected_df.withColumns(
        {
            "again": F.sum("before").over(ordered_window),
            "low": F.min("total").over(group_window),
            "high": F.max("time").over(group_window),
        }
    )
    actual = (
        GroupedRows.of(skewed, ["key"])
        .ordered([F.desc("time")], within)
        .scan(
            total=RunningSum("value"),
            latest=LastNonNull("value"),
            before=Lag("value"),
            after=Lead("value"),
        )
        .where(F.expr("time % 4 > 0"))
        .scan(again=RunningSum("before"))
        .share(within, low=GroupMin("total"), high=GroupMax("time"))
    )
    assert actual.hot is not None
    assert_same_rows(
        collect_rows(actual.rows().select(expected_df.columns)),
        collect_rows(expected_df),
    )


def test_duplicate_rows_are_distributed_across_partitions(spark, large_inputs):
    duplicates_df = stored(
        spark.range(NUM_ROWS).selectExpr("'same' AS key", "0 AS time")
    )
    numbered_df = (
        GroupedRows.of(duplicates_df, ["key"])
        .ordered(["time"])
        .scan(place=RunningSum(F.lit(1)))
        .hot
    )
    assert sorted(row.place for row in numbered_df.collect()) == list(
        range(1, NUM_ROWS + 1)
    )
    partition_counts = (
        numbered_df.groupBy(F.spark_partition_id()).agg(F.count("place")).collect()
    )
    assert max(row_count for _, row_count in partition_counts) < NUM_ROWS / 3


def test_expensive_input_is_materialized_only_with_known_hot_keys(skewed, large_inputs):
    expensive_df = skewed.where("time % 2 = 0").distinct()
    cheap_df = skewed.where("time % 2 = 1").drop("part")
    union_df = expensive_df.unionByName(cheap_df, allowMissingColumns=True)
    expected_df = union_df.withColumn(
        "high", F.max("time").over(Window.partitionBy("key"))
    )
    for hot_keys, expected_table_count in (
        (HotKeys(("key",)), 0),
        (find_hot_keys(skewed, ["key"]), 1),
    ):
        with scratch_scope() as scratch:
            actual_df = (
                GroupedRows.of_costly(
                    expensive_df, ["key"], hot_keys, beside=[cheap_df]
                )
                .share(high=GroupMax("time"))
                .rows()
            )
            assert len(scratch) == expected_table_count
            assert_same_rows(
                collect_rows(actual_df.select(expected_df.columns)),
                collect_rows(expected_df),
            )
    with pytest.raises(ValueError, match="divide"):
        GroupedRows.of(skewed, ["key"], HotKeys(("key", "part")))


def test_scan_requires_ordering(skewed):
    with pytest.raises(ValueError, match="ordered"):
        GroupedRows.of(skewed, ["key"]).scan(total=RunningSum("value"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_native_join(skewed, large_inputs, how):
    lookup_df = (
        skewed.where("key IS NULL OR key > '5'")
        .groupBy("key")
        .agg(F.count("*").alias("size"))
    )
    assert_same_rows(
        collect_rows(lookup(skewed, lookup_df, ["key"], how)),
        collect_rows(skewed.join(lookup_df, ["key"], how)),
    )


def test_lookup_rejects_mismatched_join_key_types(skewed):
    with pytest.raises(TypeError, match="same types"):
        lookup(skewed, skewed.selectExpr("int(time) AS time"), ["time"])


def test_filter_by_scope_is_null_safe(spark, skewed, either_size):
    scope_df = spark.sql("SELECT string(NULL) AS key")
    assert filter_by_scope(skewed, scope_df).count() == NUM_ROWS / 3
    assert filter_by_scope(skewed, scope_df, inside=False).count() == 2 * NUM_ROWS / 3


def test_only_small_inputs_are_broadcast(spark, skewed, either_size):
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = get_physical_plan(
            skewed.join(broadcast_if_small(skewed.select("time")), "time")
        )
    assert ("BroadcastHashJoin" in plan) == is_small(skewed)


def test_only_large_inputs_are_materialized(skewed, either_size):
    assert (
        "Exchange" in get_physical_plan(materialize_if_large(skewed.distinct()))
    ) == is_small(skewed)


def test_highly_compressed_hot_group_is_split_with_default_settings(spark):
    duplicates_df = stored(spark.range(2_000_000).selectExpr("1 AS key", "0 AS time"))
    assert (
        sum(
            Path(path.removeprefix("file:")).stat().st_size
            for path in duplicates_df.inputFiles()
        )
        < 100_000
    )
    assert not is_small(duplicates_df)
    slice_counts_df = (
        GroupedRows.of(duplicates_df, ["key"])
        .ordered(["time"])
        .hot.groupBy("_slice")
        .count()
    )
    assert max(row["count"] for row in slice_counts_df.collect()) < 700_000


def test_is_small_triggers_no_spark_job_for_few_files(spark, tmp_path):
    table_path = str(tmp_path / "with space")
    sc = spark.sparkContext
    df = spark.range(90, numPartitions=2).selectExpr(
        "id", "concat('a/%', id % 3) AS part"
    )
    df.write.partitionBy("part").parquet(table_path)
    input_dfs = spark.read.parquet(table_path).select("id"), stored(spark.range(10))
    initial_job_ids = set(sc.statusTracker().getJobIdsForGroup())
    for max_rows, expected_small in ((99, False), (100, True)):
        with default_setting(spark, SMALL_ROWS_SETTING, max_rows):
            assert is_small(input_dfs[0].union(input_dfs[1])) == expected_small
    assert set(sc.statusTracker().getJobIdsForGroup()) <= initial_job_ids


def test_is_small_counts_distinct_inputs_of_equal_size_separately(spark, skewed):
    with default_setting(spark, SMALL_ROWS_SETTING, NUM_ROWS):
        assert is_small(skewed.union(skewed)) and not is_small(
            skewed.union(stored(skewed))
        )


def test_get_first_version_applies_partial_window_limit_before_shuffle(skewed):
    assert "row_number(), 1, Partial" in get_physical_plan(
        get_first_version(skewed, ["key"], ["time"])
    )
