"""Referential integrity audits of the sources. Violations silently drop or duplicate published rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.operators.dimensions import join_applicable_rules
from shelfwatch.operators.sets import union_by_name
from shelfwatch.operators.versions import get_first_version
from shelfwatch.plans.stock import filter_series
from shelfwatch.plans.tasks import key_by_task
from shelfwatch.sources.catalog import Sources
from shelfwatch.vocabulary import (
    TASK_SHUFFLE_KEY,
    ITEM_KEY,
    STORE_KEY,
    SYSTEM_STOCK,
    TASK_KEY,
)


def count_orphans(
    link_name: str, child_df: DataFrame, parent_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Count the distinct join keys in ``child_df`` per store, and how many are missing from ``parent_df``."""
    parent_keys_df = (
        parent_df.select(*join_keys).distinct().withColumn("present", F.lit(True))
    )
    return (
        child_df.select(*dict.fromkeys([*STORE_KEY, *join_keys]))
        .distinct()
        .join(parent_keys_df, join_keys, "left")
        .groupBy(*STORE_KEY, F.lit(link_name).alias("link"))
        .agg(
            F.count("*").alias("subjects"),
            F.expr("count_if(present IS NULL) AS orphans"),
        )
    )


def source_link_audit(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count orphaned checks, results, items and articles per store."""
    sources = Sources(spark, data_dir, run.countries)
    checks_df = key_by_task(sources.checks)
    stock_df = filter_series(sources.stock, SYSTEM_STOCK)
    audits = [
        count_orphans("check_to_task", checks_df, sources.tasks, TASK_KEY),
        count_orphans(
            "result_to_check", key_by_task(sources.results), checks_df, TASK_KEY
        ),
        count_orphans("task_to_stock", sources.tasks, stock_df, ITEM_KEY),
        count_orphans("report_to_stock", sources.reports, stock_df, ITEM_KEY),
        count_orphans(
            "task_to_article",
            sources.tasks,
            sources.articles,
            ["country_code", "article_no"],
        ),
    ]
    return union_by_name(*audits)


def rule_coverage_audit(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count tasks per rule with no matching rule row, multiple matches, or conflicting grace periods."""
    sources = Sources(spark, data_dir, run.countries)
    first_versions_df = get_first_version(sources.tasks, TASK_KEY).dropna(
        subset="rule_id"
    )
    return (
        join_applicable_rules(
            first_versions_df, sources.rules, ["grace_days", "is_active"], "left"
        )
        .groupBy(*TASK_SHUFFLE_KEY, "rule_id")
        .agg(
            F.count("is_active").alias("covers"),
            F.expr("min(grace_days) < max(grace_days) AS conflict"),
        )
        .groupBy("country_code", "rule_id")
        .agg(
            F.count("*").alias("tasks"),
            F.expr("count_if(covers = 0) AS uncovered"),
            F.expr("count_if(covers > 1) AS multiply_covered"),
            F.count_if("conflict").alias("conflicting"),
        )
    )
