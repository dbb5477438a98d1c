"""Validation of the raw task log before a nightly run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.functions.predicates import is_legacy, in_date_range
from shelfwatch.operators.dimensions import join_applicable_rules
from shelfwatch.operators.sizing import broadcast_if_small
from shelfwatch.session import run_concurrently
from shelfwatch.sources.catalog import Sources, parse_temporal_columns
from shelfwatch.sources.scratch import resolve_output_path
from shelfwatch.sources.tables import Table
from shelfwatch.vocabulary import STORE_KEY, TASK_KEY


def split_valid_invalid(
    raw_df: DataFrame, rules_df: DataFrame, zones_df: DataFrame, run: Run
) -> tuple[DataFrame, DataFrame]:
    """Split raw task versions into valid rows and rejected rows, with the first failed check as ``verdict``.

    Each input row appears in exactly one output, with its original values unchanged.
    """
    rejection_reason = (
        F.when(F.col("time_zone").isNull(), "unserved_country")
        .when(F.col("best_before").isNull(), "no_best_before")
        .when(F.col("created_at").isNull(), "no_creation_time")
        .when(is_legacy(), "legacy_creation")
        .when(in_date_range("created_at", run.run_date), "created_too_late")
        .when(F.col("sub_article_no").isNull(), "no_listing")
        .when(F.col("is_deleted").isNull(), "no_deleted_flag")
        .when(F.col("quantity") < 0, "negative_quantity")
    )
    # Null out rule_id on invalid rows so that the rule join alone separates valid from rejected rows.
    flagged_df = (
        parse_temporal_columns(raw_df.withColumn("original", F.struct("*")))
        .join(broadcast_if_small(zones_df), "country_code", "left")
        .withColumn("fault", rejection_reason)
        .withColumn("rule_id", F.expr("if(fault IS NULL, rule_id, NULL)"))
    )
    return (
        join_applicable_rules(flagged_df, rules_df, how="left_semi").select(
            "original.*"
        ),
        join_applicable_rules(flagged_df, rules_df, how="left_anti").selectExpr(
            "original.*", "coalesce(fault, 'no_rule') AS verdict"
        ),
    )


def validate_task_versions(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Write valid task versions to a clean table and quarantine the rest; count both per store and verdict."""
    sources = Sources(spark, data_dir, run.countries)
    sources.verify(["task_versions", "merchandise_rules", "country_zones"])
    valid_df, rejected_df = split_valid_invalid(
        sources.raw("task_versions"), sources.rules, sources.zones, run
    )
    output_path = resolve_output_path(spark, out_dir, "validated_task_versions")
    clean, quarantine = (
        Table(spark, f"{output_path}/{name}", ["country_code"], regroup=False)
        for name in ("clean", "quarantine")
    )
    run_concurrently(
        spark,
        lambda: clean.replace(valid_df, run.partitions),
        lambda: quarantine.replace(rejected_df, run.partitions),
    )
    return (
        clean.read()
        .selectExpr(*TASK_KEY, "'valid' AS verdict")
        .union(quarantine.read().select(*TASK_KEY, "verdict"))
        .groupBy(*STORE_KEY, "verdict")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("task_id").alias("task_count"),
        )
    )
