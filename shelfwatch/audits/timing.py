"""Audits of late-arriving data, duplicate rows and time zone mismatches in the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.functions.clocks import (
    day_of,
    to_local_date,
    start_of_month,
    utc_to_local,
)
from shelfwatch.functions.workflow import total
from shelfwatch.operators.dimensions import with_time_zone
from shelfwatch.operators.sets import union_by_name
from shelfwatch.plans.checks import get_first_open_and_done
from shelfwatch.sources.catalog import Sources, parse_temporal_columns
from shelfwatch.sources.schemas import LOG_TABLES

_LOG_MONTH_KEYS = ["log_name", "country_code", "arrival_month"]


def _lag_histogram(log_name: str, log_df: DataFrame) -> DataFrame:
    event_time_col = "booked_at" if "booked_at" in log_df.columns else "changed_at"
    return (
        log_df.groupBy(*log_df.columns)
        .count()
        .groupBy(
            F.lit(log_name).alias("log_name"),
            "country_code",
            start_of_month("partition_time").alias("arrival_month"),
            F.datediff(day_of("partition_time"), day_of(event_time_col)).alias(
                "lag_days"
            ),
        )
        .agg(F.sum("count").alias("all_rows"), F.count("*").alias("distinct_rows"))
    )


def ingestion_lag_profile(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Profile ingestion lag and duplicates per log, country and month, to size the lookback window.

    The 99th percentile is exact. It is computed from a histogram with one row per day of lag.
    """
    sources = Sources(spark, data_dir, run.countries)
    histograms = [
        _lag_histogram(name, parse_temporal_columns(sources.raw(name)))
        for name in LOG_TABLES
    ]
    window = Window.partitionBy(*_LOG_MONTH_KEYS)
    reaches_p99 = (
        F.sum("all_rows").over(window.orderBy("lag_days")) * 100
        >= F.sum("all_rows").over(window) * 99
    )
    return (
        union_by_name(*histograms)
        .withColumn("reaches_p99", reaches_p99)
        .groupBy(*_LOG_MONTH_KEYS)
        .agg(
            F.sum("all_rows").alias("row_count"),
            F.expr("sum(all_rows - distinct_rows) AS repeated_rows"),
            F.expr("sum(if(lag_days > 1, all_rows, 0)) AS late_rows"),
            F.max("lag_days").alias("max_lag_days"),
            F.expr("min(if(reaches_p99, lag_days, NULL)) AS p99_lag_days"),
        )
    )


def mixed_clock_audit(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count the cart actions that are lost because local cart times are compared with UTC action times.

    ``shifted_day`` counts the actions whose UTC date differs from the store's local date.
    """
    sources = Sources(spark, data_dir, run.countries)
    actions_df = get_first_open_and_done(sources.checks).where(
        "opened.quantity > 0 AND done.quantity > 0 AND done.changed_at >= opened.changed_at"
    )
    return (
        with_time_zone(actions_df, sources.zones)
        .withColumn(
            "lost",
            F.col("done.changed_at")
            < utc_to_local("opened.changed_at", F.col("time_zone")),
        )
        .groupBy(
            "country_code", start_of_month("opened.changed_at").alias("cart_month")
        )
        .agg(
            F.count("*").alias("actions"),
            F.count_if("lost").alias("lost_actions"),
            total(F.expr("sum(if(lost, opened.quantity, 0))")).alias("lost_quantity"),
            F.count_if(
                to_local_date("done.changed_at") != day_of("done.changed_at")
            ).alias("shifted_day"),
        )
    )
