"""Snapshot tables, each derived from one log and fully refreshed for the countries of a run."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run, subtract_months
from shelfwatch.functions.predicates import arrived_between
from shelfwatch.operators.dimensions import filter_supported_countries
from shelfwatch.operators.groups import GroupedRows, Lead, Lag, RunningSum
from shelfwatch.operators.sizing import materialize_if_large
from shelfwatch.operators.versions import STATE_ORDER, get_latest_version
from shelfwatch.plans.stock import get_booked_levels, filter_settled_stock
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.scratch import resolve_output_path
from shelfwatch.sources.tables import Table
from shelfwatch.vocabulary import LISTING_KEY, STORE_KEY, TASK_KEY

_TRACKED_COLUMNS = ["best_before", "quantity", "rule_id", "is_deleted"]


def build_validity_periods(tasks_df: DataFrame) -> DataFrame:
    """Return one row per period in which a task's date, quantity, rule and deleted flag were unchanged (SCD Type 2).

    ``valid_to`` is exclusive, and null for a task's last period.
    """
    versions_df = get_latest_version(
        tasks_df, [*TASK_KEY, "changed_at"], STATE_ORDER
    ).select(
        *TASK_KEY,
        F.col("changed_at").alias("valid_from"),
        F.struct(*_TRACKED_COLUMNS).alias("state"),
    )
    return (
        GroupedRows.of(materialize_if_large(versions_df), TASK_KEY)
        .ordered(["valid_from"])
        .scan(state_before=Lag("state"))
        .where(F.expr("NOT state <=> state_before"))
        .scan(period_no=RunningSum(F.lit(1)), valid_to=Lead("valid_from"))
        .rows()
        .selectExpr(
            *TASK_KEY,
            "int(period_no) AS period_no",
            "valid_from",
            "valid_to",
            "state.*",
        )
    )


def daily_listing_counts(
    reports_df: DataFrame, zones_df: DataFrame, run: Run
) -> DataFrame:
    """Count listings with a missing or added best-before date, per store and day in the run's window."""
    in_window = arrived_between(run.first_day, run.last_day) & F.col(
        "missing_date"
    ).between(run.first_day, run.last_day)
    return (
        filter_supported_countries(reports_df.where(in_window), zones_df)
        .select(*LISTING_KEY, "missing_date", "has_bbd")
        .distinct()
        .groupBy(*STORE_KEY, "missing_date")
        .agg(
            F.expr("count_if(has_bbd = 'NO') AS missing_listings"),
            F.expr("count_if(has_bbd = 'YES') AS added_listings"),
        )
        .withColumn("run_date", F.lit(run.run_date))
    )


def stock_levels(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the window's stock log compacted to one level per item, series and booking time."""
    table = Table(
        spark, resolve_output_path(spark, out_dir, "stock_levels"), ["country_code"]
    )
    table.replace(
        get_booked_levels(
            filter_settled_stock(Sources(spark, data_dir, run.countries).stock, run)
        ),
        run.partitions,
    )
    return table.read()


def task_validity_history(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the task log as validity periods to support point-in-time queries."""
    table = Table(
        spark,
        resolve_output_path(spark, out_dir, "task_validity_history"),
        ["country_code"],
    )
    table.replace(
        build_validity_periods(Sources(spark, data_dir, run.countries).tasks),
        run.partitions,
    )
    return table.read()


def rolling_window_republish(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    out_dir: str | None = None,
    months_apart: int = 2,
) -> DataFrame:
    """Publish the daily listing counts for an earlier run date, then overwrite them for the current one.

    The overwrite drops days that are now outside the window and picks up late-arriving reports.
    """
    sources = Sources(spark, data_dir, run.countries)
    table = Table(
        spark,
        resolve_output_path(spark, out_dir, "daily_listing_counts"),
        ["country_code", "missing_date"],
    )
    for publish_run in (
        replace(run, run_date=subtract_months(run.run_date, months_apart)),
        run,
    ):
        table.replace(
            daily_listing_counts(sources.reports, sources.zones, publish_run),
            run.partitions,
        )
        table.discard_superseded()
    return table.read()
