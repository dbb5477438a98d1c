"""Incremental upserts into tables that keep the latest row per key.

A merge keeps the later of the existing and incoming rows. Stale rows, duplicates and replayed
batches therefore have no effect, and a failed merge leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.functions.clocks import day_of, start_of_month
from shelfwatch.functions.predicates import arrived_between, holds
from shelfwatch.operators.skew import filter_by_scope
from shelfwatch.operators.versions import BOOKING_ORDER, STATE_ORDER, get_latest_version
from shelfwatch.plans.stock import STOCK_SERIES, filter_series
from shelfwatch.sources.buckets import BucketedTable
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.scratch import (
    resolve_output_path,
    new_scratch_folder,
    scratch_scope,
    stored,
)
from shelfwatch.sources.tables import Table
from shelfwatch.vocabulary import ITEM_KEY, TASK_KEY

_TASK_STATE_COLUMNS = [
    *TASK_KEY,
    "sub_article_no",
    "rule_id",
    "best_before",
    "quantity",
]
_STOCK_DAY_KEY = [*ITEM_KEY, "data_group", "booking_date"]


def upsert_latest(
    table: Table, batch_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> None:
    """Upsert a batch into a table, reading and rewriting only the affected partitions.

    The partition columns must be functionally dependent on the keys.
    """
    affected_partitions = (
        batch_df.select(*table.partition_by).distinct().collect()
        if table.partition_by
        else None
    )
    existing_df = table.read(affected_partitions, or_empty=batch_df.schema)
    table.replace(
        get_latest_version(existing_df.unionByName(batch_df), keys, order_by),
        affected_partitions,
    )
    table.discard_superseded()


def merge_task_versions(table: BucketedTable, versions_df: DataFrame) -> None:
    """Upsert the latest state of each task. Deleted tasks remain as tombstones so late updates cannot restore them.

    Only buckets that receive a version newer than the stored state are rewritten.
    """
    batch_df = table.placed(versions_df.select(*_TASK_STATE_COLUMNS, *STATE_ORDER))
    existing_df = filter_by_scope(
        table.read(table.touched_by(batch_df), or_empty=batch_df.schema),
        batch_df.select(*TASK_KEY).distinct(),
    )
    combined_df = batch_df.withColumn("is_known", F.lit(False)).unionByName(
        existing_df.withColumn("is_known", F.lit(True))
    )
    updates_df = (
        get_latest_version(combined_df, TASK_KEY, [*STATE_ORDER, "is_known"])
        .where("NOT is_known")
        .drop("is_known")
    )
    with scratch_scope():
        upsert_latest(table, stored(updates_df), TASK_KEY, STATE_ORDER)


def get_active_tasks(table: Table) -> DataFrame:
    """Return the tasks (lots) in a task state table that are not deleted."""
    return (
        table.read()
        .where(~holds("is_deleted"))
        .select(*_TASK_STATE_COLUMNS, "changed_at")
    )


def merge_closing_levels(table: Table, events_df: DataFrame) -> None:
    """Merge stock events into a table of daily closing levels, partitioned by ``booking_month``."""
    dated_events_df = filter_series(events_df, *STOCK_SERIES).withColumns(
        {
            "booking_date": day_of("booked_at"),
            "booking_month": start_of_month("booked_at"),
        }
    )
    upsert_latest(
        table,
        dated_events_df.select(
            *_STOCK_DAY_KEY, "total_quantity", *BOOKING_ORDER, "booking_month"
        ),
        _STOCK_DAY_KEY,
        BOOKING_ORDER,
    )


def current_tasks_merge(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the active task list by merging one batch per arrival month, then replaying the first batch."""
    tasks_df = Sources(spark, data_dir, run.countries).tasks
    table = BucketedTable(
        spark, resolve_output_path(spark, out_dir, "current_tasks"), TASK_KEY
    )
    with scratch_scope():
        # Partition the log by arrival month in one pass, so that each merge reads only its own month.
        staging_table = Table(
            spark, new_scratch_folder(spark), ["arrival_month"], regroup=False
        )
        staging_table.replace(
            tasks_df.select(
                *_TASK_STATE_COLUMNS,
                *STATE_ORDER,
                start_of_month("partition_time").alias("arrival_month"),
            )
        )
        months = staging_table.partitions()
        for month in months:
            merge_task_versions(table, staging_table.read([month]))
        merge_task_versions(table, staging_table.read(months[:1]))
    return get_active_tasks(table)


def late_stock_restatement(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert daily closing levels, restating past days when late events or corrections arrive.

    Loads the history first, then the last five days' arrivals in two batches, and finally replays
    the first of those two batches.
    """
    stock_df = Sources(spark, data_dir, run.countries).stock

    def days_before_run(days: int) -> date:
        return run.run_date - timedelta(days=days)

    history_filter = arrived_between(last=days_before_run(6))
    recent_filter = arrived_between(days_before_run(5), days_before_run(3))
    latest_filter = arrived_between(days_before_run(2))
    table = Table(
        spark, resolve_output_path(spark, out_dir, "closing_levels"), ["booking_month"]
    )
    for batch_filter in (history_filter, recent_filter, latest_filter, recent_filter):
        merge_closing_levels(table, stock_df.where(batch_filter))
    return table.read().drop("booking_month")
