"""Streaming jobs for the stock feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.functions.clocks import day_of, start_of_hour, seconds_interval
from shelfwatch.functions.predicates import in_stock
from shelfwatch.plans.stock import get_current_stock
from shelfwatch.session import run_concurrently
from shelfwatch.sources.catalog import Sources
from shelfwatch.streaming.jobs import LiveJob
from shelfwatch.streaming.sinks import EVENT_DAY, DeduplicatedEventLog, UpsertTable
from shelfwatch.vocabulary import ARTICLE_COLUMNS, ITEM_KEY, STORE_KEY, SYSTEM_STOCK

STOCK_EVENT_KEY = [*ITEM_KEY, "data_group", "sequence_no"]
LATE_AFTER_HOURS = 24


class StockLanding(LiveJob):
    """Ingests each stock event exactly once, across redeliveries and restarts."""

    name = "stock_landing"
    logs = ("stock_events",)

    def open_tables(self):
        self.events = DeduplicatedEventLog(
            self.spark, f"{self.folder}/events", STOCK_EVENT_KEY
        )

    def plan(self, stock):
        return stock.withColumn(EVENT_DAY, day_of("booked_at"))

    def apply(self, batch, batch_id):
        self.events.add(batch, batch_id)

    def result(self):
        return (
            self.events.read()
            .groupBy(*STORE_KEY, "data_group", F.col(EVENT_DAY).alias("booking_date"))
            .agg(
                F.count("*").alias("events"),
                F.expr("count_if(total_quantity IS NULL) AS null_levels"),
                F.max("processed_at").alias("last_processed_at"),
            )
        )


class AvailableStock(LiveJob):
    """Maintains current stock levels per item. Late events with an older booking time are ignored."""

    name = "available_stock"
    logs = ("stock_events",)
    output_mode = "update"

    def open_tables(self):
        self.levels = UpsertTable(self.spark, f"{self.folder}/levels", ITEM_KEY)

    def plan(self, stock):
        return get_current_stock(stock)

    def apply(self, batch, batch_id):
        self.levels.upsert(batch, batch_id)

    def result(self):
        return self.levels.read()


class HourlyBookings(LiveJob):
    """Counts bookings per store and hour. Events processed over a day after booking go to a separate table."""

    name = "hourly_bookings"
    logs = ("stock_events",)

    def open_tables(self):
        self.on_time = DeduplicatedEventLog(
            self.spark, f"{self.folder}/on_time", STOCK_EVENT_KEY
        )
        self.late = DeduplicatedEventLog(
            self.spark, f"{self.folder}/late", STOCK_EVENT_KEY
        )
        self.counts = UpsertTable(
            self.spark,
            f"{self.folder}/counts",
            [*STORE_KEY, "hour_start"],
            day="hour_start",
        )

    def plan(self, stock):
        return stock.withColumn(EVENT_DAY, day_of("booked_at"))

    def apply(self, batch, batch_id):
        is_late = F.col("processed_at") > F.col("booked_at") + seconds_interval(
            LATE_AFTER_HOURS * 3600
        )
        is_stockout = (F.col("data_group") == SYSTEM_STOCK) & ~in_stock(
            "total_quantity"
        )
        on_time_events = batch.where(~is_late).select(
            *STOCK_EVENT_KEY,
            EVENT_DAY,
            start_of_hour("booked_at").alias("hour_start"),
            is_stockout.alias("emptied"),
        )
        run_concurrently(
            self.spark,
            lambda: self.late.add(batch.where(is_late), batch_id),
            lambda: self.on_time.add(on_time_events, batch_id),
        )
        hourly_counts = (
            self.on_time.read(
                on_time_events.select(*self.counts.keys, EVENT_DAY).distinct()
            )
            .groupBy(*self.counts.keys)
            .agg(
                F.count("*").alias("events"),
                F.count_distinct(*ARTICLE_COLUMNS).alias("items"),
                F.count_if("emptied").alias("emptied"),
            )
        )
        self.counts.restate(
            on_time_events.select(*self.counts.keys).distinct(), hourly_counts, batch_id
        )

    def result(self):
        return self.counts.read()


def stream_stock_landing(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the stock log into a deduplicated event table and return counts per store, data group and day."""
    return StockLanding(Sources(spark, data_dir, run.countries), run, out_dir).replay()


def stream_available_stock(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the stock log into current system, marked-down and available stock levels per item."""
    return AvailableStock(
        Sources(spark, data_dir, run.countries), run, out_dir
    ).replay()


def stream_hourly_bookings(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the stock log into hourly counts of events, distinct items and stockout events per store."""
    return HourlyBookings(
        Sources(spark, data_dir, run.countries), run, out_dir
    ).replay()
