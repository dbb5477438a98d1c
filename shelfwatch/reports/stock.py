"""Reports on stock levels over time and their reconciliation with dated lots and shelf checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.functions.clocks import (
    day_of,
    microseconds_between,
    start_of_day,
    start_of_month,
)
from shelfwatch.functions.predicates import holds, in_stock, in_date_range
from shelfwatch.functions.workflow import total
from shelfwatch.operators.days import daily_totals
from shelfwatch.operators.dimensions import filter_calendar_days
from shelfwatch.operators.groups import GroupedRows, LastNonNull, Lead, Lag, RunningSum
from shelfwatch.operators.sizing import materialize_if_large
from shelfwatch.operators.skew import lookup
from shelfwatch.operators.temporal import asof_join
from shelfwatch.operators.versions import BOOKING_ORDER, STATE_ORDER, get_latest_version
from shelfwatch.plans.checks import get_shelf_check_results
from shelfwatch.plans.stock import STOCK_SERIES, filter_series
from shelfwatch.plans.tasks import key_by_task, get_task_items
from shelfwatch.sources.catalog import Sources
from shelfwatch.vocabulary import ITEM_KEY, STORE_KEY, SYSTEM_STOCK, TASK_KEY


def _group_levels_descending(stock: DataFrame) -> GroupedRows:
    """Group system stock levels by item, newest first, keeping only the latest record per booking time."""
    events = filter_series(stock, SYSTEM_STOCK).select(
        *ITEM_KEY, *BOOKING_ORDER, "total_quantity"
    )
    return (
        GroupedRows.of(events, ITEM_KEY)
        .ordered([F.desc(name) for name in BOOKING_ORDER])
        .scan(next_booking=Lag("booked_at"))
        .where(F.expr("NOT next_booking <=> booked_at"))
    )


def daily_closing_stock(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute each store's daily closing system stock, forward-filling days without bookings.

    To avoid exploding items into daily rows, each closing level is represented as a span that lasts
    until the item's next booking day. Each item's window partition has one row per booking day.
    """
    sources = Sources(spark, data_dir, run.countries)
    bookings = filter_series(sources.stock, SYSTEM_STOCK).where(
        in_date_range("booked_at", last=run.last_day)
    )
    closing_levels = get_latest_version(
        bookings.withColumn("first_day", day_of("booked_at")),
        [*ITEM_KEY, "first_day"],
        BOOKING_ORDER,
    )
    next_booking_day = F.lead("first_day").over(
        Window.partitionBy(*ITEM_KEY).orderBy("first_day")
    )
    spans = closing_levels.select(
        *STORE_KEY,
        "first_day",
        F.coalesce(F.date_sub(next_booking_day, 1), F.lit(run.last_day)).alias(
            "last_day"
        ),
        F.expr("int(total_quantity IS NOT NULL) AS items_known"),
        holds(in_stock("total_quantity")).cast("int").alias("items_in_stock"),
        F.expr("coalesce(total_quantity, 0) AS total_stock"),
    )
    totals = daily_totals(
        spans, STORE_KEY, ["items_known", "items_in_stock", "total_stock"], "stock_date"
    )
    return (
        filter_calendar_days(totals, sources.calendar, "stock_date")
        .withColumn("total_stock", total("total_stock"))
        .drop("open_since")
    )


def stockout_spells(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find each item's stockout periods from its system stock. Null levels neither start nor end a period."""
    levels = _group_levels_descending(Sources(spark, data_dir, run.countries).stock)
    restocked_at = LastNonNull(F.when(in_stock("total_quantity"), F.col("booked_at")))
    return (
        levels.scan(out_until=restocked_at)
        .rows()
        .where(~in_stock("total_quantity"))
        .groupBy(*ITEM_KEY, "out_until")
        .agg(
            F.min("booked_at").alias("out_from"),
            F.count("*").alias("events"),
            F.min("total_quantity").alias("lowest_level"),
        )
        .select(*ITEM_KEY, "out_from", "out_until", "events", "lowest_level")
    )


def time_weighted_stock(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute each item's monthly time-weighted average system stock and marked-down stock.

    The last level is valid until the start of the run date. Negative levels are treated as 0, and
    periods with a null level are excluded.
    """
    series_key = [*ITEM_KEY, "data_group"]
    events = filter_series(
        Sources(spark, data_dir, run.countries).stock, *STOCK_SERIES
    ).select(*series_key, *BOOKING_ORDER, "total_quantity")
    month_start = start_of_day("stock_month")
    month_end = start_of_day(F.add_months("stock_month", 1))
    duration_micros = microseconds_between(
        F.greatest("booked_at", month_start), F.least("until", month_end)
    )
    return (
        GroupedRows.of(events, series_key)
        .ordered(BOOKING_ORDER)
        .scan(until=Lead("booked_at"))
        .rows()
        .withColumn("until", F.least("until", start_of_day(run.run_date)))
        .where("booked_at < until AND total_quantity IS NOT NULL")
        .withColumn(
            "months_later",
            F.expr(
                "explode(sequence(0, (year(until) - year(booked_at)) * 12 + month(until) - month(booked_at)))"
            ),
        )
        .withColumn(
            "stock_month",
            F.add_months(start_of_month("booked_at"), F.col("months_later")),
        )
        .withColumn("held", duration_micros)
        .where("held > 0")
        .groupBy(*series_key, "stock_month")
        .agg(
            F.expr("sum(held) / 3600e6 AS known_hours"),
            F.expr(
                "sum(greatest(double(total_quantity), 0) * held) / sum(held) AS mean_level"
            ),
        )
    )


def phantom_stock(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the lots that staff could not find although the system showed stock.

    ``emptied_at`` is the booking time of the item's next stockout, or null if there is none.
    """
    sources = Sources(spark, data_dir, run.countries)
    not_found_checks = (
        key_by_task(get_shelf_check_results(sources.checks))
        .where("not_found = 1")
        .selectExpr(*TASK_KEY, "changed_at AS checked_at")
    )
    next_stockout_at = LastNonNull(
        F.when(~in_stock("total_quantity"), F.col("booked_at"))
    )
    levels = (
        _group_levels_descending(sources.stock).scan(emptied_at=next_stockout_at).rows()
    )
    checks_with_stock = asof_join(
        not_found_checks.join(get_task_items(sources.tasks), TASK_KEY),
        materialize_if_large(
            levels.selectExpr(
                *ITEM_KEY,
                "booked_at",
                "struct(total_quantity AS syst_stock, emptied_at) AS level",
            )
        ),
        ITEM_KEY,
        at="checked_at",
        event_time="booked_at",
        values={"level": "level"},
    )
    return checks_with_stock.where(in_stock("level.syst_stock")).selectExpr(
        *STORE_KEY, "task_id AS check_id", "checked_at", "level.*"
    )


def expiry_exposure(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Allocate each item's current system stock to its active lots to estimate quantities by expiry date.

    Assumes first-expired, first-out (FEFO) sales, so remaining stock is allocated to the latest
    best-before dates first.
    """
    sources = Sources(spark, data_dir, run.countries)
    lots = materialize_if_large(
        get_latest_version(sources.tasks, TASK_KEY, STATE_ORDER)
        .where("NOT is_deleted AND best_before IS NOT NULL AND quantity > 0")
        .select(*ITEM_KEY, "task_id", "best_before", "quantity")
    )
    lots_with_running_total = (
        GroupedRows.of(lots, ITEM_KEY)
        .ordered([F.desc("best_before"), "task_id"])
        .scan(claimed=RunningSum("quantity"))
        .rows()
    )
    stock = get_latest_version(
        filter_series(sources.stock, SYSTEM_STOCK), ITEM_KEY, BOOKING_ORDER
    ).select(*ITEM_KEY, "total_quantity")
    remaining_stock = F.expr("coalesce(total_quantity, 0) - (claimed - quantity)")
    return lookup(
        materialize_if_large(lots_with_running_total),
        materialize_if_large(stock),
        ITEM_KEY,
    ).select(
        *TASK_KEY,
        "article_no",
        "best_before",
        "quantity",
        F.greatest(F.least("quantity", remaining_stock), F.lit(0))
        .cast("decimal(18,3)")
        .alias("on_hand"),
        F.datediff("best_before", F.lit(run.run_date)).alias("days_to_expiry"),
    )
