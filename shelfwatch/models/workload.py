"""Forecasting each store's daily number of shelf checks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.functions.clocks import day_of
from shelfwatch.operators.days import expand_days
from shelfwatch.sources.catalog import Sources
from shelfwatch.vocabulary import CHECK_SHUFFLE_KEY, STORE_KEY

HORIZON_DAYS = 14

# Half-life of the exponential weights used to estimate a store's level.
HALF_LIFE_DAYS = 42

# Pseudo-count of checks that shrinks each weekday factor towards 1.
WEEKDAY_SHRINKAGE = 40


def count_daily_checks(checks_df: DataFrame, end_date: date) -> DataFrame:
    """Count each store's ``actual_checks`` per UTC day from its first check through ``end_date``, zero-filling gaps."""
    counts_df = (
        checks_df.groupBy(*CHECK_SHUFFLE_KEY)
        .agg(day_of(F.min("changed_at")).alias("busy_day"))
        .where(F.col("busy_day") <= end_date)
        .groupBy(*STORE_KEY, "busy_day")
        .count()
    )
    next_active_day = F.lead("busy_day").over(
        Window.partitionBy(*STORE_KEY).orderBy("busy_day")
    )
    intervals_df = counts_df.withColumn(
        "until", F.coalesce(F.date_sub(next_active_day, 1), F.lit(end_date))
    )
    return expand_days(intervals_df, "busy_day", "until", "work_date").selectExpr(
        *STORE_KEY, "work_date", "if(work_date = busy_day, count, 0) AS actual_checks"
    )


def forecast_daily_checks(daily_df: DataFrame, start_date: date) -> DataFrame:
    """Add ``predicted_checks`` for dates from ``start_date`` onwards, using only earlier data.

    The forecast is the store's level (an exponentially weighted mean) multiplied by its weekday
    seasonality factor. Each store's window partition has only one row per day.
    """
    store_window = Window.partitionBy(*STORE_KEY)
    weekday_window = Window.partitionBy(*STORE_KEY, F.dayofweek("work_date"))
    observed = F.when(F.col("work_date") < start_date, F.col("actual_checks"))
    weight = F.when(
        observed.isNotNull(),
        F.pow(F.lit(0.5), F.datediff(F.lit(start_date), "work_date") / HALF_LIFE_DAYS),
    )
    level = F.sum(weight * observed).over(store_window) / F.sum(weight).over(
        store_window
    )
    expected = F.avg(observed).over(store_window) * F.count(observed).over(
        weekday_window
    )
    factor = (
        F.coalesce(F.sum(observed).over(weekday_window), F.lit(0)) + WEEKDAY_SHRINKAGE
    ) / (expected + WEEKDAY_SHRINKAGE)
    return (
        daily_df.withColumn("predicted_checks", level * factor)
        .where(F.col("work_date") >= start_date)
        .dropna()
    )


def store_workload_forecast(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    start_date: date | None = None,
) -> DataFrame:
    """Forecast each store's shelf checks for the two weeks from ``start_date``, alongside the actual counts.

    By default, this backtests on the two weeks before the run date. Pass the run date as
    ``start_date`` to forecast the next two weeks.
    """
    start_date = start_date or run.run_date - timedelta(days=HORIZON_DAYS)
    checks_df = Sources(spark, data_dir, run.countries).checks
    return forecast_daily_checks(
        count_daily_checks(checks_df, start_date + timedelta(days=HORIZON_DAYS - 1)),
        start_date,
    )
