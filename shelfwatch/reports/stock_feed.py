"""Stock feed metrics: distinct item counts, processing delay and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.functions.clocks import microseconds_between, start_of_month
from shelfwatch.operators.skew import lookup
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.scratch import resolve_output_path, stored
from shelfwatch.sources.tables import Table
from shelfwatch.vocabulary import ITEM_KEY, STORE_KEY

# 2^13 registers give a standard error of about 1.2%.
SKETCH_PRECISION = 13

PERCENTILES = (50, 90, 99)

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def build_item_sketches(stock: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the booked items per store and month."""
    return stock.groupBy(
        *STORE_KEY, start_of_month("booked_at").alias("booking_month")
    ).agg(F.hll_sketch_agg(F.xxhash64(*ITEM_KEY), SKETCH_PRECISION).alias("sketch"))


def rollup_sketch_estimates(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct items per store and per country, both monthly and all-time."""
    country = F.col("country_code")
    store = F.col("store_no")
    month = F.col("booking_month")
    grain = F.get(
        F.lit(["store_month", "store", "country_month", "country"]),
        F.grouping_id().cast("int"),
    )
    return (
        sketches.groupingSets(
            [[country, store, month], [country, store], [country, month], [country]],
            country,
            store,
            month,
        )
        .agg(
            grain.alias("grain"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_items"),
        )
        .select("grain", *STORE_KEY, "booking_month", "approx_items")
    )


def approx_active_items(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a sketch of booked items per store and month, and roll the sketches up into distinct count estimates."""
    table = Table(
        spark,
        resolve_output_path(spark, out_dir, "active_item_sketches"),
        ["country_code"],
    )
    table.replace(
        build_item_sketches(Sources(spark, data_dir, run.countries).stock),
        run.partitions,
    )
    return rollup_sketch_estimates(table.read())


def approx_processing_delay(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Estimate percentiles of the delay from booking to processing, per country and data group.

    One workflow reads stock by booking time and the other by processing time, so the delay measures
    how far their views can diverge.
    """
    delay_seconds = microseconds_between("booked_at", "processed_at") / 1e6
    quantiles = F.percentile_approx(
        delay_seconds, [percent / 100 for percent in PERCENTILES], PERCENTILE_ACCURACY
    )
    return (
        Sources(spark, data_dir, run.countries)
        .stock.groupBy("country_code", "data_group")
        .agg(
            F.count("*").alias("events"),
            F.lit(list(PERCENTILES)).alias("percent"),
            quantiles.alias("delay_seconds"),
        )
        .select(
            "country_code",
            "data_group",
            "events",
            F.inline(F.arrays_zip("percent", "delay_seconds")),
        )
        .select("country_code", "data_group", "percent", "events", "delay_seconds")
    )


def approx_heavy_items(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, min_percent: int = 1
) -> DataFrame:
    """Find items with at least ``min_percent`` percent of their country's stock events, e.g. from runaway feeds.

    Counts are exact. Partial aggregation shuffles one count per item and task, so hot keys add no shuffle cost.
    """
    stock = Sources(spark, data_dir, run.countries).stock
    item_counts = stored(
        stock.groupBy(*ITEM_KEY).agg(F.count("*").alias("approx_rows"))
    )
    country_totals = item_counts.groupBy("country_code").agg(
        F.sum("approx_rows").alias("country_rows")
    )
    return (
        lookup(item_counts, stored(country_totals), ["country_code"], "inner")
        .where(F.col("approx_rows") * 100 >= F.col("country_rows") * min_percent)
        .select(*ITEM_KEY, "country_rows", "approx_rows")
    )
