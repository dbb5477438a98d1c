"""Data skew profiling for the shuffle keys of the log tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.operators.sets import union_by_name
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.profile import GROUPINGS

_PROFILE_KEYS = ["log_name", "key_name", "country_code"]


def key_size_histogram(
    df: DataFrame, groupings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the ``keys`` of each size (``key_rows``) per ``key_name`` and country, in a single pass.

    Every grouping includes the country. Null counts as a key value, since nulls are also shuffled
    to a single partition.
    """
    columns = sorted(set().union(*groupings.values()))

    def get_grouping_id(keys: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in keys
        )

    key_sizes_df = df.groupingSets(list(groupings.values()), *columns).agg(
        F.grouping_id().alias("grouping"), F.count("*").alias("key_rows")
    )
    name_exprs = (
        F.when(F.col("grouping") == get_grouping_id(keys), name)
        for name, keys in groupings.items()
    )
    grouped_by_size = key_sizes_df.groupBy(
        F.coalesce(*name_exprs).alias("key_name"), "country_code", "key_rows"
    )
    return grouped_by_size.agg(F.count("*").alias("keys"))


def key_skew_profile(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Profile rows per key by log and country, for tuning shuffles and the hot-key threshold.

    Regular runs only sample these keys. Here the median, 99th percentile and maximum are exact.
    They are computed from a histogram, which has fewer than sqrt(2n) rows for a log of n rows.
    """
    sources = Sources(spark, data_dir, run.countries)
    histograms = (
        key_size_histogram(getattr(sources, log_name), groupings).withColumn(
            "log_name", F.lit(log_name)
        )
        for log_name, groupings in GROUPINGS.items()
    )
    window = Window.partitionBy(*_PROFILE_KEYS)
    cumulative_df = union_by_name(*histograms).withColumns(
        {
            "keys_so_far": F.sum("keys").over(window.orderBy("key_rows")),
            "all_keys": F.sum("keys").over(window),
        }
    )
    return cumulative_df.groupBy(*_PROFILE_KEYS).agg(
        F.sum("keys").alias("key_count"),
        F.expr("sum(keys * key_rows) AS row_count"),
        F.expr(
            "min(key_rows) FILTER (WHERE 2 * keys_so_far >= all_keys) AS median_key_rows"
        ),
        F.expr(
            "min(key_rows) FILTER (WHERE 100 * keys_so_far >= 99 * all_keys) AS p99_key_rows"
        ),
        F.max("key_rows").alias("largest_key_rows"),
        F.expr("max(key_rows) / sum(keys * key_rows) AS largest_key_share"),
    )
