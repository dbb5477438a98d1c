"""K-means clustering of items by stock behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.functions.predicates import in_stock
from shelfwatch.plans.stock import get_booked_levels
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.scratch import resolve_output_path, stored
from shelfwatch.sources.tables import Table
from shelfwatch.vocabulary import ITEM_KEY, SYSTEM_STOCK

FEATURES = ["log_events", "log_level", "empty_share"]

_MAX_FIT_ATTEMPTS = 20


def stock_behaviour(stock_df: DataFrame) -> DataFrame:
    """Compute each item's :data:`FEATURES`: log event count, log mean stock level and out-of-stock rate."""
    event_count = F.count("*")
    return (
        get_booked_levels(stock_df, [SYSTEM_STOCK])
        .dropna(subset="total_quantity")
        .groupBy(*ITEM_KEY)
        .agg(
            F.ln(event_count).alias("log_events"),
            F.ln(
                1 + F.expr("double(sum(greatest(total_quantity, 0)))") / event_count
            ).alias("log_level"),
            (F.count_if(~in_stock("total_quantity")) / event_count).alias(
                "empty_share"
            ),
        )
    )


def _fit_kmeans(features_df: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    for seed in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=num_segments,
            seed=seed,
            tol=1e-2,
            featuresCol="point",
            predictionCol="segment",
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            return model
    raise ArithmeticError(
        f"k-means found no {num_segments} non-empty segments in {_MAX_FIT_ATTEMPTS} starts"
    )


def with_segments(items_df: DataFrame, num_segments: int) -> DataFrame:
    """Add ``segment`` using k-means on standardised features, with k capped at the distinct feature vector count."""
    stats_exprs = [
        F.expr(
            f"struct(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0D))"
        )
        for name in FEATURES
    ]
    num_distinct, *stats = items_df.agg(
        F.count_distinct(*FEATURES), *stats_exprs
    ).first()
    if min(num_distinct, num_segments) < 2:
        return items_df.withColumn("segment", F.lit(0))
    scaled_cols = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, stats)
    ]
    features_df = items_df.withColumn("point", array_to_vector(F.array(*scaled_cols)))
    return (
        _fit_kmeans(features_df, min(num_distinct, num_segments))
        .transform(features_df)
        .drop("point")
    )


def item_stock_segments(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    out_dir: str | None = None,
    num_segments: int = 5,
) -> DataFrame:
    """Segment items by stock behaviour, as a basis for setting grace periods.

    Also writes each segment's centroid and size to a table.
    """
    items_df = with_segments(
        stored(stock_behaviour(Sources(spark, data_dir, run.countries).stock)),
        num_segments,
    )
    centroids_df = items_df.groupBy("segment").agg(
        F.count("*").alias("items"), *(F.avg(name).alias(name) for name in FEATURES)
    )
    Table(spark, resolve_output_path(spark, out_dir, "stock_segments")).replace(
        centroids_df
    )
    return items_df
