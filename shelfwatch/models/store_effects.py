"""Store not-found rates, adjusted for each store's article mix.

A check's result is modelled as the global mean plus a store effect plus an article effect, with
a ridge penalty. Given the store effects, each article effect has a closed form, so only the store
effects are solved for. The system matrix is never materialized, as that would pair all stores that
share an article. The conjugate gradient method only needs matrix-vector products, each of which
takes one pass over the store-article cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.operators.skew import lookup
from shelfwatch.plans.checks import get_shelf_check_results
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.scratch import iterate_until_converged, stored
from shelfwatch.vocabulary import LISTING_KEY, STORE_KEY

PENALTY = 10.0

_TOLERANCE = 1e-12
_MAX_ITERATIONS = 1000


def _sum_over_article(expression: str) -> Column:
    """Sum over a window partitioned by article. Each partition has one row per store."""
    return F.sum(F.expr(expression)).over(
        Window.partitionBy("country_code", "sub_article_no")
    )


def _sum_over_country(expression: str) -> Column:
    """Sum over a window partitioned by country. Countries share no effects, so each has its own step size."""
    return F.sum(F.expr(expression)).over(Window.partitionBy("country_code"))


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _init_solver_state(
    cells_df: DataFrame, global_mean: float, penalty: float
) -> DataFrame:
    excess_df = cells_df.withColumn(
        "article_excess", _sum_over_article(f"not_found - {global_mean!r}D * checks")
    )
    stores_df = excess_df.groupBy(*STORE_KEY).agg(
        F.sum("checks").alias("checks"),
        F.expr("sum(not_found) / sum(checks) AS raw_rate"),
        (F.expr("sum(checks * (1 - weight))") + penalty).alias("diagonal"),
        F.expr(
            f"sum(not_found - {global_mean!r}D * checks - weight * article_excess) AS residual"
        ),
    )
    return stores_df.selectExpr("*", "0D AS effect", "residual / diagonal AS direction")


def _conjugate_gradient_step(
    state_df: DataFrame, cells_df: DataFrame, penalty: float
) -> DataFrame:
    """Run one conjugate gradient iteration with a Jacobi (diagonal) preconditioner."""
    absorbed_df = (
        lookup(cells_df, state_df.select(*STORE_KEY, "direction"), STORE_KEY, "inner")
        .withColumn("article_shift", _sum_over_article("checks * direction"))
        .groupBy(*STORE_KEY)
        .agg(F.expr("sum(weight * article_shift) AS absorbed"))
    )
    residual_sq_norm = _sum_over_country("residual * residual / diagonal")
    return (
        lookup(absorbed_df, state_df, STORE_KEY, "inner")
        .withColumn(
            "image",
            (F.col("checks") + penalty) * F.col("direction") - F.col("absorbed"),
        )
        .withColumns(
            {
                "old_energy": residual_sq_norm,
                "length": _safe_divide(
                    residual_sq_norm, _sum_over_country("direction * image")
                ),
            }
        )
        .withColumns(
            {
                "effect": F.expr("effect + length * direction"),
                "residual": F.expr("residual - length * image"),
            }
        )
        .withColumn(
            "direction",
            F.expr("residual / diagonal")
            + _safe_divide(residual_sq_norm, F.col("old_energy")) * F.col("direction"),
        )
        .select(state_df.columns)
    )


def compute_adjusted_rates(checks_df: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Compute each store's number of ``checks``, ``raw_rate`` and ``adjusted_rate`` for an average article."""
    counts_df = checks_df.groupBy(*LISTING_KEY).agg(
        F.count("*").alias("checks"), F.sum("not_found").alias("not_found")
    )
    cells_df = stored(
        counts_df.withColumn(
            "weight", F.col("checks") / (_sum_over_article("checks") + penalty)
        )
    )
    global_mean = cells_df.selectExpr(
        "coalesce(sum(not_found) / sum(checks), 0D)"
    ).first()[0]
    effects_df = iterate_until_converged(
        _init_solver_state(cells_df, global_mean, penalty),
        lambda state_df: _conjugate_gradient_step(state_df, cells_df, penalty),
        lambda state_df: state_df.where(
            F.expr("abs(residual / diagonal)") > _TOLERANCE
        ),
        _MAX_ITERATIONS,
    )
    return effects_df.select(
        *STORE_KEY,
        "checks",
        "raw_rate",
        (F.col("effect") + global_mean).alias("adjusted_rate"),
    )


def adjusted_not_found_rates(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each store's not-found rate, adjusted for article mix so that stores are comparable."""
    return compute_adjusted_rates(
        get_shelf_check_results(Sources(spark, data_dir, run.countries).checks).dropna(
            subset="sub_article_no"
        )
    )
