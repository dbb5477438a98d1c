"""Predictions for newly dated lots, using only the features available when a lot is listed.

Both models are linear and use feature hashing, so their size does not depend on the number of stores
or articles, and values unseen during training need no special handling.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run, subtract_months
from shelfwatch.functions.clocks import start_of_day
from shelfwatch.operators.dimensions import join_applicable_rules
from shelfwatch.operators.versions import get_first_version
from shelfwatch.plans.checks import get_shelf_check_results
from shelfwatch.plans.ledger import rule_priority_order
from shelfwatch.plans.tasks import key_by_task
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.files import ManagedFolder
from shelfwatch.sources.scratch import resolve_output_path, stored
from shelfwatch.vocabulary import CHECK_KEY, TASK_KEY

NUM_HASH_FEATURES = 1 << 16

# Regularization strength as a pseudo-count of rows. Shrinks coefficients towards 0 so rare values have little effect.
SHRINKAGE_ROWS = 10.0

_FEATURE_EXPRS = {
    "store": "concat_ws('/', country_code, store_no)",
    "article": "concat_ws('/', country_code, article_no)",
    "department": "coalesce(string(department_no), 'none')",
    "rule": "coalesce(rule_id, 'none')",
    "source": "coalesce(date_source, 'none')",
    "log_grace": "log1p(greatest(grace_days, 0))",
    "log_shelf_life": "log1p(greatest(datediff(best_before, date(changed_at)), 0))",
    "uncounted_in": "if(quantity > 0, NULL, coalesce(string(department_no), 'none'))",
}


def holdout_start(run: Run) -> date:
    """Return the first day of the holdout period, which covers the run's month and the previous three."""
    return subtract_months(run.run_date.replace(day=1), 3)


def build_lot_examples(sources: Sources, outcomes_df: DataFrame) -> DataFrame:
    """Build one row per task with the features of its first version and its outcome, if any."""
    tasks_df = join_applicable_rules(
        get_first_version(sources.tasks, TASK_KEY),
        sources.rules,
        ["grace_days", "department_no"],
        "left",
    )
    features_df = get_first_version(
        tasks_df, TASK_KEY, rule_priority_order()[:2]
    ).selectExpr(
        *TASK_KEY,
        "changed_at AS listed_at",
        "if(quantity > 0, ln(quantity), 0) AS log_quantity",
        *(f"{expression} AS {name}" for name, expression in _FEATURE_EXPRS.items()),
    )
    return stored(features_df.join(outcomes_df, TASK_KEY, "left"))


def train_and_score(
    examples_df: DataFrame,
    estimator: Estimator,
    cutoff_date: date,
    model_dir: str,
    score: Column,
    untrained: Column,
) -> DataFrame:
    """Train on the ``target`` values known before the cutoff, and add ``score`` to lots listed on or after it.

    The model is saved to a new folder under ``model_dir`` and reloaded for scoring.
    If there is no training data, every lot gets the ``untrained`` fallback score.
    """
    cutoff_ts = start_of_day(cutoff_date)
    train_df = examples_df.where(
        (F.col("listed_at") < cutoff_ts) & (F.col("known_at") < cutoff_ts)
    ).dropna(subset="target")
    holdout_df = examples_df.where(F.col("listed_at") >= cutoff_ts)
    if not (num_rows := train_df.count()):
        return holdout_df.withColumn("score", untrained)
    hasher = FeatureHasher(
        inputCols=list(_FEATURE_EXPRS),
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    estimator.setParams(
        labelCol="target",
        regParam=SHRINKAGE_ROWS / num_rows,
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    model_path = ManagedFolder(
        examples_df.sparkSession, model_dir, f"model-{cutoff_date}-"
    ).path
    Pipeline(stages=[hasher, estimator]).fit(train_df).save(model_path)
    return (
        PipelineModel.load(model_path).transform(holdout_df).withColumn("score", score)
    )


def not_found_risk(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that staff will not find each recent lot, alongside the actual outcome (``label``)."""
    sources = Sources(spark, data_dir, run.countries)
    outcomes_df = key_by_task(get_shelf_check_results(sources.checks)).selectExpr(
        *TASK_KEY, "changed_at AS known_at", "not_found AS target"
    )
    scored_df = train_and_score(
        build_lot_examples(sources, outcomes_df),
        LogisticRegression(family="binomial"),
        holdout_start(run),
        resolve_output_path(spark, out_dir, "not_found_risk"),
        score=vector_to_array(F.col("probability"))[1],
        untrained=F.lit(0.5),
    )
    return scored_df.selectExpr(*TASK_KEY, "target AS label", "score AS risk")


def removed_quantity_estimate(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict the quantity of each recent lot left to remove from the shelf, alongside the actual quantity.

    The target is the log of the remaining fraction, or of the quantity itself if the lot was not
    counted. The back-transformed prediction estimates a median, so it is robust to large lots.
    """
    sources = Sources(spark, data_dir, run.countries)
    carts_df = key_by_task(
        get_first_version(sources.checks.where("status = 'OPEN'"), CHECK_KEY)
    ).where("quantity > 0")
    examples_df = build_lot_examples(
        sources,
        carts_df.selectExpr(
            *TASK_KEY, "changed_at AS known_at", "quantity AS removed_quantity"
        ),
    )
    scored_df = train_and_score(
        examples_df.withColumn("target", F.expr("ln(removed_quantity) - log_quantity")),
        LinearRegression(solver="l-bfgs"),
        holdout_start(run),
        resolve_output_path(spark, out_dir, "removed_quantity_estimate"),
        score=F.col("prediction"),
        untrained=F.lit(0.0),
    )
    return scored_df.selectExpr(
        *TASK_KEY, "removed_quantity", "exp(score + log_quantity) AS predicted_quantity"
    )
