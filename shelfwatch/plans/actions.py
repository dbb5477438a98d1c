"""Transformations for the action log, which records the actions taken on the goods in a cart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.functions.clocks import day_of
from shelfwatch.functions.predicates import arrived_between
from shelfwatch.operators.versions import get_first_version, get_latest_version
from shelfwatch.sources.catalog import Sources
from shelfwatch.vocabulary import ACTIONED, CHECK_SHUFFLE_KEY, CHECK_KEY, UNKNOWN_ACTION

# Result statuses in order of progress, used to break ties between results with the same timestamp.
RESULT_STATUS_ORDER = ("OPEN", "PROCESSING", "ERROR", "DONE")

_COUNTRY_CHECK_KEY = ["country_code", "check_id"]


def get_latest_results(results: DataFrame, run: Run) -> DataFrame:
    """Return the latest result per check and action in the run's date window."""
    ranked_df = results.where(arrived_between(run.first_day)).withColumn(
        "progress",
        F.coalesce(
            F.array_position(F.lit(list(RESULT_STATUS_ORDER)), F.col("status")),
            F.lit(0),
        ),
    )
    return get_latest_version(
        ranked_df, [*CHECK_KEY, "action_name"], ["changed_at", "progress", "quantity"]
    )


def get_finished_actions(results: DataFrame) -> DataFrame:
    """Return the latest ``DONE`` result per check and named action, ignoring later status changes."""
    done_df = results.where("status = 'DONE' AND action_name IS NOT NULL")
    return get_latest_version(
        done_df, [*CHECK_KEY, "action_name"], ["changed_at", "quantity"]
    )


def _get_action_outcomes(results: DataFrame, run: Run) -> DataFrame:
    """Return the latest results with a ``counts`` flag, true if the result is finished or has no action name."""
    return get_latest_results(results, run).selectExpr(
        *_COUNTRY_CHECK_KEY,
        "store_no AS result_store_no",
        "action_name",
        "action_name IS NULL OR status <=> 'DONE' AS counts",
        "quantity AS result_quantity",
    )


def _to_action_rows(joined_df: DataFrame) -> DataFrame:
    tool = F.concat(
        F.lit(f"{ACTIONED}_"), F.coalesce("action_name", F.lit(UNKNOWN_ACTION))
    )
    return (
        joined_df.where("counts IS NOT FALSE")
        .withColumns(
            {"tool": tool, "quantity": F.coalesce("result_quantity", "quantity")}
        )
        .drop("action_name", "counts", "result_quantity")
    )


def split_by_action(carts: DataFrame, results: DataFrame, run: Run) -> DataFrame:
    """Return one row per actioned cart and finished action, with its ``tool`` and ``quantity``.

    Carts without results and results without an action name map to the unknown action. Carts with only
    unfinished named actions are dropped. Results are joined on country and check ID, regardless of store,
    to match the published figures; ``result_store_no`` identifies each result's store.
    """
    return _to_action_rows(
        carts.join(_get_action_outcomes(results, run), _COUNTRY_CHECK_KEY, "left")
    )


def split_by_action_deduplicated(
    carts: DataFrame, results: DataFrame, run: Run, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`split_by_action`, but deduplicated to one row per ``keys`` and tool.

    Prefers the result from the cart's own store, falling back to the lowest store number. A cart is
    joined to only those two stores' results, however many stores share its check ID.
    """
    outcomes_df = _get_action_outcomes(results, run)
    fallback_df = get_first_version(
        outcomes_df, [*_COUNTRY_CHECK_KEY, "action_name", "counts"], ["result_store_no"]
    )
    keyed_carts_df = carts.withColumn("result_store_no", F.col("store_no"))
    same_store_df = keyed_carts_df.join(
        outcomes_df, [*_COUNTRY_CHECK_KEY, "result_store_no"]
    )
    candidates_df = _to_action_rows(
        same_store_df.unionByName(carts.join(fallback_df, _COUNTRY_CHECK_KEY, "left"))
    )
    store_priority = [F.expr("result_store_no != store_no"), "result_store_no"]
    return get_first_version(candidates_df, [*keys, "tool"], store_priority).drop(
        "result_store_no"
    )


def split_actions(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Split each actioned cart into its finished actions, such as donation or markdown, with quantities."""
    sources = Sources(spark, data_dir, run.countries)
    carts = get_first_version(sources.checks.where("status = 'DONE'"), CHECK_KEY).where(
        "quantity > 0"
    )
    return split_by_action(carts, sources.results, run).select(
        *CHECK_KEY, day_of("changed_at").alias("action_date"), "tool", "quantity"
    )


def action_totals(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Sum the finished action quantity per check, both as logged and after deduplicating resent results."""
    done_df = (
        Sources(spark, data_dir, run.countries)
        .results.where(arrived_between(run.first_day))
        .where("status = 'DONE'")
    )
    deduplicated_df = done_df.groupBy(
        *CHECK_SHUFFLE_KEY, "action_name", "changed_at", "quantity"
    ).agg(F.sum("quantity").alias("logged"))
    totals_df = deduplicated_df.groupBy(*CHECK_SHUFFLE_KEY).agg(
        F.sum("logged").cast("decimal(28,2)").alias("logged_quantity"),
        F.sum("quantity").cast("decimal(28,2)").alias("distinct_quantity"),
        F.count_distinct("action_name").alias("action_count"),
    )
    return totals_df.select(
        *CHECK_KEY, "logged_quantity", "distinct_quantity", "action_count"
    )
