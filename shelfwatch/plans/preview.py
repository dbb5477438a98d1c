"""Run pipeline stages without publishing, to preview another run date or inspect intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.functions.predicates import holds
from shelfwatch.operators.dimensions import with_closure_flag
from shelfwatch.plans.dashboard import dashboard_view
from shelfwatch.plans.ledger import build_ledger
from shelfwatch.plans.missing_days import build_missing_days
from shelfwatch.plans.operations import (
    build_operations,
    is_past_date,
    lacks_stock,
    with_previous_state,
)
from shelfwatch.plans.steps import (
    DAY_STATUS_KEY,
    build_rated_steps,
    resolve_day_steps,
    with_actions_split,
    with_reaction,
    with_states,
)
from shelfwatch.plans.stock import with_known_stock
from shelfwatch.plans.task_days import build_task_days
from shelfwatch.plans.tasks import with_current_rule
from shelfwatch.session import run_concurrently
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.files import use_zstd_compression
from shelfwatch.sources.scratch import stored, materialize_result
from shelfwatch.vocabulary import ACTIONED, ARTICLE_COLUMNS, EXPIRED_STATUS, TASK_KEY


def build_preview_task_days(sources: Sources, run: Run) -> DataFrame:
    """Build the daily task rows directly from the sources."""
    return build_task_days(sources, run, stored(build_ledger(sources, run)))


def _build_preview_inputs(sources: Sources, run: Run) -> list[DataFrame]:
    return run_concurrently(
        sources.spark,
        lambda: build_preview_task_days(sources, run),
        lambda: stored(build_missing_days(sources, run)),
    )


def unpublished_fact(sources: Sources, run: Run) -> DataFrame:
    """Build the operations fact directly from the sources."""
    return build_operations(sources, run, *_build_preview_inputs(sources, run))


def dashboard_preview(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the 63-column dashboard view that a run would produce, without overwriting any table."""
    with use_zstd_compression(spark):
        return dashboard_view(
            materialize_result(
                lambda: unpublished_fact(Sources(spark, data_dir, run.countries), run)
            )
        )


def resolved_task_days(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the rows that feed the operations fact: one per task, day and status, with its step and stock."""
    sources = Sources(spark, data_dir, run.countries)
    resolved = resolve_day_steps(build_preview_task_days(sources, run), run)
    return with_known_stock(
        resolved, sources.stock, "probe_at", run, sources.profile
    ).selectExpr(
        *DAY_STATUS_KEY,
        "branch",
        "tool",
        *ARTICLE_COLUMNS,
        "sub_article_no",
        "check_id",
        "checked_by AS creator",
        "check_local AS step_at",
        "best_before",
        "quantity",
        "syst_stock",
        "mado_stock",
        "available_stock",
        "grace_days",
        "department_no",
    )


def hidden_steps(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return every daily step excluded from the operations fact, with the first matching reason.

    A cart is excluded if it ``expired`` without an action or has only ``unfinished`` actions. Any other
    step is excluded if its store was ``closed``, it is ``past_date``, the item had ``no_stock``, or the
    day is ``outside_grace`` for the task's rule as of that day.
    """
    sources = Sources(spark, data_dir, run.countries)
    task_days, missing_days = _build_preview_inputs(sources, run)
    resolved = stored(resolve_day_steps(task_days, run))
    steps = with_actions_split(resolved, sources.results, run)
    is_expired = F.col("tool") == EXPIRED_STATUS
    is_action = F.col("tool").startswith(ACTIONED)
    reason = (
        F.when(F.col("is_closed"), "closed")
        .when(is_past_date(), "past_date")
        .when(lacks_stock(), "no_stock")
        .when(~holds(F.expr("days_to_expiry <= rule.grace_days")), "outside_grace")
    )
    classified_steps = (
        with_states(with_reaction(steps).where(~is_expired))
        .withColumn("days_to_expiry", F.datediff("best_before", "work_date"))
        .transform(
            with_current_rule, sources.tasks, sources.rules, run, sources.profile
        )
        .transform(
            with_previous_state,
            missing_days.where(F.col("missing_date") >= run.first_day),
            sources.profile,
        )
        .transform(with_closure_flag, sources.closures, "work_date")
        .transform(with_known_stock, sources.stock, "probe_at", run, sources.profile)
        .select(
            *DAY_STATUS_KEY,
            F.when(is_action, ACTIONED).otherwise(F.col("tool")).alias("tool"),
            reason.alias("reason"),
        )
    )
    incomplete_steps = resolved.where(is_expired | is_action).join(
        steps.where(is_action), DAY_STATUS_KEY, "left_anti"
    )
    incomplete_reason = F.when(is_expired, "expired").otherwise("unfinished")
    return (
        classified_steps.dropna(subset="reason")
        .distinct()
        .union(incomplete_steps.select(*DAY_STATUS_KEY, "tool", incomplete_reason))
    )


def task_steps(spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Return every step of the checked workflow with its reaction time, before the fact's reporting filters.

    Use this to find carts that expired without an action and days excluded for lack of stock.
    """
    sources = Sources(spark, data_dir, run.countries)
    return build_rated_steps(
        build_preview_task_days(sources, run), sources.results, run
    ).select(
        *TASK_KEY,
        "work_date",
        "tool",
        "tool_order",
        "quantity",
        "start_date",
        "days_to_execution",
        "reaction_time",
    )
