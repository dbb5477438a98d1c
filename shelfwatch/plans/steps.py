"""Checked workflow of the final stage: transform daily rows into steps with reaction times and states.

Window functions here are partitioned by task. A task has only a few rows per day of the reporting
window, regardless of how many versions it has in the logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.config import Run
from shelfwatch.functions.clocks import day_of, day_start_utc
from shelfwatch.functions.predicates import holds, is_actioned
from shelfwatch.functions.workflow import (
    Step,
    end_of_day_state,
    is_step,
    needs_stock_correction,
    classify_reaction_time,
)
from shelfwatch.operators.sizing import input_rows, spread
from shelfwatch.operators.versions import get_first_in_group
from shelfwatch.plans.actions import split_by_action_deduplicated
from shelfwatch.plans.ledger import rule_priority_order
from shelfwatch.sources.scratch import stored
from shelfwatch.vocabulary import (
    ACTIONED,
    ARTICLE_COLUMNS,
    TASK_SHUFFLE_KEY,
    EXPIRED_STATUS,
    HIERARCHY_COLUMNS,
    NOT_FOUND,
    PLACEHOLDER_HANDLER,
    REMOVED,
    TASK_KEY,
    TO_BE_CHECKED,
    ZERO_STOCK_USER,
)

# A task has one item. Including it in the key avoids a shuffle in windows that follow a stock lookup.
TASK_ITEM_KEY = [*TASK_SHUFFLE_KEY, *ARTICLE_COLUMNS]
DAY_STATUS_KEY = [*TASK_KEY, "work_date", "status"]

_LOT_COLUMNS = [
    *TASK_KEY,
    *ARTICLE_COLUMNS,
    "sub_article_no",
    "lot_no",
    "best_before",
    "date_source",
    "grace_days",
    *HIERARCHY_COLUMNS,
]
_DAY_COLUMNS = [
    "work_date",
    "branch",
    "status",
    "quantity",
    "check_id",
    "check_local",
    "checked_by",
    "actor",
]


def classify_closing_outcome(closing_day: Column) -> Column:
    """Classify a cart as actioned or expired. After the best-before date, an action requires a ``check_user``."""
    is_late_without_user = (closing_day > F.col("best_before")) & F.col(
        "check_user"
    ).isNull()
    is_expired = (F.col("check_user") == PLACEHOLDER_HANDLER) | (
        is_actioned() & is_late_without_user
    )
    return F.when(is_expired, EXPIRED_STATUS).when(
        is_actioned() & ~is_late_without_user, ACTIONED
    )


def resolve_day_steps(task_days: DataFrame, run: Run) -> DataFrame:
    """Deduplicate to one row per task, reporting day and status, adding its step ``tool`` and stock lookup time ``probe_at``.

    Duplicates are ranked by highest branch, then by rule priority. On the day a lot was deleted
    for lack of stock, a row is kept only if ``checked_by`` is neither null nor the zero-stock
    user. Waiting steps closed by that user are also dropped.
    """
    closed_by_zero_stock_user = holds(
        F.expr(f"status = 'DONE' AND checked_by = '{ZERO_STOCK_USER}'")
    )
    tool = (
        F.when(~F.col("is_checked"), F.when(~closed_by_zero_stock_user, TO_BE_CHECKED))
        .when(is_actioned(), classify_closing_outcome(day_of("check_local")))
        .when(F.col("is_not_found"), NOT_FOUND)
        .when(F.col("is_removed"), REMOVED)
    )
    probe_at = F.coalesce("check_local", day_start_utc("work_date", run.business_zone))
    candidates = (
        task_days.where(F.col("work_date").between(run.first_day, run.last_day))
        .where(
            f"NOT work_date <=> date(zero_stock_at) OR checked_by != '{ZERO_STOCK_USER}'"
        )
        .select(
            *_LOT_COLUMNS, *_DAY_COLUMNS, tool.alias("tool"), probe_at.alias("probe_at")
        )
    )
    priority_order = [F.desc("branch"), *rule_priority_order(), "check_id"]
    return get_first_in_group(
        candidates, TASK_KEY, ["work_date", "status"], priority_order
    ).dropna(subset="tool")


def with_actions_split(steps: DataFrame, results: DataFrame, run: Run) -> DataFrame:
    """Add ``tool_order`` and replace each actioned step with one step per finished action.

    If several stores report the same action under one check id, the step's own store takes precedence.
    """
    tool = F.col("tool")
    tool_order = (
        F.when(tool == TO_BE_CHECKED, Step.TO_BE_CHECKED.value)
        .when(tool == NOT_FOUND, Step.NOT_FOUND.value)
        .when(tool == REMOVED, Step.REMOVED.value)
        .otherwise(Step.ACTIONED.value)
    )
    steps = stored(steps.withColumn("tool_order", tool_order))
    actions = split_by_action_deduplicated(
        steps.where(tool == ACTIONED), results, run, [*TASK_KEY, "work_date"]
    )
    return steps.where(tool != ACTIONED).unionByName(actions)


def with_reaction(steps: DataFrame) -> DataFrame:
    """Add ``start_date``, ``days_to_execution`` and ``reaction_time``.

    Waiting and removal steps start on the task's first day; actions start on its first day in a cart.
    A lot that was not found has no start date, so it is classified as not yet actioned.
    """
    task_window = Window.partitionBy(*TASK_SHUFFLE_KEY)
    first_day = F.min("work_date").over(task_window)
    first_cart_day = F.min(F.when(is_step(Step.REMOVED), F.col("work_date"))).over(
        task_window
    )
    start_date = F.when(is_step(Step.TO_BE_CHECKED, Step.REMOVED), first_day).when(
        F.col("tool").startswith(ACTIONED), first_cart_day
    )
    return (
        spread(steps, TASK_SHUFFLE_KEY, input_rows(steps))
        .withColumn("start_date", start_date)
        .withColumn(
            "days_to_execution",
            F.when(~is_step(Step.TO_BE_CHECKED), F.datediff("work_date", "start_date")),
        )
        .withColumn(
            "reaction_time", classify_reaction_time("days_to_execution", "checked_by")
        )
    )


def with_states(steps: DataFrame) -> DataFrame:
    """Add ``is_pending``, ``last_order``, ``current_state`` and ``latest_state``.

    A step is pending if it repeats the previous one, and its ``reaction_time`` is then set to null.
    ``latest_state`` is the alphabetically last state among the task's steps with the same ``tool``
    and, for waiting days, the same ``last_order``.
    """
    sequence_window = Window.partitionBy(*TASK_SHUFFLE_KEY, "start_date").orderBy(
        "work_date", "tool_order", "tool", "branch", "status"
    )
    tool_window = Window.partitionBy(
        *TASK_SHUFFLE_KEY,
        "tool",
        F.when(is_step(Step.TO_BE_CHECKED), F.col("last_order")),
    )
    return (
        steps.withColumn(
            "is_pending", holds(F.lag("tool").over(sequence_window) == F.col("tool"))
        )
        .withColumn("reaction_time", F.expr("if(is_pending, NULL, reaction_time)"))
        .withColumn(
            "last_order",
            F.max("tool_order").over(
                Window.partitionBy(*TASK_SHUFFLE_KEY, "work_date")
            ),
        )
        .withColumn("current_state", end_of_day_state("checked_by"))
        .withColumn("latest_state", F.max("current_state").over(tool_window))
    )


def with_repaired_stock(steps: DataFrame) -> DataFrame:
    """Backfill the system stock of out-of-stock waiting steps from that day's last step in the same state.

    Available stock is unchanged.
    """
    # Use a range frame within the task so its days stay in one partition and the next window needs no extra shuffle.
    task_window = Window.partitionBy(*TASK_ITEM_KEY).orderBy(
        "work_date", "current_state"
    )
    day_state_window = task_window.rangeBetween(Window.currentRow, Window.currentRow)
    stock_at_check = F.max(
        F.struct("tool_order", "tool", "branch", "status", "syst_stock")
    ).over(day_state_window)["syst_stock"]
    needs_correction = is_step(Step.TO_BE_CHECKED) & needs_stock_correction(
        "syst_stock", "stock_at_check"
    )
    return (
        steps.withColumn("stock_at_check", stock_at_check)
        .withColumn(
            "syst_stock",
            F.when(needs_correction, F.col("stock_at_check")).otherwise(
                F.col("syst_stock")
            ),
        )
        .drop("stock_at_check")
    )


def build_rated_steps(task_days: DataFrame, results: DataFrame, run: Run) -> DataFrame:
    """Build all steps of the checked workflow through the last reporting day, including expired carts."""
    return (
        resolve_day_steps(task_days, run)
        .transform(with_actions_split, results, run)
        .transform(with_reaction)
    )
