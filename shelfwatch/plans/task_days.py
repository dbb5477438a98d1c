"""Second stage: expand each lot into rows for the days it was waiting, checked, in a cart or actioned."""

from __future__ import annotations

from enum import IntEnum

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.functions.clocks import day_of, date_range
from shelfwatch.functions.predicates import arrived_between, holds, null_safe_not_in
from shelfwatch.functions.workflow import CART_OVERRUN_DAYS
from shelfwatch.operators.dimensions import filter_calendar_days, with_calendar_flag
from shelfwatch.operators.sizing import materialize_if_large, spread
from shelfwatch.operators.skew import find_hot_keys, lookup
from shelfwatch.plans.checks import build_check_steps
from shelfwatch.plans.ledger import build_ledger
from shelfwatch.plans.tasks import find_early_deletions
from shelfwatch.sources.catalog import Sources
from shelfwatch.vocabulary import TASK_SHUFFLE_KEY, CHECK_KEY, SYSTEM_HANDLERS, TASK_KEY


class Branch(IntEnum):
    """The workflow branch that produced a daily row. Branches overlap on check days; the final stage deduplicates them."""

    BEFORE_DUE = 1
    WAITING = 2
    NOT_FOUND = 3
    MORNING_OF_CHECK = 4
    IN_CART = 5
    ACTIONED = 6


def _is_branch(*branches: Branch) -> Column:
    return F.col("branch").isin([branch.value for branch in branches])


def attach_actions(
    ledger: DataFrame, checks: DataFrame, run: Run, estimated_rows: int = 0
) -> DataFrame:
    """Add ``action_at``, ``action_user`` and ``closed_at`` to the ledger's carted lots.

    The action is the step that closes the check of a non-empty cart. Its UTC timestamp must not
    precede the cart's *local* timestamp, so a quick action east of UTC is missed, matching the
    published figures. A cart is also closed if its lot is reported as not found on the shelf.

    Args:
        estimated_rows: Expected row count after expanding the lots to daily rows, used to size partitions.
    """
    utc_checks = checks.where(arrived_between(run.first_day, run.last_day)).withColumn(
        "check_local", F.col("changed_at")
    )
    actions = (
        build_check_steps(utc_checks)
        .where("kind = 'actioned' AND previous_status = 'OPEN'")
        .selectExpr(
            *CHECK_KEY, "sales_line", "struct(changed_at, check_user) AS action"
        )
    )
    last_done_at = F.expr("max(if(status = 'DONE', check_local, NULL))").over(
        Window.partitionBy(*TASK_SHUFFLE_KEY)
    )
    # Detect hot keys per check so the filter is pushed down to the scan and the actions need not be materialized.
    return (
        lookup(
            ledger,
            actions,
            [*CHECK_KEY, "sales_line"],
            hot=find_hot_keys(ledger, CHECK_KEY),
        )
        .transform(spread, TASK_SHUFFLE_KEY, estimated_rows)
        .withColumn("action", F.expr("if(action.changed_at >= cart_at, action, NULL)"))
        .withColumn("ended_at", F.greatest("action.changed_at", last_done_at))
        .selectExpr(
            *ledger.columns,
            "action.changed_at AS action_at",
            "action.check_user AS action_user",
            "if(is_removed AND ended_at IS NOT NULL, greatest(cart_at, ended_at), NULL) AS closed_at",
        )
    )


def _days_by_branch(run: Run) -> dict[Branch, Column]:
    """Map each branch to the array of dates a ledger row expands to, or null if the branch does not apply."""
    last_day = F.lit(run.last_day)
    due_date = F.col("due_date")
    event_day = day_of("check_local")
    staff_check_day = day_of(F.coalesce("cart_at", "not_found_at"))
    closing_day = day_of("closed_at")
    is_done = F.col("status") == "DONE"

    has_waiting_period = ~holds(is_done & (F.col("previous_status") == "OPEN"))
    last_waiting_day = F.least(F.coalesce(event_day, day_of("zero_stock_at")), last_day)
    cart_is_reported = (
        F.col("is_removed") & (due_date <= last_day) & (staff_check_day <= last_day)
    )
    handled_by_staff = F.expr(
        "action_at IS NOT NULL AND check_quantity > 0"
    ) & null_safe_not_in("action_user", *SYSTEM_HANDLERS)
    return {
        Branch.BEFORE_DUE: F.when(
            due_date > F.coalesce(staff_check_day, last_day), F.array(event_day)
        ),
        Branch.WAITING: F.when(
            has_waiting_period, date_range(due_date, last_waiting_day)
        ),
        Branch.NOT_FOUND: F.when(is_done, F.array(staff_check_day)),
        Branch.MORNING_OF_CHECK: F.when(
            staff_check_day.between(due_date, last_day), F.array(staff_check_day)
        ),
        Branch.IN_CART: F.when(
            cart_is_reported,
            date_range(staff_check_day, F.least(F.date_sub(closing_day, 1), last_day)),
        ),
        Branch.ACTIONED: F.when(
            cart_is_reported & handled_by_staff, F.array(closing_day)
        ),
    }


def _day_value_overrides() -> dict[str, Column]:
    """Return expressions for the columns in which a daily row differs from its ledger row."""
    is_waiting = _is_branch(Branch.WAITING)
    is_morning = _is_branch(Branch.MORNING_OF_CHECK)
    is_not_found = _is_branch(Branch.NOT_FOUND)
    is_actioned = _is_branch(Branch.ACTIONED)
    is_pending = is_morning | (is_waiting & ~F.expr("work_date <=> date(check_local)"))
    # A check closed by a system user ends the waiting period, but the lot is still reported as unchecked.
    is_unchecked = is_pending | (
        is_waiting & F.expr("NOT (is_removed OR is_not_found)")
    )
    use_task_quantity = is_pending | _is_branch(Branch.BEFORE_DUE)
    return {
        "status": F.when(is_pending, "PENDING")
        .when(is_actioned, "DONE")
        .otherwise(F.col("status")),
        "quantity": F.when(use_task_quantity, F.col("task_quantity")).otherwise(
            F.col("check_quantity")
        ),
        "is_checked": ~is_unchecked & F.col("is_checked"),
        "is_removed": ~is_unchecked & F.col("is_removed"),
        "is_not_found": is_not_found | (~is_unchecked & F.col("is_not_found")),
        "check_local": F.when(is_actioned, F.col("action_at")).when(
            ~is_pending, F.col("check_local")
        ),
        "checked_by": F.when(~is_pending, F.col("checked_by")),
        "actor": F.when(is_pending, F.when(is_waiting, F.col("task_creator")))
        .when(is_waiting | is_not_found, F.col("checked_by"))
        .otherwise(F.col("actor")),
        "check_user": F.when(is_actioned, F.col("action_user")).otherwise(
            F.col("check_user")
        ),
        "closed_at": F.when(is_actioned, F.col("closed_at")),
        "is_open_ended": F.expr("status IS NULL OR (is_removed AND closed_at IS NULL)"),
    }


def _day_flag_columns() -> dict[str, Column]:
    return {
        "is_past_date": holds(F.expr("best_before < work_date")),
        "should_be_checked": holds(F.expr("grace_start <= work_date")),
        "is_abandoned": holds(
            F.expr(
                f"is_open_ended AND datediff(work_date, best_before) > {CART_OVERRUN_DAYS}"
            )
        ),
    }


def expand_to_daily_rows(lots: DataFrame, calendar: DataFrame, run: Run) -> DataFrame:
    """Expand ledger rows with their actions into one row per :class:`Branch` and ``work_date``.

    All branches are generated in a single pass without a shuffle. ``work_date`` is null for a lot
    that is neither due nor checked yet, and for a not-found step by a system user. An unchecked lot
    or unclosed cart is flagged ``is_open_ended`` and gets a new row every day. It is flagged
    ``is_abandoned`` once it is too far past its best-before date to be reported.
    """
    branch_days = F.array(
        *(
            F.struct(F.lit(branch.value).alias("branch"), days.alias("days"))
            for branch, days in _days_by_branch(run).items()
        )
    )
    days = lots.select("*", F.inline(branch_days)).withColumn(
        "work_date", F.explode("days")
    )
    requires_calendar_day = _is_branch(
        Branch.WAITING, Branch.MORNING_OF_CHECK, Branch.IN_CART
    )
    return (
        with_calendar_flag(days, calendar, "work_date")
        .where(F.col("in_calendar") | ~requires_calendar_day)
        .withColumns(_day_value_overrides())
        .withColumns(_day_flag_columns())
        .drop("days", "in_calendar", "action_at", "action_user")
    )


def carry_forward_days(
    task_days: DataFrame, calendar: DataFrame, run: Run
) -> DataFrame:
    """Generate additional daily rows, through the run's last day, for waiting or in-cart lots with no new events."""
    is_open = _is_branch(Branch.IN_CART) | (
        _is_branch(Branch.WAITING) & (F.col("status") == "PENDING")
    )
    new_dates = F.explode(date_range(F.date_add("work_date", 1), F.lit(run.last_day)))
    new_rows = task_days.where(is_open).withColumn("work_date", new_dates)
    return filter_calendar_days(new_rows, calendar, "work_date").withColumns(
        _day_flag_columns()
    )


def _estimate_daily_row_count(ledger: DataFrame, run: Run) -> int:
    """Estimate how many daily rows the ledger expands to. A cart is assumed to stay open if its check has no next step."""
    last_day = F.lit(run.last_day)
    in_cart = F.expr("is_removed AND next_status IS NULL")
    end_date = F.least(
        F.when(~in_cart, F.coalesce("checked_on", day_of("zero_stock_at"))), last_day
    )
    day_count = (
        F.greatest(F.datediff(end_date, F.least("due_date", "checked_on")), F.lit(0))
        + 1
    )
    return ledger.agg(F.sum(day_count)).first()[0] or 0


def build_task_days(sources: Sources, run: Run, ledger: DataFrame) -> DataFrame:
    """Build the daily rows for all ledger tasks that were not deleted before their grace period."""
    estimated_rows = _estimate_daily_row_count(ledger, run)
    lots = attach_actions(ledger, sources.checks, run, estimated_rows).distinct()
    # Co-partition with the lots; otherwise a shuffle join would repartition them by byte size instead of daily row count.
    early_deletions = spread(
        find_early_deletions(sources.tasks, sources.rules, run),
        TASK_SHUFFLE_KEY,
        estimated_rows,
    )
    return expand_to_daily_rows(
        lots.join(early_deletions, TASK_KEY, "left_anti"), sources.calendar, run
    )


def task_actions(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """List the ledger's carted lots, each with its closing action and closing time."""
    sources = Sources(spark, data_dir, run.countries)
    ledger = build_ledger(sources, run).select(
        *TASK_KEY,
        "sales_line",
        "status",
        "check_id",
        "check_local",
        "is_removed",
        "cart_at",
    )
    carts = attach_actions(
        materialize_if_large(ledger.dropna(subset="status")), sources.checks, run
    ).where("is_removed")
    return carts.select(
        *TASK_KEY, "check_id", "cart_at", "action_at", "action_user", "closed_at"
    ).distinct()
