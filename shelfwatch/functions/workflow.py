"""Business rules shared by the nightly fact table and the standalone reports."""

from __future__ import annotations

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.clocks import ColumnLike, column
from shelfwatch.functions.predicates import holds, in_stock
from shelfwatch.vocabulary import EXPIRY_USER, ZERO_STOCK_USER


class Step(IntEnum):
    """The steps of both workflows. Each value is the step's ``tool_order``."""

    MISSING = 0
    ADDED = 1
    TO_BE_CHECKED = 2
    NOT_FOUND = 3
    REMOVED = 4
    ACTIONED = 5


# Indexed by tool_order: the state after a day's last step, and the step's sort order within a day.
STATE_AFTER_STEP = (
    "to_be_added",
    "added",
    "to_be_checked",
    "checked_not_found",
    "to_be_actioned",
    "actioned",
)
STEP_ORDER_IN_DAY = (1, 2, 3, 4, 4, 5)

# Upper bounds for fast and medium reaction times, as fractions of the grace period. One third is medium.
FAST_REACTION_RATIO = 0.33
MEDIUM_REACTION_RATIO = 0.66
NOT_YET_ACTIONED = "Not yet actioned"

# Goods in a cart are reported for this many days after their best-before date.
CART_OVERRUN_DAYS = 2

PENDING_SUFFIX = "_pending"


def is_step(*steps: Step, order: ColumnLike = "tool_order") -> Column:
    """Return whether the ``order`` column matches any of the given steps."""
    return column(order).isin([step.value for step in steps])


def grace_start() -> Column:
    """Return the start date of the grace period, from which a lot must be checked."""
    return F.expr("date_sub(best_before, int(grace_days))")


def null_if_uncounted(quantity: ColumnLike) -> Column:
    """Replace a task quantity of 0, which means the lot was not counted, with null."""
    quantity = column(quantity)
    return F.when(quantity != 0, quantity)


def total(quantity: ColumnLike) -> Column:
    """Cast a sum or difference of quantities to the decimal type used in all outputs."""
    return column(quantity).cast("decimal(28,3)")


def available_stock(system_stock: ColumnLike, marked_down_stock: ColumnLike) -> Column:
    """Return system stock minus marked-down stock, or just system stock if the marked-down quantity is null."""
    system_stock = column(system_stock)
    return total(F.coalesce(system_stock - column(marked_down_stock), system_stock))


def needs_stock_correction(
    morning_stock: ColumnLike, stock_at_check: ColumnLike
) -> Column:
    """Return whether an item was out of stock in the morning but in stock when checked that day."""
    return holds(~in_stock(morning_stock) & in_stock(stock_at_check))


def classify_reaction_time(days_taken: ColumnLike, created_by: ColumnLike) -> Column:
    """Classify the number of days a step took relative to the row's ``grace_days``."""
    days = column(days_taken)
    grace_days = F.col("grace_days")
    ratio = days / F.when(grace_days == 0, 1).otherwise(grace_days)
    overdue_label = F.when(
        column(created_by) == ZERO_STOCK_USER, "Zero stock-no action"
    ).otherwise("Expired-no action")
    return (
        F.when(days.isNull(), NOT_YET_ACTIONED)
        .when(days > grace_days, overdue_label)
        .when(ratio <= FAST_REACTION_RATIO, "Fast actioned")
        .when(ratio <= MEDIUM_REACTION_RATIO, "Medium actioned")
        .when(ratio.isNotNull(), "Slow actioned")
    )


def end_of_day_state(created_by: ColumnLike) -> Column:
    """Derive a step's end-of-day workflow state from ``tool_order`` and ``last_order``."""
    is_expired = (column(created_by) == EXPIRY_USER) & ~is_step(
        Step.NOT_FOUND, order="last_order"
    )
    effective_order = F.when(is_step(Step.NOT_FOUND), F.col("tool_order")).otherwise(
        F.col("last_order")
    )
    return F.when(
        is_step(Step.TO_BE_CHECKED) & is_expired, "expired_without_checking"
    ).otherwise(F.get(F.lit(list(STATE_AFTER_STEP)), effective_order))


def sort_key() -> Column:
    """Build a numeric sort key: ``work_date`` as yyyymmdd, followed by the step's order within the day."""
    date_key = F.expr(
        "year(work_date) * 10000L + month(work_date) * 100 + day(work_date)"
    )
    return date_key * 10 + F.get(F.lit(list(STEP_ORDER_IN_DAY)), "tool_order")


def add_pending_suffix(name: ColumnLike, is_pending: ColumnLike) -> Column:
    """Append ``PENDING_SUFFIX`` to a step or state name that is pending, i.e. only repeats the previous one."""
    name = column(name)
    return F.when(column(is_pending), F.concat(name, F.lit(PENDING_SUFFIX))).otherwise(
        name
    )
