"""Final stage: build a single daily fact table covering both workflows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.config import Run
from shelfwatch.functions.labels import normalize_user, concat_key, user_type
from shelfwatch.functions.predicates import holds, in_stock
from shelfwatch.functions.workflow import (
    CART_OVERRUN_DAYS,
    Step,
    end_of_day_state,
    is_step,
    add_pending_suffix,
    sort_key,
)
from shelfwatch.operators.dimensions import on_open_days
from shelfwatch.operators.groups import GroupedRows, Lag
from shelfwatch.operators.sets import union_by_name
from shelfwatch.operators.versions import get_first_in_group
from shelfwatch.plans.labelling import LABEL_COLUMNS, with_labels
from shelfwatch.plans.steps import (
    TASK_ITEM_KEY,
    build_rated_steps,
    with_repaired_stock,
    with_states,
)
from shelfwatch.plans.stock import with_known_stock
from shelfwatch.plans.tasks import with_current_rule
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.profile import NO_PROFILE, SkewProfile
from shelfwatch.vocabulary import (
    ACTIONED,
    ADDED,
    CHECKED_STATUS,
    EXPIRED_STATUS,
    HIERARCHY_COLUMNS,
    ITEM_KEY,
    NOT_FOUND,
    REMOVED,
    SHELF_DATE_KEY,
    TASK_KEY,
    ZERO_STOCK_USER,
)

# End-of-day state of a step that was open at the start of the day, indexed by the day's last tool_order.
OPEN_STATES = ("to_be_done", ADDED, "to_be_done", NOT_FOUND, REMOVED, ACTIONED)

_SHARED_COLUMNS = [
    *ITEM_KEY,
    "sub_article_no",
    "work_date",
    "workflow",
    "tool",
    "tool_new",
    "tool_order",
    "last_order",
    "current_state",
    "latest_state",
    "lot_no",
    "best_before",
    "retro_best_before",
    "date_source",
    "start_date",
    "created_by",
    "user_type",
    "days_to_expiry",
    "days_to_execution",
    "reaction_time",
    "quantity",
    "syst_stock",
    "mado_stock",
    "available_stock",
    "grace_days",
    *HIERARCHY_COLUMNS,
    *LABEL_COLUMNS,
    "step_key",
    "work_key",
    "phase_key",
]


def with_previous_state(
    steps: DataFrame, missing: DataFrame, profile: SkewProfile = NO_PROFILE
) -> DataFrame:
    """Add ``previous_state``, the lag of ``current_state`` per listing, best-before date and start date.

    The window spans tasks and includes the dates added in the missing-date workflow.
    """
    added_steps = missing.where(is_step(Step.ADDED)).selectExpr(
        *SHELF_DATE_KEY,
        "start_date",
        "missing_date AS work_date",
        "tool_order",
        "'added' AS current_state",
    )
    all_steps = union_by_name(steps, added_steps).withColumn("sort_key", sort_key())
    return (
        GroupedRows.of_costly(
            all_steps,
            [*SHELF_DATE_KEY, "start_date"],
            profile.hot(SHELF_DATE_KEY, "tasks"),
        )
        .ordered(["sort_key", "task_id", "tool", "branch", "status"])
        .scan(previous_state=Lag("current_state"))
        .rows()
        .dropna(subset="task_id")
    )


def is_within_date_cutoff() -> Column:
    """Return true unless past the cutoff: one day after best-before when awaiting a check, two when in a cart."""
    days_to_expiry = F.col("days_to_expiry")
    return (
        F.when(is_step(Step.TO_BE_CHECKED), days_to_expiry >= -1)
        .when(is_step(Step.REMOVED), days_to_expiry >= -CART_OVERRUN_DAYS)
        .otherwise(True)
    )


def is_past_date() -> Column:
    """Return true if the step is past its cutoff or is awaiting a check after the best-before date.

    The second condition does not apply if the previous step left a lot in a cart.
    """
    in_date_or_follows_cart = holds(
        F.expr("days_to_expiry >= 0 OR previous_state = 'to_be_actioned'")
    )
    return ~is_within_date_cutoff() | (
        is_step(Step.TO_BE_CHECKED) & ~in_date_or_follows_cart
    )


def lacks_stock() -> Column:
    """Return true if the step requires stock but has none. Null stock counts as no stock.

    Stock is required on days that end still awaiting a check, and on every day in a cart after the first.
    """
    return (
        F.when(
            F.col("current_state") == "to_be_checked", ~holds(in_stock("syst_stock"))
        )
        .when(
            is_step(Step.REMOVED), F.col("is_pending") & ~holds(F.col("syst_stock") > 0)
        )
        .otherwise(False)
    )


def within_current_grace(steps: DataFrame) -> DataFrame:
    """Set ``grace_days`` from the ``rule`` in effect at the time and keep the days within that grace period."""
    return (
        steps.withColumn("grace_days", F.col("rule.grace_days"))
        .where("days_to_expiry <= grace_days")
        .drop("rule")
    )


def _filter_reportable_steps(stocked: DataFrame) -> DataFrame:
    """Filter steps by date and repaired stock, then deduplicate to one row per task, day and tool."""
    eligible_steps = with_repaired_stock(stocked).where(
        ~is_past_date() & ~lacks_stock()
    )
    return get_first_in_group(
        eligible_steps, TASK_ITEM_KEY, ["work_date", "tool"], ["branch", "status"]
    )


def build_checked_facts(
    sources: Sources, run: Run, task_days: DataFrame, missing: DataFrame
) -> DataFrame:
    """Build the fact rows for the checked workflow, one per task, tool and day.

    Carts that expired without an action are excluded. Most task-day rows belong to lots that were
    never closed. The scan skips those too far past their best-before date to affect any other row,
    and the stock lookup runs last so that it only processes the remaining steps.
    """
    steps = (
        build_rated_steps(task_days.where("NOT is_abandoned"), sources.results, run)
        .where(F.col("tool") != EXPIRED_STATUS)
        .transform(with_states)
        .withColumn("days_to_expiry", F.datediff("best_before", "work_date"))
        .where(is_within_date_cutoff())
        .transform(
            with_current_rule, sources.tasks, sources.rules, run, sources.profile
        )
        .transform(with_previous_state, missing, sources.profile)
        .transform(within_current_grace)
        .transform(on_open_days, sources.closures, "work_date")
        .transform(
            with_known_stock,
            sources.stock,
            "probe_at",
            run,
            sources.profile,
            then=_filter_reportable_steps,
        )
        .transform(with_labels, sources, one_each=True)
    )
    is_awaiting_check = is_step(Step.TO_BE_CHECKED)
    is_actioned = is_step(Step.ACTIONED)

    def mask_zero_stock_user(user: Column) -> Column:
        return F.when(~(is_awaiting_check & (user == ZERO_STOCK_USER)), user)

    return steps.withColumns(
        {
            "workflow": F.lit("checked"),
            "tool_new": add_pending_suffix("tool", "is_pending"),
            "retro_best_before": F.col("best_before"),
            "created_by": mask_zero_stock_user(normalize_user("checked_by")),
            "user_type": mask_zero_stock_user(user_type("actor")),
            "step_key": concat_key(*TASK_KEY, "work_date", "tool"),
            "work_key": concat_key(*TASK_KEY),
            "phase_key": concat_key(
                *TASK_KEY,
                "work_date",
                F.when(is_actioned, ACTIONED).when(~is_awaiting_check, CHECKED_STATUS),
            ),
            "usage_removed": F.when(~is_actioned, is_awaiting_check.cast("int")),
            "usage_actioned": F.when(~is_awaiting_check, (~is_actioned).cast("int")),
        }
    ).selectExpr(
        *_SHARED_COLUMNS,
        "task_id",
        "check_local AS completed_at",
        "usage_removed",
        "usage_actioned",
    )


def build_missing_facts(sources: Sources, missing: DataFrame) -> DataFrame:
    """Build the deduplicated fact rows for the missing-date workflow."""
    return (
        on_open_days(missing, sources.closures, "missing_date")
        .withColumnsRenamed(
            {"missing_date": "work_date", "days_to_add": "days_to_execution"}
        )
        .withColumns(
            {
                "workflow": F.lit("missing"),
                "tool_new": F.col("tool"),
                "current_state": end_of_day_state("changed_by"),
                "latest_state": end_of_day_state("changed_by"),
                "created_by": normalize_user("changed_by"),
            }
        )
        .selectExpr(
            *_SHARED_COLUMNS,
            "started_at",
            "changed_at",
            "added_directly",
            "usage_added",
            "cart_quantity",
            "day_end_syst_stock",
            "day_end_mado_stock",
            "CAST(day_end_syst_stock - day_end_mado_stock AS decimal(28,3)) AS day_end_net_stock",
        )
        .distinct()
    )


def union_workflow_facts(checked: DataFrame, missing: DataFrame) -> DataFrame:
    """Union the fact rows of both workflows and derive the sort key and state columns."""
    ended_actioned = is_step(Step.ACTIONED, order="last_order")
    cart_state = F.when(ended_actioned, "bbd_removed_and_actioned").otherwise(
        "bbd_removed_and_not_actioned"
    )
    return union_by_name(checked, missing).withColumns(
        {
            "sort_key": sort_key(),
            "open_state": F.when(
                is_step(Step.MISSING, Step.TO_BE_CHECKED),
                F.get(F.lit(list(OPEN_STATES)), "last_order"),
            ),
            "checked_state": F.when(is_step(Step.NOT_FOUND), NOT_FOUND).when(
                is_step(Step.REMOVED), cart_state
            ),
        }
    )


def build_operations(
    sources: Sources, run: Run, task_days: DataFrame, missing: DataFrame
) -> DataFrame:
    """Build one row per task or episode, day and step, for days in the run window when the store was open."""
    missing = missing.where(F.col("missing_date") >= run.first_day)
    return union_workflow_facts(
        build_checked_facts(sources, run, task_days, missing),
        build_missing_facts(sources, missing),
    )
