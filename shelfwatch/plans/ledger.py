"""First stage: build the ledger of dated lots with their deadlines and shelf checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.config import Run
from shelfwatch.functions.labels import classify_check_creator, classify_task_creator
from shelfwatch.functions.predicates import by_staff, is_carted, is_not_found
from shelfwatch.functions.workflow import null_if_uncounted
from shelfwatch.operators.sets import union_by_name
from shelfwatch.operators.skew import lookup, filter_by_scope
from shelfwatch.operators.versions import VERSION_ORDER, get_first_version
from shelfwatch.plans.checks import (
    build_check_steps,
    localize_checks,
    recover_deleted_tasks,
    with_next_status,
)
from shelfwatch.plans.tasks import (
    get_opening_versions,
    get_task_history,
    untraceable,
    with_deadlines,
)
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.profile import SkewProfile
from shelfwatch.sources.scratch import stored
from shelfwatch.vocabulary import (
    ARTICLE_COLUMNS,
    CHECK_KEY,
    HIERARCHY_COLUMNS,
    STORE_KEY,
    TASK_KEY,
)


def rule_priority_order() -> list:
    """Return the sort order for selecting one of several applicable rules: longest grace period first."""
    return [F.desc_nulls_last("grace_days"), *map(F.asc_nulls_last, HIERARCHY_COLUMNS)]


def match_checks(tasks: DataFrame, steps: DataFrame) -> DataFrame:
    """Left join each task and rule to the steps of the task's own check in the same sales line.

    Only shelf checks within the rule's grace period are kept. A task with no steps is kept with a
    null ``step``. A task whose steps are all filtered out is dropped and does not count as unchecked.
    """
    check_steps = steps.select(
        *(F.col(name).alias(f"own_{name}") for name in [*CHECK_KEY, "sales_line"]),
        F.expr(
            "struct(status, check_id, check_local, quantity, created_by AS checked_by) AS step"
        ),
        F.col("changed_at").alias("check_utc"),
        "check_user",
        classify_check_creator("created_by").alias("actor"),
        "kind",
        "check_day",
        "previous_status",
        "next_status",
        (is_carted() & by_staff() & F.col("created_by").isNotNull()).alias(
            "is_removed"
        ),
        (is_not_found() & by_staff()).alias("is_not_found"),
    )
    # Both sides are already partitioned by task. Writing the sales line equality as a range
    # predicate keeps it out of the join key, which avoids reshuffling either side.
    join_condition = F.expr(
        "task_id = own_check_id AND country_code = own_country_code AND store_no = own_store_no"
        " AND sales_line >= own_sales_line AND sales_line <= own_sales_line"
    )
    return (
        tasks.join(check_steps, join_condition, "left")
        .where("step IS NULL OR (kind = 'checked' AND check_day >= grace_start)")
        .drop(
            "kind",
            "check_day",
            *(name for name in check_steps.columns if name.startswith("own_")),
        )
    )


def build_recovered_rows(
    deleted_tasks: DataFrame, checks: DataFrame, profile: SkewProfile
) -> DataFrame:
    """Build rows for deleted, unchecked tasks that match another check's cart, using one rule per task."""
    recovered_tasks = stored(
        recover_deleted_tasks(
            get_first_version(deleted_tasks, TASK_KEY, rule_priority_order()),
            checks,
            profile,
        )
    )
    cart_checks = filter_by_scope(
        checks,
        recovered_tasks.select(*STORE_KEY, "cart.check_id").distinct(),
        hot=profile.hot(CHECK_KEY, "checks"),
    )
    version_columns = ["check_id", *VERSION_ORDER]
    next_statuses = with_next_status(cart_checks, profile).select(
        *STORE_KEY,
        F.struct(*version_columns).alias("version"),
        F.col("next_status").alias("sequel"),
    )
    in_cart = F.col("step.status") == "OPEN"
    return (
        recovered_tasks.withColumn(
            "version", F.struct(*(f"cart.{name}" for name in version_columns))
        )
        .transform(lookup, next_statuses, [*STORE_KEY, "version"])
        .withColumns(
            {
                "actor": classify_check_creator("cart.created_by"),
                "next_status": F.when(in_cart, F.col("sequel")),
                "is_removed": in_cart,
                "is_not_found": ~in_cart,
            }
        )
        .select(*deleted_tasks.columns, in_cart.alias("in_other_cart"))
    )


def build_ledger_for_tasks(
    opening_versions: DataFrame, sources: Sources, run: Run
) -> DataFrame:
    """Build ledger rows from the opening versions of the given tasks.

    An unchecked task is kept if it has not been deleted or if it can be recovered. A check has one
    step per status, so a step's timestamp is also the task's first cart time (``cart_at``) or first
    not-found time (``not_found_at``).
    """
    checks = localize_checks(sources.checks, sources.zones, run)
    tasks_with_checks = stored(
        match_checks(
            with_deadlines(opening_versions, sources.rules), build_check_steps(checks)
        )
    )
    checked_or_active_tasks = tasks_with_checks.where(
        "step IS NOT NULL OR NOT last_deleted"
    )
    return (
        union_by_name(
            checked_or_active_tasks,
            build_recovered_rows(
                tasks_with_checks.where("step IS NULL AND last_deleted"),
                checks,
                sources.profile,
            ),
        )
        .fillna(False, ["is_removed", "is_not_found", "in_other_cart"])
        .withColumns(
            {
                "task_quantity": null_if_uncounted("quantity"),
                "task_creator": classify_task_creator("created_by"),
                "is_checked": F.col("step").isNotNull(),
            }
        )
        .selectExpr(
            *TASK_KEY,
            "sales_line",
            *ARTICLE_COLUMNS,
            "sub_article_no",
            "lot_no",
            "best_before",
            "date_source",
            "task_quantity",
            "created_at AS task_created_at",
            "task_creator",
            "changed_by AS task_changed_by",
            "first_local",
            "last_local",
            "is_deleted",
            "last_deleted",
            "zero_stock_at",
            "rule_id",
            "grace_days",
            "grace_start",
            "earliest_grace_start",
            "due_date",
            *HIERARCHY_COLUMNS,
            "step.status",
            "step.check_id",
            "step.check_local",
            "date(step.check_local) AS checked_on",
            "check_utc",
            "step.quantity AS check_quantity",
            "step.checked_by",
            "actor",
            "check_user",
            "previous_status",
            "next_status",
            "is_checked",
            "is_removed",
            "is_not_found",
            "in_other_cart",
            "if(is_removed, step.check_local, NULL) AS cart_at",
            "if(is_not_found, step.check_local, NULL) AS not_found_at",
        )
    )


def build_ledger(sources: Sources, run: Run) -> DataFrame:
    """Build one row per task, applicable rule and qualifying check step. Unchecked tasks have no step."""
    history = get_task_history(sources.tasks, sources.zones, run)
    untraceable_tasks = untraceable(
        history, sources.checks, sources.reports, run, sources.profile
    )
    return build_ledger_for_tasks(
        get_opening_versions(history, run, without_old=untraceable_tasks), sources, run
    )
