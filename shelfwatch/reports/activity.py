"""Reports built directly from both workflows' logs: daily states, consecutive state runs and user activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.functions.clocks import day_of, start_of_month
from shelfwatch.functions.labels import (
    normalize_user,
    classify_check_creator,
    classify_task_creator,
    user_type,
)
from shelfwatch.functions.predicates import (
    by_staff,
    is_actioned,
    is_carted,
    is_not_found,
)
from shelfwatch.functions.workflow import (
    STEP_ORDER_IN_DAY,
    STATE_AFTER_STEP,
    Step,
    end_of_day_state,
    is_step,
    add_pending_suffix,
    sort_key,
)
from shelfwatch.operators.groups import GroupMax, GroupedRows, Lag, RunningSum
from shelfwatch.operators.sets import union_by_name
from shelfwatch.operators.sizing import materialize_if_large
from shelfwatch.operators.versions import get_first_version
from shelfwatch.sources.catalog import Sources
from shelfwatch.vocabulary import (
    CHECK_KEY,
    LISTING_KEY,
    SHELF_DATE_KEY,
    STORE_KEY,
    TASK_KEY,
)


def _classify_check_step(in_cart: Column) -> Column:
    return (
        F.when(is_not_found(), Step.NOT_FOUND.value)
        .when(in_cart, Step.REMOVED.value)
        .when(is_actioned(), Step.ACTIONED.value)
    )


def end_of_day_states(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Build a combined daily step log for both workflows, with each subject's end-of-day state.

    ``subject`` identifies a listing in the missing-date workflow and a check in the shelf-check workflow.
    """
    sources = Sources(spark, data_dir, run.countries)
    report_steps = sources.reports.selectExpr(
        *STORE_KEY,
        "'missing' AS workflow",
        "string(sub_article_no) AS subject",
        "missing_date AS work_date",
        f"CASE has_bbd WHEN 'NO' THEN {Step.MISSING} WHEN 'YES' THEN {Step.ADDED} END AS tool_order",
    )
    subject_day_key = [*STORE_KEY, "workflow", "subject", "work_date"]
    checks = sources.checks.withColumns(
        {
            "workflow": F.lit("checked"),
            "subject": F.col("check_id"),
            "work_date": day_of("changed_at"),
        }
    )
    due_steps = get_first_version(checks, CHECK_KEY).select(
        *subject_day_key,
        F.lit(Step.TO_BE_CHECKED.value).alias("tool_order"),
        "created_by",
    )
    staff_steps = checks.where(by_staff()).select(
        *subject_day_key, _classify_check_step(is_carted()).alias("tool_order")
    )
    return (
        union_by_name(due_steps, report_steps, staff_steps)
        .dropna(subset="tool_order")
        .groupBy(*subject_day_key)
        .agg(
            F.expr("bit_or(1 << tool_order) AS steps"),
            F.max("tool_order").alias("last_order"),
            F.max("created_by").alias("creator"),
        )
        .withColumn("tool_order", F.explode(F.lit([step.value for step in Step])))
        .where("bit_get(steps, tool_order) = 1")
        .select(
            *subject_day_key,
            "tool_order",
            "last_order",
            end_of_day_state("creator").alias("current_state"),
            sort_key().alias("sort_key"),
        )
    )


def pending_state_runs(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Number runs of consecutive equal states per listing and best-before date.

    Repeated open states are marked as pending. Rows with the same date and intraday step order
    share a ``run_no``.
    """
    sources = Sources(spark, data_dir, run.countries)
    work_date = day_of("changed_at").alias("work_date")
    task_steps = sources.tasks.where("NOT is_deleted").select(
        *SHELF_DATE_KEY,
        work_date,
        F.col("task_id").alias("subject_id"),
        F.lit(Step.TO_BE_CHECKED.value).alias("tool_order"),
    )
    check_steps = sources.checks.select(
        *SHELF_DATE_KEY,
        work_date,
        "check_id",
        _classify_check_step(F.col("status") == "OPEN"),
    )
    states = (
        task_steps.union(check_steps)
        .dropna()
        .distinct()
        .withColumns(
            {
                "state": F.get(F.lit(list(STATE_AFTER_STEP)), "tool_order"),
                "place": F.get(F.lit(list(STEP_ORDER_IN_DAY)), "tool_order"),
            }
        )
    )
    is_repeated = F.expr("state <=> previous_state")
    state_new = add_pending_suffix(
        "state", is_repeated & is_step(Step.TO_BE_CHECKED, Step.REMOVED)
    )
    return (
        GroupedRows.of(materialize_if_large(states), SHELF_DATE_KEY)
        .ordered(["work_date", "place", "state", "subject_id"])
        .scan(previous_state=Lag("state"))
        .scan(changes=RunningSum((~is_repeated).cast("int")))
        .share(["work_date", "place"], run_no=GroupMax("changes"))
        .rows()
        .select(
            *SHELF_DATE_KEY,
            "work_date",
            "state",
            "subject_id",
            "previous_state",
            "run_no",
            state_new.alias("state_new"),
        )
    )


def actor_activity(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Break down each store's monthly new tasks, new checks and reports by actor (staff or system user)."""
    sources = Sources(spark, data_dir, run.countries)

    def to_events(df: DataFrame, log_name: str, actor: Column) -> DataFrame:
        return df.select(
            *STORE_KEY,
            F.lit(log_name).alias("log_name"),
            start_of_month("changed_at").alias("activity_month"),
            actor.alias("actor"),
        )

    reports = sources.reports.select(
        *LISTING_KEY, "changed_at", "changed_by"
    ).distinct()
    store_month_key = [*STORE_KEY, "log_name", "activity_month"]
    return (
        to_events(
            get_first_version(sources.tasks, TASK_KEY),
            "task_versions",
            classify_task_creator("created_by"),
        )
        .union(
            to_events(
                get_first_version(sources.checks, CHECK_KEY),
                "check_versions",
                classify_check_creator("created_by"),
            )
        )
        .union(
            to_events(
                reports, "missing_reports", normalize_user(user_type("changed_by"))
            )
        )
        .groupBy(*store_month_key, "actor")
        .agg(F.count("*").alias("events"))
        .withColumn(
            "share",
            F.col("events")
            / F.sum("events").over(Window.partitionBy(*store_month_key)),
        )
    )
