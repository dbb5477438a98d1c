"""Streaming jobs for lots with best-before dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.functions.predicates import holds, null_safe_not_in
from shelfwatch.functions.workflow import grace_start
from shelfwatch.operators.dimensions import with_max_grace_days
from shelfwatch.operators.sets import union_by_name
from shelfwatch.operators.versions import STATE_ORDER
from shelfwatch.plans.tasks import key_by_task
from shelfwatch.sources.catalog import Sources
from shelfwatch.streaming.jobs import LiveJob
from shelfwatch.streaming.sinks import UpsertTable
from shelfwatch.vocabulary import (
    TASK_SHUFFLE_KEY,
    EXPIRY_USER,
    MARKDOWN_SOURCE,
    TASK_KEY,
    ZERO_STOCK_USER,
)


class TaskStates(LiveJob):
    """Maintains each lot's workflow state, derived from its latest check, or from its task if it has no check."""

    name = "task_states"
    logs = ("task_versions", "check_versions")
    output_mode = "update"

    def open_tables(self):
        self.states = UpsertTable(self.spark, f"{self.folder}/states", TASK_KEY)

    def plan(self, tasks, checks):
        task_events = tasks.select(
            *TASK_KEY, F.struct(*STATE_ORDER, "best_before").alias("lot")
        )
        check_events = (
            key_by_task(checks)
            .where("status IN ('OPEN', 'DONE')")
            .selectExpr(
                *TASK_KEY,
                "struct(changed_at, status = 'DONE' AS is_done, ingested_at, quantity, created_by) AS step",
            )
        )
        state = (
            F.when(
                F.col("step").isNull(),
                F.expr("if(lot.is_deleted, 'deleted', 'to_be_checked')"),
            )
            .when(F.col("step.created_by") == EXPIRY_USER, "expired_without_checking")
            .when(F.col("step.created_by") == ZERO_STOCK_USER, "zero_stock")
            .when(~F.col("step.is_done"), "to_be_actioned")
            .when(F.col("step.quantity") > 0, "actioned")
            .otherwise("checked_not_found")
        )
        return (
            union_by_name(task_events, check_events)
            .groupBy(*TASK_SHUFFLE_KEY)
            .agg(F.max("lot").alias("lot"), F.max("step").alias("step"))
            .select(
                *TASK_KEY,
                state.alias("current_state"),
                F.coalesce("step.changed_at", "lot.changed_at").alias("state_at"),
                "lot.best_before",
            )
        )

    def apply(self, batch, batch_id):
        self.states.upsert(batch, batch_id)

    def result(self):
        return self.states.read()


class DueWorklist(LiveJob):
    """Maintains the worklist of lots that stores need to check.

    The table holds every active lot with its grace period start, including lots not yet due, so the worklist
    advances to a new day without new events. Deleted lots and lots without a rule or date are removed.
    """

    name = "due_worklist"
    logs = ("task_versions",)
    output_mode = "update"

    def open_tables(self):
        self.lots = UpsertTable(self.spark, f"{self.folder}/lots", TASK_KEY)

    def plan(self, tasks):
        version = F.struct(
            *STATE_ORDER, "rule_id", "created_at", "best_before", "date_source"
        )
        return (
            tasks.groupBy(*TASK_SHUFFLE_KEY)
            .agg(F.max(version).alias("state"))
            .select(*TASK_KEY, "state.*")
        )

    def apply(self, batch, batch_id):
        needs_check = ~F.col("is_deleted") & null_safe_not_in(
            "date_source", MARKDOWN_SOURCE
        )
        lots = with_max_grace_days(batch, self.sources.rules, TASK_KEY).select(
            *TASK_KEY,
            "best_before",
            "grace_days",
            F.when(holds(needs_check), grace_start()).alias("grace_start"),
        )
        self.lots.upsert(lots, batch_id, removed=F.col("grace_start").isNull())

    def result(self):
        due_lots = self.lots.read().where(F.col("grace_start") <= self.run.run_date)
        return due_lots.withColumn(
            "past_date", F.col("best_before") < self.run.run_date
        )


def stream_task_states(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the task and check logs into the current workflow state of each lot."""
    return TaskStates(Sources(spark, data_dir, run.countries), run, out_dir).replay()


def stream_due_worklist(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the task log into each store's list of lots to check on the run date."""
    return DueWorklist(Sources(spark, data_dir, run.countries), run, out_dir).replay()
