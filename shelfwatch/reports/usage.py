"""The dashboard's main KPI: the same-day completion rate of open work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.plans.nightly import rebuild
from shelfwatch.plans.warehouse import OPERATIONS, Warehouse
from shelfwatch.sources.catalog import Sources
from shelfwatch.vocabulary import ARTICLE_COLUMNS, MISSING, REMOVED, TO_BE_CHECKED

_ROLLUP_LEVELS_SQL = """inline(array(
    named_struct('level', 'department', 'level_department', department_no),
    named_struct('level', 'store', 'level_department', NULL)))"""


def compute_weekly_usage(fact: DataFrame) -> DataFrame:
    """Count open cases per week and workflow step, at department, store and country level.

    A case is a task, or an undated item, that is open on a given day. It is counted once in each group
    it appears in, even if multiple rules, names or reports duplicate it.
    """
    tool = F.col("tool")
    state = F.col("current_state")
    done = state.isin("added", "checked_not_found", "actioned") | (
        tool == TO_BE_CHECKED
    ) & (state == "to_be_actioned")
    metrics = {
        "cases": F.lit(True),
        "done_cases": done,
        "carried_over": F.col("tool_new") != tool,
    }
    group_keys = [
        "level",
        "country_code",
        "level_store",
        "level_department",
        "week_start",
        "tool",
    ]
    # Aggregate each task or item to one row per week, with its days encoded as a bitmask.
    day_bit = F.expr("shiftleft(1, coalesce(weekday(work_date), 0))")
    bitmasks = (
        fact.where(tool.isin(MISSING, TO_BE_CHECKED, REMOVED))
        .selectExpr(
            "*",
            "store_no AS level_store",
            "trunc(work_date, 'week') AS week_start",
            _ROLLUP_LEVELS_SQL,
        )
        .groupBy(*group_keys, "task_id", *ARTICLE_COLUMNS, "sub_article_no")
        .agg(
            *(
                F.bit_or(F.when(condition, day_bit).otherwise(0)).alias(name)
                for name, condition in metrics.items()
            )
        )
    )
    # Each case belongs to one store, so store counts can be summed to get country counts.
    counts = (
        bitmasks.withColumn(
            "level",
            F.expr(
                "explode(if(level = 'store', array(level, 'country'), array(level)))"
            ),
        )
        .withColumn("level_store", F.expr("if(level = 'country', NULL, level_store)"))
        .groupBy(*group_keys)
        .agg(*(F.sum(F.bit_count(name)).alias(name) for name in metrics))
    )
    renamed = counts.withColumnsRenamed(
        {"level_store": "store_no", "level_department": "department_no"}
    )
    return renamed.withColumn("usage_rate", F.col("done_cases") / F.col("cases"))


def usage_scorecard(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute the weekly same-day completion rate from the published operations fact table.

    Any stages missing from ``out_dir`` for this run are published first.
    """
    warehouse = Warehouse(spark, out_dir)
    rebuild(Sources(spark, data_dir, run.countries), warehouse, run, resume=True)
    return compute_weekly_usage(warehouse.read(OPERATIONS, run.partitions))
