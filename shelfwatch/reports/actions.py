"""Reports on actions taken on removed goods: donations, markdowns and write-offs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.functions.clocks import day_of
from shelfwatch.functions.workflow import total
from shelfwatch.operators.dimensions import join_applicable_rules
from shelfwatch.operators.versions import get_first_version
from shelfwatch.plans.actions import get_finished_actions
from shelfwatch.plans.tasks import key_by_task, get_task_items
from shelfwatch.sources.catalog import Sources
from shelfwatch.vocabulary import STORE_KEY, TASK_KEY

WRITE_OFF = "WRITE_OFF"


def action_quantity_rollup(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Roll up finished actions by action type over the merchandise hierarchy.

    ``depth`` is 3 for a main group, 2 for a department, 1 for a country and 0 for the action type's
    overall total. It distinguishes nulls produced by the rollup from nulls in the source data.
    Null quantities are treated as 0.
    """
    sources = Sources(spark, data_dir, run.countries)
    hierarchy_cols = ["department_no", "main_group_no"]
    tasks_with_rules = join_applicable_rules(
        get_first_version(sources.tasks, TASK_KEY), sources.rules, hierarchy_cols
    )
    hierarchy = get_first_version(
        tasks_with_rules, TASK_KEY, [F.asc_nulls_last(name) for name in hierarchy_cols]
    ).select(*TASK_KEY, *hierarchy_cols)
    store_totals = (
        key_by_task(
            get_finished_actions(
                sources.results.withColumn("quantity", F.expr("coalesce(quantity, 0)"))
            )
        )
        .join(hierarchy, TASK_KEY, "left")
        .groupBy("action_name", *STORE_KEY, *hierarchy_cols)
        .agg(F.count("*").alias("actions"), F.sum("quantity").alias("quantity"))
        .withColumn("store", F.struct(*STORE_KEY))
    )
    return (
        store_totals.rollup("action_name", "country_code", *hierarchy_cols)
        .agg(
            (3 - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("actions").alias("actions"),
            F.count_distinct("store").alias("stores"),
            total(F.sum("quantity")).alias("quantity"),
        )
        .where("depth >= 0")
        .select(
            "action_name",
            "depth",
            "country_code",
            *hierarchy_cols,
            "actions",
            "stores",
            "quantity",
        )
    )


def top_written_off_articles(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, top: int = 10
) -> DataFrame:
    """Return the top articles by written-off quantity per country and quarter, with article names."""
    sources = Sources(spark, data_dir, run.countries)
    write_offs = get_finished_actions(
        sources.results.where(F.col("action_name") == WRITE_OFF)
    ).where("quantity > 0")
    rank_window = Window.partitionBy("country_code", "quarter_start").orderBy(
        F.desc("quantity"), "article_no"
    )
    return (
        key_by_task(write_offs)
        .join(get_task_items(sources.tasks), TASK_KEY)
        .groupBy(
            "country_code",
            F.trunc(day_of("changed_at"), "quarter").alias("quarter_start"),
            "article_no",
        )
        .agg(total(F.sum("quantity")).alias("quantity"), F.count("*").alias("lots"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top)
        .join(sources.articles, ["country_code", "article_no"], "left")
        .select(
            "country_code",
            "quarter_start",
            "place",
            "article_no",
            "article_name",
            "quantity",
            "lots",
        )
    )
