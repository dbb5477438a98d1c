"""Audits of dropped tasks and item key collisions upstream of the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.functions.labels import item_key
from shelfwatch.operators.dimensions import join_applicable_rules
from shelfwatch.operators.sets import union_by_name
from shelfwatch.plans.ledger import build_ledger_for_tasks
from shelfwatch.plans.tasks import (
    find_early_deletions,
    get_opening_versions,
    get_task_history,
    untraceable,
)
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.scratch import stored
from shelfwatch.vocabulary import TASK_SHUFFLE_KEY, ITEM_KEY, STORE_KEY, TASK_KEY


def task_fates(spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Count tasks in the reporting window by store and outcome, including exclusion reasons.

    Each task has one outcome (``fate``). Included tasks are ``checked``, ``recovered`` or ``unchecked``.
    The exclusion reasons, in pipeline order, are ``untraceable``, ``missing_only``,
    ``not_eligible``, ``no_rule``, ``no_qualifying_check`` and ``deleted_early``.
    """
    sources = Sources(spark, data_dir, run.countries)
    history_df = get_task_history(sources.tasks, sources.zones, run)
    dropped_df = stored(untraceable(history_df, sources.checks, sources.reports, run))
    opening_df = stored(get_opening_versions(history_df, run, without_old=dropped_df))
    entry_sql = "CASE WHEN status IS NULL THEN 'unchecked' WHEN check_utc IS NULL THEN 'recovered' ELSE 'checked' END"
    markers_df = union_by_name(
        history_df.select(*TASK_KEY),
        dropped_df,
        opening_df.selectExpr(*TASK_KEY, "'no_rule' AS if_opened"),
        join_applicable_rules(opening_df, sources.rules, how="left_semi").selectExpr(
            *TASK_KEY, "'no_qualifying_check' AS if_ruled"
        ),
        build_ledger_for_tasks(opening_df, sources, run).selectExpr(
            *TASK_KEY, f"{entry_sql} AS entry"
        ),
        find_early_deletions(sources.tasks, sources.rules, run),
    )
    last_marker = F.coalesce(
        "entry", "if_ruled", "if_opened", "reason", F.lit("not_eligible")
    )
    outcome = F.when(
        F.expr("entry IS NOT NULL AND deleted_on IS NOT NULL"), "deleted_early"
    ).otherwise(last_marker)
    return (
        markers_df.withColumn("in_window", F.col("deleted_on").isNull())
        .groupBy(*TASK_SHUFFLE_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in [*markers_df.columns[len(TASK_KEY) :], "in_window"]
            )
        )
        .where("in_window")
        .groupBy(*STORE_KEY, outcome.alias("fate"))
        .agg(F.count("*").alias("tasks"))
    )


def item_key_collisions(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count items per country whose concatenated dashboard keys collide.

    The key has no separators, so store 1 with article 23 collides with store 12 with article 3. An
    item without a listing has a null key.
    """
    sources = Sources(spark, data_dir, run.countries)
    key_cols = [*ITEM_KEY, "sub_article_no"]
    return (
        sources.tasks.select(key_cols)
        .union(sources.reports.select(key_cols))
        .distinct()
        .groupBy("country_code", item_key().alias("item_key"))
        .count()
        .groupBy("country_code")
        .agg(
            F.sum("count").alias("items"),
            F.count("item_key").alias("item_keys"),
            F.expr("sum(if(item_key IS NULL, count, 0)) AS keyless_items"),
            F.expr(
                "sum(if(item_key IS NOT NULL AND count > 1, count, 0)) AS colliding_items"
            ),
        )
    )
