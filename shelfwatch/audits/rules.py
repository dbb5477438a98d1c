"""Coverage gaps in the merchandise rules. Unmatched lots and reports are silently dropped from every table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.operators.dimensions import (
    join_applicable_rules,
    filter_supported_countries,
)
from shelfwatch.operators.sets import union_by_name
from shelfwatch.operators.sizing import broadcast_if_small
from shelfwatch.sources.catalog import Sources
from shelfwatch.vocabulary import RULE_KEY, STORE_KEY

_UNCOVERED_REASON_SQL = """CASE
    WHEN rule_id IS NULL THEN 'no_rule_id'
    WHEN is_known IS NULL THEN 'unknown_rule'
    WHEN NOT has_rows THEN 'other_stores'
    WHEN NOT has_periods THEN 'never_in_force'
    WHEN created_at IS NULL THEN 'no_creation_time'
    WHEN lapsed_at IS NULL THEN 'not_yet_in_force'
    WHEN resumes_at IS NULL THEN 'lapsed'
    ELSE 'between_periods' END"""


def explain_uncovered(records_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the distinct task versions or reports with no matching rule row, each with a ``reason``.

    ``lapsed_at`` is the end of the last validity period before the record was created, and
    ``resumes_at`` is the start of the next. Both use the rule's active rows for that store or for all
    stores. As in ``join_applicable_rules``, the store is part of the join key, so a record is never
    joined to another store's rows.
    """
    uncovered_df = join_applicable_rules(
        records_df, rules_df, how="left_anti"
    ).distinct()
    periods_df = rules_df.selectExpr(
        "country_code AS _country",
        "rule_id AS _rule",
        "store_no AS _store",
        "if(is_active AND active_from <= active_to, struct(active_from, active_to), NULL) AS _period",
    )
    exploded_df = uncovered_df.withColumn(
        "_asked", F.expr("explode(array_distinct(array(store_no, NULL)))")
    )
    join_condition = F.expr(
        "country_code = _country AND rule_id = _rule AND _asked <=> _store"
    )
    gaps_df = (
        exploded_df.join(broadcast_if_small(periods_df), join_condition, "left")
        .groupBy(*records_df.columns)
        .agg(
            F.expr("count(_rule) > 0 AS has_rows"),
            F.expr("count(_period) > 0 AS has_periods"),
            F.expr(
                "max(_period.active_to) FILTER (WHERE _period.active_to < created_at) AS lapsed_at"
            ),
            F.expr(
                "min(_period.active_from) FILTER (WHERE _period.active_from > created_at) AS resumes_at"
            ),
        )
    )
    known_rules_df = rules_df.selectExpr(*RULE_KEY, "true AS is_known").distinct()
    return gaps_df.join(
        broadcast_if_small(known_rules_df), RULE_KEY, "left"
    ).selectExpr(
        *records_df.columns,
        f"{_UNCOVERED_REASON_SQL} AS reason",
        "lapsed_at",
        "resumes_at",
    )


def rule_gaps(spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """List the coverage gaps affecting lots or reports per store and rule, with their cause and bounds.

    Adding a rule row from ``first_created_at`` to ``last_created_at`` would cover the affected records.
    ``reported_days`` counts distinct (listing, day) pairs. Scans the full logs of the supported
    countries; duplicate rows do not affect the result.
    """
    sources = Sources(spark, data_dir, run.countries)
    match_cols = [*STORE_KEY, "rule_id", "created_at"]
    reports_df = sources.reports.select(
        *match_cols, F.struct("sub_article_no", "missing_date").alias("reported_day")
    )
    records_df = filter_supported_countries(
        union_by_name(sources.tasks.select(*match_cols, "task_id"), reports_df),
        sources.zones,
    )
    return (
        explain_uncovered(records_df, sources.rules)
        .groupBy(*STORE_KEY, "rule_id", "reason", "lapsed_at", "resumes_at")
        .agg(
            F.count_distinct("task_id").alias("tasks"),
            F.count_distinct("reported_day").alias("reported_days"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
    )
