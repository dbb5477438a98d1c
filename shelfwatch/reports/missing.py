"""Reports on usage and coverage gaps of the missing-date workflow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.functions.clocks import day_of, start_of_month
from shelfwatch.functions.predicates import (
    arrived_between,
    holds,
    in_stock,
    is_not_found,
    null_safe_not_in,
)
from shelfwatch.functions.workflow import total
from shelfwatch.operators.days import merge_spans
from shelfwatch.operators.sizing import broadcast_if_small
from shelfwatch.operators.versions import STATE_ORDER, get_latest_version
from shelfwatch.plans.stock import get_current_stock, null_if_stale, with_stock
from shelfwatch.plans.tasks import key_by_task
from shelfwatch.sources.catalog import Sources
from shelfwatch.vocabulary import (
    AUTOMATIC_SOURCES,
    TASK_SHUFFLE_KEY,
    ITEM_KEY,
    LISTING_KEY,
    MARKDOWN_SOURCE,
    RULE_REFRESH_USER,
    STORE_KEY,
    SYSTEM_STOCK,
    TASK_KEY,
    ZERO_STOCK_USER,
)

_ITEM_DAY_KEY = [*ITEM_KEY, "sub_article_no", "missing_date"]


def _aggregate_report_flags(reports: DataFrame, keys: list[str]) -> DataFrame:
    """Flag whether each key's best-before date was reported missing (``reported``) or added (``dated``)."""
    return (
        reports.where("has_bbd IN ('NO', 'YES')")
        .groupBy(*keys)
        .agg(
            F.expr("bool_or(has_bbd = 'NO') AS reported"),
            F.expr("bool_or(has_bbd = 'YES') AS dated"),
        )
    )


def direct_add_rate(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute the same-day answer rate and the rate of dates added without a report, per store and month."""
    reports = Sources(spark, data_dir, run.countries).reports
    return (
        _aggregate_report_flags(
            reports.where(
                null_safe_not_in("changed_by", ZERO_STOCK_USER, RULE_REFRESH_USER)
            ),
            _ITEM_DAY_KEY,
        )
        .groupBy(*STORE_KEY, start_of_month("missing_date").alias("report_month"))
        .agg(
            F.count("*").alias("cases"),
            F.expr("count_if(NOT reported) AS direct_adds"),
            F.expr("count_if(reported AND dated) AS answered"),
            F.expr("count_if(NOT dated) AS unanswered"),
        )
        .selectExpr(
            "*",
            "direct_adds / cases AS direct_rate",
            "try_divide(answered, answered + unanswered) AS answer_rate",
        )
    )


def missing_streaks(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find streaks of consecutive days on which a listing was reported as undated.

    Store closures do not break a streak. A streak is ``resolved`` if a date was added on its last
    day or the day after. Reports are pre-aggregated by day, so each listing's window partition
    has one row per day.
    """
    sources = Sources(spark, data_dir, run.countries)
    closures = merge_spans(
        sources.closures.selectExpr(
            *STORE_KEY, "start_date AS first_day", "end_date AS last_day"
        ),
        STORE_KEY,
    )
    closed_next_day = F.expr(
        "country_code = shut_in AND store_no = shut_store AND missing_date + 1 >= first_day AND missing_date < last_day"
    )
    listing_window = Window.partitionBy(*LISTING_KEY).orderBy("missing_date")
    dated_next_day = F.lead(F.expr("if(dated, missing_date - 1, NULL)")).over(
        listing_window
    ) == F.col("missing_date")
    is_new_streak = (
        F.datediff(
            "missing_date",
            F.lag(F.coalesce("last_day", "missing_date")).over(listing_window),
        )
        > 1
    )
    return (
        _aggregate_report_flags(sources.reports, [*LISTING_KEY, "missing_date"])
        .join(
            broadcast_if_small(
                closures.toDF("shut_in", "shut_store", "first_day", "last_day")
            ),
            closed_next_day,
            "left",
        )
        .withColumn("answered", F.col("dated") | holds(dated_next_day))
        .where("reported")
        .withColumn("after_break", is_new_streak)
        .withColumn("streak", F.count_if("after_break").over(listing_window))
        .groupBy(*LISTING_KEY, "streak")
        .agg(
            F.min("missing_date").alias("first_date"),
            F.max("missing_date").alias("last_date"),
            F.count("*").alias("reported_days"),
            F.max_by("answered", "missing_date").alias("resolved"),
        )
        .drop("streak")
    )


def reconcile_missing(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Reconcile each item's daily missing-date reports with the listing's tasks last updated that day.

    ``tag_2`` flags reports explained by an empty shelf: the task's actions removed all the stock,
    or staff deleted it without any action. ``tag_3`` flags independently valid reports: the date
    source was not automatic, the lot was not found, or stock remained. A row can have both flags.
    """
    sources = Sources(spark, data_dir, run.countries)
    in_window = arrived_between(run.first_day)
    daily_reports = (
        sources.reports.where(in_window)
        .where("has_bbd = 'NO'")
        .groupBy(*_ITEM_DAY_KEY)
        .agg(F.max("changed_at").alias("reported_at"))
    )
    reports_with_stock = with_stock(
        daily_reports,
        sources.stock.where(in_window),
        "reported_at",
        series=[SYSTEM_STOCK],
    ).select(
        *_ITEM_DAY_KEY,
        null_if_stale("syst", "reported_at")["level"].alias("syst_stock"),
    )

    check_results = get_latest_version(
        key_by_task(sources.checks).where(in_window), TASK_KEY
    ).select(*TASK_KEY, is_not_found().alias("not_found"))
    actions = key_by_task(sources.results).where(in_window).where("status = 'DONE'")
    tasks = (
        get_latest_version(sources.tasks.where(in_window), TASK_KEY)
        .select(
            *TASK_KEY,
            "sub_article_no",
            day_of("changed_at").alias("missing_date"),
            "date_source",
            "is_deleted",
        )
        .join(check_results, TASK_KEY, "left")
        .join(
            actions.groupBy(*TASK_SHUFFLE_KEY).agg(
                total(F.sum("quantity")).alias("action_total")
            ),
            TASK_KEY,
            "left",
        )
    )

    date_source = F.col("date_source")
    not_found = holds("not_found")
    all_stock_actioned = F.round("action_total", 2) == F.round("syst_stock", 2)
    manually_deleted = (
        F.col("action_total").isNull()
        & F.col("is_deleted")
        & ~date_source.isin(*AUTOMATIC_SOURCES)
    )
    has_remaining_stock = ~all_stock_actioned & (date_source != MARKDOWN_SOURCE)
    return reports_with_stock.join(
        tasks, [*LISTING_KEY, "missing_date"], "left"
    ).select(
        *_ITEM_DAY_KEY,
        "task_id",
        "syst_stock",
        "action_total",
        holds(~not_found & (all_stock_actioned | manually_deleted)).alias("tag_2"),
        holds(
            null_safe_not_in(date_source, *AUTOMATIC_SOURCES)
            | not_found
            | has_remaining_stock
        ).alias("tag_3"),
    )


def undated_stock(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return items currently in stock with no valid best-before date, and when each was last reported."""
    sources = Sources(spark, data_dir, run.countries)
    active_tasks = get_latest_version(sources.tasks, TASK_KEY, STATE_ORDER).where(
        ~F.col("is_deleted") & (F.col("best_before") >= run.run_date)
    )
    last_report_dates = (
        sources.reports.where("has_bbd = 'NO'")
        .groupBy(*ITEM_KEY)
        .agg(F.max("missing_date").alias("last_reported"))
    )
    return (
        get_current_stock(sources.stock)
        .where(in_stock("available_stock"))
        .join(active_tasks.select(*ITEM_KEY).distinct(), ITEM_KEY, "left_anti")
        .join(last_report_dates, ITEM_KEY, "left")
        .select(*ITEM_KEY, "available_stock", "last_reported")
    )
