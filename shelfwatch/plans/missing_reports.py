"""Clean the missing-date log and join its reports to cart quantities and added dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.functions.clocks import day_of
from shelfwatch.functions.predicates import (
    arrived_between,
    created_between,
    null_safe_not_in,
    in_date_range,
)
from shelfwatch.functions.workflow import null_if_uncounted, total
from shelfwatch.operators.dimensions import (
    join_applicable_rules,
    filter_supported_countries,
)
from shelfwatch.operators.temporal import asof_balance, time_range_join
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.profile import NO_PROFILE, SkewProfile
from shelfwatch.vocabulary import (
    CHECK_KEY,
    EXPIRY_USER,
    HIERARCHY_COLUMNS,
    ITEM_KEY,
    LISTING_KEY,
    RULE_REFRESH_USER,
    ZERO_STOCK_USER,
)

REPORT_EVENT_KEY = [*ITEM_KEY, "sub_article_no", "missing_date", "changed_at"]
REPORT_COLUMNS = [
    *REPORT_EVENT_KEY,
    "has_bbd",
    "rule_id",
    "created_at",
    "created_by",
    "changed_by",
    *HIERARCHY_COLUMNS,
]

# A lot matches a YES report if it was created less than this many seconds before or after the report.
ANSWER_TOLERANCE_SECONDS = 2


def clean_reports(
    reports: DataFrame, rules: DataFrame, zones: DataFrame, run: Run
) -> DataFrame:
    """Return deduplicated reports in the run window that have a valid rule, excluding system noise.

    Replacing a date logs a NO and a YES with the same timestamp; only the YES is kept.
    """
    filtered_reports = reports.where(
        arrived_between(run.first_day)
        & created_between(None, run.last_day)
        & null_safe_not_in("changed_by", ZERO_STOCK_USER, RULE_REFRESH_USER)
    )
    distinct_reports = (
        join_applicable_rules(
            filter_supported_countries(filtered_reports, zones), rules, how="left_semi"
        )
        .select(*REPORT_COLUMNS)
        .distinct()
    )
    # After deduplication, each window partition holds only the few distinct reports per listing and timestamp.
    max_has_bbd = F.max("has_bbd").over(
        Window.partitionBy(*LISTING_KEY, "missing_date", "changed_at")
    )
    return (
        distinct_reports.withColumn("verdict", max_has_bbd)
        .where("has_bbd = verdict")
        .where(
            f"verdict = 'YES' OR (verdict = 'NO' AND created_by != '{ZERO_STOCK_USER}')"
        )
        .drop("verdict")
    )


def with_cart_quantity(
    reports: DataFrame, checks: DataFrame, run: Run, profile: SkewProfile = NO_PROFILE
) -> DataFrame:
    """Add ``cart_quantity`` (the listing's total quantity in carts as of ``changed_at``) and ``checks_seen``.

    Goods in carts are off the shelf but still count as stock. A completed check contributes 0.
    The quantity is 0 if there are no checks, and null if every check has a null quantity.
    """
    cart_events = checks.where(in_date_range("created_at", run.first_day)).selectExpr(
        *LISTING_KEY,
        "check_id",
        "changed_at",
        "status",
        "ingested_at",
        "if(status = 'DONE', 0, quantity) AS held",
    )
    balances = asof_balance(
        reports,
        cart_events,
        LISTING_KEY,
        at="changed_at",
        entity="check_id",
        event_time="changed_at",
        value="held",
        ties=[F.desc_nulls_last("status"), "ingested_at"],
        hot=profile.hot(LISTING_KEY, "reports", "checks"),
        hot_entities=profile.hot(CHECK_KEY, "checks"),
    )
    known_balance = F.expr("if(entities = 0 OR valued_entities > 0, balance, NULL)")
    return balances.select(
        *reports.columns,
        total(known_balance).alias("cart_quantity"),
        F.col("entities").alias("checks_seen"),
    )


def with_added_lots(yes_reports: DataFrame, tasks: DataFrame, run: Run) -> DataFrame:
    """Range join YES reports to task versions created within the time tolerance, dropping unmatched reports.

    Adds the version's ``task_id``, ``best_before``, ``date_source``, ``quantity`` and ``lot_no``.
    """
    by_expiry_job = F.expr(
        f"'{EXPIRY_USER}' IN (created_by, changed_by) AND created_by IS NOT NULL AND changed_by IS NOT NULL"
    )
    lots = tasks.where(
        ~F.col("is_deleted")
        & arrived_between(run.first_day)
        & created_between(None, run.last_day)
        & null_safe_not_in("changed_by", RULE_REFRESH_USER)
        & ~by_expiry_job
    ).select(
        *LISTING_KEY,
        day_of("changed_at").alias("missing_date"),
        F.col("created_at").alias("entered_at"),
        "task_id",
        "best_before",
        "date_source",
        null_if_uncounted("quantity").alias("quantity"),
        "lot_no",
    )
    return time_range_join(
        yes_reports,
        lots,
        [*LISTING_KEY, "missing_date"],
        left_time="changed_at",
        right_time="entered_at",
        within_seconds=ANSWER_TOLERANCE_SECONDS,
    ).drop("entered_at")


def clean_missing_reports(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Remove duplicates, system noise and reports without a valid rule from the missing-date log."""
    sources = Sources(spark, data_dir, run.countries)
    return clean_reports(sources.reports, sources.rules, sources.zones, run)


def cart_quantity_at_report(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the article's quantity in carts as of each NO report."""
    sources = Sources(spark, data_dir, run.countries)
    report_times = (
        sources.reports.where("has_bbd = 'NO'")
        .select(*LISTING_KEY, "changed_at")
        .distinct()
    )
    return with_cart_quantity(report_times, sources.checks, run)


def added_dates(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Join each YES report to its dated lots, matching on listing and on timestamp within the tolerance."""
    sources = Sources(spark, data_dir, run.countries)
    yes_reports = (
        sources.reports.where("has_bbd = 'YES'").select(*REPORT_EVENT_KEY).distinct()
    )
    return with_added_lots(yes_reports, sources.tasks, run).select(
        *REPORT_EVENT_KEY, "task_id", "best_before", "date_source", "quantity"
    )
