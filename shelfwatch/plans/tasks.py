"""Task log transformations: eligibility, initial and final versions, and due dates of dated lots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.functions.clocks import (
    day_of,
    greatest_or_null,
    to_local_date,
    seconds_interval,
)
from shelfwatch.functions.predicates import (
    arrived_between,
    created_between,
    holds,
    is_legacy,
    null_safe_not_in,
)
from shelfwatch.functions.workflow import grace_start
from shelfwatch.operators.dimensions import (
    join_applicable_rules,
    with_local_time,
    with_max_grace_days,
    with_time_zone,
)
from shelfwatch.operators.groups import GroupMax, GroupedRows, LastNonNull
from shelfwatch.operators.sets import union_by_name
from shelfwatch.operators.skew import lookup
from shelfwatch.operators.versions import STATE_ORDER, get_first_version
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.profile import NO_PROFILE, SkewProfile
from shelfwatch.vocabulary import (
    ARTICLE_COLUMNS,
    TASK_SHUFFLE_KEY,
    HIERARCHY_COLUMNS,
    LISTING_KEY,
    MARKDOWN_SOURCE,
    RULE_KEY,
    RULE_REFRESH_USER,
    SHELF_DATE_KEY,
    TASK_KEY,
    ZERO_STOCK_USER,
)

# Time tolerance (exclusive) for matching a missing-date report to a task version. A match is called an "echo".
ECHO_SECONDS_BEFORE = 1
ECHO_SECONDS_AFTER = 2

_TASK_ATTRIBUTE_COLUMNS = [
    *ARTICLE_COLUMNS,
    "sub_article_no",
    "rule_id",
    "lot_no",
    "best_before",
    "quantity",
    "date_source",
    "is_deleted",
    "created_at",
    "created_by",
    "changed_by",
]


def key_by_task(df: DataFrame) -> DataFrame:
    """Rename ``check_id`` to ``task_id`` in checks or action results. A check shares its task's store and id."""
    return df.withColumnRenamed("check_id", "task_id")


def get_task_items(tasks: DataFrame) -> DataFrame:
    """Return each task's item, taken from its first version."""
    return get_first_version(tasks, TASK_KEY).select(*TASK_KEY, *ARTICLE_COLUMNS)


def get_task_history(tasks: DataFrame, time_zones: DataFrame, run: Run) -> DataFrame:
    """Return versions with arrival and best-before dates on or after the run's first day, adding ``local_at`` and ``is_old``."""
    versions = tasks.where(
        arrived_between(run.first_day) & (F.col("best_before") >= run.first_day)
    )
    return with_local_time(versions, time_zones).withColumn(
        "is_old", F.col("best_before") <= run.last_old_date
    )


def _with_echo_and_check_flags(
    versions: DataFrame, checks: DataFrame, reports: DataFrame, profile: SkewProfile
) -> DataFrame:
    """Add ``echoed`` and ``date_checked`` (a check matches the version's listing and date) in a single shuffle.

    ``echoed`` is true if the listing has a missing-date report within about a second of the version,
    which happens when an article's last date is deleted. The report's UTC time is compared with the
    version's local time; the published figures depend on this behavior.
    """
    probes = versions.select(
        *TASK_KEY,
        "sub_article_no",
        "best_before",
        *STATE_ORDER,
        (F.col("local_at") + seconds_interval(ECHO_SECONDS_AFTER)).alias("at"),
    )
    missing_date_reports = reports.where("has_bbd = 'NO'").selectExpr(
        *LISTING_KEY, "changed_at AS at", "changed_at AS reported_at"
    )
    checked_dates = (
        checks.select(*SHELF_DATE_KEY).dropna().withColumn("is_check", F.lit(True))
    )
    return (
        GroupedRows.of(
            union_by_name(probes, missing_date_reports, checked_dates),
            LISTING_KEY,
            profile.hot(LISTING_KEY, "tasks", "checks", "reports"),
        )
        .ordered(["at", "reported_at"])
        .scan(last_report=LastNonNull("reported_at"))
        .where(F.col("reported_at").isNull())
        .share(["best_before"], date_checked=GroupMax(holds("is_check")))
        .rows()
        .dropna(subset="task_id")
        .withColumn(
            "echoed",
            holds(
                F.col("last_report")
                > F.col("at")
                - seconds_interval(ECHO_SECONDS_AFTER + ECHO_SECONDS_BEFORE)
            ),
        )
    )


def untraceable(
    history: DataFrame,
    checks: DataFrame,
    reports: DataFrame,
    run: Run,
    profile: SkewProfile = NO_PROFILE,
) -> DataFrame:
    """Return old tasks that cannot be matched to a shelf check, each with a ``reason``.

    * ``untraceable``: the task's final version is deleted, and at least one version has neither a
      matching missing-date report nor a check with the same listing and date.
    * ``missing_only``: the remaining tasks with the same country and id have a matching report but no check.
    """
    checks, reports = (
        log.where(arrived_between(run.first_day)) for log in (checks, reports)
    )
    task_flags = (
        _with_echo_and_check_flags(history.where("is_old"), checks, reports, profile)
        .groupBy(*TASK_SHUFFLE_KEY)
        .agg(
            F.max(F.struct(*STATE_ORDER)).alias("final"),
            F.expr("bool_or(echoed) AS echoed"),
            F.expr("bool_or(NOT echoed AND NOT date_checked) AS unexplained"),
        )
        .withColumn("vanished", holds(F.expr("final.is_deleted AND unexplained")))
    )
    checked_tasks = (
        key_by_task(checks)
        .select(*TASK_SHUFFLE_KEY)
        .distinct()
        .withColumn("checked", F.lit(True))
    )

    # Each window partition has one row per store that uses the task id.
    task_id_window = Window.partitionBy("country_code", "task_id")
    has_matching_report = F.expr("bool_or(echoed AND NOT vanished)").over(
        task_id_window
    )
    has_check = F.expr("bool_or(checked IS NOT NULL AND NOT vanished)").over(
        task_id_window
    )
    reason = F.when(F.col("vanished"), "untraceable").when(
        has_matching_report & ~has_check, "missing_only"
    )
    return (
        task_flags.join(checked_tasks, TASK_KEY, "left")
        .select(*TASK_KEY, reason.alias("reason"))
        .dropna(subset="reason")
    )


def get_opening_versions(
    history: DataFrame, run: Run, without_old: DataFrame | None = None
) -> DataFrame:
    """Return each task's first eligible version, enriched with the task's final state.

    Markdown entries, rule refreshes and records created outside the window are not eligible. A
    task whose date changed can have both old and recent versions, which are grouped separately. The
    final state comes from the last version in the opening version's group, eligible or not.

    Args:
        without_old: Tasks whose old versions are excluded. Must be unique by task key.

    Returns:
        The version with ``first_local`` and ``last_local`` (the local times of the first and last
        eligible version in its sales line), ``last_deleted``, and ``zero_stock_at``, the UTC time
        of the final version if it deleted the task for lack of stock.
    """
    is_eligible = (
        created_between(run.first_day, run.last_day)
        & null_safe_not_in("date_source", MARKDOWN_SOURCE)
        & null_safe_not_in("changed_by", RULE_REFRESH_USER)
    )
    # Aggregate to one row per task, is_old flag and sales line, regardless of the number of versions.
    version_groups = (
        history.withColumn(
            "version",
            F.when(
                is_eligible,
                F.struct(
                    "local_at", "ingested_at", "changed_at", *_TASK_ATTRIBUTE_COLUMNS
                ),
            ),
        )
        .groupBy(*TASK_SHUFFLE_KEY, "is_old", "sales_line")
        .agg(
            F.min("version").alias("opening"),
            F.max("version.local_at").alias("last_local"),
            F.max(F.struct(*STATE_ORDER, "changed_by")).alias("final"),
        )
        .repartition(*TASK_SHUFFLE_KEY)
    )
    if without_old is not None:
        ignored_tasks = without_old.selectExpr(*TASK_KEY, "true AS ignored")
        version_groups = version_groups.join(ignored_tasks, TASK_KEY, "left").where(
            "ignored IS NULL OR NOT is_old"
        )

    enriched = version_groups.withColumns(
        {
            "final": F.max("final").over(
                Window.partitionBy(*TASK_SHUFFLE_KEY, "is_old")
            ),
            "last_local": F.max("last_local").over(
                Window.partitionBy(*TASK_SHUFFLE_KEY, "sales_line")
            ),
        }
    )
    return get_first_version(
        enriched.dropna(subset="opening"), TASK_KEY, ["opening"]
    ).selectExpr(
        *TASK_KEY,
        "sales_line",
        *(f"opening.{name}" for name in _TASK_ATTRIBUTE_COLUMNS),
        "is_old",
        "opening.local_at AS first_local",
        "last_local",
        "final.is_deleted AS last_deleted",
        f"if(final.is_deleted AND final.changed_by = '{ZERO_STOCK_USER}', final.changed_at, NULL) AS zero_stock_at",
    )


def with_deadlines(tasks: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per task and applicable rule row, with that rule's ``grace_start``.

    ``due_date`` is the task's ``earliest_grace_start``, or the date of ``first_local`` if the lot
    was listed later.
    """
    return (
        join_applicable_rules(tasks, rules, ["grace_days", *HIERARCHY_COLUMNS])
        .withColumn("grace_start", grace_start())
        .withColumn(
            "earliest_grace_start",
            F.min("grace_start").over(Window.partitionBy(*TASK_SHUFFLE_KEY)),
        )
        .withColumn(
            "due_date", greatest_or_null("earliest_grace_start", day_of("first_local"))
        )
    )


def due_tasks(sources: Sources) -> DataFrame:
    """Return the first version of each task in a served country, with ``time_zone`` and ``due_date``.

    ``grace_days`` is the maximum across the applicable rules. Both it and the due date may be null.
    """
    first_versions = with_max_grace_days(
        get_first_version(sources.tasks, TASK_KEY), sources.rules, TASK_KEY
    )
    return with_time_zone(first_versions, sources.zones).withColumn(
        "due_date", greatest_or_null(to_local_date("changed_at"), grace_start())
    )


def find_early_deletions(tasks: DataFrame, rules: DataFrame, run: Run) -> DataFrame:
    """Return the tasks deleted before an applicable rule's grace period began, with ``deleted_on``."""
    deletions = tasks.where(
        F.col("is_deleted") & arrived_between(run.first_day) & ~is_legacy()
    )
    return (
        join_applicable_rules(deletions, rules, ["grace_days"])
        .where(grace_start() > day_of("changed_at"))
        .groupBy(*TASK_SHUFFLE_KEY)
        .agg(F.min(day_of("changed_at")).alias("deleted_on"))
        .select(*TASK_KEY, "deleted_on")
    )


def with_current_rule(
    days: DataFrame,
    tasks: DataFrame,
    rules: DataFrame,
    run: Run,
    profile: SkewProfile = NO_PROFILE,
) -> DataFrame:
    """Add ``rule``, the task's most recently assigned rule as of each ``work_date``.

    The struct holds ``rule_id``, ``rule_since`` and the maximum ``grace_days`` across all rows of
    that rule, regardless of store, period or active flag. It is null before the first known rule.
    """
    max_grace_by_rule = rules.groupBy(*RULE_KEY).agg(
        F.max("grace_days").alias("grace_days")
    )
    rule_assignments = (
        lookup(
            tasks.where(arrived_between(run.first_day)),
            max_grace_by_rule,
            RULE_KEY,
            "inner",
            profile.hot(RULE_KEY, "tasks"),
        )
        .groupBy(*TASK_SHUFFLE_KEY, "rule_id", "grace_days")
        .agg(F.min(day_of("changed_at")).alias("rule_since"))
    )
    # There is now one row per task and known rule. Among same-day assignments, only the last has a non-empty validity period.
    assignment_window = Window.partitionBy(*TASK_SHUFFLE_KEY).orderBy(
        "rule_since", "grace_days", F.desc("rule_id")
    )
    validity_periods = rule_assignments.select(
        *(F.col(key).alias(f"_{key}") for key in TASK_KEY),
        F.lead("rule_since").over(assignment_window).alias("_until"),
        F.struct("rule_id", "rule_since", "grace_days").alias("rule"),
    )
    key_condition = " AND ".join(f"{key} = _{key}" for key in TASK_SHUFFLE_KEY)
    join_condition = F.expr(
        f"{key_condition} AND work_date >= rule.rule_since AND (work_date < _until OR _until IS NULL)"
    )
    return days.join(validity_periods, join_condition, "left").select(
        *days.columns, "rule"
    )


def initial_tasks(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compact the task log to each task's first eligible version, enriched with the task's final state."""
    sources = Sources(spark, data_dir, run.countries)
    return get_opening_versions(
        get_task_history(sources.tasks, sources.zones, run), run
    ).select(
        *TASK_KEY,
        "sales_line",
        "rule_id",
        "best_before",
        "quantity",
        "is_old",
        "first_local",
        "last_deleted",
        "zero_stock_at",
    )


def untraceable_tasks(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """List the past-date tasks excluded from the ledger because they have no matching shelf check."""
    sources = Sources(spark, data_dir, run.countries)
    return untraceable(
        get_task_history(sources.tasks, sources.zones, run),
        sources.checks,
        sources.reports,
        run,
    )


def task_deadlines(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Join each task's first version to the rules in effect at its creation and compute its due date."""
    sources = Sources(spark, data_dir, run.countries)
    first_versions = with_local_time(
        get_first_version(sources.tasks, TASK_KEY), sources.zones, "first_local"
    )
    return with_deadlines(first_versions, sources.rules).select(
        *TASK_KEY,
        "best_before",
        "grace_days",
        "department_no",
        "grace_start",
        "due_date",
    )


def early_deleted_tasks(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """List the tasks deleted before their grace period began, which never count as work."""
    sources = Sources(spark, data_dir, run.countries)
    return find_early_deletions(sources.tasks, sources.rules, run)
