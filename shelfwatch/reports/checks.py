"""Reports on shelf checks: outcomes, reaction times, backlog and staff working time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.functions.clocks import (
    day_of,
    to_local_date,
    start_of_month,
    seconds_since_origin,
    seconds_interval,
)
from shelfwatch.functions.predicates import (
    arrived_between,
    by_staff,
    holds,
    is_actioned,
    is_carted,
    is_not_found,
    null_safe_not_in,
)
from shelfwatch.functions.workflow import classify_reaction_time
from shelfwatch.operators.days import daily_totals
from shelfwatch.operators.dimensions import (
    filter_calendar_days,
    on_open_days,
    with_time_zone,
)
from shelfwatch.operators.versions import get_first_version, get_latest_version
from shelfwatch.plans.checks import get_first_open_and_done, get_shelf_check_results
from shelfwatch.plans.steps import classify_closing_outcome
from shelfwatch.plans.tasks import due_tasks, key_by_task, with_current_rule
from shelfwatch.sources.catalog import Sources
from shelfwatch.vocabulary import (
    ACTIONED,
    AUTOMATIC_SOURCES,
    TASK_SHUFFLE_KEY,
    ADDED_TO_CART_STATUS,
    CHECK_KEY,
    NOT_FOUND,
    REMOVED,
    STORE_KEY,
    SYSTEM_HANDLERS,
    TASK_KEY,
)

ROLLING_DAYS = 28
SESSION_GAP_SECONDS = 30 * 60


def check_outcomes(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Classify each check's first ``OPEN`` and first ``DONE`` version.

    The outcome is carted, not found, actioned or expired without action, and is null for changes
    made by system users. Unlike the operations fact table, this report includes expired carts.
    """
    checks = Sources(spark, data_dir, run.countries).checks
    work_date = day_of("changed_at")
    outcome = (
        F.when(
            is_carted() & by_staff() & F.col("created_by").isNotNull(),
            ADDED_TO_CART_STATUS,
        )
        .when(is_not_found() & by_staff(), NOT_FOUND)
        .when(
            is_actioned() & null_safe_not_in("check_user", *SYSTEM_HANDLERS),
            classify_closing_outcome(work_date),
        )
    )
    return get_first_version(
        checks.where("status IN ('OPEN', 'DONE')"), [*CHECK_KEY, "status"]
    ).select(
        *CHECK_KEY,
        "status",
        work_date.alias("work_date"),
        outcome.alias("outcome"),
        "quantity",
        F.datediff("best_before", work_date).alias("days_to_expiry"),
    )


def reaction_times(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Classify each lot's time to shelf removal and time to action against its grace period.

    Both are measured in local days: from the due date to removal, and from removal to action.
    """
    sources = Sources(spark, data_dir, run.countries)
    carts = key_by_task(get_first_open_and_done(sources.checks, "created_by")).where(
        "opened.quantity > 0"
    )
    opened_on = to_local_date("opened.changed_at")
    done_on = to_local_date("done.changed_at")
    removal = F.struct(
        F.lit(REMOVED).alias("tool"),
        F.greatest(F.datediff(opened_on, "due_date"), F.lit(0)).alias("days"),
        "opened.created_by",
    )
    action = F.struct(
        F.lit(ACTIONED).alias("tool"),
        F.datediff(done_on, opened_on).alias("days"),
        "done.created_by",
    )
    was_actioned = F.expr("done.quantity > 0 AND done.changed_at >= opened.changed_at")
    return (
        due_tasks(sources)
        .dropna(subset="due_date")
        .join(carts, TASK_KEY)
        .select(
            *TASK_KEY,
            "grace_days",
            F.inline(F.array(removal, F.when(was_actioned, action))),
        )
        .dropna(subset="tool")
        .select(
            *TASK_KEY,
            "tool",
            "grace_days",
            F.col("days").alias("days_to_execution"),
            classify_reaction_time("days", "created_by").alias("reaction_time"),
        )
    )


def grace_recheck(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the check days within the grace period of the task's most recently assigned rule."""
    sources = Sources(spark, data_dir, run.countries)
    versions = (
        key_by_task(sources.checks)
        .where(arrived_between(run.first_day))
        .withColumn("work_date", day_of("changed_at"))
    )
    check_days = get_latest_version(versions, [*TASK_KEY, "work_date"]).selectExpr(
        *TASK_KEY, "work_date", "datediff(best_before, work_date) AS days_to_expiry"
    )
    return (
        with_current_rule(check_days, sources.tasks, sources.rules, run)
        .where("days_to_expiry <= rule.grace_days")
        .selectExpr(
            *STORE_KEY, "task_id AS check_id", "work_date", "rule.*", "days_to_expiry"
        )
    )


def daily_check_backlog(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count the lots awaiting a shelf check per store and local day.

    A lot is in the backlog from its due date through the day it is first checked or deleted. The
    report also counts the backlog lots that are newly due, end that day or are past their best-before date.
    """
    sources = Sources(spark, data_dir, run.countries)
    end_times = (
        key_by_task(sources.checks)
        .select(*TASK_KEY, "changed_at")
        .union(sources.tasks.where("is_deleted").select(*TASK_KEY, "changed_at"))
        .groupBy(*TASK_SHUFFLE_KEY)
        .agg(F.min("changed_at").alias("ended_at"))
    )
    backlog_tasks = (
        due_tasks(sources)
        .join(end_times, TASK_KEY, "left")
        .withColumn("end_day", to_local_date("ended_at"))
        .withColumn("until", F.least("end_day", F.lit(run.last_day)))
        .where("due_date <= until")
    )
    measures = ["waiting", "newly_due", "ended", "past_date"]
    spans = backlog_tasks.selectExpr(
        *STORE_KEY,
        f"""stack(4,
            due_date, until, 1, 0, 0, 0,
            due_date, due_date, 0, 1, 0, 0,
            end_day, until, 0, 0, 1, 0,
            greatest(due_date, best_before + 1), until, 0, 0, 0, 1
        ) AS (first_day, last_day, {', '.join(measures)})""",
    )
    totals = daily_totals(spans, STORE_KEY, measures, "work_date").drop("open_since")
    return filter_calendar_days(totals, sources.calendar, "work_date")


def store_check_compliance(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Rank each country's stores by the monthly share of due lots that staff checked on the due date.

    Excludes lots that were due during a store closure or deleted before their due date.
    """
    sources = Sources(spark, data_dir, run.countries)
    deletions = (
        sources.tasks.where("is_deleted")
        .groupBy(*TASK_SHUFFLE_KEY)
        .agg(F.min("changed_at").alias("deleted_at"))
    )
    staff_check_days = (
        with_time_zone(
            key_by_task(sources.checks)
            .where("status IN ('OPEN', 'DONE')")
            .where(by_staff()),
            sources.zones,
        )
        .select(*TASK_SHUFFLE_KEY, to_local_date("changed_at").alias("due_date"))
        .distinct()
        .withColumn("checked", F.lit(True))
    )
    return (
        due_tasks(sources)
        .where(F.col("due_date") <= run.last_day)
        .transform(on_open_days, sources.closures, "due_date")
        .join(deletions, TASK_KEY, "left")
        .where(~holds(to_local_date("deleted_at") < F.col("due_date")))
        .join(staff_check_days, [*TASK_KEY, "due_date"], "left")
        .groupBy(*STORE_KEY, start_of_month("due_date").alias("due_month"))
        .agg(F.count("*").alias("due_tasks"), F.count("checked").alias("on_time"))
        .withColumn("on_time_rate", F.expr("on_time / due_tasks"))
        .withColumn(
            "country_rank",
            F.rank().over(
                Window.partitionBy("country_code", "due_month").orderBy(
                    F.desc("on_time_rate")
                )
            ),
        )
    )


def workflow_funnel(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count lots at each funnel stage (checked, carted, closed, finished) by country, cohort month and date source."""
    sources = Sources(spark, data_dir, run.countries)
    progress_flags = (
        key_by_task(sources.checks)
        .groupBy(*TASK_SHUFFLE_KEY)
        .agg(
            F.bool_or(holds(is_carted())).alias("was_carted"),
            F.bool_or(is_actioned()).alias("was_closed"),
        )
    )
    finished_tasks = (
        key_by_task(sources.results)
        .where("status = 'DONE'")
        .select(*TASK_SHUFFLE_KEY)
        .distinct()
    )
    date_source = F.col("date_source")
    source_class = (
        F.when(date_source.isNull(), "unknown")
        .when(date_source.isin(*AUTOMATIC_SOURCES), "automatic")
        .otherwise("manual")
    )
    return (
        get_first_version(sources.tasks, TASK_KEY)
        .join(progress_flags, TASK_KEY, "left")
        .join(finished_tasks.withColumn("was_finished", F.lit(True)), TASK_KEY, "left")
        .groupBy(
            "country_code",
            start_of_month("changed_at").alias("cohort_month"),
            source_class.alias("source_class"),
        )
        .agg(
            F.count("*").alias("tasks"),
            F.count("was_carted").alias("checked"),
            F.expr("count_if(was_carted) AS carted"),
            F.expr("count_if(was_carted AND was_closed) AS closed"),
            F.expr("count_if(was_carted AND was_closed AND was_finished) AS finished"),
        )
    )


def rolling_not_found_rate(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute each store's rolling 28-day not-found rate alongside the rate for its country."""
    check_results = get_shelf_check_results(
        Sources(spark, data_dir, run.countries).checks
    )
    daily_store_counts = check_results.groupBy(
        *STORE_KEY, day_of("changed_at").alias("work_date")
    ).agg(F.count("*").alias("checks"), F.sum("not_found").alias("not_found"))

    def compute_rolling_rate(
        daily_counts: DataFrame, keys: list[str], rate_col: str
    ) -> DataFrame:
        rolling_window = (
            Window.partitionBy(*keys)
            .orderBy(F.unix_date("work_date"))
            .rangeBetween(1 - ROLLING_DAYS, 0)
        )
        rolling_sums = [
            F.sum(name).over(rolling_window).alias(f"{name}_28d")
            for name in ("checks", "not_found")
        ]
        return daily_counts.select(*keys, "work_date", *rolling_sums).withColumn(
            rate_col, F.expr("not_found_28d / checks_28d")
        )

    daily_country_counts = daily_store_counts.groupBy("country_code", "work_date").agg(
        F.sum("checks").alias("checks"), F.sum("not_found").alias("not_found")
    )
    country_rates = compute_rolling_rate(
        daily_country_counts, ["country_code"], "country_rate"
    ).drop("checks_28d", "not_found_28d")
    store_rates = compute_rolling_rate(daily_store_counts, STORE_KEY, "store_rate")
    return store_rates.join(country_rates, ["country_code", "work_date"]).select(
        *store_rates.columns, "country_rate"
    )


def staff_check_rounds(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Sessionize each user's shelf checks to measure working time, splitting on gaps over 30 minutes.

    Checks are pre-aggregated into 30-minute buckets, which are too short to contain a session gap.
    This limits each user's window partition to 48 rows per day, even for a login shared by a whole store.
    """
    checks = get_first_version(
        Sources(spark, data_dir, run.countries).checks, CHECK_KEY
    ).where(~F.col("created_by").contains("BBD"))
    user_key = [*STORE_KEY, "created_by"]
    time_buckets = checks.groupBy(
        *user_key, F.floor(seconds_since_origin("changed_at") / SESSION_GAP_SECONDS)
    ).agg(
        F.min("changed_at").alias("started_at"),
        F.max("changed_at").alias("ended_at"),
        F.count("*").alias("checks"),
        F.count_if(is_not_found()).alias("not_found"),
    )
    user_window = Window.partitionBy(*user_key).orderBy("started_at")
    is_new_session = F.col("started_at") > F.lag("ended_at").over(
        user_window
    ) + seconds_interval(SESSION_GAP_SECONDS)
    return (
        time_buckets.withColumn("after_pause", is_new_session)
        .withColumn("tour", F.count_if("after_pause").over(user_window))
        .groupBy(*user_key, "tour")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("checks").alias("checks"),
            F.sum("not_found").alias("not_found"),
        )
        .drop("tour")
    )
