"""Reports on carts: goods removed from the shelf and awaiting an action."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.functions.clocks import day_of, to_local_date
from shelfwatch.functions.predicates import in_date_range
from shelfwatch.functions.workflow import CART_OVERRUN_DAYS, total
from shelfwatch.operators.days import daily_totals, expand_days
from shelfwatch.operators.dimensions import (
    filter_calendar_days,
    on_open_days,
    with_time_zone,
)
from shelfwatch.operators.groups import GroupedRows, GroupMin
from shelfwatch.operators.versions import VERSION_ORDER
from shelfwatch.plans.checks import get_first_open_and_done
from shelfwatch.plans.stock import with_stock
from shelfwatch.plans.tasks import key_by_task, get_task_items
from shelfwatch.sources.catalog import Sources
from shelfwatch.vocabulary import (
    CHECK_SHUFFLE_KEY,
    CHECK_KEY,
    ITEM_KEY,
    STORE_KEY,
    SYSTEM_STOCK,
    TASK_KEY,
)


def reportable_cart_days(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the UTC dates on which each lot is reported as being in a cart.

    Excludes store closure days and dates more than two days after the best-before date. If the
    item had no system stock when the cart was opened, all days after the first are also excluded.
    """
    sources = Sources(spark, data_dir, run.countries)
    opened_on = day_of("opened.changed_at")
    done_on = day_of("done.changed_at")
    last_open_day = F.when(
        done_on.isNotNull(), F.greatest(opened_on, F.date_sub(done_on, 1))
    )
    end_date = F.least(
        last_open_day,
        F.date_add("opened.best_before", CART_OVERRUN_DAYS),
        F.lit(run.last_day),
    )
    carts = (
        key_by_task(get_first_open_and_done(sources.checks, "best_before"))
        .where("opened.quantity > 0 AND opened.best_before IS NOT NULL")
        .join(get_task_items(sources.tasks), TASK_KEY)
        .select(
            *ITEM_KEY,
            "task_id",
            "opened.changed_at",
            "opened.best_before",
            end_date.alias("until"),
        )
    )
    return (
        with_stock(carts, sources.stock, "changed_at", series=[SYSTEM_STOCK])
        .transform(expand_days, day_of("changed_at"), "until", "work_date")
        .transform(on_open_days, sources.closures, "work_date")
        .selectExpr(
            *STORE_KEY,
            "task_id AS check_id",
            "work_date",
            "work_date > date(changed_at) AS is_pending",
            "syst.level AS syst_stock",
            "datediff(best_before, work_date) AS days_to_expiry",
        )
        .where("NOT is_pending OR syst_stock > 0")
    )


def daily_cart_backlog(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the count, total quantity and maximum age of open carts per store at the end of each local day."""
    sources = Sources(spark, data_dir, run.countries)
    spans = with_time_zone(
        get_first_open_and_done(sources.checks).where("opened.quantity > 0"),
        sources.zones,
    ).select(
        *STORE_KEY,
        to_local_date("opened.changed_at").alias("first_day"),
        F.least(
            F.date_sub(to_local_date("done.changed_at"), 1), F.lit(run.last_day)
        ).alias("last_day"),
        F.lit(1).alias("open_carts"),
        "opened.quantity",
    )
    totals = daily_totals(spans, STORE_KEY, ["open_carts", "quantity"], "work_date")
    return filter_calendar_days(totals, sources.calendar, "work_date").select(
        *STORE_KEY,
        "work_date",
        "open_carts",
        total("quantity").alias("open_quantity"),
        F.datediff("work_date", "open_since").alias("oldest_days"),
    )


def build_cart_lifetimes(checks: DataFrame) -> DataFrame:
    """Return one row per check that has an ``OPEN`` version, with its open and close timestamps.

    ``opened_at``, ``quantity`` and ``best_before`` come from the first ``OPEN`` version. ``closed_at``
    is the timestamp of the earliest ``DONE`` version at or after ``opened_at``, or null if there is none.
    """
    open_version = F.when(
        F.col("status") == "OPEN", F.struct(*VERSION_ORDER, "quantity", "best_before")
    )
    versions = checks.where("status IN ('OPEN', 'DONE')").select(
        *CHECK_KEY, "changed_at", open_version.alias("opening")
    )
    return (
        GroupedRows.of(versions, CHECK_KEY)
        .share(cart=GroupMin("opening"))
        .rows()
        .where("changed_at >= cart.changed_at")
        .groupBy(
            *CHECK_SHUFFLE_KEY,
            F.col("cart.changed_at").alias("opened_at"),
            "cart.quantity",
            "cart.best_before",
        )
        .agg(F.expr("min(if(opening IS NULL, changed_at, NULL)) AS closed_at"))
    )


def cart_survival_curve(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Estimate the share of carts still open by country and age in days (Kaplan-Meier).

    Carts still open on the last reporting day are right-censored at their age on that day.
    """
    checks = Sources(spark, data_dir, run.countries).checks.where(
        in_date_range("changed_at", last=run.last_day)
    )
    age_days = F.datediff(
        F.coalesce(day_of("closed_at"), F.lit(run.last_day)), day_of("opened_at")
    )
    counts_by_age = (
        build_cart_lifetimes(checks)
        .groupBy("country_code", age_days.alias("age_days"))
        .agg(F.count("*").alias("carts"), F.count("closed_at").alias("closed"))
    )
    country_window = Window.partitionBy("country_code")
    return counts_by_age.withColumn(
        "at_risk", F.sum("carts").over(country_window.orderBy(F.desc("age_days")))
    ).select(
        "country_code",
        "age_days",
        "at_risk",
        "closed",
        F.product(F.expr("1 - closed / at_risk"))
        .over(country_window.orderBy("age_days"))
        .alias("still_open"),
    )
