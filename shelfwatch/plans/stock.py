"""Point-in-time stock. The log records levels rather than movements, so every lookup is an as-of join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.functions.clocks import (
    ColumnLike,
    day_of,
    end_of_day,
    start_of_day,
    day_start_utc,
    utc_to_local,
)
from shelfwatch.functions.predicates import arrived_between, holds, in_stock
from shelfwatch.functions.workflow import available_stock, needs_stock_correction
from shelfwatch.operators.groups import PostTransform, unchanged
from shelfwatch.operators.skew import HotKeys
from shelfwatch.operators.temporal import asof_join
from shelfwatch.operators.versions import BOOKING_ORDER, get_latest_version
from shelfwatch.plans.tasks import due_tasks, key_by_task, get_task_items
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.profile import NO_PROFILE, SkewProfile
from shelfwatch.vocabulary import (
    TASK_SHUFFLE_KEY,
    ITEM_KEY,
    MARKDOWN_STOCK,
    STORE_KEY,
    SYSTEM_STOCK,
    TASK_KEY,
)

STOCK_SERIES = (SYSTEM_STOCK, MARKDOWN_STOCK)

# The missing-date workflow treats levels booked before this lookback period as stale.
LOOKBACK_MONTHS = 6


def filter_series(stock: DataFrame, *series: str) -> DataFrame:
    """Filter stock events to the given series."""
    return stock.where(F.col("data_group").isin(*series))


def get_current_stock(stock: DataFrame) -> DataFrame:
    """Return each item's latest levels and booking time. Uses a plain aggregation, so it also supports streaming."""
    event = F.struct(*BOOKING_ORDER, "total_quantity")
    system_stock, markdown_stock = (
        F.max(F.when(F.col("data_group") == name, event))["total_quantity"]
        for name in STOCK_SERIES
    )
    return (
        filter_series(stock, *STOCK_SERIES)
        .groupBy(*ITEM_KEY)
        .agg(
            system_stock.alias("syst_stock"),
            markdown_stock.alias("mado_stock"),
            available_stock(system_stock, markdown_stock).alias("available_stock"),
            F.max("booked_at").alias("last_booked_at"),
        )
    )


def get_booked_levels(
    stock: DataFrame, series: Sequence[str] = STOCK_SERIES
) -> DataFrame:
    """Deduplicate to one level per item, series and booking time, keeping the highest sequence number."""
    events = filter_series(stock, *series)
    keys = [*ITEM_KEY, "data_group", "booked_at"]
    return get_latest_version(events, keys, ["sequence_no"]).select(
        *keys, "sequence_no", "total_quantity"
    )


def with_stock(
    probes: DataFrame,
    stock: DataFrame,
    at: ColumnLike | Mapping[str, ColumnLike],
    event_time: ColumnLike = "booked_at",
    series: Sequence[str] = STOCK_SERIES,
    hot: HotKeys | None = None,
    then: PostTransform = unchanged,
) -> DataFrame:
    """Add the item's latest event in each series whose ``event_time`` is at or before ``at``.

    Columns are named after the series (``syst``, ``mado``), with a prefix per lookup time if there
    are several. Each is a struct of ``level`` and ``at``, or null if no event matches. Null levels
    are not forward-filled from older events. Pass follow-up per-item transformations as ``then``.
    """
    events = (
        filter_series(stock, *series)
        .select(*ITEM_KEY, "data_group", "sequence_no", "total_quantity", event_time)
        .toDF(*ITEM_KEY, "data_group", "sequence_no", "level", "at")
    )
    levels = {
        name.lower(): F.expr(f"if(data_group = '{name}', struct(level, at), NULL)")
        for name in series
    }
    return asof_join(
        probes,
        events,
        ITEM_KEY,
        at=at,
        event_time="at",
        values=levels,
        ties=["sequence_no"],
        hot=hot,
        then=then,
    )


def null_if_stale(match_column: str, as_of_date: ColumnLike) -> Column:
    """Return a :func:`with_stock` match, or null if it predates the lookback period ending on ``as_of_date``."""
    return F.when(
        day_of(f"{match_column}.at")
        >= F.add_months(day_of(as_of_date), -LOOKBACK_MONTHS),
        F.col(match_column),
    )


def with_stock_figures(
    matched: DataFrame, prefix: str = "", recent_on: ColumnLike | None = None
) -> DataFrame:
    """Flatten the two match structs into ``syst_stock``, ``mado_stock``, ``available_stock`` and their timestamps."""
    system_match, markdown_match = (
        F.col(name) if recent_on is None else null_if_stale(name, recent_on)
        for name in (f"{prefix}syst", f"{prefix}mado")
    )
    return matched.withColumns(
        {
            f"{prefix}syst_stock": system_match["level"],
            f"{prefix}syst_at": system_match["at"],
            f"{prefix}mado_stock": markdown_match["level"],
            f"{prefix}mado_at": markdown_match["at"],
            f"{prefix}available_stock": available_stock(
                system_match["level"], markdown_match["level"]
            ),
        }
    ).drop(f"{prefix}syst", f"{prefix}mado")


def with_known_stock(
    probes: DataFrame,
    stock: DataFrame,
    at: ColumnLike,
    run: Run,
    profile: SkewProfile = NO_PROFILE,
    then: PostTransform = unchanged,
) -> DataFrame:
    """Enrich task rows with the latest stock figures *processed* by ``at``, without a staleness check.

    Event times are converted to ``run.stock_zone`` for every country, to match the published figures.
    """
    processed_at = utc_to_local("processed_at", F.lit(run.stock_zone))
    events = stock.where(arrived_between(run.first_day))
    hot_keys = profile.hot(ITEM_KEY, "stock", "tasks")
    return with_stock(
        probes,
        events,
        at,
        processed_at,
        hot=hot_keys,
        then=lambda matched: then(with_stock_figures(matched)),
    )


def filter_settled_stock(stock: DataFrame, run: Run) -> DataFrame:
    """Filter to events that arrived on completed days of the reporting window."""
    return stock.where(arrived_between(run.first_day, run.last_day))


def stock_at_report(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the item's system, markdown and available stock as of each missing-date report."""
    sources = Sources(spark, data_dir, run.countries)
    report_times = sources.reports.select(*ITEM_KEY, "changed_at").distinct()
    hot_keys = sources.profile.hot(ITEM_KEY, "stock", "reports")
    matched = with_stock(
        report_times,
        filter_settled_stock(sources.stock, run),
        "changed_at",
        hot=hot_keys,
    )
    return with_stock_figures(matched, recent_on="changed_at").selectExpr(
        *ITEM_KEY,
        "changed_at",
        "syst_stock",
        "syst_at AS syst_booked_at",
        "mado_stock",
        "available_stock",
    )


def stock_at_day_end(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return end-of-day stock for each day an item was reported, to determine whether it still needs a date."""
    sources = Sources(spark, data_dir, run.countries)
    report_days = sources.reports.select(*ITEM_KEY, "missing_date").distinct()
    hot_keys = sources.profile.hot(ITEM_KEY, "stock", "reports")
    matched = with_stock(
        report_days,
        filter_settled_stock(sources.stock, run),
        end_of_day("missing_date"),
        hot=hot_keys,
    )
    return with_stock_figures(matched, recent_on="missing_date").select(
        *ITEM_KEY,
        "missing_date",
        "syst_stock",
        "mado_stock",
        "available_stock",
        holds(in_stock("available_stock")).alias("in_stock"),
    )


def _get_first_check_times(checks: DataFrame) -> DataFrame:
    return (
        key_by_task(checks)
        .groupBy(*TASK_SHUFFLE_KEY)
        .agg(F.min("changed_at").alias("checked_at"))
    )


def stock_at_task(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the stock known to the system at each lot's first check, or on its due date if never checked."""
    sources = Sources(spark, data_dir, run.countries)
    probe_at = F.coalesce(
        utc_to_local("checked_at", F.col("time_zone")),
        day_start_utc("due_date", run.business_zone),
    )
    probes = (
        due_tasks(sources)
        .join(_get_first_check_times(sources.checks), TASK_KEY, "left")
        .select(*ITEM_KEY, "task_id", probe_at.alias("probe_at"))
    )
    return with_known_stock(
        probes, sources.stock, "probe_at", run, sources.profile
    ).select(*TASK_KEY, "probe_at", "syst_stock", "mado_stock", "available_stock")


def repaired_morning_stock(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Replace an out-of-stock morning level with the stock level at that day's check.

    Otherwise, work on goods booked in during the day would be excluded from reporting.
    """
    sources = Sources(spark, data_dir, run.countries)
    checks = (
        get_task_items(sources.tasks)
        .join(_get_first_check_times(sources.checks), TASK_KEY)
        .withColumn("work_date", day_of("checked_at"))
    )
    lookup_times = {"morning_": start_of_day("work_date"), "check_": "checked_at"}
    morning_stock = F.col("morning_syst.level")
    check_stock = F.col("check_syst.level")
    needs_correction = needs_stock_correction(morning_stock, check_stock)
    return with_stock(
        checks, sources.stock, lookup_times, "processed_at", [SYSTEM_STOCK]
    ).select(
        *STORE_KEY,
        F.col("task_id").alias("check_id"),
        "work_date",
        morning_stock.alias("morning_stock"),
        check_stock.alias("check_stock"),
        needs_correction.alias("repaired"),
        F.when(needs_correction, check_stock)
        .otherwise(morning_stock)
        .alias("syst_stock"),
    )
