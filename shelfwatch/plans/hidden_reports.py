"""Explain why missing-date reports are excluded from the operations fact table.

Reruns the missing-date stage, tagging rows instead of filtering them. Each step records the
filter stage that a report's rows reached, and a single aggregation takes the furthest stage per report.
"""

from __future__ import annotations

from enum import IntEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.functions.predicates import arrived_between
from shelfwatch.operators.dimensions import join_applicable_rules, with_closure_flag
from shelfwatch.operators.sets import union_by_name
from shelfwatch.plans.episodes import build_episodes, build_missing_date_events
from shelfwatch.plans.missing_days import (
    freshness_rank,
    is_on_shelf,
    has_end_of_day_stock,
    with_event_stock,
)
from shelfwatch.plans.missing_reports import (
    REPORT_EVENT_KEY,
    clean_reports,
    with_cart_quantity,
)
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.scratch import stored

REPORT_KEY = [*REPORT_EVENT_KEY, "has_bbd"]


class FilterStage(IntEnum):
    """Filters applied, in order, to reports from supported countries within the run window."""

    NO_RULE = 0
    CLEANED = 1
    NO_LOT = 2
    SAME_INSTANT = 3
    DATE_SOURCE = 4
    NO_STOCK = 5
    SUPERSEDED = 6
    SOLD_OUT = 7
    CLOSED = 8


def _tag_filter_stage(
    df: DataFrame, stage: Column, *extra_columns: Column
) -> DataFrame:
    return df.select(*REPORT_KEY, stage.alias("hurdle"), *extra_columns)


def _classify_logged_reports(sources: Sources, run: Run) -> DataFrame:
    reports_with_rules = join_applicable_rules(
        sources.reports, sources.rules, ["is_active"], "left"
    )
    stage = F.when(F.col("is_active"), FilterStage.CLEANED.value).otherwise(
        FilterStage.NO_RULE.value
    )
    return _tag_filter_stage(
        reports_with_rules,
        stage,
        arrived_between(run.first_day).alias("arrived_in_window"),
    )


def _classify_report_events(
    cleaned_reports: DataFrame, sources: Sources, run: Run
) -> DataFrame:
    missing_events, add_events = build_missing_date_events(
        cleaned_reports, sources.tasks, run
    )
    events = build_episodes(
        with_cart_quantity(missing_events, sources.checks, run, sources.profile),
        add_events,
        sources.profile,
    )
    projected_events = events.select(
        *REPORT_KEY, "is_add", "is_staffed", "added_that_day", "cart_quantity"
    )
    events_with_stock = with_event_stock(projected_events, sources, run).withColumn(
        "competes", F.col("is_staffed") & is_on_shelf()
    )
    return _tag_filter_stage(
        events_with_stock,
        F.when(~F.col("is_staffed"), FilterStage.DATE_SOURCE.value)
        .when(~F.col("competes"), FilterStage.NO_STOCK.value)
        .when(freshness_rank("competes") > 1, FilterStage.SUPERSEDED.value)
        .when(~has_end_of_day_stock(), FilterStage.SOLD_OUT.value)
        .otherwise(FilterStage.CLOSED.value),
    )


def get_exclusion_reasons(sources: Sources, run: Run) -> DataFrame:
    """Return each distinct report with its exclusion ``reason``, which is null if it is in the fact table."""
    cleaned_reports = stored(
        clean_reports(sources.reports, sources.rules, sources.zones, run)
    )
    event_stage = F.when(F.col("has_bbd") == "YES", FilterStage.NO_LOT.value).otherwise(
        FilterStage.SAME_INSTANT.value
    )
    furthest_stages = (
        union_by_name(
            _classify_logged_reports(sources, run),
            _tag_filter_stage(cleaned_reports, event_stage),
            _classify_report_events(cleaned_reports, sources, run),
        )
        .groupBy(*REPORT_KEY)
        .agg(
            F.max("hurdle").alias("hurdle"),
            F.bool_or("arrived_in_window").alias("arrived_in_window"),
        )
        .join(F.broadcast(sources.zones), "country_code", "left")
        .transform(with_closure_flag, sources.closures, "missing_date")
    )
    stage_names = F.lit([stage.name.lower() for stage in FilterStage])
    reason = (
        F.when(F.isnull("time_zone"), "unserved")
        .when(
            ~F.col("arrived_in_window") | (F.col("missing_date") < run.first_day),
            "before_window",
        )
        .when(
            (F.col("hurdle") < FilterStage.CLOSED.value) | F.col("is_closed"),
            stage_names[F.col("hurdle")],
        )
    )
    return furthest_stages.select(*REPORT_KEY, reason.alias("reason"))


def hidden_reports(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the missing-date reports excluded from the operations fact table, with the first applicable reason.

    The reasons, in order, are ``unserved`` (unsupported country), ``before_window`` (predates the run
    window), ``no_rule`` (no active rule), ``cleaned`` (dropped as system noise), ``no_lot`` (a YES with
    no matching lot), ``same_instant`` (a NO deduplicated against another with the same timestamp),
    ``date_source`` (day resolved by an automatic feed), ``no_stock`` (no stock on the shelf),
    ``superseded`` (by a report for a later day), ``sold_out`` (no end-of-day stock) and ``closed``
    (store closed).
    """
    return get_exclusion_reasons(Sources(spark, data_dir, run.countries), run).dropna(
        subset="reason"
    )
