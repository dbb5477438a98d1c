"""Group events into episodes: sequences of reports for an undated item that end when a date is added."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.functions.clocks import day_of
from shelfwatch.functions.predicates import holds, null_safe_not_in
from shelfwatch.operators.groups import (
    GroupMax,
    GroupedRows,
    GroupMin,
    Lead,
    Lag,
    RunningSum,
)
from shelfwatch.operators.sets import union_by_name
from shelfwatch.operators.sizing import materialize_if_large
from shelfwatch.operators.versions import get_first_version
from shelfwatch.plans.missing_reports import (
    REPORT_COLUMNS,
    REPORT_EVENT_KEY,
    clean_reports,
    with_added_lots,
)
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.profile import NO_PROFILE, SkewProfile
from shelfwatch.vocabulary import (
    ADDED,
    AUTOMATIC_SOURCES,
    HIERARCHY_COLUMNS,
    ITEM_KEY,
    LISTING_KEY,
    MANUAL_SOURCE,
    MISSING,
)

# Order by event time. The remaining columns are tie-breakers that make the results deterministic.
_EVENT_ORDER = [
    "changed_at",
    "missing_date",
    "best_before",
    "date_source",
    "quantity",
    "created_at",
    "rule_id",
    "has_bbd",
    "created_by",
    "changed_by",
    *HIERARCHY_COLUMNS,
    "lot_no",
]


def build_missing_date_events(
    cleaned_reports: DataFrame, tasks: DataFrame, run: Run
) -> tuple[DataFrame, DataFrame]:
    """Return missing events (one NO per listing and timestamp) and add events (one per YES and matching lot)."""
    missing_events = get_first_version(
        cleaned_reports.where("has_bbd = 'NO'"),
        [*LISTING_KEY, "changed_at"],
        REPORT_COLUMNS,
    )
    return missing_events, with_added_lots(
        cleaned_reports.where("has_bbd = 'YES'"), tasks, run
    ).drop("task_id")


def load_missing_date_events(sources: Sources, run: Run) -> tuple[DataFrame, DataFrame]:
    """Clean the source reports and return the missing events and add events."""
    cleaned_reports = materialize_if_large(
        clean_reports(sources.reports, sources.rules, sources.zones, run)
    )
    return build_missing_date_events(cleaned_reports, sources.tasks, run)


def assign_episode_numbers(
    events: GroupedRows, order_by: list[str], partition_by: list[str]
) -> GroupedRows:
    """Add ``closes``, a zero-based ``episode_no`` and ``previous_date``. Requires an ``is_add`` column.

    An add event closes its episode unless the next event is another add for the same day. Time gaps
    never close an episode.
    """
    next_is_same_day_add = holds(
        F.expr("following.is_add AND following.missing_date = missing_date")
    )
    return (
        events.ordered(order_by, partition_by)
        .scan(
            following=Lead(F.struct("is_add", "missing_date")),
            previous_date=Lag("missing_date"),
        )
        .with_columns(closes=F.col("is_add") & ~next_is_same_day_add)
        .scan(closings=RunningSum(F.col("closes").cast("int")))
        .with_columns(episode_no=F.expr("closings - int(closes)"))
    )


def _is_manually_resolved() -> Column:
    episode_is_manual = holds("has_manual_source") | ~F.col("greatest_source").isin(
        *AUTOMATIC_SOURCES
    )
    return episode_is_manual & null_safe_not_in("date_source", *AUTOMATIC_SOURCES)


def build_episodes(
    missing_events: DataFrame, add_events: DataFrame, profile: SkewProfile = NO_PROFILE
) -> DataFrame:
    """Group events into episodes. ``is_staffed`` is true unless only automatic feeds resolved the event's day.

    Episodes are numbered per item and listing, but an item's episodes with the same number share
    their start and source across listings. ``starts_afresh`` flags an add event that follows an
    event from a different day; its ``start_date`` is the creation date of its report.
    """
    events = union_by_name(missing_events, add_events).withColumn(
        "is_add", F.col("best_before").isNotNull()
    )
    events_by_item = GroupedRows.of_costly(
        events, ITEM_KEY, profile.hot(ITEM_KEY, "reports", "tasks")
    )
    resets_start_date = holds(F.expr("is_add AND missing_date != previous_date"))
    return (
        assign_episode_numbers(events_by_item, _EVENT_ORDER, ["sub_article_no"])
        .share(
            ["episode_no"],
            start=GroupMin(F.struct("changed_at", "missing_date")),
            has_manual_source=GroupMax(F.col("date_source") == MANUAL_SOURCE),
            greatest_source=GroupMax("date_source"),
        )
        .share(["episode_no", "missing_date"], added_that_day=GroupMax("is_add"))
        .with_columns(
            is_staffed=holds(~F.col("added_that_day") | _is_manually_resolved()),
            tool=F.when(F.col("is_add"), ADDED).otherwise(MISSING),
            started_at=F.col("start.changed_at"),
            starts_afresh=resets_start_date,
            start_date=F.when(resets_start_date, day_of("created_at")).otherwise(
                F.col("start.missing_date")
            ),
        )
        .rows()
    )


def missing_episodes(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Group missing-date reports and added dates into episodes, excluding days resolved only by automatic feeds."""
    sources = Sources(spark, data_dir, run.countries)
    return (
        build_episodes(*load_missing_date_events(sources, run), sources.profile)
        .where("is_staffed")
        .select(
            *REPORT_EVENT_KEY,
            "tool",
            "best_before",
            "date_source",
            "quantity",
            "episode_no",
            "started_at",
            "start_date",
            "added_that_day",
        )
    )
