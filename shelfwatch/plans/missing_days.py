"""Missing-date stage: in-stock items without a best-before date, and the dates added to resolve them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.config import Run
from shelfwatch.functions.clocks import end_of_day, format_log_timestamp
from shelfwatch.functions.labels import concat_key, user_type
from shelfwatch.functions.predicates import holds, in_stock
from shelfwatch.functions.workflow import NOT_YET_ACTIONED, Step
from shelfwatch.operators.dimensions import join_applicable_rules
from shelfwatch.operators.groups import (
    GroupMax,
    GroupedRows,
    GroupMin,
    PostTransform,
    unchanged,
)
from shelfwatch.plans.episodes import build_episodes, load_missing_date_events
from shelfwatch.plans.labelling import with_labels
from shelfwatch.plans.missing_reports import REPORT_EVENT_KEY, with_cart_quantity
from shelfwatch.plans.stock import filter_settled_stock, with_stock, with_stock_figures
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.profile import NO_PROFILE, SkewProfile
from shelfwatch.vocabulary import (
    ARTICLE_COLUMNS,
    HIERARCHY_COLUMNS,
    ITEM_KEY,
    LISTING_KEY,
    STORE_KEY,
)

# Placeholder used in the step key when no date was added for an episode.
NO_DATE = "NO_BBD"

_EVENT_COLUMNS = [
    *REPORT_EVENT_KEY,
    "tool",
    "is_add",
    "best_before",
    "date_source",
    "quantity",
    "lot_no",
    "cart_quantity",
    "rule_id",
    "created_at",
    "changed_by",
    *HIERARCHY_COLUMNS,
    "started_at",
    "start_date",
    "starts_afresh",
    "added_that_day",
]


def with_event_stock(
    events: DataFrame, sources: Sources, run: Run, then: PostTransform = unchanged
) -> DataFrame:
    """Add stock figures as of each event's timestamp and as of the end of its day (``day_end_*``)."""
    lookup_times = {"": "changed_at", "day_end_": end_of_day("missing_date")}
    hot_keys = sources.profile.hot(ITEM_KEY, "stock", "reports", "tasks")

    def add_stock_columns(matched_events: DataFrame) -> DataFrame:
        events_with_stock = with_stock_figures(matched_events, recent_on="changed_at")
        return then(
            with_stock_figures(events_with_stock, "day_end_", recent_on="missing_date")
        )

    return with_stock(
        events,
        filter_settled_stock(sources.stock, run),
        lookup_times,
        hot=hot_keys,
        then=add_stock_columns,
    )


def is_on_shelf() -> Column:
    """Return true if a date was added that day or stock exceeds the cart quantity. Null stock counts as no stock."""
    return holds(F.expr("added_that_day OR syst_stock > cart_quantity"))


def freshness_rank(*extra_partition_columns: str) -> Column:
    """Rank an item's events with the same timestamp by their end-of-day stock bookings, most recent first.

    An item can be reported for several days at once. Window partitions stay small even for hot keys,
    because an item has few events per timestamp.
    """
    window_spec = Window.partitionBy(*ITEM_KEY, "changed_at", *extra_partition_columns)
    return F.rank().over(
        window_spec.orderBy(F.desc("day_end_syst_at"), F.desc("day_end_mado_at"))
    )


def has_end_of_day_stock() -> Column:
    """Return true for add events and for missing events with end-of-day stock. Null stock counts as no stock."""
    return F.col("is_add") | holds(in_stock("day_end_available_stock"))


def still_relevant(events: DataFrame) -> DataFrame:
    """Filter out events that have no shelf stock, are superseded or are sold out by the end of the day."""
    latest_events = (
        events.where(is_on_shelf())
        .withColumn("place", freshness_rank())
        .where("place = 1")
    )
    return latest_events.drop("place").where(has_end_of_day_stock())


def with_outcomes(events: DataFrame, profile: SkewProfile = NO_PROFILE) -> DataFrame:
    """Add the outcome columns for each episode.

    ``added_directly`` is 1 if the episode has only add events that day, and ``last_order`` is its
    highest ``tool_order`` that day. ``retro_best_before`` is the maximum date added per listing and
    ``start_label``, which backfills earlier reports with the date that was eventually added.
    """
    start_label = F.when(
        F.col("starts_afresh"), format_log_timestamp("created_at")
    ).otherwise(F.col("start_date").cast("string"))
    tool_order = F.when(F.col("is_add"), Step.ADDED.value).otherwise(Step.MISSING.value)
    labelled_events = events.withColumns(
        {"start_label": start_label, "tool_order": tool_order}
    )
    return (
        GroupedRows.of_costly(
            labelled_events, LISTING_KEY, profile.hot(LISTING_KEY, "reports", "tasks")
        )
        .share(
            [*ARTICLE_COLUMNS, "missing_date", "started_at"],
            added_directly=GroupMin(F.col("is_add").cast("int")),
            last_order=GroupMax("tool_order"),
        )
        .share(["start_label"], retro_best_before=GroupMax("best_before"))
        .rows()
    )


def with_rule_defaults(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Join rules to add ``grace_days`` and fill null hierarchy columns, giving one row per matching rule row."""
    rule_aliases = {name: f"rule_{name}" for name in HIERARCHY_COLUMNS}
    return (
        join_applicable_rules(
            events,
            rules,
            [
                "grace_days",
                *(f"{name} AS {alias}" for name, alias in rule_aliases.items()),
            ],
        )
        .withColumns(
            {name: F.coalesce(name, alias) for name, alias in rule_aliases.items()}
        )
        .drop(*rule_aliases.values())
    )


def build_missing_days(sources: Sources, run: Run) -> DataFrame:
    """Build one row per missing or add event, applicable rule and label."""
    missing_events, add_events = load_missing_date_events(sources, run)
    events = build_episodes(
        with_cart_quantity(missing_events, sources.checks, run, sources.profile),
        add_events,
        sources.profile,
    )
    is_add = F.col("is_add")
    retro_date_str = F.coalesce(
        F.col("retro_best_before").cast("string"), F.lit(NO_DATE)
    )
    return (
        events.where("is_staffed")
        .select(*_EVENT_COLUMNS)
        .transform(with_event_stock, sources, run, then=still_relevant)
        .transform(with_outcomes, sources.profile)
        .transform(with_rule_defaults, sources.rules)
        .transform(with_labels, sources)
        .withColumns(
            {
                "days_to_add": F.when(is_add, F.datediff("missing_date", "start_date")),
                "days_to_expiry": F.datediff("best_before", "missing_date"),
                "reaction_time": F.when(~is_add, NOT_YET_ACTIONED),
                "usage_added": (~is_add).cast("int"),
                "user_type": user_type("changed_by"),
                "step_key": concat_key(
                    "item_key", retro_date_str, "missing_date", "tool"
                ),
                "work_key": concat_key(
                    *STORE_KEY, "start_label", *ARTICLE_COLUMNS, "sub_article_no"
                ),
                "phase_key": concat_key("item_key", format_log_timestamp("started_at")),
            }
        )
        .drop("is_add", "starts_afresh", "start_label")
    )
