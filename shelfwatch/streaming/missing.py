"""Streaming jobs for the missing-date workflow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.functions.clocks import day_of
from shelfwatch.operators.groups import GroupedRows
from shelfwatch.operators.sets import union_by_name
from shelfwatch.operators.sizing import materialize_if_large
from shelfwatch.operators.temporal import time_range_join
from shelfwatch.plans.episodes import assign_episode_numbers
from shelfwatch.plans.missing_reports import ANSWER_TOLERANCE_SECONDS
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.scratch import stored
from shelfwatch.streaming.jobs import LiveJob
from shelfwatch.streaming.sinks import EVENT_DAY, DeduplicatedEventLog, UpsertTable
from shelfwatch.vocabulary import LISTING_KEY

_ANSWER_KEY = [*LISTING_KEY, "answered_at"]
_PAIR_KEY = [*_ANSWER_KEY, "task_id", "best_before"]


def _select_answers(events: DataFrame) -> DataFrame:
    return events.where("task_id IS NULL").selectExpr(
        *LISTING_KEY, "happened_at AS answered_at", EVENT_DAY
    )


def _join_answers_to_lots(answer_events: DataFrame, lot_events: DataFrame) -> DataFrame:
    lots = lot_events.where("task_id IS NOT NULL").drop(EVENT_DAY)
    pairs = time_range_join(
        _select_answers(answer_events),
        lots,
        LISTING_KEY,
        left_time="answered_at",
        right_time="happened_at",
        within_seconds=ANSWER_TOLERANCE_SECONDS,
    )
    return pairs.select(*_PAIR_KEY, EVENT_DAY)


class AddedDates(LiveJob):
    """Matches YES reports to lots created within the time tolerance, regardless of arrival order.

    Both event types share one event log. Each batch is joined to stored events of the other
    type from the same and adjacent days.
    """

    name = "added_dates"
    logs = ("missing_reports", "task_versions")

    def open_tables(self):
        self.events = DeduplicatedEventLog(
            self.spark,
            f"{self.folder}/events",
            [*LISTING_KEY, "happened_at", "task_id", "best_before"],
        )
        self.pairs = DeduplicatedEventLog(self.spark, f"{self.folder}/pairs", _PAIR_KEY)

    def plan(self, reports, tasks):
        answers = reports.where("has_bbd = 'YES'").selectExpr(
            *LISTING_KEY, "changed_at AS happened_at"
        )
        lots = (
            tasks.where("NOT is_deleted")
            .selectExpr(
                *LISTING_KEY, "created_at AS happened_at", "task_id", "best_before"
            )
            .dropna()
        )
        return union_by_name(lots, answers).withColumn(EVENT_DAY, day_of("happened_at"))

    def apply(self, batch, batch_id):
        self.events.add(batch, batch_id)
        days = batch.selectExpr(
            *LISTING_KEY,
            f"explode(sequence({EVENT_DAY} - 1, {EVENT_DAY} + 1)) AS {EVENT_DAY}",
        )
        incoming = batch.distinct()
        candidates = self.events.read(days.distinct())
        self.pairs.add(
            stored(
                _join_answers_to_lots(incoming, candidates).unionByName(
                    _join_answers_to_lots(candidates, incoming)
                )
            ),
            batch_id,
        )

    def result(self):
        matches = (
            self.pairs.read()
            .groupBy(*_ANSWER_KEY, "task_id")
            .agg(F.min("best_before").alias("best_before"))
        )
        return (
            _select_answers(self.events.read())
            .join(matches, _ANSWER_KEY, "left")
            .select(*_PAIR_KEY)
        )


class MissingEpisodes(LiveJob):
    """Tracks missing-date episodes per listing.

    A late report can split or merge episodes and renumber later ones, so each listing affected by
    a batch is recomputed from its stored events.
    """

    name = "missing_episodes"
    logs = ("missing_reports",)

    def open_tables(self):
        event_key = [*LISTING_KEY, "changed_at", "missing_date", "is_add"]
        self.events = DeduplicatedEventLog(
            self.spark,
            f"{self.folder}/events",
            event_key,
            near=LISTING_KEY,
            by_day=False,
        )
        self.episodes = UpsertTable(
            self.spark,
            f"{self.folder}/episodes",
            [*LISTING_KEY, "episode_no"],
            near=LISTING_KEY,
        )

    def plan(self, reports):
        events = reports.where("has_bbd IN ('NO', 'YES')").withColumn(
            "is_add", F.col("has_bbd") == "YES"
        )
        return events.select(*self.events.keys)

    def apply(self, batch, batch_id):
        self.events.add(batch, batch_id)
        order_by = ["changed_at", "missing_date"]
        affected_listings = batch.select(*LISTING_KEY).distinct()
        history = materialize_if_large(self.events.read(affected_listings))
        events = history.groupBy(*LISTING_KEY, *order_by).agg(
            F.bool_or("is_add").alias("is_add")
        )
        episodes = (
            assign_episode_numbers(GroupedRows.of(events, LISTING_KEY), order_by, [])
            .rows()
            .groupBy(*self.episodes.keys)
            .agg(
                F.min("changed_at").alias("started_at"),
                F.expr("max(if(closes, changed_at, NULL)) AS closed_at"),
                F.expr(
                    "count(DISTINCT if(is_add, NULL, missing_date)) AS reported_days"
                ),
            )
        )
        self.episodes.restate(affected_listings, episodes, batch_id)

    def result(self):
        return self.episodes.read()


def stream_added_dates(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream reports and tasks, matching YES reports to created lots. Unmatched reports have a null ``task_id``."""
    return AddedDates(Sources(spark, data_dir, run.countries), run, out_dir).replay()


def stream_missing_episodes(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the missing-date log into episodes, each lasting from its first report until a date is added."""
    return MissingEpisodes(
        Sources(spark, data_dir, run.countries), run, out_dir
    ).replay()
