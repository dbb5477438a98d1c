"""Streaming jobs for shelf checks and carts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_RUN, Run
from shelfwatch.functions.clocks import day_of, to_local_date, start_of_day
from shelfwatch.functions.predicates import holds, is_actioned, is_carted, is_not_found
from shelfwatch.functions.workflow import total
from shelfwatch.operators.days import expand_days
from shelfwatch.operators.dimensions import with_time_zone
from shelfwatch.operators.sets import union_by_name
from shelfwatch.operators.temporal import asof_join
from shelfwatch.operators.versions import VERSION_ORDER
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.scratch import stored
from shelfwatch.streaming.jobs import LiveJob
from shelfwatch.streaming.sinks import EVENT_DAY, DeduplicatedEventLog, UpsertTable
from shelfwatch.vocabulary import CHECK_SHUFFLE_KEY, CHECK_KEY, LISTING_KEY, STORE_KEY


class DailyCheckCounts(LiveJob):
    """Counts carted, not-found and actioned checks per store and local date. Redelivered rows are deduplicated."""

    name = "daily_check_counts"
    logs = ("check_versions",)

    def open_tables(self):
        self.events = DeduplicatedEventLog(
            self.spark,
            f"{self.folder}/events",
            [*CHECK_KEY, "changed_at", "status", "quantity"],
        )
        self.counts = UpsertTable(
            self.spark,
            f"{self.folder}/counts",
            [*STORE_KEY, "work_date"],
            day="work_date",
        )

    def plan(self, checks):
        events = with_time_zone(
            checks.where(is_carted() | is_not_found() | is_actioned()),
            self.sources.zones,
        )
        return events.select(
            *self.events.keys, to_local_date("changed_at").alias(EVENT_DAY)
        )

    def apply(self, batch, batch_id):
        self.events.add(batch, batch_id)
        affected_days = batch.select(*STORE_KEY, EVENT_DAY).distinct()
        daily_counts = (
            self.events.read(affected_days)
            .groupBy(*STORE_KEY, F.col(EVENT_DAY).alias("work_date"))
            .agg(
                F.count_if(is_carted()).alias("carted"),
                F.count_if(is_not_found()).alias("not_found"),
                F.count_if(is_actioned()).alias("actioned"),
                total(
                    F.sum(F.when(is_actioned(), F.col("quantity")).otherwise(0))
                ).alias("actioned_quantity"),
            )
        )
        self.counts.restate(
            affected_days.toDF(*self.counts.keys), daily_counts, batch_id
        )

    def result(self):
        return self.counts.read()


class CartBalances(LiveJob):
    """Maintains open carts and their count, total quantity and earliest best-before date per listing."""

    name = "cart_balances"
    logs = ("check_versions",)
    output_mode = "update"

    def open_tables(self):
        self.carts = UpsertTable(self.spark, f"{self.folder}/carts", CHECK_KEY)
        self.balances = UpsertTable(self.spark, f"{self.folder}/balances", LISTING_KEY)

    def plan(self, checks):
        # Break timestamp ties by the lowest status. Only its sort order relative to OPEN matters.
        precedence = F.expr(
            "CASE WHEN status > 'OPEN' THEN 0 WHEN status = 'OPEN' THEN 1 ELSE 2 END"
        )
        open_listing = F.expr(
            "if(status = 'OPEN', sub_article_no, NULL) AS sub_article_no"
        )
        version = F.struct(
            "changed_at",
            precedence,
            "ingested_at",
            open_listing,
            "quantity",
            "best_before",
        )
        latest = checks.groupBy(*CHECK_SHUFFLE_KEY).agg(F.max(version).alias("state"))
        return latest.select(
            *CHECK_KEY, "state.sub_article_no", "state.quantity", "state.best_before"
        )

    def apply(self, batch, batch_id):
        # Commit the balances first, because they depend on each cart's previous listing.
        changed_keys = batch.select(*CHECK_KEY)
        open_carts = batch.dropna(subset="sub_article_no")
        previous_carts = self.carts.read(changed_keys, or_empty=batch.schema)
        affected_listings = stored(
            previous_carts.unionByName(open_carts).select(*LISTING_KEY).distinct()
        )
        unchanged_carts = self.carts.read(
            affected_listings, or_empty=batch.schema
        ).join(changed_keys, CHECK_KEY, "left_anti")
        balances = (
            unchanged_carts.unionByName(open_carts)
            .groupBy(*LISTING_KEY)
            .agg(
                F.count("*").alias("open_carts"),
                total(F.expr("coalesce(sum(quantity), 0)")).alias("cart_quantity"),
                F.min("best_before").alias("earliest_best_before"),
            )
        )
        self.balances.restate(affected_listings, balances, batch_id)
        self.carts.restate(changed_keys, open_carts, batch_id)

    def result(self):
        return self.balances.read()


class OverdueCartAlerts(LiveJob):
    """Raises an alert for goods still in a cart after their best-before date.

    The event-time clock is the maximum ``changed_at`` across the stream, so a cart can trigger an alert
    without a new event of its own. An alert is retracted if a late event shows that the cart closed in time.

    The state for each check holds its first ``OPEN`` and its first and last ``DONE``. The ``DONE`` event log
    is queried only when the ``OPEN`` falls between those two, and only for the relevant dates.
    Deadlines are indexed by date, so a batch reads only the carts due on the dates its clock advances through.
    """

    name = "overdue_cart_alerts"
    logs = ("check_versions",)
    output_mode = "update"

    def open_tables(self):
        self.closings = DeduplicatedEventLog(
            self.spark, f"{self.folder}/closings", [*CHECK_KEY, "closing"]
        )
        self.deadlines = DeduplicatedEventLog(
            self.spark, f"{self.folder}/deadlines", CHECK_KEY
        )
        self.open_carts = UpsertTable(
            self.spark, f"{self.folder}/open_carts", CHECK_KEY, near=CHECK_KEY
        )
        self.alerts = UpsertTable(self.spark, f"{self.folder}/alerts", CHECK_KEY)

    def plan(self, checks):
        versions = checks.withColumn(
            "closing", F.expr("if(status = 'DONE', changed_at, NULL)")
        )
        open_event = F.when(
            F.col("status") == "OPEN",
            F.struct(*VERSION_ORDER, "quantity", "best_before"),
        )
        states = versions.groupBy(*CHECK_SHUFFLE_KEY).agg(
            F.min(open_event).alias("cart"),
            F.min("closing").alias("first_done"),
            F.max("closing").alias("last_done"),
            F.max("changed_at").alias("last_change"),
        )
        # Individual DONE timestamps bypass the state store and go to the event log.
        return union_by_name(
            states, versions.dropna(subset="closing").select(*CHECK_KEY, "closing")
        )

    def _carts(self, states: DataFrame) -> DataFrame:
        deadline = F.when(
            F.col("cart.quantity") > 0, start_of_day(F.date_add("cart.best_before", 1))
        )
        carts = states.withColumns(
            {"opened_at": F.col("cart.changed_at"), "deadline": deadline}
        )
        ambiguous_carts = carts.where(
            "first_done < opened_at AND opened_at <= last_done"
        )
        days = expand_days(
            ambiguous_carts, day_of("opened_at"), day_of("last_done"), EVENT_DAY
        ).select(*CHECK_KEY, EVENT_DAY)
        closings = carts.selectExpr(*CHECK_KEY, "first_done AS closing").union(
            self.closings.read(days).drop(EVENT_DAY)
        )
        joined = asof_join(
            carts,
            closings,
            CHECK_KEY,
            at="opened_at",
            event_time="closing",
            values={"closed_at": "closing"},
            forward=True,
        )
        return joined.select(
            *CHECK_KEY, "opened_at", "cart.quantity", "deadline", "closed_at"
        )

    def apply(self, batch, batch_id):
        previous_clock = datetime.fromisoformat(
            self.alerts.table.current().properties.get("clock", "1900-01-01")
        )
        clock = max(
            previous_clock, batch.agg(F.max("last_change")).first()[0] or previous_clock
        )

        closings = batch.dropna(subset="closing").select(
            *self.closings.keys, day_of("closing").alias(EVENT_DAY)
        )
        self.closings.add(closings, batch_id)
        changed_carts = stored(
            self._carts(batch.where("closing IS NULL AND cart IS NOT NULL"))
        )
        is_open = F.expr("deadline IS NOT NULL AND closed_at IS NULL")
        self.open_carts.upsert(changed_carts, batch_id, removed=~is_open)
        self.deadlines.add(
            changed_carts.where(is_open).select(
                *CHECK_KEY, day_of("deadline").alias(EVENT_DAY)
            ),
            batch_id,
        )

        due_keys = stored(
            self.deadlines.between(previous_clock.date(), clock.date())
            .select(*CHECK_KEY)
            .distinct()
        )
        newly_overdue = self.open_carts.read(due_keys).where(
            f"deadline > timestamp_ntz'{previous_clock}' AND deadline <= timestamp_ntz'{clock}'"
        )
        is_overdue = holds(
            F.expr(f"coalesce(closed_at, timestamp_ntz'{clock}') >= deadline")
        )
        candidates = changed_carts.unionByName(
            newly_overdue.join(changed_carts, CHECK_KEY, "left_anti")
        )
        self.alerts.upsert(
            stored(candidates), batch_id, removed=~is_overdue, clock=clock.isoformat()
        )

    def result(self):
        return self.alerts.read()


def stream_daily_check_counts(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the check log into daily counts of carted, not-found and actioned checks per store."""
    return DailyCheckCounts(
        Sources(spark, data_dir, run.countries), run, out_dir
    ).replay()


def stream_cart_balances(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the check log into open cart quantities per listing."""
    return CartBalances(Sources(spark, data_dir, run.countries), run, out_dir).replay()


def stream_overdue_cart_alerts(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the check log into alerts for carts that were not closed by the end of their best-before date."""
    return OverdueCartAlerts(
        Sources(spark, data_dir, run.countries), run, out_dir
    ).replay()
