"""Streaming sinks backed by plain Parquet, partitioned by week and key bucket.

The batch ID is committed atomically with the data. When Spark replays a batch after a failure,
tables that already committed it skip it, giving exactly-once semantics. A batch reads and writes
only the partitions for its own dates and keys. The active directories hold exactly the table's rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwatch.operators.skew import filter_by_scope
from shelfwatch.sources.buckets import BUCKET, WEEK, BucketedTable
from shelfwatch.sources.scratch import stored
from shelfwatch.sources.tables import Partitions, empty_frame
from shelfwatch.vocabulary import STORE_KEY

FOLDERS_PER_PARTITION = 16

EVENT_DAY = "event_day"


class _Sink:
    def __init__(self, table: BucketedTable, keys: Sequence[str]):
        self.table, self.keys = table, list(keys)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        return batch_id <= self.table.current().properties.get("batch_id", -1)

    def read(
        self, scope: DataFrame | None = None, or_empty: StructType | None = None
    ) -> DataFrame:
        """Read the committed rows.

        Args:
            scope: Distinct key values to filter by. Must include at least the columns that partitions are derived from.
            or_empty: Schema of the empty DataFrame to return if no batch has been committed yet.
        """
        if or_empty is not None and not self.table.current().number:
            return empty_frame(self.table.spark, or_empty)
        if scope is None:
            return self.table.read().drop(WEEK, BUCKET)
        return filter_by_scope(
            self.table.read(self.table.touched_by(scope)), scope
        ).drop(WEEK, BUCKET)

    def _write(
        self,
        df: DataFrame,
        rewrite_partitions: Partitions,
        delete_scope: DataFrame | None = None,
        **properties: object,
    ) -> None:
        """Append ``df`` and rewrite the given partitions, dropping their existing rows that match ``delete_scope``."""
        new_rows = self.table.placed(df)
        existing = self.table.read(rewrite_partitions, or_empty=new_rows.schema)
        # Delete files superseded by the previous batch. The delay gives readers a one-batch grace period.
        self.table.discard_superseded()
        retained = (
            existing
            if delete_scope is None
            else filter_by_scope(existing, delete_scope, inside=False)
        )
        self.table.append(
            retained.unionByName(new_rows), instead_of=rewrite_partitions, **properties
        )


class DeduplicatedEventLog(_Sink):
    """An append-only event log that drops duplicates no matter how late they arrive.

    A watermark cannot cover unbounded lateness, and without one Spark's built-in deduplication keeps
    every key in state indefinitely. Instead, each batch is deduplicated against the events in its partitions.

    Args:
        keys: Columns that identify an event. They may be null.
        near: Bucketing columns, used for event lookups.
        by_day: Whether lookups also use an ``event_day`` column. Duplicates must share its value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        near: Sequence[str] = STORE_KEY,
        by_day: bool = True,
    ):
        super().__init__(
            BucketedTable(spark, path, near, EVENT_DAY if by_day else None), keys
        )
        self._identity = list(dict.fromkeys([*keys, *[EVENT_DAY] * by_day]))

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Append events that are not yet in the log, compacting partitions with many appends in the same write."""
        if self.has(batch_id):
            return
        if self.table.current().folders:
            existing_keys = self.read(events.select(*self._identity).distinct()).select(
                *self._identity
            )
            events = filter_by_scope(
                events, stored(existing_keys.distinct()), inside=False
            )
        self._write(
            events.distinct(),
            self.table.partitions(FOLDERS_PER_PARTITION),
            batch_id=batch_id,
        )

    def between(self, first: date, last: date) -> DataFrame:
        """Read the events dated from ``first`` to ``last``, inclusive."""
        week_start = first - timedelta(days=first.weekday())
        weeks = {
            (week,)
            for week, _ in self.table.partitions()
            if week_start <= date.fromisoformat(week) <= last
        }
        return (
            self.table.read(weeks)
            .where(F.col(EVENT_DAY).between(first, last))
            .drop(WEEK, BUCKET)
        )


class UpsertTable(_Sink):
    """A table holding the current row per key. Each batch rewrites the partitions that contain its keys.

    Args:
        near: Bucketing columns, used for row lookups.
        day: Date or timestamp key column to partition by week, so that unaffected weeks are not rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        near: Sequence[str] = STORE_KEY,
        day: str | None = None,
    ):
        super().__init__(BucketedTable(spark, path, near, day), keys)

    def upsert(
        self,
        changes: DataFrame,
        batch_id: int,
        removed: Column | None = None,
        **properties: object,
    ) -> None:
        """Upsert ``changes`` (one row per key), deleting the keys of rows that match the ``removed`` condition.

        ``changes`` is evaluated more than once, so materialize it first if it is expensive to compute.
        """
        upserts = changes if removed is None else changes.where(~removed)
        self.restate(changes.select(*self.keys), upserts, batch_id, **properties)

    def restate(
        self, scope: DataFrame, df: DataFrame, batch_id: int, **properties: object
    ) -> None:
        """Replace all rows matching ``scope`` with ``df``."""
        if not self.has(batch_id):
            self._write(
                df, self.table.touched_by(scope), scope, batch_id=batch_id, **properties
            )
