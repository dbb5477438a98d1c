"""Base class for streaming jobs that read from a landing directory or replay historical logs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from contextlib import ExitStack
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.config import Run
from shelfwatch.functions.clocks import day_of
from shelfwatch.functions.predicates import arrived_between
from shelfwatch.operators.skew import get_shuffle_partitions
from shelfwatch.session import default_setting, is_local, overridden_setting
from shelfwatch.sources.catalog import Sources, parse_temporal_columns
from shelfwatch.sources.files import parquet_writer
from shelfwatch.sources.schemas import SCHEMAS
from shelfwatch.sources.scratch import resolve_output_path, scratch_scope, stored

# One state row per task would exceed executor memory, so use RocksDB unless the session overrides it.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LiveJob(ABC):
    """A streaming query whose output tables and checkpoint share one directory.

    Rows arriving months late must still be processed, so no job sets a watermark. The state store holds
    only small, fixed-size rows per item, task or check, never lists; event history is stored in tables.

    Args:
        sources: Provides the dimension tables and the country filter.
    """

    name: str
    logs: tuple[str, ...]
    output_mode = "append"

    def __init__(self, sources: Sources, run: Run, out_dir: str | None = None):
        self.spark = sources.spark
        self.sources = sources
        self.run = run
        self.folder = resolve_output_path(self.spark, out_dir, self.name)
        self.open_tables()

    @abstractmethod
    def open_tables(self) -> None:
        """Initialize the job's sink tables."""

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from one typed input stream per entry in :attr:`logs`."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the plan's output to the tables. Must be idempotent, as batches may be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's tables."""

    def start(
        self,
        inbox: str,
        files_per_batch: int | None = None,
        state_partitions: int | None = None,
        **trigger: object,
    ) -> StreamingQuery:
        """Start streaming the Parquet files in ``<inbox>/<log name>``, resuming from the last checkpoint.

        Without a ``trigger``, the query processes all available data and stops.

        Args:
            state_partitions: Number of state store partitions. Defaults to the session's shuffle partitions.
                It cannot be changed after the first start, so size it for the largest expected cluster.
        """
        streams = []
        for name in self.logs:
            reader = self.spark.readStream.schema(SCHEMAS[name])
            if files_per_batch is not None:
                reader = reader.option("maxFilesPerTrigger", files_per_batch)
            streams.append(
                parse_temporal_columns(
                    self.sources.in_countries(reader.parquet(f"{inbox}/{name}"))
                )
            )
        writer = (
            self.plan(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/_progress")
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self._on_batch)
        )
        with ExitStack() as stack:
            for key, value in _ROCKSDB_STATE_SETTINGS.items():
                stack.enter_context(default_setting(self.spark, key, value))
            if state_partitions is not None:
                stack.enter_context(
                    overridden_setting(
                        self.spark, "spark.sql.shuffle.partitions", state_partitions
                    )
                )
            return writer.start()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so stateful operators run exactly once and joins get accurate size statistics.
        with scratch_scope():
            self.apply(stored(batch, self.spark), batch_id)

    def replay(
        self, num_chunks: int = 3, state_partitions: int | None = None
    ) -> DataFrame:
        """Backfill the tables from the historical logs and return the result.

        The logs are replayed in chunks, in arrival order. The query stops after each chunk and resumes
        from its checkpoint for the next. In local mode, the default is at most one state partition per core.
        """
        if state_partitions is None and is_local(self.spark):
            state_partitions = min(
                get_shuffle_partitions(self.spark),
                self.spark.sparkContext.defaultParallelism,
            )
        inbox = f"{self.folder}/_inbox"
        for arrival_filter in _split_arrival_periods(
            self.sources.raw(self.logs[0]), num_chunks
        ):
            for name in self.logs:
                parquet_writer(self.sources.raw(name).where(arrival_filter)).mode(
                    "append"
                ).save(f"{inbox}/{name}")
            self.start(inbox, state_partitions=state_partitions).awaitTermination()
        return self.result()


def _split_arrival_periods(log: DataFrame, num_periods: int) -> list[Column]:
    """Return predicates that split the log's arrival date range evenly. The first and last periods are open-ended."""
    min_date, max_date = log.agg(
        day_of(F.min("partition_time")), day_of(F.max("partition_time"))
    ).first()
    if min_date is None or num_periods == 1:
        return [F.lit(True)]
    cutoffs = sorted(
        {
            min_date + (max_date - min_date) * i // num_periods
            for i in range(1, num_periods)
        }
    )
    return [
        arrived_between(prev_end and prev_end + timedelta(days=1), end)
        for prev_end, end in pairwise([None, *cutoffs, None])
    ]
