"""Hash-partitioned tables, which let a batch read and overwrite only the affected partitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.clocks import day_of
from shelfwatch.sources.tables import Commit, Partitions, Table

BUCKETS_SETTING = "spark.shelfwatch.keyBuckets"
DEFAULT_BUCKETS = 16

WEEK, BUCKET = "week", "bucket"


class BucketedTable(Table):
    """A Parquet table partitioned by the ``week`` of ``day``, if given, and a hash ``bucket`` of the ``near`` keys."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        near: Sequence[str],
        day: str | None = None,
    ):
        super().__init__(
            spark,
            path,
            [WEEK, BUCKET] if day else [BUCKET],
            sort_by=[day] if day else [],
        )
        self.near, self.day = list(near), day

    @cached_property
    def buckets(self) -> int:
        """The bucket count: ``spark.shelfwatch.keyBuckets`` on the first write, then the stored table property."""
        configured = int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        return self.current().properties.get("buckets", configured)

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the partition columns."""
        week_column = {WEEK: F.trunc(day_of(self.day), "week")} if self.day else {}
        return df.withColumns(
            week_column
            | {BUCKET: F.pmod(F.xxhash64(*self.near), self.buckets).cast("int")}
        )

    def touched_by(self, df: DataFrame) -> Partitions:
        """Return the distinct partitions that the rows of ``df`` belong to."""
        return self.placed(df).select(*self.partition_by).distinct().collect()

    def _save(self, commit: Commit) -> None:
        super()._save(
            replace(commit, properties=commit.properties | {"buckets": self.buckets})
        )
