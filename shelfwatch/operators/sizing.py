"""Input size checks used to choose an execution plan. They never affect results."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.sources.files import count_rows_from_footers
from shelfwatch.sources.scratch import stored

SMALL_ROWS_SETTING = "spark.shelfwatch.smallInputRows"
SMALL_BYTES_SETTING = "spark.shelfwatch.smallInputBytes"
TASK_ROWS_SETTING = "spark.shelfwatch.rowsPerTask"
DEFAULT_SMALL_ROWS = 1_000_000
DEFAULT_SMALL_BYTES = 32 * 1024 * 1024
DEFAULT_TASK_ROWS = 250_000

_UNKNOWN_BYTES = 2**63 - 1
_MAX_SEQUENTIAL_FOOTER_READS = 32
_ROW_COUNT_CACHE_SIZE = 10_000
_row_count_cache: dict[tuple[int, int], int] = {}


def _get_input_tables(rows: DataFrame) -> dict[tuple[int, int], object]:
    """Return the distinct input tables, keyed by semantic hash and byte size. Unknown sizes count as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    tables = (leaves.apply(i) for i in range(leaves.size()))
    return {
        (table.semanticHash(), int(str(table.computeStats().sizeInBytes()))): table
        for table in tables
    }


def _counted(spark: SparkSession, table) -> int:
    """Count rows from the footers if the table has only a few Parquet files; otherwise run a count job."""
    dataset = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
        spark._jsparkSession, table
    )
    files = dataset.inputFiles()
    if 0 < len(files) <= _MAX_SEQUENTIAL_FOOTER_READS and all(
        uri.endswith(".parquet") for uri in files
    ):
        return count_rows_from_footers(spark, files)
    return dataset.count()


def _get_row_count(rows: DataFrame, cache_key: tuple[int, int], table) -> int:
    """Return the table's row count, caching the result."""
    if (count := _row_count_cache.get(cache_key)) is None:
        count = _counted(rows.sparkSession, table)
        if len(_row_count_cache) >= _ROW_COUNT_CACHE_SIZE:
            _row_count_cache.clear()
        _row_count_cache[cache_key] = count
    return count


def is_small(rows: DataFrame) -> bool:
    """Return whether all inputs of ``rows`` would fit in one task, by both byte size and row count.

    Byte size alone is not enough: millions of duplicate rows compress to almost nothing.
    """
    get_conf = rows.sparkSession.conf.get
    input_tables = _get_input_tables(rows)
    max_bytes = int(get_conf(SMALL_BYTES_SETTING, str(DEFAULT_SMALL_BYTES)))
    max_rows = int(get_conf(SMALL_ROWS_SETTING, str(DEFAULT_SMALL_ROWS)))
    if rows.isStreaming or sum(size for _, size in input_tables) > max_bytes:
        return False
    return (
        sum(
            _get_row_count(rows, cache_key, table)
            for cache_key, table in input_tables.items()
        )
        <= max_rows
    )


def input_rows(rows: DataFrame) -> int:
    """Return the total row count of the input tables of ``rows``, excluding those of unknown size."""
    sized_tables = (
        item
        for item in _get_input_tables(rows).items()
        if item[0][1] < _UNKNOWN_BYTES and not rows.isStreaming
    )
    return sum(
        _get_row_count(rows, cache_key, table) for cache_key, table in sized_tables
    )


def spread(rows: DataFrame, keys: Sequence[str], expected_rows: int) -> DataFrame:
    """Repartition by ``keys``, targeting about ``spark.shelfwatch.rowsPerTask`` of the expected rows per partition.

    Adaptive query execution sizes partitions by compressed bytes and never adds any. That leaves a task far
    too much to sort if rows are exploded after the shuffle, or are so similar that they compress very well.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_partitions = math.ceil(
        expected_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    if target_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return rows.repartition(*keys)
    return rows.repartition(target_partitions, *keys)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` if it is small, otherwise leave it to a shuffle join. It must not have more rows than its inputs."""
    return F.broadcast(df) if is_small(df) else df


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize an expensive DataFrame that will be read more than once, unless it is small."""
    return rows if is_small(rows) else stored(rows)
