"""Helpers for running NumPy code on executors over size-bounded Arrow slices."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwatch.llm.frames import with_struct_fields
from shelfwatch.operators.skew import get_shuffle_partitions
from shelfwatch.session import is_local

# Small enough that arrays derived from a slice fit in the CPU cache.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * SLICE_BYTES

ColumnDict = dict[str, object]
BatchIterator = Iterator[pa.RecordBatch]


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH`` in local mode. On a cluster it is already installed."""
    sc = spark.sparkContext
    repo_root = str(Path(__file__).resolve().parents[2])
    python_paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if is_local(spark) and repo_root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*python_paths, repo_root])
        )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. The JVM and Python each buffer several batches off-heap.

    Spark reads the setting at execution time, not when the query is built, so it is left set on the session.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def _resolve_output_schema(
    df: DataFrame, schema: str | StructType
) -> tuple[StructType, pa.Schema]:
    _add_package_to_worker_path(df.sparkSession)
    _limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark_schema, to_arrow_schema(spark_schema)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> BatchIterator:
    """Split batches on row boundaries into slices with about ``SLICE_BYTES`` of string and binary data."""
    for batch in batches:
        row_sizes = np.full(batch.num_rows, SLICE_BYTES // SLICE_ROWS)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(np.cumsum(row_sizes) // SLICE_BYTES, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def map_slices(
    df: DataFrame,
    func: Callable[[BatchIterator], Iterator[ColumnDict]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to the slices of each partition. It yields column dicts with any number of rows."""
    (spark_schema, arrow_schema), column_names = (
        _resolve_output_schema(df, schema),
        df.columns,
    )

    def process_partition(batches: BatchIterator) -> BatchIterator:
        for columns in func(
            slice_batches(batch.rename_columns(column_names) for batch in batches)
        ):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    # Use positional column names because mapInArrow cannot resolve names that contain dots.
    return df.toDF(*map(str, range(len(column_names)))).mapInArrow(
        process_partition, spark_schema
    )


def repartition_by_index(df: DataFrame, index: Column, num_indices: int) -> DataFrame:
    """Repartition by an index below ``num_indices``. Unlike hash partitioning, this always spreads indices evenly."""
    spark = df.sparkSession
    num_partitions = min(
        num_indices,
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
    )
    return df.repartitionById(num_partitions, F.pmod(index, num_partitions).cast("int"))


def align_batches_to_groups(
    batches: BatchIterator, key: str, min_slices: int = 1
) -> BatchIterator:
    """Rebatch slices sorted by ``key`` so that no group spans multiple batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_start = np.searchsorted(keys, keys[-1])
        if len(buffer) + 1 >= min_slices and (
            last_start or (buffer and buffer[-1][key][-1].as_py() != keys[0])
        ):
            aligned = pa.concat_batches([*buffer, batch.slice(0, last_start)])
            buffer = []
            batch = batch.slice(last_start)
            yield aligned
        buffer.append(batch)
    if buffer:
        aligned, buffer = pa.concat_batches(buffer), []
        yield aligned


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, list[slice]], ColumnDict],
    schema: str,
    min_slices: int = 1,
    shuffle: bool = True,
) -> DataFrame:
    """Shuffle by a numeric key, then call ``func`` with batches of complete groups and each group's row range.

    For millions of small groups this is far cheaper than one call per group. Callers must bound the group size.

    Args:
        min_slices: Number of slices to buffer per call. Increase it if ``func`` has a high fixed overhead.
        shuffle: Set to False if each group is already contained in a single partition.
    """

    def process_partition(batches: BatchIterator) -> Iterator[ColumnDict]:
        for batch in align_batches_to_groups(batches, key, min_slices):
            starts = np.unique(batch[key].to_numpy(), return_index=True)[1].tolist()
            yield func(batch, list(map(slice, starts, [*starts[1:], batch.num_rows])))

    return map_slices(
        (df.repartition(key) if shuffle else df).sortWithinPartitions(key),
        process_partition,
        schema,
    )


def with_batch_columns(
    df: DataFrame,
    input_cols: Iterable[Column | str],
    func: Callable[[pa.RecordBatch], ColumnDict],
    schema: str,
) -> DataFrame:
    """Add the columns that ``func`` computes from each slice of ``input_cols``. Other columns stay in the JVM."""
    spark_schema, arrow_schema = _resolve_output_schema(df, schema)

    @F.arrow_udf(spark_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(map(pa.RecordBatch.from_struct_array, batches)):
            yield pa.RecordBatch.from_pydict(
                func(batch), arrow_schema
            ).to_struct_array()

    return with_struct_fields(df, compute_columns(F.struct(*input_cols)))
