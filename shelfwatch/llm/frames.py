"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from contextlib import AbstractContextManager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.session import default_setting
from shelfwatch.sources.scratch import stored, materialize_result

INPUT = "input_row"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which executors delete shuffle files as soon as their query finishes."""
    return default_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and delete the shuffle files used to compute it."""
    with eager_shuffle_cleanup(df.sparkSession):
        return stored(df)


def checkpoint_with_cleanup(
    spark: SparkSession, compute_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``compute_fn`` and delete its intermediate checkpoints."""
    with eager_shuffle_cleanup(spark):
        return materialize_result(compute_fn)


def fold(num_folds: int) -> Column:
    """Assign each document to a deterministic fold using the CRC32 of ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct expression into top-level columns, replacing any with the same names.

    The struct is wrapped in ``explode`` so that a downstream filter cannot cause it to be evaluated twice.
    """
    temp_col = "_" * (1 + max(map(len, df.columns)))
    with_struct = df.withColumn(temp_col, F.explode(F.array(struct_col)))
    return (
        with_struct.drop(*with_struct.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def packed(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Select ``cols`` plus the input row, nested in a struct to avoid name collisions with intermediate columns."""
    return df.select(F.struct("*").alias(INPUT), *cols)


def unpacked(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the input columns nested by :func:`packed` and append ``result_cols``."""
    input_cols = [
        name
        for name in df.schema[INPUT].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col(INPUT)[name].alias(name) for name in input_cols), *result_cols
    )
