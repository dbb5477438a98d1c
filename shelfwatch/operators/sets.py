"""Helpers for unioning DataFrames and comparing rows by hash to avoid shuffling full rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def row_hashes(columns: Sequence[str]) -> list[Column]:
    """Return two 64-bit hashes of ``columns`` for null-safe row comparison."""
    # xxhash64 skips nulls, so without null flags, moving a value into a null column could give the same hash.
    hash_inputs = [*columns, *map(F.isnull, columns)]
    return [
        F.xxhash64(F.lit(seed), *hash_inputs).alias(f"_digest_{seed}")
        for seed in range(2)
    ]
