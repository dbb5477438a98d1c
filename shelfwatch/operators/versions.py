"""Deduplicate a change log to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.clocks import ColumnLike
from shelfwatch.vocabulary import order_by_selectivity

# Versions are ordered by change time, then ingestion time. Versions that tie on both are duplicates.
VERSION_ORDER = ("changed_at", "ingested_at")

# For a task's final state, a deletion takes precedence over an update with the same timestamp.
STATE_ORDER = ("changed_at", "is_deleted", "ingested_at")

# Among stock events with the same booking time, the one with the highest sequence number is the correction.
BOOKING_ORDER = ("booked_at", "sequence_no")


def get_first_version(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike] = VERSION_ORDER
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``.

    Spark applies the row number filter both before and after the shuffle. Each task therefore
    shuffles at most one row per key, however many versions or duplicates the key has.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*order_by_selectivity(keys)).orderBy(*order_by)
    )
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def get_first_in_group(
    df: DataFrame,
    group_keys: Sequence[str],
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
) -> DataFrame:
    """Return the first row per ``group_keys`` and ``keys``, sorted by ``order_by``. Group sizes must be bounded.

    Unlike :func:`get_first_version`, this shuffles by ``group_keys`` only. A group's rows stay co-located,
    so their shared values compress well in downstream shuffles and files.
    """
    key = F.struct(*keys)
    is_duplicate = (
        F.lag(key)
        .over(
            Window.partitionBy(*order_by_selectivity(group_keys)).orderBy(
                *keys, *order_by
            )
        )
        .eqNullSafe(key)
    )
    return (
        df.withColumn("_repeats", is_duplicate).where("NOT _repeats").drop("_repeats")
    )


def get_latest_version(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Return the last row per key, sorted by ``order_by`` ascending with nulls first."""
    return get_first_version(df, keys, [F.desc_nulls_last(name) for name in order_by])
