"""Hot key detection and skew-aware joins.

Whether a key is hot only determines which of two equivalent plans processes its rows, never the result.
Hot keys can therefore be estimated from a sample, and those of a log can be reused for data derived from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators.sizing import is_small

HOT_ROWS_SETTING = "spark.shelfwatch.hotKeyRows"
DEFAULT_HOT_ROWS = 50_000

_MIN_SAMPLES_PER_HOT_KEY = 100
_SCOPE = "_scope"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """The key values of ``columns`` that have too many rows for one task, stored as ``hashes``."""

    columns: tuple[str, ...]
    hashes: frozenset[int] = frozenset()

    def __or__(self, other: HotKeys) -> HotKeys:
        if other.columns != self.columns:
            raise ValueError(
                f"hot keys of {self.columns} and of {other.columns} cannot be united"
            )
        return HotKeys(self.columns, self.hashes | other.hashes)

    def test(self, keys: Sequence[str]) -> Column | None:
        """Return a predicate matching hot keys, or ``None`` if there are none. It must not split a group of ``keys``."""
        if not {name.split(".")[0] for name in self.columns} <= set(keys):
            raise ValueError(
                f"hot keys of {self.columns} would divide the groups of {tuple(keys)}"
            )
        return (
            F.xxhash64(*self.columns).isin(sorted(self.hashes)) if self.hashes else None
        )


def sample_hot_keys(
    rows: DataFrame, groupings: Sequence[Sequence[str]]
) -> list[HotKeys]:
    """Detect the hot keys of several groupings in one pass over a sample. Small inputs have no hot keys.

    A key is hot if it has at least ``spark.shelfwatch.hotKeyRows`` rows and would fill half of an
    average shuffle partition. This limits them to two per partition, and only their hashes are collected.
    """
    if is_small(rows):
        return [HotKeys(tuple(keys)) for keys in groupings]
    spark = rows.sparkSession
    min_rows = int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    max_hot_keys = 2 * get_shuffle_partitions(spark) * len(groupings)
    fraction = min(1.0, _MIN_SAMPLES_PER_HOT_KEY / min_rows)

    sample_df = rows.select(*sorted(set().union(*groupings))).sample(fraction, seed=0)
    key_hashes_df = sample_df.select(
        F.posexplode(F.array(*(F.xxhash64(*keys) for keys in groupings))).alias(
            "number", "key"
        )
    )
    key_counts_df = key_hashes_df.groupBy("number", "key").count()
    skew_threshold = key_counts_df.agg(F.sum("count") / max_hot_keys).scalar()
    hot_key_counts = key_counts_df.where(
        F.col("count") >= F.greatest(skew_threshold, F.lit(min_rows * fraction))
    ).collect()
    return [
        HotKeys(
            tuple(keys), frozenset(row.key for row in hot_key_counts if row.number == i)
        )
        for i, keys in enumerate(groupings)
    ]


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect the hot keys of a single grouping."""
    return sample_hot_keys(rows, [keys])[0]


def hot_key_condition(
    rows: DataFrame, keys: Sequence[str], hot: HotKeys | None = None
) -> Column | None:
    """Return a predicate matching hot keys, or ``None`` if there are none. Samples ``rows`` unless ``hot`` is given."""
    return (hot or find_hot_keys(rows, keys)).test(keys)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` of any size that has at most one row per join key.

    A small table is broadcast, unless automatic broadcast joins are disabled. Otherwise, the table's
    rows for hot keys (one per key) are broadcast, so the matching input rows are not shuffled.
    Adaptive query execution would not split this skewed join when one side is aggregated on the same keys.
    Large inputs are read more than once, so pass expensive ones through ``materialize_if_large`` first.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        hot: The hot keys of ``rows``, if known. The table must have few rows per hot key.
    """
    keys, left_types, right_types = list(keys), dict(rows.dtypes), dict(table.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(
            f"{keys} must have the same types on both sides, or equal keys would hash differently"
        )
    if is_small(table) and not rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-"):
        return rows.join(F.broadcast(table), keys, how)
    is_hot = hot_key_condition(rows, keys, hot)
    if is_hot is None:
        return rows.join(table, keys, how)
    hot_joined_df = rows.where(is_hot).join(F.broadcast(table.where(is_hot)), keys, how)
    return rows.where(~is_hot).join(table, keys, how).unionByName(hot_joined_df)


def filter_by_scope(
    rows: DataFrame,
    scope: DataFrame,
    inside: bool = True,
    hot: HotKeys | None = None,
    as_given: bool = False,
) -> DataFrame:
    """Keep rows with a null-safe match among the distinct ``scope`` rows, or without one if ``inside`` is false.

    Args:
        as_given: With ``inside``, use an inner join so that only the columns of ``rows`` are shuffled.
            Otherwise Spark pushes the semi join down as far as it can and shuffles all upstream data.
    """
    join_key = F.struct(*scope.columns).alias(_SCOPE)
    how = ("inner" if as_given else "left_semi") if inside else "left_anti"
    nested_hot_keys = hot and HotKeys(
        tuple(f"{_SCOPE}.{name}" for name in hot.columns), hot.hashes
    )
    return lookup(
        rows.select("*", join_key),
        scope.select(join_key),
        [_SCOPE],
        how,
        nested_hot_keys,
    ).drop(_SCOPE)
