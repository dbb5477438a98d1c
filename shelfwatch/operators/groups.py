"""Skew-tolerant window functions over groups of any size.

A Spark window processes each group in a single task. :class:`GroupedRows` does the same for non-hot
keys, with one shuffle shared by all subsequent windows. Rows with hot keys are handled separately:

* For ordered windows, they are range-partitioned into evenly sized *slices*, regardless of their
  distribution and even if they are all duplicates. Each slice is windowed independently, and a
  one-row summary per slice carries values across slice boundaries.
* For group-level aggregates, they are salted, aggregated per salt, and joined back on key and salt.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfwatch.functions.clocks import ColumnLike, column
from shelfwatch.operators.sets import union_by_name
from shelfwatch.operators.sizing import input_rows, materialize_if_large, spread
from shelfwatch.operators.skew import HotKeys, hot_key_condition, get_shuffle_partitions
from shelfwatch.sources.scratch import stored
from shelfwatch.vocabulary import order_by_selectivity

_ROW = "_row"
_GROUP = "_group"
_SLICE = "_slice"
_POSITION = "_position"

# Use several salts per partition to even out hash partitioning collisions.
_SALTS_PER_PARTITION = 8

# Each step reads the hot rows twice (once for only a few columns). After this many steps, checkpointing is cheaper.
_STEPS_PER_CHECKPOINT = 2

PostTransform = Callable[[DataFrame], DataFrame]
"""A follow-up transformation that never combines rows from different groups."""


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the input unchanged (the identity transform)."""
    return rows


@dataclass(frozen=True)
class WindowFunction(ABC):
    """A function of the rows preceding or following each row in an ordered group."""

    value: ColumnLike

    @abstractmethod
    def over(self, rows: WindowSpec) -> Column:
        """Evaluate the function over a single slice or a whole group."""

    @abstractmethod
    def summary(self, position: Column) -> Column:
        """Return the per-slice aggregate that other slices depend on."""

    @abstractmethod
    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute a slice's carry-over value from the summaries of the other slices."""

    @abstractmethod
    def merged(self, rows: WindowSpec, carry: Column) -> Column:
        """Combine the slice-local result with the carry-over value to get the group-level result."""


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


class RunningSum(WindowFunction):
    """The cumulative sum up to and including the current row; null until the first non-null value."""

    def over(self, rows):
        return F.sum(self.value).over(_cumulative_frame(rows))

    def summary(self, position):
        return F.sum(self.value)

    def carry(self, summary, summary_window):
        return F.sum(summary).over(_preceding_frame(summary_window))

    def merged(self, rows, carry):
        slice_sum = self.over(rows)
        return F.coalesce(slice_sum + carry, slice_sum, carry)


class LastNonNull(WindowFunction):
    """The last non-null value up to and including the current row (forward fill)."""

    def over(self, rows):
        return F.last(self.value, ignorenulls=True).over(_cumulative_frame(rows))

    def summary(self, position):
        return F.max_by(self.value, F.when(column(self.value).isNotNull(), position))

    def carry(self, summary, summary_window):
        return F.last(summary, ignorenulls=True).over(_preceding_frame(summary_window))

    def merged(self, rows, carry):
        return F.coalesce(self.over(rows), carry)


class Lag(WindowFunction):
    """The previous row's value; null for a group's first row."""

    def over(self, rows):
        return F.lag(self.value).over(rows)

    def summary(self, position):
        return F.max_by(self.value, position)

    def carry(self, summary, summary_window):
        return F.lag(summary).over(summary_window)

    def merged(self, rows, carry):
        return F.when(F.lag(_POSITION).over(rows).isNull(), carry).otherwise(
            self.over(rows)
        )


class Lead(WindowFunction):
    """The next row's value; null for a group's last row."""

    def over(self, rows):
        return F.lead(self.value).over(rows)

    def summary(self, position):
        return F.min_by(self.value, position)

    def carry(self, summary, summary_window):
        return F.lead(summary).over(summary_window)

    def merged(self, rows, carry):
        return F.when(F.lead(_POSITION).over(rows).isNull(), carry).otherwise(
            self.over(rows)
        )


@dataclass(frozen=True)
class GroupExtremum(ABC):
    """A group-level minimum or maximum, added to every row of the group."""

    value: ColumnLike

    @staticmethod
    @abstractmethod
    def of(values: ColumnLike) -> Column:
        """Return the aggregate expression. Reapplying it to partial aggregates must give the same result."""


class GroupMin(GroupExtremum):
    """The minimum non-null value in the group."""

    of = staticmethod(F.min)


class GroupMax(GroupExtremum):
    """The maximum non-null value in the group."""

    of = staticmethod(F.max)


@dataclass(frozen=True)
class GroupedRows:
    """Rows grouped by ``keys``, with null treated as a regular key value.

    Example::

        GroupedRows.of(events, ITEM).ordered(["booked_at"]).scan(until=Lead("booked_at")).rows()
    """

    keys: list[str]
    ordinary: DataFrame
    hot: DataFrame | None
    window: WindowSpec | None = None
    unstored_steps: int = 0

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        hot: HotKeys | None = None,
        expected_rows: int = 0,
    ) -> GroupedRows:
        """Group a DataFrame that is cheap to read more than once, such as a source log.

        Triggers a job to detect hot keys, unless the input is small or ``hot`` is provided.
        If given, ``expected_rows`` is used to choose a sufficient number of partitions.
        """
        keys = order_by_selectivity(keys)
        is_hot = hot_key_condition(rows, keys, hot)
        if is_hot is None:
            return cls(keys, spread(rows, keys, expected_rows), None)
        return cls(
            keys,
            spread(rows.where(~is_hot), keys, expected_rows),
            _with_row_id(rows.where(is_hot)),
        )

    @classmethod
    def of_costly(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        hot: HotKeys | None = None,
        beside: Sequence[DataFrame] = (),
    ) -> GroupedRows:
        """Group the union of ``rows``, which must be computed only once, and the cheap DataFrames in ``beside``.

        If ``hot`` is provided and contains no keys, nothing is materialized. If it contains any, the
        expensive rows and the hot-key rows of the cheap inputs are materialized in a single table.
        """
        is_hot = hot and hot.test(keys)
        if is_hot is None:
            combined_df = union_by_name(
                *beside, rows if hot else materialize_if_large(rows)
            )
            return cls.of(combined_df, keys, hot, input_rows(combined_df))
        cheap_dfs = (df.withColumn("_costly", F.lit(False)) for df in beside)
        combined_df = union_by_name(
            *cheap_dfs, rows.withColumn("_costly", F.lit(True))
        ).withColumn("_hot", is_hot)
        materialized_df = _with_row_id(combined_df.where("_costly OR _hot"))
        keys = order_by_selectivity(keys)
        ordinary_df = materialized_df.where("NOT _hot").drop(_ROW)
        if beside:
            ordinary_df = ordinary_df.union(
                combined_df.where("NOT _costly AND NOT _hot")
            )
        flag_cols = ("_costly", "_hot")
        row_count = sum(map(input_rows, [materialized_df, *beside]))
        return cls(
            keys,
            spread(ordinary_df.drop(*flag_cols), keys, row_count),
            materialized_df.where("_hot").drop(*flag_cols),
        )

    def rows(self, then: PostTransform = unchanged) -> DataFrame:
        """Return all rows as one DataFrame, including any added columns.

        Args:
            then: Transformation applied separately to non-hot and hot rows. Windows over subgroups then
                shuffle only the hot rows; applied after the union, they would shuffle every row.
        """
        if self.hot is None:
            return then(self.ordinary)
        return then(self.ordinary).unionByName(
            then(self.hot.drop(_ROW, _GROUP, _SLICE, _POSITION))
        )

    def with_columns(self, **columns: Column) -> GroupedRows:
        """Add or replace columns using row-level expressions."""
        return self._each(lambda rows: rows.withColumns(columns))

    def where(self, condition: Column) -> GroupedRows:
        """Filter rows by ``condition``."""
        return self._each(lambda rows: rows.where(condition))

    def repeated(self, name: str, array_col: Column) -> GroupedRows:
        """Explode an array into the column ``name``, one row per element. :meth:`reunited` reverses this."""
        with_row_ids = replace(
            self,
            ordinary=self.ordinary.withColumn(_ROW, F.monotonically_increasing_id()),
        )
        return with_row_ids._each(
            lambda rows: rows.withColumn(name, F.explode(array_col))
        )

    def reunited(
        self, columns: Sequence[str], then: PostTransform = unchanged
    ) -> DataFrame:
        """Collapse :meth:`repeated` rows to one per original row, with its keys and a non-null value per column."""
        agg_exprs = [F.first(name, ignorenulls=True).alias(name) for name in columns]
        return self._each(
            lambda rows: rows.groupBy(_ROW, *self.keys).agg(*agg_exprs).drop(_ROW)
        ).rows(then)

    def ordered(
        self, order_by: Sequence[ColumnLike], subgroup_keys: Sequence[str] = ()
    ) -> GroupedRows:
        """Sort each group for subsequent scans. All scans see tied rows in the same order.

        Args:
            subgroup_keys: Additional partition columns for these scans.
        """
        keys = [*self.keys, *subgroup_keys]
        hot_df = (
            None if self.hot is None else _assign_range_slices(self.hot, keys, order_by)
        )
        return replace(
            self,
            hot=hot_df,
            unstored_steps=0,
            window=Window.partitionBy(*keys).orderBy(*order_by),
        )

    def scan(self, **window_funcs: WindowFunction) -> GroupedRows:
        """Evaluate ``window_funcs`` over each :meth:`ordered` group and add the results as new columns."""
        if self.window is None:
            raise ValueError("groups must be ordered before they are scanned")
        ordinary_df = self.ordinary.withColumns(
            {name: func.over(self.window) for name, func in window_funcs.items()}
        )
        return self._after_two_passes(
            ordinary_df, lambda hot_df: _scan_slices(hot_df, window_funcs)
        )

    def share(
        self, subgroup_keys: Sequence[str] = (), **aggregates: GroupExtremum
    ) -> GroupedRows:
        """Add the group-level ``aggregates`` to every row as new columns.

        Args:
            subgroup_keys: Additional partition columns for these aggregates.
        """
        keys = [*self.keys, *subgroup_keys]
        window = Window.partitionBy(*keys)
        ordinary_df = self.ordinary.withColumns(
            {name: agg.of(agg.value).over(window) for name, agg in aggregates.items()}
        )
        return self._after_two_passes(
            ordinary_df,
            lambda hot_df: _salted_group_aggregate(hot_df, keys, aggregates),
        )

    def _after_two_passes(
        self, ordinary_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> GroupedRows:
        """Apply a transformation that reads the hot rows twice, checkpointing them periodically."""
        prior_steps = self.unstored_steps % _STEPS_PER_CHECKPOINT
        hot_df = (
            None
            if self.hot is None
            else transform(
                self.hot if prior_steps == self.unstored_steps else stored(self.hot)
            )
        )
        return replace(
            self, ordinary=ordinary_df, hot=hot_df, unstored_steps=prior_steps + 1
        )

    def _each(self, transform: Callable[[DataFrame], DataFrame]) -> GroupedRows:
        return replace(
            self,
            ordinary=transform(self.ordinary),
            hot=None if self.hot is None else transform(self.hot),
        )


def _with_row_id(rows: DataFrame) -> DataFrame:
    """Add a unique row ID to distinguish duplicates, and materialize it so it is stable across task retries."""
    return stored(rows.withColumn(_ROW, F.monotonically_increasing_id()))


def _assign_range_slices(
    rows: DataFrame, keys: list[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Range-partition rows into even slices. The boundaries are sampled, so materialize to keep them stable."""
    total_order = [*keys, *order_by, _ROW]
    partitioned_df = rows.drop(_GROUP).repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *total_order
    )
    slice_cols = {
        _SLICE: F.spark_partition_id(),
        _POSITION: F.monotonically_increasing_id(),
    }
    return stored(
        partitioned_df.sortWithinPartitions(*total_order).withColumns(slice_cols)
    ).withColumn(_GROUP, F.struct(*keys))


def _scan_slices(
    sliced_df: DataFrame, window_funcs: dict[str, WindowFunction]
) -> DataFrame:
    summary_df = sliced_df.groupBy(_GROUP, _SLICE).agg(
        *(
            func.summary(F.col(_POSITION)).alias(name)
            for name, func in window_funcs.items()
        )
    )
    group_window = Window.partitionBy(_GROUP)
    carry_cols = {name: f"_carried_{name}" for name in window_funcs}
    # Only a slice's first and last groups can span other slices, so at most two rows per slice are broadcast.
    carry_df = (
        summary_df.withColumns(
            {
                carry_cols[name]: func.carry(F.col(name), group_window.orderBy(_SLICE))
                for name, func in window_funcs.items()
            }
        )
        .withColumn("_slices", F.count("*").over(group_window))
        .where("_slices > 1")
        .select(_GROUP, _SLICE, *carry_cols.values())
    )
    slice_window = Window.partitionBy(_SLICE, _GROUP).orderBy(_POSITION)
    return (
        sliced_df.repartitionById(
            get_shuffle_partitions(sliced_df.sparkSession), F.col(_SLICE)
        )
        .join(F.broadcast(carry_df), [_GROUP, _SLICE], "left")
        .withColumns(
            {
                name: func.merged(slice_window, F.col(carry_cols[name]))
                for name, func in window_funcs.items()
            }
        )
        .drop(*carry_cols.values())
    )


def _salted_group_aggregate(
    rows: DataFrame, keys: list[str], aggregates: dict[str, GroupExtremum]
) -> DataFrame:
    salt = F.pmod(
        F.xxhash64(_ROW),
        F.lit(_SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)),
    )
    salted_df = rows.withColumns({"_key": F.struct(*keys), "_salt": salt})
    partial_agg_df = salted_df.groupBy("_key", "_salt").agg(
        *(agg.of(agg.value).alias(name) for name, agg in aggregates.items())
    )
    final_agg_df = partial_agg_df.withColumns(
        {
            name: agg.of(name).over(Window.partitionBy("_key"))
            for name, agg in aggregates.items()
        }
    )
    return salted_df.join(final_agg_df, ["_key", "_salt"]).drop("_key", "_salt")
