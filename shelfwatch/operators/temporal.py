"""Temporal joins that avoid a per-key Cartesian product."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.clocks import (
    ColumnLike,
    column,
    seconds_since_origin,
    seconds_interval,
)
from shelfwatch.operators.groups import (
    GroupedRows,
    LastNonNull,
    Lag,
    PostTransform,
    RunningSum,
    unchanged,
)
from shelfwatch.operators.sets import union_by_name
from shelfwatch.operators.skew import HotKeys

_PROBE = "_probe"


def _pack_probes(
    probes: DataFrame, keys: Sequence[str], time_cols: Mapping[str, Column]
) -> DataFrame:
    """Pack the non-key probe columns into one struct, so that event rows stay narrow after the union."""
    payload = F.struct(*(name for name in probes.columns if name not in keys))
    return probes.select(
        *keys,
        *(time.alias(name) for name, time in time_cols.items()),
        payload.alias(_PROBE),
    )


def _unpack_probe_columns(probes: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name if name in keys else f"{_PROBE}.{name}" for name in probes.columns]


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    at: ColumnLike | Mapping[str, ColumnLike],
    event_time: str,
    values: Mapping[str, ColumnLike],
    ties: Sequence[ColumnLike] = (),
    forward: bool = False,
    strict: bool = False,
    hot: HotKeys | None = None,
    then: PostTransform = unchanged,
) -> DataFrame:
    """Join each probe row to the latest event with the same key at or before the probe's timestamp.

    Both sides are shuffled once and scanned in a single sorted pass, so the cost is linear in their
    sizes. Every probe row is kept. Null keys and null timestamps never match. Large ``events`` are read
    more than once, which is fine for a log; pass expensive ones through ``materialize_if_large`` first.

    Args:
        at: The probe timestamp, or a mapping of prefixes to timestamps. Each entry produces a set of
            prefixed columns in the same pass.
        values: The columns to add. Each comes from the latest event in which it is not null, so
            one pass can track several series. Wrap a value in a struct to match its nulls too.
        ties: Tie-breakers for events with the same timestamp. The last event in this order is matched.
        forward: Match the earliest event at or after the probe instead.
        strict: Exclude events at exactly the probe's timestamp.
        hot: The hot keys of either side. If provided, neither side is sampled.
        then: A per-key transformation applied to the result. Its windows shuffle only hot-key rows.
    """
    probe_times = at if isinstance(at, Mapping) else {"": at}
    time_structs = [
        F.struct(F.lit(i).alias("number"), column(time).alias("at"))
        for i, time in enumerate(probe_times.values())
    ]
    packed_df = _pack_probes(
        probes,
        keys,
        {"_asked": F.array(*time_structs) if len(probe_times) > 1 else time_structs[0]},
    )
    groups = GroupedRows.of_costly(
        packed_df, keys, hot, beside=[events.dropna(subset=[*keys, event_time])]
    )
    if len(probe_times) > 1:
        groups = groups.repeated("_asked", F.coalesce("_asked", F.array(F.lit(None))))

    is_event = F.col(_PROBE).isNull()
    time = F.coalesce(event_time, "_asked.at")
    order_by = [
        time.desc_nulls_first() if forward else time,
        is_event if strict else ~is_event,
        *ties,
    ]
    latest_values = {
        f"_latest_{name}": LastNonNull(F.when(is_event, column(value)))
        for name, value in values.items()
    }
    match_cols = {
        f"_{prefix}{name}": F.when(
            F.col("_asked.number") == i, F.col(f"_latest_{name}")
        )
        for i, prefix in enumerate(probe_times)
        for name in values
    }
    joined_probes = (
        groups.ordered(order_by)
        .scan(**latest_values)
        .where(~is_event)
        .with_columns(**match_cols)
    )

    def finalize_output(df: DataFrame) -> DataFrame:
        return then(
            df.selectExpr(
                *_unpack_probe_columns(probes, keys),
                *(f"{name} AS {name[1:]}" for name in match_cols),
            )
        )

    return (
        joined_probes.reunited([_PROBE, *match_cols], finalize_output)
        if len(probe_times) > 1
        else joined_probes.rows(finalize_output)
    )


def asof_balance(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    at: ColumnLike,
    entity: str,
    event_time: str,
    value: str,
    ties: Sequence[ColumnLike] = (),
    hot: HotKeys | None = None,
    hot_entities: HotKeys | None = None,
) -> DataFrame:
    """For each probe row, sum the latest value of every entity with the same key, as of the probe's timestamp.

    Each event is converted to a delta from its entity's previous event, so the running sum is the
    balance. Adds ``balance``, which ignores null values; ``entities``, the number of entities seen so far;
    and ``valued_entities``, the number whose latest value is not null. All are 0 before the first event.

    Args:
        ties: Tie-breakers for an entity's events with the same timestamp. The last event in this order is used.
        hot: The hot keys of either side, if known.
        hot_entities: The hot entity keys of ``events``, if known.
    """
    history_df = (
        GroupedRows.of(
            events.dropna(subset=[*keys, event_time]), [*keys, entity], hot_entities
        )
        .ordered([event_time, *ties])
        .scan(_before=Lag(F.struct(value)))
        .rows()
    )
    deltas_df = history_df.selectExpr(
        *keys,
        event_time,
        f"coalesce({value}, 0) - coalesce(_before.{value}, 0) AS balance",
        "int(_before IS NULL) AS entities",
        f"int({value} IS NOT NULL) - int(_before.{value} IS NOT NULL) AS valued_entities",
    )
    metric_cols = ["balance", "entities", "valued_entities"]
    is_probe = F.col(_PROBE).isNotNull()
    return (
        GroupedRows.of_costly(
            union_by_name(
                deltas_df, _pack_probes(probes, keys, {event_time: column(at)})
            ),
            keys,
            hot,
        )
        .ordered([event_time, is_probe])
        .scan(**{f"_{name}": RunningSum(name) for name in metric_cols})
        .rows()
        .where(is_probe)
        .selectExpr(
            *_unpack_probe_columns(probes, keys),
            *(f"coalesce(_{name}, 0) AS {name}" for name in metric_cols),
        )
    )


def time_range_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    left_time: str,
    right_time: str,
    within_seconds: int,
) -> DataFrame:
    """Inner-join rows with equal keys whose timestamps are less than ``within_seconds`` apart.

    A time bucket is added to the join key. Each left row is joined to two buckets, so a hot key
    is distributed across buckets and its rows are only compared with rows close in time.
    """
    tolerance = seconds_interval(within_seconds)
    lower_bound = F.col(left_time) - tolerance
    upper_bound = F.col(left_time) + tolerance

    def get_time_bucket(time: ColumnLike) -> Column:
        return F.floor(seconds_since_origin(time) / (2 * within_seconds))

    return (
        left.withColumn(
            "_cell",
            F.explode(
                F.array(get_time_bucket(lower_bound), get_time_bucket(upper_bound))
            ),
        )
        .join(right.withColumn("_cell", get_time_bucket(right_time)), [*keys, "_cell"])
        .where((F.col(right_time) > lower_bound) & (F.col(right_time) < upper_bound))
        .drop("_cell")
    )
