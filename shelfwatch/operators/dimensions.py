"""Joins to the dimension tables: time zones, merchandise rules, closures and the calendar.

The time zone table has one row per country and is always broadcast. Other dimensions are broadcast if
their files are small; otherwise they use a shuffle join, and adaptive query execution handles skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.clocks import utc_to_local
from shelfwatch.functions.predicates import holds
from shelfwatch.operators.sizing import broadcast_if_small
from shelfwatch.operators.versions import get_latest_version
from shelfwatch.vocabulary import STORE_KEY

_RULE_ALIASES = {
    "country_code": "_country",
    "rule_id": "_rule",
    "store_no": "_store",
    "active_from": "_from",
    "active_to": "_to",
}
_RULE_MATCH_CONDITION = "country_code = _country AND rule_id = _rule AND created_at >= _from AND created_at <= _to"


def filter_supported_countries(rows: DataFrame, time_zones: DataFrame) -> DataFrame:
    """Keep rows whose country has a time zone."""
    return rows.join(F.broadcast(time_zones), "country_code", "left_semi")


def with_time_zone(rows: DataFrame, time_zones: DataFrame) -> DataFrame:
    """Add the country's ``time_zone``, dropping rows whose country has none."""
    return rows.join(F.broadcast(time_zones), "country_code")


def with_local_time(
    rows: DataFrame, time_zones: DataFrame, output_col: str = "local_at"
) -> DataFrame:
    """Add ``changed_at`` converted to local time, dropping rows whose country has no time zone."""
    return (
        with_time_zone(rows, time_zones)
        .withColumn(output_col, utc_to_local("changed_at", F.col("time_zone")))
        .drop("time_zone")
    )


def join_applicable_rules(
    rows: DataFrame, rules: DataFrame, columns: Sequence[str] = (), how: str = "inner"
) -> DataFrame:
    """Join each task version or report to the rules that were in effect when it was created.

    A rule matches a record with the same country and rule id if it is active, applies to that store
    or to all stores, and its validity period (inclusive) contains the record's creation time. A
    store-specific rule does not override a countrywide one: the record is joined to both.

    Each record is exploded into two rows, one with its store and one with a null store, so that the
    store can be part of the join key. This avoids comparing it with other stores' rules in any join type.

    Args:
        columns: SQL expressions over the rule row that are added to the result.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    active_rules = rules.where("is_active")

    def join_rules(
        records: DataFrame,
        candidate_rules: DataFrame,
        condition: str,
        join_type: str,
        *extra_exprs: str,
    ) -> DataFrame:
        aliased_rules = candidate_rules.selectExpr(
            *(f"{name} AS {alias}" for name, alias in _RULE_ALIASES.items()),
            *extra_exprs,
        )
        joined = records.join(
            broadcast_if_small(aliased_rules),
            F.expr(f"{_RULE_MATCH_CONDITION} AND {condition}"),
            join_type,
        )
        return joined.drop(*_RULE_ALIASES.values())

    countrywide_rules = active_rules.where("store_no IS NULL")
    if how == "left_anti":
        return join_rules(
            join_rules(rows, active_rules, "store_no = _store", how),
            countrywide_rules,
            "true",
            how,
        )
    exploded = rows.withColumn(
        "_asked", F.expr("explode(array_distinct(array(store_no, NULL)))")
    )
    joined = join_rules(
        exploded, active_rules, "_asked <=> _store", how, "true AS _covered", *columns
    )
    if how == "inner":
        return joined.drop("_asked", "_covered")
    # Avoid duplicates: drop the store-keyed fallback row if a countrywide match already represents the record.
    fallback_condition = "_asked IS NOT NULL"
    if how == "left":
        joined, fallback_condition = (
            joined.where("_covered OR _asked <=> store_no"),
            f"{fallback_condition} AND _covered IS NULL",
        )
    return join_rules(joined, countrywide_rules, fallback_condition, "left_anti").drop(
        "_asked", "_covered"
    )


def with_max_grace_days(
    rows: DataFrame, rules: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the maximum ``grace_days`` of the matching rules, or null if none match. Rows must be unique by ``keys``."""
    return get_latest_version(
        join_applicable_rules(rows, rules, ["grace_days"], "left"), keys, ["grace_days"]
    )


def on_open_days(rows: DataFrame, closures: DataFrame, day: str) -> DataFrame:
    """Drop rows whose store is closed on ``day``. Closures with null or reversed bounds are ignored."""
    aliased_closures = closures.selectExpr(
        "country_code AS _country",
        "store_no AS _store",
        "start_date AS _from",
        "end_date AS _to",
    )
    is_closed = F.expr(
        f"country_code = _country AND store_no = _store AND {day} >= _from AND {day} <= _to"
    )
    return rows.join(broadcast_if_small(aliased_closures), is_closed, "left_anti")


def with_closure_flag(rows: DataFrame, closures: DataFrame, day: str) -> DataFrame:
    """Add ``is_closed``, which is true on the rows that :func:`on_open_days` drops."""
    intervals = closures.groupBy(*STORE_KEY).agg(
        F.expr("collect_set(struct(start_date, end_date)) AS _spans")
    )
    is_closed = holds(
        F.expr(
            f"exists(_spans, span -> {day} >= span.start_date AND {day} <= span.end_date)"
        )
    )
    return (
        rows.join(broadcast_if_small(intervals), STORE_KEY, "left")
        .withColumn("is_closed", is_closed)
        .drop("_spans")
    )


def with_calendar_flag(rows: DataFrame, calendar: DataFrame, day: str) -> DataFrame:
    """Add ``in_calendar``, which is true if ``day`` is in the calendar. Assumes calendar dates are unique."""
    joined = rows.join(
        broadcast_if_small(calendar), F.expr(f"{day} = calendar_date"), "left"
    )
    return joined.withColumn("in_calendar", F.expr("calendar_date IS NOT NULL")).drop(
        "calendar_date"
    )


def filter_calendar_days(rows: DataFrame, calendar: DataFrame, day: str) -> DataFrame:
    """Keep rows whose ``day`` is in the calendar."""
    return rows.join(
        broadcast_if_small(calendar), F.expr(f"{day} = calendar_date"), "left_semi"
    )
