"""Predicates on log rows. Nulls are common in the logs, so the docstrings note how they are handled."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.clocks import ColumnLike, column, day_of, start_of_day
from shelfwatch.vocabulary import EMPTY_STOCK_THRESHOLD, LEGACY_YEARS, SYSTEM_CREATORS


def holds(condition: ColumnLike) -> Column:
    """Return the condition with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def null_safe_not_in(value: ColumnLike, *excluded: str) -> Column:
    """Check whether the value is not in ``excluded``. Unlike ``NOT IN``, this is true for null."""
    return ~holds(column(value).isin(*excluded))


def in_date_range(
    timestamp: ColumnLike, first: date | None = None, last: date | None = None
) -> Column:
    """Check whether a timestamp falls between the dates ``first`` and ``last``, inclusive.

    At least one bound is required. The column is compared directly with literals to allow
    partition pruning.
    """
    timestamp = column(timestamp)
    if last is None:
        return timestamp >= start_of_day(first)
    within_upper_bound = timestamp < start_of_day(last + timedelta(days=1))
    return (
        within_upper_bound
        if first is None
        else (timestamp >= start_of_day(first)) & within_upper_bound
    )


def arrived_between(first: date | None = None, last: date | None = None) -> Column:
    """Check whether the row was ingested between the dates ``first`` and ``last``, inclusive."""
    return in_date_range("partition_time", first, last)


def is_legacy() -> Column:
    """Check whether the record predates the workflows; null if ``created_at`` is null."""
    return F.year(day_of("created_at")).between(*LEGACY_YEARS)


def created_between(first: date | None, last: date) -> Column:
    """Match non-legacy records created in the date range; a null ``created_at`` does not match."""
    return in_date_range("created_at", first, last) & ~is_legacy()


def by_staff() -> Column:
    """Match checks not created by a system user; a null creator counts as staff."""
    return null_safe_not_in("created_by", *SYSTEM_CREATORS)


def is_carted() -> Column:
    """Match check versions that add goods to a cart."""
    return F.expr("status = 'OPEN' AND quantity > 0")


def is_not_found() -> Column:
    """Match check versions that record the lot as not found on the shelf."""
    return F.expr("status = 'DONE' AND quantity = 0")


def is_actioned() -> Column:
    """Match check versions that record a completed action on the goods in the cart."""
    return F.expr("status = 'DONE' AND quantity > 0")


def in_stock(stock_level: ColumnLike) -> Column:
    """Check whether the stock level exceeds ``EMPTY_STOCK_THRESHOLD``; null if the level is null."""
    return column(stock_level) > EMPTY_STOCK_THRESHOLD
