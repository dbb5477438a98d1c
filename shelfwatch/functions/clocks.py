"""Date and time arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert through the session time zone and
shift timestamps that fall into its daylight-saving gap. These helpers avoid that conversion, so
results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

_ORIGIN = "timestamp_ntz'0001-01-01 00:00:00'"
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
_EPOCH_OFFSET_SECONDS = (date(1970, 1, 1) - date.min).days * 86_400


def column(value: ColumnLike) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def day_of(timestamp: ColumnLike) -> Column:
    """Return the date of a timestamp, without time zone conversion."""
    return column(timestamp).cast("date")


def start_of_month(timestamp: ColumnLike) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(day_of(timestamp), "month")


def start_of_day(day: date | ColumnLike) -> Column:
    """Return the timestamp of midnight at the start of a day."""
    if isinstance(day, date):
        return F.expr(f"timestamp_ntz'{day.isoformat()} 00:00:00'")
    return column(day).cast("timestamp_ntz")


def seconds_interval(seconds: float) -> Column:
    """Return an interval literal for the given number of seconds."""
    return F.expr(f"interval '{seconds:.6f}' second")


def end_of_day(day: ColumnLike) -> Column:
    """Return the timestamp of the last microsecond of a day."""
    return start_of_day(day) + seconds_interval(86_399.999_999)


def seconds_since_origin(timestamp: ColumnLike) -> Column:
    """Return whole seconds since 0001-01-01; the result is never negative."""
    return (column(timestamp) - F.expr(_ORIGIN)).cast("long")


def microseconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.call_function(
        "div", column(end) - column(start), seconds_interval(0.000_001)
    )


def utc_to_local(utc_timestamp: ColumnLike, time_zone: Column) -> Column:
    """Convert a UTC timestamp to local time in ``time_zone``, truncated to seconds.

    ``convert_timezone`` would parse two zone names for every row, and is several times slower.
    """
    instant = F.timestamp_seconds(
        seconds_since_origin(utc_timestamp) - _EPOCH_OFFSET_SECONDS
    )
    return F.expr(_EPOCH) + F.unix_seconds(
        F.from_utc_timestamp(instant, time_zone)
    ).cast("interval second")


def to_local_date(utc_timestamp: ColumnLike) -> Column:
    """Convert a UTC timestamp to the local date in the row's ``time_zone``."""
    return day_of(utc_to_local(utc_timestamp, F.col("time_zone")))


def start_of_hour(timestamp: ColumnLike) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(day_of(timestamp)) + F.hour(timestamp).cast("interval hour")


def day_start_utc(day: ColumnLike, time_zone: str) -> Column:
    """Return the UTC timestamp one microsecond after the start of ``day`` in ``time_zone``."""
    return F.convert_timezone(
        F.lit(time_zone), F.lit("UTC"), start_of_day(day) + seconds_interval(0.000_001)
    )


def format_log_timestamp(timestamp: ColumnLike) -> Column:
    """Format a timestamp in the ISO 8601 format of the logs, such as ``2025-03-01T08:00:00.000Z``."""
    timestamp_str = column(timestamp).cast("string")
    millis = F.rpad(F.substring(timestamp_str, 21, 3), 3, "0")
    return F.format_string(
        "%sT%s.%sZ",
        F.substring(timestamp_str, 1, 10),
        F.substring(timestamp_str, 12, 8),
        millis,
    )


def greatest_or_null(left: ColumnLike, right: ColumnLike) -> Column:
    """Return the greater of two values. Unlike ``greatest``, return null if either is null."""
    left, right = column(left), column(right)
    return F.when(left >= right, left).when(left < right, right)


def date_range(first: ColumnLike, last: ColumnLike) -> Column:
    """Return an array of dates from ``first`` to ``last`` inclusive, or null if the range is empty."""
    first, last = column(first), column(last)
    return F.when(first <= last, F.sequence(first, last))
