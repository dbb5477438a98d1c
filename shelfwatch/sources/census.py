"""Source fingerprints for change detection, small enough to store with every published result.

Logs are append-only, so the row count of an arrival day serves as that day's fingerprint. For a log
partitioned by country and arrival day, counting reads only Parquet footers and still detects a day
that is backfilled months later. Dimension tables have no change timestamp and are small,
so their rows are hashed.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.predicates import arrived_between
from shelfwatch.sources.schemas import LOG_TABLES

DayFingerprints = dict[str, str]
"""Maps arrival day to ``<row count>[:<checksum>]``. A dimension has one fingerprint, keyed by the empty string."""

_EVERY_COUNTRY = _NO_DAY = ""


def fingerprint_row_count(fingerprint: str | None) -> int:
    """Return the row count encoded in a fingerprint, or 0 if there is no fingerprint."""
    return int(fingerprint.partition(":")[0]) if fingerprint else 0


def find_appended_days(
    previous: Mapping[str, str], current: Mapping[str, str], open_from: date
) -> list[date] | None:
    """Return the days with appended rows, or ``None`` if rows may also have been updated or deleted.

    A checksum cannot distinguish an append from an update. With checksums, an existing day may therefore
    grow only if it was still being written, i.e. it is on or after ``open_from``.
    """
    changed_days = sorted(
        day
        for day in previous.keys() | current.keys()
        if previous.get(day) != current.get(day)
    )
    for day in previous.keys() & changed_days:
        fingerprint = current.get(day, "0")
        if fingerprint_row_count(fingerprint) <= fingerprint_row_count(
            previous[day]
        ) or (":" in fingerprint and day < open_from.isoformat()):
            return None
    return list(map(date.fromisoformat, changed_days))


class SourceFingerprints:
    """Lazily computes and caches table fingerprints, which ignore row order but are sensitive to duplicates.

    Args:
        get_table: Returns a source table by name.
        checksums: Also hash the rows of log tables.
    """

    def __init__(self, get_table: Callable[[str], DataFrame], checksums: bool = False):
        self._table_named = get_table
        self.checksums = checksums
        self._marks: dict[tuple[str, str], DayFingerprints] = {}
        self._taken_from: dict[str, date] = {}
        self._lock = Lock()

    def take(self, names: Iterable[str], first_day: date) -> None:
        """Collect a fingerprint per table, country and day in one job, reading logs from ``first_day`` onward."""
        with self._lock:
            uncached = [
                name
                for name in names
                if self._taken_from.get(name, date.max) > first_day
            ]
            if not uncached:
                return
            df = reduce(
                DataFrame.union, (self._counted(name, first_day) for name in uncached)
            )
            daily = df.groupBy("name", "country", "day").agg(
                F.expr("concat_ws(':', count(*), sum(hash)) AS mark")
            )
            by_day = F.expr(
                f"to_json(map_from_entries(collect_list((coalesce(string(day), '{_NO_DAY}'), mark))))"
            )
            for name, country, fingerprints_json in (
                daily.groupBy("name", "country").agg(by_day).collect()
            ):
                self._marks[name, country] = json.loads(fingerprints_json)
            self._taken_from |= {
                name: first_day if name in LOG_TABLES else date.min for name in uncached
            }

    def marks(self, name: str, country: str, first_day: date) -> DayFingerprints:
        """Return a table's fingerprints for one country."""
        self.take([name], first_day)
        fingerprints = self._marks.get((name, country)) or self._marks.get(
            (name, _EVERY_COUNTRY), {}
        )
        min_day = first_day.isoformat() if name in LOG_TABLES else _NO_DAY
        return {
            day: fingerprint
            for day, fingerprint in fingerprints.items()
            if day >= min_day
        }

    def _counted(self, name: str, first_day: date) -> DataFrame:
        df = self._table_named(name)
        is_log = name in LOG_TABLES
        country = (
            F.col("country_code")
            if "country_code" in df.columns
            else F.lit(_EVERY_COUNTRY)
        )
        checksum = (
            F.expr("xxhash64(to_json(struct(*)))")
            if self.checksums or not is_log
            else F.lit(None)
        )
        return (df.where(arrived_between(first_day)) if is_log else df).select(
            F.lit(name).alias("name"),
            country.alias("country"),
            (F.col("partition_time") if is_log else F.lit(None))
            .cast("date")
            .alias("day"),
            checksum.cast("decimal(28, 0)").alias("hash"),
        )
