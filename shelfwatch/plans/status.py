"""Read-only report of why published tables are stale and how an update would refresh them.

The report is derived from table commits and the source census. Both have at most one entry per
country, source and day, and for partitioned logs the census reads only Parquet footers.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfwatch.config import Run
from shelfwatch.plans.incremental import restatements
from shelfwatch.plans.warehouse import (
    OPERATIONS,
    STAGES,
    Stage,
    StaleStageError,
    Warehouse,
)
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.census import DayFingerprints, fingerprint_row_count

_SCHEMA = (
    "stage string, country_code string, remedy string, cause string, source string,"
    " arrival_days long, log_rows long, first_arrival date, last_arrival date"
)


class StalenessFinding(NamedTuple):
    """One cause of staleness. For a log, includes the count and range of the affected arrival days."""

    cause: str
    source: str | None = None
    arrival_days: int | None = None
    log_rows: int | None = None
    first_arrival: date | None = None
    last_arrival: date | None = None


def find_log_staleness(
    log: str, recorded: DayFingerprints, current: DayFingerprints, first_day: date
) -> Iterator[StalenessFinding]:
    """Compare daily fingerprints from ``first_day`` on, yielding findings for new rows, lost rows and checksum mismatches."""
    row_deltas = {
        date.fromisoformat(day): fingerprint_row_count(current.get(day))
        - fingerprint_row_count(recorded.get(day))
        for day in recorded.keys() | current.keys()
        if day >= first_day.isoformat() and recorded.get(day) != current.get(day)
    }
    for cause, sign in (("new_rows", 1), ("lost_rows", -1), ("other_checksum", 0)):
        if days := [
            day
            for day, delta in row_deltas.items()
            if (delta > 0) - (delta < 0) == sign
        ]:
            yield StalenessFinding(
                cause,
                log,
                len(days),
                sign * sum(map(row_deltas.get, days)) or None,
                min(days),
                max(days),
            )


def _find_stage_staleness(
    published: Mapping | None,
    expected: Mapping | None,
    stale_inputs: set[str],
    run: Run,
) -> Iterator[StalenessFinding]:
    if published is None or expected is None:
        yield StalenessFinding("unpublished" if published is None else "unserved")
        return
    if published["run"] != expected["run"]:
        yield StalenessFinding("other_run")
    for name, commit in expected["inputs"].items():
        if name in stale_inputs or published["inputs"].get(name) != commit:
            yield StalenessFinding("upstream", name)
    for name, fingerprints in expected["dimensions"].items():
        if published.get("dimensions", {}).get(name) != fingerprints:
            yield StalenessFinding("changed_dimension", name)
    for log, fingerprints in expected["arrivals"].items():
        yield from find_log_staleness(
            log, published.get("arrivals", {}).get(log, {}), fingerprints, run.first_day
        )


def _get_incremental_countries(
    sources: Sources, warehouse: Warehouse, run: Run
) -> set[str] | None:
    """Return the countries that do not need a full rebuild, or ``None`` if an incremental update cannot run."""
    if not warehouse.table(OPERATIONS).current().number:
        return None
    try:
        return {
            country
            for restatement in restatements(sources, warehouse, run)
            for country in restatement.run.countries
        }
    except StaleStageError:
        return None


def status(sources: Sources, warehouse: Warehouse, run: Run) -> DataFrame:
    """Return one row per stage, country and cause of staleness for ``run``; empty if all tables are current.

    ``cause`` is ``unpublished``, ``unserved``, ``other_run`` (a different date or window), or one that also sets
    ``source``: ``upstream``, ``changed_dimension``, ``new_rows``, ``lost_rows`` or ``other_checksum``.
    ``remedy`` is what an update would do: ``restate`` the affected lots or ``rebuild`` the country. It is
    ``nightly`` if no update can run because the fact is missing or was built by a later run or with other settings.
    """
    sources.verify(OPERATIONS.rests_on)
    incremental_countries = _get_incremental_countries(sources, warehouse, run)
    rows = []
    stale_by_stage: dict[Stage, set[str]] = {}
    for stage in STAGES:
        published = warehouse.records(stage)
        expected = warehouse.due_records(stage, sources, run)
        stale_by_stage[stage] = warehouse.stale_countries(stage, sources, run).union(
            *map(stale_by_stage.get, stage.upstream)
        )
        for country in sorted(
            stale_by_stage[stage] & (published.keys() | expected.keys())
        ):
            remedy = (
                "nightly"
                if incremental_countries is None
                else "restate" if country in incremental_countries else "rebuild"
            )
            stale_inputs = {
                upstream.name
                for upstream in stage.upstream
                if country in stale_by_stage[upstream]
            }
            findings = _find_stage_staleness(
                published.get(country), expected.get(country), stale_inputs, run
            )
            rows += [(stage.name, country, remedy, *finding) for finding in findings]
    return sources.spark.createDataFrame(rows, _SCHEMA)
