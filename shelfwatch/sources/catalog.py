"""Access to the source tables in an input directory or catalog database."""

from __future__ import annotations

import copy
from collections.abc import Iterable
from datetime import date
from functools import cached_property, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwatch.functions.predicates import arrived_between
from shelfwatch.session import run_concurrently
from shelfwatch.sources.census import SourceFingerprints
from shelfwatch.sources.files import limit_listing_parallelism
from shelfwatch.sources.profile import SkewProfile
from shelfwatch.sources.schemas import (
    LOG_TABLES,
    PARSED_COLUMN_TYPES,
    SCHEMAS,
    SchemaError,
    find_schema_mismatches,
)

_CATALOG_PREFIX = "catalog:"
_VIEWS = {
    "task_versions": "tasks",
    "check_versions": "checks",
    "missing_reports": "reports",
    "action_results": "results",
    "stock_events": "stock",
    "articles": "articles",
    "merchandise_rules": "rules",
    "country_zones": "zones",
    "calendar_days": "calendar",
    "departments": "departments",
    "store_labels": "store_labels",
    "store_closures": "closures",
}


def parse_temporal_columns(df: DataFrame) -> DataFrame:
    """Cast a log's date and timestamp strings to their temporal types. Also supports streaming DataFrames."""
    return df.selectExpr(
        *(
            (
                f"CAST({name} AS {PARSED_COLUMN_TYPES[name]}) AS {name}"
                if name in PARSED_COLUMN_TYPES
                else name
            )
            for name in df.columns
        )
    )


def _typed_table_property(name: str) -> cached_property:
    return cached_property(lambda sources: parse_temporal_columns(sources.raw(name)))


class Sources:
    """Lazy, typed views of the tables ``<folder>/<name>.parquet``.

    A table may be a single file or a directory. Logs partitioned by ``country_code`` and
    ``partition_time`` are pruned to the countries and days that a job requests. All countries
    are processed in one query plan, with the country included in every key.

    Args:
        folder: The input directory, or ``catalog:<database>`` for tables in Spark's catalog.
        countries: Read only these countries.
        arrived_through: Read the logs as of the end of this day.
        checksums: Detect log changes by checksum instead of row count alone. This requires a full
            scan, and is needed only if rows can be updated after they arrive.
    """

    tasks = _typed_table_property("task_versions")
    checks = _typed_table_property("check_versions")
    reports = _typed_table_property("missing_reports")
    results = _typed_table_property("action_results")
    stock = _typed_table_property("stock_events")
    articles = _typed_table_property("articles")
    rules = _typed_table_property("merchandise_rules")
    zones = _typed_table_property("country_zones")
    calendar = _typed_table_property("calendar_days")
    departments = _typed_table_property("departments")
    store_labels = _typed_table_property("store_labels")
    closures = _typed_table_property("store_closures")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        countries: Iterable[str] | None = None,
        arrived_through: date | None = None,
        checksums: bool = False,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.countries = None if countries is None else list(countries)
        self.arrived_through = arrived_through
        self.census = SourceFingerprints(self.table, checksums)
        self.profile = SkewProfile(partial(getattr, self))

    def table(self, name: str) -> DataFrame:
        """Return the typed view of the named table."""
        return getattr(self, _VIEWS[name])

    def _open(self, name: str, schema: StructType | None = None) -> DataFrame:
        if self.folder.startswith(_CATALOG_PREFIX):
            df = self.spark.table(f"{self.folder.removeprefix(_CATALOG_PREFIX)}.{name}")
        else:
            with limit_listing_parallelism(self.spark):
                df = self.spark.read.load(
                    f"{self.folder}/{name}.parquet", "parquet", schema
                )
        return df if schema is None else df.selectExpr(*schema.names)

    def in_countries(self, df: DataFrame) -> DataFrame:
        """Filter to the selected countries if ``df`` has a ``country_code`` column."""
        if self.countries is None or "country_code" not in df.columns:
            return df
        return df.where(F.col("country_code").isin(self.countries))

    def raw(self, name: str) -> DataFrame:
        """Read a table with its declared schema, leaving date and timestamp strings unparsed."""
        df = self.in_countries(self._open(name, SCHEMAS[name]))
        if self.arrived_through is not None and name in LOG_TABLES:
            df = df.where(arrived_between(last=self.arrived_through))
        return df

    @cached_property
    def served_countries(self) -> list[str]:
        """The sorted country codes in the time zone table, which has one row per country."""
        return sorted(
            row.country_code for row in self.zones.select("country_code").collect()
        )

    def replacing(self, **views: DataFrame) -> Sources:
        """Return a copy with the named views, such as ``tasks``, replaced by the given DataFrames."""
        unknown = [
            name
            for name in views
            if not isinstance(getattr(Sources, name, None), cached_property)
        ]
        if unknown:
            raise ValueError(f"not a source: {', '.join(unknown)}")
        updated = copy.copy(self)
        vars(updated).update(views)
        updated.census = SourceFingerprints(updated.table, self.census.checksums)
        updated.profile = SkewProfile(partial(getattr, updated))
        return updated

    def only(self, countries: Iterable[str]) -> Sources:
        """Return a copy filtered to a subset of the countries."""
        filtered = copy.copy(self)
        filtered.countries, filtered.profile = sorted(countries), SkewProfile(
            partial(getattr, filtered)
        )
        filtered.served_countries = [
            country
            for country in self.served_countries
            if country in filtered.countries
        ]
        cached_views = {
            name: view
            for name, view in vars(self).items()
            if isinstance(view, DataFrame)
        }
        vars(filtered).update(
            {name: filtered.in_countries(view) for name, view in cached_views.items()}
        )
        return filtered

    def verify(self, names: Iterable[str] = SCHEMAS) -> None:
        """Raise :class:`SchemaError` unless the tables exist and match their declared schemas.

        A missing Parquet column is read as nulls, which would silently publish empty tables.
        """
        errors_per_table = run_concurrently(
            self.spark, *(partial(self._problems, name) for name in names)
        )
        errors = [
            message for table_errors in errors_per_table for message in table_errors
        ]
        if errors:
            raise SchemaError("; ".join(errors))

    def _problems(self, name: str) -> list[str]:
        try:
            df = self._open(name)
        except AnalysisException as error:
            return [
                f"{name} cannot be read from {self.folder} ({error.getCondition()})"
            ]
        mismatches = find_schema_mismatches(name, df.schema)
        # Partition columns come from directory names and have no stored type; they are parsed as declared.
        sample = df.select(F.input_file_name()).first() if mismatches else None
        return [
            message
            for column, message in mismatches.items()
            if not (sample and f"/{column}=" in sample[0])
        ]
