"""Versioned Parquet tables with atomic commits.

Overwriting a directory in place leaves a partially written table if the job fails. Instead, each
write goes to a new directory, and a small commit file then lists the directories in the table::

    <table>/_commits/0000000002.json
    <table>/_versions/version=v<id>/country_code=RO/work_date=2025-03-14/part-...parquet

Readers see either the old snapshot or the new one. Partitions that are not overwritten keep their
files. Concurrent writers are not supported. External readers must use a catalog view; reading
the directory as plain Parquet fails, since it could mix stale and current rows.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field, fields
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwatch.sources.files import (
    Folder,
    ManagedFolder,
    maximize_write_parallelism,
    compressed_writer,
    limit_listing_parallelism,
    use_smaller_partitions,
)

Partitions = Collection[Sequence[object]]
"""Partitions identified by the values of their leading partition columns, such as ``[("RO",)]``."""

PartitionVersions = dict[str, list[str]]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VERSIONS_DIR = "_versions"
_NOTICE_FILE = "READ-THIS-TABLE-THROUGH-ITS-CATALOG-VIEW.txt"


@dataclass
class Version:
    """The output of a single write: its directory, partition paths and schema."""

    folder: ManagedFolder
    paths: set[str]
    schema: StructType


@dataclass(frozen=True)
class Commit:
    """A table snapshot. ``folders`` maps each partition path to the versions that contain its rows."""

    number: int = 0
    schema: dict | None = None
    folders: PartitionVersions = field(default_factory=dict)
    properties: dict = field(default_factory=dict)

    def folders_of(self, partitions: Partitions | None) -> PartitionVersions:
        """Return the version directories of the given partitions, or of all partitions if ``None``."""
        return {
            path: self.folders[path]
            for path in _filter_partition_paths(self.folders, partitions)
        }

    def with_version(
        self, version: Version, replaced: PartitionVersions, properties: dict
    ) -> Commit:
        """Build the next commit, adding ``version`` and dropping the ``replaced`` directories."""
        folders = {}
        for path in sorted(self.folders.keys() | version.paths):
            retained = [
                name
                for name in self.folders.get(path, ())
                if name not in replaced.get(path, ())
            ]
            if versions := retained + [version.folder.name] * (path in version.paths):
                folders[path] = versions
        return Commit(
            self.number + 1,
            version.schema.jsonValue(),
            folders,
            self.properties | properties,
        )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def _commit_file_path(number: int) -> str:
    return f"_commits/{number:010d}.json"


def _values(path: str) -> tuple[str, ...]:
    return tuple(unquote(segment.partition("=")[2]) for segment in path.split("/"))


def _filter_partition_paths(
    paths: Iterable[str], partitions: Partitions | None
) -> set[str]:
    """Return the paths whose leading partition values match an entry in ``partitions``."""
    if partitions is None:
        return set(paths)
    prefixes = {
        tuple(_NULL_PARTITION if value is None else str(value) for value in values)
        for values in partitions
    }
    lengths = {len(values) for values in prefixes}
    return {
        path
        for path in paths
        if any(_values(path)[:length] in prefixes for length in lengths)
    }


class Table:
    """A versioned Parquet table.

    Args:
        partition_by: Partition columns. Not required for reading.
        sort_by: Columns to sort each file by, so that filters on them can skip row groups.
        regroup: Shuffle by the partition columns before writing. Disable if the input is already clustered.
        group_by: SQL expressions over the partition columns to shuffle by instead. This co-locates rows
            that repeat across partitions, which greatly improves shuffle compression.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        regroup: bool = True,
        group_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._versions = Folder(spark, f"{self.folder.path}/{_VERSIONS_DIR}")
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self.regroup = regroup and bool(partition_by)
        self.group_by = list(group_by)
        self._commit = Commit()
        self._written: list[Version] = []
        self._last_read: tuple[list[str], DataFrame] | None = None

    def current(self) -> Commit:
        """Return the latest commit; its number is 0 if nothing has been committed yet."""
        if not self._commit.number or self.folder.has(
            _commit_file_path(self._commit.number + 1)
        ):
            if commit_files := self.folder.glob("_commits/*.json"):
                metadata = json.loads(self.folder.read_text(commit_files[-1]))
                self._commit = Commit(*(metadata[f.name] for f in fields(Commit)))
        return self._commit

    def partitions(self, min_versions: int = 1) -> list[tuple[str, ...]]:
        """Return the sorted values, as strings, of committed partitions with at least ``min_versions`` versions."""
        folders = self.current().folders
        return sorted(
            _values(path) for path in folders if len(folders[path]) >= min_versions
        )

    def locations(self, commit: Commit) -> dict[tuple[str | None, ...], str]:
        """Map a commit's partition values to directories. Each partition must have a single version (no appends)."""
        return {
            tuple(
                None if value == _NULL_PARTITION else value for value in _values(path)
            ): (f"{self._versions.path}/{version}/{path}")
            for path, (version,) in commit.folders.items()
        }

    def read(
        self, partitions: Partitions | None = None, or_empty: StructType | None = None
    ) -> DataFrame:
        """Read the latest snapshot, listing files only for the requested partitions.

        If the table has no commits, raise an error unless ``or_empty`` provides a schema for an empty result.
        """
        commit = self.current()
        if commit.schema is None and or_empty is None:
            raise FileNotFoundError(f"nothing is published at {self.folder.path}")
        schema = (
            or_empty if commit.schema is None else StructType.fromJson(commit.schema)
        )
        return self._read(commit.folders_of(partitions), schema)

    def _read(self, folders: PartitionVersions, schema: StructType) -> DataFrame:
        paths = [
            f"{self._versions.path}/{version}/{path}"
            for path in sorted(folders)
            for version in folders[path]
        ]
        if not paths:
            return empty_frame(self.spark, schema)
        # Committed directories are immutable, so the file listing can be reused for the same paths.
        if self._last_read is None or self._last_read[0] != paths:
            reader = self.spark.read.schema(schema).option(
                "basePath", self._versions.path
            )
            with limit_listing_parallelism(self.spark):
                self._last_read = paths, reader.parquet(*paths)
        return self._last_read[1].select(schema.names)

    def replace(
        self, df: DataFrame, partitions: Partitions | None = None, **properties: object
    ) -> None:
        """Atomically overwrite the given partitions, or the whole table, with ``df``.

        Target partitions with no rows in ``df`` are dropped. ``properties`` are merged over the
        existing table properties in the same commit.
        """
        base_commit = self.current()
        version = self._write(df)
        if unexpected_paths := version.paths - _filter_partition_paths(
            version.paths, partitions
        ):
            raise ValueError(
                f"rows of {min(unexpected_paths)} lie outside the partitions that they are to replace"
            )
        self._save(
            base_commit.with_version(
                version, base_commit.folders_of(partitions), properties
            )
        )

    def append(
        self, df: DataFrame, instead_of: Partitions = (), **properties: object
    ) -> None:
        """Append ``df`` and, in the same commit, drop the existing rows of the ``instead_of`` partitions."""
        base_commit = self.current()
        self._save(
            base_commit.with_version(
                self._write(df), base_commit.folders_of(instead_of), properties
            )
        )

    def _regrouped(self, df: DataFrame) -> DataFrame:
        """Rebalance to get a few well-sized files per partition, splitting skewed partitions across tasks."""
        if not self.group_by:
            return df.hint("rebalance", *self.partition_by)
        keyed = df.withColumn("_group", F.hash(*map(F.expr, self.group_by)))
        return keyed.hint("rebalance", "_group").drop("_group")

    def _write(self, df: DataFrame) -> Version:
        if self.regroup:
            df = self._regrouped(df)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        folder = ManagedFolder(self.spark, self._versions.path, "version=v")
        with (
            maximize_write_parallelism(self.spark) if self.regroup else nullcontext(),
            use_smaller_partitions(self.spark) if self.group_by else nullcontext(),
        ):
            compressed_writer(df).partitionBy(*self.partition_by).save(folder.path)
        paths = (
            folder.glob("/".join(f"{name}=*" for name in self.partition_by))
            if self.partition_by
            else [""]
        )
        self._written.append(Version(folder, set(paths), df.schema))
        return self._written[-1]

    def _save(self, commit: Commit) -> None:
        if commit.number == 1 and not self.folder.has(_NOTICE_FILE):
            self.folder.create_text(
                _NOTICE_FILE,
                f"The last file in _commits says which folders of {_VERSIONS_DIR} count.\n",
            )
        self.folder.create_text(
            _commit_file_path(commit.number), json.dumps(vars(commit))
        )
        self._commit = commit

    def discard_superseded(self) -> None:
        """Delete files written by this instance that later commits have superseded.

        Files from earlier runs are never deleted; see :meth:`unused_folders`.
        """
        folders = self.current().folders
        for version in self._written:
            active_paths = {
                path
                for path in version.paths
                if version.folder.name in folders.get(path, ())
            }
            for path in version.paths - active_paths if active_paths else [""]:
                version.folder.remove(path)
            version.paths = active_paths
        self._written = [version for version in self._written if version.paths]

    def unused_folders(self) -> list[str]:
        """List directories not referenced by the latest commit, for a retention job to expire.

        The result includes the directory of any write still in progress.
        """
        active_paths = defaultdict(set)
        for path, versions in self.current().folders.items():
            for version in versions:
                active_paths[version].add(f"{version}/{path}".rstrip("/"))
        unused = []
        for version in self._versions.glob("version=*"):
            depth = max((path.count("/") for path in active_paths[version]), default=0)
            unused += [
                path
                for path in self._versions.glob(version + "/*=*" * depth)
                if path not in active_paths[version]
            ]
        return [f"{self._versions.path}/{path}" for path in unused]
