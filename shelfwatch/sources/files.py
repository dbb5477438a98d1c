"""File utilities for any Hadoop-compatible file system (HDFS, object store or local)."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from contextlib import AbstractContextManager, closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shelfwatch.session import default_setting

# Parquet pages have their own checksums, so .crc sidecar files are unnecessary on a local disk.
_NO_LOCAL_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_MIN_PARTITION_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_CODEC_SETTING = "spark.sql.parquet.compression.codec"


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that fails if the target already exists."""
    return (
        df.write.format("parquet")
        .mode("errorifexists")
        .options(**_NO_LOCAL_CHECKSUM_FILES)
    )


def compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for permanent files, using the session's codec if set, else zstd, which also compresses IDs."""
    return parquet_writer(df).option(
        "compression", df.sparkSession.conf.get(_CODEC_SETTING, None) or "zstd"
    )


def use_zstd_compression(spark: SparkSession) -> AbstractContextManager:
    """Temporarily use zstd for scratch tables too, unless the session sets a codec."""
    return default_setting(spark, _CODEC_SETTING, "zstd")


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit partition discovery to one task per core instead of one per directory."""
    return default_setting(
        spark, _LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism
    )


def maximize_write_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily stop AQE from coalescing a small write to thousands of partitions into a single task."""
    return default_setting(spark, _MIN_PARTITION_SIZE_SETTING, "1k")


def use_smaller_partitions(spark: SparkSession) -> AbstractContextManager:
    """Temporarily target a quarter of the default shuffle partition size, for highly compressible rows."""
    return default_setting(spark, _ADVISORY_PARTITION_SIZE_SETTING, "16m")


def count_rows_from_footers(spark: SparkSession, uris: Iterable[str]) -> int:
    """Sum the row counts in the footers of a few Parquet files, without starting a Spark job."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    parquet = spark.sparkContext._jvm.org.apache.parquet.hadoop
    to_uri = spark.sparkContext._jvm.java.net.URI
    to_path = hadoop.fs.Path
    to_input_file = parquet.util.HadoopInputFile.fromPath
    open_reader = parquet.ParquetFileReader.open
    row_count = 0
    for uri in uris:
        with closing(open_reader(to_input_file(to_path(to_uri(uri)), conf))) as reader:
            row_count += reader.getRecordCount()
    return row_count


class Folder:
    """A directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(str(path))
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(root).toString()

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this directory."""
        matches = self._fs.globStatus(self._child(pattern))
        if not matches:
            return []
        # Concatenate in the JVM, because fetching thousands of paths one by one over Py4J takes seconds.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches)
        lines = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(line.removeprefix(f"{self.path}/") for line in lines.split("\n"))

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. It must not already exist."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")


class ManagedFolder(Folder):
    """A directory with a unique, random name. Only managed directories support deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self, subpath: str = "") -> None:
        """Recursively delete this directory or one of its subdirectories."""
        self._fs.delete(self._child(subpath), True)
