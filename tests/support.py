"""Helpers for comparing Spark results with reference SQL, inspecting plans and files, and injecting failures."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfwatch.session import overridden_setting
from shelfwatch.sources.files import Folder
from shelfwatch.sources.schemas import SCHEMAS


def data_dir(scale_factor: str) -> str:
    """Return the shared test data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_duckdb_sql(source_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the source tables in ``source_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(source_dir) / f"{name}.parquet"
        connection.sql(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.sql(query).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""

    def mask_floats(row: tuple) -> tuple:
        return tuple("float" if isinstance(value, float) else value for value in row)

    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    unexpected = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected rows: {unexpected[:3]}\n{len(missing)} absent rows: {missing[:3]}"
        )
    if not any("float" in row for row in expected_counts):
        return
    aligned = (
        sorted(rows, key=lambda row: (repr(mask_floats(row)), repr(row)))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*aligned):
        for actual_value, expected_value in zip(actual_row, expected_row):
            if isinstance(actual_value, float) and not math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-12
            ):
                raise AssertionError(f"{actual_row} differs from {expected_row}")


def assert_matches_sql(df: DataFrame, source_dir: str, query: str) -> list[tuple]:
    """Assert that a DataFrame matches the result of a DuckDB query, and return the expected rows."""
    expected = run_duckdb_sql(
        source_dir,
        f"""SELECT {", ".join(f'"{name}"' for name in df.columns)} FROM ({query})""",
    )
    assert_same_rows(collect_rows(df), expected)
    return expected


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's formatted physical plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffle_keys(df: DataFrame) -> list[str]:
    """Return the physical plan lines that list each shuffle's hash partitioning keys."""
    return [
        line
        for line in get_physical_plan(df).splitlines()
        if "hashpartitioning" in line
    ]


@contextmanager
def plans_of(spark: SparkSession, attribute: str) -> Iterator[list[str]]:
    """Capture the plan of every DataFrame on which the given method or property is accessed within the block."""
    df_class, plans = type(spark.range(0)), []
    original = getattr(df_class, attribute)

    def record_plan(df: DataFrame) -> object:
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original.__get__(df)

    with pytest.MonkeyPatch.context() as patch, overridden_setting(
        spark, "spark.sql.maxMetadataStringLength", 9999
    ):
        patch.setattr(df_class, attribute, property(record_plan))
        yield plans


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of rows output by its Parquet scans."""
    with overridden_setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        executed_df = df.select("*")
        executed_df.collect()
    leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


def get_parquet_mtimes(directory: Path | str) -> dict[str, int]:
    """Map each Parquet file under a directory to its modification time."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
    }


@contextmanager
def failing_commit(table: str, number: int) -> Iterator[None]:
    """Fail the given commit of a table after its data is written, and expect the block to raise."""
    original_create_text = Folder.create_text

    def failing_create_text(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(table) and Path(name).stem.lstrip("0") == str(number):
            raise ConnectionError("lost the file system")
        original_create_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "create_text", failing_create_text)
        yield
