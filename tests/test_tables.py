"""Table commits are atomic, and a run only deletes files that it wrote."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from shelfwatch.sources.buckets import BucketedTable
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.scratch import (
    new_output_folder,
    iterate_until_converged,
    scratch_scope,
    get_checkpoint_root,
    stored,
)
from shelfwatch.sources.tables import Table
from shelfwatch.upkeep.merges import (
    get_active_tasks,
    merge_task_versions,
    upsert_latest,
)
from shelfwatch.vocabulary import TASK_KEY
from tests.support import assert_same_rows, get_parquet_mtimes, collect_rows

MONDAY = date(2025, 3, 10)
TUESDAY = date(2025, 3, 11)
INITIAL_ROWS = [
    ("RO", MONDAY, 1),
    ("RO", TUESDAY, 2),
    ("RO", None, 3),
    ("a/b =%", MONDAY, 4),
]


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame(
        rows, "country string, day date, value int"
    )


@pytest.fixture
def table(spark, frame, tmp_path):
    partitioned_table = Table(spark, tmp_path / "with space", ["country", "day"])
    partitioned_table.replace(frame(INITIAL_ROWS))
    return partitioned_table


def test_round_trips_null_and_special_character_partition_values(spark, table):
    assert_same_rows(collect_rows(Table(spark, table.folder.path).read()), INITIAL_ROWS)
    assert_same_rows(
        collect_rows(table.read([("RO", None), ("a/b =%",)])), INITIAL_ROWS[2:]
    )


def test_replacing_country_partition_drops_stale_days_and_keeps_other_files(
    table, frame, tmp_path
):
    other_mtimes = {
        path: mtime
        for path, mtime in get_parquet_mtimes(tmp_path).items()
        if "country=RO" not in path
    }
    table.replace(frame([("RO", TUESDAY, 9)]), [("RO",)])
    table.discard_superseded()
    assert_same_rows(collect_rows(table.read()), [("RO", TUESDAY, 9), INITIAL_ROWS[3]])
    assert other_mtimes.items() < get_parquet_mtimes(tmp_path).items()
    assert len(get_parquet_mtimes(tmp_path)) == 2


def test_small_partitions_are_written_in_parallel_with_one_file_each(spark, tmp_path):
    Table(spark, tmp_path, ["day"]).replace(
        spark.range(2000).selectExpr("id % 40 AS day", "id")
    )
    files = [Path(path) for path in get_parquet_mtimes(tmp_path)]
    assert len(files) == 40
    assert len({file.name.split("-")[1] for file in files}) > 1


def test_replace_with_no_rows_empties_table_and_preserves_schema(table, frame):
    table.replace(frame([]))
    assert table.read().dtypes == frame([]).dtypes
    assert table.read().isEmpty()


def test_failed_write_leaves_table_unchanged(table, frame):
    failing_df = frame(INITIAL_ROWS).selectExpr(
        "country", "day", "int(if(value = 4, raise_error('lost'), 0)) AS value"
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.replace(failing_df)
    assert_same_rows(collect_rows(table.read()), INITIAL_ROWS)


@pytest.mark.parametrize(
    ("partitions", "superseded"), [(None, ""), ([("RO",)], "country=RO")]
)
def test_previous_run_files_are_listed_as_unused_but_not_deleted(
    spark, table, frame, tmp_path, partitions, superseded
):
    initial_mtimes = get_parquet_mtimes(tmp_path)
    next_run_table = Table(spark, table.folder.path, table.partition_by)
    next_run_table.replace(frame(INITIAL_ROWS[:1]), partitions)
    next_run_table.discard_superseded()
    assert initial_mtimes.items() < get_parquet_mtimes(tmp_path).items()
    unused_files = {
        path
        for folder in next_run_table.unused_folders()
        for path in get_parquet_mtimes(folder.removeprefix("file:"))
    }
    assert unused_files == {path for path in initial_mtimes if superseded in path}


def test_replace_rejects_rows_outside_target_partitions(table, frame):
    with pytest.raises(ValueError, match="outside"):
        table.replace(frame(INITIAL_ROWS), [("RO",)])
    assert_same_rows(collect_rows(table.read()), INITIAL_ROWS)


def test_reader_sees_later_commits(spark, table, frame):
    reader = Table(spark, table.folder.path)
    assert reader.read().count() == 4
    table.append(frame(INITIAL_ROWS))
    assert reader.read().count() == 8


@pytest.fixture
def name(spark, tmp_path):
    """Create a per-test database and return a qualified table name in it."""
    spark.sql(f"CREATE DATABASE {tmp_path.name} LOCATION '{tmp_path}/catalog'")
    return f"{tmp_path.name}.shown"


def test_merge_task_versions_rewrites_only_buckets_with_newer_states(
    spark, tangled, tmp_path
):
    tasks_df = Sources(spark, tangled).tasks
    state_table = BucketedTable(spark, tmp_path, TASK_KEY)
    merge_task_versions(state_table, tasks_df)
    initial_mtimes = get_parquet_mtimes(tmp_path)
    row_count = state_table.read().count()
    active_count = get_active_tasks(state_table).count()
    soft_delete_cols = {
        "is_deleted": F.lit(True),
        "changed_at": F.expr("changed_at + INTERVAL 1 DAY"),
    }
    merge_task_versions(
        state_table,
        stored(
            state_table.read()
            .where("NOT is_deleted")
            .limit(1)
            .withColumns(soft_delete_cols)
        ),
    )
    merge_task_versions(state_table, tasks_df)
    assert (state_table.read().count(), get_active_tasks(state_table).count()) == (
        row_count,
        active_count - 1,
    )
    assert (
        len(initial_mtimes) == state_table.buckets
        and len(initial_mtimes.items() - get_parquet_mtimes(tmp_path).items()) == 1
    )


def test_reading_unpublished_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()


def test_upsert_rewrites_only_affected_partitions(table, frame, tmp_path):
    unaffected_mtimes = {
        path: mtime
        for path, mtime in get_parquet_mtimes(tmp_path).items()
        if f"day={TUESDAY}" not in path
    }
    for batch in ([("RO", TUESDAY, 7)], [("RO", TUESDAY, 5)], []):
        upsert_latest(table, frame(batch), ["country", "day"], ["value"])
    assert_same_rows(
        collect_rows(table.read()),
        [INITIAL_ROWS[0], ("RO", TUESDAY, 7), *INITIAL_ROWS[2:]],
    )
    assert unaffected_mtimes.items() < get_parquet_mtimes(tmp_path).items()


def test_scratch_tables_use_checkpoint_root_and_are_deleted_on_scope_exit(spark):
    unscoped_df = stored(spark.range(3))
    with scratch_scope():
        scoped_file = Path(stored(spark.range(3)).inputFiles()[0].removeprefix("file:"))
        assert (
            scoped_file.is_relative_to(get_checkpoint_root(spark).removeprefix("file:"))
            and scoped_file.exists()
        )
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3
    assert not Path(
        new_output_folder(spark, "output").removeprefix("file:")
    ).is_relative_to(scoped_file.parents[1])


def test_iterate_until_converged_keeps_only_latest_checkpoint(spark):
    checkpoint_files = []

    def halve(df):
        checkpoint_files.append(Path(df.inputFiles()[0].removeprefix("file:")))
        return df.selectExpr("id div 2 AS id")

    def filter_positive(df):
        return df.where("id > 0")

    assert collect_rows(
        iterate_until_converged(spark.range(7, 8), halve, filter_positive, passes=3)
    ) == [(0,)]
    assert not any(path.exists() for path in checkpoint_files[1:])
    with pytest.raises(ArithmeticError):
        iterate_until_converged(spark.range(8, 9), halve, filter_positive, passes=3)
