"""Tests that delivered files load without data loss and malformed lines are quarantined."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from shelfwatch.config import DEFAULT_RUN
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.deliveries import (
    STOCK_FILE_SCHEMA,
    StockFileLoader,
    load_task_files,
)
from tests.logs import LogsBuilder
from tests.support import assert_same_rows, get_parquet_mtimes, collect_rows


def write(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def test_load_task_files_preserves_values_and_prunes_partitions(spark, tmp_path):
    logs = LogsBuilder()
    for index, lot_no in enumerate(
        [None, "", " padded\t", 'quote " and \n break', "łódź 🐟", "9" * 5000]
    ):
        logs.task(
            str(index),
            "2024-03-15 08:00:00.120",
            lot_no=lot_no,
            quantity="-0.001",
            sub_article_no=2**63 - 1,
        )
    logs.task("too early", "2024-03-14 23:00")
    records = [
        {k: v for k, v in row.items() if k != "country_code"}
        for row in logs.rows["task_versions"]
    ]
    lines = [
        json.dumps(
            row | {"partition_time": row["partition_time"].isoformat()}, default=float
        )
        for row in records
    ]
    write(tmp_path / "in/country_code=RO/arrival_month=2024-03/a.json", *lines)
    # Deliberately malformed: the load fails unless these partitions are pruned.
    write(tmp_path / "in/country_code=RO/arrival_month=2024-02/a.json", "{broken")
    write(tmp_path / "in/country_code=DE/arrival_month=2024-03/a.json", "{broken")

    loaded_df = load_task_files(
        spark, tmp_path / "in", ["RO", "PT"], DEFAULT_RUN, tmp_path / "out"
    ).drop("arrival_date")
    expected_df = Sources(spark, logs.write(tmp_path / "tables")).tasks.where(
        "task_id != 'too early'"
    )
    assert_same_rows(collect_rows(loaded_df), collect_rows(expected_df))
    assert load_task_files(
        spark, tmp_path / "in", ["PT"], DEFAULT_RUN, tmp_path / "out"
    ).isEmpty()


def make_stock_csv_line(sequence, quantity, booked="2025-03-01T08:00:00.000123"):
    return f"1,100,1,1,SYST,{sequence},{quantity},{booked},2025-03-01T09:00:00,2025-03-01T00:00:00"


@pytest.fixture
def loader(spark, tmp_path):
    (tmp_path / "in").mkdir()
    return StockFileLoader(spark, str(tmp_path / "in"), str(tmp_path / "out"))


def test_stock_lines_are_loaded_or_quarantined_exactly_once(loader, tmp_path):
    # Synthetic lines, deliberately malformed.
    malformed_lines = [
        make_stock_csv_line(7, "n/a"),
        make_stock_csv_line(8, ""),
        make_stock_csv_line(9, "1.5", booked="noon"),
    ]
    header = ",".join(STOCK_FILE_SCHEMA.names)
    write(
        tmp_path / "in/country_code=RO/a.csv",
        header,
        *[make_stock_csv_line(5_000_000_000, "-1.250")] * 2,
        *malformed_lines,
    )
    loader.load()
    initial_mtimes = get_parquet_mtimes(tmp_path / "out")
    loader.load()
    assert get_parquet_mtimes(tmp_path / "out") == initial_mtimes
    assert (
        sorted(row.raw_line for row in loader.quarantine.read().collect())
        == malformed_lines
    )

    write(tmp_path / "in/country_code=RO/b.csv", header, make_stock_csv_line(2, "3"))
    loader.load()
    assert collect_rows(loader.account()) == [
        (
            "RO",
            date(2025, 3, 1),
            3,
            3,
            datetime(2025, 3, 1, 8, 0, 0, 123),
            5_000_000_000,
        )
    ]


def test_empty_input_directory_produces_empty_load_summary(loader):
    loader.load()
    assert loader.account().isEmpty()
