"""Tests that verification detects drift missed by incremental updates and repairs rewrite only affected data."""

from __future__ import annotations

import shutil
from dataclasses import replace
from datetime import date

import pytest

from shelfwatch.cli import main
from tests.logs import LogsBuilder
from tests.tangled_logs import generate_random_logs


def _build_logs() -> LogsBuilder:
    overrides = {"country_code": "FR", "best_before": "2024-10-20"}
    return (
        generate_random_logs(seed=1)
        .rule(2, **overrides)
        .task("waits", "2024-10-15", **overrides)
        .stock("2024-10-15", 9, **overrides)
    )


@pytest.fixture(scope="module")
def corrected(tmp_path_factory):
    """Write the baseline sources with one week of one country's quantities corrected in place."""
    logs = _build_logs()
    for table, column in (
        ("check_versions", "quantity"),
        ("stock_events", "total_quantity"),
    ):
        for row in logs.rows[table]:
            if (
                row["country_code"] == "PT"
                and 20 <= row["partition_time"].day < 27
                and row[column]
            ):
                row[column] += 1
    return logs.write(tmp_path_factory.mktemp("corrected"))


def test_verify_command_fails_when_rows_are_missing(spark, tmp_path):
    input_dir = LogsBuilder().rule(3).task("lot", "2025-03-01").write(tmp_path / "in")
    with pytest.raises(SystemExit, match="4 partitions differ"):
        main(
            [
                "verify",
                "--input",
                input_dir,
                "--output",
                str(tmp_path / "out"),
                "--run-date",
                "2025-03-15",
            ],
            spark,
        )
