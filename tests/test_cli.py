"""Tests for the command-line interface."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from shelfwatch.cli import main, discover_queries
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.tables import Table
from tests.logs import LogsBuilder
from tests.support import assert_same_rows, collect_rows
from tests.tangled_logs import RUN


@pytest.fixture
def shelfwatch(spark, tangled, tmp_path, capsys):
    """Provide a function that runs a CLI command on the random logs and returns its stdout."""

    def run_cli(*args):
        main(
            [
                *args,
                "--input",
                tangled,
                "--output",
                str(tmp_path),
                "--run-date",
                str(RUN.run_date),
            ],
            spark,
        )
        return capsys.readouterr().out

    return run_cli


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys() and all(
        descriptions.values()
    )


def test_query_writes_result_and_output_tables(spark, shelfwatch, tangled, tmp_path):
    assert "no_rule" in shelfwatch("query", "validate_task_versions")
    assert (
        not Table(spark, tmp_path / "results/validate_task_versions").read().isEmpty()
    )
    clean_table, quarantine_table = (
        Table(spark, tmp_path / "validated_task_versions" / name)
        for name in ("clean", "quarantine")
    )
    combined_df = clean_table.read().unionByName(
        quarantine_table.read().drop("verdict")
    )
    assert_same_rows(
        collect_rows(combined_df),
        collect_rows(Sources(spark, tangled).raw("task_versions")),
    )


def test_live_job_processes_inbox_for_selected_countries(spark, shelfwatch, tmp_path):
    inbox = tmp_path / "inbox"
    (inbox / "stock_events").mkdir(parents=True)
    logs = (
        LogsBuilder().stock("2024-11-01", 5).stock("2024-11-01", 6, country_code="PT")
    )
    pq.write_table(logs.table("stock_events"), inbox / "stock_events/0.parquet")
    shelfwatch("live", "available_stock", "--inbox", str(inbox), "--countries", "PT")
    assert [
        row.syst_stock
        for row in Table(spark, tmp_path / "available_stock/levels").read().collect()
    ] == [6]


def test_load_stock_quarantines_malformed_rows(spark, shelfwatch, tmp_path):
    inbox = tmp_path / "inbox"
    (inbox / "country_code=RO").mkdir(parents=True)
    # A synthetic line that is not a valid stock event.
    (inbox / "country_code=RO/0.csv").write_text("nonsense\n")
    assert "rejected_rows" in shelfwatch("load", "stock", "--inbox", str(inbox))
    assert collect_rows(Table(spark, tmp_path / "quarantine").read()) == [
        ("RO", None, "nonsense")
    ]
