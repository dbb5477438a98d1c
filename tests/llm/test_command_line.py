"""Tests for the command-line interface of the corpus jobs."""

from __future__ import annotations

from shelfwatch.llm.__main__ import main
from tests.llm.corpus import table
from tests.support import data_dir


def test_job_writes_output(spark, tmp_path):
    main(
        [
            "document_secrets",
            "--input",
            data_dir("sf0.001"),
            "--output",
            str(tmp_path / "found"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "found")).count() == len(
        table("documents")
    )
