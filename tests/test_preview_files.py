"""Tests that previews use the same compression as published tables."""

from __future__ import annotations

from shelfwatch.plans import preview
from tests.logs import LogsBuilder


def test_preview_fact_uses_zstd_compression(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(preview, "unpublished_fact", lambda *_: spark.range(1))
    monkeypatch.setattr(preview, "dashboard_view", lambda fact_df: fact_df)
    files = preview.dashboard_preview(spark, LogsBuilder().write(tmp_path)).inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)
