"""Tests for compact shuffling and storage of the daily tables, which stay partitioned by country and day."""

from __future__ import annotations

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from shelfwatch.session import overridden_setting
from shelfwatch.sources.tables import Table


def _get_compression_codecs(directory):
    return {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in directory.rglob("part-*.parquet")
    }


@pytest.fixture
def days(spark):
    dates = [None, *(date(2025, 1, 20) + timedelta(offset) for offset in range(20))]
    return spark.createDataFrame(
        [("lot", False, "RO", day) for day in dates],
        "task_id string, is_abandoned boolean, country_code string, work_date date",
    )


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, days, tmp_path):
    Table(spark, str(tmp_path / "default")).replace(days.coalesce(1))
    with overridden_setting(spark, "spark.sql.parquet.compression.codec", "gzip"):
        Table(spark, str(tmp_path / "named")).replace(days.coalesce(1))
    assert (
        _get_compression_codecs(tmp_path / "default"),
        _get_compression_codecs(tmp_path / "named"),
    ) == ({"ZSTD"}, {"GZIP"})
