"""Tests that the status report lists every cause of staleness and predicts what an update will change."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from shelfwatch.config import DEFAULT_RUN
from shelfwatch.plans.status import find_log_staleness, status
from tests.logs import LogsBuilder

MARCH_1 = date(2025, 3, 1)
OCTOBER_2 = date(2024, 10, 2)
NO_DAYS = (None,) * 4


def _build_logs(time_zones: dict[str, str] | None = None) -> LogsBuilder:
    return (
        LogsBuilder(time_zones)
        .rule(3)
        .task("lot", MARCH_1)
        .stock(MARCH_1, 9)
        .result("cart", MARCH_1, "DONATE")
    )


def test_detects_checksum_change_and_ignores_days_before_window():
    previous = {"2024-03-14": "5:1", "2025-03-01": "2:7"}
    current = {"2025-03-01": "2:8"}
    causes = list(
        find_log_staleness("stock_events", previous, current, DEFAULT_RUN.first_day)
    )
    assert causes == [("other_checksum", "stock_events", 1, None, MARCH_1, MARCH_1)]
