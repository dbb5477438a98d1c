"""Manually verified test cases for why a report or step is excluded from the operations fact table."""

from __future__ import annotations

from datetime import date

from shelfwatch.plain_sql import render_sql
from shelfwatch.plans.hidden_reports import hidden_reports
from shelfwatch.plans.preview import hidden_steps
from tests.logs import LogsBuilder
from tests.support import assert_matches_sql

EVENT_TIME = "2025-03-10 09:00"


def test_hidden_reports_identifies_each_exclusion_reason(spark, tmp_path):
    logs, expected = LogsBuilder().rule(3), []

    def add_case(
        reason: str | None,
        has_bbd: str | None = "NO",
        level: int = 5,
        **overrides: object,
    ) -> dict:
        item = dict.fromkeys(
            ["article_no", "sub_article_no"], len(logs.rows["stock_events"])
        )
        item |= {"store_no": overrides.pop("store_no", 1)}
        logs.stock("2025-03-09", level, **item).report(
            EVENT_TIME, has_bbd, **item, **overrides
        )
        expected.extend([(item["article_no"], reason)] * bool(reason))
        return item

    add_case(None)
    add_case("unserved", country_code="DE")
    add_case("before_window", missing_date="2024-03-14")
    add_case("before_window", partition_time="2024-03-14")
    logs.report(EVENT_TIME, "NO", **add_case(None, partition_time="2024-03-14"))
    add_case("no_rule", rule_id="unknown")
    add_case("cleaned", changed_by="BBDStockZero")
    add_case("cleaned", has_bbd=None)
    add_case("no_lot", "YES")
    logs.task("by hand", EVENT_TIME, **add_case(None, "YES", level=0))
    logs.task(
        "by a feed",
        EVENT_TIME,
        date_source="MMSSTORE",
        **add_case("date_source", "YES"),
    )
    logs.report(EVENT_TIME, "NO", bundle_no=2, **add_case("same_instant"))
    logs.check("cart", "2025-03-09", "OPEN", 5, **add_case("no_stock"))
    superseded_item = add_case("superseded")
    logs.report(
        EVENT_TIME,
        "NO",
        missing_date="2025-03-11",
        **superseded_item | {"sub_article_no": -1},
    ).stock("2025-03-11", 4, **superseded_item)
    logs.stock("2025-03-10 18:00", 0, **add_case("sold_out"))
    add_case("closed", store_no=2)
    logs.add(
        "store_closures",
        country_code="RO",
        store_no=2,
        start_date="2025-03-10",
        end_date="2025-03-10",
    )

    input_dir = logs.write(tmp_path)
    rows = assert_matches_sql(
        hidden_reports(spark, input_dir), input_dir, render_sql("hidden_reports")
    )
    assert sorted((row[2], row[-1]) for row in rows) == expected


def test_pending_step_is_hidden_by_preceding_action_on_another_lot(spark, tmp_path):
    # All three lots are due on the 5th. On the 8th, A's action sorts after C's cart step, so it precedes B's step on the 9th.
    logs = LogsBuilder({"RO": "UTC"}).rule(3).stock("2025-03-01", 9)
    for lot in "ABC":
        logs.task(lot, "2025-03-01", best_before="2025-03-08")
    logs.check("A", "2025-03-05 09:00", "OPEN", 4).check(
        "A", "2025-03-08 09:00", "DONE", 4
    )
    input_dir = logs.check("C", "2025-03-06 09:00", "OPEN", 4).write(tmp_path)
    rows = assert_matches_sql(
        hidden_steps(spark, input_dir), input_dir, render_sql("hidden_steps")
    )
    first_hidden = min(row[3:] for row in rows if row[2] == "B")
    assert first_hidden == (
        date(2025, 3, 9),
        "PENDING",
        "bbd_to_be_checked",
        "past_date",
    )
