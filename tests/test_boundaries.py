"""Boundary tests for the business rules, with hand-computed expected results."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from shelfwatch.audits.losses import item_key_collisions
from shelfwatch.config import DEFAULT_RUN
from shelfwatch.plans.checks import recovered_checks
from shelfwatch.plans.missing_days import build_missing_days
from shelfwatch.plans.missing_reports import cart_quantity_at_report
from shelfwatch.plans.stock import stock_at_report, stock_at_task
from shelfwatch.plans.tasks import task_deadlines, untraceable_tasks
from shelfwatch.reports.checks import staff_check_rounds
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.tables import Table
from tests.logs import LogsBuilder
from tests.support import collect_rows

NOON = datetime(2025, 2, 28, 12)


def test_rule_period_is_inclusive_and_store_rule_applies_alongside_country_rule(
    spark, tmp_path
):
    logs = (
        LogsBuilder()
        .rule(5, active_from=NOON, active_to=NOON + timedelta(days=1))
        .rule(9, active_to=None)
    )
    logs.rule(7, store_no=2)
    for task_id, offset in {
        "before": -0.001,
        "first": 0,
        "last": 86_400,
        "after": 86_400.001,
    }.items():
        logs.task(task_id, NOON + timedelta(seconds=offset))
    logs.task("both", NOON, store_no=2)
    deadlines_df = task_deadlines(spark, logs.write(tmp_path)).selectExpr(
        "task_id", "grace_days", "day(due_date)"
    )
    assert sorted(collect_rows(deadlines_df)) == [
        ("both", 5, 8),
        ("both", 7, 8),
        ("first", 5, 10),
        ("last", 5, 10),
    ]


def test_duplicate_lot_duplicates_add_event_and_latest_booking_breaks_timestamp_tie(
    spark, tmp_path
):
    logs = (
        LogsBuilder()
        .rule(5)
        .stock("2025-02-01", 9)
        .report(NOON - timedelta(days=2), "NO")
        .report(NOON, "YES")
    )
    logs.task("lot", NOON).task("lot", NOON)
    other_item = {"article_no": 7, "sub_article_no": 7}
    for day in ("2025-02-27", "2025-02-28"):
        logs.stock(f"{day} 06:00", 9, **other_item).report(
            NOON, "NO", missing_date=day, **other_item
        )
        other_item["sub_article_no"] += 1
    events_df = build_missing_days(Sources(spark, logs.write(tmp_path)), DEFAULT_RUN)
    # The duplicate add follows the original on the same day, so only the first gets the earlier start date.
    assert sorted(
        collect_rows(
            events_df.selectExpr(
                "article_no", "tool", "day(missing_date)", "day(start_date)"
            )
        )
    ) == [
        (7, "bbd_missing", 28, 27),
        (100, "bbd_added", 28, 26),
        (100, "bbd_added", 28, 28),
        (100, "bbd_missing", 26, 26),
    ]


def test_stock_lookback_is_six_calendar_months_and_preserves_null_levels(
    spark, tmp_path
):
    bookings = {
        1: [("2024-08-28 00:00", 5)],
        2: [("2024-08-27 23:59:59", 5)],
        3: [
            ("2025-02-01", 5),
            (NOON, 6),
            (NOON, 7),
            (NOON + timedelta(microseconds=1), 8),
        ],
        4: [("2025-02-01", 5), ("2025-02-02", None)],
    }
    logs = LogsBuilder()
    for article, events in bookings.items():
        logs.report(NOON, "NO", article_no=article)
        for at, level in events:
            logs.stock(at, level, article_no=article)
    levels_df = stock_at_report(spark, logs.write(tmp_path)).select(
        "article_no", "syst_stock"
    )
    assert dict(collect_rows(levels_df)) == {1: 5, 2: None, 3: 7, 4: None}


def test_report_matches_deletion_strictly_between_one_second_before_and_two_after(
    spark, tmp_path
):
    logs = LogsBuilder()
    for listing, offset in enumerate([-1, -0.999, 1.999, 2]):
        lot = {"country_code": "PT", "sub_article_no": listing}
        logs.task(str(offset), NOON, best_before="2025-03-01", is_deleted=True, **lot)
        logs.report(NOON + timedelta(seconds=offset), "NO", **lot)
    reasons = dict(
        collect_rows(
            untraceable_tasks(spark, logs.write(tmp_path)).select("task_id", "reason")
        )
    )
    assert reasons == {
        "-1": "untraceable",
        "-0.999": "missing_only",
        "1.999": "missing_only",
        "2": "untraceable",
    }


def test_cart_matches_lot_within_one_second_and_done_status_wins_tie(spark, tmp_path):
    carts = {
        "-2": ["OPEN"],
        "-1": ["OPEN"],
        "1.9": ["OPEN"],
        "2": ["OPEN"],
        "0": ["OPEN", "DONE"],
    }
    logs = LogsBuilder()
    for listing, (offset, statuses) in enumerate(carts.items()):
        logs.task(offset, NOON, is_deleted=True, sub_article_no=listing)
        for status in statuses:
            logs.check(
                status + offset,
                NOON + timedelta(seconds=float(offset)),
                status,
                3,
                sub_article_no=listing,
            )
    recovered_df = recovered_checks(spark, logs.write(tmp_path)).select(
        "task_id", "status"
    )
    assert dict(collect_rows(recovered_df)) == {
        "-2": "DONE",
        "-1": "OPEN",
        "1.9": "OPEN",
    }


def test_cart_quantity_is_zero_without_checks_and_null_without_quantities(
    spark, tmp_path
):
    logs = (
        LogsBuilder()
        .check("a", "2025-02-02", "OPEN", None)
        .check("b", "2025-02-03", "OPEN", 3)
    )
    logs.check("b", "2025-02-04", "OPEN", 9, ingested_at="2025-02-05").check(
        "b", "2025-02-04", "DONE", 9
    )
    for day in range(1, 5):
        logs.report(f"2025-02-0{day}", "NO")
    balances_df = cart_quantity_at_report(spark, logs.write(tmp_path)).orderBy(
        "changed_at"
    )
    assert collect_rows(balances_df.select("cart_quantity", "checks_seen")) == [
        (0, 0),
        (None, 1),
        (3, 2),
        (0, 2),
    ]


def test_gap_of_exactly_thirty_minutes_does_not_split_check_round(spark, tmp_path):
    logs = LogsBuilder()
    for at in ["2025-02-01 23:45", "2025-02-02 00:15", "2025-02-02 00:45:00.001"]:
        logs.check(at, at, "OPEN", 1)
    rounds_df = staff_check_rounds(spark, logs.write(tmp_path)).orderBy("started_at")
    assert [row.checks for row in rounds_df.collect()] == [2, 1]


def test_concatenated_keys_collide_across_stores(spark, tmp_path):
    logs = (
        LogsBuilder()
        .task("a", NOON, store_no=1, article_no=23)
        .report(NOON, "NO", store_no=12, article_no=3)
    )
    logs.task("b", NOON).task("c", NOON, sub_article_no=None)
    assert collect_rows(item_key_collisions(spark, logs.write(tmp_path))) == [
        ("RO", 4, 2, 1, 2)
    ]


def test_stock_lookup_has_no_offset_when_all_time_zones_are_utc(spark, tmp_path):
    logs = (
        LogsBuilder({"RO": "UTC"}).task("a", "2025-02-20").check("a", NOON, "OPEN", 4)
    )
    source_dir = (
        logs.stock("2025-02-20", 1)
        .stock(NOON - timedelta(minutes=30), 2)
        .write(tmp_path)
    )
    utc_run = replace(DEFAULT_RUN, business_zone="UTC", stock_zone="UTC")
    assert [
        stock_at_task(spark, source_dir, run).first().syst_stock
        for run in (DEFAULT_RUN, utc_run)
    ] == [1, 2]
