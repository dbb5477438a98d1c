"""Tests for the rule coverage and key skew audits, with hand-computed expected results."""

from __future__ import annotations

from shelfwatch.audits.keys import key_skew_profile
from shelfwatch.audits.rules import explain_uncovered, rule_gaps
from shelfwatch.sources.catalog import Sources
from tests.logs import LogsBuilder
from tests.support import collect_rows
from tests.tangled_logs import generate_random_logs


def test_uncovered_tasks_report_reason_and_nearest_store_or_country_periods(
    spark, tmp_path, either_size
):
    logs = LogsBuilder().rule(3, active_from="2025-01-05", active_to="2025-01-10")
    logs.rule(3, store_no=1, active_from="2025-01-20", active_to="2025-01-25").rule(
        3, store_no=2
    )
    logs.rule(3, rule_id="off", is_active=False).rule(3, rule_id="off", active_to=None)
    logs.rule(3, rule_id="off", active_to="2018-01-01").rule(
        3, rule_id="theirs", store_no=2
    )
    for task_id, day in {
        "early": 4,
        "at the end": 10,
        "between": 15,
        "at the start": 20,
        "late": 26,
    }.items():
        logs.task(task_id, f"2025-01-{day:02}").task(task_id, f"2025-01-{day:02}")
    for rule_id in ("off", "theirs", "mistyped", None):
        logs.task(str(rule_id), "2025-01-07", rule_id=rule_id)
    sources = Sources(
        spark, logs.task("timeless", "2025-01-07", created_at=None).write(tmp_path)
    )
    uncovered_df = explain_uncovered(sources.tasks, sources.rules)
    assert sorted(
        collect_rows(
            uncovered_df.selectExpr(
                "task_id", "reason", "day(lapsed_at)", "day(resumes_at)"
            )
        )
    ) == [
        ("None", "no_rule_id", None, None),
        ("between", "between_periods", 10, 20),
        ("early", "not_yet_in_force", None, 5),
        ("late", "lapsed", 25, None),
        ("mistyped", "unknown_rule", None, None),
        ("off", "never_in_force", None, None),
        ("theirs", "other_stores", None, None),
        ("timeless", "no_creation_time", None, None),
    ]


def test_adding_rules_for_reported_ranges_closes_all_fixable_gaps(spark, tmp_path):
    logs = generate_random_logs(seed=1)
    gaps = (
        rule_gaps(spark, logs.write(tmp_path / "before"))
        .dropna(subset=["rule_id", "first_created_at"])
        .collect()
    )
    for gap in gaps:
        logs.rule(
            1,
            **gap.asDict(),
            active_from=gap.first_created_at,
            active_to=gap.last_created_at,
        )
    remaining_gaps_df = rule_gaps(spark, logs.write(tmp_path / "after"))
    assert (
        gaps
        and remaining_gaps_df.dropna(subset=["rule_id", "first_created_at"]).isEmpty()
    )


def test_skew_profile_detects_hot_item_key_and_null_listing_key(spark, tmp_path):
    logs = LogsBuilder()
    for article in [*range(100), 99, *[100] * 101]:
        logs.stock("2025-01-01", 1, article_no=article)
    for check_id, listing in {"a": None, "b": None, "c": None, "d": 1}.items():
        logs.check(check_id, "2025-01-01", "OPEN", 1, sub_article_no=listing)
    profile = {
        row[:2]: row[3:]
        for row in collect_rows(key_skew_profile(spark, logs.write(tmp_path)))
    }
    assert profile["stock", "item"] == (101, 202, 1, 2, 101, 0.5)
    assert profile["checks", "listing"] == (2, 4, 1, 3, 3, 0.75) and profile[
        "checks", "check"
    ] == (4, 4, 1, 1, 1, 0.25)
