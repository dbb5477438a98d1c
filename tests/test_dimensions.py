"""Tests for each join type of join_applicable_rules against a brute-force reference."""

from __future__ import annotations

import re
from datetime import datetime
from itertools import product

import pytest

from shelfwatch.operators.dimensions import join_applicable_rules
from shelfwatch.sources.catalog import Sources
from tests.logs import LogsBuilder
from tests.support import assert_same_rows, get_physical_plan, collect_rows

EARLY, BORDER, LATE = (datetime(2025, 3, day) for day in (1, 2, 3))


@pytest.fixture(scope="module")
def logs():
    """Build store-level, countrywide, overlapping, duplicate, expired and inactive rules, with tasks for each."""
    logs = (
        LogsBuilder()
        .rule(1, rule_id="own", store_no=1)
        .rule(2, rule_id="wide", active_to=BORDER)
    )
    logs.rule(3, rule_id="both", active_from=BORDER).rule(
        4, rule_id="both", store_no=1, active_to=BORDER
    )
    logs.rule(3, rule_id="both", active_from=BORDER).rule(
        None, rule_id="both", store_no=2
    )
    logs.rule(5, rule_id="off", is_active=False).rule(6, rule_id="off", active_to=None)
    task_cases = product(
        ["RO", "PT"],
        [1, 1, 2, 3, None],
        ["own", "wide", "both", "off", None],
        [EARLY, BORDER, LATE, None],
    )
    for country, store, rule_id, created_at in task_cases:
        logs.task(
            "lot",
            EARLY,
            country_code=country,
            store_no=store,
            rule_id=rule_id,
            created_at=created_at,
        )
    return logs


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_matches_only_same_store_and_countrywide_rules(
    spark, logs, tmp_path, either_size, how
):
    sources = Sources(spark, logs.write(tmp_path))
    expected = []
    tasks_df = sources.tasks.select("country_code", "store_no", "rule_id", "created_at")
    for country, store, rule_id, created_at in collect_rows(tasks_df):
        matches = [
            (rule["grace_days"],)
            for rule in logs.rows["merchandise_rules"]
            if (rule["country_code"], rule["rule_id"], rule["is_active"])
            == (country, rule_id, True)
            and rule["store_no"] in (None, store)
            and created_at
            and rule["active_from"] <= created_at <= (rule["active_to"] or datetime.min)
        ]
        by_join_type = {
            "inner": matches,
            "left": matches or [(None,)],
            "left_semi": [()] * bool(matches),
        }
        expected += [
            (country, store, rule_id, created_at, *values)
            for values in by_join_type.get(how, [()] * (not matches))
        ]
    joined_df = join_applicable_rules(tasks_df, sources.rules, ["grace_days"], how)
    assert not re.search("Join condition: .*_store", get_physical_plan(joined_df))
    assert_same_rows(collect_rows(joined_df), expected)
