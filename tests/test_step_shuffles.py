"""Tests that a task's daily rows go to the same shuffle partition, so they compress well."""

from __future__ import annotations

from datetime import timedelta
from itertools import product

from shelfwatch.operators.versions import get_first_in_group, get_first_version
from shelfwatch.plans.preview import build_preview_task_days
from shelfwatch.plans.steps import resolve_day_steps
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.scratch import stored
from tests.logs import LogsBuilder
from tests.support import assert_same_rows, collect_rows, get_shuffle_keys
from tests.tangled_logs import RUN


def test_first_in_group_matches_first_version_with_nulls_and_duplicates(spark):
    rows = list(product(["a", None], [1, 2, None], ["x", None], [2, 1, 1]))
    df = spark.createDataFrame(rows, "lot string, day int, status string, place int")
    first_rows = collect_rows(
        get_first_in_group(df, ["lot"], ["day", "status"], ["place"])
    )
    assert len(first_rows) == 12
    assert_same_rows(
        first_rows,
        collect_rows(get_first_version(df, ["lot", "day", "status"], ["place"])),
    )


def test_materialized_task_days_are_resolved_in_one_shuffle_by_task(spark, tmp_path):
    created_date = RUN.last_day - timedelta(9)
    input_dir = (
        LogsBuilder()
        .rule(3)
        .task("waits", created_date, best_before=created_date + timedelta(2))
        .write(tmp_path)
    )
    resolved_df = resolve_day_steps(
        stored(build_preview_task_days(Sources(spark, input_dir), RUN)), RUN
    )
    (shuffle_keys,) = get_shuffle_keys(resolved_df)
    assert "task_id" in shuffle_keys and "work_date" not in shuffle_keys
    assert sorted(row.work_date for row in resolved_df.collect()) == [
        created_date + timedelta(offset) for offset in range(10)
    ]
