"""Tests that zero morning stock is imputed from the same day and state while rows stay partitioned by task."""

from __future__ import annotations

from shelfwatch.operators.versions import get_first_in_group
from shelfwatch.plans.steps import TASK_ITEM_KEY, with_repaired_stock
from shelfwatch.sources.scratch import stored
from tests.support import collect_rows, get_shuffle_keys


def test_stock_repair_and_step_deduplication_share_one_shuffle(spark):
    steps_df = spark.createDataFrame(
        [
            (1, "found", 2, "waits", 0),
            (1, "found", 4, "carted", 5),
            (1, "other", 5, "actioned", 9),
            (2, "found", 2, "waits", 0),
            (3, None, 2, "waits", 0),
            (3, None, 4, "carted", 7),
        ],
        "work_date int, current_state string, tool_order int, tool string, syst_stock int",
    ).selectExpr(
        "*", *(f"1 AS {name}" for name in [*TASK_ITEM_KEY, "branch", "status"])
    )
    deduplicated_df = get_first_in_group(
        with_repaired_stock(stored(steps_df)),
        TASK_ITEM_KEY,
        ["work_date", "tool"],
        ["branch"],
    )
    assert len(get_shuffle_keys(deduplicated_df)) == 1
    assert sorted(
        collect_rows(
            deduplicated_df.where("tool = 'waits'").select("work_date", "syst_stock")
        )
    ) == [(1, 5), (2, 0), (3, 7)]
