"""Stages that sort daily rows scale their partition count with the row count without changing the results."""

from __future__ import annotations

from datetime import timedelta

from shelfwatch.operators.groups import GroupedRows
from shelfwatch.operators.sizing import TASK_ROWS_SETTING
from shelfwatch.plans.preview import build_preview_task_days
from shelfwatch.plans.steps import resolve_day_steps, with_reaction
from shelfwatch.session import overridden_setting
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.scratch import stored
from shelfwatch.vocabulary import TO_BE_CHECKED
from tests.logs import LogsBuilder
from tests.support import assert_same_rows, collect_rows
from tests.tangled_logs import RUN


def test_lot_partition_count_scales_with_exploded_day_count(spark, tmp_path):
    logs = LogsBuilder().rule(3)
    created_date = RUN.last_day - timedelta(21)
    for i in range(20):
        logs.task(f"waits-{i}", created_date, best_before=created_date + timedelta(2))
    sources = Sources(spark, logs.write(tmp_path))
    expected = collect_rows(
        resolve_day_steps(build_preview_task_days(sources, RUN), RUN)
    )
    with overridden_setting(spark, TASK_ROWS_SETTING, 20):
        resolved_df = resolve_day_steps(build_preview_task_days(sources, RUN), RUN)
    assert len(expected) >= 400 and resolved_df.rdd.getNumPartitions() >= 20
    assert_same_rows(collect_rows(resolved_df), expected)


def test_lot_partition_count_still_scales_when_deletions_are_not_broadcast(
    spark, tmp_path
):
    logs = LogsBuilder().rule(3)
    created_date = RUN.last_day - timedelta(21)
    for i in range(20):
        logs.task(f"waits-{i}", created_date, best_before=created_date + timedelta(2))
    logs.task(
        "deleted-early",
        created_date,
        best_before=created_date + timedelta(15),
        is_deleted=True,
    )
    sources = Sources(spark, logs.write(tmp_path))
    expected = collect_rows(
        resolve_day_steps(build_preview_task_days(sources, RUN), RUN)
    )
    with (
        overridden_setting(spark, TASK_ROWS_SETTING, 20),
        overridden_setting(spark, "spark.sql.shuffle.partitions", 40),
        overridden_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        resolved_df = resolve_day_steps(build_preview_task_days(sources, RUN), RUN)
        assert len(expected) >= 400 and resolved_df.rdd.getNumPartitions() >= 20
        assert_same_rows(collect_rows(resolved_df), expected)


def test_step_window_partition_count_follows_rows_per_task_setting(spark):
    steps_df = stored(
        spark.range(200).selectExpr(
            "string(id div 4) AS task_id",
            "'RO' AS country_code",
            "1 AS store_no",
            "date'2025-03-01' + int(id % 4) AS work_date",
            f"'{TO_BE_CHECKED}' AS tool",
            "2 AS tool_order",
            "3 AS grace_days",
            "'somebody' AS checked_by",
        )
    )
    with overridden_setting(spark, TASK_ROWS_SETTING, 10):
        reaction_df = with_reaction(steps_df)
    assert reaction_df.rdd.getNumPartitions() == 20
    assert_same_rows(collect_rows(reaction_df), collect_rows(with_reaction(steps_df)))


def test_costly_group_partition_count_follows_rows_per_task_setting(spark):
    df = stored(spark.range(200))
    with overridden_setting(spark, TASK_ROWS_SETTING, 10):
        grouped_df = GroupedRows.of_costly(df, ["id"]).rows()
    assert grouped_df.rdd.getNumPartitions() == 20 and grouped_df.count() == 200
