"""Tests that a single hot item does not cause an extra shuffle for all other items."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwatch.operators.skew import HotKeys
from shelfwatch.operators.temporal import asof_join
from shelfwatch.plans.missing_days import build_missing_days
from shelfwatch.plans.operations import build_checked_facts
from shelfwatch.plans.preview import build_preview_task_days
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.scratch import stored
from shelfwatch.vocabulary import ITEM_KEY
from tests.logs import LogsBuilder
from tests.support import assert_same_rows, get_physical_plan, collect_rows
from tests.tangled_logs import RUN


def _get_plan_above_last_union(df):
    downstream_plan, union, _ = get_physical_plan(df).partition("Union")
    assert union
    return downstream_plan


def _hot(df, keys):
    return HotKeys(
        tuple(keys), frozenset(row[0] for row in df.select(F.xxhash64(*keys)).collect())
    )


@pytest.mark.parametrize(
    "at", ["asked", {"": "asked", "again_": "asked"}], ids=["one time", "two times"]
)
def test_asof_join_callback_receives_complete_groups_without_full_shuffle(spark, at):
    probes_df = spark.createDataFrame(
        [(1, 1), (1, 3), (2, 1), (2, 1), (None, 1)], "item int, asked int"
    )
    events_df = spark.createDataFrame(
        [(1, 0, 5), (1, 2, 7), (2, 0, 9)], "item int, booked int, level int"
    )

    def add_item_total(joined_df):
        return joined_df.select(
            "item", "asked", F.sum("found").over(Window.partitionBy("item"))
        )

    hot_keys = _hot(probes_df.where("item = 1"), ["item"])
    result_df = asof_join(
        probes_df,
        events_df,
        ["item"],
        at=at,
        event_time="booked",
        values={"found": "level"},
        hot=hot_keys,
        then=add_item_total,
    )
    assert "Exchange" not in _get_plan_above_last_union(result_df)
    assert_same_rows(
        collect_rows(result_df),
        [(1, 1, 12), (1, 3, 12), (2, 1, 18), (2, 1, 18), (None, 1, None)],
    )


def test_non_hot_item_steps_are_not_shuffled_after_stock_lookup(
    spark, tmp_path, monkeypatch
):
    logs = LogsBuilder().rule(3)
    created_date = RUN.last_day - timedelta(2)
    for article in (1, 2):
        logs.task(
            f"waits-{article}",
            created_date,
            best_before=RUN.last_day,
            article_no=article,
        )
        logs.stock(created_date - timedelta(3), 5, article_no=article)
    sources = Sources(spark, logs.write(tmp_path))
    task_days_df = stored(build_preview_task_days(sources, RUN))
    missing_days_df = stored(build_missing_days(sources, RUN))
    expected = collect_rows(
        build_checked_facts(sources, RUN, task_days_df, missing_days_df)
    )

    hot_keys = _hot(sources.stock.where("article_no = 1"), ITEM_KEY)
    original_hot = sources.profile.hot
    monkeypatch.setattr(
        sources.profile,
        "hot",
        lambda keys, *logs: hot_keys if keys == ITEM_KEY else original_hot(keys, *logs),
    )
    facts_df = build_checked_facts(sources, RUN, task_days_df, missing_days_df)
    assert len(expected) == 6 and "Exchange" not in _get_plan_above_last_union(facts_df)
    assert_same_rows(collect_rows(facts_df), expected)
