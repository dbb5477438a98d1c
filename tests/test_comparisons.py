"""Tests for comparing tables by row hashes and computing an update's rows only once."""

from __future__ import annotations

from dataclasses import replace

from shelfwatch.operators.sets import row_hashes
from shelfwatch.operators.skew import filter_by_scope
from shelfwatch.sources.scratch import stored


def test_row_hashes_are_computed_before_scope_join(spark):
    df = spark.createDataFrame(
        [(1, "a"), (None, "b"), (2, "c")], "key int, note string"
    )
    scope_df = spark.createDataFrame([(1,), (None,)], "key int")
    filtered_df = filter_by_scope(
        df.select("key", *row_hashes(["note"])), scope_df, as_given=True
    )
    assert sorted(str(row.key) for row in filtered_df.collect()) == ["1", "None"]
    plan = filtered_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("xxhash64(0")
