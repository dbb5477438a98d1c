"""Tests for splitting carts by action when stores share a check id."""

from __future__ import annotations

from datetime import datetime, time

from shelfwatch.config import DEFAULT_RUN
from shelfwatch.plans.actions import split_by_action_deduplicated
from shelfwatch.vocabulary import ACTIONED, CHECK_KEY, UNKNOWN_ACTION
from tests.support import assert_same_rows, collect_rows

MIDNIGHT = datetime.combine(DEFAULT_RUN.last_day, time())
CART_QUANTITY = 99
CART_SCHEMA = "check_id string, store_no long"
RESULT_SCHEMA = f"{CART_SCHEMA}, action_name string, status string, quantity long"


def _split(carts_df, results_df):
    timestamp_literal = f"TIMESTAMP_NTZ '{MIDNIGHT}'"
    carts_df = carts_df.selectExpr(
        "*", "'RO' AS country_code", f"{CART_QUANTITY}L AS quantity"
    )
    results_df = results_df.selectExpr(
        "*",
        "'RO' AS country_code",
        f"{timestamp_literal} AS changed_at",
        f"{timestamp_literal} AS partition_time",
    )
    return split_by_action_deduplicated(
        carts_df, results_df, DEFAULT_RUN, CHECK_KEY
    ).select("check_id", "store_no", "tool", "quantity")


def test_prefers_same_store_then_lowest_store_with_completed_result(spark):
    carts = [
        ("shared", 1),
        ("shared", 3),
        ("shared", 4),
        ("unfinished", 1),
        ("nameless", 1),
        ("silent", 1),
    ]
    results = [
        ("shared", 1, "DONATE", "ERROR", 10),
        ("shared", 2, "DONATE", "DONE", 20),
        ("shared", 3, "DONATE", "DONE", 30),
        ("unfinished", 2, "DONATE", None, 40),
        ("nameless", 2, None, "OPEN", 50),
    ]
    actual_df = _split(
        spark.createDataFrame(carts, CART_SCHEMA),
        spark.createDataFrame(results, RESULT_SCHEMA),
    )
    donated = f"{ACTIONED}_DONATE"
    unknown = f"{ACTIONED}_{UNKNOWN_ACTION}"
    expected = [
        ("shared", 1, donated, 20),
        ("shared", 3, donated, 30),
        ("shared", 4, donated, 20),
    ]
    assert_same_rows(
        collect_rows(actual_df),
        [
            *expected,
            ("nameless", 1, unknown, 50),
            ("silent", 1, unknown, CART_QUANTITY),
        ],
    )


def test_shared_check_id_does_not_cause_join_explosion(spark):
    # A many-to-many join of these stores would produce ten billion rows.
    stores_df = spark.range(100_000).selectExpr("'same' AS check_id", "id AS store_no")
    results_df = stores_df.selectExpr(
        "*", "'DONATE' AS action_name", "'DONE' AS status", "store_no AS quantity"
    )
    counts = (
        _split(stores_df, results_df)
        .selectExpr("count(*)", "count_if(quantity = store_no)")
        .first()
    )
    assert tuple(counts) == (100_000, 100_000)
