"""The weekly usage scorecard shuffles one row per task and week while still counting each case once per group."""

from __future__ import annotations

from datetime import date, timedelta

from shelfwatch.reports.usage import compute_weekly_usage
from shelfwatch.sources.scratch import stored
from shelfwatch.vocabulary import ARTICLE_COLUMNS, TO_BE_CHECKED
from tests.support import assert_same_rows, collect_rows, get_shuffle_keys

MONDAY = date(2025, 3, 3)


def test_case_in_two_departments_counts_once_per_store_and_country(spark):
    week_rows = [
        (1, 7, MONDAY + timedelta(day), "to_be_checked", day > 0) for day in range(7)
    ]
    other_rows = [
        (1, None, MONDAY, "to_be_actioned", False),
        (2, 7, MONDAY, None, None),
    ]
    fact_df = spark.createDataFrame(
        week_rows * 2 + other_rows,
        "store_no long, department_no long, work_date date, current_state string, pending boolean",
    ).selectExpr(
        "*",
        "'RO' AS country_code",
        f"'{TO_BE_CHECKED}' AS tool",
        f"if(pending, '{TO_BE_CHECKED}_pending', '{TO_BE_CHECKED}') AS tool_new",
        *(f"1 AS {name}" for name in ["task_id", *ARTICLE_COLUMNS, "sub_article_no"]),
    )
    usage_df = compute_weekly_usage(stored(fact_df))
    assert not any("work_date" in keys for keys in get_shuffle_keys(usage_df))
    assert_same_rows(
        collect_rows(
            usage_df.select(
                "level",
                "store_no",
                "department_no",
                "cases",
                "done_cases",
                "carried_over",
            )
        ),
        [
            ("department", 1, 7, 7, 0, 6),
            ("department", 1, None, 1, 1, 0),
            ("department", 2, 7, 1, 0, 0),
            ("store", 1, None, 7, 1, 6),
            ("store", 2, None, 1, 0, 0),
            ("country", None, None, 8, 1, 6),
        ],
    )
