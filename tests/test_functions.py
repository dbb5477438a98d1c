"""Edge-case tests for column expressions and run parameters."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shelfwatch.config import Run
from shelfwatch.functions import clocks, labels, workflow
from shelfwatch.session import default_setting


@pytest.fixture
def value_of(spark):
    """Return a helper that evaluates an expression on a single row whose columns are SQL expressions."""

    def evaluate(expression, **columns):
        df = spark.range(1).selectExpr(
            *(f"{value} AS {name}" for name, value in columns.items())
        )
        return df.select(expression).first()[0]

    return evaluate


@pytest.mark.parametrize(
    ("utc", "local"),
    [
        ("2024-10-27 00:30:00.999", "2024-10-27 03:30:00"),
        ("2024-10-27 01:30:00", "2024-10-27 03:30:00"),
        ("2024-03-31 01:00:00", "2024-03-31 04:00:00"),
        ("2025-03-09 02:30:00.5", "2025-03-09 04:30:00"),
        ("2025-03-09 00:30:00", "2025-03-09 02:30:00"),
        ("1969-12-31 12:00:00.5", "1969-12-31 14:00:00"),
    ],
)
def test_utc_to_local_handles_store_and_session_dst_transitions(value_of, utc, local):
    actual = value_of(
        clocks.utc_to_local("utc", F.lit("Europe/Bucharest")),
        utc=f"timestamp_ntz'{utc}'",
    )
    assert actual == datetime.fromisoformat(local)


def test_day_start_and_end_timestamps(value_of):
    day = "date'2025-03-09'"
    assert value_of(clocks.end_of_day("day"), day=day) == datetime(
        2025, 3, 9, 23, 59, 59, 999_999
    )
    assert value_of(
        clocks.day_start_utc("day", "Europe/Bucharest"), day=day
    ) == datetime(2025, 3, 8, 22, 0, 0, 1)


@pytest.mark.parametrize(
    "text", ["2025-03-09T02:00:00.000Z", "2025-03-01T08:00:07.120Z"]
)
def test_log_timestamp_round_trip(value_of, text):
    assert (
        value_of(
            clocks.format_log_timestamp("time"), time=f"CAST('{text}' AS timestamp_ntz)"
        )
        == text
    )


def test_greatest_or_null_propagates_nulls(value_of):
    assert value_of(clocks.greatest_or_null("a", "b"), a=1, b=2) == 2
    assert value_of(clocks.greatest_or_null("a", "b"), a=1, b="int(NULL)") is None


@pytest.mark.parametrize(
    ("country", "number", "description", "name"),
    [
        ("RO", 7, "7. Fresh fish", "007. Fresh fish"),
        ("FR", 7, "7. Dairy. Eggs", "07. Dairy"),
        ("FR", 1005, "x. Wine", "1005. Wine"),
        ("FR", 7, "7.Fish and chips", None),
    ],
)
def test_department_names(value_of, country, number, description, name):
    columns = {
        "country_code": repr(country),
        "department_no": number,
        "department_desc": repr(description),
    }
    assert value_of(labels.department_name(), **columns) == name


def test_article_id_is_null_on_bigint_overflow(value_of):
    assert (
        value_of(
            labels.article_id(),
            article_no="9223372036854L",
            variant_no=775,
            bundle_no=807,
        )
        == 2**63 - 1
    )
    assert (
        value_of(
            labels.article_id(),
            article_no="9223372036854L",
            variant_no=775,
            bundle_no=808,
        )
        is None
    )


@pytest.mark.parametrize(
    ("days", "grace", "creator", "rating"),
    [
        (33, 100, "NULL", "Fast actioned"),
        (1, 3, "NULL", "Medium actioned"),
        (66, 100, "NULL", "Medium actioned"),
        (2, 3, "NULL", "Slow actioned"),
        (0, 0, "NULL", "Fast actioned"),
        (1, 0, "NULL", "Expired-no action"),
        (4, 3, "'BBDStockZero'", "Zero stock-no action"),
        ("NULL", 3, "NULL", "Not yet actioned"),
        (1, "NULL", "NULL", None),
    ],
)
def test_classify_reaction_time(value_of, days, grace, creator, rating):
    columns = {
        "days": f"int({days})",
        "grace_days": f"bigint({grace})",
        "creator": f"string({creator})",
    }
    assert (
        value_of(workflow.classify_reaction_time("days", "creator"), **columns)
        == rating
    )


def test_run_date_range_on_leap_day():
    run = Run(date(2024, 2, 29))
    assert (run.first_day, run.last_day, run.last_old_date) == (
        date(2023, 2, 28),
        date(2024, 2, 28),
        date(2024, 2, 26),
    )


def test_default_setting_respects_session_config_and_reverts_on_exit(spark):
    unset_key = "spark.shelfwatch.example"
    configured_key = "spark.sql.shuffle.partitions"
    with default_setting(spark, unset_key, 1), default_setting(
        spark, configured_key, 99
    ):
        with default_setting(spark, unset_key, 1):
            assert spark.conf.get(configured_key) != "99"
        assert spark.conf.get(unset_key) == "1"
    assert spark.conf.get(unset_key, None) is None
