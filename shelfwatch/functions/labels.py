"""Dashboard labels: user categories, display names and concatenated keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.clocks import ColumnLike, column
from shelfwatch.vocabulary import (
    ITEM_KEY,
    REPORT_JOB_ALIAS,
    REPORT_JOB_USER,
    THREE_DIGIT_COUNTRIES,
)

HUMAN_USER = "User"


def classify_check_creator(user: ColumnLike) -> Column:
    """Keep system user names (``BBD``); map all other check creators, including null, to ``HUMAN_USER``."""
    user = column(user)
    return F.when(user.contains("BBD"), user).otherwise(HUMAN_USER)


def classify_task_creator(user: ColumnLike) -> Column:
    """Classify like ``classify_check_creator``, but also treat merchandise feeds (``MMS``) as system users."""
    user = column(user)
    return F.when(user.contains("BBD") | user.contains("MMS"), user).otherwise(
        HUMAN_USER
    )


def user_type(user: ColumnLike) -> Column:
    """Map email addresses and full names to ``HUMAN_USER``; leave other values, including null, unchanged."""
    user = column(user)
    return F.when(user.contains("@") | user.contains(" "), HUMAN_USER).otherwise(user)


def normalize_user(user: ColumnLike) -> Column:
    """Replace the alias of the missing-date report job with the canonical name used by the dashboard."""
    user = column(user)
    return F.when(user == REPORT_JOB_ALIAS, REPORT_JOB_USER).otherwise(user)


def zero_pad(number: ColumnLike, width: Column) -> Column:
    """Left-pad a number with zeros. Unlike ``lpad``, this never truncates."""
    digits = column(number).cast("string")
    return F.lpad(digits, F.greatest(F.length(digits), width), "0")


def department_name() -> Column:
    """``007. Fresh fish`` from ``7. Fresh fish``; null if the description has no second piece."""
    width = F.when(F.col("country_code").isin(*THREE_DIGIT_COUNTRIES), 3).otherwise(2)
    title = F.get(F.split("department_desc", "[.] "), 1)
    return F.concat(zero_pad("department_no", width), F.lit(". "), title)


def store_name() -> Column:
    """Build the store label, such as ``03. Riverside``; null if the store has no description."""
    return F.concat(zero_pad("store_no", F.lit(2)), F.lit(". "), "store_desc")


def article_id() -> Column:
    """Encode the article, variant and bundle numbers as a single id; null on 64-bit overflow."""
    return F.expr(
        "try_cast(article_no * 1000000BD + variant_no * 1000BD + bundle_no AS bigint)"
    )


def concat_key(*cols: ColumnLike) -> Column:
    """Concatenate columns as a string without separators; null if any column is null.

    Different inputs can collide, so use these keys for display only, never for grouping.
    """
    return F.concat(F.lit(""), *cols)


def item_key() -> Column:
    """Concatenate the item key columns and the listing (``sub_article_no``) into a display key."""
    return concat_key(*ITEM_KEY, "sub_article_no")
