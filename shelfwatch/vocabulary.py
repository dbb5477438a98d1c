"""Key columns of the data model, and constants used by the store systems and the dashboard.

All string comparisons are exact and case-sensitive, because the store systems spell the same user
differently in different columns.
"""

from collections.abc import Sequence
from decimal import Decimal

# Composite keys. Numbers and ids are not unique across countries, so each key starts with the country.
STORE_KEY = ["country_code", "store_no"]
TASK_KEY = [*STORE_KEY, "task_id"]
CHECK_KEY = [*STORE_KEY, "check_id"]
ARTICLE_COLUMNS = ["article_no", "bundle_no", "variant_no"]
ITEM_KEY = [*STORE_KEY, *ARTICLE_COLUMNS]
LISTING_KEY = [*STORE_KEY, "sub_article_no"]
SHELF_DATE_KEY = [*LISTING_KEY, "best_before"]
RULE_KEY = ["country_code", "rule_id"]
HIERARCHY_COLUMNS = ["department_no", "main_group_no", "group_no", "subgroup_no"]


def order_by_selectivity(keys: Sequence[str]) -> list[str]:
    """Order key columns for shuffling and sorting, with the most selective first.

    Spark sorts on a prefix of the first column and compares whole rows only on a tie. A leading id or
    article number resolves most comparisons on the prefix, whereas the country would resolve none.
    """
    return sorted(
        keys,
        key=lambda key: (
            not key.endswith(("task_id", "check_id")),
            not key.endswith("article_no"),
        ),
    )


TASK_SHUFFLE_KEY = order_by_selectivity(TASK_KEY)
CHECK_SHUFFLE_KEY = order_by_selectivity(CHECK_KEY)

# System users, as spelled in created_by and changed_by.
EXPIRY_USER = "BBDExpired"
ZERO_STOCK_USER = "BBDStockZero"
RULE_REFRESH_USER = "BBD_RULE_REFRESH"
REPORT_JOB_USER = "scheduler_missing_bbd"
REPORT_JOB_ALIAS = "missing_bbd_job"
SYSTEM_CREATORS = (EXPIRY_USER, ZERO_STOCK_USER)

# System users, as spelled in check_user.
SYSTEM_HANDLERS = ("BBDEXPIRED", "BBDZEROSTOCK")
PLACEHOLDER_HANDLER = "placeholder_for_future_to_be_filled"

# Sources of a best-before date.
MANUAL_SOURCE = "BbdCheck"
MARKDOWN_SOURCE = "MARKDOWN"
AUTOMATIC_SOURCES = ("MMSSTORE", "MMSSTORE_INITIAL_LOAD", MARKDOWN_SOURCE)

# Stock series: total system stock and its marked-down portion.
SYSTEM_STOCK = "SYST"
MARKDOWN_STOCK = "MADO"

# Stock levels at or below this threshold count as out of stock.
EMPTY_STOCK_THRESHOLD = Decimal("0.1")

# Records created in this inclusive year range predate the workflows and are not reported.
LEGACY_YEARS = (2000, 2022)

# Workflow steps ("tools"), as the dashboard names them.
MISSING = "bbd_missing"
ADDED = "bbd_added"
TO_BE_CHECKED = "bbd_to_be_checked"
NOT_FOUND = "bbd_checked_not_found"
ADDED_TO_CART_STATUS = "bbd_checked_added_to_cart"
REMOVED = "bbd_checked_removed_from_shelf"
ACTIONED = "bbd_actioned"
EXPIRED_STATUS = "bbd_expired_without_action"
CHECKED_STATUS = "bbd_checked"
UNKNOWN_ACTION = "<unknown>"

# Countries whose department numbers have three digits; the others have two.
THREE_DIGIT_COUNTRIES = ("ES", "PT", "RO", "UA")
