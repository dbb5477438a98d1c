"""Column mappings from the published tables to the schemas used by the dashboard and its drill-downs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.vocabulary import ADDED, MISSING

DEFAULT_DATA_SOURCE = "store systems"

_EPOCH_TIMESTAMP_SQL = "timestamp_ntz'1970-01-01 00:00:00'"

# Each dict maps dashboard column names to SQL expressions over a published table.
# The dashboard expects a placeholder value when a row has no task ID or timestamp.
_STEP_COLUMNS = {
    "PK": "step_key",
    "PK2": "work_key",
    "PK3": "item_key",
    "PK4special": "phase_key",
    "PK5notactioned": "work_key",
    "id": "coalesce(task_id, 'NO_ID')",
    "Country": "country_code",
    "Store_no": "store_no",
    "Store_name": "store_name",
    "Date": "work_date",
    "Department_no": "department_no",
    "Department_name": "department_name",
    "PMMG": "main_group_no",
    "PMG": "group_no",
    "PMsG": "subgroup_no",
    "Article_no": "sub_article_no",
    "Article_id": "article_id",
    "Article_name": "article_name",
    "Lot_number": "lot_no",
    "Best_before_date": "best_before",
    "Best_before_date_retro": "retro_best_before",
    "Bbd_source": "date_source",
    "Grace_period": "grace_days",
    "Tool": "tool",
    "Creation_date": "start_date",
    "Creation_timestamp": "started_at",
    "Change_date": f"if(workflow = 'missing', changed_at, {_EPOCH_TIMESTAMP_SQL})",
    "Timestamp_task_completion": f"if(workflow = 'checked', completed_at, {_EPOCH_TIMESTAMP_SQL})",
    "Creation_user": "created_by",
    "User_type": "user_type",
    "Is_added_directly": "added_directly",
    "Day_usage_counter_ADDED": "usage_added",
    "Day_usage_counter_REMOVED": "usage_removed",
    "Day_usage_counter_ACTIONED": "usage_actioned",
    "Day_expiry_counter": "days_to_expiry",
    "Days_to_execution_counter": "days_to_execution",
    "Reaction_time": "reaction_time",
    "Quantity_manipulated": "quantity",
    "Quantity_in_actions": "cart_quantity",
    "Syst_stock": "syst_stock",
    "Mado_stock": "mado_stock",
    "Available_stock": "available_stock",
    "Data_source": "data_source",
}

# The last seven columns describe store closures. They are always null because closed days are filtered out.
DASHBOARD_COLUMNS = _STEP_COLUMNS | {
    "Tool_new": "tool_new",
    "Tool_categ": "workflow",
    "Tool_order": "tool_order",
    "Last_tool_numbered": "last_order",
    "Date_Tool_numbered": "sort_key",
    "current_state": "current_state",
    "current_state_aux": "current_state",
    "latest_current_state": "latest_state",
    "state_of_to_be_added_and_to_be_checked": "open_state",
    "state_of_checked": "checked_state",
    "Syst_stock_end_of_day": "day_end_syst_stock",
    "Mado_stock_end_of_day": "day_end_mado_stock",
    "Available_stock_end_of_day": "day_end_net_stock",
    "countryCode": "string(NULL)",
    "storeNumber": "bigint(NULL)",
    "salesLine": "string(NULL)",
    "status": "string(NULL)",
    "timezone": "string(NULL)",
    "startDate": "date(NULL)",
    "endDate": "date(NULL)",
}

MISSING_DAYS_COLUMNS = _STEP_COLUMNS | {
    "id": "'NO_ID'",
    "Date": "missing_date",
    "Change_date": "changed_at",
    "Timestamp_task_completion": _EPOCH_TIMESTAMP_SQL,
    "Creation_user": "changed_by",
    "Day_usage_counter_REMOVED": "int(NULL)",
    "Day_usage_counter_ACTIONED": "int(NULL)",
    "Days_to_execution_counter": "days_to_add",
    "Tool_general": "tool",
    "toolOrder": "tool_order",
    "articleNumber": "article_no",
    "bundleNumber": "bundle_no",
    "variantNumber": "variant_no",
    "hasBbdNew": "if(best_before IS NULL, 'NO', 'YES')",
    "isAddedOnMissingDate": f"if(added_that_day, '{ADDED}', '{MISSING}')",
    "systStockLatestOnTheDay": "day_end_syst_stock",
    "systStockDateLatestOnTheDay": "day_end_syst_at",
    "madoStockLatestOnTheDay": "day_end_mado_stock",
    "madoStockDateLatestOnTheDay": "day_end_mado_at",
    "availableStockLatestOnTheDay": "day_end_available_stock",
}

_LOT_COLUMNS = {
    "countryCode": "country_code",
    "salesLine": "sales_line",
    "storeNumber": "store_no",
    "id": "task_id",
    "articleNumber": "article_no",
    "bundleNumber": "bundle_no",
    "variantNumber": "variant_no",
    "subsystemArticleNumber": "sub_article_no",
    "lotNumber": "lot_no",
    "bestBeforeDate": "best_before",
    "bbdSource": "date_source",
    "quantity_to_be_checked": "task_quantity",
    "creationDateBL": "task_created_at",
    "creationUserBL": "task_creator",
    "changeDateBL": "first_local",
    "changeUserBL": "task_changed_by",
    "logicallyDeleted": "is_deleted",
    "lastLogicallyDeleted": "last_deleted",
    "lastChangeDate": "last_local",
    "lastChangeDateWhenBBDStockZeroANDdeleted": "zero_stock_at",
    "bbdRuleId": "rule_id",
    "gracePeriod": "grace_days",
    "dateEnteringGracePeriod": "grace_start",
    "dateWhenFirstlyNeededToBeRemoved": "due_date",
    "departmentNumber": "department_no",
    "mainMerchandiseGroup": "main_group_no",
    "merchandiseGroup": "group_no",
    "merchandiseSubgroup": "subgroup_no",
    "bbdCheckId": "check_id",
    "quantity_checked": "check_quantity",
    "changeDateBC": "check_local",
    "changeDateBCUTC": "check_utc",
    "creationUserBC": "checked_by",
    "creationUser2": "actor",
    "checkUser": "check_user",
    "previousStatus": "previous_status",
    "nextStatus": "next_status",
    "isChecked": "is_checked",
    "isNotFound": "is_not_found",
    "isRemoved": "is_removed",
    "bc_different": "in_other_cart",
    "bc_not_null_and_different": "in_other_cart",
    "dateFirstOccurenceBbdChecked": "checked_on",
    "dateWhenAddedToCart": "date(cart_at)",
    "timestampWhenAddedToCart": "cart_at",
    "dateWhenNotFound": "date(not_found_at)",
    "timestampWhenNotFound": "not_found_at",
}

LEDGER_COLUMNS = _LOT_COLUMNS | {
    "statusBbdChecked": "status",
    "quantity": "check_quantity",
}

TASK_DAYS_COLUMNS = _LOT_COLUMNS | {
    "cv": "string(branch)",
    "Date": "work_date",
    "status": "status",
    "quantity": "quantity",
    "timestampWhenActioned": "closed_at",
    "isBbdDue": "is_past_date",
    "shouldBeChecked": "should_be_checked",
}


def build_select_exprs(column_mapping: Mapping[str, str]) -> list[str]:
    """Build aliased SQL expressions for the dashboard columns. The table must have a ``data_source`` column."""
    return [f"{expr} AS `{name}`" for name, expr in column_mapping.items()]


def dashboard_view(
    df: DataFrame,
    column_mapping: Mapping[str, str] = DASHBOARD_COLUMNS,
    data_source: str = DEFAULT_DATA_SOURCE,
) -> DataFrame:
    """Project a table onto the dashboard schema. The default mapping is for the operations fact table.

    This is only a projection, so filters on the result still get partition pruning.
    """
    return df.withColumn("data_source", F.lit(data_source)).selectExpr(
        *build_select_exprs(column_mapping)
    )
