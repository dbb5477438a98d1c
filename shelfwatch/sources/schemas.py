"""The declared schemas of the twelve source tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
NUMBER = LongType()
QUANTITY = DecimalType(18, 3)
FLAG = BooleanType()
TIME = TimestampNTZType()
DATE = DateType()


class SchemaError(ValueError):
    """Raised when a source table or declared column is missing, or a column has the wrong type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_STORE_FIELDS = {"country_code": TEXT, "store_no": NUMBER}
_ITEM_FIELDS = {
    **_STORE_FIELDS,
    "article_no": NUMBER,
    "bundle_no": NUMBER,
    "variant_no": NUMBER,
}
_HIERARCHY_FIELDS = {
    "department_no": NUMBER,
    "main_group_no": NUMBER,
    "group_no": NUMBER,
    "subgroup_no": NUMBER,
}
_VERSION_FIELDS = {
    "created_at": TEXT,
    "created_by": TEXT,
    "changed_at": TEXT,
    "ingested_at": TEXT,
    "partition_time": TIME,
}

SCHEMAS = {
    "task_versions": _build_schema(
        **_ITEM_FIELDS,
        task_id=TEXT,
        sales_line=TEXT,
        sub_article_no=NUMBER,
        rule_id=TEXT,
        lot_no=TEXT,
        best_before=TEXT,
        quantity=QUANTITY,
        date_source=TEXT,
        is_deleted=FLAG,
        changed_by=TEXT,
        **_VERSION_FIELDS,
    ),
    "check_versions": _build_schema(
        **_STORE_FIELDS,
        check_id=TEXT,
        sales_line=TEXT,
        sub_article_no=NUMBER,
        best_before=TEXT,
        status=TEXT,
        quantity=QUANTITY,
        check_user=TEXT,
        **_VERSION_FIELDS,
    ),
    "missing_reports": _build_schema(
        **_ITEM_FIELDS,
        sub_article_no=NUMBER,
        rule_id=TEXT,
        **_HIERARCHY_FIELDS,
        has_bbd=TEXT,
        missing_date=TEXT,
        is_deleted=FLAG,
        changed_by=TEXT,
        **_VERSION_FIELDS,
    ),
    "action_results": _build_schema(
        **_STORE_FIELDS,
        check_id=TEXT,
        action_name=TEXT,
        status=TEXT,
        quantity=QUANTITY,
        changed_at=TEXT,
        partition_time=TIME,
    ),
    "stock_events": _build_schema(
        **_ITEM_FIELDS,
        data_group=TEXT,
        sequence_no=NUMBER,
        total_quantity=QUANTITY,
        booked_at=TIME,
        processed_at=TIME,
        partition_time=TIME,
    ),
    "articles": _build_schema(country_code=TEXT, article_no=NUMBER, article_name=TEXT),
    "merchandise_rules": _build_schema(
        **_STORE_FIELDS,
        rule_id=TEXT,
        grace_days=NUMBER,
        **_HIERARCHY_FIELDS,
        active_from=TIME,
        active_to=TIME,
        is_active=FLAG,
    ),
    "country_zones": _build_schema(country_code=TEXT, time_zone=TEXT),
    "calendar_days": _build_schema(calendar_date=DATE),
    "departments": _build_schema(
        country_code=TEXT, department_no=NUMBER, department_desc=TEXT
    ),
    "store_labels": _build_schema(**_STORE_FIELDS, store_desc=TEXT),
    "store_closures": _build_schema(
        **_STORE_FIELDS,
        sales_line=TEXT,
        status=TEXT,
        time_zone=TEXT,
        start_date=DATE,
        end_date=DATE,
    ),
}

LOG_TABLES = (
    "task_versions",
    "check_versions",
    "missing_reports",
    "action_results",
    "stock_events",
)

# Target types for columns that the store systems deliver as strings. Timestamps are UTC.
PARSED_COLUMN_TYPES = {
    "best_before": "date",
    "missing_date": "date",
    "created_at": "timestamp_ntz",
    "changed_at": "timestamp_ntz",
    "ingested_at": "timestamp_ntz",
}


def find_schema_mismatches(
    table_name: str, actual_schema: StructType
) -> dict[str, str]:
    """Map each declared column that is missing or has the wrong type to an error message. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    mismatches = {}
    for field in SCHEMAS[table_name]:
        if field.name not in actual_types:
            mismatches[field.name] = f"{table_name} has no column {field.name}"
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            mismatches[field.name] = (
                f"{table_name}.{field.name} is {actual}, not {expected}"
            )
    return mismatches
