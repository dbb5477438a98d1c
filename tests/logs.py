"""Helpers for building small source tables. All users, stores and articles are synthetic."""

from __future__ import annotations

from copy import copy
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfwatch.sources.schemas import DATE, LOG_TABLES, QUANTITY, SCHEMAS, TIME

USER_EMAIL = "ana@stores.example"

_DEFAULT_ITEM_KEY = {
    "country_code": "RO",
    "store_no": 1,
    "article_no": 100,
    "bundle_no": 1,
    "variant_no": 1,
}
_STRING_TIMESTAMP_COLUMNS = ("created_at", "changed_at", "ingested_at")


def to_datetime(value: str | date) -> datetime:
    """Convert an ISO string or a date to a datetime."""
    return datetime.fromisoformat(str(value))


class LogsBuilder:
    """Build the twelve source tables row by row, using defaults for omitted columns."""

    def __init__(self, zones: dict[str, str] | None = None):
        self.rows: dict[str, list[dict]] = {name: [] for name in SCHEMAS}
        for country, zone in (
            zones or {"RO": "Europe/Bucharest", "PT": "Europe/Lisbon"}
        ).items():
            self.add("country_zones", country_code=country, time_zone=zone)
        for offset in range(731):
            self.add(
                "calendar_days", calendar_date=date(2024, 1, 1) + timedelta(days=offset)
            )

    def add(self, table_name: str, **values: object) -> LogsBuilder:
        """Add a row. Columns not in the schema are ignored, and omitted columns are null."""
        self.rows[table_name].append(
            {
                field.name: _stored(field, values.get(field.name))
                for field in SCHEMAS[table_name]
            }
        )
        return self

    def _log(self, table_name: str, at: str | datetime, values: dict) -> LogsBuilder:
        timestamps = dict.fromkeys(
            [*_STRING_TIMESTAMP_COLUMNS, "booked_at", "processed_at"], at
        )
        users = dict.fromkeys(["created_by", "changed_by", "check_user"], USER_EMAIL)
        lot = {
            "sub_article_no": 9100,
            "sales_line": "SHOP",
            "rule_id": "fresh",
            "best_before": "2025-03-15",
        }
        partition_time = datetime.combine(to_datetime(at), time())
        return self.add(
            table_name,
            **{
                **_DEFAULT_ITEM_KEY,
                **timestamps,
                **users,
                **lot,
                "partition_time": partition_time,
                **values,
            },
        )

    def task(self, task_id: str, at: str | datetime, **values: object) -> LogsBuilder:
        """Add a task version."""
        defaults = {
            "task_id": task_id,
            "quantity": 4,
            "date_source": "BbdCheck",
            "is_deleted": False,
        }
        return self._log("task_versions", at, defaults | values)

    def check(
        self,
        check_id: str,
        at: str | datetime,
        status: str | None,
        quantity: object,
        **values: object,
    ) -> LogsBuilder:
        """Add a check version."""
        return self._log(
            "check_versions",
            at,
            {"check_id": check_id, "status": status, "quantity": quantity} | values,
        )

    def report(
        self, at: str | datetime, has_bbd: str | None, **values: object
    ) -> LogsBuilder:
        """Add a missing-date report."""
        return self._log(
            "missing_reports",
            at,
            {"has_bbd": has_bbd, "missing_date": to_datetime(at).date()} | values,
        )

    def result(
        self,
        check_id: str,
        at: str | datetime,
        action_name: str | None,
        **values: object,
    ) -> LogsBuilder:
        """Add an action result."""
        defaults = {"check_id": check_id, "action_name": action_name, "status": "DONE"}
        return self._log("action_results", at, defaults | values)

    def stock(self, at: str | datetime, level: object, **values: object) -> LogsBuilder:
        """Add a stock event."""
        defaults = {
            "data_group": "SYST",
            "total_quantity": level,
            "sequence_no": len(self.rows["stock_events"]),
        }
        return self._log("stock_events", at, defaults | values)

    def rule(self, grace_days: int | None, **values: object) -> LogsBuilder:
        """Add a merchandise rule. By default it is always active and applies to every store in the country."""
        period = {
            "active_from": "2019-01-01",
            "active_to": "2099-12-31",
            "is_active": True,
        }
        defaults = {
            "country_code": "RO",
            "rule_id": "fresh",
            "grace_days": grace_days,
            "department_no": 7,
            **period,
        }
        return self.add("merchandise_rules", **defaults | values)

    def arrived_through(self, cutoff_date: date) -> LogsBuilder:
        """Return a snapshot of the tables as of the end of ``cutoff_date``."""
        snapshot = copy(self)
        arrived_rows = {
            name: [
                row
                for row in self.rows[name]
                if row["partition_time"].date() <= cutoff_date
            ]
            for name in LOG_TABLES
        }
        snapshot.rows = self.rows | arrived_rows
        return snapshot

    def table(self, name: str) -> pa.Table:
        """Return the named table as an Arrow table."""
        return pa.Table.from_pylist(self.rows[name], to_arrow_schema(SCHEMAS[name]))

    def write(self, output_dir: Path, partitioned: bool = False) -> str:
        """Write all tables as Parquet and return the directory. If ``partitioned``, partition logs by country and arrival."""
        output_dir.mkdir(parents=True, exist_ok=True)
        for name in SCHEMAS:
            table = self.table(name)
            path = output_dir / f"{name}.parquet"
            if partitioned and name in LOG_TABLES:
                partition_times = table["partition_time"].cast(pa.timestamp("s"))
                table = table.drop_columns("partition_time").append_column(
                    "partition_time", partition_times
                )
                pq.write_to_dataset(table, path, ["country_code", "partition_time"])
            else:
                pq.write_table(table, path)
        return str(output_dir)


def _stored(field, value: object) -> object:
    """Convert a value to the field's storage format in the source tables."""
    if value is None:
        return None
    if field.name in _STRING_TIMESTAMP_COLUMNS:
        return to_datetime(value).isoformat(timespec="milliseconds") + "Z"
    if field.name in ("best_before", "missing_date"):
        return str(value)
    if field.dataType == QUANTITY:
        return Decimal(str(value))
    if field.dataType == TIME:
        return to_datetime(value)
    return to_datetime(value).date() if field.dataType == DATE else value
