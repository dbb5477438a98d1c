"""Streaming tables match the batch result regardless of row order, micro-batch boundaries and failures."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelfwatch.cli import discover_streaming_jobs
from shelfwatch.config import DEFAULT_RUN
from shelfwatch.plain_sql import render_sql
from shelfwatch.session import default_setting
from shelfwatch.sources.buckets import BUCKETS_SETTING
from shelfwatch.sources.catalog import Sources
from shelfwatch.sources.tables import Table
from shelfwatch.streaming import sinks
from shelfwatch.streaming.checks import OverdueCartAlerts
from shelfwatch.streaming.tasks import stream_task_states
from tests.logs import LogsBuilder
from tests.support import (
    assert_matches_sql,
    data_dir,
    get_parquet_mtimes,
    collect_rows,
    count_scanned_rows,
)
from tests.tangled_logs import RUN, generate_random_logs


def write_to_inbox(inbox, log_name, table):
    (inbox / log_name).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, inbox / log_name / f"{len(get_parquet_mtimes(inbox))}.parquet"
    )


@pytest.mark.parametrize("name", sorted(discover_streaming_jobs()))
def test_matches_batch_with_out_of_order_rows_and_crash_between_commits(
    spark, tangled, tmp_path, monkeypatch, name
):
    logs = generate_random_logs(seed=1)
    inbox = tmp_path / "inbox"
    original_append = Table.append

    def create_job():
        return discover_streaming_jobs()[name](Sources(spark, tangled), RUN, tmp_path)

    def append_then_fail(table, df, **properties):
        original_append(table, df, **properties)
        if properties["batch_id"] == 1:
            raise ConnectionError("lost after a commit")

    for log_name in create_job().logs:
        table = logs.table(log_name)
        write_to_inbox(inbox, log_name, table.slice(0, table.num_rows * 3 // 5))
        write_to_inbox(inbox, log_name, table.slice(table.num_rows // 2))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost after a commit"
    ):
        patch.setattr(Table, "append", append_then_fail)
        create_job().start(inbox, files_per_batch=1).awaitTermination()
    create_job().start(inbox, files_per_batch=1).awaitTermination()
    assert assert_matches_sql(
        create_job().result(), tangled, render_sql(f"stream_{name}", RUN)
    )


def test_replay_resumes_for_each_input_batch(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    assert assert_matches_sql(
        stream_task_states(spark, input_dir, out_dir=tmp_path),
        input_dir,
        render_sql("stream_task_states"),
    )
    assert (
        Table(spark, tmp_path / "task_states" / "states")
        .current()
        .properties["batch_id"]
        == 2
    )


def test_alert_is_raised_as_event_time_advances_and_retracted_by_late_event(
    spark, tangled, tmp_path
):
    job = OverdueCartAlerts(Sources(spark, tangled), DEFAULT_RUN, tmp_path)
    inbox = tmp_path / "inbox"
    batches = [
        (
            LogsBuilder().check(
                "cart", "2025-03-01 09:00", "OPEN", 4, best_before="2025-03-02"
            ),
            [],
        ),
        (LogsBuilder().check("other", "2025-03-03 00:00", "VOID", 0), ["cart"]),
        (LogsBuilder().check("cart", "2025-03-02 23:59", "DONE", 4), []),
    ]
    for logs, expected_alerts in batches:
        write_to_inbox(inbox, "check_versions", logs.table("check_versions"))
        job.start(inbox).awaitTermination()
        assert [row.check_id for row in job.result().collect()] == expected_alerts


def test_sinks_store_only_current_rows_and_clean_up_old_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "FOLDERS_PER_PARTITION", 2)
    upsert_sink = sinks.UpsertTable(spark, tmp_path / "live", ["id"], near=["id"])
    event_log = sinks.DeduplicatedEventLog(
        spark, tmp_path / "journal", ["id"], near=["id"]
    )
    with default_setting(spark, BUCKETS_SETTING, 1):
        assert upsert_sink.table.buckets == event_log.table.buckets == 1
    day = date(2025, 3, 1)
    expected = {}
    for batch_id in [0, 1, 2, 2, 3, 4, 5, 6]:
        # Each batch deletes the oldest of its three ids, which earlier batches wrote.
        batch_df = spark.range(batch_id, batch_id + 3, numPartitions=1)
        upsert_sink.upsert(
            batch_df.withColumn("seen", F.lit(batch_id)),
            batch_id,
            removed=F.expr("id = seen AND id != 1"),
        )
        event_log.add(batch_df.withColumn(sinks.EVENT_DAY, F.lit(day)), batch_id)
        expected |= dict.fromkeys(range(batch_id, batch_id + 3), batch_id)
        assert dict(collect_rows(upsert_sink.read())) == {
            key: seen for key, seen in expected.items() if key != seen or key == 1
        }
    assert sorted(collect_rows(event_log.between(day, day))) == [
        (event_id, day) for event_id in range(9)
    ]
    assert Table(spark, tmp_path / "live").read().count() == 3
    assert sinks.UpsertTable(spark, tmp_path / "live", ["id"]).table.buckets == 1
    # Besides the current version directory, those superseded by the last batch are retained for in-flight readers.
    assert [
        len(list(tmp_path.glob(f"{name}/_versions/version=*")))
        for name in ("live", "journal")
    ] == [2, 3]


@pytest.mark.parametrize("kind", ["by day", "by key", "current rows"])
def test_small_batch_lookup_scans_fraction_of_history(spark, tmp_path, kind):
    history_df = spark.range(600_000, numPartitions=1).selectExpr(
        "id",
        "'RO' AS country_code",
        "id % 997 AS store_no",
        f"date'2025-03-03' + int(id % 2) AS {sinks.EVENT_DAY}",
    )
    if kind == "current rows":
        (sink := sinks.UpsertTable(spark, tmp_path, history_df.columns)).upsert(
            history_df, 0
        )
    else:
        (
            sink := sinks.DeduplicatedEventLog(
                spark, tmp_path, history_df.columns, by_day=kind == "by day"
            )
        ).add(history_df, 0)
    matched_df = sink.read(history_df.where("id IN (5, 400000)"))
    assert matched_df.count() == 2
    assert 0 < count_scanned_rows(matched_df) <= 600_000 / 7
