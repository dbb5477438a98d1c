"""Tests that sketches stay within their error bounds and models beat their baselines on holdout data."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from shelfwatch.models.lots import not_found_risk, removed_quantity_estimate
from shelfwatch.models.segments import FEATURES, item_stock_segments
from shelfwatch.models.store_effects import PENALTY, adjusted_not_found_rates
from shelfwatch.models.workload import store_workload_forecast
from shelfwatch.plain_sql import render_sql
from shelfwatch.reports.stock_feed import approx_active_items, approx_processing_delay
from shelfwatch.sources.tables import Table
from tests.logs import LogsBuilder
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    collect_rows,
    run_duckdb_sql,
)

HOLDOUT_DATE = "2024-12-01"


def test_approx_active_items_error_is_within_five_percent(spark):
    input_dir = data_dir("sf0.1")
    exact_counts = run_duckdb_sql(
        input_dir,
        """SELECT country_code, store_no, date_trunc('month', booked_at)::DATE AS booking_month,
                  count(DISTINCT (store_no, article_no, bundle_no, variant_no))
           FROM stock_events GROUP BY country_code, CUBE (store_no, booking_month)""",
    )
    estimates = {
        row[1:4]: (row[0], row[4])
        for row in collect_rows(approx_active_items(spark, input_dir))
    }
    assert len(estimates) == len(exact_counts)
    for country, store, month, item_count in exact_counts:
        grain = ("country" if store is None else "store") + (
            "" if month is None else "_month"
        )
        assert estimates[country, store, month] == (
            grain,
            pytest.approx(item_count, rel=0.05),
        )


def test_delay_percentile_rank_error_is_within_half_a_percent(spark):
    input_dir = data_dir("sf0.1")
    query = """SELECT country_code, data_group, list_sort(list(epoch_us(processed_at - booked_at) / 1e6))
                   FROM stock_events GROUP BY ALL"""
    delays = {
        (country, data_group): values
        for country, data_group, values in run_duckdb_sql(input_dir, query)
    }
    estimates = collect_rows(approx_processing_delay(spark, input_dir))
    assert len(estimates) == 3 * len(delays)
    for country, data_group, percentile, event_count, delay in estimates:
        values = delays[country, data_group]
        min_rank = math.floor((percentile - 0.5) / 100 * event_count)
        max_rank = math.ceil((percentile + 0.5) / 100 * event_count)
        assert event_count == len(values)
        assert (
            values[max(min_rank, 1) - 1]
            <= delay
            <= values[min(max_rank, event_count - 1)]
        )


def test_store_effects_match_closed_form_ridge_regression(spark, tangled):
    checks = run_duckdb_sql(
        tangled,
        f"""SELECT country_code, store_no, sub_article_no, (status = 'DONE')::INT FROM ({render_sql("first_checks")})
            WHERE sub_article_no IS NOT NULL AND by_staff
              AND (status = 'DONE' AND quantity = 0 OR status = 'OPEN' AND quantity > 0)""",
    )
    stores = sorted({check[:2] for check in checks})
    articles = sorted({check[::2] for check in checks})
    design = np.array(
        [
            [c[:2] == s for s in stores] + [c[::2] == a for a in articles]
            for c in checks
        ],
        dtype=float,
    )
    labels = np.array([check[3] for check in checks], dtype=float)
    effects = np.linalg.solve(
        design.T @ design + PENALTY * np.eye(design.shape[1]),
        design.T @ (labels - labels.mean()),
    )
    expected = [
        (
            *store,
            int(indicator.sum()),
            float(indicator @ labels / indicator.sum()),
            float(labels.mean() + effect),
        )
        for store, indicator, effect in zip(stores, design.T, effects)
    ]
    assert_same_rows(collect_rows(adjusted_not_found_rates(spark, tangled)), expected)


def test_not_found_risk_meets_auc_threshold_on_holdout(spark, tmp_path):
    input_dir = data_dir("sf0.1")
    scored_pdf = not_found_risk(spark, input_dir, out_dir=tmp_path).toPandas()
    holdout_count_sql = f"SELECT count(*) FROM ({render_sql('first_tasks')}) WHERE changed_at >= '{HOLDOUT_DATE}'"
    assert [(len(scored_pdf),)] == run_duckdb_sql(input_dir, holdout_count_sql)
    assert scored_pdf.risk.between(0, 1).all()
    labelled_pdf = scored_pdf.dropna(subset="label")
    is_positive = labelled_pdf.label == 1
    area_under_roc = (
        labelled_pdf.risk.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()
    assert area_under_roc >= 0.62
    assert list(tmp_path.glob("not_found_risk/model-*/metadata"))


def test_removed_quantity_estimate_beats_median_baseline(spark):
    input_dir = data_dir("sf0.1")
    scored_pdf = removed_quantity_estimate(spark, input_dir).toPandas()
    assert (
        np.isfinite(scored_pdf.predicted_quantity).all()
        and (scored_pdf.predicted_quantity >= 0).all()
    )
    median_sql = f"SELECT median(quantity) FROM ({render_sql('first_open')}) WHERE quantity > 0 AND changed_at < '{HOLDOUT_DATE}'"
    median = float(run_duckdb_sql(input_dir, median_sql)[0][0])
    actual = scored_pdf.removed_quantity.astype(float)
    assert (actual - scored_pdf.predicted_quantity).abs().mean() <= 0.9 * (
        actual - median
    ).abs().mean()


def build_training_lots(holdout_status: str, holdout_quantity: int) -> LogsBuilder:
    logs = LogsBuilder().rule(3)
    for index in range(12):
        logs.task(f"old{index}", "2024-11-01", store_no=index % 2)
        logs.check(f"old{index}", "2024-11-02", *[("OPEN", 2), ("DONE", 0)][index % 2])
    logs.task("checked late", "2024-11-30", store_no=0).task(
        "new", "2024-12-01", store_no=0
    )
    logs.task(
        "blank",
        "2025-01-01",
        country_code="XX",
        rule_id=None,
        quantity=None,
        best_before=None,
        date_source=None,
    )
    for task_id in ("checked late", "new"):
        logs.check(task_id, "2024-12-01", holdout_status, holdout_quantity, store_no=0)
    return logs


def test_holdout_checks_do_not_leak_into_risk_scores(spark, tmp_path):
    input_dirs = [
        build_training_lots(*outcome).write(tmp_path / outcome[0])
        for outcome in [("OPEN", 9), ("DONE", 0)]
    ]
    found, not_found = (
        {row.task_id: row for row in not_found_risk(spark, input_dir).collect()}
        for input_dir in input_dirs
    )
    assert (found["new"].label, not_found["new"].label, found["blank"].label) == (
        0,
        1,
        None,
    )
    assert [row.risk for row in found.values()] == pytest.approx(
        [not_found[task_id].risk for task_id in found]
    )


def test_lots_are_scored_without_training_data(spark, tmp_path):
    input_dir = LogsBuilder().task("new", "2025-01-01").write(tmp_path)
    assert not_found_risk(spark, input_dir).first().risk == 0.5
    assert removed_quantity_estimate(
        spark, input_dir
    ).first().predicted_quantity == pytest.approx(4)


def test_models_handle_single_training_example(spark, tmp_path):
    logs = (
        LogsBuilder()
        .task("old", "2024-11-01")
        .check("old", "2024-11-02", "OPEN", 2)
        .task("new", "2025-01-01", quantity=10)
    )
    input_dir = logs.write(tmp_path)
    assert not_found_risk(spark, input_dir).first().risk == 0
    assert removed_quantity_estimate(
        spark, input_dir
    ).first().predicted_quantity == pytest.approx(5)


def test_workload_forecast_beats_seasonal_naive_baseline(spark):
    input_dir = data_dir("sf0.1")
    first_day = date(2025, 3, 1)
    counts = Counter(
        run_duckdb_sql(
            input_dir,
            f"SELECT country_code, store_no, changed_at::DATE FROM ({render_sql('first_checks')})",
        )
    )
    forecast = collect_rows(store_workload_forecast(spark, input_dir))
    assert len(forecast) == 14 * len({key[:2] for key in counts if key[2] < first_day})
    forecast_error = naive_error = 0
    for country, store, day, actual, predicted in forecast:
        assert actual == counts[country, store, day] and predicted >= 0
        forecast_error += abs(actual - predicted)
        naive_error += abs(
            actual
            - counts[
                country,
                store,
                first_day + timedelta(days=(day - first_day).days % 7 - 7),
            ]
        )
    assert forecast_error <= naive_error


def test_segments_are_compact_and_centroids_are_published(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    segments_df = item_stock_segments(spark, input_dir, out_dir=tmp_path)
    assert_matches_sql(
        segments_df.drop("segment"), input_dir, render_sql("stock_behaviour")
    )
    items_pdf = segments_df.toPandas()
    scaled_features = (items_pdf[FEATURES] - items_pdf[FEATURES].mean()) / items_pdf[
        FEATURES
    ].std()
    within_cluster_sse = (
        (
            (
                scaled_features
                - scaled_features.groupby(items_pdf.segment).transform("mean")
            )
            ** 2
        )
        .sum()
        .sum()
    )
    assert within_cluster_sse <= 0.55 * (scaled_features**2).sum().sum()
    segment_sizes = dict(
        collect_rows(
            Table(spark, tmp_path / "stock_segments").read().select("segment", "items")
        )
    )
    assert segment_sizes == Counter(items_pdf.segment) and sorted(segment_sizes) == [
        0,
        1,
        2,
        3,
        4,
    ]


@pytest.mark.parametrize("kinds", [0, 1, 3, 6])
def test_segment_count_is_limited_by_distinct_feature_vectors(spark, tmp_path, kinds):
    logs = LogsBuilder()
    for article in range(4 * kinds):
        logs.stock("2025-01-01", 1 + article % kinds, article_no=article)
    assignments = set(
        collect_rows(
            item_stock_segments(spark, logs.write(tmp_path)).select(
                "log_level", "segment"
            )
        )
    )
    assert len(assignments) == kinds
    assert {segment for _, segment in assignments} == set(range(min(kinds, 5)))
