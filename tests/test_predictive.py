"""Test the fitted models against exact solutions and holdout data."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from reeltally.catalog import GROUPS, QUERIES
from reeltally.plans.predictive import platforms, quota, segments, views
from reeltally.plans.predictive.fitting import HoldoutMetrics
from reeltally.plans.predictive.jobs import PREDICTORS
from reeltally.sources.tables import SourceTables
from tests.comparison import assert_same_rows, collect_sorted_rows, get_reference_rows
from tests.tables import (
    append_rows,
    make_feed_responses,
    item,
    runs,
    make_sale,
    snapshot,
    write_tables,
)

MARCH_1 = date(2026, 3, 1)


def posts(editor, month, *days):
    return [
        snapshot(f"{editor}-{month}-{day}-{n}", None, editor_name=editor)
        | {"published_date": date(2026, month, day)}
        for n, day in enumerate(days)
    ]


def assert_beats_baseline(warehouse, table_name, errors, baseline_errors, share):
    """Assert that the mean error is at most `share` of the baseline's and matches the job's metrics."""
    assert len(errors) >= 200
    assert errors.mean() <= share * baseline_errors.mean()
    reported = HoldoutMetrics.load(warehouse, f"{table_name}_error")
    measured = (len(errors), errors.mean(), baseline_errors.mean())
    assert (reported.rows, reported.model, reported.baseline) == pytest.approx(measured)


def test_view_forecast_beats_median_ratio_baseline(spark, large_dir, warehouse):
    series = sorted(
        get_reference_rows("video_day_series", large_dir), key=lambda row: row.log_date
    )
    total_views = {(row.video_id, row.log_date): row.total_views for row in series}
    early_views = {}
    for row in series:
        if (
            row.log_date - timedelta(1) == row.published_date
            and (row.total_views or 0) > 0
        ):
            early_views.setdefault(
                row.video_id, (row.total_views, row.log_date + timedelta(6))
            )
    ratios = [
        total_views[video_id, day7_date] / day1_views
        for video_id, (day1_views, day7_date) in early_views.items()
        if day7_date < MARCH_1 and total_views.get((video_id, day7_date)) is not None
    ]
    holdout = PREDICTORS["video_views"](
        SourceTables(spark, large_dir), warehouse, MARCH_1, True
    )
    holdout = holdout.filter("actual_views > 0").toPandas()
    predictions = holdout.predicted_views, holdout.early_views * np.median(ratios)
    errors = [
        abs(np.log1p(predicted) - np.log1p(holdout.actual_views))
        for predicted in predictions
    ]
    assert_beats_baseline(warehouse, views.PREDICTIONS, *errors, share=0.95)


def test_platform_model_beats_class_prior_baseline(spark, large_dir, warehouse):
    cutoff = date(2026, 4, 1)
    validated_runs = get_reference_rows("validate_feed_runs", large_dir)
    latest_snapshot_id = max(
        row.snapshot_id for row in validated_runs if row.verdict == "loadable"
    )
    train_filter = f"platform != 'unknown' AND snapshot_id = {latest_snapshot_id} AND log_date < '{cutoff}'"
    train_pdf = (
        QUERIES["normalize_sales"](spark, large_dir).filter(train_filter).toPandas()
    )
    holdout = PREDICTORS["order_platforms"](
        SourceTables(spark, large_dir), warehouse, cutoff, True
    )
    holdout = holdout.filter("platform != 'unknown'").toPandas()
    predictions = holdout.p_instagram, (train_pdf.platform == "instagram").mean()
    errors = [
        (predicted - (holdout.platform == "instagram")) ** 2
        for predicted in predictions
    ]
    assert_beats_baseline(warehouse, platforms.PREDICTIONS_TABLE, *errors, share=0.85)


@pytest.mark.parametrize("job", PREDICTORS)
def test_saved_model_scores_edge_cases_without_retraining(
    spark, odd_dir, warehouse, job
):
    tables = SourceTables(spark, odd_dir)
    cutoff = date(2026, 3, 3)
    with pytest.raises(LookupError):
        PREDICTORS[job](tables, warehouse, cutoff, False)
    predictions = collect_sorted_rows(PREDICTORS[job](tables, warehouse, cutoff, True))
    assert predictions and all(0 <= row[-1] < math.inf for row in predictions)
    assert_same_rows(PREDICTORS[job](tables, warehouse, cutoff, False), predictions)


@pytest.mark.parametrize("name", GROUPS["predictive"])
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).isEmpty()


def test_fallback_predictions_without_training_data(spark, tmp_path):
    day1_snapshot = snapshot(
        "v", date(2026, 3, 2), 40, published_date=MARCH_1, editor_name=None
    )
    day7_snapshot = day1_snapshot | {"log_date": date(2026, 3, 8), "view_count": 90}
    data_dir = write_tables(
        tmp_path,
        video_snapshots=[
            day1_snapshot,
            day7_snapshot,
            *posts("busy", 3, *[15] * 16),
            *posts("slow", 3, 1, 16),
        ],
        feed_responses=make_feed_responses(1, [item("a")]),
        feed_runs=runs(1),
    )
    expected = {
        "forecast_video_views": [("v", MARCH_1, 40, 90, 40.0)],
        "predict_quota_miss": [
            ("ch000", "busy", 16, False, 0.0),
            ("ch000", "slow", 1, True, 0.5),
        ],
        "predict_order_platform": [(1000, 0, "tiktok", 0.5)],
    }
    for name, rows in expected.items():
        assert_same_rows(QUERIES[name](spark, data_dir), rows)


def test_future_data_does_not_leak_into_predictions(spark, tmp_path):
    cutoff = date(2026, 4, 14)
    history = (
        posts("a", 2, *range(1, 20))
        + posts("b", 2, 3)
        + posts("a", 3, 1, 2)
        + posts("b", 3, 15)
    )
    sales = [
        make_sale("a", cutoff - timedelta(days), 10 * days) for days in range(1, 40, 3)
    ]
    sales += [
        make_sale("refund", cutoff - timedelta(28), -5),
        make_sale("gone", cutoff - timedelta(29), 5),
    ]
    data_dir = write_tables(tmp_path, video_snapshots=history, tiktok_sales=sales)

    def get_predictions():
        quota_miss_df = QUERIES["predict_quota_miss"](spark, data_dir).drop("missed")
        return quota_miss_df, QUERIES["forecast_channel_revenue"](spark, data_dir).drop(
            "actual_revenue"
        )

    original_predictions = [collect_sorted_rows(df) for df in get_predictions()]
    assert Counter(row[0] for row in original_predictions[1]) == {"a": 14, "refund": 14}
    assert min(row[-1] for row in original_predictions[1]) == 0
    append_rows(tmp_path, "video_snapshots", history + posts("b", 3, *range(16, 32)))
    append_rows(
        tmp_path,
        "tiktok_sales",
        [make_sale("a", cutoff, 9e9), make_sale("new", cutoff, 1)],
    )
    for actual_df, expected in zip(get_predictions(), original_predictions):
        assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("folder", ["odd_dir", "large_dir"])
def test_effects_match_closed_form_ridge_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    observations = [
        (
            [("channel", row.channel_key), ("editor", row.editor_name)],
            math.log1p(row.total_views),
        )
        for row in get_reference_rows("video_day_series", data_dir)
        if None
        not in (row.channel_key, row.editor_name, row.published_date, row.total_views)
        and (row.log_date - row.published_date).days == 7
        and row.total_views >= 0
    ]
    counts = Counter(level for levels, _ in observations for level in levels)
    design = np.array(
        [[level in levels for level in counts] for levels, _ in observations], float
    )
    y = np.array([value for _, value in observations])
    coefficients = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(counts)), design.T @ (y - y.mean())
    )
    actual = QUERIES["editor_channel_effects"](spark, data_dir).collect()
    assert {row[:2]: row.observations for row in actual} == counts
    factors = {row[:2]: row.view_factor for row in actual}
    assert factors == pytest.approx(dict(zip(counts, np.exp(coefficients))), rel=1e-7)


def test_segments_have_low_within_cluster_variance(spark, large_dir):
    segments_pdf = QUERIES["segment_channels"](spark, large_dir).toPandas()
    features = segments_pdf[list(segments.FEATURE_COLUMNS)].to_numpy()
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert sorted(set(segments_pdf.segment)) == [0, 1, 2, 3, 4]
    centroids = np.array(
        [scaled[segments_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert ((scaled - centroids[segments_pdf.segment]) ** 2).sum() <= 0.4 * (
        scaled**2
    ).sum()
