"""Entry points that train and evaluate each model on a directory of source tables.

Models and predictions are written to a scratch warehouse. The train/test split dates are
configurable; the defaults hold out the last weeks of the 2025/26 season.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reeltally.plans.predictive import effects, jobs, revenue, views
from reeltally.plans.reports.models import ReportModels
from reeltally.sources.tables import SourceTables
from reeltally.sources.warehouse import Warehouse


def predict_order_platform(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 4, 1)
) -> DataFrame:
    """Predict the probability that each untagged or recent order came from Instagram."""
    return jobs.order_platforms(
        SourceTables(spark, data_dir), Warehouse.in_scratch(spark), cutoff
    )


def forecast_video_views(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 3, 1)
) -> DataFrame:
    """Predict each new video's day-7 views from its first-day metrics."""
    return jobs.video_views(
        SourceTables(spark, data_dir), Warehouse.in_scratch(spark), cutoff
    )


def forecast_channel_revenue(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 4, 14)
) -> DataFrame:
    """Forecast each active channel's revenue two weeks ahead, alongside the actuals."""
    return jobs.channel_revenue(
        SourceTables(spark, data_dir), Warehouse.in_scratch(spark), cutoff
    )


def predict_quota_miss(
    spark: SparkSession, data_dir: str, month: date = date(2026, 3, 1)
) -> DataFrame:
    """Predict, as of mid-month, each editor's probability of missing the monthly quota."""
    return jobs.predict_quota_misses(
        SourceTables(spark, data_dir), Warehouse.in_scratch(spark), month
    )


def segment_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster channels into five segments by reach, engagement and revenue."""
    return jobs.assign_channel_segments(
        SourceTables(spark, data_dir), Warehouse.in_scratch(spark)
    )


def revenue_engagement_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress daily channel revenue on views, engagement and new posts."""
    models = ReportModels.from_folder(spark, data_dir)
    return revenue.fit_engagement_regression(models.deltas, models.daily_revenue)


def fit_view_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each video's daily view decay by age to distinguish evergreen from short-lived videos."""
    return views.view_decay(ReportModels.from_folder(spark, data_dir).series)


def editor_channel_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate separate editor and channel effects on first-week views."""
    return effects.editor_channel_effects(
        ReportModels.from_folder(spark, data_dir).series
    )
