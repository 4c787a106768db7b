"""Entry points that build staging models and standard reports from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.plans.reports import facts
from reeltally.plans.reports.models import ReportModels
from reeltally.sources.tables import SourceTables
from reeltally.sources.warehouse import Warehouse


def stage_video_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage video snapshots with normalized channel handles."""
    return ReportModels.from_folder(spark, data_dir).stats


def video_daily_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each video's cumulative counters to deltas from its previous snapshot."""
    return ReportModels.from_folder(spark, data_dir).deltas


def video_day_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated and corrected snapshots, keeping the latest per video and day."""
    return ReportModels.from_folder(spark, data_dir).series


def stage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union TikTok and Instagram orders, mapping TikTok names to video handles."""
    return ReportModels.from_folder(spark, data_dir).sales


def daily_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue, orders and devices per day and channel. Revenue is additive at this grain."""
    return ReportModels.from_folder(spark, data_dir).daily_revenue


def daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views, engagement, viral score, new videos and revenue per day, channel and editor."""
    return ReportModels.from_folder(spark, data_dir).performance


def posting_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each editor's posts per channel against the weekly and monthly quotas."""
    return ReportModels.from_folder(spark, data_dir).quota


def instagram_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored Instagram order, for row-level reconciliation."""
    return facts.build_instagram_ledger(
        SourceTables(spark, data_dir).read("instagram_sales")
    )


def unreadable_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return targets whose revenue or leads cannot be parsed as a number."""
    return facts.find_unparseable_targets(
        SourceTables(spark, data_dir).read("channel_targets")
    )
