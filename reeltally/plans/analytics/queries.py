"""Entry points for the analytics reports. Each reads from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.plans.analytics import (
    attribution,
    channels,
    editors,
    sales,
    sketches,
    targets,
    videos,
)
from reeltally.plans.reports.models import ReportModels
from reeltally.plans.reports.staging import with_sales_handle
from reeltally.sources.tables import SourceTables
from reeltally.sources.warehouse import Warehouse


def _load_sales_and_targets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = SourceTables(spark, data_dir)
    return (
        targets.with_target_keys(tables.read("tiktok_sales"), tables.rules),
        targets.get_monthly_targets(tables.read("channel_targets")),
    )


def video_gains_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per video, interpolating gains across missing days."""
    return videos.interpolate_daily_gains(
        ReportModels.from_folder(spark, data_dir).series
    )


def top_videos_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three videos by viral score per channel and week."""
    models = ReportModels.from_folder(spark, data_dir)
    return videos.top_videos_weekly(models.deltas, settings=models.settings)


def video_cohort_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare view growth by video age across weekly publishing cohorts."""
    return videos.compute_cohort_curves(
        ReportModels.from_folder(spark, data_dir).series
    )


def viral_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a video's views spike relative to its own recent baseline."""
    return videos.viral_spikes(ReportModels.from_folder(spark, data_dir).series)


def editor_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank editors each month by viral score across all their channels."""
    models = ReportModels.from_folder(spark, data_dir)
    return editors.build_leaderboard(models.deltas, models.settings)


def posting_quota_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly quota status and pass/fail streaks. Weeks with no posts count as failures."""
    models = ReportModels.from_folder(spark, data_dir)
    return editors.compute_quota_streaks(models.posts, models.settings)


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily follower growth per channel."""
    return channels.follower_growth(ReportModels.from_folder(spark, data_dir).stats)


def channel_rolling_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day and 28-day views and revenue, and revenue per thousand views."""
    models = ReportModels.from_folder(spark, data_dir)
    return channels.compute_rolling_performance(
        channels.aggregate_channel_days(models.deltas, models.sales)
    )


def channel_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a management summary of reach, posts, revenue and growth per channel and month."""
    models = ReportModels.from_folder(spark, data_dir)
    return channels.build_monthly_scorecard(
        models.deltas, models.posts, models.sales, models.settings
    )


def views_revenue_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lagged correlation between each channel's daily views and revenue."""
    models = ReportModels.from_folder(spark, data_dir)
    return channels.views_revenue_lag(models.deltas, models.daily_revenue)


def editor_revenue_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate daily channel revenue to editors so that it is additive across editors."""
    models = ReportModels.from_folder(spark, data_dir)
    return attribution.editor_revenue_allocation(models.deltas, models.daily_revenue)


def video_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute daily channel revenue to videos pro rata by their trailing 7-day views."""
    models = ReportModels.from_folder(spark, data_dir)
    return attribution.video_revenue_attribution(models.deltas, models.daily_revenue)


def last_post_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each TikTok order to its channel's latest published video as of the sale date."""
    models = ReportModels.from_folder(spark, data_dir)
    orders = with_sales_handle(models.source("tiktok_sales"), models.rules)
    return attribution.last_post_attribution(orders, models.stats)


def target_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attainment per handle and calendar month, including unmatched sales and targets."""
    return targets.target_coverage(*_load_sales_and_targets(spark, data_dir))


def month_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's daily pacing against its monthly revenue target."""
    return targets.month_pacing(*_load_sales_and_targets(spark, data_dir))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue, orders and devices for every combination of month, platform and product."""
    return sales.sales_rollup(SourceTables(spark, data_dir).orders())


def platform_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare TikTok and Instagram sales per seller and month."""
    return sales.platform_comparison(SourceTables(spark, data_dir).orders())


def audit_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted sample of orders to audit manually against the sheets."""
    return sales.draw_audit_sample(SourceTables(spark, data_dir).orders())


def approx_tracked_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist daily per-channel sketches, then estimate distinct videos per week and month."""
    stats = ReportModels.from_folder(spark, data_dir).stats
    warehouse = Warehouse.in_scratch(spark)
    warehouse.replace_table(
        "daily_video_sketches", sketches.build_daily_video_sketches(stats)
    )
    return sketches.estimate_distinct_videos(warehouse.read("daily_video_sketches"))


def approx_view_gain_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of daily view gains per channel and month."""
    return sketches.estimate_view_gain_quantiles(
        ReportModels.from_folder(spark, data_dir).deltas
    )


def approx_frequent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent spellings of customer sources, which the rules must cover."""
    return sketches.find_frequent_sources(SourceTables(spark, data_dir).orders())
