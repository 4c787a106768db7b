"""Transformation steps, from staged tables to the standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from reeltally.functions import dates, metrics
from reeltally.operators import aggregates, checks, counters, joins, projections
from reeltally.operators.aggregates import EDITOR_DAY_KEY
from reeltally.operators.counters import VIDEO_DAY_KEY
from reeltally.plans.reports import facts
from reeltally.plans.reports.models import ReportModels
from reeltally.schemas import GAIN_COLUMNS, SALES_SCHEMA
from reeltally.sources.tables import SourceTables


def filter_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged snapshots that have a publish date."""
    return projections.filter_published(ReportModels.from_folder(spark, data_dir).stats)


def distinct_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts: distinct combinations of video, channel, editor and publish date."""
    return ReportModels.from_folder(spark, data_dir).posts


def period_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each post to its weekly and monthly reporting periods."""
    return distinct_projection(spark, data_dir).select(
        "*", dates.explode_periods("published_date")
    )


def agg_weekly_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per channel, editor and week."""
    models = ReportModels.from_folder(spark, data_dir)
    return aggregates.agg_period_posts(
        models.posts, {dates.WEEKLY: models.settings.weekly_quota}
    )


def agg_monthly_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per channel, editor and month."""
    models = ReportModels.from_folder(spark, data_dir)
    return aggregates.agg_period_posts(
        models.posts, {dates.MONTHLY: models.settings.monthly_quota}
    )


def union_period_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts at both weekly and monthly grain in a single pass."""
    models = ReportModels.from_folder(spark, data_dir)
    return aggregates.agg_period_posts(
        models.posts, facts.get_quotas_by_period(models.settings)
    )


def quota_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count periods by period type, post count, quota and pass/fail status."""
    quota_df = ReportModels.from_folder(spark, data_dir).quota
    group_keys = ["period_type", "actual_videos", "target_videos", "status"]
    return quota_df.groupBy(*group_keys).agg(count("*").alias("periods"))


def lag_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the totals from the video's previous snapshot to each snapshot."""
    return counters.lag_counters(ReportModels.from_folder(spark, data_dir).stats)


def counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the key and counter deltas of each snapshot."""
    return counters.counter_deltas(lag_counters(spark, data_dir)).select(
        *VIDEO_DAY_KEY, *GAIN_COLUMNS
    )


def agg_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum counter deltas per day, channel and editor."""
    deltas_df = ReportModels.from_folder(spark, data_dir).deltas
    return aggregates.agg_daily_engagement(deltas_df).drop("new_videos")


def agg_new_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count videos with a snapshot on their publish date, per day, channel and editor."""
    stats_df = ReportModels.from_folder(spark, data_dir).stats
    return stats_df.groupBy(*EDITOR_DAY_KEY).agg(aggregates.count_new_videos())


def viral_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the viral score per snapshot to show which videos contribute to the daily score."""
    models = ReportModels.from_folder(spark, data_dir)
    views = col("daily_views")
    engagement = metrics.engagement_gain()
    score = metrics.viral_score(views, engagement, models.settings.engagement_weight)
    return models.deltas.select(
        "video_id",
        *EDITOR_DAY_KEY,
        views,
        engagement.alias("engagement"),
        score.alias("viral_score"),
    )


def union_platform_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both sales tables, setting the platform from each row's source table."""
    return SourceTables(spark, data_dir).orders().select(*SALES_SCHEMA)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order IDs that are duplicated within a platform's sales table."""
    return checks.check_unique(
        SourceTables(spark, data_dir).orders(), ["platform", "record_id"]
    )


def agg_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue and leads per day and channel, for joining to the daily report."""
    return ReportModels.from_folder(spark, data_dir).daily_revenue.drop(
        "orders", "devices"
    )


def join_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily channel revenue to each (day, channel, editor) row."""
    models = ReportModels.from_folder(spark, data_dir)
    editor_days_df = models.stats.select(*EDITOR_DAY_KEY).distinct()
    return joins.join_daily_revenue(editor_days_df, models.daily_revenue)


def agg_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum TikTok revenue and orders per manually entered month label and sales name."""
    return aggregates.agg_monthly_sales(
        SourceTables(spark, data_dir).read("tiktok_sales")
    )


def join_channel_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join monthly sales to the channel dimension to add the channel key and target name."""
    dim_df = ReportModels.from_folder(spark, data_dir).dimension
    return joins.join_channel_dim(agg_monthly_sales(spark, data_dir), dim_df)


def join_monthly_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join monthly sales to all matching targets."""
    targets_df = SourceTables(spark, data_dir).read("channel_targets")
    return joins.join_monthly_target(join_channel_dim(spark, data_dir), targets_df)


def achievement_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue as a percentage of target, along with the name used to look up the target."""
    revenue_columns = col("actual_revenue"), col("target_revenue")
    rate = metrics.achievement_rate(*revenue_columns).alias("revenue_achievement_rate")
    key_columns = ["month_label", "channel_name", "target_name"]
    return join_monthly_target(spark, data_dir).select(
        *key_columns, *revenue_columns, rate
    )
