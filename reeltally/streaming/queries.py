"""Queries that run each streaming job over all available source data, writing to shared scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.config import SALES_TABLES
from reeltally.plans.publishing.queries import copy_to_scratch
from reeltally.schemas import GAIN_COLUMNS
from reeltally.session import new_scratch_path
from reeltally.sources.tables import SourceTables
from reeltally.streaming import feeds, sales, videos
from reeltally.streaming.refresh import RefreshOnArrival
from reeltally.streaming.runner import StreamingJob


def _run_available_now(
    job: type[StreamingJob],
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
) -> DataFrame:
    streaming_job = job(spark, location or new_scratch_path(spark, "live"))
    streaming_job.start(SourceTables(spark, data_dir)).awaitTermination()
    return streaming_job.read()


def stream_video_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-video deltas, correcting them when a snapshot arrives out of order."""
    snapshot_columns = (
        "video_id",
        "channel_key",
        "editor_name",
        "log_date",
        "total_views",
    )
    return _run_available_now(videos.LiveVideoDeltas, spark, data_dir).select(
        *snapshot_columns, *GAIN_COLUMNS
    )


def stream_latest_video_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each video's latest totals."""
    return _run_available_now(videos.LatestVideoState, spark, data_dir)


def stream_posting_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track progress toward the weekly and monthly posting quotas."""
    return _run_available_now(videos.LivePostingQuota, spark, data_dir)


def stream_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily performance report from the snapshot stream and both order streams."""
    return _run_available_now(videos.LiveDailyPerformance, spark, data_dir)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain revenue per day, platform and channel, deduplicating redelivered orders."""
    return _run_available_now(sales.LiveDailyRevenue, spark, data_dir)


def stream_target_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record when a channel's revenue first reaches its monthly target."""
    return _run_available_now(sales.LiveTargetAlerts, spark, data_dir)


def stream_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each feed record's first appearance and current position as pages arrive."""
    return _run_available_now(feeds.LiveRecordRegistry, spark, data_dir)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor failed responses, malformed bodies and volume per feed in five-minute windows."""
    return _run_available_now(feeds.LiveFeedHealth, spark, data_dir)


def refresh_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the warehouse as snapshots arrive, and return a summary of its contents."""
    warehouse = copy_to_scratch(SourceTables(spark, data_dir), *SALES_TABLES.values())
    return _run_available_now(RefreshOnArrival, spark, data_dir, warehouse.location)
