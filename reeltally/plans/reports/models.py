"""Dependency graph of the staging and report models."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.config import DEFAULTS, Settings
from reeltally.operators.aggregates import agg_daily_revenue
from reeltally.operators.counters import dedup_video_days
from reeltally.plans.reports import facts, staging
from reeltally.rules import ChannelRules
from reeltally.schemas import VIDEO_DAYS_SCHEMA
from reeltally.sources.tables import SourceTables

SourceReader = Callable[[str], DataFrame]


class ReportModels:
    """Staging models and reports built from a single version of the source tables.

    Each property builds its query plan on first access and reuses it. No data is cached.
    """

    def __init__(
        self,
        read_source: SourceReader,
        rules: ChannelRules,
        settings: Settings = DEFAULTS,
    ):
        self.source = cache(read_source)
        self.rules = rules
        self.settings = settings

    @classmethod
    def of(cls, tables: SourceTables) -> ReportModels:
        """Create the models from source tables, using their channel rules and settings."""
        return cls(tables.read, tables.rules, tables.settings)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> ReportModels:
        """Create the models from the source tables in a directory."""
        return cls.of(SourceTables(spark, data_dir))

    @cached_property
    def stats(self) -> DataFrame:
        """Video snapshots with normalized channel handles."""
        return staging.stage_video_stats(
            self.source("video_snapshots"), self.rules, self.settings
        )

    @cached_property
    def looks(self) -> DataFrame:
        """Video snapshots with normalized channel handles and load timestamps."""
        snapshots_df = self.source("video_snapshots")
        return staging.stage_video_stats(
            snapshots_df, self.rules, self.settings, VIDEO_DAYS_SCHEMA
        )

    @cached_property
    def series(self) -> DataFrame:
        """One row per video and day, partitioned for per-video window functions."""
        return dedup_video_days(self.looks)

    @cached_property
    def deltas(self) -> DataFrame:
        """Video snapshots with their counter deltas."""
        return staging.video_daily_deltas(self.stats)

    @cached_property
    def posts(self) -> DataFrame:
        """Distinct posts."""
        return staging.get_distinct_posts(self.stats)

    @cached_property
    def handles(self) -> DataFrame:
        """Video handles with their ``snapshot_rows`` counts. Each distinct name is normalized only once."""
        name_counts_df = self.source("video_snapshots").groupBy("channel_name").count()
        keyed_df = staging.with_video_handle(name_counts_df, self.rules, self.settings)
        return keyed_df.groupBy("channel_key").agg(
            F.sum("count").alias("snapshot_rows")
        )

    @cached_property
    def sales(self) -> DataFrame:
        """TikTok and Instagram orders with their channel keys."""
        tiktok_df = self.source("tiktok_sales")
        instagram_df = self.source("instagram_sales")
        return staging.stage_sales(tiktok_df, instagram_df, self.rules)

    @cached_property
    def daily_revenue(self) -> DataFrame:
        """Revenue per day and channel."""
        return agg_daily_revenue(self.sales)

    @cached_property
    def dimension(self) -> DataFrame:
        """Channel dimension, with one row per TikTok sales name."""
        return staging.build_channel_dimension(self.source("tiktok_sales"), self.rules)

    @cached_property
    def performance(self) -> DataFrame:
        """Views, engagement and revenue per day, channel and editor."""
        return facts.daily_performance(self.deltas, self.daily_revenue, self.settings)

    @cached_property
    def quota(self) -> DataFrame:
        """Post counts compared with the weekly and monthly quotas."""
        return facts.posting_quota(self.posts, self.settings)

    @cached_property
    def ledger(self) -> DataFrame:
        """Instagram order ledger."""
        return facts.build_instagram_ledger(self.source("instagram_sales"))
