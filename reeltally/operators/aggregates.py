"""Aggregations for the reports. All of them use partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, create_map, lit, when

from reeltally.functions.dates import explode_periods, shorten_month_label
from reeltally.functions.metrics import engagement_gain
from reeltally.schemas import GAIN_COLUMNS, TOTAL_COLUMNS

EDITOR_DAY_KEY = ("log_date", "channel_key", "editor_name")
ENGAGEMENT_TOTALS = (*TOTAL_COLUMNS, "total_engagement", "new_videos")


def sum_by(rows: DataFrame, group: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum the ``measures`` columns per group, preserving their names."""
    return rows.groupBy(*group).agg(*[F.sum(name).alias(name) for name in measures])


def new_video_id() -> Column:
    """Return ``video_id`` if the snapshot was taken on the publish date, otherwise null."""
    return when(col("log_date") == col("published_date"), col("video_id"))


def count_new_videos() -> Column:
    """Count the distinct videos with a snapshot on their publish date, as ``new_videos``."""
    return count_distinct(new_video_id()).alias("new_videos")


def agg_daily_engagement(deltas_df: DataFrame) -> DataFrame:
    """Sum counter deltas and count new videos per day, channel and editor."""
    return deltas_df.groupBy(*EDITOR_DAY_KEY).agg(
        *[
            F.sum(gain_col).alias(total_col)
            for gain_col, total_col in zip(GAIN_COLUMNS, TOTAL_COLUMNS)
        ],
        F.sum(engagement_gain()).alias("total_engagement"),
        count_new_videos(),
    )


def agg_daily_revenue(sales_df: DataFrame) -> DataFrame:
    """Sum staged sales per day and channel across both platforms."""
    return sales_df.groupBy("log_date", "channel_key").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("lead_count").alias("leads"),
        F.sum("orders").alias("orders"),
        F.sum("device_count").alias("devices"),
    )


def agg_monthly_sales(sales_df: DataFrame) -> DataFrame:
    """Sum stored orders by the shortened, manually entered month label and exact channel name."""
    month_label = shorten_month_label("month_label").alias("month_label")
    return sales_df.groupBy(month_label, "channel_name").agg(
        F.sum("revenue").alias("actual_revenue"),
        F.sum("order_count").alias("actual_orders"),
    )


def agg_period_posts(posts_df: DataFrame, quotas: Mapping[str, int]) -> DataFrame:
    """Count posts per channel, editor and period, for all period types in ``quotas`` at once."""
    quota_map = create_map(*[lit(item) for pair in quotas.items() for item in pair])
    return (
        posts_df.select("*", explode_periods("published_date", tuple(quotas)))
        .groupBy("channel_key", "editor_name", "period_start", "period_type")
        .agg(count("video_id").alias("actual_videos"))
        .withColumn("target_videos", quota_map[col("period_type")])
    )
