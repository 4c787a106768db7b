"""Standard reports: daily performance, posting quota, monthly attainment and Instagram ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, lit, trim

from reeltally.config import DEFAULTS, INSTAGRAM, Settings
from reeltally.functions import metrics
from reeltally.functions.dates import MONTHLY, WEEKLY
from reeltally.functions.numbers import parse_money
from reeltally.operators import aggregates, joins
from reeltally.operators.checks import matching_condition_names
from reeltally.schemas import DAILY_PERFORMANCE_SCHEMA


def enrich_daily_report(
    engagement_df: DataFrame, daily_revenue_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the viral score and channel revenue to the totals per day, channel and editor."""
    views = col("total_views")
    engagement = col("total_engagement")
    score = metrics.viral_score(views, engagement, settings.engagement_weight)
    return (
        joins.join_daily_revenue(engagement_df, daily_revenue_df)
        .withColumn("viral_score", score)
        .select(*DAILY_PERFORMANCE_SCHEMA)
    )


def daily_performance(
    deltas_df: DataFrame, daily_revenue_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report views, engagement, new videos and revenue per day, channel and editor.

    Revenue is at channel grain and repeats for each editor, so it is not additive.
    Sales are excluded on days when the channel has no snapshots.
    """
    return enrich_daily_report(
        aggregates.agg_daily_engagement(deltas_df), daily_revenue_df, settings
    )


def get_quotas_by_period(settings: Settings) -> dict[str, int]:
    """Return the required number of posts for each period type."""
    return {WEEKLY: settings.weekly_quota, MONTHLY: settings.monthly_quota}


def with_quota_status(counts_df: DataFrame) -> DataFrame:
    """Add a pass/fail ``status`` by comparing ``actual_videos`` with ``target_videos``."""
    status = metrics.quota_status(col("actual_videos"), col("target_videos"))
    return counts_df.withColumn("status", status)


def posting_quota(posts_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Check post counts per editor and channel against the quotas. Periods with no posts are omitted."""
    return with_quota_status(
        aggregates.agg_period_posts(posts_df, get_quotas_by_period(settings))
    )


def compute_monthly_attainment(
    tiktok_df: DataFrame, dim_df: DataFrame, targets_df: DataFrame
) -> DataFrame:
    """Compare TikTok revenue with its target, per manually entered month label and sales name.

    Names that share a handle each get the full target, and duplicate targets produce duplicate rows.
    """
    monthly_df = joins.join_channel_dim(aggregates.agg_monthly_sales(tiktok_df), dim_df)
    rate = metrics.achievement_rate(col("actual_revenue"), col("target_revenue"))
    return joins.join_monthly_target(monthly_df, targets_df).select(
        "month_label",
        "channel_key",
        col("channel_name").alias("sales_display_name"),
        "actual_revenue",
        "target_revenue",
        rate.alias("revenue_achievement_rate"),
        "actual_orders",
        "target_leads",
    )


def find_unparseable_targets(targets_df: DataFrame) -> DataFrame:
    """Return targets with unparseable numeric values, listing the affected columns in ``bad_columns``."""
    bad_columns = matching_condition_names(
        {
            column: col(column).isNotNull() & parse_money(column).isNull()
            for column in ("target_revenue", "target_leads")
        }
    )
    return targets_df.withColumn("bad_columns", array_join(bad_columns, ",")).filter(
        "bad_columns != ''"
    )


def build_instagram_ledger(instagram_df: DataFrame) -> DataFrame:
    """Return one row per stored Instagram order, for row-level reconciliation."""
    return instagram_df.select(
        "log_date",
        trim("channel_name").alias("channel_name"),
        lit(INSTAGRAM).alias("platform"),
        "revenue",
        col("order_count").alias("orders"),
        "device_count",
        "week_label",
        "month_label",
    )
