"""Three models for attributing channel revenue to editors and videos."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    lead,
    size,
    when,
    zeroifnull,
)

from reeltally.functions.columns import all_not_null
from reeltally.functions.metrics import clamp_non_negative, safe_divide
from reeltally.operators.aggregates import EDITOR_DAY_KEY
from reeltally.operators.joins import join_as_of
from reeltally.operators.unions import union_all
from reeltally.operators.windows import calendar_range_window, daily_window
from reeltally.plans.analytics.channels import CHANNEL_DAY_KEY
from reeltally.session import materialize


def editor_revenue_allocation(deltas: DataFrame, daily_revenue: DataFrame) -> DataFrame:
    """Allocate daily channel revenue to editors pro rata by views, or equally if there are none."""
    editor_days = materialize(
        deltas.filter(all_not_null(*CHANNEL_DAY_KEY))
        .groupBy(*EDITOR_DAY_KEY)
        .agg(clamp_non_negative(F.sum("daily_views")).alias("weight")),
        "editor-days",
    )
    channel_days = (
        editor_days.groupBy(*CHANNEL_DAY_KEY)
        .agg(F.sum("weight").alias("day_weight"), count("*").alias("editors"))
        .join(
            daily_revenue.select(*CHANNEL_DAY_KEY, "revenue"), CHANNEL_DAY_KEY, "left"
        )
    )
    share = coalesce(safe_divide(col("weight"), col("day_weight")), 1 / col("editors"))
    allocated = (share * zeroifnull("revenue")).alias("allocated_revenue")
    return editor_days.join(channel_days, CHANNEL_DAY_KEY).select(
        *EDITOR_DAY_KEY, share.alias("share"), allocated
    )


def _get_positive_gains(deltas: DataFrame) -> DataFrame:
    """Return each video's positive view ``gain`` per channel and day, and its next gain date."""
    return (
        deltas.filter(
            all_not_null("video_id", *CHANNEL_DAY_KEY) & (col("daily_views") > 0)
        )
        .groupBy("video_id", *CHANNEL_DAY_KEY)
        .agg(F.sum("daily_views").alias("gain"))
        .withColumn(
            "next_gain_on",
            lead("log_date").over(daily_window("video_id", "channel_key")),
        )
    )


def _compute_revenue_per_view(
    gains: DataFrame, daily_revenue: DataFrame, window_days: int
) -> DataFrame:
    """Compute ``earned_per_view``, the revenue per view gained, for each channel and day.

    ``paid_on`` lists the sales dates that contribute to it. ``unclaimed`` holds the day's own
    revenue when its lookback window has no views.
    """
    sales = daily_revenue.filter(all_not_null(*CHANNEL_DAY_KEY)).select(
        *CHANNEL_DAY_KEY, zeroifnull("revenue").alias("revenue")
    )
    revenue_per_view = col("price")
    revenue = col("revenue")
    lookback_window = calendar_range_window("channel_key", 1 - window_days, 0)
    lookahead_window = calendar_range_window("channel_key", 0, window_days - 1)
    sales_date = when(revenue_per_view.isNotNull(), col("log_date"))
    return (
        union_all([gains.select(*CHANNEL_DAY_KEY, "gain"), sales])
        .groupBy(*CHANNEL_DAY_KEY)
        .agg(F.sum("gain").alias("views"), F.sum(revenue).alias("revenue"))
        .withColumn("price", revenue / F.sum("views").over(lookback_window))
        .select(
            *CHANNEL_DAY_KEY,
            F.sum(revenue_per_view).over(lookahead_window).alias("earned_per_view"),
            collect_list(sales_date).over(lookahead_window).alias("paid_on"),
            when(revenue_per_view.isNull(), revenue).alias("unclaimed"),
        )
    )


def video_revenue_attribution(
    deltas: DataFrame, daily_revenue: DataFrame, window_days: int = 7
) -> DataFrame:
    """Attribute daily channel revenue to videos pro rata by their views in the trailing window.

    Each sales day has a revenue-per-view rate. A day's view gain is multiplied by the sum of the
    rates in its lookahead window, which avoids joining every video to every sales day. Revenue on
    days with no views in the trailing window is reported in a row with a null ``video_id``.
    """
    gains = materialize(_get_positive_gains(deltas), "video-gains")
    rates = materialize(
        _compute_revenue_per_view(gains, daily_revenue, window_days), "view-prices"
    )

    # Count each sales day only at the video's latest gain on or before it, to avoid double counting.
    def is_before_next_gain(sales_date: Column) -> Column:
        return col("next_gain_on").isNull() | (sales_date < col("next_gain_on"))

    attributed = (
        gains.join(rates.filter(all_not_null("earned_per_view")), CHANNEL_DAY_KEY)
        .groupBy("channel_key", "video_id")
        .agg(
            F.sum(col("gain") * col("earned_per_view")).alias("attributed_revenue"),
            F.sum(size(F.filter("paid_on", is_before_next_gain))).alias("sales_days"),
        )
    )
    unattributed = (
        rates.filter(all_not_null("unclaimed"))
        .groupBy("channel_key")
        .agg(
            F.sum("unclaimed").alias("attributed_revenue"),
            count("*").alias("sales_days"),
        )
    )
    return union_all([attributed, unattributed])


def last_post_attribution(orders: DataFrame, stats: DataFrame) -> DataFrame:
    """Attribute each order to the latest video its ``channel_key`` had published as of that day."""
    posts = (
        stats.filter(all_not_null("video_id", "published_date"))
        .groupBy("channel_key", "published_date")
        .agg(F.min("video_id").alias("video_id"))
    )
    return join_as_of(
        orders, posts, "channel_key", "log_date", "published_date"
    ).select(
        "record_id",
        *CHANNEL_DAY_KEY,
        "revenue",
        "video_id",
        datediff("log_date", "published_date").alias("days_since_post"),
    )
