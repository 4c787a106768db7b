"""Channel growth metrics and the relationship between views and revenue.

Data is aggregated to one row per channel and day (or month) before any window is applied, so large
channels do not skew the window partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    covar_pop,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    posexplode,
    sequence,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from reeltally.config import DEFAULTS, Settings
from reeltally.functions.columns import all_not_null
from reeltally.functions.dates import MONTHLY, month_start
from reeltally.functions.metrics import engagement_gain, safe_divide, sum_or_zero
from reeltally.operators.aggregates import agg_period_posts
from reeltally.operators.unions import union_all
from reeltally.operators.windows import (
    calendar_range_window,
    daily_window,
    previous_month_value,
)

CHANNEL_DAY_KEY = ["channel_key", "log_date"]


def aggregate_channel_days(deltas: DataFrame, sales: DataFrame) -> DataFrame:
    """Sum ``views`` and ``revenue`` for each channel and day that has snapshots or sales."""
    gains = deltas.select(*CHANNEL_DAY_KEY, "daily_views")
    orders = sales.select(*CHANNEL_DAY_KEY, "revenue")
    return (
        union_all([gains, orders])
        .filter(all_not_null(*CHANNEL_DAY_KEY))
        .groupBy(*CHANNEL_DAY_KEY)
        .agg(
            sum_or_zero("daily_views").alias("views"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )


def follower_growth(stats: DataFrame) -> DataFrame:
    """Compute daily follower growth per channel. Uses max, as every video repeats the count."""
    window = daily_window("channel_key")
    prev_followers = F.lag("followers").over(window)
    gained = F.col("followers") - prev_followers
    days_since = datediff("log_date", F.lag("log_date").over(window))
    return (
        stats.filter(all_not_null(*CHANNEL_DAY_KEY, "follower_count"))
        .groupBy(*CHANNEL_DAY_KEY)
        .agg(F.max("follower_count").alias("followers"))
        .withColumns(
            {
                "gained": gained,
                "days_since": days_since,
                "daily_rate": safe_divide(gained, prev_followers) / days_since,
            }
        )
    )


def compute_rolling_performance(channel_days: DataFrame) -> DataFrame:
    """Compute rolling sums of each channel's views and revenue over 7 and 28 calendar days."""
    rolling_sums = [
        F.sum(measure)
        .over(calendar_range_window("channel_key", 1 - days, 0))
        .alias(f"{measure}_{days}d")
        for measure in ("views", "revenue")
        for days in (7, 28)
    ]
    revenue_per_1000_views = safe_divide(
        1000 * F.col("revenue_28d"), F.col("views_28d")
    )
    return channel_days.select(*CHANNEL_DAY_KEY, *rolling_sums).withColumn(
        "revenue_per_1000_views", revenue_per_1000_views
    )


def build_monthly_scorecard(
    deltas: DataFrame, posts: DataFrame, sales: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize reach, posting quota compliance, revenue and growth per channel and month."""
    group_cols = ["channel_key", "month_start"]
    reach = deltas.select(
        *CHANNEL_DAY_KEY, "daily_views", engagement_gain().alias("engagement")
    )
    monthly_posts = agg_period_posts(posts, {MONTHLY: settings.monthly_quota})
    facts = union_all(
        [
            reach,
            monthly_posts.withColumnRenamed("period_start", "log_date"),
            sales.select(*CHANNEL_DAY_KEY, "orders", "revenue"),
        ]
    )
    passing_editor = when(
        F.col("actual_videos") >= F.col("target_videos"), F.col("editor_name")
    )
    prev_revenue = previous_month_value("revenue", "channel_key")
    return (
        facts.withColumn("month_start", month_start("log_date"))
        .filter(all_not_null(*group_cols))
        .groupBy(*group_cols)
        .agg(
            sum_or_zero("daily_views").alias("views"),
            sum_or_zero("engagement").alias("engagement"),
            sum_or_zero("actual_videos").alias("posts"),
            count("editor_name").alias("editors"),
            count(passing_editor).alias("editors_passing"),
            sum_or_zero("orders").alias("orders"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .withColumn(
            "revenue_growth", safe_divide(F.col("revenue") - prev_revenue, prev_revenue)
        )
    )


def _build_dense_daily_series(deltas: DataFrame, daily_revenue: DataFrame) -> DataFrame:
    """Return zero-filled daily views and revenue from each channel's first snapshot to its last."""
    day_offset = F.col("days_later")
    days_to_next = datediff(
        lead("log_date").over(daily_window("channel_key")), "log_date"
    )
    return (
        deltas.filter(all_not_null(*CHANNEL_DAY_KEY))
        .groupBy(*CHANNEL_DAY_KEY)
        .agg(sum_or_zero("daily_views").alias("views"))
        .withColumn("silence", zeroifnull(days_to_next - 1))
        .withColumn("days_later", explode(sequence(lit(0), "silence")))
        .select(
            "channel_key",
            date_add("log_date", day_offset).alias("log_date"),
            when(day_offset == 0, F.col("views")).otherwise(0).alias("views"),
        )
        .join(
            daily_revenue.select(*CHANNEL_DAY_KEY, "revenue"), CHANNEL_DAY_KEY, "left"
        )
        .withColumn("revenue", zeroifnull("revenue"))
    )


def views_revenue_lag(
    deltas: DataFrame, daily_revenue: DataFrame, max_lag: int = 7, min_pairs: int = 14
) -> DataFrame:
    """Correlate each channel's daily views with its revenue 0 to ``max_lag`` days later."""
    window = daily_window("channel_key")
    lead_revenues = array(
        *[lead("revenue", lag).over(window) for lag in range(max_lag + 1)]
    )
    revenue = F.col("later_revenue")
    views = when(revenue.isNotNull(), F.col("views"))

    def has_variance(col: Column) -> Column:
        return F.min(col) < F.max(col)

    pearson = try_divide(
        covar_pop(views, revenue), stddev_pop(views) * stddev_pop(revenue)
    )
    is_valid = (
        (count(revenue) >= min_pairs) & has_variance(views) & has_variance(revenue)
    )
    return (
        _build_dense_daily_series(deltas, daily_revenue)
        .withColumn("ahead", lead_revenues)
        .select(
            "channel_key",
            "views",
            posexplode("ahead").alias("lag_days", "later_revenue"),
        )
        .groupBy("channel_key", "lag_days")
        .agg(
            count(revenue).alias("pairs"), when(is_valid, pearson).alias("correlation")
        )
    )
