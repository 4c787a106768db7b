"""Video-level view growth analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    lag,
    lit,
    sequence,
    when,
)

from reeltally.config import DEFAULTS, Settings
from reeltally.functions.columns import all_not_null
from reeltally.functions.dates import week_start
from reeltally.functions.metrics import (
    clamp_non_negative,
    engagement_gain,
    sum_or_zero,
    viral_score,
)
from reeltally.operators.dedup import top_n_per_group
from reeltally.operators.windows import (
    calendar_range_window,
    daily_window,
    percentile_from_distribution,
    compute_value_distribution,
)


def build_reach_aggregates(settings: Settings = DEFAULTS) -> list[Column]:
    """Build the ``views``, ``engagement`` and ``viral_score`` aggregates, each defaulting to 0."""
    views = sum_or_zero("daily_views")
    engagement = sum_or_zero(engagement_gain())
    score = viral_score(views, engagement, settings.engagement_weight)
    return [
        views.alias("views"),
        engagement.alias("engagement"),
        score.alias("viral_score"),
    ]


def compute_one_day_gains(series: DataFrame) -> DataFrame:
    """Add the day-over-day view ``gain``, keeping only rows with a view count on the previous day."""
    video_window = daily_window("video_id")
    is_consecutive = datediff("log_date", lag("log_date").over(video_window)) == 1
    gain = when(
        is_consecutive, col("total_views") - lag("total_views").over(video_window)
    )
    return series.withColumn("gain", gain).filter(col("gain").isNotNull())


def interpolate_daily_gains(series: DataFrame) -> DataFrame:
    """Linearly interpolate views, spreading each gain over the days since the previous snapshot."""
    video_window = daily_window("video_id")
    total = col("total_views")
    gain = col("gain")
    span = col("span")
    days_back = col("back")
    days_since_previous = datediff("log_date", lag("log_date").over(video_window))
    return (
        series.filter(total.isNotNull())
        .withColumns(
            {
                "gain": total - lag(total, default=0).over(video_window),
                "span": coalesce(days_since_previous, lit(1)),
            }
        )
        .withColumn("back", explode(sequence(lit(0), span - 1)))
        .select(
            "video_id",
            date_sub("log_date", days_back).alias("log_date"),
            (days_back == 0).alias("observed"),
            (total - gain / span * days_back).alias("estimated_total"),
            (gain / span).alias("daily_views"),
        )
    )


def top_videos_weekly(
    deltas: DataFrame, top_n: int = 3, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ``top_n`` videos by viral score for each channel and week."""
    scores = (
        deltas.filter(all_not_null("video_id", "channel_key", "log_date"))
        .groupBy(week_start("log_date").alias("week_start"), "channel_key", "video_id")
        .agg(*build_reach_aggregates(settings))
    )
    group_cols = ["week_start", "channel_key"]
    ranked = top_n_per_group(
        scores, group_cols, [desc("viral_score"), "video_id"], top_n, "place"
    )
    return ranked.select(
        *group_cols, "place", "video_id", "views", "engagement", "viral_score"
    )


def compute_cohort_curves(series: DataFrame) -> DataFrame:
    """Compute the mean, exact median and 90th percentile of views per publish week and age."""
    group_cols = ["cohort_week", "age_days"]
    observations = series.select(
        week_start("published_date").alias("cohort_week"),
        datediff("log_date", "published_date").alias("age_days"),
        "total_views",
    ).filter((col("age_days") >= 0) & col("total_views").isNotNull())
    views_sum = F.sum(col("total_views").cast("double") * col("rows_at"))
    return (
        compute_value_distribution(observations, group_cols, "total_views")
        .groupBy(*group_cols)
        .agg(
            F.sum("rows_at").alias("readings"),
            (views_sum / F.sum("rows_at")).alias("mean_views"),
            percentile_from_distribution("total_views", 50).alias("median_views"),
            percentile_from_distribution("total_views", 90).alias("p90_views"),
        )
    )


def viral_spikes(
    series: DataFrame, min_gain: int = 1000, factor: int = 5, min_history: int = 3
) -> DataFrame:
    """Find days when a video's view gain is at least ``factor`` times its trailing 7-day mean."""
    trailing_window = calendar_range_window("video_id", -7, -1)
    gain = col("gain")
    prior_gain = col("gained_before")
    prior_days = col("days_before")
    trailing_cols = {
        "gained_before": F.sum(clamp_non_negative(gain)).over(trailing_window),
        "days_before": count(gain).over(trailing_window),
    }
    baseline = (prior_gain / prior_days).alias("baseline")
    return (
        compute_one_day_gains(series)
        .withColumns(trailing_cols)
        .filter(
            (prior_days >= min_history)
            & (gain >= min_gain)
            & (gain * prior_days >= factor * prior_gain)
        )
        .select("video_id", "log_date", "channel_key", "editor_name", "gain", baseline)
    )
