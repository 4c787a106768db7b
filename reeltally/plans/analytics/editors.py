"""Editor rankings and posting quota streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from reeltally.config import DEFAULTS, Settings
from reeltally.functions.columns import all_not_null
from reeltally.functions.dates import WEEKLY, month_start
from reeltally.functions.metrics import quota_status
from reeltally.operators.aggregates import agg_period_posts
from reeltally.operators.windows import previous_month_value, compute_value_distribution
from reeltally.plans.analytics.videos import build_reach_aggregates
from reeltally.session import materialize


def build_leaderboard(deltas: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Rank editors by viral score for each month, including their previous month's rank.

    Tied editors share a rank. Ranks are derived from the score distribution to avoid sorting a
    whole month in a single task.
    """
    scores = materialize(
        deltas.filter(all_not_null("editor_name", "log_date"))
        .groupBy(month_start("log_date").alias("month_start"), "editor_name")
        .agg(
            count_distinct("video_id").alias("videos"),
            count_distinct("channel_key").alias("channels"),
            *build_reach_aggregates(settings),
        ),
        "editor-scores",
    )
    ranks = compute_value_distribution(scores, ["month_start"], "viral_score").select(
        "month_start",
        "viral_score",
        (col("group_rows") - col("rows_up_to") + 1).alias("place"),
    )
    return scores.join(ranks, ["month_start", "viral_score"]).select(
        *scores.columns,
        "place",
        previous_month_value("place", "editor_name").alias("previous_place"),
    )


def compute_quota_streaks(posts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute weekly quota status and streaks, filling gaps so that weeks with no posts fail."""
    group_cols = ["channel_key", "editor_name"]
    window = Window.partitionBy(*group_cols).orderBy("week_start")
    days_to_next = datediff(lead("week_start").over(window), "week_start")
    day_offset = col("days_later")
    status = col("status")
    week_no = col("week_no")
    status_changed = ~status.eqNullSafe(lag(status).over(window))
    return (
        agg_period_posts(posts, {WEEKLY: settings.weekly_quota})
        .withColumnRenamed("period_start", "week_start")
        .withColumn("silence", zeroifnull(days_to_next - 7))
        .withColumn("days_later", explode(sequence(lit(0), "silence", lit(7))))
        .select(
            *group_cols,
            date_add("week_start", day_offset).alias("week_start"),
            when(day_offset == 0, col("actual_videos"))
            .otherwise(0)
            .alias("actual_videos"),
        )
        .withColumn("status", quota_status(col("actual_videos"), settings.weekly_quota))
        .withColumns({"week_no": row_number().over(window), "turns": status_changed})
        .withColumn(
            "streak", week_no - F.max(when(col("turns"), week_no)).over(window) + 1
        )
        .drop("week_no", "turns")
    )
