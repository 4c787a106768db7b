"""Metric expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, log1p, when

PASS = "PASS"
FAIL = "FAIL"


def engagement_gain() -> Column:
    """Sum a snapshot's like, comment, share and save deltas. Returns null if any is null."""
    likes = col("daily_likes")
    comments = col("daily_comments")
    return likes + comments + col("daily_shares") + col("daily_saves")


def viral_score(views: Column, engagement: Column, weight: int) -> Column:
    """Compute the viral score as views plus weighted engagement."""
    return views + weight * engagement


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null unless the denominator is positive."""
    return when(denominator > 0, numerator / denominator.cast("double"))


def achievement_rate(actual: Column, target: Column) -> Column:
    """Return the percentage of a target reached, uncapped, or 0 without a positive target."""
    return when(target > 0, safe_divide(actual, target) * 100).otherwise(0.0)


def quota_status(actual: Column, quota: Column | int) -> Column:
    """Return ``PASS`` if the post count meets the quota, otherwise ``FAIL``."""
    return when(actual >= quota, PASS).otherwise(FAIL)


def sum_or_zero(values: Column | str) -> Column:
    """Sum a group's values, returning 0 if it has no non-null values."""
    return coalesce(F.sum(values), lit(0))


def clamp_non_negative(number: Column | str) -> Column:
    """Replace negative and null values with 0."""
    return greatest(number, lit(0))


def log_scale(number: Column | str) -> Column:
    """Apply ``log1p`` to a heavy-tailed value, treating negatives and nulls as 0."""
    return log1p(clamp_non_negative(number))
