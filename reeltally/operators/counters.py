"""Convert cumulative video counters to deltas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_first, desc_nulls_last, zeroifnull

from reeltally.functions.columns import all_not_null
from reeltally.operators.dedup import keep_first_per_group
from reeltally.operators.skew import detect_skewed_groups
from reeltally.operators.windows import with_lag_columns
from reeltally.schemas import COUNTERS, TOTAL_COLUMNS, VIDEO_STATS_SCHEMA

VIDEO_DAY_KEY = ("video_id", "log_date")

# Tie-breakers for snapshots of the same video and day, in priority order.
TIE_BREAKERS = (
    *TOTAL_COLUMNS,
    "channel_key",
    "editor_name",
    "follower_count",
    "published_date",
)
SNAPSHOT_ORDER = ("log_date", *TIE_BREAKERS)


def lag_counters(stats_df: DataFrame, key: Sequence[str] = ("video_id",)) -> DataFrame:
    """Add a ``prev_<counter>`` column for each total in the video's previous snapshot.

    Same-day snapshots are ordered by their totals, so the result never depends on input order.
    Nulls sort last, and snapshots with a null id are treated as a single video.
    """
    extra_columns = [
        name for name in stats_df.columns if name not in (*key, *VIDEO_STATS_SCHEMA)
    ]
    return with_lag_columns(
        stats_df,
        key=key,
        order=[*SNAPSHOT_ORDER, *extra_columns],
        previous={f"prev_{counter}": f"total_{counter}" for counter in COUNTERS},
    )


def counter_deltas(lagged_df: DataFrame) -> DataFrame:
    """Add a ``daily_<counter>`` delta for each counter, treating a null previous total as 0."""

    def delta(counter: str) -> Column:
        return col(f"total_{counter}") - zeroifnull(f"prev_{counter}")

    return lagged_df.withColumns(
        {f"daily_{counter}": delta(counter) for counter in COUNTERS}
    )


def get_latest_snapshots(stats_df: DataFrame) -> DataFrame:
    """Return each video's latest snapshot, which is the baseline for subsequent deltas."""
    return keep_first_per_group(
        stats_df, ["video_id"], [desc_nulls_first(name) for name in SNAPSHOT_ORDER]
    )


def latest_snapshot_order() -> Sequence[Column]:
    """Return the sort order that ranks the latest loaded snapshot of a video and day first."""
    return [desc_nulls_last(name) for name in ("loaded_at", *TIE_BREAKERS)]


def dedup_video_days(snapshots_df: DataFrame) -> DataFrame:
    """Keep the latest snapshot per video and day, dropping rows where either key is null.

    The result is partitioned by video, so that windows over a video's days need no second shuffle.
    Skewed videos are deduplicated to one row per day before repartitioning.
    """
    snapshots_df = snapshots_df.filter(all_not_null(*VIDEO_DAY_KEY))
    order_by = latest_snapshot_order()
    is_skewed = detect_skewed_groups(snapshots_df, "video_id")
    if is_skewed is not None:
        deduped_skewed_df = keep_first_per_group(
            snapshots_df.filter(is_skewed), VIDEO_DAY_KEY, order_by
        )
        snapshots_df = snapshots_df.filter(~is_skewed).unionByName(deduped_skewed_df)
    return keep_first_per_group(
        snapshots_df.repartition("video_id"), VIDEO_DAY_KEY, order_by
    )
