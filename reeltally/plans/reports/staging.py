"""Source tables under the clean keys that the reports join on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, trim, when

from reeltally.config import DEFAULTS, Settings
from reeltally.functions import channels
from reeltally.functions.text import normalize_name, null_to_empty
from reeltally.operators.aliases import apply_handle_aliases
from reeltally.operators.counters import counter_deltas, lag_counters
from reeltally.operators.dedup import distinct_projection
from reeltally.operators.projections import filter_published, typed_projection
from reeltally.operators.unions import union_platform_sales
from reeltally.rules import ChannelRules
from reeltally.schemas import (
    RAW_COUNTER_COLUMNS,
    TOTAL_COLUMNS,
    VIDEO_STATS_SCHEMA,
    ColumnTypes,
)

POST_KEY = ("video_id", "channel_key", "editor_name", "published_date")


def _with_channel_key(rows: DataFrame, mapped: Column) -> DataFrame:
    """Set ``channel_key``, which is null exactly where ``channel_name`` is.

    Saying so turns filters and joins on non-null keys into a test of the name at the scan,
    where they would otherwise repeat the cleaning.
    """
    key = when(col("channel_name").isNotNull(), null_to_empty(mapped))
    return rows.withColumn("channel_key", key)


def with_video_handle(
    rows: DataFrame, rules: ChannelRules, settings: Settings
) -> DataFrame:
    """Add ``channel_key``, the handle behind the ``channel_name`` of a video table."""
    cleaned = channels.handle_from_url("channel_name", settings.profile_host)
    aliased = apply_handle_aliases(rows.withColumn("channel_key", cleaned), rules)
    return _with_channel_key(aliased, col("channel_key"))


def with_sales_handle(rows: DataFrame, rules: ChannelRules) -> DataFrame:
    """Add ``channel_key``, the handle behind the ``channel_name`` of a TikTok order."""
    mapped = channels.map_sales_channel(col("channel_key"), rules.sales_handle)
    return _with_channel_key(
        rows.withColumn("channel_key", normalize_name("channel_name")), mapped
    )


def stage_video_stats(
    snapshots: DataFrame,
    rules: ChannelRules,
    settings: Settings = DEFAULTS,
    columns: ColumnTypes = VIDEO_STATS_SCHEMA,
) -> DataFrame:
    """Give each video snapshot strict types and a clean channel handle. No row is dropped."""
    keyed = with_video_handle(snapshots, rules, settings)
    return typed_projection(
        keyed, columns, taken_from=dict(zip(TOTAL_COLUMNS, RAW_COUNTER_COLUMNS))
    )


def video_daily_deltas(stats: DataFrame) -> DataFrame:
    """Add each snapshot's previous totals and its gains. Gaps stay, and so do negative gains."""
    return counter_deltas(lag_counters(stats))


def get_distinct_posts(stats: DataFrame) -> DataFrame:
    """List the posts. A video counts again if its channel, editor or publish date changes."""
    return distinct_projection(filter_published(stats), POST_KEY)


def stage_sales(
    tiktok: DataFrame,
    instagram: DataFrame,
    rules: ChannelRules,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Put both platforms' orders in one table, followed by the stored columns in ``carry``.

    TikTok names become video handles. Instagram has no video statistics, so its names are only
    trimmed. The sheets record no leads.
    """
    both = union_platform_sales(
        with_sales_handle(tiktok, rules),
        instagram.withColumn("channel_key", trim("channel_name")),
    )
    return both.select(
        "platform",
        "channel_key",
        "revenue",
        lit(0).alias("lead_count"),
        col("order_count").alias("orders"),
        "device_count",
        "log_date",
        *carry,
    )


def build_channel_dimension(tiktok: DataFrame, rules: ChannelRules) -> DataFrame:
    """List each TikTok sales name with a stable key and the names its targets and videos use.

    This ``channel_key`` is a hash. It is not the handle that the daily reports call so.
    """
    name = col("channel_name")
    return distinct_projection(tiktok, ["channel_name"]).select(
        channels.surrogate_key(name).alias("channel_key"),
        name.alias("display_name"),
        channels.target_lookup_name(name, rules.target_handle).alias("target_name"),
        channels.stats_display_name(name, rules.target_handle).alias(
            "tiktok_stats_name"
        ),
    )
