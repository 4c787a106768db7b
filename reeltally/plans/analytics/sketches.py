"""Approximate aggregations using bounded-size sketches that are merged before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from reeltally.functions.columns import all_not_null
from reeltally.functions.dates import explode_periods, month_start

# 2**14 registers give a standard error of 0.8% in at most 8 KB; small sets take far less.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Pre-merge frequency sketches in this many groups so that no single task merges all of them.
_NUM_MERGE_GROUPS = 256


def build_daily_video_sketches(stats: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the video IDs for each channel and day."""
    # Hash the ID first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("video_id"), _HLL_LG_CONFIG_K)
    valid_stats = stats.filter(all_not_null("video_id", "channel_key", "log_date"))
    return valid_stats.groupBy("channel_key", "log_date").agg(sketch.alias("sketch"))


def estimate_distinct_videos(sketches: DataFrame) -> DataFrame:
    """Estimate distinct videos per week and month from daily sketches.

    Rows with a null ``channel_key`` are the rollup across all channels.
    """
    period_cols = ["period_type", "period_start"]
    return (
        sketches.select("channel_key", "sketch", explode_periods("log_date"))
        .groupingSets(
            [[*period_cols, "channel_key"], period_cols], *period_cols, "channel_key"
        )
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("videos"))
    )


def estimate_view_gain_quantiles(deltas: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of daily view gains per month and channel.

    Rows with a null ``channel_key`` are the rollup across all channels.
    """
    group_cols = ["month_start", "channel_key"]
    quantiles = percentile_approx(
        "daily_views", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_cols = [
        quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return (
        deltas.filter(all_not_null("channel_key", "log_date", "daily_views"))
        .withColumn("month_start", month_start("log_date"))
        .groupingSets([group_cols, ["month_start"]], *group_cols)
        .agg(count("*").alias("gains"), *quantile_cols)
    )


def find_frequent_sources(orders: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find the most frequent raw customer source values per platform in a single pass.

    Every value that occurs in at least a ``min_support`` fraction of the rows is returned, and
    none that occurs in less than half that fraction.
    """
    # The sketch overcounts by less than 3 rows per ``max_items_tracked`` rows.
    max_items_tracked = round(16 / min_support)
    top_k = round(2 / min_support)
    merge_group = pmod(spark_partition_id(), lit(_NUM_MERGE_GROUPS))
    return (
        orders.filter(all_not_null("channel_raw"))
        .select("platform", "channel_raw", merge_group.alias("merge_group"))
        .groupBy("platform", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(channel_raw, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("table_rows"),
        )
        .groupBy("platform")
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("table_rows").alias("table_rows"),
        )
        .select("*", inline(expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .filter(col("count") >= 0.75 * min_support * col("table_rows"))
        .selectExpr(
            "platform", "item AS channel_raw", "count AS approx_rows", "table_rows"
        )
    )
