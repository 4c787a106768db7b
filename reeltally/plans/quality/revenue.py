"""Data quality checks on booked revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from reeltally.functions.columns import all_not_null
from reeltally.functions.metrics import sum_or_zero
from reeltally.functions.numbers import is_finite
from reeltally.operators.aggregates import EDITOR_DAY_KEY
from reeltally.operators.dedup import distinct_projection
from reeltally.operators.joins import join_null_safe
from reeltally.operators.windows import (
    median_from_distribution,
    compute_value_distribution,
)
from reeltally.session import materialize


def revenue_reconciliation(stats: DataFrame, daily_revenue: DataFrame) -> DataFrame:
    """Reconcile each channel's ``booked`` revenue with its total in the daily report.

    The report omits days without snapshots and repeats a day's revenue for each additional editor.
    The snapshots alone determine which rows it has, so no gains are computed.
    """
    join_keys = ["log_date", "channel_key"]
    report_row_counts = (
        distinct_projection(stats, EDITOR_DAY_KEY).groupBy(*join_keys).count()
    )
    revenue = col("revenue")
    row_count = col("count")
    return (
        daily_revenue.join(report_row_counts, join_keys, "left")
        .groupBy("channel_key")
        .agg(
            sum_or_zero(revenue).alias("booked"),
            sum_or_zero(when(row_count.isNull(), revenue)).alias("omitted"),
            sum_or_zero(revenue * (row_count - 1)).alias("repeated"),
            sum_or_zero(revenue * row_count).alias("reported"),
        )
    )


def unusual_order_amounts(
    orders: DataFrame, factor: float = 5, min_peers: int = 10
) -> DataFrame:
    """Flag orders more than ``factor`` times above or below the exact median of their peer group.

    Peers have the same product type and device count. Refunds and zero amounts are excluded.
    """
    peer_keys = ["product_type", "device_count"]
    revenue = col("revenue")
    median = col("peer_median")
    positive_orders = orders.filter((revenue > 0) & is_finite(revenue))
    peer_stats = (
        compute_value_distribution(positive_orders, peer_keys, "revenue")
        .groupBy(*peer_keys)
        .agg(
            median_from_distribution("revenue").alias("peer_median"),
            F.max("group_rows").alias("peer_rows"),
        )
        .filter(col("peer_rows") >= min_peers)
    )
    direction = when(revenue > factor * median, "high").when(
        revenue * factor < median, "low"
    )
    return (
        join_null_safe(
            positive_orders, materialize(peer_stats, "peer-medians"), peer_keys
        )
        .select(
            "platform",
            "record_id",
            "channel_name",
            *peer_keys,
            "log_date",
            "revenue",
            "peer_median",
            "peer_rows",
            direction.alias("direction"),
        )
        .filter(all_not_null("direction"))
    )
