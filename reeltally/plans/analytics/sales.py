"""Reports on stored orders from both platforms that do not depend on channel rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    grouping_id,
    least,
    lit,
    md5,
    when,
)

from reeltally.config import PLATFORMS
from reeltally.functions.columns import all_not_null
from reeltally.functions.dates import month_start
from reeltally.functions.metrics import safe_divide, sum_or_zero
from reeltally.functions.text import normalize_name
from reeltally.operators.dedup import top_n_per_group
from reeltally.operators.joins import join_null_safe


def sales_rollup(orders: DataFrame) -> DataFrame:
    """Aggregate sales for every combination of month, platform and product type.

    ``level`` is the grouping ID: bits 4, 2 and 1 mark those dimensions as rolled up, which
    distinguishes subtotals from actual nulls. Orders are pre-aggregated per channel so that the
    cube expands only the aggregated rows.
    """
    dimensions = ["month_start", "platform", "product_type"]
    measures = {
        "revenue": "revenue",
        "orders": "order_count",
        "devices": "device_count",
    }
    return (
        orders.withColumn("month_start", month_start("log_date"))
        .groupBy(*dimensions, "channel_name")
        .agg(*[F.sum(source).alias(name) for name, source in measures.items()])
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("level"),
            *[sum_or_zero(name).alias(name) for name in measures],
            count_distinct("channel_name").alias("channels"),
        )
        .select("level", *dimensions, *measures, "channels")
        .withColumn("average_order", safe_divide(F.col("revenue"), F.col("orders")))
    )


def platform_comparison(orders: DataFrame) -> DataFrame:
    """Pivot each seller's monthly orders and revenue into TikTok and Instagram columns."""

    def sum_by_platform(source: str, suffix: str) -> list[Column]:
        cols = {p: when(F.col("platform") == p, F.col(source)) for p in PLATFORMS}
        return [
            sum_or_zero(col).alias(f"{platform}_{suffix}")
            for platform, col in cols.items()
        ]

    instagram_revenue = F.col("instagram_revenue")
    seller = normalize_name("channel_name")
    month = month_start("log_date")
    return (
        orders.filter(all_not_null("channel_name", "log_date"))
        .groupBy(seller.alias("seller"), month.alias("month_start"))
        .agg(
            *sum_by_platform("order_count", "orders"),
            *sum_by_platform("revenue", "revenue"),
        )
        .withColumn(
            "instagram_share",
            safe_divide(instagram_revenue, F.col("tiktok_revenue") + instagram_revenue),
        )
    )


def draw_audit_sample(orders: DataFrame, per_stratum: int = 20) -> DataFrame:
    """Draw a sample of orders stratified by platform, product and month, with sampling weights.

    The record IDs with the smallest MD5 hashes are selected, so the sample is deterministic.
    """
    stratum_cols = ["platform", "product_type", "month_start"]
    population = (
        orders.filter(all_not_null("record_id"))
        .withColumn("month_start", month_start("log_date"))
        .groupBy(*stratum_cols, "record_id")
        .agg(sum_or_zero("revenue").alias("revenue"))
    )
    stratum_sizes = population.groupBy(*stratum_cols).agg(
        count("*").alias("stratum_orders")
    )
    hash_order = [md5("record_id"), "record_id"]
    sample = top_n_per_group(
        population, stratum_cols, hash_order, per_stratum, "draw"
    ).drop("draw")
    weight = F.col("stratum_orders") / least("stratum_orders", lit(per_stratum))
    return join_null_safe(sample, stratum_sizes, stratum_cols).withColumn(
        "weight", weight
    )
