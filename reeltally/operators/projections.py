"""Row-level transformations: casts, labels, filters and splits. None of them shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from reeltally.config import PLATFORMS
from reeltally.schemas import ColumnTypes, quote_identifier

UNKNOWN_PRODUCT = "Unknown"


def create_empty_df(spark: SparkSession, columns: ColumnTypes) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    null_cols = [lit(None).cast(dtype).alias(name) for name, dtype in columns.items()]
    return spark.range(1).select(*null_cols).limit(0)


def build_strict_cast_exprs(
    df: DataFrame, columns: ColumnTypes, taken_from: Mapping[str, str] | None = None
) -> list[str]:
    """Build SQL expressions that select, rename and strictly cast columns.

    ``taken_from`` maps each renamed output column to its source column. Floating-point values cast
    to an integer type are rounded half to even, whereas a plain cast would truncate them.
    """
    source_dtypes = dict(df.dtypes)

    def build_cast_expr(name: str, dtype: str) -> str:
        source = (taken_from or {}).get(name, name)
        expr = quote_identifier(source)
        if dtype in ("int", "bigint") and source_dtypes.get(source) in (
            "float",
            "double",
        ):
            expr = f"bround({expr})"
        return f"CAST({expr} AS {dtype}) AS {quote_identifier(name)}"

    return [build_cast_expr(name, dtype) for name, dtype in columns.items()]


def typed_projection(
    df: DataFrame, columns: ColumnTypes, taken_from: Mapping[str, str] | None = None
) -> DataFrame:
    """Select, rename and strictly cast columns. Strings that cannot be cast raise an error."""
    return df.selectExpr(*build_strict_cast_exprs(df, columns, taken_from))


def tag_feed(records: DataFrame, feed_label: Column) -> DataFrame:
    """Set ``product_type`` from the label of each record's source feed."""
    return records.withColumn(
        "product_type", coalesce(feed_label, lit(UNKNOWN_PRODUCT))
    )


def stamp_orders(orders: DataFrame, runs: DataFrame) -> DataFrame:
    """Set ``order_count`` to 1 and add the snapshot's run start time as ``created_at``."""
    run_times = runs.select("snapshot_id", col("run_at").alias("created_at"))
    return orders.withColumn("order_count", lit(1)).join(
        run_times, "snapshot_id", "left"
    )


def filter_known_platform(
    orders: DataFrame, platforms: Sequence[str] = PLATFORMS
) -> DataFrame:
    """Keep orders whose platform is in ``platforms``."""
    return orders.filter(col("platform").isin(*platforms))


def build_platform_filters(platforms: Sequence[str] = PLATFORMS) -> dict[str, Column]:
    """Build the predicate that routes orders to each platform's table."""
    return {platform: col("platform") == platform for platform in platforms}


def split_by_platform(
    orders: DataFrame, platforms: Sequence[str] = PLATFORMS
) -> dict[str, DataFrame]:
    """Split orders by platform. Materialize ``orders`` first if it is expensive to recompute."""
    return {
        name: orders.filter(cond)
        for name, cond in build_platform_filters(platforms).items()
    }


def filter_published(stats: DataFrame) -> DataFrame:
    """Keep snapshots with a non-null ``published_date``."""
    return stats.filter(col("published_date").isNotNull())
