"""Data quality checks on the source tables: duplicate keys, nulls and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from reeltally.functions.columns import all_not_null
from reeltally.operators.checks import check_not_null, check_unique
from reeltally.operators.unions import union_labelled, union_platform_sales
from reeltally.operators.windows import percentile_from_distribution
from reeltally.plans.reports.models import SourceReader
from reeltally.sources.warehouse import Warehouse

# A null in any of these columns excludes the row from a report or puts it in the null group.
REQUIRED_COLUMNS = {
    "tiktok_sales": ("channel_name", "log_date", "revenue"),
    "instagram_sales": ("channel_name", "log_date", "revenue"),
    "video_snapshots": ("video_id", "channel_name", "log_date", "view_count"),
    "channel_targets": ("month_label", "channel_name", "target_revenue"),
}

ARRIVAL_TIME_COLUMNS = {
    "video_snapshots": "loaded_at",
    "tiktok_sales": "created_at",
    "instagram_sales": "created_at",
}


def repeated_keys(read_source: SourceReader) -> DataFrame:
    """Return duplicate order IDs, (video, date) keys and (channel, month) target keys."""

    def find_duplicates(df: DataFrame, first_key: str, *other_keys: str) -> DataFrame:
        key_2 = concat_ws("", *other_keys).alias("key_2")
        duplicates_df = check_unique(df, [first_key, *other_keys])
        return duplicates_df.select(col(first_key).alias("key_1"), key_2, "copies")

    sales_df = union_platform_sales(
        read_source("tiktok_sales"), read_source("instagram_sales")
    )
    checks = {
        "sales_record": find_duplicates(sales_df, "record_id"),
        "video_day": find_duplicates(
            read_source("video_snapshots"), "video_id", "log_date"
        ),
        "target_month": find_duplicates(
            read_source("channel_targets"), "channel_name", "month_label"
        ),
    }
    return union_labelled(checks, "check_name")


def count_nulls(read_source: SourceReader) -> DataFrame:
    """Count the nulls in each required column, in one pass per table."""

    def count_table_nulls(table: str) -> DataFrame:
        column_stats = [
            struct(
                lit(column).alias("column_name"),
                count("*").alias("total_rows"),
                count_if(col(column).isNull()).alias("null_rows"),
            )
            for column in REQUIRED_COLUMNS[table]
        ]
        return (
            read_source(table)
            .agg(array(*column_stats).alias("counts"))
            .select(inline("counts"))
        )

    counts_df = union_labelled(
        {table: count_table_nulls(table) for table in REQUIRED_COLUMNS}, "table_name"
    )
    return counts_df.withColumn("passed", col("null_rows") == 0)


def publish_null_rows(read_source: SourceReader, warehouse: Warehouse) -> list[str]:
    """Write full rows that fail the null check to ``null_rows_<table>`` and return the table names."""
    output_tables = {table: f"null_rows_{table}" for table in REQUIRED_COLUMNS}
    for table, columns in REQUIRED_COLUMNS.items():
        warehouse.replace_table(
            output_tables[table], check_not_null(read_source(table), columns)
        )
    return list(output_tables.values())


def source_lateness(read_source: SourceReader) -> DataFrame:
    """Compute arrival delay statistics, in days, per table and log date."""
    arrivals_by_table = {
        table: read_source(table).select("log_date", col(column).alias("arrived_at"))
        for table, column in ARRIVAL_TIME_COLUMNS.items()
    }
    group_keys = ["table_name", "log_date"]
    delay_days = greatest(datediff(col("arrived_at").cast("date"), "log_date"), lit(0))
    # Delays are whole days, so each group's histogram is small enough for a plain window.
    histogram_df = (
        union_labelled(arrivals_by_table, "table_name")
        .filter(all_not_null("log_date"))
        .groupBy(*group_keys, delay_days.alias("delay"))
        .agg(count("*").alias("rows_at"), F.max("arrived_at").alias("arrived_at"))
    )
    group_window = Window.partitionBy(*group_keys)
    return (
        histogram_df.withColumn(
            "rows_up_to", F.sum("rows_at").over(group_window.orderBy("delay"))
        )
        .withColumn("group_rows", F.sum("rows_at").over(group_window))
        .groupBy(*group_keys)
        .agg(
            F.sum("rows_at").alias("row_count"),
            F.sum(when(col("delay") > 0, col("rows_at")).otherwise(0)).alias(
                "late_rows"
            ),
            percentile_from_distribution("delay", 99).alias("p99_delay"),
            F.max("delay").alias("max_delay"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )
