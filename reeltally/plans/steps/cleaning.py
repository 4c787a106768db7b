"""Steps that show the output of each cleaning rule for the raw values in the data.

Every result has one row per distinct input, with its row count in ``occurrences``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from reeltally.functions import channels, dates, numbers
from reeltally.functions.text import strip
from reeltally.plans.ingest import orders
from reeltally.plans.ingest.queries import load_resolved_records
from reeltally.plans.reports import staging
from reeltally.sources.tables import SourceTables


def _count_occurrences(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("occurrences"))


def _count_raw_values(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return _count_occurrences(
        load_resolved_records(SourceTables(spark, data_dir)), *fields
    )


def _load_attributed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = SourceTables(spark, data_dir)
    return orders.attribute_channels(
        _count_occurrences(tables.orders(), "channel_raw"), tables.rules
    )


def classify_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer source in the stored orders by its platform tag."""
    tables = SourceTables(spark, data_dir)
    platform = channels.classify_platform("channel_raw", tables.settings.platform_tags)
    return _count_occurrences(tables.orders(), "channel_raw").withColumn(
        "platform", platform
    )


def strip_platform_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the leading platform tag from each customer source in the stored orders."""
    tables = SourceTables(spark, data_dir)
    bare_name = channels.strip_platform_tag(
        "channel_raw", tables.settings.platform_tags
    )
    return _count_occurrences(tables.orders(), "channel_raw").withColumn(
        "bare_name", bare_name
    )


def alias_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer source in the stored orders to its canonical channel name."""
    return _load_attributed_sources(spark, data_dir).drop("platform")


def fallback_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each stored customer source's platform from its tag, falling back to the rules."""
    return _load_attributed_sources(spark, data_dir).drop("channel_name")


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw week and month values to the stored label format."""
    labelled_df = orders.normalize_labels(
        load_resolved_records(SourceTables(spark, data_dir))
    )
    return _count_occurrences(
        labelled_df, "week_text", "month_text", "week_label", "month_label"
    )


def parse_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw dates given as epoch numbers into Unix seconds."""
    epoch_seconds = dates.parse_epoch(numbers.parse_number("date_text"))
    return _count_raw_values(spark, data_dir, "date_text").withColumn(
        "instant", epoch_seconds
    )


def parse_text_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw dates in ISO or day-first format into Unix seconds."""
    epoch_seconds = dates.parse_text_date(strip("date_text"))
    return _count_raw_values(spark, data_dir, "date_text").withColumn(
        "instant", epoch_seconds
    )


def to_business_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each video snapshot load timestamp to a date in the business time zone."""
    tables = SourceTables(spark, data_dir)
    day = dates.to_business_date(
        dates.ntz_to_timestamp(col("loaded_at")), tables.settings.time_zone
    )
    return _count_occurrences(tables.read("video_snapshots"), "loaded_at").withColumn(
        "business_date", day
    )


def coerce_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw amounts, defaulting unparseable values to 0."""
    amounts_df = _count_raw_values(spark, data_dir, "amount_text")
    return amounts_df.withColumn("revenue", numbers.coerce_amount("amount_text"))


def count_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the raw box and router quantities into a device count."""
    fields = "boxes_text", "routers_text"
    device_count = numbers.count_devices(*fields)
    return _count_raw_values(spark, data_dir, *fields).withColumn(
        "device_count", device_count
    )


def handle_from_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a lowercase handle from each channel name in the video snapshots."""
    tables = SourceTables(spark, data_dir)
    handle = channels.handle_from_url("channel_name", tables.settings.profile_host)
    return _count_occurrences(
        tables.read("video_snapshots"), "channel_name"
    ).withColumn("handle", handle)


def alias_handle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each channel name in the video snapshots to its channel key, resolving aliases."""
    tables = SourceTables(spark, data_dir)
    names_df = _count_occurrences(tables.read("video_snapshots"), "channel_name")
    return staging.with_video_handle(names_df, tables.rules, tables.settings)


def map_sales_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each TikTok sales name to the key used to join it to video data."""
    tables = SourceTables(spark, data_dir)
    names_df = _count_occurrences(tables.read("tiktok_sales"), "channel_name")
    return staging.with_sales_handle(names_df, tables.rules)


def map_dimension_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each TikTok sales name to the names used in its targets and video statistics."""
    tables = SourceTables(spark, data_dir)
    channel_name = col("channel_name")
    return _count_occurrences(tables.read("tiktok_sales"), "channel_name").withColumns(
        {
            "target_name": channels.target_lookup_name(
                channel_name, tables.rules.target_handle
            ),
            "tiktok_stats_name": channels.stats_display_name(
                channel_name, tables.rules.target_handle
            ),
        }
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each TikTok sales name to a deterministic surrogate key."""
    names_df = _count_occurrences(
        SourceTables(spark, data_dir).read("tiktok_sales"), "channel_name"
    )
    return names_df.withColumn("channel_key", channels.surrogate_key("channel_name"))
