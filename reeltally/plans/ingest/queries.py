"""Query entry points that run each ingestion stage on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, size

from reeltally.config import FIELD_KEYWORDS
from reeltally.functions.text import null_to_empty
from reeltally.plans.ingest import feeds, freeform, orders, targets
from reeltally.plans.ingest.feeds import OrderFeeds
from reeltally.plans.ingest.pages import parse_feed
from reeltally.schemas import ARRIVAL_ORDER_COLUMNS, SALES_SCHEMA
from reeltally.sources.responses import parse_pages, explode_records
from reeltally.sources.tables import SourceTables

RECORD_POSITION_COLUMNS = ("snapshot_id", "response_id", "item_no")


def unwrap_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed JSON envelopes into records with an ID, a position and a cell count."""
    records = parse_feed(SourceTables(spark, data_dir).responses()).records
    cell_count = size("cells").alias("cell_count")
    return records.select(
        "snapshot_id", "feed", *ARRIVAL_ORDER_COLUMNS, "region", "record_id", cell_count
    )


def load_resolved_records(tables: SourceTables) -> DataFrame:
    """Load the deduplicated order feed records with their order fields resolved."""
    return feeds.resolve_order_fields(tables.responses(), tables.settings)


def resolve_order_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records within each feed and resolve their eight order fields."""
    resolved = load_resolved_records(SourceTables(spark, data_dir))
    return resolved.select(
        "snapshot_id", "feed", *ARRIVAL_ORDER_COLUMNS, "record_id", *FIELD_KEYWORDS
    )


def attribute_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw customer source to its platform and channel name."""
    tables = SourceTables(spark, data_dir)
    source_counts = (
        load_resolved_records(tables)
        .groupBy(null_to_empty("channel_raw").alias("channel_raw"))
        .agg(count("*").alias("records"))
    )
    attributed = orders.attribute_channels(source_counts, tables.rules, tables.settings)
    return attributed.select("channel_raw", "platform", "channel_name", "records")


def parse_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's raw date, amount and device counts."""
    tables = SourceTables(spark, data_dir)
    parsed = orders.parse_order_values(load_resolved_records(tables), tables.settings)
    return parsed.select(
        *RECORD_POSITION_COLUMNS, "log_date", "revenue", "device_count"
    )


def parse_freeform_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's purchase date in any supported format, preferring day-first."""
    tables = SourceTables(spark, data_dir)
    parsed = freeform.parse_freeform_dates(
        load_resolved_records(tables), tables.settings
    )
    return parsed.select(
        *RECORD_POSITION_COLUMNS, "date_text", "log_date", "date_style"
    )


def normalize_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform every snapshot's raw feeds into cleaned, deduplicated orders."""
    return (
        OrderFeeds.from_folder(spark, data_dir)
        .all_orders()
        .select("snapshot_id", *SALES_SCHEMA)
    )


def validate_feed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each snapshot may overwrite the sales tables and report any rejection reason."""
    tables = SourceTables(spark, data_dir)
    runs = tables.read("feed_runs")
    responses = tables.responses()
    return OrderFeeds(runs, responses, tables.rules, tables.settings).validate()


def preview_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three distinct rows of the target feed, for spot-checking a load."""
    responses = SourceTables(spark, data_dir).responses("target_responses")
    return targets.preview_targets(explode_records(parse_pages(responses)))
