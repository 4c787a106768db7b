"""Ingestion steps, from raw feed responses to orders routed by platform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, posexplode

from reeltally.config import SALES_TABLES
from reeltally.operators import checks, dedup, headers, projections
from reeltally.operators.unions import union_labelled
from reeltally.plans.ingest import audit, targets, verdicts
from reeltally.plans.ingest.feeds import OrderFeeds
from reeltally.plans.ingest.pages import parse_feed
from reeltally.plans.ingest.queries import load_resolved_records
from reeltally.schemas import ARRIVAL_ORDER_COLUMNS, SALES_SCHEMA
from reeltally.session import materialize
from reeltally.sources import responses
from reeltally.sources.tables import SourceTables

_RECORD_KEY = ("snapshot_id", *ARRIVAL_ORDER_COLUMNS)
_TARGET_RECORD_KEY = ("response_id", "item_no")


def _load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.parse_pages(SourceTables(spark, data_dir).responses())


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return OrderFeeds.from_folder(spark, data_dir).all_orders()


def _load_target_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_feed(
        SourceTables(spark, data_dir).responses("target_responses")
    ).records


def scan_regional_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract JSON items from responses that are grouped by region."""
    items_df = responses.extract_items(SourceTables(spark, data_dir).responses())
    return items_df.filter(col("region").isNotNull()).select(
        *_RECORD_KEY, "region", "item"
    )


def scan_flat_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract JSON items from responses that contain a single flat array."""
    items_df = responses.extract_items(SourceTables(spark, data_dir).responses())
    return items_df.filter(col("region").isNull()).select(*_RECORD_KEY, "item")


def unwrap_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode records into one row per cell, keeping the record ID."""
    cells = posexplode("cells").alias("cell_no", "header", "text")
    return responses.explode_records(_load_pages(spark, data_dir)).select(
        *_RECORD_KEY, "record_id", cells
    )


def rename_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell with its header standardized across feeds."""
    cells_df = unwrap_records(spark, data_dir).drop("record_id")
    return headers.rename_feed_fields(
        cells_df, SourceTables(spark, data_dir).settings.header_renames
    )


def tag_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each record with its feed's product type."""
    records_df = responses.explode_records(_load_pages(spark, data_dir))
    return projections.tag_feed(records_df, col("feed")).select(
        *_RECORD_KEY, "product_type"
    )


def dedup_within_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records by ID within each feed."""
    deduped_df = dedup.dedup_within_feed(
        responses.explode_records(_load_pages(spark, data_dir))
    )
    return deduped_df.select("snapshot_id", "feed", *ARRIVAL_ORDER_COLUMNS, "record_id")


def coalesce_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values of each resolved order field, per snapshot and feed."""
    tables = SourceTables(spark, data_dir)
    non_null_counts = [
        count(field).alias(field) for field in tables.settings.field_keywords
    ]
    return (
        load_resolved_records(tables)
        .groupBy("snapshot_id", "feed_pos")
        .agg(*non_null_counts)
    )


def dedup_id_or_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records across feeds, by ID or by content."""
    return _orders(spark, data_dir).select(*_RECORD_KEY, "record_id", "order_code")


def stamp_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's ``order_count`` and the timestamp of the run that fetched it."""
    return _orders(spark, data_dir).select(*_RECORD_KEY, "order_count", "created_at")


def filter_known_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders from all snapshots that belong to a known platform."""
    return projections.filter_known_platform(_orders(spark, data_dir)).select(
        "snapshot_id", *SALES_SCHEMA
    )


def split_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each order from a known platform with its destination sales table."""
    orders_df = materialize(
        _orders(spark, data_dir).select(*_RECORD_KEY, "platform"), "orders"
    )
    splits = projections.split_by_platform(orders_df)
    return union_labelled(
        {SALES_TABLES[platform]: df for platform, df in splits.items()}, "table_name"
    )


def agg_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum orders and revenue per snapshot and platform. A null platform marks the snapshot total."""
    grouped = _orders(spark, data_dir).groupingSets(
        [["snapshot_id", "platform"], ["snapshot_id"]], "snapshot_id", "platform"
    )
    return grouped.agg(*audit.order_totals())


def check_feeds_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-empty feeds per snapshot. The check passes if there is at least one."""
    return verdicts.check_feeds_present(_load_pages(spark, data_dir))


def check_required_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records with a customer source per snapshot. The check passes if there is at least one."""
    records_df = responses.explode_records_with_page_rows(_load_pages(spark, data_dir))
    settings = SourceTables(spark, data_dir).settings
    counts_df = verdicts.count_content(
        dedup.dedup_within_feed(records_df), settings
    ).drop("malformed")
    return counts_df.withColumn("passed", col("with_channel") > 0)


def check_split_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the per-platform row counts sum to the number of orders with a known platform."""
    orders_df = materialize(_orders(spark, data_dir).select("platform"), "orders")
    known_platform_df = projections.filter_known_platform(orders_df)
    return checks.check_split_row_counts(
        known_platform_df, projections.split_by_platform(orders_df)
    )


def scan_target_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all target feed records, including duplicates."""
    return targets.summarize_records(
        _load_target_records(spark, data_dir), _TARGET_RECORD_KEY
    )


def dedup_exact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate target records that match in every cell, keeping the earliest."""
    records_df = _load_target_records(spark, data_dir)
    return targets.summarize_records(
        dedup.dedup_exact_rows(records_df), _TARGET_RECORD_KEY
    )


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of the first three distinct records in the target feed."""
    return dedup.first_rows(dedup_exact_rows(spark, data_dir), _TARGET_RECORD_KEY, 3)
