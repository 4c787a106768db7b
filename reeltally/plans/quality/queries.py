"""Entry points that run each data quality check against a folder of source tables."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from reeltally.plans.ingest.feeds import OrderFeeds
from reeltally.plans.quality import (
    channel_names,
    revenue,
    sheets,
    source_checks,
    video_counters,
)
from reeltally.plans.quality.findings import FAULTY_ORDERS_TABLE, publish_faulty_orders
from reeltally.plans.reports.models import ReportModels
from reeltally.sources.responses import parse_pages, explode_records
from reeltally.sources.tables import SourceTables
from reeltally.sources.warehouse import Warehouse


def _load_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_records(parse_pages(SourceTables(spark, data_dir).responses()))


def _load_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return OrderFeeds.from_folder(spark, data_dir).newest_loadable().orders


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List keys that should be unique in the source tables but occur more than once."""
    return source_checks.repeated_keys(SourceTables(spark, data_dir).read)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in the columns that reports depend on, and store the offending rows."""
    read_table = cache(SourceTables(spark, data_dir).read)
    source_checks.publish_null_rows(read_table, Warehouse.in_scratch(spark))
    return source_checks.count_nulls(read_table)


def source_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late each source's rows arrive, to determine when a day's metrics are final."""
    return source_checks.source_lateness(SourceTables(spark, data_dir).read)


def faulty_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the orders that ingestion drops, zeroes or misclassifies, and read them back."""
    warehouse = Warehouse.in_scratch(spark)
    publish_faulty_orders(OrderFeeds.from_folder(spark, data_dir), warehouse)
    return warehouse.read(FAULTY_ORDERS_TABLE)


def untagged_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the revenue dropped for a missing platform tag, and the rule that would recover it."""
    return sheets.untagged_revenue(_load_latest_orders(spark, data_dir))


def duplicate_order_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate orders that were entered under different record ids."""
    return sheets.duplicate_order_clusters(_load_latest_orders(spark, data_dir))


def feed_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: sheet columns that are added, removed or emptied between snapshots."""
    return sheets.detect_header_drift(_load_feed_records(spark, data_dir))


def conflicting_record_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find record ids with conflicting duplicates, where keeping the first loses information."""
    return sheets.find_conflicting_duplicates(_load_feed_records(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily report's revenue with booked revenue for each channel."""
    models = ReportModels.from_folder(spark, data_dir)
    return revenue.revenue_reconciliation(models.stats, models.daily_revenue)


def unusual_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag order amounts that are outliers among similar orders, e.g. due to an extra digit."""
    return revenue.unusual_order_amounts(SourceTables(spark, data_dir).orders())


def channel_rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the two name-to-handle rule lists against each other, the videos and the targets."""
    models = ReportModels.from_folder(spark, data_dir)
    tiktok_sales = models.source("tiktok_sales")
    targets = models.source("channel_targets")
    return channel_names.find_rule_conflicts(
        tiktok_sales, models.handles, targets, models.rules
    )


def suggest_channel_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a video handle for each misspelled sales name whose revenue matches no channel."""
    models = ReportModels.from_folder(spark, data_dir)
    tiktok_sales = models.source("tiktok_sales")
    return channel_names.suggest_aliases(tiktok_sales, models.handles, models.rules)


def channel_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the handles of renamed or inconsistently spelled channels by their shared videos."""
    return channel_names.cluster_channel_handles(
        ReportModels.from_folder(spark, data_dir).stats
    )


def counter_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cumulative counters that decrease, reset or go missing, as they distort daily gains."""
    return video_counters.counter_anomalies(
        ReportModels.from_folder(spark, data_dir).series
    )


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which the collector missed a video, or its whole channel."""
    return video_counters.snapshot_gaps(
        ReportModels.from_folder(spark, data_dir).series
    )


def video_assignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track changes to a video's channel, editor or publish date, which cause double counting."""
    return video_counters.build_assignment_history(
        ReportModels.from_folder(spark, data_dir).series
    )
