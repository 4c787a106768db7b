"""Entry points for incremental jobs that read a source directory and write to shared scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reeltally.plans.ingest.feeds import OrderFeeds
from reeltally.plans.maintenance import order_versions
from reeltally.plans.maintenance.daily_report import StoredDailyReport
from reeltally.plans.maintenance.sales_ledger import SalesLedger
from reeltally.plans.maintenance.scrapes import (
    ScrapeIngestor,
    VideoDayStore,
    validate_scrapes,
)
from reeltally.plans.reports.models import ReportModels
from reeltally.schemas import VIDEO_SNAPSHOTS_SCHEMA
from reeltally.session import new_scratch_path
from reeltally.sources.tables import SourceTables


def validate_video_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store scraped rows as accepted or quarantined, and return both cast to the snapshot schema."""
    ingestor = ScrapeIngestor(spark, new_scratch_path(spark, "scrapes"))
    ingestor.receive(SourceTables(spark, data_dir).read("video_scrapes"))
    accepted = ingestor.accepted.read().select(
        *VIDEO_SNAPSHOTS_SCHEMA,
        lit(True).alias("accepted"),
        lit("").alias("bad_columns"),
    )
    return accepted.unionByName(validate_scrapes(ingestor.quarantine.read()))


def upsert_video_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, late-arriving and corrected scrapes into the video-day table."""
    models = ReportModels.from_folder(spark, data_dir)
    store = VideoDayStore(spark, new_scratch_path(spark, "video-days"))
    store.merge_looks(models.looks)
    store.merge_scrapes(models.source("video_scrapes"), models.rules, models.settings)
    return store.days.read()


def daily_performance_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily report with new and late-arriving scrapes, day by day."""
    models = ReportModels.from_folder(spark, data_dir)
    report_store = StoredDailyReport(spark, new_scratch_path(spark, "daily-report"))
    report_store.update(models, models.source("video_scrapes"))
    return report_store.report.read()


def merge_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest snapshot into stored sales, retaining orders no longer in the feeds."""
    tables = SourceTables(spark, data_dir)
    ledger = SalesLedger(spark, new_scratch_path(spark, "sales-ledger"))
    ledger.start_from(tables.read("tiktok_sales"), tables.read("instagram_sales"))
    ledger.merge(OrderFeeds.from_folder(spark, data_dir))
    return ledger.read()


def order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders added, edited or removed between consecutive snapshots."""
    return order_versions.order_changes(
        OrderFeeds.from_folder(spark, data_dir).all_loadable()
    )


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 order history, with the snapshot range in which each version was valid."""
    history = order_versions.OrderHistory(
        spark, new_scratch_path(spark, "order-history")
    )
    history.extend(OrderFeeds.from_folder(spark, data_dir))
    return history.versions.read()
