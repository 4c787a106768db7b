"""CLI command handlers. Each handler's docstring is used as its help text."""

from __future__ import annotations

import json
import logging
from argparse import Namespace
from pathlib import Path

from pyspark.sql import DataFrame

from reeltally.catalog import LIVE_JOBS, QUERIES
from reeltally.config import SALES_TABLES
from reeltally.errors import DataCheckError
from reeltally.plans.ingest.feeds import OrderFeeds
from reeltally.plans.maintenance import daily_report
from reeltally.plans.maintenance.order_versions import OrderHistory
from reeltally.plans.maintenance.sales_ledger import SalesLedger
from reeltally.plans.maintenance.scrapes import VideoDayStore
from reeltally.plans.predictive import jobs
from reeltally.plans.publishing import refresh, sales, targets
from reeltally.plans.publishing.dashboard import RevenueExport
from reeltally.plans.quality.findings import publish_findings
from reeltally.plans.reports.build import build_reports, reopen_views
from reeltally.plans.reports.models import ReportModels
from reeltally.session import materialize
from reeltally.sources import landing
from reeltally.sources.database import Database
from reeltally.sources.tables import SourceTables
from reeltally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 50


def _create_warehouse(tables: SourceTables, args: Namespace) -> Warehouse:
    return Warehouse(tables.spark, args.warehouse)


def _create_database(tables: SourceTables, args: Namespace) -> Database | None:
    if args.database is None:
        return None
    return Database(
        tables.spark, **json.loads(Path(args.database).read_text(encoding="utf-8"))
    )


def _store(tables: SourceTables, args: Namespace) -> Warehouse | Database:
    return _create_database(tables, args) or _create_warehouse(tables, args)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.format(args.format).option("header", True).save(args.output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=40)


def _require_loaded_snapshot(report: sales.IngestReport) -> None:
    if report.snapshot_id is None:
        raise DataCheckError(f"no snapshot is loadable: {dict(report.refused)}")


def run_query(tables: SourceTables, args: Namespace) -> None:
    """Run a named query without modifying any stored table."""
    _write_or_show(QUERIES[args.query](tables.spark, tables.folder), args)


def run_sql(tables: SourceTables, args: Namespace) -> None:
    """Run SQL against the published tables and views."""
    warehouse = _create_warehouse(tables, args)
    reopen_views(tables, warehouse, _create_database(tables, args))
    with warehouse.as_current_database():
        _write_or_show(tables.spark.sql(args.statement), args)


def land(tables: SourceTables, args: Namespace) -> None:
    """Register fetched JSON pages as a new snapshot of the order feeds."""
    feed_specs = enumerate(feed.split("=", 1) for feed in args.feeds)
    feeds = [
        landing.FeedSource(name, position, path)
        for position, (name, path) in feed_specs
    ]
    landing.land_snapshot(tables, args.snapshot, args.run_at, feeds)


def land_targets(tables: SourceTables, args: Namespace) -> None:
    """Register fetched JSON pages as the latest fetch of the target feed."""
    landing.land_targets(tables, args.pages)


def refresh_all(tables: SourceTables, args: Namespace) -> None:
    """Reload both sales tables from the latest loadable snapshot, then rebuild the models."""
    stores = _create_warehouse(tables, args), _create_database(tables, args)
    _require_loaded_snapshot(
        refresh.refresh_all(OrderFeeds.of(tables), tables, *stores)
    )


def ingest(tables: SourceTables, args: Namespace) -> None:
    """Reload both sales tables from the latest loadable snapshot."""
    _require_loaded_snapshot(
        sales.ingest_sales(OrderFeeds.of(tables), _store(tables, args))
    )


def build(tables: SourceTables, args: Namespace) -> None:
    """Rebuild the models. Source precedence is database, warehouse, then data directory."""
    build_reports(
        tables, _create_warehouse(tables, args), _create_database(tables, args)
    )


def load_targets(tables: SourceTables, args: Namespace) -> None:
    """Overwrite the target table with the deduplicated rows of the target feed."""
    targets.load_targets(tables.responses("target_responses"), _store(tables, args))


def upgrade_schema(tables: SourceTables, args: Namespace) -> None:
    """Create the sales tables if needed and add any missing columns."""
    log.info("columns added: %s", sales.upgrade_sales_schema(_store(tables, args)))


def load_sales(tables: SourceTables, args: Namespace) -> None:
    """Reload both sales tables from the data directory, preserving their table definitions."""
    sales_dfs = {name: tables.read(name) for name in SALES_TABLES.values()}
    log.info(
        "tables replaced: %s", sales.replace_sales(_store(tables, args), sales_dfs)
    )


def export(tables: SourceTables, args: Namespace) -> None:
    """Copy published tables and views to a SQL database for use by dashboards."""
    warehouse = _create_warehouse(tables, args)
    database = _create_database(tables, args)
    reopen_views(tables, warehouse, database)
    for name in args.relations:
        database.replace_table(name, materialize(warehouse.read(name), "export"))


def export_changes(tables: SourceTables, args: Namespace) -> None:
    """Export the daily revenue changes (inserts, updates and deletes) for a dashboard."""
    sources = refresh.prefer_published(_create_warehouse(tables, args), tables.read)
    revenue_df = ReportModels(sources, tables.rules).daily_revenue
    log.info(
        "batch exported: %d",
        RevenueExport(tables.spark, args.location).export(revenue_df),
    )


def check(tables: SourceTables, args: Namespace) -> None:
    """Publish data quality findings: invalid orders, duplicate keys and rows with nulls."""
    counts = publish_findings(tables, _create_warehouse(tables, args))
    log.info("rows found: %s", counts)
    if args.strict and any(counts.values()):
        raise DataCheckError("the checks found rows to correct")


def update_report(tables: SourceTables, args: Namespace) -> None:
    """Update the stored daily report from the collector's video scrapes."""
    report = daily_report.StoredDailyReport(tables.spark, args.location)
    report.update(ReportModels.of(tables), tables.read("video_scrapes"))


def backfill(tables: SourceTables, args: Namespace) -> None:
    """Backfill the stored daily report for a date range."""
    report = daily_report.StoredDailyReport(tables.spark, args.location)
    report.backfill(ReportModels.of(tables), args.first, args.last)


def merge_scrapes(tables: SourceTables, args: Namespace) -> None:
    """Upsert the collector's video scrapes into the stored daily video table."""
    store = VideoDayStore(tables.spark, args.location)
    if not store.days.exists():
        store.merge_looks(ReportModels.of(tables).looks)
    store.merge_scrapes(tables.read("video_scrapes"), tables.rules, tables.settings)


def merge_sales(tables: SourceTables, args: Namespace) -> None:
    """Upsert the latest loadable snapshot into the sales ledger."""
    ledger = SalesLedger(tables.spark, args.location)
    ledger.start_from(tables.read("tiktok_sales"), tables.read("instagram_sales"))
    log.info("snapshot merged: %s", ledger.merge(OrderFeeds.of(tables)))


def extend_history(tables: SourceTables, args: Namespace) -> None:
    """Apply new loadable snapshots to the stored order version history."""
    applied = OrderHistory(tables.spark, args.location).extend(OrderFeeds.of(tables))
    log.info("snapshots applied: %s", applied)


def predict(tables: SourceTables, args: Namespace) -> None:
    """Train a model on data before the cutoff date and publish its predictions."""
    job = jobs.PREDICTORS[args.model]
    job(tables, _create_warehouse(tables, args), args.cutoff, not args.reuse_model)


def forecast_revenue(tables: SourceTables, args: Namespace) -> None:
    """Publish a two-week revenue forecast per active channel, starting at the cutoff date."""
    jobs.channel_revenue(tables, _create_warehouse(tables, args), args.cutoff)


def segment(tables: SourceTables, args: Namespace) -> None:
    """Cluster similar channels and publish each channel's segment."""
    jobs.assign_channel_segments(
        tables, _create_warehouse(tables, args), not args.reuse_model
    )


def stream(tables: SourceTables, args: Namespace) -> None:
    """Run the streaming job for a live table, resuming from its checkpoint."""
    LIVE_JOBS[args.table](tables.spark, args.location, args.every).start(
        tables
    ).awaitTermination()
