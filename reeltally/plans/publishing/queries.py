"""Dry runs of the scheduled jobs.

Each copies the tables that its job would modify to a scratch warehouse, runs the job there and
reads the result back. The source folder is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.config import SALES_TABLES
from reeltally.plans.ingest.feeds import OrderFeeds
from reeltally.plans.ingest.targets import summarize_targets
from reeltally.plans.publishing import targets
from reeltally.plans.publishing.dashboard import RevenueExport
from reeltally.plans.reports.models import ReportModels
from reeltally.session import new_scratch_path
from reeltally.sources.tables import SourceTables
from reeltally.sources.warehouse import Warehouse


def copy_to_scratch(tables: SourceTables, *names: str) -> Warehouse:
    """Create a scratch warehouse containing copies of the named source tables."""
    warehouse = Warehouse.in_scratch(tables.spark)
    for name in names:
        warehouse.replace_table(name, tables.read(name))
    return warehouse


def load_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored targets with the deduplicated target feed and summarize the result."""
    tables = SourceTables(spark, data_dir)
    warehouse = copy_to_scratch(tables, "channel_targets")
    targets.load_targets(tables.responses("target_responses"), warehouse)
    return summarize_targets(warehouse.read("channel_targets"))
