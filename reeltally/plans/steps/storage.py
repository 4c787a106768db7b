"""Table read and write steps. Write steps use a scratch warehouse and read the result back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators import projections
from reeltally.operators.unions import union_labelled
from reeltally.plans.publishing.queries import copy_to_scratch
from reeltally.plans.reports.facts import build_instagram_ledger
from reeltally.plans.reports.views import INSTAGRAM_LEDGER
from reeltally.schemas import LATER_SALES_COLUMNS, SALES_DEFAULTS
from reeltally.sources.tables import SourceTables


def scan_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the video snapshots table by name, validating columns and applying the declared types."""
    return SourceTables(spark, data_dir).read("video_snapshots")


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast legacy sales columns for export, truncating ``created_at`` to a date."""
    schema = {
        "seller": "string",
        "sold_on": "date",
        "dong": "double",
        "stored_on": "date",
    }
    source_columns = dict(
        zip(schema, ("channel_name", "log_date", "revenue", "created_at"))
    )
    legacy_df = SourceTables(spark, data_dir).read("legacy_sales")
    return projections.typed_projection(legacy_df, schema, source_columns)


def sink_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh TikTok sales from the legacy table, preserving the twelve-column target schema."""
    tables = SourceTables(spark, data_dir)
    warehouse = copy_to_scratch(tables, "tiktok_sales")
    warehouse.replace_rows("tiktok_sales", tables.read("legacy_sales"))
    return warehouse.read("tiktok_sales")


def sink_replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the legacy table with TikTok sales, overwriting both data and schema."""
    tables = SourceTables(spark, data_dir)
    warehouse = copy_to_scratch(tables, "legacy_sales")
    warehouse.replace_table("legacy_sales", tables.read("tiktok_sales"))
    return warehouse.read("legacy_sales")


def clone_table_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the Instagram table with the TikTok table's schema and load the Instagram orders."""
    tables = SourceTables(spark, data_dir)
    warehouse = copy_to_scratch(tables, "tiktok_sales")
    warehouse.clone_table_schema("tiktok_sales", "instagram_sales")
    warehouse.replace_rows("instagram_sales", tables.read("instagram_sales"))
    return warehouse.read("instagram_sales")


def add_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the newer sales columns to the legacy table, with default values for existing rows."""
    warehouse = copy_to_scratch(SourceTables(spark, data_dir), "legacy_sales")
    warehouse.add_missing_columns("legacy_sales", LATER_SALES_COLUMNS, SALES_DEFAULTS)
    return warehouse.read("legacy_sales")


def materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the Instagram ledger as a table and a view, and return their union labelled by ``kind``."""
    warehouse = copy_to_scratch(SourceTables(spark, data_dir), "instagram_sales")
    warehouse.replace_table(
        "stored_ledger", build_instagram_ledger(warehouse.read("instagram_sales"))
    )
    source_table = warehouse.sql_name("instagram_sales")
    warehouse.create_view(
        "live_ledger", INSTAGRAM_LEDGER.format(instagram_sales=source_table)
    )
    ledger_names = ("stored_ledger", "live_ledger")
    return union_labelled(
        {warehouse.kind(name): warehouse.read(name) for name in ledger_names}, "kind"
    )
