"""A sales table that retains orders after they are removed from the source sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from reeltally.config import PLATFORMS
from reeltally.functions.dates import month_start
from reeltally.operators.unions import union_all, union_platform_sales
from reeltally.plans.ingest.feeds import OrderFeeds
from reeltally.schemas import SALES_SCHEMA
from reeltally.session import materialize
from reeltally.sources.partitioned import (
    PartitionedTable,
    collect_distinct_values,
    is_in_values,
)

_LINEAGE_SCHEMA = {"merged_from": "bigint", "action": "string"}


class SalesLedger:
    """Orders from both platforms, partitioned by sale month and upserted by record ID.

    Attributes:
        orders: The orders, with the snapshot ID (``merged_from``) and ``action`` of their last merge.
        set_aside: Each snapshot's quarantined orders, which lack a record ID or a known platform.
    """

    def __init__(self, spark: SparkSession, location: str):
        orders_schema = SALES_SCHEMA | _LINEAGE_SCHEMA | {"sale_month": "date"}
        self.orders = PartitionedTable(
            spark, f"{location}/orders", orders_schema, "sale_month"
        )
        self.set_aside = PartitionedTable(
            spark,
            f"{location}/set_aside",
            SALES_SCHEMA | {"snapshot_id": "bigint"},
            "snapshot_id",
        )

    def start_from(self, tiktok_sales: DataFrame, instagram_sales: DataFrame) -> None:
        """Initialize the ledger from the two sales tables, unless it already exists."""
        if not self.orders.exists():
            null_lineage = {
                name: lit(None).cast(dtype) for name, dtype in _LINEAGE_SCHEMA.items()
            }
            sales = union_platform_sales(tiktok_sales, instagram_sales).withColumns(
                null_lineage
            )
            self.orders.replace_partitions(
                sales.withColumn("sale_month", month_start("log_date"))
            )

    def merge(self, feeds: OrderFeeds) -> int | None:
        """Merge the latest loadable snapshot, if newer than the last one merged, and return its ID.

        Each incoming order replaces all stored rows with the same record ID. Only the month
        partitions that gain or lose a row are rewritten.
        """
        last_merged_id = self.orders.progress().get("snapshot_id")
        pending_feeds = (
            feeds
            if last_merged_id is None
            else feeds.where(col("snapshot_id") > last_merged_id)
        )
        snapshot = pending_feeds.newest_loadable()
        if snapshot.newest_id is None:
            return None
        orders = materialize(
            snapshot.orders.select("snapshot_id", *SALES_SCHEMA), "orders"
        )
        is_valid = col("record_id").isNotNull() & col("platform").isin(*PLATFORMS)
        self.set_aside.replace_partitions(orders.filter(~is_valid))
        self._upsert(orders.filter(is_valid), snapshot.newest_id)
        return snapshot.newest_id

    def read(self) -> DataFrame:
        """Read all orders, labelled ``inserted``, ``updated`` or ``kept`` as of the last merge."""
        last_merged_id = lit(self.orders.progress().get("snapshot_id"))
        action = when(col("merged_from") == last_merged_id, col("action")).otherwise(
            "kept"
        )
        return self.orders.read().select(*SALES_SCHEMA, action.alias("action"))

    def _upsert(self, incoming: DataFrame, snapshot_id: int) -> None:
        stored = self.orders.read()
        incoming_ids = incoming.select("record_id")
        record_partitions = stored.select("record_id", "sale_month").distinct()
        matches = materialize(
            record_partitions.join(incoming_ids, "record_id", "left_semi"), "matches"
        )
        updates = matches.select("record_id", lit("updated").alias("action")).distinct()

        incoming = incoming.withColumnRenamed("snapshot_id", "merged_from").withColumn(
            "sale_month", month_start("log_date")
        )
        months = collect_distinct_values(union_all([matches, incoming]), "sale_month")
        unchanged = stored.filter(is_in_values("sale_month", months)).join(
            incoming_ids, "record_id", "left_anti"
        )
        upserts = incoming.join(updates, "record_id", "left").fillna(
            "inserted", ["action"]
        )
        progress = {"snapshot_id": snapshot_id}
        self.orders.replace_partitions(unchanged.unionByName(upserts), months, progress)
