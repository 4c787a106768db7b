"""Change data capture and version history for orders, which full reloads would otherwise lose.

Record IDs are unique within a snapshot, so a window partitioned by ID has at most one row per
snapshot.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    col,
    from_json,
    get,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from reeltally.operators.checks import matching_condition_names
from reeltally.plans.ingest.feeds import OrderFeeds, SnapshotSelection
from reeltally.schemas import SALES_SCHEMA
from reeltally.sources.partitioned import PartitionedTable

COMPARED_COLUMNS = (
    "channel_name",
    "channel_raw",
    "device_count",
    "log_date",
    "month_label",
    "platform",
    "product_type",
    "revenue",
    "week_label",
)
VERSIONED_COLUMNS = (
    "product_type",
    "channel_name",
    "platform",
    "month_label",
    "log_date",
    "revenue",
    "device_count",
)
_HISTORY_SCHEMA = {
    "record_id": "string",
    "valid_from": "bigint",
    "valid_to": "bigint",
    **{name: SALES_SCHEMA[name] for name in VERSIONED_COLUMNS},
}


def _offset_snapshot_id(
    snapshot_id: Column, snapshot_ids: Sequence[int], offset: int
) -> Column:
    """Return the snapshot ID ``offset`` positions after the given one, or null if out of range."""
    id_array = from_json(lit(json.dumps(list(snapshot_ids))), "array<bigint>")
    return get(id_array, array_position(id_array, snapshot_id).cast("int") - 1 + offset)


def order_changes(snapshots: SnapshotSelection) -> DataFrame:
    """Return the orders added, edited or removed in each snapshot, with the revenue delta."""
    snapshot_id = col("snapshot_id")
    revenue = col("revenue")
    prev_id = col("before")
    next_id = col("after")
    prev_row = col("old")
    record_window = Window.partitionBy("record_id").orderBy("snapshot_id")
    orders = snapshots.orders.filter(col("record_id").isNotNull()).withColumns(
        {
            "before": _offset_snapshot_id(snapshot_id, snapshots.snapshot_ids, -1),
            "after": _offset_snapshot_id(snapshot_id, snapshots.snapshot_ids, 1),
            "old": lag(struct("snapshot_id", *COMPARED_COLUMNS)).over(record_window),
            "seen_next": lead("snapshot_id").over(record_window),
        }
    )

    def build_event(
        to_id: Column, from_id: Column, change_type: str, columns: Column, delta: Column
    ) -> Column:
        return struct(
            to_id.alias("snapshot_id"),
            from_id.alias("previous_snapshot_id"),
            "record_id",
            lit(change_type).alias("change"),
            columns.alias("changed_columns"),
            delta.alias("revenue_delta"),
        )

    change_conditions = {
        name: ~col(name).eqNullSafe(prev_row[name]) for name in COMPARED_COLUMNS
    }
    changed_columns = array_join(matching_condition_names(change_conditions), ",")
    no_columns = lit("")
    is_added = prev_id.isNotNull() & ~prev_row["snapshot_id"].eqNullSafe(prev_id)
    upsert_event = when(
        is_added, build_event(snapshot_id, prev_id, "added", no_columns, revenue)
    ).when(
        prev_id.isNotNull() & (changed_columns != ""),
        build_event(
            snapshot_id,
            prev_id,
            "edited",
            changed_columns,
            revenue - prev_row["revenue"],
        ),
    )
    is_removed = next_id.isNotNull() & ~col("seen_next").eqNullSafe(next_id)
    delete_event = when(
        is_removed,
        build_event(next_id, snapshot_id, "removed", no_columns, 0 - revenue),
    )
    return orders.select(inline(array_compact(array(upsert_event, delete_event))))


def _build_versions(records: DataFrame, snapshot_ids: Sequence[int]) -> DataFrame:
    """Collapse each run of a record's unchanged rows in consecutive snapshots into one version."""
    record_window = Window.partitionBy("record_id").orderBy("snapshot_id")
    values = struct(*VERSIONED_COLUMNS)
    prev_id = _offset_snapshot_id(col("snapshot_id"), snapshot_ids, -1)
    is_consecutive = lag("snapshot_id").over(record_window) == prev_id
    new_version_flag = when(
        is_consecutive & (lag(values).over(record_window) == values), 0
    ).otherwise(1)
    return (
        records.withColumn("starts", new_version_flag)
        .withColumn("version", F.sum("starts").over(record_window))
        .groupBy("record_id", "version", *VERSIONED_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            _offset_snapshot_id(F.max("snapshot_id"), snapshot_ids, 1).alias(
                "valid_to"
            ),
        )
    )


class OrderHistory:
    """SCD Type 2 history of orders, with validity ranges expressed as snapshot IDs.

    The table is partitioned by ``valid_to``. Extending it rewrites the current versions and adds
    newly closed ones; previously closed versions are never rewritten.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.versions = PartitionedTable(
            spark, f"{location}/versions", _HISTORY_SCHEMA, "valid_to"
        )

    def extend(self, feeds: OrderFeeds) -> Sequence[int]:
        """Apply all loadable snapshots after the last applied one in one pass; return their IDs."""
        last_applied_id = self.versions.progress().get("snapshot_id")
        pending_feeds = (
            feeds
            if last_applied_id is None
            else feeds.where(col("snapshot_id") > last_applied_id)
        )
        snapshots = pending_feeds.all_loadable()
        if not snapshots.snapshot_ids:
            return []

        columns = ["record_id", "snapshot_id", "valid_from", *VERSIONED_COLUMNS]
        orders = snapshots.orders.filter(col("record_id").isNotNull())
        records = orders.withColumn("valid_from", col("snapshot_id")).select(*columns)
        snapshot_ids = list(snapshots.snapshot_ids)
        if last_applied_id is not None:
            current_versions = self.versions.read([None]).withColumn(
                "snapshot_id", lit(last_applied_id)
            )
            records = records.unionByName(current_versions.select(*columns))
            snapshot_ids.insert(0, last_applied_id)
        progress = {"snapshot_id": snapshots.newest_id}
        self.versions.replace_partitions(
            _build_versions(records, snapshot_ids), [None], progress
        )
        return snapshots.snapshot_ids

    def as_of(self, snapshot_id: int) -> DataFrame:
        """Read the versions that were valid as of the given snapshot."""
        not_expired = col("valid_to").isNull() | (col("valid_to") > snapshot_id)
        return self.versions.read().filter(
            (col("valid_from") <= snapshot_id) & not_expired
        )
