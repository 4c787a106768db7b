"""Live tables built from order feed pages as they arrive."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, struct, when, window
from pyspark.sql.streaming import StreamingQuery

from reeltally.functions.envelopes import FIELDS_SCHEMA
from reeltally.schemas import ARRIVAL_ORDER_COLUMNS, SOURCE_SCHEMAS
from reeltally.sources.partitioned import BatchLog, PartitionedTable
from reeltally.sources.responses import (
    READABLE,
    page_count_aggregates,
    parse_pages,
    filter_unreadable_pages,
    explode_records,
)
from reeltally.sources.tables import SourceTables
from reeltally.streaming.runner import StreamingJob, has_batch

HEALTH_WINDOW = "5 minutes"

_POSITION_COLUMNS = {
    "feed": "string",
    "feed_pos": "int",
    "response_id": "bigint",
    "item_no": "int",
}
_REGISTRY_SCHEMA = {
    "record_id": "string",
    "first_snapshot_id": "bigint",
    "last_snapshot_id": "bigint",
    "sightings": "bigint",
    **_POSITION_COLUMNS,
}
_HEALTH_SCHEMA = {
    "window_start": "timestamp_ntz",
    "feed": "string",
    **dict.fromkeys(("responses", "failed", "malformed", "records"), "bigint"),
    "healthy": "boolean",
    "day": "date",
}


def _merge_registry_entries(entries: DataFrame) -> DataFrame:
    """Merge entries into one per record ID, keeping its first position in the latest snapshot."""
    snapshot_desc_key = bitwise_not("last_snapshot_id")
    return (
        entries.groupBy("record_id")
        .agg(
            F.min("first_snapshot_id").alias("first_snapshot_id"),
            F.max("last_snapshot_id").alias("last_snapshot_id"),
            F.sum("sightings").alias("sightings"),
            F.min(struct(snapshot_desc_key, *ARRIVAL_ORDER_COLUMNS, "feed")).alias(
                "copy"
            ),
        )
        .select("*", "copy.*")
        .select(*_REGISTRY_SCHEMA)
    )


class LiveRecordRegistry(StreamingJob):
    """Tracks each record ID's first snapshot, occurrence count and current position in the feeds.

    The table is partitioned by last snapshot, so a batch does not rewrite IDs that have been removed
    from the source sheets.
    """

    @cached_property
    def _register(self) -> PartitionedTable:
        return self._open("register", _REGISTRY_SCHEMA, "last_snapshot_id")

    @cached_property
    def quarantine(self) -> BatchLog:
        """Failed and malformed responses, stored in full."""
        schema = {**SOURCE_SCHEMAS["feed_responses"], "page_state": "string"}
        return BatchLog(self.spark, f"{self.location}/quarantine", schema)

    @cached_property
    def without_id(self) -> BatchLog:
        """Records that cannot be registered because they have no ID, with their cell values."""
        schema = {"snapshot_id": "bigint", **_POSITION_COLUMNS, "cells": FIELDS_SCHEMA}
        return BatchLog(self.spark, f"{self.location}/without_id", schema)

    def start(self, tables: SourceTables) -> StreamingQuery:
        """Start streaming feed responses. Each body is parsed once for all three tables."""
        unreadable_body = when(col("page_state") != READABLE, col("body"))
        pages_df = parse_pages(tables.response_stream()).withColumn(
            "body", unreadable_body
        )
        return self._run_once_per_batch(pages_df, self._store)

    def read(self) -> DataFrame:
        """Return one row per record ID."""
        return self._register.read().drop("feed_pos")

    def _store(self, pages_df: DataFrame, batch_id: int) -> None:
        if has_batch(self._register, batch_id):
            return
        records_df = explode_records(pages_df)
        has_id = col("record_id").isNotNull()
        self.quarantine.write(batch_id, filter_unreadable_pages(pages_df))
        self.without_id.write(batch_id, records_df.filter(~has_id))

        occurrences_df = records_df.filter(has_id).withColumns(
            {
                "first_snapshot_id": col("snapshot_id"),
                "last_snapshot_id": col("snapshot_id"),
                "sightings": lit(1).cast("bigint"),
            }
        )
        entries_df = occurrences_df.select(*_REGISTRY_SCHEMA)
        self._register.merge(
            entries_df, ["record_id"], _merge_registry_entries, {"batch": batch_id}
        )


class LiveFeedHealth(StreamingJob):
    """Tracks failed responses, malformed bodies and volume per feed and tumbling window."""

    @cached_property
    def _table(self) -> PartitionedTable:
        return self._open("health", _HEALTH_SCHEMA, "day")

    def start(self, tables: SourceTables) -> StreamingQuery:
        """Start streaming feed responses."""
        window_start = col("window.start")
        updates_df = (
            parse_pages(tables.response_stream())
            .groupBy(window("fetched_at", HEALTH_WINDOW), "feed")
            .agg(*page_count_aggregates())
            .withColumns(
                {
                    "window_start": window_start,
                    "healthy": col("failed") + col("malformed") == 0,
                    "day": window_start.cast("date"),
                }
            )
        )
        return self._upsert_into(self._table, updates_df, ["window_start", "feed"])

    def read(self) -> DataFrame:
        """Return one row per window and feed."""
        return self._table.read().drop("day")
