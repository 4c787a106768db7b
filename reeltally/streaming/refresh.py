"""Full refresh triggered by the arrival of a feed snapshot rather than by a schedule."""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from reeltally.plans.ingest.feeds import OrderFeeds
from reeltally.plans.publishing.refresh import (
    refresh_all,
    refreshed_snapshot,
    summarize_refresh,
)
from reeltally.plans.reports.build import reopen_views
from reeltally.sources.partitioned import collect_distinct_values
from reeltally.sources.tables import SourceTables
from reeltally.sources.warehouse import Warehouse
from reeltally.streaming.runner import StreamingJob

log = logging.getLogger(__name__)


class RefreshOnArrival(StreamingJob):
    """Refreshes a warehouse from the latest loadable snapshot listed in ``feed_runs``.

    Each snapshot contains all orders, so superseded ones are skipped, and a late-arriving snapshot
    never overwrites a newer one. A refresh is only recorded once it completes; if it is interrupted,
    Spark replays the batch on restart and the refresh runs again.
    """

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse at the job's location."""
        return Warehouse(self.spark, self.location)

    def start(self, tables: SourceTables) -> StreamingQuery:
        """Start streaming the ``feed_runs`` source table."""
        if refreshed_snapshot(self.warehouse) is not None:
            reopen_views(tables, self.warehouse)

        def refresh_warehouse(runs_df: DataFrame, _: int) -> None:
            snapshot_ids = collect_distinct_values(runs_df, "snapshot_id")
            last_id = refreshed_snapshot(self.warehouse)
            newer_ids = [
                snapshot_id
                for snapshot_id in snapshot_ids
                if last_id is None or snapshot_id > last_id
            ]
            skipped_ids = snapshot_ids
            if newer_ids:
                feeds = OrderFeeds(
                    runs_df, tables.responses(), tables.rules, tables.settings
                )
                candidate_feeds = feeds.where(col("snapshot_id").isin(newer_ids))
                report = refresh_all(candidate_feeds, tables, self.warehouse)
                skipped_ids = snapshot_ids - {report.snapshot_id, *report.refused}
            if skipped_ids:
                log.warning("superseded snapshots are skipped: %s", sorted(skipped_ids))

        return self._run(tables.stream("feed_runs"), refresh_warehouse)

    def read(self) -> DataFrame:
        """Summarize the sales tables and models from the last refresh."""
        return summarize_refresh(self.warehouse)
