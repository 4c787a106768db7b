"""Live tables built from the stream of video snapshots."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from reeltally.config import Settings
from reeltally.functions.columns import all_not_null
from reeltally.functions.dates import week_start
from reeltally.operators.aggregates import agg_daily_revenue, sum_by
from reeltally.operators.counters import TIE_BREAKERS
from reeltally.operators.projections import filter_published
from reeltally.operators.unions import union_labelled
from reeltally.plans.maintenance.daily_report import (
    update_report_incrementally,
    open_report_table,
)
from reeltally.plans.maintenance.gains import (
    LogDates,
    SnapshotHistory,
    recompute_affected_days,
    compute_engagement_change,
    as_single_batch,
)
from reeltally.plans.maintenance.sightings import VideoDayIndex
from reeltally.plans.reports.facts import (
    daily_performance,
    posting_quota,
    with_quota_status,
)
from reeltally.plans.reports.staging import (
    POST_KEY,
    stage_sales,
    stage_video_stats,
    video_daily_deltas,
)
from reeltally.schemas import GAIN_COLUMNS, VIDEO_DAYS_SCHEMA, VIDEO_STATS_SCHEMA
from reeltally.session import materialize
from reeltally.sources.partitioned import (
    DailyInputLog,
    PartitionedTable,
    collect_distinct_values,
)
from reeltally.sources.tables import SourceTables
from reeltally.streaming.runner import StreamingJob, deduplicate_stream, has_batch

_PERIOD_KEY = {
    "channel_key": "string",
    "editor_name": "string",
    "period_start": "date",
    "period_type": "string",
}
_QUOTA_SCHEMA = _PERIOD_KEY | {
    "actual_videos": "bigint",
    "target_videos": "int",
    "status": "string",
}
_REVENUE_SCHEMA = {
    "log_date": "date",
    "channel_key": "string",
    "revenue": "double",
    "leads": "bigint",
}


def _stream_video_stats(tables: SourceTables) -> DataFrame:
    snapshots_df = tables.stream("video_snapshots")
    return stage_video_stats(
        snapshots_df, tables.rules, tables.settings, VIDEO_DAYS_SCHEMA
    )


class LiveVideoDeltas(StreamingJob):
    """Maintains per-snapshot deltas. A late-arriving snapshot also corrects the next one's deltas.

    Any snapshot may be needed again, so snapshots are kept in the table rather than the state store.
    """

    @cached_property
    def _table(self) -> PartitionedTable:
        return self._open(
            "gains",
            VIDEO_STATS_SCHEMA | dict.fromkeys(GAIN_COLUMNS, "bigint"),
            "log_date",
        )

    def start(self, tables: SourceTables) -> StreamingQuery:
        """Start streaming video snapshots."""
        return self._run(
            _stream_video_stats(tables).select(*VIDEO_STATS_SCHEMA), self._store
        )

    def read(self) -> DataFrame:
        """Return the snapshots processed so far, with their deltas."""
        return self._table.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if has_batch(self._table, batch_id):
            return
        day_index = VideoDayIndex(self.spark, f"{self.location}/sightings")
        if self._table.exists():
            batch_df = materialize(batch_df, "batch", self.spark)
            deltas_df = recompute_affected_days(
                SnapshotHistory(day_index.before(batch_id), self._table.read), batch_df
            )
        else:
            deltas_df = video_daily_deltas(batch_df)
        day_index.add(batch_id, batch_df)
        self._table.replace_partitions(deltas_df, progress={"batch": batch_id})


class LatestVideoState(StreamingJob):
    """Maintains each video's latest totals and ``first_seen`` date.

    The table is partitioned by last-seen week, so a batch does not rewrite inactive videos.
    """

    @cached_property
    def _table(self) -> PartitionedTable:
        return self._open(
            "videos", VIDEO_DAYS_SCHEMA | {"first_seen": "date", "week": "date"}, "week"
        )

    def start(self, tables: SourceTables) -> StreamingQuery:
        """Start streaming video snapshots."""
        latest_snapshot = F.max(struct("log_date", "loaded_at", *TIE_BREAKERS))
        updates_df = (
            _stream_video_stats(tables)
            .filter(all_not_null("video_id", "log_date"))
            .groupBy("video_id")
            .agg(latest_snapshot.alias("newest"), F.min("log_date").alias("first_seen"))
            .select("video_id", "newest.*", "first_seen")
            .withColumn("week", week_start("log_date"))
        )
        return self._upsert_into(self._table, updates_df, ["video_id"])

    def read(self) -> DataFrame:
        """Return one row per video."""
        return self._table.read().drop("week")


class LivePostingQuota(StreamingJob):
    """Tracks progress toward the posting quotas. Each post counts in the first batch it appears in."""

    @cached_property
    def _table(self) -> PartitionedTable:
        return self._open("quota", _QUOTA_SCHEMA, "period_start")

    def start(self, tables: SourceTables) -> StreamingQuery:
        """Start streaming video snapshots."""
        new_posts_df = deduplicate_stream(
            filter_published(_stream_video_stats(tables)), POST_KEY
        )
        return self._run_once_per_batch(
            new_posts_df, partial(self._store, settings=tables.settings)
        )

    def read(self) -> DataFrame:
        """Return one row per channel, editor and period."""
        return self._table.read()

    def _store(self, posts_df: DataFrame, batch_id: int, settings: Settings) -> None:
        def merge_counts(counts_df: DataFrame) -> DataFrame:
            return with_quota_status(
                sum_by(counts_df, [*_PERIOD_KEY, "target_videos"], ["actual_videos"])
            )

        if not has_batch(self._table, batch_id):
            increments_df = posting_quota(posts_df, settings)
            self._table.merge(
                increments_df, list(_PERIOD_KEY), merge_counts, {"batch": batch_id}
            )


class LiveDailyPerformance(StreamingJob):
    """Maintains the daily performance report from snapshots and orders, which arrive independently.

    Each batch's inputs are stored alongside the report: snapshots as the baseline for later deltas,
    and revenue for days whose first snapshot arrives later.
    """

    @cached_property
    def _report(self) -> PartitionedTable:
        return open_report_table(self.spark, self.location)

    def start(self, tables: SourceTables) -> StreamingQuery:
        """Start streaming video snapshots and both sales tables under a single checkpoint."""
        tiktok_df = tables.stream("tiktok_sales")
        instagram_df = tables.stream("instagram_sales")
        inputs = {
            "stats": _stream_video_stats(tables),
            "sales": stage_sales(tiktok_df, instagram_df, tables.rules),
        }
        write_batch = partial(self._store, settings=tables.settings)
        return self._run_once_per_batch(union_labelled(inputs, "input"), write_batch)

    def read(self) -> DataFrame:
        """Return the daily performance report."""
        return self._report.read()

    def _store(self, batch_df: DataFrame, batch_id: int, settings: Settings) -> None:
        if has_batch(self._report, batch_id):
            return
        snapshot_log = DailyInputLog(
            self.spark, f"{self.location}/snapshots", VIDEO_STATS_SCHEMA
        )
        day_index = VideoDayIndex(self.spark, f"{self.location}/sightings")
        revenue_log = DailyInputLog(
            self.spark, f"{self.location}/revenue", _REVENUE_SCHEMA
        )
        is_sale = col("input") == "sales"
        progress = {"batch": batch_id}
        snapshots_df = batch_df.filter(~is_sale).select(*VIDEO_STATS_SCHEMA)
        revenue_df = agg_daily_revenue(batch_df.filter(is_sale))
        snapshot_log.write(batch_id, snapshots_df)
        day_index.add(batch_id, snapshots_df)
        revenue_log.write(batch_id, revenue_df)

        def read_revenue(dates: LogDates) -> DataFrame:
            return sum_by(
                revenue_log.read(dates),
                ["log_date", "channel_key"],
                ["revenue", "leads"],
            )

        def read_prior_snapshots(dates: LogDates) -> DataFrame:
            return snapshot_log.read(dates).filter(col("batch") < batch_id)

        if self._report.exists():
            history = SnapshotHistory(day_index.before(batch_id), read_prior_snapshots)
            change_df = materialize(
                compute_engagement_change(history, as_single_batch(snapshots_df)),
                "report-change",
            )
            sale_dates = collect_distinct_values(revenue_df, "log_date")
            update_report_incrementally(
                self._report, change_df, read_revenue, progress, sale_dates, settings
            )
        else:
            initial_df = daily_performance(
                video_daily_deltas(snapshots_df), revenue_df, settings
            )
            self._report.replace_partitions(initial_df, progress=progress)
