"""The daily performance report, partitioned by date and updated incrementally."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Iterator, Sequence, Set
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltally.config import DEFAULTS, Settings
from reeltally.operators.aggregates import EDITOR_DAY_KEY, ENGAGEMENT_TOTALS, sum_by
from reeltally.operators.counters import get_latest_snapshots
from reeltally.operators.sieve import KeyBloomFilter
from reeltally.plans.maintenance.gains import (
    LogDates,
    SnapshotHistory,
    compute_engagement_change,
)
from reeltally.plans.maintenance.scrapes import ScrapeIngestor, delivery_ordinal
from reeltally.plans.maintenance.sightings import VideoDayIndex
from reeltally.plans.reports.facts import enrich_daily_report, daily_performance
from reeltally.plans.reports.models import ReportModels
from reeltally.plans.reports.staging import stage_video_stats, video_daily_deltas
from reeltally.schemas import DAILY_PERFORMANCE_SCHEMA, VIDEO_STATS_SCHEMA
from reeltally.session import materialize, new_scratch_path
from reeltally.sources.folders import ProgressStore
from reeltally.sources.partitioned import (
    DailyInputLog,
    PartitionedTable,
    Progress,
    collect_distinct_values,
    is_in_values,
)

_ADDED_SNAPSHOTS_SCHEMA = VIDEO_STATS_SCHEMA | {"delivery": "string"}


def open_report_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Open the daily performance report table under ``location``."""
    return PartitionedTable(
        spark, f"{location}/daily_performance", DAILY_PERFORMANCE_SCHEMA, "log_date"
    )


def build_report_for_range(
    stats: DataFrame,
    daily_revenue: DataFrame,
    start_date: datetime.date,
    end_date: datetime.date,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the report rows from ``start_date`` to ``end_date``, inclusive.

    Deltas at the start of the range need earlier snapshots as a baseline. Those are reduced to
    the latest snapshot per video before the shuffle.
    """
    log_date = col("log_date")
    in_range = log_date.between(start_date, end_date)
    baseline = materialize(
        get_latest_snapshots(stats.filter(log_date < start_date)), "opening-snapshots"
    )
    deltas = video_daily_deltas(baseline.unionByName(stats.filter(in_range)))
    return daily_performance(
        deltas.filter(in_range), daily_revenue.filter(in_range), settings
    )


def update_report_incrementally(
    report: PartitionedTable,
    changes: DataFrame,
    read_revenue: Callable[[LogDates], DataFrame],
    progress: Progress,
    revenue_changed_days: Set[datetime.date | None] = frozenset(),
    settings: Settings = DEFAULTS,
    has_current_revenue: Callable[[datetime.date | None], bool] = lambda day: True,
) -> None:
    """Merge new snapshots into a stored report, rewriting only the affected date partitions.

    Args:
        report: The report table built from the snapshots processed so far.
        changes: The ``compute_engagement_change`` output for the next batch. It is read several times.
        read_revenue: Returns all revenue so far for the given days, per day and channel.
        progress: The checkpoint to commit with the changes, which must not be applied twice.
        revenue_changed_days: Additional days to rewrite because their revenue has changed.
        settings: The settings that the report was built with.
        has_current_revenue: Returns whether a stored day is known to match ``read_revenue``. If
            so, only the changed channels are recomputed.
    """
    changes = changes.drop("turn")
    affected_days = collect_distinct_values(changes, "log_date") | revenue_changed_days
    partial_days = set(
        filter(has_current_revenue, affected_days - revenue_changed_days)
    )
    full_days = affected_days - partial_days
    partial_day_rows = report.read(partial_days)
    bloom_filter = KeyBloomFilter(changes, ["log_date", "channel_key"])
    existing = (
        report.read(full_days)
        .union(bloom_filter.candidates(partial_day_rows))
        .select(*changes.columns)
    )
    revenue = read_revenue(full_days).union(
        bloom_filter.candidates(read_revenue(partial_days))
    )
    totals = sum_by(existing.unionByName(changes), EDITOR_DAY_KEY, ENGAGEMENT_TOTALS)
    enriched = enrich_daily_report(totals, revenue, settings)
    report.replace_partitions(
        enriched, progress=progress, kept=bloom_filter.others(partial_day_rows)
    )


def _materialize_by_batch(df: DataFrame, label: str) -> DataFrame:
    """Materialize to scratch storage, partitioned by ``turn`` so each batch can be read separately."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.partitionBy("turn").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class _DailyRevenue:
    """Daily revenue for a single update, materialized once for all affected days."""

    def __init__(self, models: ReportModels, days: LogDates, is_in_report: bool):
        self._is_in_report = is_in_report
        self._days: set[datetime.date | None] = set()
        self._rows = materialize(
            models.daily_revenue.filter(is_in_values("log_date", days)), "revenue"
        )

    def is_stored(self, day: datetime.date | None) -> bool:
        """Return whether this update has already built or rewritten ``day`` with this revenue."""
        return self._is_in_report or day in self._days

    def on(self, days: LogDates) -> DataFrame:
        """Return the revenue per channel for ``days`` and mark those days as rewritten."""
        self._days.update(days)
        return self._rows.filter(is_in_values("log_date", days))


class StoredDailyReport:
    """The daily report built from the stored snapshots and the collector's subsequent deliveries.

    Attributes:
        report: The partitioned report table.
        intake: The ingestor that tracks received deliveries and quarantined rows.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.report = open_report_table(spark, location)
        self.intake = ScrapeIngestor(spark, location)
        self._added = DailyInputLog(
            spark, f"{location}/added_snapshots", _ADDED_SNAPSHOTS_SCHEMA
        )
        self._sightings = VideoDayIndex(spark, f"{location}/sightings")
        self._attempts = ProgressStore(spark, f"{location}/attempts")

    def build(self, models: ReportModels) -> None:
        """Write the full report if it does not exist yet."""
        if not self.report.exists():
            self.report.replace_partitions(models.performance)

    def update(self, models: ReportModels, scrapes: DataFrame) -> None:
        """Apply the collector's deliveries in order.

        The snapshots in ``models`` must be the ones the report was built from. If a delivery is
        replayed, only the rows it did not previously contain are added.
        """
        is_initial_build = not self.report.exists()
        self.build(models)
        self.intake.receive(scrapes, partial(self._apply, models, is_initial_build))

    def backfill(
        self, models: ReportModels, start_date: datetime.date, end_date: datetime.date
    ) -> None:
        """Rebuild only the partitions from ``start_date`` to ``end_date``, inclusive, from the sources."""
        if start_date > end_date:
            raise ValueError(
                f"the range starts on {start_date}, after its end on {end_date}"
            )
        self.build(models)
        days = [
            start_date + datetime.timedelta(offset)
            for offset in range((end_date - start_date).days + 1)
        ]
        if self._sightings.has(0):
            self._sightings.add(0, models.stats)
        stats = models.stats.unionByName(self._counted().drop("delivery"))
        rebuilt = build_report_for_range(
            stats, models.daily_revenue, start_date, end_date, models.settings
        )
        self.report.replace_partitions(rebuilt, days)

    def _applied(self) -> dict[str, str]:
        """Return the delivery date of each committed batch, keyed by batch ID."""
        return self.report.progress().get("batches", {})

    def _counted(self, days: LogDates | None = None) -> DataFrame:
        """Read the added snapshots of committed batches, i.e. those in the report's checkpoint."""
        is_committed = is_in_values("batch", list(map(int, self._applied())))
        return self._added.read(days).filter(is_committed).drop("batch")

    def _uncounted(
        self, models: ReportModels, days: Sequence[datetime.date], accepted: DataFrame
    ) -> DataFrame:
        """Stage the delivered rows not yet in the report, with the delivery's ordinal as ``turn``."""
        delivery = col("delivery")
        applied_deliveries = self._applied().values()
        with_delivery = accepted.withColumn(
            "delivery", col("delivered_on").cast("string")
        )
        staged = stage_video_stats(
            with_delivery, models.rules, models.settings, _ADDED_SNAPSHOTS_SCHEMA
        )
        replayed = [
            day.isoformat() for day in days if day.isoformat() in applied_deliveries
        ]
        if replayed:
            committed = self._counted(
                collect_distinct_values(
                    with_delivery.filter(delivery.isin(replayed)), "log_date"
                )
            )
            staged = staged.exceptAll(committed.filter(delivery.isin(replayed)))
        return staged.withColumn("turn", delivery_ordinal(delivery.cast("date")))

    def _history(self, models: ReportModels) -> SnapshotHistory:
        """Return the history of the snapshots currently included in the report."""

        def read_snapshots(
            days: LogDates, bloom_filter: KeyBloomFilter | None = None
        ) -> DataFrame:
            snapshots = models.source("video_snapshots")
            added = self._counted(days)
            if bloom_filter:
                snapshots = bloom_filter.candidates(snapshots)
                added = bloom_filter.candidates(added)
            staged = stage_video_stats(snapshots, models.rules, models.settings)
            return staged.filter(is_in_values("log_date", days)).unionByName(
                added.drop("delivery")
            )

        if not self._sightings.has(0):
            self._sightings.add(0, models.stats)
        video_day_index = self._sightings.before(len(self._applied()) + 1)
        return SnapshotHistory(
            video_day_index, read_snapshots, sieved_on_days=read_snapshots
        )

    def _apply(
        self,
        models: ReportModels,
        is_initial_build: bool,
        days: Sequence[datetime.date],
        accepted: DataFrame,
    ) -> Iterator[datetime.date]:
        """Compute all deliveries' changes in one pass over the sources, then commit each in order."""
        new_snapshots = _materialize_by_batch(
            self._uncounted(models, days, accepted), "deliveries"
        )
        changes = _materialize_by_batch(
            compute_engagement_change(self._history(models), new_snapshots), "changes"
        )
        revenue = _DailyRevenue(
            models,
            collect_distinct_values(changes, "log_date"),
            is_in_report=is_initial_build,
        )
        for day in days:
            applied_batches = self._applied()
            is_current_batch = col("turn") == day.toordinal()
            # An interrupted attempt may have written different rows, so batch IDs are never reused.
            batch_id = self._attempts.read().get("batch", 0) + 1
            self._attempts.update(batch=batch_id)
            self._added.write(batch_id, new_snapshots.filter(is_current_batch))
            self._sightings.add(
                len(applied_batches) + 1, new_snapshots.filter(is_current_batch)
            )
            update_report_incrementally(
                self.report,
                changes.filter(is_current_batch),
                revenue.on,
                progress={
                    "batches": {**applied_batches, str(batch_id): day.isoformat()}
                },
                settings=models.settings,
                has_current_revenue=revenue.is_stored,
            )
            yield day
