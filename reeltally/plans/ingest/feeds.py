"""Validate and select landed order feed snapshots, and extract their orders."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltally.config import DEFAULTS, Settings
from reeltally.operators.dedup import dedup_within_feed
from reeltally.operators.headers import coalesce_by_keyword
from reeltally.operators.projections import stamp_orders
from reeltally.plans.ingest import verdicts
from reeltally.plans.ingest.orders import normalize_orders
from reeltally.rules import ChannelRules
from reeltally.session import materialize
from reeltally.sources.responses import explode_records_with_page_rows, parse_pages
from reeltally.sources.tables import SourceTables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SnapshotSelection:
    """Snapshots that passed validation and were selected for loading.

    Attributes:
        snapshot_ids: The selected snapshot IDs, oldest first. May be empty.
        refused: The rejection reason for each snapshot that was checked and failed validation.
        orders: The selected snapshots' orders for all platforms, with position and raw text columns.
    """

    snapshot_ids: Sequence[int]
    refused: Mapping[int, str]
    orders: DataFrame

    @property
    def newest_id(self) -> int | None:
        """The highest selected snapshot ID, or None if no snapshot was selected."""
        return max(self.snapshot_ids, default=None)


@dataclass(frozen=True)
class OrderFeeds:
    """Scheduled feed runs, their landed responses, and the rules used to parse them.

    Parsing response bodies is by far the largest cost. Each method parses a body at most once
    and materializes the records if it reuses them.
    """

    runs: DataFrame
    responses: DataFrame
    rules: ChannelRules
    settings: Settings = DEFAULTS

    @classmethod
    def of(cls, tables: SourceTables) -> OrderFeeds:
        """Create an instance from the ``feed_runs``, ``feed_responses`` and ``channel_rules`` tables."""
        return cls(
            tables.read("feed_runs"), tables.responses(), tables.rules, tables.settings
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> OrderFeeds:
        """Create an instance from the source tables in ``data_dir``."""
        return cls.of(SourceTables(spark, data_dir))

    def where(self, condition: Column) -> OrderFeeds:
        """Filter runs and responses by a ``snapshot_id`` predicate that is pushed down to the scan."""
        runs = self.runs.filter(condition)
        responses = self.responses.filter(condition)
        return replace(self, runs=runs, responses=responses)

    def validate(self) -> DataFrame:
        """Return the counts and validation status of every snapshot."""
        landing_checks = verdicts.check_landing(
            self.runs, self.responses, self.settings
        )
        content_counts = verdicts.count_content(
            extract_deduped_records(self.responses), self.settings
        )
        return verdicts.combine_validation_results(landing_checks, content_counts)

    def all_orders(self) -> DataFrame:
        """Return the orders of every snapshot, loadable or not."""
        return self._orders(resolve_order_fields(self.responses, self.settings))

    def newest_loadable(self) -> SnapshotSelection:
        """Select the latest loadable snapshot without reading the response bodies of older ones."""
        rejected = {}
        for snapshot_id, error in sorted(self._landing_faults().items(), reverse=True):
            if error is None:
                records, statuses = self._inspect([snapshot_id])
                if statuses[snapshot_id] == verdicts.LOADABLE:
                    return self._select([snapshot_id], rejected, records)
                error = statuses[snapshot_id]
            rejected[snapshot_id] = error
        return self._select(
            [], rejected, extract_deduped_records(self.responses.limit(0))
        )

    def all_loadable(self) -> SnapshotSelection:
        """Select every loadable snapshot."""
        errors = self._landing_faults()
        records, statuses = self._inspect(
            [key for key, error in errors.items() if error is None]
        )
        rejected = {
            key: status
            for key, status in (errors | statuses).items()
            if status != verdicts.LOADABLE
        }
        return self._select(sorted(errors.keys() - rejected.keys()), rejected, records)

    def _landing_faults(self) -> dict[int, str | None]:
        """Map each snapshot ID to its landing error, if any. Collects one small row per run."""
        landing_checks = verdicts.check_landing(
            self.runs, self.responses, self.settings
        )
        return dict(landing_checks.select("snapshot_id", "landing_fault").collect())

    def _inspect(self, snapshot_ids: list[int]) -> tuple[DataFrame, dict[int, str]]:
        selected_responses = self.responses.filter(
            col("snapshot_id").isin(snapshot_ids)
        )
        records = materialize(extract_deduped_records(selected_responses), "records")
        content_counts = verdicts.count_content(records, self.settings)
        return records, dict(
            content_counts.select(
                "snapshot_id", verdicts.content_validation_status()
            ).collect()
        )

    def _select(
        self, selected_ids: list[int], rejected: dict[int, str], records: DataFrame
    ) -> SnapshotSelection:
        for snapshot_id, reason in sorted(rejected.items()):
            log.warning("snapshot %d is refused: %s", snapshot_id, reason)
        records = records.filter(col("snapshot_id").isin(selected_ids))
        return SnapshotSelection(
            selected_ids,
            rejected,
            self._orders(with_order_fields(records, self.settings)),
        )

    def _orders(self, resolved: DataFrame) -> DataFrame:
        return stamp_orders(
            normalize_orders(resolved, self.rules, self.settings), self.runs
        )


def extract_deduped_records(responses: DataFrame) -> DataFrame:
    """Return the records deduplicated within each feed, plus one marker row per page."""
    records = explode_records_with_page_rows(parse_pages(responses))
    return dedup_within_feed(records.drop("status", "fetched_at", "region"))


def with_order_fields(
    deduped_records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each record's order fields. The input is read twice, so materialize it first."""
    records = deduped_records.filter(col("item_no").isNotNull()).drop(
        "page_state", "page_records"
    )
    return coalesce_by_keyword(records, settings)


def resolve_order_fields(
    responses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate records within each feed and resolve their order fields."""
    return with_order_fields(
        materialize(extract_deduped_records(responses), "records"), settings
    )
