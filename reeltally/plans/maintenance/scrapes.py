"""Ingestion of daily scrape deliveries: strict type validation, quarantine and per-day upserts."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    datediff,
    lit,
    struct,
    to_json,
    xxhash64,
)

from reeltally.config import DEFAULTS, Settings
from reeltally.functions.columns import all_not_null
from reeltally.functions.dates import parse_iso_date
from reeltally.functions.numbers import parse_count
from reeltally.operators.checks import matching_condition_names
from reeltally.operators.counters import VIDEO_DAY_KEY, latest_snapshot_order
from reeltally.plans.reports.staging import stage_video_stats
from reeltally.rules import ChannelRules
from reeltally.schemas import SOURCE_SCHEMAS, VIDEO_DAYS_SCHEMA, VIDEO_SNAPSHOTS_SCHEMA
from reeltally.sources.folders import ProgressStore
from reeltally.sources.partitioned import BatchLog, PartitionedTable, is_in_values

# Callback that takes sorted delivery dates and their accepted rows, and yields each completed date.
ApplyDeliveries = Callable[
    [Sequence[datetime.date], DataFrame], Iterable[datetime.date]
]

_PARSERS = {"bigint": parse_count, "date": parse_iso_date}
_DELIVERY_SCHEMA = {"delivered_on": "date"}


def _build_parse_exprs() -> dict[str, Column]:
    typed_fields = (
        (name, dtype)
        for name, dtype in VIDEO_SNAPSHOTS_SCHEMA.items()
        if dtype in _PARSERS
    )
    return {name: _PARSERS[dtype](name) for name, dtype in typed_fields}


def _with_bad_columns(scrapes: DataFrame) -> DataFrame:
    parse_failures = {
        name: col(name).isNotNull() & parsed.isNull()
        for name, parsed in _build_parse_exprs().items()
    }
    return scrapes.withColumn(
        "bad_columns", array_join(matching_condition_names(parse_failures), ",")
    )


def validate_scrapes(scrapes: DataFrame) -> DataFrame:
    """Cast raw string columns to the snapshot schema, adding ``accepted`` and ``bad_columns``.

    A value that fails to parse becomes null and its row is rejected. ``1.2K`` is not parsed as
    1200 because a rounded total would later appear as a spurious gain or loss.
    """
    parsed = _with_bad_columns(scrapes).withColumns(_build_parse_exprs())
    is_accepted = (col("bad_columns") == "").alias("accepted")
    return parsed.select(*VIDEO_SNAPSHOTS_SCHEMA, is_accepted, "bad_columns")


def delivery_ordinal(day: Column | str) -> Column:
    """Return the ordinal of a delivery date, matching ``date.toordinal``."""
    return datediff(day, lit(datetime.date.min.isoformat())) + 1


def _compute_delivery_checksums(scrapes: DataFrame) -> dict[datetime.date, str]:
    """Compute an order-independent checksum of the rows for each delivery date."""
    row_hash = xxhash64(to_json(struct(*SOURCE_SCHEMAS["video_scrapes"])), "loaded_at")
    checksum = concat_ws(":", count("*"), F.sum(row_hash.cast("decimal(28, 0)")))
    return dict(scrapes.groupBy(col("loaded_at").cast("date")).agg(checksum).collect())


class ScrapeIngestor:
    """Routes scrapes to accepted and quarantine tables, both partitioned by delivery date.

    Attributes:
        accepted: The valid rows, cast to the snapshot schema.
        quarantine: The rejected rows, with their raw values and ``bad_columns``.
    """

    def __init__(self, spark: SparkSession, location: str):
        quarantine_schema = {
            **SOURCE_SCHEMAS["video_scrapes"],
            "bad_columns": "string",
            **_DELIVERY_SCHEMA,
        }
        self.accepted = PartitionedTable(
            spark,
            f"{location}/accepted",
            VIDEO_SNAPSHOTS_SCHEMA | _DELIVERY_SCHEMA,
            "delivered_on",
        )
        self.quarantine = PartitionedTable(
            spark, f"{location}/quarantine", quarantine_schema, "delivered_on"
        )
        self._settled = ProgressStore(spark, f"{location}/settled")

    def receive(
        self, scrapes: DataFrame, callback: ApplyDeliveries | None = None
    ) -> None:
        """Store complete deliveries and pass their accepted rows to ``callback``.

        A previously processed delivery is skipped unless its checksum has changed, in which case
        its partitions are overwritten.
        """
        committed = self._settled.read()
        checksums = _compute_delivery_checksums(scrapes)
        days = sorted(
            day for day in checksums if checksums[day] != committed.get(day.isoformat())
        )
        if not days:
            return
        delivered_on = col("loaded_at").cast("date")
        scrapes = scrapes.filter(
            delivered_on.between(days[0], days[-1]) & delivered_on.isin(days)
        )
        rejected = _with_bad_columns(scrapes).filter(col("bad_columns") != "")
        accepted = validate_scrapes(scrapes).filter("accepted")
        self.quarantine.replace_partitions(
            rejected.withColumn("delivered_on", delivered_on), days
        )
        self.accepted.replace_partitions(
            accepted.withColumn("delivered_on", delivered_on), days
        )
        for day in callback(days, self.accepted.read(days)) if callback else days:
            committed[day.isoformat()] = checksums[day]
            self._settled.update(**committed)


class VideoDayStore:
    """A persisted table with one row per video and day.

    Attributes:
        days: The table, partitioned by ``log_date``.
        intake: The ingestor that stores accepted and quarantined rows for each delivery.
        keyless: Accepted rows that were not merged because ``video_id`` or ``log_date`` is null.
    """

    def __init__(self, spark: SparkSession, location: str):
        # Late-arriving rows make each delivery rewrite most partitions, so high compression pays off.
        self.days = PartitionedTable(
            spark,
            f"{location}/video_days",
            VIDEO_DAYS_SCHEMA,
            "log_date",
            compression="zstd",
        )
        self.intake = ScrapeIngestor(spark, location)
        self.keyless = BatchLog(
            spark, f"{location}/keyless", VIDEO_SNAPSHOTS_SCHEMA | _DELIVERY_SCHEMA
        )

    def merge_looks(self, snapshots: DataFrame) -> None:
        """Upsert staged snapshots, rewriting only the affected date partitions.

        The latest snapshot per key is kept, whether stored or incoming, so the merge is idempotent
        and independent of delivery order.
        """
        self.days.upsert(
            snapshots.filter(all_not_null(*VIDEO_DAY_KEY)),
            VIDEO_DAY_KEY,
            latest_snapshot_order(),
        )

    def merge_scrapes(
        self, scrapes: DataFrame, rules: ChannelRules, settings: Settings = DEFAULTS
    ) -> None:
        """Validate scraped rows and upsert them in delivery order."""
        has_null_key = col("video_id").isNull() | col("log_date").isNull()

        def merge_deliveries(
            days: Sequence[datetime.date], accepted: DataFrame
        ) -> Iterable[datetime.date]:
            for day in days:
                delivery = accepted.filter(is_in_values("delivered_on", [day]))
                self.keyless.write(day.toordinal(), delivery.filter(has_null_key))
            snapshots = stage_video_stats(
                accepted.filter(~has_null_key), rules, settings, VIDEO_DAYS_SCHEMA
            )
            batch_id = delivery_ordinal(col("loaded_at").cast("date"))
            self.days.upsert_in_turns(
                snapshots, VIDEO_DAY_KEY, latest_snapshot_order(), batch_id
            )
            return days

        self.intake.receive(scrapes, merge_deliveries)
