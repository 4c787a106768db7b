"""Live tables built from the streams of stored orders."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from reeltally.config import SALES_TABLES
from reeltally.functions.metrics import sum_or_zero
from reeltally.functions.numbers import MONEY_TYPE
from reeltally.operators.aggregates import sum_by
from reeltally.operators.joins import join_skewed_aggregate
from reeltally.operators.windows import with_running_total
from reeltally.plans.analytics.targets import (
    TARGET_MONTH_KEY,
    get_monthly_targets,
    with_target_keys,
)
from reeltally.plans.reports.staging import stage_sales
from reeltally.schemas import SALES_SCHEMA
from reeltally.sources.partitioned import PartitionedTable, collect_distinct_values
from reeltally.sources.tables import SourceTables
from reeltally.streaming.runner import (
    StreamingJob,
    batch_timestamp,
    deduplicate_stream,
    has_batch,
)

_REVENUE_KEY = {"log_date": "date", "platform": "string", "channel_key": "string"}
_TARGET_KEY = {"target_name": "string", "month_start": "date"}
_BOOKING_KEY = _TARGET_KEY | {"created_at": "timestamp_ntz"}
_MICROSECOND_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def _aggregate_deduplicated_orders(orders_df: DataFrame) -> DataFrame:
    """Deduplicate orders on ``stored`` and return the ``order_rows`` and ``revenue`` each batch adds."""
    has_id = col("stored.record_id").isNotNull()
    stored = col("stored")
    # JSON omits nulls, which distinguishes them from empty strings. Adding 0 normalizes -0.0 to 0.0.
    order_json = to_json(
        stored.withField("revenue", stored["revenue"] + 0.0),
        _MICROSECOND_FORMAT_OPTIONS,
    )
    # Orders without an ID are never deduplicated: keying them by batch timestamp makes them always new.
    dedup_keys = [
        when(has_id, unhex(sha2(order_json, 256))).alias("digest"),
        when(~has_id, batch_timestamp()).alias("batch"),
    ]
    all_ids_null = bool_and(~has_id)
    revenue = when(all_ids_null, F.sum("revenue")).otherwise(F.max("revenue"))
    aggregates = [
        when(all_ids_null, count("*")).otherwise(1).alias("order_rows"),
        zeroifnull(revenue).alias("revenue"),
    ]
    return deduplicate_stream(
        orders_df, [*_REVENUE_KEY, *dedup_keys], *aggregates
    ).drop("digest", "batch")


class LiveDailyRevenue(StreamingJob):
    """Maintains revenue per day, platform and channel.

    An order that has an ID and matches an earlier one in every column is a redelivery and counts once.
    """

    @cached_property
    def _table(self) -> PartitionedTable:
        schema = _REVENUE_KEY | {"order_rows": "bigint", "revenue": "double"}
        return self._open("revenue", schema, "log_date")

    def start(self, tables: SourceTables) -> StreamingQuery:
        """Start streaming both sales tables."""
        stored = struct(*SALES_SCHEMA)
        sales_streams = [
            tables.stream(name).withColumn("stored", stored)
            for name in SALES_TABLES.values()
        ]
        orders_df = stage_sales(*sales_streams, tables.rules, carry=["stored"])
        return self._run_once_per_batch(
            _aggregate_deduplicated_orders(orders_df), self._store
        )

    def read(self) -> DataFrame:
        """Return the revenue totals."""
        return self._table.read()

    def _store(self, increments_df: DataFrame, batch_id: int) -> None:
        if not has_batch(self._table, batch_id):
            keys = list(_REVENUE_KEY)
            sum_measures = partial(
                sum_by, group=keys, measures=["order_rows", "revenue"]
            )
            self._table.merge(increments_df, keys, sum_measures, {"batch": batch_id})


def find_target_reached_times(
    bookings_df: DataFrame, targets_df: DataFrame
) -> DataFrame:
    """Find when cumulative revenue first reached each positive target, per target name and month."""
    booking_date = col("created_at").cast("date")
    cumulative_df = with_running_total(
        bookings_df, TARGET_MONTH_KEY, "created_at", "revenue", booking_date
    )
    return (
        join_skewed_aggregate(
            cumulative_df,
            targets_df.filter(col("target_revenue") > 0),
            TARGET_MONTH_KEY,
        )
        .filter(col("running_total") >= col("target_revenue"))
        .groupBy(*TARGET_MONTH_KEY, "target_revenue")
        .agg(
            F.min("created_at").alias("reached_at"),
            min_by("running_total", "created_at").alias("revenue_then"),
        )
    )


class LiveTargetAlerts(StreamingJob):
    """Records when each channel's revenue first reached its monthly target.

    A refund created after that time does not affect the alert. One created earlier that arrives late
    may move or retract it, so alerts are recomputed for every month that a batch affects.
    """

    @cached_property
    def _bookings(self) -> PartitionedTable:
        schema = _BOOKING_KEY | {"revenue": "double"}
        return self._open("bookings", schema, "month_start")

    @cached_property
    def _alerts(self) -> PartitionedTable:
        value_columns = {
            "target_revenue": MONEY_TYPE,
            "reached_at": "timestamp_ntz",
            "revenue_then": "double",
        }
        schema = _TARGET_KEY | value_columns
        return self._open("alerts", schema, "month_start")

    def start(self, tables: SourceTables) -> StreamingQuery:
        """Start streaming TikTok orders and comparing them with a static table of targets."""
        targets_df = get_monthly_targets(tables.read("channel_targets"))
        updates_df = (
            with_target_keys(tables.stream("tiktok_sales"), tables.rules)
            .groupBy(*_BOOKING_KEY)
            .agg(sum_or_zero("revenue").alias("revenue"))
        )

        def write_batch(batch_df: DataFrame, _: int) -> None:
            self._bookings.upsert(batch_df, list(_BOOKING_KEY))
            affected_months = collect_distinct_values(batch_df, "month_start")
            alerts_df = find_target_reached_times(
                self._bookings.read(affected_months), targets_df
            )
            self._alerts.replace_partitions(alerts_df, affected_months)

        return self._run_once_per_batch(updates_df, write_batch)

    def read(self) -> DataFrame:
        """Return at most one alert per target name and month."""
        return self._alerts.read()
