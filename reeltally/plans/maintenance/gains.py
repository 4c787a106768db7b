"""Incremental recomputation of daily gains for late-arriving snapshots.

A gain is the delta from the previous snapshot. New snapshots therefore affect a video's gains on
their own dates and on its next observed date, and computing those requires the previous observed
date. An index of each video's dates identifies these dates, so no other history is read.

New snapshots arrive in batches, identified by a positive ``turn`` number. Each batch is compared
with the history and all earlier batches, and all batches share a single scan of the history.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    date_from_unix_date,
    explode,
    flatten,
    lit,
    stack,
    struct,
    transform,
    unix_date,
    when,
)

from reeltally.functions.metrics import engagement_gain
from reeltally.operators.aggregates import (
    EDITOR_DAY_KEY,
    ENGAGEMENT_TOTALS,
    new_video_id,
    sum_by,
)
from reeltally.operators.counters import VIDEO_DAY_KEY, counter_deltas, lag_counters
from reeltally.operators.joins import join_null_safe
from reeltally.operators.sieve import KeyBloomFilter
from reeltally.plans.reports.staging import video_daily_deltas
from reeltally.schemas import GAIN_COLUMNS, TOTAL_COLUMNS, VIDEO_STATS_SCHEMA
from reeltally.session import materialize

LogDates = Collection[datetime.date | None]

# Sentinel day number for a null date, chosen to sort after every real date.
_NULL_DAY_NUMBER = 1 << 31


@dataclass(frozen=True)
class SnapshotHistory:
    """Read access to the snapshots stored before the incoming ones.

    Attributes:
        sightings: Index of each ``video_id`` and the ``days`` on which it was observed.
        on_days: Reads the snapshots for the given dates.
        sieved_on_days: Optional reader that pushes down a Bloom filter, for sources where that is
            cheaper than filtering after the read.
    """

    sightings: DataFrame
    on_days: Callable[[LogDates], DataFrame]
    sieved_on_days: Callable[[LogDates, KeyBloomFilter], DataFrame] | None = None

    def candidates(self, days: LogDates, bloom_filter: KeyBloomFilter) -> DataFrame:
        """Read the snapshots for the given dates that pass a Bloom filter on the video-day key."""
        if self.sieved_on_days:
            return self.sieved_on_days(days, bloom_filter)
        return bloom_filter.candidates(self.on_days(days))


@dataclass(frozen=True)
class _AffectedScope:
    """The subset of the history affected by incoming snapshots.

    Attributes:
        changed: The video-day keys whose gains may change.
        days: The distinct dates of those keys.
        neighbours: For each batch (``turn``), the previously received snapshots for its affected
            keys and their immediate predecessors.
    """

    changed: DataFrame
    days: set[datetime.date | None]
    neighbours: DataFrame


def _day_number(day: Column) -> Column:
    return coalesce(unix_date(day), lit(_NULL_DAY_NUMBER))


def _find_adjacent_days(date_index: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each batch's affected video-day keys (``changes`` is true) and their predecessors."""
    # Bloom filter false positives have no incoming dates, so they are filtered out below.
    indexed = (
        KeyBloomFilter(incoming, ["video_id"])
        .candidates(date_index)
        .withColumn("turn", lit(0))
    )
    batch_days = collect_set(struct("log_date")).alias("days")
    cumulative_window = Window.partitionBy("video_id").orderBy("turn")
    new_days = (
        indexed.unionByName(incoming.groupBy("video_id", "turn").agg(batch_days))
        .withColumn("days", transform("days.log_date", _day_number))
        .withColumn(
            "seen",
            array_distinct(flatten(collect_list("days").over(cumulative_window))),
        )
        .filter("turn > 0")
        .withColumn("day", explode("days"))
    )
    day, day_number = col("day"), col("number")
    prev_day = array_max(F.filter("seen", lambda seen_day: seen_day < day))
    next_day = array_min(F.filter("seen", lambda seen_day: seen_day > day))
    adjacent_days = stack(
        lit(3), prev_day, lit(False), day, lit(True), next_day, lit(True)
    )
    return (
        new_days.select("video_id", "turn", adjacent_days.alias("number", "changes"))
        .filter(day_number.isNotNull())
        .withColumn(
            "log_date",
            when(day_number < _NULL_DAY_NUMBER, date_from_unix_date(day_number)),
        )
        .groupBy("turn", *VIDEO_DAY_KEY)
        .agg(F.max("changes").alias("changes"))
    )


def _find_affected_scope(
    history: SnapshotHistory, incoming: DataFrame
) -> _AffectedScope:
    adjacent_keys = materialize(
        _find_adjacent_days(history.sightings, incoming), "reach"
    )
    day_summaries = (
        adjacent_keys.groupBy("log_date").agg(F.max("changes"), F.max("turn")).collect()
    )
    affected_by_day = {day: is_affected for day, is_affected, _ in day_summaries}
    last_batch_id = max((batch_id for *_, batch_id in day_summaries), default=0)
    stored = history.candidates(
        affected_by_day, KeyBloomFilter(adjacent_keys, VIDEO_DAY_KEY)
    )
    candidates = stored.select(*VIDEO_STATS_SCHEMA, lit(0).alias("came_in")).union(
        incoming.filter(col("turn") < last_batch_id).select(*VIDEO_STATS_SCHEMA, "turn")
    )
    neighbours = join_null_safe(candidates, adjacent_keys, VIDEO_DAY_KEY).filter(
        "came_in < turn"
    )
    return _AffectedScope(
        changed=adjacent_keys.filter("changes").select(*VIDEO_DAY_KEY),
        days={day for day, is_affected in affected_by_day.items() if is_affected},
        neighbours=neighbours.select(*VIDEO_STATS_SCHEMA, "turn"),
    )


def as_single_batch(incoming: DataFrame) -> DataFrame:
    """Assign all incoming snapshots to one batch by setting ``turn`` to 1."""
    return incoming.withColumn("turn", lit(1))


def recompute_affected_days(
    gains_history: SnapshotHistory, incoming: DataFrame
) -> DataFrame:
    """Return all gain rows, unchanged and recomputed, for the dates incoming snapshots affect."""
    scope = _find_affected_scope(gains_history, as_single_batch(incoming))
    neighbours = scope.neighbours.drop("turn")
    deltas = video_daily_deltas(
        neighbours.unionByName(incoming.select(*VIDEO_STATS_SCHEMA))
    )
    recomputed = join_null_safe(deltas, scope.changed, VIDEO_DAY_KEY, "left_semi")
    existing = gains_history.on_days(scope.days)
    unchanged = join_null_safe(existing, scope.changed, VIDEO_DAY_KEY, "left_anti")
    return unchanged.unionByName(recomputed.select(*existing.columns))


def compute_engagement_change(
    history: SnapshotHistory, incoming: DataFrame
) -> DataFrame:
    """Compute each batch's change to the engagement totals per day, channel and editor.

    The totals are additive over videos, so only neighbouring snapshots are needed: the change is
    their gains with the incoming rows (``sign`` 1) minus their gains without (``sign`` -1). If a
    neighbour is compared with the wrong predecessor, the error occurs on both sides and cancels.
    """
    sign = col("sign")
    group_keys = ["turn", *EDITOR_DAY_KEY]
    neighbours = materialize(
        _find_affected_scope(history, incoming).neighbours, "neighbours"
    )
    signed_snapshots = neighbours.withColumn("sign", explode(lit([1, -1]))).unionByName(
        incoming.select(*VIDEO_STATS_SCHEMA, "turn", lit(1).alias("sign"))
    )
    deltas = counter_deltas(
        lag_counters(signed_snapshots, key=["video_id", "turn", "sign"])
    )
    per_video = deltas.groupBy(*group_keys, new_video_id().alias("new_video")).agg(
        *[
            F.sum(sign * col(gain)).alias(total)
            for gain, total in zip(GAIN_COLUMNS, TOTAL_COLUMNS)
        ],
        F.sum(sign * engagement_gain()).alias("total_engagement"),
        F.sum(sign).alias("snapshots"),
        (F.min(sign) == 1).alias("unseen"),
    )
    new_video_flag = (col("new_video").isNotNull() & col("unseen")).cast("int")
    measures = [*ENGAGEMENT_TOTALS, "snapshots"]
    net_change = sum_by(
        per_video.withColumn("new_videos", new_video_flag), group_keys, measures
    )
    return net_change.filter(" OR ".join(f"{name} != 0" for name in measures)).drop(
        "snapshots"
    )
