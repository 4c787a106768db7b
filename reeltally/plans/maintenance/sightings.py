"""A compact index of the dates on which each video was observed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, inline, struct

from reeltally.sources.folders import ProgressStore

# Dates are wrapped in a struct because collect_set would otherwise drop nulls.
_SCHEMA = "video_id string, days array<struct<log_date: date>>"


def _get_covering_segments(batch_id: int) -> set[int]:
    """Return the segment IDs covering batches 0 to ``batch_id`` by clearing successive low bits."""
    return {
        batch_id >> low_bits << low_bits
        for low_bits in range(batch_id.bit_length() + 1)
    }


class VideoDayIndex:
    """Index of each video's observed ``days``, built from snapshot batches numbered from 0.

    Batch 0 is the initial history. Later batches are compacted with earlier segments as in a
    Fenwick tree, so a read needs O(log n) segments and the initial segment is never
    rewritten.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._pointer(batch_id).is_set()

    def add(self, batch_id: int, snapshots: DataFrame) -> None:
        """Index the next batch, replacing any previous attempt with the same ID."""
        video_days = snapshots.select("video_id", "log_date")
        segments_to_merge = _get_covering_segments(
            max(batch_id - 1, 0)
        ) - _get_covering_segments(batch_id)
        if segments_to_merge:
            video_days = video_days.union(
                self._read(segments_to_merge).select("video_id", inline("days"))
            )
        days_by_video = video_days.groupBy("video_id").agg(
            collect_set(struct("log_date")).alias("days")
        )
        folder = f"{batch_id}/{uuid.uuid4().hex}"
        days_by_video.write.parquet(f"{self._location}/{folder}")
        self._pointer(batch_id).update(folder=folder)

    def before(self, batch_id: int) -> DataFrame:
        """Read the index for batches before ``batch_id`` (> 0). A video may span multiple rows."""
        return self._read(_get_covering_segments(batch_id - 1))

    def _pointer(self, segment_id: int) -> ProgressStore:
        return ProgressStore(self._spark, f"{self._location}/{segment_id}/_current")

    def _read(self, segment_ids: set[int]) -> DataFrame:
        folders = [
            self._pointer(segment_id).read()["folder"]
            for segment_id in sorted(segment_ids)
        ]
        paths = [f"{self._location}/{folder}" for folder in folders]
        return self._spark.read.schema(_SCHEMA).parquet(*paths)
