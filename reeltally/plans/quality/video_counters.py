"""Data quality checks on the collector's daily video time series.

All checks expect one row per video and day, so the number of days bounds each window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    inline,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from reeltally.operators.joins import join_skewed_aggregate
from reeltally.operators.windows import daily_window
from reeltally.schemas import COUNTERS

_ASSIGNMENT_COLUMNS = ("channel_key", "editor_name", "published_date")


def counter_anomalies(series_df: DataFrame) -> DataFrame:
    """Flag cumulative counters that go ``missing``, ``reset`` to 0 or ``drop`` below their last value."""
    preceding_window = daily_window("video_id").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def get_previous_reading(counter: str) -> Column:
        total = col(f"total_{counter}")
        reading = when(total.isNotNull(), struct(total.alias("total"), "log_date"))
        return last(reading, ignorenulls=True).over(preceding_window)

    def detect_anomaly(counter: str) -> Column:
        total = col(f"total_{counter}")
        previous = col(f"last_{counter}")
        anomaly_type = (
            when(total.isNull(), "missing").when(total == 0, "reset").otherwise("drop")
        )
        anomaly = struct(
            lit(counter).alias("counter"),
            anomaly_type.alias("kind"),
            total.alias("total"),
            previous["total"].alias("previous_total"),
            previous["log_date"].alias("previous_date"),
        )
        return when(
            previous.isNotNull() & (total.isNull() | (total < previous["total"])),
            anomaly,
        )

    anomalies = array_compact(array(*[detect_anomaly(counter) for counter in COUNTERS]))
    previous_readings = {
        f"last_{counter}": get_previous_reading(counter) for counter in COUNTERS
    }
    return series_df.withColumns(previous_readings).select(
        "video_id", "log_date", inline(anomalies)
    )


def snapshot_gaps(series_df: DataFrame) -> DataFrame:
    """Return each video's snapshot gaps, with the number of days its entire channel was missing."""
    gap_start = col("gap_start")
    gap_end = col("gap_end")
    gaps_df = (
        series_df.select(
            "video_id",
            "channel_key",
            date_add("log_date", 1).alias("gap_start"),
            date_sub(lead("log_date").over(daily_window("video_id")), 1).alias(
                "gap_end"
            ),
        )
        .filter(gap_start <= gap_end)
        .withColumn("missing_days", datediff(gap_end, gap_start) + 1)
    )
    channel_dates_df = series_df.groupBy("channel_key").agg(
        collect_set("log_date").alias("days_seen")
    )
    covered_days = array_size(
        F.filter("days_seen", lambda day: day.between(gap_start, gap_end))
    )
    return join_skewed_aggregate(
        gaps_df, channel_dates_df, ["channel_key"], "left"
    ).select(
        *gaps_df.columns, (col("missing_days") - covered_days).alias("outage_days")
    )


def build_assignment_history(series_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each video's channel, editor and publish date."""
    day_window = daily_window("video_id")
    assignment = struct(*_ASSIGNMENT_COLUMNS)
    version_window = Window.partitionBy("video_id").orderBy("version")
    return (
        series_df.withColumn(
            "changed", ~assignment.eqNullSafe(lag(assignment).over(day_window))
        )
        .withColumn("version", count_if("changed").over(day_window).cast("int"))
        .groupBy("video_id", "version", *_ASSIGNMENT_COLUMNS)
        .agg(F.min("log_date").alias("valid_from"), count("*").alias("days_seen"))
        .withColumn("valid_to", lead("valid_from").over(version_window))
        .select(
            "video_id",
            "version",
            *_ASSIGNMENT_COLUMNS,
            "valid_from",
            "valid_to",
            "days_seen",
        )
    )
