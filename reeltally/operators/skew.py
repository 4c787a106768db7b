"""Helpers for handling data skew. They affect the query plan, never the results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    explode,
    floor,
    least,
    lit,
    log2,
    sequence,
    signum,
    xxhash64,
)

from reeltally.functions.columns import as_column

# Spark conf key for the row count above which a group is split across multiple tasks.
SKEW_THRESHOLD_CONF_KEY = "spark.reeltally.hotGroupRows"
DEFAULT_SKEW_THRESHOLD_ROWS = 20_000

_SAMPLES_PER_SKEWED_GROUP = 50
_BUCKETS_PER_DOUBLING = 32


def _get_skew_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            SKEW_THRESHOLD_CONF_KEY, str(DEFAULT_SKEW_THRESHOLD_ROWS)
        )
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def detect_skewed_groups(df: DataFrame, *key: str) -> Column | None:
    """Return a predicate matching rows in skewed groups, or ``None`` if no group is skewed.

    A group is skewed if it exceeds both the session's threshold and a tenth of the average
    partition size, so there are fewer than ten per partition. Sizes are estimated by sampling the
    key. The result only selects between two exact plans, so it is safe if approximate or stale.
    """
    threshold = _get_skew_threshold(df)
    fraction = min(1.0, _SAMPLES_PER_SKEWED_GROUP / threshold)
    key_hash = xxhash64(*key)
    row_count = F.col("count")
    counts = (
        df.select(*key)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("group"))
        .count()
    )
    large_groups = counts.filter(row_count > threshold * fraction)
    if large_groups.isEmpty():
        return None
    avg_partition_size = counts.select(
        F.sum(row_count) / get_shuffle_partitions(df)
    ).scalar()
    skewed_groups = large_groups.filter(row_count * 10 > avg_partition_size).collect()
    return (
        key_hash.isin([row.group for row in skewed_groups]) if skewed_groups else None
    )


def log_scale_bucket(col: Column | str) -> Column:
    """Map values to order-preserving log-scale buckets, used to split a sorted group by range."""
    value = as_column(col).cast("double")
    return floor(signum(value) * log2(F.abs(value) + 1) * _BUCKETS_PER_DOUBLING)


def replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times, distributing large counts across multiple tasks."""
    chunk_size = _get_skew_threshold(df)
    chunk_starts = sequence(lit(0).cast("bigint"), num_copies - 1, lit(chunk_size))
    copies_in_chunk = least(num_copies - F.col("_start"), lit(chunk_size)).cast("int")
    return (
        df.filter(num_copies > 0)
        .withColumn("_start", explode(chunk_starts))
        .repartition(get_shuffle_partitions(df), "_start", *df.columns)
        .withColumn("_copy", explode(array_repeat(lit(True), copies_in_chunk)))
        .drop("_start", "_copy")
    )
