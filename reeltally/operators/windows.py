"""Window operations that stay parallel on skewed data.

A standard window sorts each group in a single task. These operators split a group into range
buckets along its sort order, process the buckets in parallel, and then reconcile values across
bucket boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_first,
    lag,
    lead,
    lit,
    spark_partition_id,
    unix_date,
    when,
)

from reeltally.operators.dedup import keep_first_per_group
from reeltally.operators.joins import join_null_safe
from reeltally.operators.skew import (
    detect_skewed_groups,
    log_scale_bucket,
    replicate_rows,
    get_shuffle_partitions,
)
from reeltally.operators.unions import union_all
from reeltally.session import materialize

# Buckets are hash-partitioned, so the load is only balanced with several buckets per partition.
_BUCKETS_PER_PARTITION = 8


def daily_window(*group: str) -> WindowSpec:
    """Return a window partitioned by ``group`` and ordered by ``log_date``.

    Intended for tables with one row per group and day, where the date range bounds the group size.
    """
    return Window.partitionBy(*group).orderBy("log_date")


def calendar_range_window(group: str, start: int, end: int) -> WindowSpec:
    """Return a range window over a daily table, from day offset ``start`` to ``end`` inclusive."""
    return (
        Window.partitionBy(group)
        .orderBy(unix_date("log_date"))
        .rangeBetween(start, end)
    )


def previous_month_value(value_col: str, *group: str) -> Column:
    """Return the group's value for the month before ``month_start``, or null if it has no row."""
    window = Window.partitionBy(*group).orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    return when(is_consecutive, lag(value_col).over(window))


def with_lag_columns(
    df: DataFrame, key: Sequence[str], order: Sequence[str], previous: Mapping[str, str]
) -> DataFrame:
    """Add lag columns within each key. Null keys form one group, and nulls sort last.

    Args:
        df: The input DataFrame. It is shuffled once; only skewed keys need additional passes.
        key: The columns to partition by.
        order: The columns to sort by. Ties are only allowed between identical rows.
        previous: Maps each new column name to the source column to lag.
    """

    def build_lag_exprs(*group: str) -> dict[str, Column]:
        window = Window.partitionBy(*group).orderBy(*map(asc_nulls_last, order))
        return {name: lag(source).over(window) for name, source in previous.items()}

    is_skewed = detect_skewed_groups(df, *key)
    if is_skewed is None:
        return df.withColumns(build_lag_exprs(*key))

    bucketed = _assign_range_buckets(df.filter(is_skewed), [*key, *order])
    combined = union_all(
        [
            df.filter(~is_skewed),
            bucketed,
            _get_bucket_boundary_rows(bucketed, key, order),
        ]
    )
    lagged = combined.withColumns(build_lag_exprs(*key, "_stretch")).filter(
        col("_seed").isNull()
    )
    # Every duplicate after the first is preceded by an identical row, so it lags its own values.
    duplicate_lags = {name: col(source) for name, source in previous.items()}
    duplicates = replicate_rows(bucketed, col("_copies") - 1).withColumns(
        duplicate_lags
    )
    return union_all(
        part.select(*df.columns, *previous) for part in (lagged, duplicates)
    )


def _assign_range_buckets(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Collapse duplicates into a ``_copies`` count and assign even range buckets as ``_stretch``.

    The result is materialized because Spark resamples the range boundaries on every evaluation.
    """
    deduped = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    num_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(df)
    partitioned = deduped.repartitionByRange(num_buckets, *map(asc_nulls_last, order))
    return materialize(
        partitioned.withColumn("_stretch", spark_partition_id()), "stretches"
    )


def _get_bucket_boundary_rows(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Copy each bucket's last row into the next bucket, to supply the lag for its first row."""
    last_rows = keep_first_per_group(
        df, ["_stretch", *key], [desc_nulls_first(name) for name in order]
    )
    window = Window.partitionBy(*key).orderBy("_stretch")
    boundary_rows = last_rows.withColumns(
        {"_stretch": lead("_stretch").over(window), "_seed": lit(True)}
    )
    return boundary_rows.filter(col("_stretch").isNotNull())


def with_running_total(
    df: DataFrame, group: Sequence[str], order: str, amount_col: str, bucket: Column
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``amount_col``, and ``group_total``.

    ``order`` must be unique within a group, and ``bucket`` must be non-decreasing in ``order``.
    """
    bucket_key = [*group, "_stretch"]
    df = df.withColumn("_stretch", bucket)
    group_window = Window.partitionBy(*group)
    preceding_window = group_window.orderBy("_stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        df.groupBy(*bucket_key)
        .agg(F.sum(amount_col).alias("_subtotal"))
        .select(
            *bucket_key,
            coalesce(F.sum("_subtotal").over(preceding_window), lit(0)).alias(
                "_before"
            ),
            F.sum("_subtotal").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*bucket_key)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_null_safe(
            df.withColumn("_within", F.sum(amount_col).over(running_window)),
            offsets,
            bucket_key,
        )
        .withColumn("running_total", col("_before") + col("_within"))
        .drop("_stretch", "_before", "_within")
    )


def compute_value_distribution(
    df: DataFrame, group: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the distribution of a non-null numeric column, for exact quantiles and ranks.

    Returns one row per group and distinct value, with its frequency (``rows_at``), inclusive
    cumulative frequency (``rows_up_to``) and the group's row count (``group_rows``).
    """
    counts = df.groupBy(*group, value_col).agg(count("*").alias("rows_at"))
    totals = with_running_total(
        counts, group, value_col, "rows_at", log_scale_bucket(value_col)
    )
    return totals.withColumnsRenamed(
        {"running_total": "rows_up_to", "group_total": "group_rows"}
    )


def percentile_from_distribution(value_col: str, percent: int) -> Column:
    """Aggregate a distribution to the smallest value at or above ``percent`` % of the rows."""
    return F.min(
        when(col("rows_up_to") * 100 >= col("group_rows") * percent, col(value_col))
    )


def median_from_distribution(value_col: str) -> Column:
    """Aggregate a distribution to its median, averaging the two middle values for an even count."""
    upper_median = F.min(
        when(col("rows_up_to") * 2 > col("group_rows"), col(value_col))
    )
    return percentile_from_distribution(value_col, 50) / 2 + upper_median / 2
