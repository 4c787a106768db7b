"""Deduplication operators.

Groups are reduced before the shuffle, so a heavily duplicated key sends at most a few rows per
input partition to its task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    map_entries,
    map_filter,
    posexplode,
    sort_array,
    struct,
    when,
)

from reeltally.operators.skew import detect_skewed_groups
from reeltally.schemas import ARRIVAL_ORDER_COLUMNS

ColumnsOrNames = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame,
    group: ColumnsOrNames,
    order_by: ColumnsOrNames,
    n: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first ``n`` rows per group, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def keep_first_per_group(
    df: DataFrame, group: ColumnsOrNames, order_by: ColumnsOrNames
) -> DataFrame:
    """Keep the first row per group, with all its columns. Null keys are grouped together."""
    return top_n_per_group(df, group, order_by, 1, "_place").drop("_place")


def dedup_skewed_groups(
    df: DataFrame, group: Sequence[str], order_by: ColumnsOrNames
) -> DataFrame:
    """Reduce each skewed group to its first row, and leave all other rows unshuffled."""
    is_skewed = detect_skewed_groups(df, *group)
    if is_skewed is None:
        return df
    return df.filter(~is_skewed).unionByName(
        keep_first_per_group(df.filter(is_skewed), group, order_by)
    )


def keep_first_range_partitioned(
    df: DataFrame, group: Sequence[str], order_by: ColumnsOrNames
) -> DataFrame:
    """Keep the first row per group, in one shuffle that also range-partitions by ``group``."""
    return keep_first_per_group(
        dedup_skewed_groups(df, group, order_by).repartitionByRange(*group),
        group,
        order_by,
    )


def keep_first_as_of_batch(
    df: DataFrame,
    group: Sequence[str],
    order_by: ColumnsOrNames,
    batch_col: str,
    valid_until_col: str,
) -> DataFrame:
    """Keep each row that ranks first in its group across its own and all earlier batches.

    The new column ``valid_until_col`` holds the batch that supersedes the row, if any. Each group
    is sorted in one task, so skewed groups should go through ``dedup_skewed_groups`` first.
    """
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    versioned_df = df.withColumn(
        valid_until_col, F.min(batch_col).over(preceding_window)
    )
    return versioned_df.filter(
        col(valid_until_col).isNull() | (col(valid_until_col) > col(batch_col))
    )


def _fallback_dedup_key(*columns: str) -> Column:
    return when(col("record_id").isNull(), struct(*columns))


def dedup_within_feed(records_df: DataFrame) -> DataFrame:
    """Keep the first record per snapshot, feed and id, and every record without an id."""
    position_columns = ("response_id", "item_no")
    dedup_key = [
        "record_id",
        "snapshot_id",
        "feed_pos",
        _fallback_dedup_key(*position_columns),
    ]
    return keep_first_per_group(records_df, dedup_key, position_columns)


def dedup_id_or_row(orders_df: DataFrame, fallback_columns: Sequence[str]) -> DataFrame:
    """Keep the first order per snapshot and id, across feeds.

    Orders without an id are duplicates if they match on all ``fallback_columns``.
    """
    return keep_first_per_group(
        orders_df,
        ["record_id", "snapshot_id", _fallback_dedup_key(*fallback_columns)],
        ARRIVAL_ORDER_COLUMNS,
    )


def canonicalize_cells(cells: Column, ignored_headers: Sequence[str] = ()) -> Column:
    """Convert a cell map to sorted entries, so that missing and null cells compare as equal."""
    filtered_cells = map_filter(
        cells,
        lambda header, value: value.isNotNull() & ~header.isin(list(ignored_headers)),
    )
    return sort_array(map_entries(filtered_cells))


def dedup_exact_rows(records_df: DataFrame) -> DataFrame:
    """Deduplicate records on ``cells``, keeping the earliest."""
    return keep_first_per_group(
        records_df, [canonicalize_cells(col("cells"))], ["response_id", "item_no"]
    )


def distinct_projection(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``, including those with nulls."""
    return df.select(*columns).distinct()


def first_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows, numbered from 1 in ``row_no``, without a full sort."""
    other_columns = [name for name in df.columns if name not in order_by]
    sorted_rows = sort_array(collect_list(struct(*order_by, *other_columns)))
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(posexplode(sorted_rows).alias("offset", "row"))
        .select((col("offset") + 1).alias("row_no"), "row.*")
    )
