"""Join operators.

None uses a broadcast hint, since channels, targets and days all grow over time. Spark broadcasts a
side that it measures to be small, and otherwise shuffles and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, struct, zeroifnull

from reeltally.functions.columns import all_not_null
from reeltally.functions.numbers import parse_money
from reeltally.operators.unions import union_all


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns with null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_skewed_aggregate(
    df: DataFrame, aggregate_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to an aggregate that was just grouped by the join keys, which may be skewed.

    Spark splits a skewed partition only when both sides come directly from a shuffle. The aggregate
    is therefore rebalanced, even though it is already partitioned by the keys.
    """
    return df.join(aggregate_df.hint("rebalance"), list(keys), how)


def join_as_of(
    df: DataFrame, events_df: DataFrame, key: str, date_col: str, event_date_col: str
) -> DataFrame:
    """Left join each row to its key's latest event on or before its date, with no lookback limit.

    ``events_df`` must have at most one row per key and date. Only distinct dates are sorted per
    key, so the sort cost for a skewed key is bounded by its date range. Null keys and dates never
    match.
    """
    event_columns = [name for name in events_df.columns if name != key]
    valid_events_df = events_df.filter(all_not_null(key, event_date_col)).select(
        key, col(event_date_col).alias(date_col), struct(*event_columns).alias("_event")
    )
    lookup_keys_df = (
        df.select(key, date_col).filter(all_not_null(key, date_col)).distinct()
    )
    is_lookup_row = col("_event").isNull()
    as_of_window = Window.partitionBy(key).orderBy(date_col, is_lookup_row)
    latest_events_df = (
        union_all([valid_events_df, lookup_keys_df])
        .withColumn("_latest", last("_event", ignorenulls=True).over(as_of_window))
        .filter(is_lookup_row)
        .select(key, date_col, "_latest.*")
    )
    return df.join(latest_events_df, [key, date_col], "left")


def join_daily_revenue(engagement_df: DataFrame, revenue_df: DataFrame) -> DataFrame:
    """Add the channel's daily ``revenue`` and ``leads`` to each row, defaulting to 0."""
    keys = ["log_date", "channel_key"]
    return engagement_df.join(
        revenue_df.select(*keys, "revenue", "leads"), keys, "left"
    ).withColumns({"revenue": zeroifnull("revenue"), "leads": zeroifnull("leads")})


def join_channel_dim(monthly_df: DataFrame, channel_dim_df: DataFrame) -> DataFrame:
    """Add ``channel_key`` and ``target_name`` by an inner join on the exact sales channel name.

    Rows with a null or unmatched name are dropped.
    """
    channel_lookup_df = channel_dim_df.select(
        col("display_name").alias("channel_name"), "channel_key", "target_name"
    )
    return monthly_df.join(channel_lookup_df, "channel_name")


def join_monthly_target(monthly_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Left join targets on month label and target name. Multiple matches duplicate the row."""
    parsed_targets_df = targets_df.select(
        "month_label",
        col("channel_name").alias("target_name"),
        parse_money("target_revenue").alias("target_revenue"),
        parse_money("target_leads").alias("target_leads"),
    )
    return monthly_df.join(parsed_targets_df, ["month_label", "target_name"], "left")
