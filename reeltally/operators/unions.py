"""Union helpers with UNION ALL semantics: duplicate rows are always preserved."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reeltally.config import INSTAGRAM, TIKTOK


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, adding each row's source name as the first column."""
    return union_all(
        df.drop(label_col).select(lit(name).alias(label_col), "*")
        for name, df in dfs.items()
    )


def union_platform_sales(tiktok: DataFrame, instagram: DataFrame) -> DataFrame:
    """Union both sales tables, overwriting ``platform`` based on each row's source table."""
    return union_labelled({TIKTOK: tiktok, INSTAGRAM: instagram}, "platform")


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union separately ingested feeds, using their input order as the priority ``feed_pos``."""
    feeds_with_pos = {
        name: df.withColumn("feed_pos", lit(position))
        for position, (name, df) in enumerate(feeds.items())
    }
    return union_labelled(feeds_with_pos, "feed")
