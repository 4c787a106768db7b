"""Exact-match lookups for channel aliases and platforms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lower, when

from reeltally.config import UNKNOWN
from reeltally.rules import ChannelRules


def _coalesce_lookup_result(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, coalesce("_found", column)).drop("_found")


def apply_channel_aliases(df: DataFrame, rules: ChannelRules) -> DataFrame:
    """Map ``channel_name`` to its canonical name. Names without an alias keep their case."""
    lookup_result_df = rules.look_up(df, "name_alias", lower("channel_name"), "_found")
    return _coalesce_lookup_result(lookup_result_df, "channel_name")


def fill_missing_platform(df: DataFrame, rules: ChannelRules) -> DataFrame:
    """Fill in an unknown ``platform`` for orders whose channel sells on only one platform."""
    lookup_key = when(col("platform") == UNKNOWN, lower("channel_name"))
    return _coalesce_lookup_result(
        rules.look_up(df, "known_platform", lookup_key, "_found"), "platform"
    )


def apply_handle_aliases(df: DataFrame, rules: ChannelRules) -> DataFrame:
    """Replace aliases in ``channel_key`` with the channel's canonical handle."""
    lookup_result_df = rules.look_up(df, "handle_alias", col("channel_key"), "_found")
    return _coalesce_lookup_result(lookup_result_df, "channel_key")
