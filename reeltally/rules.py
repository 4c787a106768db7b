"""Manually maintained rules that map raw channel names to canonical names, platforms and handles.

Three rule sets match exactly and are applied with a join:

- ``name_alias``: a lowercased channel name to its canonical spelling;
- ``known_platform``: a lowercased channel name to the platform of its untagged orders;
- ``handle_alias``: a normalized channel name from the video tables to a handle.

Two match by pattern. Any name may match any pattern, so each set is collected and sent to every
task as one ordered array:

- ``sales_handle``: a sales name to the handle used by its videos;
- ``target_handle``: a sales name to the handle used by its targets.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, min_by

from reeltally.schemas import SOURCE_SCHEMAS, to_ddl


class PatternRule(NamedTuple):
    """Maps names matching a LIKE pattern, where ``%`` matches any sequence and ``_`` one character."""

    pattern: str
    maps_to: str
    unless: str | None = None


class ChannelRules:
    """A rule table of any size. Within a rule set, the lowest matching ``rule_id`` takes precedence."""

    def __init__(self, table: DataFrame):
        self._table = table

    @classmethod
    def of(cls, spark: SparkSession, **rule_sets: Mapping[str, str]) -> ChannelRules:
        """Create rules from mappings keyed by exact string or pattern, in priority order."""
        rules = [
            (name, *rule)
            for name, mapping in rule_sets.items()
            for rule in mapping.items()
        ]
        rows = [
            (rule_id, name, text, None, maps_to)
            for rule_id, (name, text, maps_to) in enumerate(rules)
        ]
        return cls(spark.createDataFrame(rows, to_ddl(SOURCE_SCHEMAS["channel_rules"])))

    def look_up(
        self, df: DataFrame, rule_set: str, key: Column, output_column: str
    ) -> DataFrame:
        """Add ``output_column`` by looking up ``key`` in an exact-match rule set; null if unmatched."""
        lookup_df = (
            self._rules_of(rule_set)
            .groupBy(col("match_text").alias("_match_text"))
            .agg(min_by("maps_to", "rule_id").alias(output_column))
        )
        keyed_df = df.withColumn("_rule_key", key)
        joined_df = keyed_df.join(
            lookup_df, col("_rule_key") == col("_match_text"), "left"
        )
        return joined_df.drop("_rule_key", "_match_text")

    @cached_property
    def sales_handle(self) -> list[PatternRule]:
        """Pattern rules that map sales names to video handles."""
        return self._patterns("sales_handle")

    @cached_property
    def target_handle(self) -> list[PatternRule]:
        """Pattern rules that map sales names to target handles."""
        return self._patterns("target_handle")

    def _rules_of(self, rule_set: str) -> DataFrame:
        return self._table.filter(col("rule_set") == rule_set)

    def _patterns(self, rule_set: str) -> list[PatternRule]:
        rules_df = self._rules_of(rule_set).select(
            "rule_id", "match_text", "maps_to", "unless_text"
        )
        return [PatternRule(*row[1:]) for row in sorted(rules_df.collect())]
