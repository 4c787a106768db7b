"""Map a sheet's manually entered headers, which change over time, to order fields.

There are many records but few distinct layouts (header lists). Headers are therefore renamed,
matched and ranked once per layout, and each record only looks up cells by position.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    exists,
    expr,
    get,
    lit,
    lower,
    map_entries,
    map_keys,
    map_values,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from reeltally.config import DEFAULTS, Settings
from reeltally.functions.text import empty_to_null, lookup
from reeltally.operators.joins import join_null_safe
from reeltally.session import materialize

FeedRenames = Mapping[int, Mapping[str, str]]

_LAYOUT_COLUMNS = ["snapshot_id", "feed_pos", "headers"]


def _resolve_header(header: Column, renames: FeedRenames) -> Column:
    feed_lookups = [
        when(col("feed_pos") == feed_pos, lookup(header, mapping))
        for feed_pos, mapping in renames.items()
    ]
    return coalesce(*feed_lookups, header)


def rename_feed_fields(cells_df: DataFrame, renames: FeedRenames) -> DataFrame:
    """Apply each feed's exact-match renames to the ``header`` column."""
    return cells_df.withColumn("header", _resolve_header(col("header"), renames))


def header_matches_field(header: Column, field: str, settings: Settings) -> Column:
    """Check whether a header contains any of a field's keywords and none of its exclusions."""

    def contains_any(words: Sequence[str]) -> Column:
        pattern = "|".join(re.escape(word.lower()) for word in words)
        return lower(header).rlike(pattern) if words else lit(False)

    keywords = settings.field_keywords[field]
    exclusions = settings.field_exclusions.get(field)
    return (
        contains_any(keywords) & ~contains_any(exclusions)
        if exclusions
        else contains_any(keywords)
    )


def has_field(field: str, settings: Settings) -> Column:
    """Check whether a record has a non-empty value for an order field, without ranking headers."""

    def is_non_empty_match(cell: Column) -> Column:
        header = _resolve_header(cell["key"], settings.header_renames)
        return (cell["value"] != "") & header_matches_field(header, field, settings)

    return exists(map_entries("cells"), is_non_empty_match)


def _rank_candidate_cells(records_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the candidate cell positions for each layout and field, in priority order."""
    # Encode the position as one number to allow hash aggregation; a struct would need a sort.
    position = col("response_id").cast("decimal(19,0)") * 2**31 + col("item_no")
    layouts_df = records_df.groupBy(*_LAYOUT_COLUMNS).agg(
        F.min(position).alias("first_record")
    )
    cells_df = rename_feed_fields(
        layouts_df.select("*", posexplode_outer("headers").alias("cell_no", "header")),
        settings.header_renames,
    )
    ranks_df = cells_df.groupBy("snapshot_id", "header").agg(
        F.min(struct("feed_pos", "first_record", "cell_no")).alias("rank")
    )
    header = col("header")
    candidate = struct("rank", "cell_no")

    def ranked_positions(field: str) -> Column:
        candidates = collect_list(
            when(header_matches_field(header, field, settings), candidate)
        )
        return sort_array(candidates)["cell_no"].alias(field)

    # Including ``first_record`` in the grouping keys lets both join sides share one scan.
    return (
        join_null_safe(cells_df, ranks_df, ["snapshot_id", "header"])
        .groupBy(*_LAYOUT_COLUMNS, "first_record")
        .agg(*[ranked_positions(field) for field in settings.field_keywords])
        .drop("first_record")
    )


def _coalesce_by_header_order(records_df: DataFrame, settings: Settings) -> DataFrame:
    """Take each field from the first matching header in ``header_order`` with a non-empty value."""
    renamed_headers = transform(
        map_keys("cells"), lambda key: _resolve_header(key, settings.header_renames)
    )

    def get_matching_value(header: str, field: str) -> Column:
        value = get(
            map_values("cells"), array_position("headers", header).cast("int") - 1
        )
        return when(
            header_matches_field(lit(header), field, settings), empty_to_null(value)
        )

    fields = {
        field: coalesce(
            *[get_matching_value(header, field) for header in settings.header_order]
        )
        for field in settings.field_keywords
    }
    return (
        records_df.withColumn("headers", renamed_headers)
        .withColumns(fields)
        .drop("headers", "cells")
    )


def coalesce_by_keyword(
    records_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replace ``cells`` with one string column per order field.

    Each field takes the first non-null, non-empty cell whose header contains one of its keywords.
    Unless ``settings.header_order`` is set, headers rank by first appearance in the snapshot and
    ``records_df`` is read twice. The candidate positions are then materialized, so that Spark knows
    their size and can avoid shuffling the records.
    """
    if settings.header_order:
        return _coalesce_by_header_order(records_df, settings)
    cell_arrays = {"headers": map_keys("cells"), "texts": map_values("cells")}
    unpacked_df = records_df.withColumns(cell_arrays).drop("cells")

    def first_non_empty(positions_col: str) -> Column:
        values_expr = f"transform({positions_col}, cell_no -> texts[cell_no])"
        return expr(f"get(filter({values_expr}, text -> text != ''), 0)")

    candidates_df = materialize(
        _rank_candidate_cells(unpacked_df, settings), "cell-choices"
    )
    return (
        unpacked_df.join(candidates_df, _LAYOUT_COLUMNS, "left")
        .withColumns(
            {field: first_non_empty(field) for field in settings.field_keywords}
        )
        .drop(*cell_arrays)
    )
