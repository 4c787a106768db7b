"""Pivot sheet records, mainly targets, into a wide table with one string column per header."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    lit,
    map_keys,
    size,
)

from reeltally.operators.dedup import canonicalize_cells, dedup_exact_rows, first_rows
from reeltally.operators.unions import union_feeds
from reeltally.schemas import TARGETS_SCHEMA, quote_identifier


def find_headers(records: DataFrame) -> list[str]:
    """List the distinct headers that make up the table's schema, ``TARGETS_SCHEMA`` columns first."""
    headers_df = records.select(explode(map_keys("cells"))).distinct()
    headers = {header for (header,) in headers_df.collect()}
    return [header for header in TARGETS_SCHEMA if header in headers] + sorted(
        headers - TARGETS_SCHEMA.keys()
    )


def build_column_names(
    headers: Iterable[str], reserved: Sequence[str] = ()
) -> dict[str, str]:
    """Map each header to a unique column name.

    Spark column names are case-insensitive, so names that collide ignoring case get a numeric suffix.
    """
    column_names = {}
    used_names = {*TARGETS_SCHEMA, *reserved}
    for header in headers:
        base_name = header or "unnamed"
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        available_names = (
            name for name in candidates if name.lower() not in used_names
        )
        column_names[header] = (
            header if header in TARGETS_SCHEMA else next(available_names)
        )
        used_names.add(column_names[header].lower())
    return column_names


def pivot_records(
    records: DataFrame, headers: Iterable[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Pivot ``cells`` into one string column per header, after the passthrough columns in ``carry``.

    Values are not trimmed or cast.
    """
    column_names = build_column_names(headers, carry) or build_column_names(
        TARGETS_SCHEMA
    )
    cells = col("cells")
    return records.select(
        *carry, *[cells[header].alias(name) for header, name in column_names.items()]
    )


def align_feeds(feeds: Mapping[str, DataFrame], carry: Sequence[str] = ()) -> DataFrame:
    """Union the records of named feeds into one wide table, filling missing columns with nulls."""
    headers = {feed: find_headers(records) for feed, records in feeds.items()}
    column_names = build_column_names(
        dict.fromkeys(chain(*headers.values())), [*carry, "feed", "feed_pos"]
    )

    def pivot_feed(feed: str) -> DataFrame:
        cell_cols = [
            col("cells")[header].alias(column_names[header]) for header in headers[feed]
        ]
        return feeds[feed].select(*carry, *cell_cols)

    return union_feeds({feed: pivot_feed(feed) for feed in feeds})


def dedup_targets(records: DataFrame) -> DataFrame:
    """Drop exact duplicates and pivot the records into a wide table. ``records`` is read twice."""
    return pivot_records(dedup_exact_rows(records), find_headers(records))


def summarize_records(records: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Return each record's ``TARGETS_SCHEMA`` columns and its extra cell count, ``other_cells``."""
    extra_cell_count = size(
        canonicalize_cells(col("cells"), ignored_headers=list(TARGETS_SCHEMA))
    )
    with_counts = records.withColumn("other_cells", extra_cell_count)
    pivoted = pivot_records(with_counts, TARGETS_SCHEMA, carry=[*carry, "other_cells"])
    return pivoted.select(*carry, *TARGETS_SCHEMA, "other_cells")


def summarize_targets(table: DataFrame) -> DataFrame:
    """Return a wide table's ``TARGETS_SCHEMA`` columns and its extra cell count, ``other_cells``."""
    schema_cols = [
        col(name) if name in table.columns else lit(None).cast("string").alias(name)
        for name in TARGETS_SCHEMA
    ]
    extra_cols = [
        col(quote_identifier(name))
        for name in table.columns
        if name not in TARGETS_SCHEMA
    ]
    extra_cell_count = size(array_compact(array(*extra_cols))).alias("other_cells")
    return table.select(*schema_cols, extra_cell_count)


def preview_targets(records: DataFrame, num_rows: int = 3) -> DataFrame:
    """Return the first ``num_rows`` distinct records in arrival order."""
    position_cols = ["response_id", "item_no"]
    pivoted = pivot_records(
        dedup_exact_rows(records), TARGETS_SCHEMA, carry=position_cols
    )
    return first_rows(pivoted, position_cols, num_rows).drop(*position_cols)
