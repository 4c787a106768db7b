"""Parse landed feed responses into pages, items and records, without shuffling."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    posexplode_outer,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from reeltally.functions import envelopes
from reeltally.workers import ship_library

HTTP_OK = 200

READABLE = "readable"
FAILED = "failed"
MALFORMED = "malformed"

# Parsed JSON uses many times the memory of its text, so parse in chunks of roughly this size.
_MAX_CHUNK_BYTES = 1 << 20

ItemParser = Callable[[envelopes.Item], tuple]


def _to_string_array(values: list[str | None]) -> pa.Array:
    try:
        return pa.array(values, pa.string())
    except UnicodeEncodeError:
        # Lone surrogates cannot be encoded as UTF-8, so preserve them as escape sequences.
        return pa.array(
            [v and v.encode(errors="backslashreplace") for v in values], pa.string()
        )


def _build_offsets(groups: list) -> pa.Array:
    return pa.array(list(accumulate(map(len, groups), initial=0)), pa.int32())


def _to_map_array(values: list[dict[str, str | None]]) -> pa.Array:
    map_keys = chain.from_iterable(values)
    map_values = chain.from_iterable(map(dict.values, values))
    return pa.MapArray.from_arrays(
        _build_offsets(values),
        _to_string_array(list(map_keys)),
        _to_string_array(list(map_values)),
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = chunk_bytes = 0
        for end, body_bytes in enumerate(
            pc.binary_length(batch["body"]).to_pylist(), start=1
        ):
            chunk_bytes += body_bytes or 0
            if chunk_bytes >= _MAX_CHUNK_BYTES or end == len(batch):
                yield batch[start:end]
                start, chunk_bytes = end, 0


def _parse_page(
    status: int, body: str | None, parse_item: ItemParser
) -> tuple[str, list[tuple]]:
    if status != HTTP_OK:
        return FAILED, []
    try:
        items = envelopes.items(body or "")
        return READABLE, [(region, *parse_item(item)) for region, item in items]
    except (ValueError, RecursionError):
        return MALFORMED, []


def _parse_responses(
    responses_df: DataFrame, parse_item: ItemParser, fields: dict[str, str]
) -> DataFrame:
    """Add ``page_state`` and a ``records`` array of each item's region and parsed fields."""
    fields = {"region": "string", **fields}
    builders = [
        _to_map_array if dtype == envelopes.FIELDS_SCHEMA else _to_string_array
        for dtype in fields.values()
    ]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            responses = zip(batch["status"].to_pylist(), batch["body"].to_pylist())
            states, pages = zip(
                *(_parse_page(*response, parse_item) for response in responses)
            )
            flat_records = list(chain.from_iterable(pages))
            columns = [
                build([record[i] for record in flat_records])
                for i, build in enumerate(builders)
            ]
            records = pa.ListArray.from_arrays(
                _build_offsets(pages),
                pa.StructArray.from_arrays(columns, list(fields)),
                mask=pa.array([state != READABLE for state in states]),
            )
            batch_with_state = batch.append_column("page_state", pa.array(states))
            yield batch_with_state.append_column("records", records)

    record_ddl = ", ".join(f"{name}: {dtype}" for name, dtype in fields.items())
    parsed_schema = StructType.fromDDL(
        f"page_state string, records array<struct<{record_ddl}>>"
    )
    ship_library(responses_df.sparkSession)
    return responses_df.mapInArrow(
        parse_batches, StructType([*responses_df.schema, *parsed_schema])
    )


def _page_metadata_columns(pages_df: DataFrame) -> list[str]:
    return [name for name in pages_df.columns if name not in ("body", "records")]


def extract_items(responses_df: DataFrame) -> DataFrame:
    """Return one row per object under ``sources``, as JSON text. Flat pages have a null region."""
    pages_df = _parse_responses(
        responses_df,
        lambda item: (envelopes.to_compact_json(item),),
        {"item": "string"},
    )
    return explode_records(pages_df.drop("page_state"))


def parse_pages(responses_df: DataFrame) -> DataFrame:
    """Add ``page_state`` and a ``records`` array, which is null for unreadable pages.

    A page has failed if its status is not 200. It is malformed if its body is invalid JSON or
    contains a record whose ``fields`` is not an object.
    """
    return _parse_responses(
        responses_df,
        lambda item: (envelopes.record_id(item), envelopes.extract_fields(item)),
        {"record_id": "string", "cells": envelopes.FIELDS_SCHEMA},
    )


def explode_records(pages_df: DataFrame) -> DataFrame:
    """Return one row per record, with its ``item_no``, ``region``, ``record_id`` and ``cells``."""
    metadata_columns = _page_metadata_columns(pages_df)
    exploded_df = pages_df.select(
        *metadata_columns, posexplode("records").alias("item_no", "record")
    )
    return exploded_df.select(*metadata_columns, "item_no", "record.*")


def explode_records_with_page_rows(pages_df: DataFrame) -> DataFrame:
    """Like ``explode_records``, plus a summary row per page so both can be counted in one pass.

    The summary row has a null ``item_no`` and the page's record count in ``page_records``.
    """
    metadata_columns = _page_metadata_columns(pages_df)
    row_no = col("row_no")
    explode_expr = posexplode_outer(array_prepend("records", lit(None))).alias(
        "row_no", "record"
    )
    return pages_df.select(
        *metadata_columns, zeroifnull(array_size("records")).alias("size"), explode_expr
    ).select(
        *metadata_columns,
        when(zeroifnull(row_no) == 0, col("size")).alias("page_records"),
        when(row_no > 0, row_no - 1).alias("item_no"),
        "record.*",
    )


def filter_unreadable_pages(pages_df: DataFrame) -> DataFrame:
    """Return failed and malformed responses with their original columns and ``page_state``."""
    return pages_df.filter(col("page_state") != READABLE).drop("records")


def page_count_aggregates() -> list[Column]:
    """Return aggregates that count ``responses``, ``failed``, ``malformed`` and ``records``."""
    return [
        count("*").alias("responses"),
        count_if(col("page_state") == FAILED).alias("failed"),
        count_if(col("page_state") == MALFORMED).alias("malformed"),
        coalesce(F.sum(array_size("records")), lit(0)).alias("records"),
    ]
