"""Helpers for building small source tables. All names and figures are synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltally.schemas import RAW_COUNTER_COLUMNS, SOURCE_SCHEMAS, ColumnTypes

RUN_AT = datetime(2026, 4, 10, 8)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

RULES = [
    (1, "name_alias", "bee", None, "Bảo"),
    (2, "name_alias", "bee", None, "Outranked"),
    (3, "known_platform", "minh hà", None, "instagram"),
    (4, "handle_alias", "bảo", None, "ch000"),
    (5, "handle_alias", "tiktok bảo", None, "ch000"),
    (6, "sales_handle", "%bảo%", None, "ch000"),
    (7, "sales_handle", "%minh h_%", None, "ch001"),
    (8, "target_handle", "%Minh Hà%", None, "ch001"),
    (9, "target_handle", "%Bảo%", "%Shop%", "ch000"),
]


def _to_arrow_table(
    column_types: ColumnTypes, rows: Iterable[dict | tuple]
) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, rows: Iterable[dict | tuple], **column_types: str
) -> DataFrame:
    """Create a DataFrame from ``rows``, with the schema given as ``name=type`` keywords."""
    return spark.createDataFrame(_to_arrow_table(column_types, rows))


def apply_column_function(
    spark: SparkSession, function: Callable[[Column], Column], texts: Iterable
) -> dict:
    """Apply a column function to each string and return an input-to-output mapping."""
    df = create_df(spark, [(text,) for text in texts], text="string")
    return dict(df.select("text", function(col("text"))).collect())


def append_rows(
    folder: Path | str, table_name: str, rows: Iterable[dict | tuple]
) -> None:
    """Append rows to a source table as a new Parquet file."""
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(SOURCE_SCHEMAS[table_name], rows),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def write_tables(folder: Path, **tables: Sequence[dict | tuple]) -> str:
    """Write all source tables to ``folder`` and return its path. Omitted tables get no rows."""
    for table_name in SOURCE_SCHEMAS:
        append_rows(folder, table_name, tables.get(table_name, []))
    return str(folder)


def list_data_files(folder: Path | str) -> set[Path]:
    """List the Parquet part files under ``folder``. Spark never reuses a file name."""
    return set(Path(str(folder).removeprefix("file:")).rglob("part-*.parquet"))


def april_date(day: int) -> date:
    """Return the given day of April 2026. April 1 is a Wednesday, and day 0 is March 31."""
    return date(2026, 3, 31) + timedelta(day)


def snapshot(
    video_id: str | None, log_date: date | None, *counts: int | None, **other
) -> dict:
    """Build a video snapshot row. ``counts`` are views, likes, comments, shares and saves."""
    defaults = {"channel_name": "@ch000", "editor_name": "A", "loaded_at": RUN_AT}
    totals = dict.fromkeys(RAW_COUNTER_COLUMNS, 0) | dict(
        zip(RAW_COUNTER_COLUMNS, counts)
    )
    return {"video_id": video_id, "log_date": log_date, **defaults, **totals, **other}


def to_scrape_row(row: dict) -> dict:
    """Convert a video snapshot to the raw scrape format: all strings except ``loaded_at``."""
    string_values = {
        name: None if value is None else str(value) for name, value in row.items()
    }
    return string_values | {"loaded_at": row["loaded_at"]}


def make_sale(
    channel_name: str | None, log_date: date | None, revenue: float | None, **other
) -> dict:
    """Build an order row for a sales table."""
    sale = {"channel_name": channel_name, "log_date": log_date, "revenue": revenue}
    return sale | {"order_count": 1, "created_at": RUN_AT} | other


def item(
    record_id: object, source: object = "Tiktok Bảo", amount: object = 100, **cells
) -> dict:
    """Build an order item in the raw feed format."""
    return {
        "record_id": record_id,
        "fields": {"Channel": source, "Revenue": amount, **cells},
    }


def make_response(
    snapshot_id: int, feed_pos: int, sources: object, number: int = 0, **other
) -> dict:
    """Build a ``feed_responses`` row. ``number`` is the page number."""
    return {
        "response_id": snapshot_id * 1000 + feed_pos * 100 + number,
        "snapshot_id": snapshot_id,
        "feed": ("Hardware", "Bundle", "Rental")[feed_pos],
        "feed_pos": feed_pos,
        "status": 200,
        "fetched_at": RUN_AT,
        "body": json.dumps({"sources": sources}, ensure_ascii=number % 2 == 1),
    } | other


def make_feed_responses(snapshot_id: int, *feeds: Sequence[object]) -> list[dict]:
    """Build one response for each of the three feeds. Omitted feeds get an empty page."""
    return [
        make_response(snapshot_id, pos, feeds[pos] if pos < len(feeds) else [])
        for pos in range(3)
    ]


def runs(*snapshot_ids: int) -> list[tuple]:
    """Build ``feed_runs`` rows that mark the given snapshots as finished."""
    return [(snapshot_id, RUN_AT, RUN_AT) for snapshot_id in snapshot_ids]
