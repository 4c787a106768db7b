"""Ingest fetched JSON pages into ``feed_responses``, ``feed_runs`` and ``target_responses``.

Pages can be fetched by any HTTP client. It must save each feed's pages in a separate directory, as
``<page>.json``, or ``<page>.<status>.json`` if the status was not 200.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import batched, starmap
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    lit,
    make_valid_utf8,
    raise_error,
    regexp_extract,
    split,
    substring_index,
)

from reeltally.errors import DataCheckError
from reeltally.operators.projections import typed_projection
from reeltally.operators.unions import union_all
from reeltally.schemas import SOURCE_SCHEMAS
from reeltally.session import materialize, override_conf
from reeltally.sources.folders import ProgressStore, StorageDirectory
from reeltally.sources.responses import HTTP_OK
from reeltally.sources.tables import SourceTables

_PAGE_FILE_PATTERN = r"\A(\d{1,9})(?:\.(\d{3}))?\.json\z"
# Each page reserves one ID per possible failure status, followed by one for success.
_IDS_PER_PAGE = 1001
# Spark's default file open cost of 4 MB would launch a task for every few pages.
_OPEN_COST_CONF = ("spark.sql.files.openCostInBytes", "16k")
_NAMES_PER_ROW = 10_000


class FeedSource(NamedTuple):
    """An order feed's name, priority position and page directory."""

    name: str
    position: int
    folder: str


def read_page_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read a feed's files as ``status``, ``body`` and ``place``, a sort key in page order.

    DataFrame readers skip empty files, but a page without a body must invalidate its fetch.
    Empty pages are therefore recovered from the directory listing.
    """
    name = col("name")
    files_df = spark.read.load(directory, "binaryFile", pathGlobFilter="*.json").select(
        substring_index("path", "/", -1).alias("name"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )
    with override_conf(spark, *_OPEN_COST_CONF):
        non_empty_df = materialize(files_df, "pages")
    empty_df = _list_page_names(StorageDirectory(spark, directory)).join(
        non_empty_df, "name", "left_anti"
    )
    page, status = (
        regexp_extract(name, _PAGE_FILE_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    )
    invalid_name_error = raise_error(
        concat(lit(f"not the name of a page: {directory}/"), name)
    )
    status_offset = coalesce(status, lit(_IDS_PER_PAGE - 1))
    return non_empty_df.unionByName(empty_df.withColumn("body", lit(""))).select(
        (coalesce(page, invalid_name_error) * _IDS_PER_PAGE + status_offset).alias(
            "place"
        ),
        coalesce(status, lit(HTTP_OK)).alias("status"),
        "body",
    )


def land_snapshot(
    tables: SourceTables,
    snapshot_id: int,
    run_at: datetime,
    feeds: Sequence[FeedSource],
) -> None:
    """Append one snapshot of the order feeds, then register it as finished.

    Already ingested rows are skipped, so a rerun resumes an interrupted ingestion.
    """
    land_pages(tables, snapshot_id, feeds)
    register_snapshot(tables, snapshot_id, run_at, finished_at=datetime.now(UTC))


def land_pages(
    tables: SourceTables, snapshot_id: int, feeds: Sequence[FeedSource]
) -> None:
    """Append a snapshot's pages, skipping those already ingested."""

    def read_feed(feed_index: int, feed: FeedSource) -> DataFrame:
        feed_columns = {"feed": lit(feed.name), "feed_pos": lit(feed.position)}
        id_offset = col("place") * len(feeds) + feed_index
        return read_page_files(tables.spark, feed.folder).withColumns(
            {**feed_columns, "place": id_offset}
        )

    pages_df = union_all(starmap(read_feed, enumerate(feeds)))
    response_id = _reserve_response_ids(tables, snapshot_id, pages_df) + col("place")
    metadata_columns = {
        "response_id": response_id,
        "fetched_at": _to_utc_literal(datetime.now(UTC)),
    }
    _append_new_rows(
        tables, "feed_responses", snapshot_id, pages_df.withColumns(metadata_columns)
    )


def register_snapshot(
    tables: SourceTables,
    snapshot_id: int,
    run_at: datetime,
    finished_at: datetime | None,
) -> None:
    """Idempotently add a snapshot to ``feed_runs``. Without ``finished_at`` it is never loaded."""
    finished_at_col = _to_utc_literal(finished_at) if finished_at else lit(None)
    timestamps = _to_utc_literal(run_at).alias("run_at"), finished_at_col.alias(
        "finished_at"
    )
    _append_new_rows(
        tables, "feed_runs", snapshot_id, tables.spark.range(1).select(*timestamps)
    )


def land_targets(tables: SourceTables, directory: str) -> None:
    """Overwrite ``target_responses`` with newly fetched pages of the target feed."""
    pages_df = read_page_files(tables.spark, directory)
    typed_df = typed_projection(
        pages_df, SOURCE_SCHEMAS["target_responses"], {"response_id": "place"}
    )
    tables.replace("target_responses", typed_df)


def _list_page_names(directory: StorageDirectory) -> DataFrame:
    """Return the ``name`` of each page file in a directory, skipping hidden files as Spark does."""
    names = [
        name
        for name in directory.names()
        if name.endswith(".json") and name[0] not in "._"
    ]
    packed_names = pa.array(map("/".join, batched(names, _NAMES_PER_ROW)), pa.string())
    packed_df = directory.spark.createDataFrame(pa.table({"names": packed_names}))
    return packed_df.select(explode(split("names", "/")).alias("name"))


def _append_new_rows(
    tables: SourceTables, table_name: str, snapshot_id: int, df: DataFrame
) -> None:
    """Append a snapshot's rows, skipping existing keys. The key is the table's first column."""
    df = typed_projection(
        df.withColumn("snapshot_id", lit(snapshot_id)), SOURCE_SCHEMAS[table_name]
    )
    if tables.has_table(table_name):
        existing_df = tables.read(table_name).filter(col("snapshot_id") == snapshot_id)
        df = df.join(existing_df, df.columns[0], "left_anti")
    df.write.mode("append").parquet(tables.path(table_name))


def _reserve_response_ids(
    tables: SourceTables, snapshot_id: int, pages_df: DataFrame
) -> int:
    """Reserve an ID range above all existing IDs and return its start. Reruns reuse the range."""
    state_dir = f"{tables.folder}/_landing"
    snapshot_store, global_store = (
        ProgressStore(tables.spark, f"{state_dir}/{name}")
        for name in (snapshot_id, "all")
    )
    num_ids = (pages_df.agg(F.max("place")).first()[0] or 0) + 1
    if not snapshot_store.is_set():
        first_id = global_store.read().get("next_id", 0)
        if tables.has_table("feed_responses"):
            (max_id,) = tables.read("feed_responses").agg(F.max("response_id")).first()
            first_id = max(first_id, (max_id or 0) + 1)
        global_store.update(next_id=first_id + num_ids)
        snapshot_store.update(first_id=first_id, ids=num_ids)
    if num_ids > snapshot_store.read()["ids"]:
        raise DataCheckError(
            f"snapshot {snapshot_id} has gained pages; land them as a new one"
        )
    return snapshot_store.read()["first_id"]


def _to_utc_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a UTC ``timestamp_ntz`` literal. Naive datetimes are treated as UTC."""
    naive_utc = (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    return lit(naive_utc.isoformat()).cast("timestamp_ntz")
