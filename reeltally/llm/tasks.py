"""Helpers for running vectorized code on size-limited Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltally.llm.arrays import chunk_slices
from reeltally.workers import ship_library

# Vectorized code uses tens of bytes per byte of text, so this determines worker memory usage.
BATCH_BYTES = 1 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 * BATCH_BYTES

Columns = Sequence[np.ndarray | pa.Array | list]
TextKernel = Callable[[pa.Array], Columns]


def as_utf8_text(column: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(col(column).cast("string")).alias(column)


def columns_except(names: Iterable[str], exclude: Iterable[str] = ()) -> list[Column]:
    """Return quoted column references, omitting ``exclude`` case-insensitively to avoid ambiguity."""
    excluded_names = {name.lower() for name in exclude}
    return [
        col(f"`{name.replace('`', '``')}`")
        for name in names
        if name.lower() not in excluded_names
    ]


def unique_column_name(names: Iterable[str]) -> str:
    """Return a temporary column name that does not collide with any of ``names``."""
    return "w" * (max(map(len, names), default=0) + 1)


def nest_other_columns(documents: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in an ``others`` struct to avoid name collisions."""
    other_columns = columns_except(documents.columns, ["text"])
    return documents.select("text", struct(*other_columns or [lit(0)]).alias("others"))


def unnest_other_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Reverse ``nest_other_columns``, selecting exactly the columns in ``names``."""
    others = col("others")
    return df.select(
        [
            (col("text") if name.lower() == "text" else others[name]).alias(name)
            for name in names
        ]
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _prepare_arrow_task(df: DataFrame, schema: str | StructType) -> pa.Schema:
    """Configure the session for a Python task and return the task's Arrow output schema.

    Sets the Arrow batch size well below Spark's default, unless the caller has already set it.
    """
    spark = df.sparkSession
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _table(columns: Columns, arrow_schema: pa.Schema) -> pa.Table:
    """Build an output table made of small batches, and release unused Arrow memory."""
    table = pa.Table.from_arrays(list(columns), schema=arrow_schema)
    rows_per_batch = 1 + len(table) * _ARROW_BATCH_BYTES // max(table.nbytes, 1)
    pa.default_memory_pool().release_unused()
    return pa.Table.from_batches(table.to_batches(rows_per_batch), arrow_schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns matching ``schema``."""
    arrow_schema = _prepare_arrow_task(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from _table(columns, arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = _prepare_arrow_task(df, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: _table(func(group), arrow_schema), schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each cogroup. The caller must ensure that group sizes are bounded."""
    arrow_schema = _prepare_arrow_task(left_df, schema)
    cogrouped = left_df.groupBy(key).cogroup(right_df.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left, right: _table(func(left, right), arrow_schema), schema
    )


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``BATCH_BYTES`` of ``text``, never splitting a text."""
    for batch in batches:
        text_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in chunk_slices(text_sizes, BATCH_BYTES):
            yield batch[row_slice]


def prepare_passthrough_columns(
    documents: DataFrame, keep: Sequence[str], schema: str
) -> tuple[list[Column], list[str], StructType]:
    """Prepare a task that reads ``text`` and outputs the ``keep`` columns followed by ``schema``.

    Returns the input columns, the aliases of the passthrough columns inside the task, and the
    output schema.
    """
    added_schema = StructType.fromDDL(schema)
    columns = columns_except(keep, added_schema.names)
    passthrough_schema = documents.select(*columns).schema.toNullable()
    aliases = [
        name if name == "text" else f"kept_{n}"
        for n, name in enumerate(passthrough_schema.names)
    ]
    input_columns = [
        column.alias(alias)
        for column, alias in zip(columns, aliases)
        if alias != "text"
    ]
    return (
        [*input_columns, as_utf8_text()],
        aliases,
        StructType([*passthrough_schema, *added_schema]),
    )


def map_texts(
    documents: DataFrame,
    keep: Sequence[str],
    start: Callable[[], TextKernel],
    schema: str,
) -> DataFrame:
    """Compute the ``schema`` columns for every text, passing through the ``keep`` columns.

    ``start`` is a factory that each task calls once to create its kernel. The kernel receives
    batches of texts with nulls replaced by empty strings.
    """
    input_columns, aliases, output_schema = prepare_passthrough_columns(
        documents, keep, schema
    )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        kernel = None
        for batch in split_text_batches(batches):
            kernel = kernel or start()
            yield [
                *(batch[alias] for alias in aliases),
                *kernel(batch["text"].fill_null("")),
            ]

    return map_batches(
        documents.select(*input_columns), process_partition, output_schema
    )
