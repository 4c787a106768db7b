"""Base class and helpers for streaming jobs: storage location, checkpointing and execution."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from reeltally.schemas import ColumnTypes
from reeltally.session import materialize, scratch_scope, apply_sql_defaults
from reeltally.sources.partitioned import PartitionedTable
from reeltally.sources.tables import SourceTables

BatchWriter = Callable[[DataFrame, int], None]


def batch_timestamp() -> Column:
    """Return the micro-batch start time. Spark checkpoints it, so it is stable across replays."""
    return current_timestamp()


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, with ``aggregates`` computed over the batch in which it first appears.

    Unlike streaming ``dropDuplicates``, this pre-aggregates duplicates before the shuffle, so a hot
    key does not overload a single task.
    """
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    agg_df = (
        stream_df.withColumn("_batch_time", batch_timestamp())
        .groupBy(*keys)
        .agg(is_new, *aggregates)
    )
    return agg_df.filter("_is_new").drop("_is_new")


def has_batch(table: PartitionedTable, batch_id: int) -> bool:
    """Return whether a batch is already committed to the table, as when Spark replays it on restart."""
    return table.progress().get("batch", -1) >= batch_id


class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoint under one location.

    Without a trigger ``interval``, such as ``"5 minutes"``, it processes all available data and
    stops. When restarted with the same location, it resumes from its checkpoint.
    """

    def __init__(self, spark: SparkSession, location: str, interval: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    @abstractmethod
    def start(self, tables: SourceTables) -> StreamingQuery:
        """Start streaming files as they arrive in the source tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def _open(
        self, name: str, schema: ColumnTypes, partition_by: str
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.location}/{name}", schema, partition_by
        )

    def _run(self, stream_df: DataFrame, write_batch: BatchWriter) -> StreamingQuery:
        """Pass each batch and its ID to ``write_batch``. Every action on a batch rereads its files."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with apply_sql_defaults(self.spark), scratch_scope(self.spark):
                write_batch(batch_df, batch_id)

        # A streaming query keeps the configuration it starts with, including the state store provider.
        with apply_sql_defaults(stream_df.sparkSession):
            return (
                stream_df.writeStream.outputMode("update")
                .foreachBatch(process_batch)
                .option("checkpointLocation", f"{self.location}/_checkpoint")
                .trigger(**self._trigger)
                .start()
            )

    def _run_once_per_batch(
        self, stream_df: DataFrame, write_batch: BatchWriter
    ) -> StreamingQuery:
        """Like ``_run``, but materialize each batch so stateful or expensive steps run only once."""

        def materialize_and_write(batch_df: DataFrame, batch_id: int) -> None:
            write_batch(materialize(batch_df, "batch", self.spark), batch_id)

        return self._run(stream_df, materialize_and_write)

    def _upsert_into(
        self, table: PartitionedTable, updates_df: DataFrame, keys: Sequence[str]
    ) -> StreamingQuery:
        """Upsert the output of a streaming aggregation into a table, keeping the latest row per key."""
        return self._run_once_per_batch(
            updates_df, lambda batch_df, _: table.upsert(batch_df, keys)
        )
