"""Parquet tables that are updated incrementally by overwriting partitions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, desc_nulls_last, expr, lit

from reeltally.operators.dedup import (
    keep_first_per_group,
    keep_first_range_partitioned,
    keep_first_as_of_batch,
    dedup_skewed_groups,
)
from reeltally.operators.joins import join_null_safe
from reeltally.operators.projections import create_empty_df, typed_projection
from reeltally.operators.sieve import KeyBloomFilter
from reeltally.operators.unions import union_all
from reeltally.schemas import ColumnTypes, to_ddl
from reeltally.session import override_conf
from reeltally.sources.folders import ProgressStore, StorageDirectory, TempDirectory

Progress = Mapping[str, Any]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_READY, _APPLIED = "_READY", "_APPLIED"
# In a multi-batch change, each row is valid for the batch range [_since, _until).
_SINCE, _UNTIL = "_since", "_until"
_VALIDITY_COLUMNS = {_SINCE: "bigint", _UNTIL: "bigint"}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
# Each copy task sorts its rows by partition. This split size keeps the sort in memory.
_COPY_SPLIT_SIZE_CONF = ("spark.sql.files.maxPartitionBytes", "16m")
_SMALL_FILE_BYTES = 8 << 20
_SMALL_FILES_PER_PARTITION = 8


def collect_distinct_values(df: DataFrame, column: Column | str) -> set[Any]:
    """Collect the distinct values of a low-cardinality column, such as a date or snapshot ID."""
    return {value for (value,) in df.select(column).distinct().collect()}


def is_in_values(column: str, values: Collection[Any]) -> Column:
    """Build a null-safe ``IN`` predicate for a small set of dates or integers."""
    literals = ", ".join(
        f"{value:d}" if isinstance(value, int) else f"DATE'{value.isoformat()}'"
        for value in values
        if value is not None
    )
    predicate = expr(f"{column} IN ({literals})") if literals else lit(False)
    return predicate | col(column).isNull() if None in values else predicate


def _overwrite_partitions(
    df: DataFrame,
    partition_by: Sequence[str],
    path: str,
    compression: str | None = None,
) -> None:
    writer = df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(path, compression=compression)


def _overwrite_rebalanced(
    df: DataFrame,
    partition_by: Sequence[str],
    path: str,
    compression: str | None = None,
) -> None:
    # Rebalancing writes one file per small partition and splits large partitions across tasks.
    # File creation has a fixed cost regardless of size, so even a small change uses all cores.
    with override_conf(df.sparkSession, _MIN_PARTITION_SIZE_KEY, "1k"):
        rebalanced_df = df.hint("rebalance", partition_by[0])
        _overwrite_partitions(rebalanced_df, partition_by, path, compression)


def _should_compact(files: Collection[str], total_bytes: int) -> bool:
    """Return whether the files are small enough to be worth compacting with a shuffle."""
    num_partitions = len({file.rpartition("/")[0] for file in files})
    max_files = (
        _SMALL_FILES_PER_PARTITION * num_partitions + total_bytes // _SMALL_FILE_BYTES
    )
    return total_bytes < _SMALL_FILE_BYTES or len(files) > max_files


def _partition_dir_name(column: str, value: Any) -> str:
    return f"{column}={_NULL_PARTITION if value is None else value}"


def _read_partitions(
    table_dir: StorageDirectory,
    schema: ColumnTypes,
    partition_by: str,
    values: Collection[Any] | None,
) -> DataFrame:
    """Read the given partitions, or all if ``values`` is None, listing only their files."""
    spark = table_dir.spark
    partition_dirs = {
        name for name in table_dir.names() if name.startswith(f"{partition_by}=")
    }
    if values is not None:
        partition_dirs &= {_partition_dir_name(partition_by, value) for value in values}
    if not partition_dirs:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(to_ddl(schema)).option("basePath", table_dir.path)
    with override_conf(
        spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
    ):
        df = reader.parquet(
            *[f"{table_dir.path}/{name}" for name in sorted(partition_dirs)]
        )
    return df.select(*schema)


class BatchLog:
    """A Parquet log of a job's side output, partitioned by batch and written without a shuffle."""

    def __init__(self, spark: SparkSession, location: str, schema: ColumnTypes):
        self._folder = StorageDirectory(spark, location)
        self._columns = {**schema, "batch": "bigint"}

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch, overwriting any incomplete earlier attempt."""
        batch_df = df.withColumn("batch", lit(batch_id)).select(*self._columns)
        _overwrite_partitions(batch_df, ["batch"], self._folder.path)

    def read(self) -> DataFrame:
        """Read all batches."""
        return _read_partitions(self._folder, self._columns, "batch", None).drop(
            "batch"
        )


class DailyInputLog:
    """An append-only log of a job's inputs, partitioned by ``log_date`` and then ``batch``."""

    def __init__(self, spark: SparkSession, location: str, schema: ColumnTypes):
        self._folder = StorageDirectory(spark, location)
        self._columns = {**schema, "batch": "bigint"}

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch. Retrying with the same rows and batch ID is idempotent."""
        batch_df = df.withColumn("batch", lit(batch_id)).select(*self._columns)
        _overwrite_rebalanced(batch_df, ["log_date", "batch"], self._folder.path)

    def read(self, dates: Collection[Any] | None = None) -> DataFrame:
        """Read the given dates, or all by default, including the ``batch`` column."""
        return _read_partitions(self._folder, self._columns, "log_date", dates)


class PartitionedTable:
    """A table under ``location/rows``, partitioned by day, week, month or snapshot.

    Writes use Spark's dynamic partition overwrite, which can lose a partition if the job fails
    while swapping directories. New data is therefore staged first, and any staged but unapplied
    change is replayed before the table is used again. Only one writer is supported at a time;
    readers can load ``location/rows`` as plain Parquet.

    A change can include job progress, which is committed atomically with the data. A job that
    checks this progress therefore applies each input exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: ColumnTypes,
        partition_by: str,
        compression: str | None = None,
    ):
        self.spark = spark
        self.columns = schema
        self.partition_by = partition_by
        self._compression = compression
        self._rows = StorageDirectory(spark, f"{location}/rows")
        self._staging = StorageDirectory(spark, f"{location}/staged")
        self._progress = ProgressStore(spark, f"{location}/progress")
        self.path = self._rows.path

    def exists(self) -> bool:
        """Return whether the table's initial write has completed."""
        return self._progress.is_set()

    def progress(self) -> Progress:
        """Return the most recently committed job progress."""
        self._finish_staged_changes()
        return self._progress.read()

    def read(self, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read the given partitions, or all by default, listing only their files."""
        self._finish_staged_changes()
        partitions_to_read = partitions if self.exists() else ()
        return _read_partitions(
            self._rows, self.columns, self.partition_by, partitions_to_read
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Any] = (),
        progress: Progress | None = None,
        kept: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving all others untouched.

        Any of ``partitions`` that receive no rows are truncated. ``df`` may read from this table.
        ``kept`` holds existing rows to retain, which are copied without a shuffle. This adds one
        file per partition on each write, until there are enough to trigger compaction.
        """
        if not self.exists():
            self._create(df, progress)
            return
        self._finish_staged_changes()
        staging_dir = TempDirectory(self._staging)
        validity_columns = [name for name in _VALIDITY_COLUMNS if name in df.columns]
        clustered = self._stage(
            staging_dir, df.select(*self.columns, *validity_columns), kept
        )
        partitions_to_truncate = set(partitions)
        if partitions_to_truncate:
            partitions_to_truncate -= collect_distinct_values(
                self._staged_rows(staging_dir), self.partition_by
            )
        manifest = {
            "emptied": list(partitions_to_truncate),
            "progress": progress,
            "clustered": clustered,
        }
        staging_dir.write_note(_READY, manifest | {"in_turns": bool(validity_columns)})
        self._apply(staging_dir)
        staging_dir.remove()

    def touched_by(self, updates_df: DataFrame, key_columns: Sequence[str]) -> set[Any]:
        """Return the partitions that the updates fall in or that currently contain their keys."""
        partitions_df = updates_df.select(self.partition_by)
        if self.partition_by not in key_columns:
            existing_df = self.read().select(*key_columns, self.partition_by).distinct()
            matched_df = join_null_safe(
                existing_df,
                updates_df.select(*key_columns).distinct(),
                key_columns,
                "left_semi",
            )
            partitions_df = partitions_df.union(matched_df.select(self.partition_by))
        return collect_distinct_values(partitions_df, self.partition_by)

    def merge(
        self,
        updates_df: DataFrame,
        key_columns: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        progress: Progress | None = None,
    ) -> None:
        """Merge updates into the affected partitions. ``updates_df`` is evaluated several times.

        ``merge_fn`` receives the union of the updates and the existing rows that may match them,
        and returns one row per key. It must leave an existing row unchanged if no other row shares
        its key.
        """
        affected_partitions = (
            self.touched_by(updates_df, key_columns) if self.exists() else ()
        )
        bloom_filter = KeyBloomFilter(
            typed_projection(
                updates_df, {name: self.columns[name] for name in key_columns}
            ),
            key_columns,
        )
        existing_df = self.read(affected_partitions)
        combined_df = union_all([bloom_filter.candidates(existing_df), updates_df])
        truncation_candidates = (
            () if self.partition_by in key_columns else affected_partitions
        )
        self.replace_partitions(
            merge_fn(combined_df),
            truncation_candidates,
            progress,
            kept=bloom_filter.others(existing_df),
        )

    def upsert(
        self,
        updates_df: DataFrame,
        key_columns: Sequence[str],
        order_by: Sequence[Column] = (),
    ) -> None:
        """Insert new keys and update existing ones, rewriting only the affected partitions.

        The first row per key by ``order_by`` is kept, with ties going to the incoming row.
        ``updates_df`` is evaluated several times.
        """
        incoming_df = updates_df.select(*self.columns, lit(True).alias("_incoming"))
        sort_order = [*order_by, desc_nulls_last("_incoming")]
        if self.exists() or self.partition_by not in key_columns:
            self.merge(
                incoming_df,
                key_columns,
                lambda df: keep_first_per_group(df, key_columns, sort_order),
            )
        else:
            range_columns = list(dict.fromkeys([self.partition_by, *key_columns]))
            self._create(
                keep_first_range_partitioned(incoming_df, range_columns, sort_order),
                clustered=True,
            )

    def upsert_in_turns(
        self,
        updates_df: DataFrame,
        key_columns: Sequence[str],
        order_by: Sequence[Column],
        batch_id: Column,
    ) -> None:
        """Upsert updates in ascending order of ``batch_id``, which must be positive.

        The table goes through the same states as with one ``upsert`` per batch, but its rows are
        read and staged only once. Each batch rewrites the partitions that it changes.
        """
        if self.partition_by not in key_columns:
            raise ValueError(f"the key must include {self.partition_by}")
        if not self.exists():
            self._create(create_empty_df(self.spark, self.columns))
        incoming_df = updates_df.select(
            *self.columns, batch_id.cast("bigint").alias(_SINCE)
        )
        sort_order = [*order_by, desc(_SINCE)]

        def resolve_row_versions(df: DataFrame) -> DataFrame:
            return keep_first_as_of_batch(
                df.fillna({_SINCE: 0}), key_columns, sort_order, _SINCE, _UNTIL
            )

        self.merge(
            dedup_skewed_groups(incoming_df, [*key_columns, _SINCE], sort_order),
            key_columns,
            resolve_row_versions,
        )

    def _create(
        self, df: DataFrame, progress: Progress | None = None, clustered: bool = False
    ) -> None:
        self._overwrite(df.select(*self.columns), clustered)
        self._progress.update(**(progress or {}))

    def _stage(
        self, staging_dir: StorageDirectory, df: DataFrame, kept: DataFrame | None
    ) -> bool:
        """Write rows to staging and return whether they can be published without a shuffle."""
        if kept is None:
            df.write.parquet(staging_dir.path, compression=self._compression)
            return False
        combined_df = union_all(
            [kept.select(*self.columns), df.hint("rebalance", self.partition_by)]
        )
        with override_conf(self.spark, *_COPY_SPLIT_SIZE_CONF):
            combined_df.write.parquet(staging_dir.path, compression=self._compression)
        return not _should_compact(kept.inputFiles(), staging_dir.size())

    def _staged_rows(self, staging_dir: StorageDirectory) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.columns)).parquet(staging_dir.path)

    def _overwrite(self, df: DataFrame, clustered: bool) -> None:
        """Publish rows. ``clustered`` means that each partition already spans only a few tasks."""
        if clustered:
            with override_conf(self.spark, *_COPY_SPLIT_SIZE_CONF):
                _overwrite_partitions(
                    df, [self.partition_by], self.path, self._compression
                )
        else:
            _overwrite_rebalanced(df, [self.partition_by], self.path, self._compression)

    def _overwrite_in_turns(
        self, staging_dir: StorageDirectory, clustered: bool
    ) -> None:
        staged_df = self.spark.read.schema(
            to_ddl({**self.columns, **_VALIDITY_COLUMNS})
        ).parquet(staging_dir.path)
        valid_from = col(_SINCE)
        valid_to = col(_UNTIL)
        batch_partitions_df = (
            staged_df.filter(valid_from > 0)
            .select(valid_from, self.partition_by)
            .distinct()
        )
        partitions_by_batch = defaultdict(list)
        last_batch_by_partition = {}
        for batch_id, partition in sorted(
            batch_partitions_df.collect(), key=lambda row: row[_SINCE]
        ):
            partitions_by_batch[batch_id].append(partition)
            last_batch_by_partition[partition] = batch_id
        for batch_id, partitions in partitions_by_batch.items():
            is_current = (valid_from.isNull() | (valid_from <= batch_id)) & (
                valid_to.isNull() | (valid_to > batch_id)
            )
            current_df = staged_df.filter(
                is_in_values(self.partition_by, partitions) & is_current
            )
            # Skip compaction for files that later batches will overwrite.
            self._overwrite(
                current_df.drop(*_VALIDITY_COLUMNS),
                clustered or batch_id not in last_batch_by_partition.values(),
            )

    def _apply(self, staging_dir: StorageDirectory) -> None:
        manifest = staging_dir.read_note(_READY)
        if manifest.get("in_turns"):
            self._overwrite_in_turns(staging_dir, manifest["clustered"])
        else:
            self._overwrite(
                self._staged_rows(staging_dir), manifest.get("clustered", False)
            )
        for value in manifest["emptied"]:
            partition_dir = _partition_dir_name(self.partition_by, value)
            if self._rows.holds(partition_dir):
                empty_df = create_empty_df(self.spark, self.columns).drop(
                    self.partition_by
                )
                empty_df.write.mode("overwrite").parquet(f"{self.path}/{partition_dir}")
        if manifest["progress"] is not None:
            self._progress.update(**manifest["progress"])
        staging_dir.write_note(_APPLIED, {})

    def _finish_staged_changes(self) -> None:
        for name in self._staging.names():
            staging_dir = self._staging.child(name)
            if staging_dir.holds(_READY) and not staging_dir.holds(_APPLIED):
                self._apply(staging_dir)
