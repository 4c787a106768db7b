"""Source tables stored under one directory, each as a file or directory named ``NAME.parquet``."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reeltally import schemas
from reeltally.config import DEFAULTS, Settings
from reeltally.errors import SchemaError
from reeltally.operators.projections import typed_projection
from reeltally.operators.unions import union_platform_sales
from reeltally.rules import ChannelRules
from reeltally.sources.folders import ProgressStore, StorageDirectory

SETTINGS_FILE = "settings.json"

# External tools write these tables, so their columns are validated and cast on read.
WAREHOUSE_SOURCES = (
    "video_snapshots",
    "tiktok_sales",
    "instagram_sales",
    "channel_targets",
)
_OVERWRITABLE_TABLES = ("target_responses",)


def require_columns(df: DataFrame, table_name: str, columns: Iterable[str]) -> None:
    """Raise ``SchemaError`` if any of the required columns are missing."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise SchemaError(f"{table_name} lacks the columns {', '.join(missing)}")


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Cast a source table to its declared schema. Strings that cannot be cast raise an error."""
    schema = schemas.SOURCE_SCHEMAS[table_name]
    if df.dtypes == list(schema.items()):
        return df
    require_columns(df, table_name, schema)
    return typed_projection(df, schema)


class SourceTables:
    """Batch and streaming reader for the source tables in a directory.

    Each micro-batch processes all available files, or at most ``files_per_batch`` if set.
    """

    def __init__(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ):
        self.spark = spark
        self.files_per_batch = files_per_batch
        self.folder = folder.rstrip("/")

    def path(self, table_name: str) -> str:
        """Return the table's current path."""
        latest_load = (
            self._loads(table_name).read() if table_name in _OVERWRITABLE_TABLES else {}
        )
        return f"{self.folder}/" + latest_load.get("folder", f"{table_name}.parquet")

    def absolute_path(self, table_name: str) -> str:
        """Return the table's fully qualified path, which is the same in every session."""
        return StorageDirectory(self.spark, self.path(table_name)).absolute_path()

    def replace(self, table_name: str, df: DataFrame) -> None:
        """Write a table to a new directory and switch to it once the write completes."""
        if table_name not in _OVERWRITABLE_TABLES:
            raise ValueError(
                f"{table_name} is followed by streams or views and must stay where it is"
            )
        load_dir = f"{table_name}.loads/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.folder}/{load_dir}")
        self._loads(table_name).update(folder=load_dir)

    def has_table(self, table_name: str) -> bool:
        """Return whether the table exists."""
        return StorageDirectory(self.spark, self.path(table_name)).exists()

    def read(self, table_name: str) -> DataFrame:
        """Read a table's current contents as a batch DataFrame."""
        if table_name in WAREHOUSE_SOURCES:
            return conform_to_schema(
                self.spark.read.parquet(self.path(table_name)), table_name
            )
        return self.spark.read.schema(
            schemas.to_ddl(schemas.SOURCE_SCHEMAS[table_name])
        ).parquet(self.path(table_name))

    def orders(self) -> DataFrame:
        """Union both sales tables, setting ``platform`` according to the source table."""
        return union_platform_sales(
            self.read("tiktok_sales"), self.read("instagram_sales")
        )

    def responses(self, table_name: str = "feed_responses") -> DataFrame:
        """Read landed responses, repartitioning if needed so that parsing uses all cores."""
        responses_df = self.read(table_name)
        return self._spread(responses_df, stored=responses_df)

    def response_stream(self) -> DataFrame:
        """Stream the landed order feed responses, repartitioned as in ``responses``."""
        return self._spread(
            self.stream("feed_responses"), stored=self.read("feed_responses")
        )

    def stream(self, table_name: str) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        reader = self.spark.readStream.schema(
            schemas.to_ddl(schemas.SOURCE_SCHEMAS[table_name])
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # A file stream requires a directory or a glob. This glob also matches a single file.
        escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.folder)
        return reader.parquet(f"{escaped_dir}/{{{table_name}.parquet}}")

    @cached_property
    def rules(self) -> ChannelRules:
        """The channel rules loaded from the ``channel_rules`` table."""
        return ChannelRules(self.read("channel_rules"))

    @cached_property
    def settings(self) -> Settings:
        """The business settings, with whatever the folder's ``settings.json`` changes."""
        source_dir = StorageDirectory(self.spark, self.folder)
        if not source_dir.holds(SETTINGS_FILE):
            return DEFAULTS
        return Settings.from_mapping(source_dir.read_note(SETTINGS_FILE))

    def _loads(self, table_name: str) -> ProgressStore:
        return ProgressStore(self.spark, f"{self.folder}/{table_name}.loads/_current")

    def _spread(self, responses_df: DataFrame, stored: DataFrame) -> DataFrame:
        """Repartition responses only if their table has fewer file splits than there are cores.

        Response bodies compress so well that a single split can hold a lot of parsing work.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        if stored.rdd.getNumPartitions() >= num_cores:
            return responses_df
        return responses_df.repartition(num_cores, "response_id")
