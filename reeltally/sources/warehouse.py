"""Published tables and views, queryable by name in Spark SQL.

Overwriting a Parquet table in place deletes its data before the new rows are written. Instead, each
load writes to a new directory and updates the catalog table's location once the write completes. A
failed write therefore leaves the existing data readable, and running queries keep their files.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from reeltally.errors import SchemaError
from reeltally.operators.projections import create_empty_df, typed_projection
from reeltally.schemas import ColumnTypes, ColumnDefaults, quote_identifier
from reeltally.session import new_scratch_path
from reeltally.sources.folders import ProgressStore, StorageDirectory

log = logging.getLogger(__name__)

TABLE = "table"
VIEW = "view"
LINK_PREFIX = "source_"

# Spark's metadata keys for a column's default value: for new rows, and for files that lack the column.
_COLUMN_DEFAULT_KEYS = ("CURRENT_DEFAULT", "EXISTS_DEFAULT")


class Warehouse:
    """A catalog database of Parquet tables under one location. Supports one writer at a time.

    Each table's current directory and schema are stored alongside its data, so a session without a
    shared metastore can discover the tables from the location alone.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = StorageDirectory(spark, location).absolute_path()
        digest = hashlib.sha256(self.location.encode()).hexdigest()[:12]
        self.database = database or f"reeltally_{digest}"
        self._registered: dict[str, dict] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.database)} LOCATION :location",
            {"location": self.location},
        )

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space, for runs that must not modify real data."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def sql_name(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{quote_identifier(self.database)}.{quote_identifier(name)}"

    def kind(self, name: str) -> str:
        """Return the type of a published relation: ``table`` or ``view``."""
        return TABLE if self.has_table(name) or name.startswith(LINK_PREFIX) else VIEW

    def has_view(self, name: str) -> bool:
        """Return whether the view exists in the catalog."""
        return self.kind(name) == VIEW and self.spark.catalog.tableExists(
            self.sql_name(name)
        )

    def has_table(self, name: str) -> bool:
        """Return whether the table has been published."""
        return bool(self._current(name).read())

    def table_names(self) -> list[str]:
        """List the published tables."""
        return [
            name
            for name in StorageDirectory(self.spark, self.location).names()
            if self.has_table(name)
        ]

    def read(self, name: str) -> DataFrame:
        """Read the currently published version of a table or view."""
        if self.has_view(name):
            self.refresh()
        elif not name.startswith(LINK_PREFIX):
            self._register(name)
        return self.spark.table(self.sql_name(name))

    def refresh(self) -> None:
        """Refresh every table in this session, since Spark caches file listings."""
        for name in self.table_names():
            self._register(name)
        for table in self.spark.sql(
            f"SHOW TABLES IN {quote_identifier(self.database)}"
        ).collect():
            if table.tableName in self._registered or table.tableName.startswith(
                LINK_PREFIX
            ):
                self.spark.catalog.refreshTable(self.sql_name(table.tableName))

    @contextmanager
    def as_current_database(self) -> Iterator[None]:
        """Temporarily make this the current database, so SQL can use unqualified table and view names."""
        self.refresh()
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.database)
        try:
            yield
        finally:
            catalog.setCurrentDatabase(previous_database)

    def replace_table(self, name: str, df: DataFrame) -> None:
        """Create a table, or replace its data and schema."""
        self._load(name, df, df.schema)

    def replace_rows(
        self, name: str, df: DataFrame, row_count: int | None = None
    ) -> bool:
        """Overwrite a table's rows, keeping its schema, and return whether they were overwritten.

        Columns are matched by name, and missing ones take their defaults. An empty input leaves the
        table unchanged. Pass ``row_count``, if known, to avoid an extra scan of the input.
        """
        schema = self.read(name).schema
        unknown_columns = [
            column for column in df.columns if column not in schema.names
        ]
        if unknown_columns:
            raise SchemaError(f"{name} has no columns {', '.join(unknown_columns)}")
        if df.isEmpty() if row_count is None else row_count == 0:
            log.warning("%s keeps its old rows: the input is empty", name)
            return False
        defaults = {
            field.name: expr(field.metadata.get("CURRENT_DEFAULT", "NULL"))
            for field in schema
            if field.name not in df.columns
        }
        column_types = {field.name: field.dataType.simpleString() for field in schema}
        self._load(
            name, typed_projection(df.withColumns(defaults), column_types), schema
        )
        return True

    def create_table(
        self, name: str, columns: ColumnTypes, defaults: ColumnDefaults | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        if not self.has_table(name):
            df = create_empty_df(self.spark, columns)
            for column, value in (defaults or {}).items():
                df = df.withMetadata(
                    column, dict.fromkeys(_COLUMN_DEFAULT_KEYS, f"{value:d}")
                )
            self.replace_table(name, df)

    def clone_table_schema(self, source_table: str, name: str) -> None:
        """Create an empty table with the schema and defaults of ``source_table``, if it does not exist."""
        if not self.has_table(name):
            self.replace_table(name, self.read(source_table).limit(0))

    def add_missing_columns(
        self, name: str, columns: ColumnTypes, defaults: ColumnDefaults
    ) -> list[str]:
        """Add missing columns to a table without rewriting data files, and return their names.

        Existing rows, and later inserts that omit a column, get its default value.
        """
        existing_columns = self.read(name).columns
        missing_columns = [
            column for column in columns if column not in existing_columns
        ]
        if missing_columns:
            definitions = ", ".join(
                f"{quote_identifier(column)} {columns[column]}"
                + (f" DEFAULT {defaults[column]:d}" if column in defaults else "")
                for column in missing_columns
            )
            self.spark.sql(
                f"ALTER TABLE {self.sql_name(name)} ADD COLUMNS ({definitions})"
            )
            evolved_schema = self.spark.table(self.sql_name(name)).schema
            self._publish(name, self._registered.pop(name)["folder"], evolved_schema)
        return missing_columns

    def append_rows(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, matching columns by name."""
        df.select(*map(quote_identifier, self.read(name).columns)).write.insertInto(
            self.sql_name(name)
        )

    def link_table(self, name: str, source: str, options: Mapping[str, str]) -> str:
        """Register an external data source as a table and return its catalog name."""
        link_name = LINK_PREFIX + name
        self._drop_external(link_name)
        # Spark only treats a table as external if it has a path, even when its data is in a database.
        options = {"path": f"{self.location}/{link_name}", **options}
        self.spark.catalog.createTable(
            self.sql_name(link_name), source=source, **options
        )
        return link_name

    def create_view(self, name: str, query: str) -> None:
        """Create or replace a persistent view, visible to every session that shares the catalog."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(name)} AS {query}")

    def superseded_folders(self, name: str) -> list[str]:
        """List a table's superseded and abandoned load directories, for a retention job to expire."""
        table_dir = StorageDirectory(self.spark, f"{self.location}/{name}")
        current_folder = self._current(name).read().get("folder")
        load_folders = (
            folder for folder in table_dir.names() if folder.startswith("load-")
        )
        return [
            f"{table_dir.path}/{folder}"
            for folder in load_folders
            if folder != current_folder
        ]

    def bookmark(self, name: str) -> ProgressStore:
        """Open a store for job state kept alongside the tables, such as progress or a small model."""
        return ProgressStore(self.spark, f"{self.location}/_notes/{name}")

    def _current(self, name: str) -> ProgressStore:
        return ProgressStore(self.spark, f"{self.location}/{name}/_current")

    def _load(self, name: str, df: DataFrame, schema: StructType) -> None:
        folder = f"load-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.location}/{name}/{folder}")
        self._publish(name, folder, schema)

    def _publish(self, name: str, folder: str, schema: StructType) -> None:
        self._current(name).update(folder=folder, schema=schema.jsonValue())
        self._register(name)

    def _register(self, name: str) -> None:
        metadata = self._current(name).read()
        if not metadata:
            raise LookupError(f"there is no table {name} in {self.location}")
        if metadata == self._registered.get(name):
            return
        table = self.sql_name(name)
        catalog = self.spark.catalog
        path = f"{self.location}/{name}/{metadata['folder']}"
        schema = StructType.fromJson(metadata["schema"]).toNullable()
        if self._is_listed(name) and self.spark.table(table).schema == schema:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION :path", {"path": path})
        else:
            self._drop_external(name)
            catalog.createTable(table, path=path, source="parquet", schema=schema)
        self._registered[name] = metadata

    def _is_listed(self, name: str) -> bool:
        """Return whether a table exists in the catalog. Raise ``SchemaError`` if it is not external."""
        table = self.sql_name(name)
        catalog = self.spark.catalog
        exists = catalog.tableExists(table)
        if exists and catalog.getTable(table).tableType != "EXTERNAL":
            raise SchemaError(
                f"{table} exists already and does not belong to this warehouse"
            )
        return exists

    def _drop_external(self, name: str) -> None:
        """Drop an external table from the catalog without deleting its files."""
        if self._is_listed(name):
            self.spark.sql(f"DROP TABLE {self.sql_name(name)}")
