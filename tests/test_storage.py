"""Test the warehouse, partitioned tables, database and scratch space, including write failures."""

import shutil
import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error

from reeltally.errors import SchemaError
from reeltally.schemas import SOURCE_SCHEMAS
from reeltally.session import materialize, new_scratch_path, scratch_scope
from reeltally.sources.folders import ProgressStore
from reeltally.sources.partitioned import PartitionedTable
from reeltally.sources.tables import SourceTables
from reeltally.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows
from tests.tables import list_data_files, create_df

DAY_1, DAY_2 = date(2026, 4, 1), date(2026, 4, 2)
DAILY_SCHEMA = {"key": "string", "day": "date", "amount": "int"}


def inject_write_failure(df):
    """Return a DataFrame that can be counted but raises an error when written."""
    return df.withColumn("revenue", raise_error(lit("made-up fault")).cast("double"))


@pytest.fixture
def sales(spark, odd_dir):
    return SourceTables(spark, odd_dir).read("tiktok_sales")


@pytest.fixture(params=["warehouse", "database"])
def store(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def daily(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "daily"), DAILY_SCHEMA, "day")
    rows = [("a", DAY_1, 1), ("b", DAY_1, 2), ("a", DAY_2, 3), (None, None, 4)]
    table.replace_partitions(
        create_df(spark, rows, **DAILY_SCHEMA), progress={"step": 0}
    )
    return table


def test_replace_table_does_not_overwrite_managed_table_with_same_name(
    spark, warehouse, sales
):
    spark.range(3).write.saveAsTable(warehouse.sql_name("theirs"))
    with pytest.raises(SchemaError, match="does not belong"):
        warehouse.replace_table("theirs", sales)
    assert spark.table(warehouse.sql_name("theirs")).count() == 3


def test_existing_reader_keeps_old_version_after_replace_table(warehouse, sales):
    warehouse.replace_table("sales", sales)
    original_df, (original_file,) = warehouse.read("sales"), list_data_files(
        warehouse.location
    )
    warehouse.replace_table("sales", sales.select("revenue").limit(1))
    assert warehouse.read("sales").columns == ["revenue"]
    assert_same_rows(original_df, sales)
    assert warehouse.superseded_folders("sales") == [f"file:{original_file.parent}"]


def test_upsert_rewrites_only_affected_partitions(spark, daily):
    unaffected_files = list_data_files(f"{daily.path}/day={DAY_2}")
    updates = [("a", DAY_1, 7), ("c", DAY_1, 8), (None, None, 9)]
    daily.upsert(create_df(spark, updates, **DAILY_SCHEMA), ["key", "day"])
    assert_same_rows(daily.read(), [*updates, ("b", DAY_1, 2), ("a", DAY_2, 3)])
    assert unaffected_files and unaffected_files <= list_data_files(daily.path)
    assert daily.progress() == {"step": 0}


def test_upsert_removes_moved_key_from_old_partition(spark, daily):
    unaffected_files = list_data_files(f"{daily.path}/day={DAY_1}")
    daily.upsert(create_df(spark, [(None, DAY_2, 9)], **DAILY_SCHEMA), ["key"])
    assert_same_rows(daily.read([None, DAY_2]), [("a", DAY_2, 3), (None, DAY_2, 9)])
    assert unaffected_files and unaffected_files <= list_data_files(daily.path)


def test_replacing_partition_with_no_rows_clears_it(spark, daily):
    daily.replace_partitions(
        create_df(spark, [], **DAILY_SCHEMA), [DAY_1, None, date(2030, 1, 1)]
    )
    assert_same_rows(daily.read(), [("a", DAY_2, 3)])


def test_write_interrupted_during_partition_swap_is_recovered(daily, stop_at):
    doubled_df = daily.read([DAY_1]).withColumn("amount", col("amount") * 2)
    with stop_at(PartitionedTable, "_overwrite"):
        daily.replace_partitions(doubled_df, progress={"step": 1})
    shutil.rmtree(f"{daily.path}/day={DAY_1}")
    assert daily.progress() == {"step": 1}
    assert_same_rows(daily.read([DAY_1]), [("a", DAY_1, 2), ("b", DAY_1, 4)])


def test_progress_store_returns_latest_state(spark, tmp_path):
    progress_store = ProgressStore(spark, str(tmp_path))
    assert progress_store.read() == {}
    for number in range(18):
        progress_store.update(number=number)
        assert progress_store.read() == {"number": number}


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_paths(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    unscoped_df = materialize(spark.range(3), "outside")
    with scratch_scope(spark):
        scoped_path = new_scratch_path(spark, "inside")
        spark.range(3).write.parquet(scoped_path)
    assert scoped_path.startswith(checkpoint_dir) and not Path(scoped_path).exists()
    assert unscoped_df.count() == 3
