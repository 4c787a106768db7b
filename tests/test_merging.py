"""Upserts into partitioned tables shuffle only the affected rows."""

from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import asc, col, least, length, lit, sha2

from reeltally.operators import sieve
from reeltally.operators.skew import DEFAULT_SKEW_THRESHOLD_ROWS
from reeltally.session import materialize
from reeltally.sources.partitioned import PartitionedTable
from tests.comparison import (
    assert_same_rows,
    sort_rows,
    collect_sorted_rows,
    count_shuffled_rows,
)
from tests.tables import april_date, list_data_files, create_df

DAY = date(2026, 4, 1)
NOTES_SCHEMA = {"id": "bigint", "day": "date", "note": "string"}
MERGE_KEY = ["id", "day"]
STORED_ROW_COUNT = 100_000


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(spark, str(tmp_path), NOTES_SCHEMA, "day")


@pytest.fixture
def notes(spark):
    note = sha2(col("id").cast("string"), 512)
    return materialize(
        spark.range(STORED_ROW_COUNT).withColumns({"day": lit(DAY), "note": note}),
        "notes",
    )


def test_initial_load_shuffles_once_and_upsert_shuffles_only_changed_keys(
    spark, table, notes
):
    assert (
        count_shuffled_rows(spark, lambda: table.upsert(notes, MERGE_KEY))
        < 1.1 * STORED_ROW_COUNT
    )
    updates_df = create_df(
        spark, [(7, DAY, "new"), (None, DAY, "new")], **NOTES_SCHEMA | {"id": "int"}
    )
    assert count_shuffled_rows(spark, lambda: table.upsert(updates_df, MERGE_KEY)) < 100
    assert table.read().count() == STORED_ROW_COUNT + 1
    assert_same_rows(table.read().exceptAll(notes), updates_df)


def test_upsert_interrupted_before_publishing_is_recovered(
    spark, table, notes, stop_at
):
    table.upsert(notes, MERGE_KEY)
    with stop_at(PartitionedTable, "_overwrite"):
        table.upsert(create_df(spark, [(7, DAY, "new")], **NOTES_SCHEMA), MERGE_KEY)
    assert table.read().count() == STORED_ROW_COUNT
    assert_same_rows(table.read().exceptAll(notes), [(7, DAY, "new")])


def test_upsert_compacts_small_files(spark, table, notes):
    table.upsert(notes.limit(0), MERGE_KEY)
    notes.repartition(40).write.partitionBy("day").mode("append").parquet(table.path)
    table.upsert(create_df(spark, [(7, DAY, "new")], **NOTES_SCHEMA), MERGE_KEY)
    assert len(list_data_files(table.path)) == 1
    assert table.read().count() == STORED_ROW_COUNT


def test_initial_load_deduplicates_skewed_key_before_shuffle(spark, table):
    skewed_df = spark.range(3 * DEFAULT_SKEW_THRESHOLD_ROWS).withColumn(
        "note", col("id").cast("string")
    )
    key_columns = {"id": least("id", lit(1)), "day": lit(DAY)}
    skewed_df = materialize(skewed_df.withColumns(key_columns), "copies")
    assert (
        count_shuffled_rows(
            spark, lambda: table.upsert(skewed_df, MERGE_KEY, [asc("note")])
        )
        < 1000
    )
    assert_same_rows(table.read(), [(0, DAY, "0"), (1, DAY, "1")])


def test_batched_upsert_matches_sequential_upserts_after_each_batch(
    spark, table, monkeypatch
):
    choice = Random(0).choice
    ids = [None, *range(5)]
    days = [None, DAY, april_date(2)]
    # Notes of equal length tie in the sort order; the letter identifies the source batch.
    batches = [
        [
            (choice(ids), choice(days), choice([None, "", letter, letter * 2]))
            for _ in range(15)
        ]
        for letter in "abcd"
    ]
    rows_by_key, expected = {}, []
    for batch in batches:
        for row in batch:
            candidates = (row, rows_by_key.get(row[:2], row))
            rows_by_key[row[:2]] = max(
                candidates, key=lambda r: -1 if r[2] is None else len(r[2])
            )
        expected.append(sort_rows(rows_by_key.values()))

    order_by = [length("note").desc_nulls_last()]
    original_overwrite = table._overwrite
    states = []

    def overwrite_and_record_state(*args):
        original_overwrite(*args)
        states.append(
            collect_sorted_rows(spark.read.parquet(table.path).select(*NOTES_SCHEMA))
        )

    monkeypatch.setattr(table, "_overwrite", overwrite_and_record_state)
    table.upsert(create_df(spark, batches[0], **NOTES_SCHEMA), MERGE_KEY, order_by)
    updates_df = create_df(
        spark,
        [(*row, n) for n in (3, 1, 2) for row in batches[n]],
        **NOTES_SCHEMA,
        turn="int",
    )
    table.upsert_in_turns(updates_df, MERGE_KEY, order_by, col("turn"))
    table.upsert_in_turns(updates_df.limit(0), MERGE_KEY, order_by, col("turn"))
    assert states == expected


def test_batched_upsert_deduplicates_skewed_key_before_shuffle(spark, table):
    columns = {
        "note": col("id").cast("string"),
        "id": lit(1).cast("bigint"),
        "day": lit(DAY),
    }
    skewed_df = materialize(
        spark.range(3 * DEFAULT_SKEW_THRESHOLD_ROWS).withColumns(columns), "copies"
    )
    order_by, batch_id = [asc("note")], lit(1)
    assert (
        count_shuffled_rows(
            spark,
            lambda: table.upsert_in_turns(skewed_df, MERGE_KEY, order_by, batch_id),
        )
        < 1000
    )
    assert_same_rows(table.read(), [(1, DAY, "0")])


def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "_WORDS", 2)
    df = spark.range(1000)
    bloom_filter = sieve.KeyBloomFilter(spark.range(50), ["id"])
    assert_same_rows(bloom_filter.candidates(df).union(bloom_filter.others(df)), df)
    assert bloom_filter.candidates(df).count() > 50
    assert bloom_filter.others(df).filter("id < 50").isEmpty()
