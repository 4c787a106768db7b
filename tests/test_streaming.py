"""Streaming tables are correct after multiple micro-batches, mid-batch failures and restarts."""

import pytest

from reeltally.catalog import LIVE_JOBS
from reeltally.sources.tables import SourceTables
from reeltally.sources.warehouse import Warehouse
from reeltally.streaming.refresh import RefreshOnArrival
from tests.comparison import assert_same_rows, run_sql
from tests.tables import (
    append_rows,
    list_data_files,
    make_feed_responses,
    item,
    make_response,
    runs,
    write_tables,
)

STREAMED_TABLES = (
    "video_snapshots",
    "tiktok_sales",
    "instagram_sales",
    "feed_responses",
)


def run_available_now(job_factory, tables, location):
    job = job_factory(tables.spark, str(location))
    job.start(tables).awaitTermination()
    return job


@pytest.mark.parametrize("chosen", [None, "HDFSBackedStateStoreProvider"])
def test_state_store_defaults_to_rocksdb_unless_configured(
    spark, odd_dir, tmp_path, chosen
):
    session = spark.newSession()
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    if chosen:
        session.conf.set(
            conf_key, f"org.apache.spark.sql.execution.streaming.state.{chosen}"
        )
    original_provider = session.conf.get(conf_key)
    run_available_now(
        LIVE_JOBS["daily_revenue"], SourceTables(session, odd_dir), tmp_path
    )
    assert (chosen or "RocksDB") in (tmp_path / "_checkpoint/offsets/0").read_text()
    assert (
        session.conf.get(conf_key) == original_provider
        and "RocksDB" not in original_provider
    )


def test_unreadable_pages_and_records_without_id_are_quarantined(spark, tmp_path):
    pages = [
        make_response(1, 0, [item("a"), item(None, amount=7)]),
        make_response(1, 1, [], status=503),
    ]
    pages.append(make_response(1, 2, [], body="made-up junk"))
    tables = SourceTables(spark, write_tables(tmp_path / "data", feed_responses=pages))
    job = run_available_now(LIVE_JOBS["feed_records"], tables, tmp_path / "live")
    quarantined_df = job.quarantine.read().select("page_state", "body")
    assert_same_rows(
        quarantined_df, [("failed", pages[1]["body"]), ("malformed", "made-up junk")]
    )
    assert_same_rows(
        job.without_id.read().select("item_no", "cells.Revenue"), [(1, "7")]
    )
    assert_same_rows(job.read().select("record_id"), [("a",)])


def test_refresh_uses_latest_loadable_snapshot(spark, tmp_path, stop_at, caplog):
    pages = [
        row for n in (1, 2, 3) for row in make_feed_responses(n, [item("a", amount=n)])
    ]
    data_dir = write_tables(
        tmp_path / "data",
        feed_responses=pages + make_feed_responses(4),
        feed_runs=runs(1, 3, 4),
    )
    tables = SourceTables(spark, data_dir)
    location = tmp_path / "live"
    with stop_at(Warehouse, "create_view"):
        run_available_now(RefreshOnArrival, tables, location)
    run_available_now(RefreshOnArrival, tables, location)
    assert "snapshot 4 is refused: empty" in caplog.text
    assert "skipped: [1]" in caplog.text

    files_before = list_data_files(location)
    append_rows(data_dir, "feed_runs", runs(2))
    summary_df = (
        run_available_now(RefreshOnArrival, tables, location)
        .read()
        .filter("relation = 'stage_sales'")
    )
    assert_same_rows(summary_df.select("snapshot_id", "revenue"), [(3, 3.0)])
    assert list_data_files(location) == files_before
