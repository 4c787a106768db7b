"""Incremental jobs reach the same state regardless of batching, reruns or interruptions."""

from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col

from reeltally.plain_sql import build_standalone_sql
from reeltally.plans.ingest.feeds import OrderFeeds
from reeltally.plans.maintenance.daily_report import StoredDailyReport
from reeltally.plans.maintenance.order_versions import VERSIONED_COLUMNS, OrderHistory
from reeltally.plans.maintenance.sales_ledger import SalesLedger
from reeltally.plans.maintenance.scrapes import VideoDayStore
from reeltally.plans.reports.models import ReportModels
from reeltally.session import override_conf
from reeltally.sources.partitioned import PartitionedTable
from reeltally.sources.tables import SourceTables
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    count_input_rows,
    count_shuffled_rows,
)
from tests.tables import (
    RUN_AT,
    append_rows,
    list_data_files,
    make_sale,
    to_scrape_row,
    snapshot,
    write_tables,
)

DAYS = [date(2026, 4, 1) + timedelta(offset) for offset in range(6)]


@pytest.fixture
def tables(spark, odd_dir):
    return SourceTables(spark, odd_dir)


def get_views_by_day(store):
    return dict(store.report.read().groupBy("log_date").sum("total_views").collect())


def test_late_snapshot_rewrites_its_partition_and_the_next_snapshot_partition(
    spark, tmp_path
):
    history = [snapshot("v", DAYS[day], 10 * (day + 1)) for day in (0, 1, 4, 5)]
    late_scrapes = [to_scrape_row(snapshot("v", DAYS[2], 35, editor_name="B"))]
    data_dir = write_tables(
        tmp_path / "data", video_snapshots=history, video_scrapes=late_scrapes
    )
    store = StoredDailyReport(spark, str(tmp_path))
    models = ReportModels.from_folder(spark, data_dir)
    store.build(models)
    files_before = list_data_files(store.report.path)
    store.update(models, models.source("video_scrapes"))

    rewritten_partitions = {
        file.parent.name for file in list_data_files(store.report.path) - files_before
    }
    assert rewritten_partitions == {f"log_date={DAYS[2]}", f"log_date={DAYS[4]}"}
    assert get_views_by_day(store) == {
        DAYS[0]: 10,
        DAYS[1]: 10,
        DAYS[2]: 15,
        DAYS[4]: 15,
        DAYS[5]: 10,
    }


def test_rerun_on_same_scrapes_writes_nothing(spark, tables, tmp_path):
    def run_and_get_mtimes():
        scrapes_df = tables.read("video_scrapes")
        StoredDailyReport(spark, f"{tmp_path}/report").update(
            ReportModels.of(tables), scrapes_df
        )
        VideoDayStore(spark, f"{tmp_path}/days").merge_scrapes(scrapes_df, tables.rules)
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}

    assert run_and_get_mtimes() == run_and_get_mtimes()


def test_batch_reads_only_affected_and_adjacent_partitions(spark, tmp_path):
    history = [snapshot("v", DAYS[day], 10 * (day + 1)) for day in (0, 1, 4, 5)]
    data_dir = write_tables(tmp_path / "data", video_snapshots=history)
    tables = SourceTables(spark, data_dir)
    partitioned_path = str(tmp_path / "by_day")
    tables.read("video_snapshots").write.partitionBy("log_date").parquet(
        partitioned_path
    )
    snapshots_df = spark.read.parquet(partitioned_path)
    models = ReportModels(
        lambda name: snapshots_df if "video" in name else tables.read(name),
        tables.rules,
    )
    store = StoredDailyReport(spark, f"{tmp_path}/report")

    def ingest_scrape(row, load_delay):
        append_rows(
            data_dir,
            "video_scrapes",
            [to_scrape_row(row | {"loaded_at": RUN_AT + load_delay})],
        )
        store.update(models, tables.read("video_scrapes"))

    ingest_scrape(snapshot("w", DAYS[0], 1), timedelta(0))
    # Corrupt the files in all other partitions so that reading any of them fails.
    for file in list_data_files(partitioned_path) | list_data_files(
        tmp_path / "report/added_snapshots"
    ):
        if any(f"log_date={DAYS[day]}" in file.parts for day in (0, 5)):
            file.write_bytes(b"spoilt")
    ingest_scrape(snapshot("v", DAYS[2], 35), timedelta(1))
    ingest_scrape(snapshot("v", DAYS[3], 36), timedelta(2))
    assert [get_views_by_day(store)[day] for day in DAYS] == [11, 10, 15, 1, 14, 10]


def test_batch_does_not_shuffle_snapshots_of_unaffected_videos(spark, tmp_path):
    history = [snapshot(f"v{n}", day, 10) for n in range(2000) for day in DAYS[:3]]
    data_dir = write_tables(tmp_path / "data", video_snapshots=history)
    tables = SourceTables(spark, data_dir)
    store = StoredDailyReport(spark, f"{tmp_path}/report")

    def ingest_scrape(row):
        append_rows(data_dir, "video_scrapes", [to_scrape_row(row)])
        store.update(ReportModels.of(tables), tables.read("video_scrapes"))

    ingest_scrape(snapshot("v0", DAYS[2], 11))
    late_snapshot = snapshot("v1", DAYS[1], 15, loaded_at=RUN_AT + timedelta(1))
    # Simulate a large batch: at this threshold, only the empty rules table can be broadcast.
    with override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", 600):
        assert count_shuffled_rows(spark, lambda: ingest_scrape(late_snapshot)) < 500
    assert get_views_by_day(store) == {DAYS[0]: 20_000, DAYS[1]: 5, DAYS[2]: -4}


def test_batches_share_one_snapshot_scan(spark, tmp_path):
    history = [snapshot(f"v{n}", day, 10) for n in range(2000) for day in DAYS[:3]]
    late_scrapes = [
        to_scrape_row(snapshot("v0", DAYS[1], 11 + n, loaded_at=RUN_AT + timedelta(n)))
        for n in range(3)
    ]
    data_dir = write_tables(
        tmp_path / "data", video_snapshots=history, video_scrapes=late_scrapes[:1]
    )
    tables = SourceTables(spark, data_dir)
    store = StoredDailyReport(spark, f"{tmp_path}/report")

    def update_report():
        store.update(ReportModels.of(tables), tables.read("video_scrapes"))

    update_report()
    append_rows(data_dir, "video_scrapes", late_scrapes[1:])
    assert count_input_rows(spark, update_report) < 2 * len(history)
    assert get_views_by_day(store) == {DAYS[0]: 20_000, DAYS[1]: 3, DAYS[2]: -3}


def test_rewritten_partition_has_latest_revenue_for_all_channels(spark, tmp_path):
    history = [snapshot(name, DAYS[0], 10, channel_name=name) for name in "ab"]
    late_scrapes = [
        to_scrape_row(
            snapshot(
                "a", DAYS[0], 10 + n, channel_name="a", loaded_at=RUN_AT + timedelta(n)
            )
        )
        for n in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path / "data", video_snapshots=history, video_scrapes=late_scrapes
    )
    tables = SourceTables(spark, data_dir)
    store = StoredDailyReport(spark, f"{tmp_path}/report")
    store.build(ReportModels.of(tables))
    append_rows(
        data_dir,
        "tiktok_sales",
        [make_sale("a", DAYS[0], 3), make_sale("b", DAYS[0], 4)],
    )
    store.update(ReportModels.of(tables), tables.read("video_scrapes"))
    actual_df = store.report.read().select("channel_key", "total_views", "revenue")
    assert_same_rows(actual_df, [("a", 12, 3.0), ("b", 10, 4.0)])


def test_backfill_overwrites_only_its_date_range(spark, tmp_path):
    unchanged_rows = [snapshot("v", DAYS[0], 10), snapshot("v", DAYS[4], 100)]
    deleted_row = snapshot("w", DAYS[3], 1)
    old_dir = write_tables(
        tmp_path / "old", video_snapshots=[*unchanged_rows, deleted_row]
    )
    late_rows = [snapshot("v", DAYS[1], 30), snapshot("v", DAYS[2], 35)]
    new_dir = write_tables(tmp_path / "new", video_snapshots=unchanged_rows + late_rows)
    store = StoredDailyReport(spark, str(tmp_path))
    models = ReportModels.from_folder(spark, new_dir)
    store.build(ReportModels.from_folder(spark, old_dir))

    expected = {DAYS[0]: 10, DAYS[1]: 20, DAYS[2]: 5, DAYS[4]: 90}
    store.backfill(models, DAYS[2], DAYS[3])
    store.backfill(models, DAYS[1], DAYS[1])
    assert get_views_by_day(store) == expected
    store.backfill(models, DAYS[1], DAYS[3])
    assert get_views_by_day(store) == expected
    with pytest.raises(ValueError, match="after its end"):
        store.backfill(models, DAYS[3], DAYS[1])


def test_batches_share_one_staged_copy_of_video_days(spark, tmp_path):
    history = [snapshot(f"v{n}", DAYS[0], 10) for n in range(5000)]
    scrapes = [
        to_scrape_row(snapshot("v0", DAYS[0], n, loaded_at=RUN_AT + timedelta(n)))
        for n in (1, 2, 3)
    ]
    data_dir = write_tables(
        tmp_path / "data", video_snapshots=history, video_scrapes=scrapes
    )
    tables = SourceTables(spark, data_dir)
    store = VideoDayStore(spark, f"{tmp_path}/days")
    store.merge_looks(ReportModels.of(tables).looks)
    rows_read = count_input_rows(
        spark, lambda: store.merge_scrapes(tables.read("video_scrapes"), tables.rules)
    )
    assert rows_read < (len(scrapes) + 2.1) * len(history)
    assert_same_rows(
        store.days.read().groupBy("total_views").count(), [(3, 1), (10, 4999)]
    )


def test_order_snapshot_merge_is_idempotent(spark, tables, tmp_path, stop_at):
    ledger = SalesLedger(spark, str(tmp_path))
    ledger.start_from(tables.read("tiktok_sales"), tables.read("instagram_sales"))
    with stop_at(PartitionedTable, "_apply"):
        ledger.merge(OrderFeeds.of(tables))
    assert ledger.merge(OrderFeeds.of(tables)) is None
    assert_matches_sql(
        ledger.read(), build_standalone_sql("merge_sales"), tables.folder
    )
    assert ledger.set_aside.read().count() > 0


def test_order_history_resumes_from_last_snapshot(spark, tables, tmp_path):
    history = OrderHistory(spark, str(tmp_path))
    feeds = OrderFeeds.of(tables)
    assert history.extend(feeds.where(col("snapshot_id") <= 3)) == [1, 3]
    assert history.extend(feeds) == [4, 5]
    assert history.extend(feeds) == []
    assert_matches_sql(
        history.versions.read(), build_standalone_sql("order_history"), tables.folder
    )
    expected_df = feeds.all_orders().filter("snapshot_id = 4 AND record_id IS NOT NULL")
    columns = ["record_id", *VERSIONED_COLUMNS]
    assert_same_rows(history.as_of(4).select(*columns), expected_df.select(*columns))
