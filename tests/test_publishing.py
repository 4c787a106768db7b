"""Test input rejection, data retention and rerun behavior of the scheduled jobs."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from reeltally.plans.publishing.dashboard import RevenueExport
from reeltally.plans.publishing.targets import load_targets
from reeltally.sources.tables import SourceTables
from tests.comparison import assert_same_rows
from tests.tables import (
    RULES,
    make_feed_responses,
    create_df,
    item,
    runs,
    make_sale,
    snapshot,
    write_tables,
)

DAY = date(2026, 4, 3)


@pytest.fixture
def tables(spark, tmp_path):
    orders = [item("a", amount=300, log_date=str(DAY)), item("b", "Walk-in", 40)]
    data_dir = write_tables(
        tmp_path / "data",
        feed_responses=make_feed_responses(1, orders) + make_feed_responses(2),
        feed_runs=runs(1, 2),
        instagram_sales=[make_sale("Old", DAY, 7)],
        video_snapshots=[snapshot("v", DAY, 10)],
        channel_rules=RULES,
    )
    return SourceTables(spark, data_dir)


def test_load_targets_keeps_all_columns_and_preserves_table_on_empty_feed(
    spark, odd_dir, warehouse
):
    responses_df = SourceTables(spark, odd_dir).responses("target_responses")
    counts = load_targets(responses_df, warehouse)
    assert counts == {"responses": 4, "failed": 1, "malformed": 1, "records": 20}
    unreadable_df = warehouse.read("unreadable_target_responses").select(
        "response_id", "page_state"
    )
    assert_same_rows(unreadable_df, [(1, "failed"), (2, "malformed")])
    targets_df = warehouse.read("channel_targets")
    assert targets_df.columns[4:] == ["unnamed", "NOTE", "Note (a.b)", "note_2"]

    load_targets(responses_df.filter("status != 200"), warehouse)
    assert_same_rows(warehouse.read("channel_targets"), targets_df)


def test_dashboard_export_emits_each_change_once_and_detects_cumulative_drift(
    spark, tmp_path, stop_at
):
    def make_report(revenues):
        rows = [(None, key, revenue, 1, None) for key, revenue in revenues.items()]
        metric_schema = {"revenue": "double", "orders": "bigint", "devices": "bigint"}
        return create_df(
            spark, rows, log_date="date", channel_key="string", **metric_schema
        )

    exporter = RevenueExport(spark, str(tmp_path))
    assert exporter.read().isEmpty()
    exporter.export(make_report({None: 1, "": 2, "unknown": None}))
    with stop_at(DataFrameWriter, "json"):
        exporter.export(make_report({}))
    for revenue in (1.0006, 1.0012, 1.0012):
        exporter.export(make_report({None: revenue, "unknown": 0}))
    expected = [
        (1, None, "insert", 1.0),
        (1, "", "insert", 2.0),
        (1, "unknown", "insert", None),
    ]
    expected += [(2, "", "delete", None), (2, "unknown", "update", 0.0)]
    expected += [(3, None, "update", 1.0012)]
    assert_same_rows(exporter.read().drop("log_date", "orders", "devices"), expected)
