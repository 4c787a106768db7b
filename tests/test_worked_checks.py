"""Test the data quality checks on small synthetic datasets against hand-calculated results."""

import json
from datetime import datetime

from tests.tables import (
    RULES,
    april_date,
    make_feed_responses,
    item,
    runs,
    make_sale,
    snapshot,
)


def test_order_changes_skip_unloadable_snapshot(worked):
    before = [item("same"), item("edited"), item("gone", amount=7), item(None)]
    after = [item("same"), item("edited", "IG Bảo", 90), item("new", amount=3)]
    responses = (
        make_feed_responses(1, before)
        + make_feed_responses(2)
        + make_feed_responses(3, after)
    )
    worked("order_changes", feed_responses=responses, feed_runs=runs(1, 2, 3)).gives(
        (3, 1, "edited", "edited", "channel_raw,platform,revenue", -10.0),
        (3, 1, "gone", "removed", "", -7.0),
        (3, 1, "new", "added", "", 3.0),
    )


def test_target_preview_deduplicates_keeping_earliest_record(worked):
    records = [{"target_revenue": 1.5}, {"note": None, "target_revenue": "1.5"}]
    records += [
        {"target_revenue": 1.5, "note": "x"},
        {"channel_name": " y"},
        {"channel_name": "z"},
    ]
    responses = [
        (n, 200, json.dumps({"sources": [record]})) for n, record in enumerate(records)
    ]
    worked("preview_targets", target_responses=responses[::-1]).gives(
        (1, None, None, "1.5", None),
        (2, None, None, "1.5", None),
        (3, None, " y", None, None),
    )


def test_unique_key_check_spans_sales_tables_and_ignores_null_keys(worked):
    sales = [make_sale("x", None, 1, record_id=""), make_sale("x", None, 1)]
    snapshots = [snapshot("v", april_date(1)), snapshot("v", None)] * 3
    targets = [("T4", "x", "1", None), ("T4", "x", "2", None), ("T4", "X", "1", None)]
    tables = {"video_snapshots": snapshots, "channel_targets": targets}
    worked(
        "check_unique_keys", tiktok_sales=sales, instagram_sales=sales, **tables
    ).gives(
        ("sales_record", "", "", 2),
        ("video_day", "v", "2026-04-01", 3),
        ("target_month", "x", "T4", 2),
    )


def test_not_null_check_accepts_empty_strings(worked):
    example = worked(
        "check_not_null",
        tiktok_sales=[make_sale("", None, 1), make_sale(" ", april_date(1), 2)],
    )
    assert example.result.filter("total_rows = 0 AND passed").count() == 10
    example.where("table_name = 'tiktok_sales'").gives(
        ("tiktok_sales", "channel_name", 2, 0, True),
        ("tiktok_sales", "log_date", 2, 1, False),
        ("tiktok_sales", "revenue", 2, 0, True),
    )


def test_one_late_row_in_100_does_not_affect_lateness_percentile(worked):
    late_created_at = datetime(2026, 4, 20, 23, 59)
    sales = [make_sale("x", april_date(11), 1)] * 99 + [
        make_sale("x", april_date(11), 1, created_at=late_created_at)
    ]
    worked("source_lateness", tiktok_sales=sales).gives(
        ("tiktok_sales", april_date(11), 100, 1, 0, 9, late_created_at)
    )


def test_faulty_orders_report_each_violation_with_raw_value(worked):
    orders = [item("sound", log_date="2026-04-10", Month="Tháng 4/2026")]
    orders += [
        item("ahead", log_date="2026-04-11", Month="T04/2026"),
        item(None, "Walk-in", "1,5"),
    ]
    worked(
        "faulty_orders",
        feed_responses=make_feed_responses(1, orders),
        feed_runs=runs(1),
    ).gives(
        (1000, 1, "ahead", "future_date", "2026-04-11"),
        (1000, 1, "ahead", "wrong_month", "T04/2026"),
        (1000, 2, None, "no_id", None),
        (1000, 2, None, "no_platform", "Walk-in"),
        (1000, 2, None, "bad_date", None),
        (1000, 2, None, "bad_amount", "1,5"),
    )


def test_untagged_revenue_suggests_no_platform_on_tie(worked):
    sources = ["Mây", "MÂY", "IG mây", "Hà", "IG Hà", "TT Hà", "TT Lan"]
    responses = make_feed_responses(
        1, [item(f"o{n}", source) for n, source in enumerate(sources)]
    )
    worked("untagged_revenue", feed_responses=responses, feed_runs=runs(1)).gives(
        ("mây", 2, 200.0, 0, 1, "instagram"), ("hà", 1, 100.0, 1, 1, None)
    )


def test_header_drift_compares_against_previous_non_empty_snapshot(worked):
    responses = (
        make_feed_responses(1, [{"a": 0, "b": 1}, {"a": ""}])
        + make_feed_responses(2)
        + make_feed_responses(3, [{"a": None, "B": 1}])
    )
    worked("feed_header_drift", feed_responses=responses).gives(
        (1, 0, "a", 2, 1, 0.5, "first"),
        (1, 0, "b", 1, 1, 0.5, "first"),
        (3, 0, "a", 1, 0, 0.0, "kept"),
        (3, 0, "b", 0, 0, 0.0, "gone"),
        (3, 0, "B", 1, 1, 1.0, "new"),
    )


def test_duplicate_records_conflict_only_on_populated_fields(worked):
    first_page = [{"id": "same", "x": 1}, {"id": "split", "x": 1}]
    second_page = [
        {"record_id": "same", "y": None, "x": "1"},
        *[{"id": "split", "x": 2}] * 2,
    ]
    worked(
        "conflicting_record_copies",
        feed_responses=make_feed_responses(1, first_page, second_page),
    ).gives((1, "split", 3, 2, 2, 1000, 1))


def test_reconciliation_reports_unmatched_revenue_and_editor_fan_out(worked):
    snapshots = [
        snapshot(editor, april_date(1), editor_name=editor) for editor in "ABC"
    ]
    sales = [
        make_sale("ch000", april_date(1), 10),
        make_sale("ch000", None, 4),
        make_sale(None, april_date(1), 1),
    ]
    worked(
        "revenue_reconciliation", video_snapshots=snapshots, tiktok_sales=sales
    ).gives(("ch000", 14.0, 4.0, 20.0, 30.0), (None, 1.0, 1.0, 0.0, 0.0))


def test_amount_exactly_5_times_median_is_not_an_outlier(worked):
    amounts = [0, 19, 20, 90, 90, 90, 110, 110, 110, 500, 501]
    sales = [make_sale("x", None, amount) for amount in amounts]
    sales += [
        make_sale("x", None, amount, device_count=2) for amount in [1] * 8 + [999]
    ]
    worked("unusual_order_amounts", tiktok_sales=sales).gives(
        ("tiktok", None, "x", None, None, None, 19.0, 100.0, 10, "low"),
        ("tiktok", None, "x", None, None, None, 501.0, 100.0, 10, "high"),
    )


def test_channel_rule_exception_causes_conflict_between_rule_sets(worked):
    sales = [
        make_sale("Bảo", None, 1),
        make_sale("Bảo", None, None),
        make_sale("Bảo Shop", None, None),
    ]
    tables = {
        "video_snapshots": [snapshot("v", None)],
        "channel_targets": [("T1", "ch000")],
    }
    worked(
        "channel_rule_conflicts", tiktok_sales=sales, channel_rules=RULES, **tables
    ).gives(
        ("Bảo", "ch000", "ch000", True, True, True, 2, 1.0),
        ("Bảo Shop", "ch000", "Bảo Shop", False, True, False, 1, 0.0),
    )


def test_counter_anomalies_compare_against_last_non_null_value(worked):
    cumulative_views = [None, 9, None, 8, 0, 0]
    snapshots = [
        snapshot("v", april_date(day), views)
        for day, views in enumerate(cumulative_views, start=1)
    ]
    worked("counter_anomalies", video_snapshots=snapshots).gives(
        ("v", april_date(3), "views", "missing", None, 9, april_date(2)),
        ("v", april_date(4), "views", "drop", 8, 9, april_date(2)),
        ("v", april_date(5), "views", "reset", 0, 8, april_date(4)),
    )


def test_gap_days_count_as_outage_only_when_channel_has_no_snapshots(worked):
    snapshots = [
        snapshot("v", april_date(1)),
        snapshot("w", april_date(3)),
        snapshot("v", april_date(5)),
    ]
    snapshots += [
        snapshot("stray", april_date(day), channel_name=None) for day in (1, 3, 4)
    ]
    worked("snapshot_gaps", video_snapshots=snapshots).gives(
        ("v", "ch000", april_date(2), april_date(4), 3, 2),
        ("stray", None, april_date(2), april_date(2), 1, None),
    )


def test_reassignment_to_previous_editor_creates_new_version(worked):
    editors_by_day = {1: None, 4: None, 5: "B", 9: None}
    snapshots = [
        snapshot("v", april_date(day), editor_name=editor)
        for day, editor in editors_by_day.items()
    ]
    worked("video_assignment_history", video_snapshots=snapshots).gives(
        ("v", 1, "ch000", None, None, april_date(1), april_date(5), 2),
        ("v", 2, "ch000", "B", None, april_date(5), april_date(9), 1),
        ("v", 3, "ch000", None, None, april_date(9), None, 1),
    )
