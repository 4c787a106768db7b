"""Tests for header resolution, deduplication and snapshot validation on small synthetic feeds."""

import json
from datetime import date

import pytest

from reeltally.catalog import QUERIES
from reeltally.errors import DataCheckError
from reeltally.operators.checks import check_split_row_counts, enforce_checks
from reeltally.plans.ingest.feeds import OrderFeeds
from reeltally.plans.ingest.targets import build_column_names
from tests.comparison import assert_same_rows, get_reference_rows
from tests.tables import (
    RUN_AT,
    make_feed_responses,
    item,
    make_response,
    runs,
    write_tables,
)


def orders(spark, folder, pages, *columns):
    data_dir = write_tables(folder, feed_responses=pages)
    return QUERIES["normalize_sales"](spark, data_dir).select(*columns)


def test_first_seen_header_takes_precedence_and_zero_is_not_missing(spark, tmp_path):
    alternate_amount = {"Tổng tiền bán": 9}
    first_snapshot = [
        item("a", amount=5, **alternate_amount),
        item("b", amount="", **alternate_amount),
    ]
    first_snapshot += [
        item("c", amount=0, **alternate_amount),
        {"id": "d", **alternate_amount, "Revenue": 5},
    ]
    pages = make_feed_responses(1, first_snapshot) + make_feed_responses(
        2, first_snapshot[::-1]
    )
    expected = [(1, "a", 5.0), (1, "b", 9.0), (1, "c", 0.0), (1, "d", 5.0)]
    expected += [(2, record_id, 9.0) for record_id in "abcd"]
    actual_df = orders(spark, tmp_path, pages, "snapshot_id", "record_id", "revenue")
    assert_same_rows(actual_df, expected)


def test_configured_header_order_overrides_first_seen_order(spark, tmp_path):
    settings = {"header_order": ["Tổng tiền bán", "Revenue"]}
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    bundle_items = [
        item("a", amount=5, **{"Số tiền": 9}),
        item("b", amount=5, **{"Số tiền": ""}),
    ]
    actual_df = orders(
        spark,
        tmp_path,
        make_feed_responses(1, [], bundle_items),
        "record_id",
        "channel_raw",
        "revenue",
    )
    assert_same_rows(actual_df, [("a", "", 9.0), ("b", "", 5.0)])


def test_dropped_duplicate_does_not_affect_header_precedence(spark, tmp_path):
    items = [
        {"id": "a"},
        {"id": "a", "Revenue": 1},
        {"id": "b", "Số tiền": 9, "Revenue": 5},
    ]
    actual_df = orders(
        spark, tmp_path, make_feed_responses(1, items), "record_id", "revenue"
    )
    assert_same_rows(actual_df, [("a", 0.0), ("b", 9.0)])


def test_week_header_maps_to_month_unless_excluded(spark, tmp_path):
    pages = make_feed_responses(
        1, [], [item("a", **{"Tuần": "W1", "Tháng": "Tháng 4/2026"})]
    )
    assert_same_rows(orders(spark, tmp_path, pages, "month_label"), [("W1",)])
    settings = {"field_exclusions": {"month_text": ["tuần"]}}
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    assert_same_rows(orders(spark, tmp_path, [], "month_label"), [("T4/2026",)])


def test_deduplicates_by_record_id_or_by_content_when_id_is_missing(spark, tmp_path):
    item_with_bill_id = item(None, amount=3, **{"Bill ID": "A-1"})
    hardware_items = [item("a", "Walk-in", 1), item("b", amount=2), item("c", amount=2)]
    hardware_items += [item(None, amount=3), item("", amount="3.0"), item_with_bill_id]
    hardware_items += [item(0, amount=3, **{"Bill ID": " A-1 "})]
    pages = [
        *make_feed_responses(1, hardware_items, [item("a", amount=9)]),
        make_response(1, 0, hardware_items, number=1),
    ]
    expected = [("a", "unknown", 1.0), ("b", "tiktok", 2.0), ("c", "tiktok", 2.0)]
    expected += [(None, "tiktok", 3.0)] * 2
    assert_same_rows(
        orders(spark, tmp_path, pages, "record_id", "platform", "revenue"), expected
    )


def test_validates_snapshots_and_selects_latest_loadable(spark, tmp_path, caplog):
    valid_items = [item("a")]
    pages = [
        *make_feed_responses(1, valid_items),
        *make_feed_responses(2, [item("a", source="")]),
        *make_feed_responses(3),
    ]
    pages += [
        *make_feed_responses(4, valid_items, [{"fields": None}]),
        *make_feed_responses(5, valid_items),
        make_response(5, 0, [], 1, status=500),
    ]
    pages += [
        *make_feed_responses(6, valid_items)[:2],
        *make_feed_responses(7, valid_items),
        *make_feed_responses(8, valid_items),
    ]
    feed_runs = [*runs(1, 2, 3, 4, 5, 6), (7, RUN_AT, None)]
    data_dir = write_tables(tmp_path, feed_responses=pages, feed_runs=feed_runs)
    rejection_reasons = {
        2: "no_channel",
        3: "empty",
        4: "malformed",
        5: "failed_response",
        6: "missing_feed",
    }
    rejection_reasons |= {7: "unfinished", 8: "unfinished"}

    feeds = OrderFeeds.from_folder(spark, data_dir)
    verdicts = dict(feeds.validate().select("snapshot_id", "verdict").collect())
    assert verdicts == rejection_reasons | {1: "loadable"}
    latest = feeds.newest_loadable()
    assert (latest.newest_id, latest.refused, latest.orders.count()) == (
        1,
        rejection_reasons,
        1,
    )
    assert "snapshot 4 is refused: malformed" in caplog.text


def test_freeform_parsing_only_fills_null_dates(spark, odd_dir):
    reference_rows = {
        (r.response_id, r.item_no): r
        for r in get_reference_rows("parse_order_values", odd_dir)
    }
    actual = QUERIES["parse_freeform_dates"](spark, odd_dir).collect()
    assert len(actual) == len(reference_rows)
    for row in actual:
        fallback_date = date(2026, 4, 3) if row.date_text == "3 Apr 2026" else None
        assert row.log_date == (
            reference_rows[row.response_id, row.item_no].log_date or fallback_date
        )


def test_split_row_count_check_fails_on_lost_rows(spark):
    source_df = spark.range(5)
    with pytest.raises(DataCheckError, match="lost"):
        enforce_checks(
            check_split_row_counts(source_df, {"low": source_df.filter("id < 4")}),
            "lost rows",
        )


def test_headers_differing_only_in_case_get_unique_column_names():
    names = build_column_names(["month_label", "MONTH_LABEL", "Note", "note", ""])
    assert list(names.values()) == [
        "month_label",
        "MONTH_LABEL_2",
        "Note",
        "note_2",
        "unnamed",
    ]


def test_ingest_parses_freeform_dates_only_when_enabled(spark, tmp_path):
    pages = make_feed_responses(1, [item("a", log_date="3 Apr 2026")])
    assert_same_rows(orders(spark, tmp_path / "plain", pages, "log_date"), [(None,)])
    (tmp_path / "settings.json").write_text('{"freeform_dates": true}')
    assert_same_rows(orders(spark, tmp_path, pages, "log_date"), [(date(2026, 4, 3),)])


def test_targets_support_thousands_of_headers(worked):
    cells = {"channel_name": "x"} | {f"h{i}": i for i in range(2499)}
    pages = [(1, 200, json.dumps({"sources": [cells]}))]
    for query_name in ("load_targets", "first_rows"):
        worked(query_name, target_responses=pages).only(
            "channel_name", "other_cells"
        ).gives(("x", 2499))
