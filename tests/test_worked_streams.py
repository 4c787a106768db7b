"""Test the streaming tables on small synthetic datasets against hand-calculated results."""

from datetime import timedelta
from decimal import Decimal

from tests.tables import (
    RUN_AT,
    april_date,
    make_feed_responses,
    item,
    make_response,
    make_sale,
    snapshot,
)

JUST_AFTER_RUN_AT = RUN_AT + timedelta(microseconds=1)


def test_same_day_snapshots_are_ordered_by_cumulative_totals(worked):
    snapshots = [
        snapshot("v", april_date(1), 9),
        snapshot("v", april_date(1), 5, 1),
        snapshot("v", None, 10),
    ]
    worked("stream_video_deltas", video_snapshots=snapshots).gives(
        ("v", "ch000", "A", april_date(1), 5, 5, 1, 0, 0, 0),
        ("v", "ch000", "A", april_date(1), 9, 4, -1, 0, 0, 0),
        ("v", "ch000", "A", None, 10, 1, 0, 0, 0, 0),
    )


def test_video_state_uses_latest_snapshot_including_nulls(worked):
    snapshots = [
        snapshot("v", april_date(2), 50),
        snapshot("v", april_date(2), None, loaded_at=JUST_AFTER_RUN_AT),
    ]
    snapshots.append(snapshot("v", april_date(1), 99, loaded_at=RUN_AT + timedelta(9)))
    worked("stream_latest_video_state", video_snapshots=snapshots).gives(
        (
            "v",
            "ch000",
            "A",
            None,
            0,
            0,
            0,
            0,
            None,
            april_date(2),
            None,
            JUST_AFTER_RUN_AT,
            april_date(1),
        )
    )


def test_daily_revenue_deduplicates_only_identical_rows_with_record_id(worked):
    order = make_sale("x", None, 1, record_id="a")
    variants = [order | {"week_label": ""}, order | {"created_at": JUST_AFTER_RUN_AT}]
    signed_zero_orders = [order | {"revenue": 0.0}, order | {"revenue": -0.0}]
    tiktok_sales = [
        order,
        order,
        *variants,
        *signed_zero_orders,
        *[make_sale("x", None, 10)] * 2,
    ]
    worked(
        "stream_daily_revenue", tiktok_sales=tiktok_sales, instagram_sales=[order]
    ).gives((None, "tiktok", "x", 6, 23.0), (None, "instagram", "x", 1, 1.0))


def test_posting_quota_counts_each_post_once_in_its_publish_week_and_month(worked):
    published_dates = [april_date(0), april_date(1), april_date(1), april_date(5)]
    snapshots = [
        snapshot(f"v{n}", april_date(9), published_date=day)
        for n, day in enumerate(published_dates)
    ]
    worked("stream_posting_quota", video_snapshots=snapshots * 2).gives(
        ("ch000", "A", april_date(-1), "WEEKLY", 4, 4, "PASS"),
        ("ch000", "A", april_date(-30), "MONTHLY", 1, 16, "FAIL"),
        ("ch000", "A", april_date(1), "MONTHLY", 3, 16, "FAIL"),
    )


def test_daily_performance_joins_revenue_to_every_same_day_editor_row(worked):
    snapshots = [snapshot("v", april_date(1), 10, 2, published_date=april_date(1))]
    snapshots.append(snapshot("w", april_date(1), 3, None, editor_name=None))
    sales = [
        make_sale("ch000", april_date(1), 7),
        make_sale("ch000", april_date(2), 99),
    ]
    worked(
        "stream_daily_performance", video_snapshots=snapshots, tiktok_sales=sales
    ).gives(
        (april_date(1), "ch000", "A", 10, 2, 2, 0, 0, 0, 20, 1, 7.0, 0),
        (april_date(1), "ch000", None, 3, None, None, 0, 0, 0, None, 0, 7.0, 0),
    )


def test_feed_records_keep_first_occurrence_in_latest_snapshot(worked):
    responses = make_feed_responses(1, [item("a")]) + make_feed_responses(
        2, [], [item(None), item("a")], [item("a")]
    )
    worked("stream_feed_records", feed_responses=responses).gives(
        ("a", 1, 2, 3, "Bundle", 2100, 1)
    )


def test_feed_health_5_minute_window_end_is_exclusive(worked):
    next_window = RUN_AT + timedelta(minutes=5)
    responses = [
        make_response(1, 0, [item("a")], 0, status=500),
        make_response(1, 0, [], 1, body="made-up junk"),
    ]
    responses.append(
        make_response(
            1, 0, [item("a")] * 2, 2, fetched_at=next_window - timedelta(microseconds=1)
        )
    )
    responses.append(make_response(1, 0, [], 3, fetched_at=next_window))
    worked("stream_feed_health", feed_responses=responses).gives(
        (RUN_AT, "Hardware", 3, 1, 1, 2, False),
        (next_window, "Hardware", 1, 0, 0, 0, True),
    )


def test_target_alert_is_delayed_by_same_timestamp_refund_but_not_retracted_by_later_refund(
    worked,
):
    transactions = [(0, 12), (0, -3), (1, 1), (2, -9)]
    sales = [
        make_sale("x", april_date(3), amount, created_at=RUN_AT + timedelta(n))
        for n, amount in transactions
    ]
    targets = [("T4/2026", "x", "10", None)]
    worked("stream_target_alerts", tiktok_sales=sales, channel_targets=targets).gives(
        ("x", april_date(1), Decimal("10.000000"), RUN_AT + timedelta(1), 10.0)
    )
