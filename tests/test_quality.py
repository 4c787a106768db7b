"""Test data quality checks that have no SQL equivalent against brute force. Names are synthetic."""

from datetime import date
from itertools import combinations

import pytest

from reeltally.catalog import QUERIES
from reeltally.plans.quality.source_checks import count_nulls, publish_null_rows
from reeltally.sources.tables import SourceTables
from tests.brute_force import connected_components
from tests.comparison import assert_same_rows, get_reference_rows
from tests.tables import snapshot, write_tables


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_null_or_empty_video_ids_do_not_link_channels(spark, tmp_path):
    day = date(2026, 4, 1)
    rows = [
        snapshot(video_id, day, channel_name=name)
        for video_id in (None, "")
        for name in "ab"
    ]
    data_dir = write_tables(tmp_path, video_snapshots=rows)
    actual_df = QUERIES["channel_identity_clusters"](spark, data_dir)
    assert_same_rows(actual_df, [("a", "a", 2, 1), ("b", "b", 2, 1)])


def test_duplicate_order_clusters_match_brute_force(spark, data_dir):
    latest_orders = get_reference_rows("newest_orders", data_dir)
    orders = {
        (order.feed_pos, order.response_id, order.item_no): order
        for order in latest_orders
    }

    def is_duplicate(left, right):
        same_code = left.order_code == right.order_code and len(left.order_code) >= 4
        left_key, right_key = (
            (o.channel_text, o.date_text, o.amount_text) for o in (left, right)
        )
        return same_code or (left_key == right_key and None not in left_key)

    edges = [
        (a, b) for a, b in combinations(orders, 2) if is_duplicate(orders[a], orders[b])
    ]
    expected = [
        (*position[1:], orders[position].record_id, *min(members)[1:], len(members))
        for members in connected_components(orders, edges)
        for position in members
        if len(members) > 1
    ]
    assert expected
    assert_same_rows(QUERIES["duplicate_order_clusters"](spark, data_dir), expected)


def test_rows_with_nulls_are_published_with_all_columns(spark, odd_dir, warehouse):
    read_table = SourceTables(spark, odd_dir).read
    publish_null_rows(read_table, warehouse)
    for table, column, _, null_count, passed in count_nulls(read_table).collect():
        published_df = warehouse.read(f"null_rows_{table}").filter(
            f"column_name = '{column}'"
        )
        assert_same_rows(
            published_df.drop("column_name"),
            read_table(table).filter(f"{column} IS NULL"),
        )
        assert null_count > 0 and not passed
