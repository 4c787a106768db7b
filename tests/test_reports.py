"""Test the standard reports against a hand-computed example and check their physical plans."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from reeltally.catalog import QUERIES
from reeltally.errors import SchemaError
from reeltally.session import override_conf
from reeltally.sources.tables import SourceTables, conform_to_schema
from tests.comparison import assert_same_rows, get_physical_plan
from tests.tables import RULES, make_sale, snapshot, write_tables

MONDAY = date(2026, 3, 30)
TUESDAY = date(2026, 3, 31)
WEDNESDAY = date(2026, 4, 1)
THURSDAY = date(2026, 4, 2)


@pytest.fixture
def example(tmp_path):
    snapshots = [
        snapshot("v1", MONDAY, 100, 10, 2, 1, 1),
        snapshot("v1", TUESDAY, 150, 15, 2, 1, None),
        snapshot("v1", THURSDAY, 140, 16, 3, 1, 4),
        snapshot("v2", TUESDAY, 20, 2, editor_name="B"),
    ]
    return write_tables(
        tmp_path,
        video_snapshots=[row | {"published_date": MONDAY} for row in snapshots],
        tiktok_sales=[
            make_sale("Bảo", TUESDAY, 300, month_label="T3/2026"),
            make_sale("Bảo", TUESDAY, 200, month_label="Tháng 3/2026"),
            make_sale("Bảo", WEDNESDAY, 700, month_label="T4/2026"),
        ],
        channel_targets=[("T3/2026", "ch000", "2000", "5")],
        channel_rules=RULES,
    )


def test_deltas_keep_negative_values_and_reset_after_null(spark, example):
    deltas_df = QUERIES["video_daily_deltas"](spark, example).filter("video_id = 'v1'")
    expected = [(MONDAY, 100, 1), (TUESDAY, 50, None), (THURSDAY, -10, 4)]
    assert_same_rows(
        deltas_df.select("log_date", "daily_views", "daily_saves"), expected
    )


def test_daily_revenue_repeats_per_editor_and_omits_days_without_snapshots(
    spark, example
):
    metrics = [
        "total_views",
        "total_engagement",
        "viral_score",
        "new_videos",
        "revenue",
    ]
    assert_same_rows(
        QUERIES["daily_performance"](spark, example).select(
            "log_date", "editor_name", *metrics
        ),
        [
            (MONDAY, "A", 100, 14, 170, 1, 0.0),
            (TUESDAY, "A", 50, None, None, 0, 500.0),
            (TUESDAY, "B", 20, 2, 30, 0, 500.0),
            (THURSDAY, "A", -10, 6, 20, 0, 0.0),
        ],
    )


def test_quotas_are_read_from_settings(spark, example, tmp_path):
    (tmp_path / "settings.json").write_text('{"weekly_quota": 1}')
    periods = [
        (MONDAY, "WEEKLY", 1, 1, "PASS"),
        (date(2026, 3, 1), "MONTHLY", 1, 16, "FAIL"),
    ]
    expected = [("ch000", editor, *period) for editor in "AB" for period in periods]
    assert_same_rows(QUERIES["posting_quota"](spark, example), expected)


def test_string_columns_are_cast_strictly(spark, example):
    typed_df = SourceTables(spark, example).read("video_snapshots")
    string_df = typed_df.select(
        *[col(name).cast("string") for name in typed_df.columns]
    )
    assert_same_rows(conform_to_schema(string_df, "video_snapshots"), typed_df)
    with pytest.raises(PySparkException, match="1.2K"):
        conform_to_schema(string_df.replace("150", "1.2K"), "video_snapshots").collect()
    with pytest.raises(SchemaError, match="save_count"):
        conform_to_schema(typed_df.drop("save_count"), "video_snapshots")


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("stage_video_stats", 0),
        ("stage_sales", 0),
        ("video_daily_deltas", 1),
        ("viral_spikes", 1),
        ("fit_view_decay", 1),
        ("video_assignment_history", 1),
        ("posting_quota", 2),
        ("daily_performance", 5),
    ],
)
def test_shuffle_count_with_broadcast_disabled(spark, example, name, shuffles):
    with override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = get_physical_plan(QUERIES[name](spark, example))
    # Without broadcast, joining snapshots to alias rules adds one shuffle on each side.
    rule_joins = int(name != "stage_sales")
    for join_key in ("_rule_key", "match_text"):
        assert plan.count(f"Exchange hashpartitioning({join_key}") == rule_joins
    assert plan.count("Exchange ") == shuffles + 2 * rule_joins


def test_small_rules_table_is_broadcast_without_shuffling_snapshots(spark, example):
    plan = get_physical_plan(QUERIES["stage_video_stats"](spark, example))
    assert "BroadcastHashJoin" in plan and "hashpartitioning(_rule_key" not in plan


def test_predicate_pushdown_and_column_pruning(spark, example):
    plan = get_physical_plan(QUERIES["follower_growth"](spark, example), "formatted")
    snapshot_filters, rule_filters = [
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    ]
    assert "handle_alias" in rule_filters
    for column in ("channel_name", "log_date", "follower_count"):
        assert f"IsNotNull({column})" in snapshot_filters
    assert "view_count" not in plan
