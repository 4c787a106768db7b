"""Test the analytics reports on small synthetic datasets against hand-calculated results."""

from datetime import date
from decimal import Decimal
from hashlib import md5
from itertools import accumulate

from tests.tables import april_date, make_sale, snapshot

MARCH, APRIL, MAY, JUNE = (date(2026, month, 1) for month in (3, 4, 5, 6))


def series(video_id, views_by_day, **overrides):
    return [
        snapshot(video_id, april_date(day), views, **overrides)
        for day, views in views_by_day.items()
    ]


def posts(day, count, **overrides):
    id_prefix = f"{day}-{overrides}"
    return [
        snapshot(f"{id_prefix}-{n}", None, published_date=april_date(day), **overrides)
        for n in range(count)
    ]


def test_gap_fill_linearly_interpolates_missing_days_and_nulls(worked):
    snapshots = series("v", {1: 10, 2: None, 4: 4})
    worked("video_gains_gap_filled", video_snapshots=snapshots).gives(
        ("v", april_date(1), True, 10.0, 10.0),
        ("v", april_date(2), False, 8.0, -2.0),
        ("v", april_date(3), False, 6.0, -2.0),
        ("v", april_date(4), True, 4.0, -2.0),
    )


def test_top_videos_break_ties_by_id_and_weeks_end_on_sunday(worked):
    snapshots = [snapshot(video_id, april_date(5), 10) for video_id in ("b", "a", "Z")]
    snapshots += [
        snapshot("liked", april_date(5), 1, 2),
        snapshot("b", april_date(6), 7, 9, None),
    ]
    worked("top_videos_weekly", video_snapshots=snapshots).gives(
        (april_date(-1), "ch000", 1, "liked", 1, 2, 11),
        (april_date(-1), "ch000", 2, "Z", 10, 0, 10),
        (april_date(-1), "ch000", 3, "a", 10, 0, 10),
        (april_date(6), "ch000", 1, "b", -3, 0, -3),
    )


def test_cohort_quantiles_are_not_interpolated(worked):
    snapshots = [
        snapshot(f"v{n}", april_date(7), n, published_date=april_date(7))
        for n in range(1, 11)
    ]
    snapshots.append(
        snapshot("unborn", april_date(6), 99, published_date=april_date(7))
    )
    worked("video_cohort_curves", video_snapshots=snapshots).gives(
        (april_date(6), 0, 10, 5.5, 5, 9)
    )


def test_viral_spike_thresholds_are_inclusive(worked):
    baseline = {1: 0, 2: 200, 3: 400, 4: 600}
    snapshots = series("edge", baseline | {8: 600, 9: 1600}) + series(
        "stale", baseline | {9: 600, 10: 1600}
    )
    snapshots += series("small", {1: 0, 2: 0, 3: 0, 4: 0, 5: 999})
    snapshots += series("paced", baseline | {4: 601, 5: 1601})
    worked("viral_spikes", video_snapshots=snapshots).gives(
        ("edge", april_date(9), "ch000", "A", 1000, 200.0)
    )


def test_tied_editors_share_rank_and_previous_rank_is_null_after_skipped_month(worked):
    scores = [
        (MARCH, "C", 9),
        (APRIL, "A", 5),
        (APRIL, "a", 5),
        (APRIL, "C", 1),
        (JUNE, "C", 1),
    ]
    snapshots = [
        snapshot(f"{day}{editor}", day, views, editor_name=editor)
        for day, editor, views in scores
    ]
    worked("editor_leaderboard", video_snapshots=snapshots).gives(
        (MARCH, "C", 1, 1, 9, 0, 9, 1, None),
        (APRIL, "A", 1, 1, 5, 0, 5, 1, None),
        (APRIL, "a", 1, 1, 5, 0, 5, 1, None),
        (APRIL, "C", 1, 1, 1, 0, 1, 3, 1),
        (JUNE, "C", 1, 1, 1, 0, 1, 1, None),
    )


def test_week_without_posts_fails_quota_and_extends_streak(worked):
    posts_by_week = {6: 4, 13: 3, 27: 4}
    snapshots = [
        row
        for day, count in posts_by_week.items()
        for row in posts(day, count, editor_name=None)
    ]
    worked("posting_quota_streaks", video_snapshots=snapshots).gives(
        ("ch000", None, april_date(6), 4, "PASS", 1),
        ("ch000", None, april_date(13), 3, "FAIL", 1),
        ("ch000", None, april_date(20), 0, "FAIL", 2),
        ("ch000", None, april_date(27), 4, "PASS", 1),
    )


def test_follower_growth_uses_daily_max_count(worked):
    counts = [(1, 0), (2, 100), (2, 90), (3, None), (4, 50)]
    snapshots = [
        snapshot("v", april_date(day), follower_count=count) for day, count in counts
    ]
    worked("follower_growth", video_snapshots=snapshots).gives(
        ("ch000", april_date(1), 0, None, None, None),
        ("ch000", april_date(2), 100, 100, 1, None),
        ("ch000", april_date(4), 50, -50, 2, -0.25),
    )


def test_rolling_windows_span_exactly_7_and_28_days(worked):
    sales = [
        make_sale("ch000", april_date(day), amount)
        for day, amount in {7: 1, 8: 2, 28: 4, 29: 8}.items()
    ]
    snapshots = series("v", {1: 1000})
    worked(
        "channel_rolling_performance", video_snapshots=snapshots, instagram_sales=sales
    ).gives(
        ("ch000", april_date(1), 1000, 1000, 0.0, 0.0, 0.0),
        ("ch000", april_date(7), 1000, 1000, 1.0, 1.0, 1.0),
        ("ch000", april_date(8), 0, 1000, 3.0, 3.0, 3.0),
        ("ch000", april_date(28), 0, 1000, 4.0, 7.0, 7.0),
        ("ch000", april_date(29), 0, 0, 12.0, 15.0, None),
    )


def test_scorecard_counts_revenue_once_and_excludes_null_editors(worked):
    snapshots = (
        posts(2, 16) + posts(2, 15, editor_name="B") + posts(2, 16, editor_name=None)
    )
    snapshots += [snapshot("x", APRIL, 5, 1), snapshot("y", APRIL, 6, editor_name="B")]
    sales = [
        make_sale("ch000", MARCH, 100),
        make_sale("ch000", APRIL, 150),
        make_sale("ch000", JUNE, 1),
    ]
    worked(
        "channel_monthly_scorecard", video_snapshots=snapshots, tiktok_sales=sales
    ).gives(
        ("ch000", MARCH, 0, 0, 0, 0, 0, 1, 100.0, None),
        ("ch000", APRIL, 11, 1, 47, 2, 1, 1, 150.0, 0.5),
        ("ch000", JUNE, 0, 0, 0, 0, 0, 1, 1.0, None),
    )


def test_lag_correlation_requires_at_least_14_pairs(worked):
    snapshots = series("v", {1: 10, 15: 10})
    sales = [make_sale("ch000", april_date(2), 7)]
    worked("views_revenue_lag", video_snapshots=snapshots, tiktok_sales=sales).gives(
        ("ch000", 0, 15, -1 / 14),
        ("ch000", 1, 14, 1.0),
        *[("ch000", lag, 15 - lag, None) for lag in range(2, 8)],
    )


def test_editor_revenue_is_allocated_by_positive_views_or_split_equally(worked):
    editor_views = [
        (1, "A", 30),
        (1, None, 10),
        (1, "B", -5),
        (2, "A", 0),
        (2, "B", None),
    ]
    snapshots = [
        snapshot(f"{day}{editor}", april_date(day), n, editor_name=editor)
        for day, editor, n in editor_views
    ]
    sales = [
        make_sale("ch000", april_date(day), amount)
        for day, amount in {1: 8, 2: -6, 3: 99}.items()
    ]
    worked(
        "editor_revenue_allocation", video_snapshots=snapshots, tiktok_sales=sales
    ).gives(
        (april_date(1), "ch000", "A", 0.75, 6.0),
        (april_date(1), "ch000", None, 0.25, 2.0),
        (april_date(1), "ch000", "B", 0.0, 0.0),
        (april_date(2), "ch000", "A", 0.5, -3.0),
        (april_date(2), "ch000", "B", 0.5, -3.0),
    )


def test_video_revenue_uses_7_day_attribution_window(worked):
    snapshots = series("old", {1: 30, 2: 20}) + series("new", {2: 10})
    sales = [
        make_sale("ch000", april_date(day), amount)
        for day, amount in {7: 40, 8: 5, 9: 3}.items()
    ]
    worked(
        "video_revenue_attribution", video_snapshots=snapshots, tiktok_sales=sales
    ).gives(
        ("ch000", "old", 30.0, 1), ("ch000", "new", 15.0, 2), ("ch000", None, 3.0, 1)
    )


def test_last_post_attribution_breaks_ties_by_smallest_video_id(worked):
    publish_days = {"first": 2, "b": 5, "a": 5}
    snapshots = [
        snapshot(video_id, None, published_date=april_date(day))
        for video_id, day in publish_days.items()
    ]
    sales = [
        make_sale("ch000", day, 1)
        for day in (None, april_date(1), april_date(4), april_date(5))
    ]
    worked(
        "last_post_attribution", video_snapshots=snapshots, tiktok_sales=sales
    ).gives(
        (None, "ch000", None, 1.0, None, None),
        (None, "ch000", april_date(1), 1.0, None, None),
        (None, "ch000", april_date(4), 1.0, "first", 2),
        (None, "ch000", april_date(5), 1.0, "a", 0),
    )


def test_target_coverage_uses_max_target_as_inclusive_threshold(worked):
    monthly_targets = [
        ("T4/2026", "50"),
        ("Tháng 4/2026", "60"),
        ("T5/2026", "9"),
        ("T06/2026", "1"),
    ]
    targets = [(label, "x", amount, None) for label, amount in monthly_targets]
    sales = [make_sale("x", APRIL, 60, month_label="T5/2026"), make_sale("x", JUNE, 2)]
    worked("target_coverage", channel_targets=targets, tiktok_sales=sales).gives(
        ("x", APRIL, 60.0, Decimal("60.000000"), 100.0, "met"),
        ("x", MAY, 0.0, Decimal("9.000000"), 0.0, "missed"),
        ("x", JUNE, 2.0, None, None, "no_target"),
    )


def test_month_is_on_track_until_prorated_target_exceeds_revenue(worked):
    targets = [("T4/2026", "x", "300", None)]
    sales = [make_sale("x", april_date(2), 100)]
    worked("month_pacing", channel_targets=targets, tiktok_sales=sales).gives(
        ("x", april_date(1), 0.0, 10.0, 0.0, False),
        *[
            ("x", april_date(day), 100.0, 10.0 * day, 3000 / day, day <= 10)
            for day in range(2, 31)
        ],
    )


def test_rollup_level_distinguishes_null_groups_from_totals(worked):
    sales = [
        make_sale("x", None, 6),
        make_sale("X", None, None),
        make_sale(None, None, 3),
    ]
    platforms = ["tiktok", "tiktok", None, None] * 2
    worked("sales_rollup", tiktok_sales=sales).gives(
        *[
            (level, None, platform, None, 9.0, 3, 0, 2, 3.0)
            for level, platform in enumerate(platforms)
        ]
    )


def test_sellers_match_across_platforms_case_insensitively(worked):
    tiktok_sales = [
        make_sale(" Mây ", april_date(1), 30),
        make_sale("refund", april_date(1), -1),
    ]
    instagram_sales = [make_sale("MÂY", april_date(30), 10)]
    worked(
        "platform_comparison",
        tiktok_sales=tiktok_sales,
        instagram_sales=instagram_sales,
    ).gives(
        ("mây", APRIL, 1, 1, 30.0, 10.0, 0.25), ("refund", APRIL, 1, 0, -1.0, 0.0, None)
    )


def test_audit_sample_selects_20_smallest_id_hashes(worked):
    ids = sorted(map(str, range(25)), key=lambda text: md5(text.encode()).hexdigest())
    sales = [
        make_sale("x", None, 1, record_id=record_id) for record_id in [*ids, *ids, None]
    ]
    worked("audit_order_sample", instagram_sales=sales).gives(
        *[("instagram", None, None, record_id, 2.0, 25, 1.25) for record_id in ids[:20]]
    )


def test_view_decay_fit_requires_at_least_5_data_points(worked):
    cumulative_views = list(
        enumerate(accumulate([0, 900, 400, 225, 144, 100]), start=1)
    )
    snapshots = series("v", dict(cumulative_views), published_date=april_date(1))
    snapshots += series(
        "young", dict(cumulative_views[:5]), published_date=april_date(1)
    )
    worked("fit_view_decay", video_snapshots=snapshots).gives(("v", 5, 2.0, 3600.0))
