"""The approximate reports stay within their error bounds of exact counts."""

import math
from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest

from reeltally.catalog import QUERIES
from tests.comparison import get_reference_rows
from tests.odd_tables import generate_edge_case_tables
from tests.tables import make_sale, snapshot, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write the edge-case tables with enough synthetic videos and source names to exceed sketch capacity."""
    rng = Random(11)
    tables = generate_edge_case_tables()
    for _ in range(40_000):
        day = date(2026, 3, 25) + timedelta(rng.randrange(10))
        video_id = f"w{rng.randrange(25_000)}"
        views = int(rng.paretovariate(0.8))
        tables["video_snapshots"].append(
            snapshot(video_id, day, views, channel_name=f"c{views % 3}")
        )
        channel_raw = rng.choice([f"rare {rng.random()}", f"usual {views}"])
        tables["tiktok_sales"].append(
            make_sale("name", day, 1, channel_raw=channel_raw)
        )
    return write_tables(tmp_path_factory.mktemp("crowded"), **tables)


def test_frequent_sources_are_within_error_bounds(spark, crowded_dir):
    actual = QUERIES["approx_frequent_sources"](spark, crowded_dir).collect()
    orders = [
        row
        for row in get_reference_rows("stored_orders", crowded_dir)
        if row.channel_raw is not None
    ]
    for platform in ("tiktok", "instagram"):
        counts = Counter(row.channel_raw for row in orders if row.platform == platform)
        total = counts.total()
        heavy_hitters = {
            row.channel_raw: row for row in actual if row.platform == platform
        }
        assert {
            source for source, count in counts.items() if count >= 0.002 * total
        } <= heavy_hitters.keys()
        for source, row in heavy_hitters.items():
            assert (
                counts[source] >= 0.001 * total >= abs(row.approx_rows - counts[source])
            )
            assert row.table_rows == total
