"""Generators for small source tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately corrupted text.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from tests.tables import (
    RULES,
    RUN_AT,
    make_response,
    runs,
    make_sale,
    to_scrape_row,
    snapshot,
)

FIRST_DAY = date(2026, 2, 24)
NUM_DAYS = 16

VIDEO_CHANNELS = [
    *(
        "@ch000",
        "CH000 ",
        "Tiktok Bảo",
        "https://www.tiktok.example/@Ch001",
        " @ch001",
        "ch002",
    ),
    *(
        "http://tiktok.example/ch002?lang=vi",
        "see https://tiktok.example/@ch002\t",
        "",
        None,
    ),
]
SALES_NAMES = [
    *(
        "Bảo",
        " BẢO ",
        "Shop Bảo",
        "Bảo",
        "Minh Hà",
        "minh ha",
        "Bảo & Minh Hà",
        "Ch002",
    ),
    *("ch002", "ch0002", "hc002x", "x" * 300, "", None),
]
SOURCES = [
    *(
        "Tiktok Bảo",
        "tik-tok: Bảo",
        "IGBảo",
        "Insta BEE",
        "Igor",
        "Bảo reels tt",
        "TT IG Bảo",
    ),
    *("Tiktok", "Scott", "Minh Hà", " TT | Ch002\t", "", " ", None, 7, ["Tiktok Bảo"]),
]
AMOUNTS = [
    300,
    "200",
    -50,
    12.5,
    "1.500",
    "1,500",
    "500d",
    "NaN",
    " 1e3 ",
    "1e999",
    0,
    "",
    None,
]
DATES = [
    *(
        1772560800000,
        "1772560799",
        "2026-03-03",
        "2026-03-03 18:30",
        "2026-03-08T02:30:00Z",
    ),
    *(
        "2026-03-03T23:30:00.5-02:30",
        "3/3/2026",
        "03-03-2026 17:00",
        "3.3.2026 9:05:01",
    ),
    *(
        "31/02/2026",
        "1/1/2099",
        "1/1/1500",
        10**9,
        10**12,
        10**17,
        "3 Apr 2026",
        "",
        None,
    ),
]
MONTHS = [
    "T2/2026",
    "T3/2026",
    "Tháng 3/2026",
    "tháng 3/2026",
    "T03/2026",
    "W1",
    "",
    None,
]
HEADERS = [
    (
        "Nguồn khách",
        "Tổng tiền bán",
        "Số box",
        "Ngày mua",
        "Tháng",
        "Tuần",
        "Mã đơn hàng",
    ),
    (
        "Nguồn khách",
        "Số tiền",
        "Số router",
        "Ngày thanh toán",
        "Tháng",
        "Tuần",
        "Bill ID",
    ),
    ("CHANNEL", "Revenue", "So box", "log_date", "Month", "Tuần", "Bill ID"),
]
TARGET_AMOUNTS = [
    "500",
    "2000",
    " 1e3 ",
    "0",
    "-5",
    "0.0000005",
    "1,000",
    "1e40",
    "",
    None,
]


def _random_date(rng: Random) -> date | None:
    return (
        FIRST_DAY + timedelta(rng.randrange(NUM_DAYS)) if rng.random() > 0.05 else None
    )


def _add_duplicates(rng: Random, rows: list) -> list:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 6)
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_snapshots(rng: Random) -> list[dict]:
    rows = []
    for i, video_id in enumerate([None, "", *(f"v{n}" for n in range(22))]):
        published_date, totals = FIRST_DAY + timedelta(i % 9 - 1), [0] * 5
        for age_days in range(NUM_DAYS - i % 9):
            max_increment = 40_000 if rng.random() < 0.06 else 400
            totals = [total + rng.randrange(-20, max_increment) for total in totals]
            row = snapshot(
                video_id,
                published_date + timedelta(age_days),
                *totals,
                channel_name=VIDEO_CHANNELS[i % len(VIDEO_CHANNELS)],
                editor_name="AABb"[i % 4],
                follower_count=rng.randrange(4) * 100,
                published_date=published_date,
                loaded_at=datetime(2026, 3, rng.randint(1, 20), 20),
            )
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2])):
                null_column = rng.choice([name for name in row if name != "loaded_at"])
                faults = [
                    {null_column: None},
                    {null_column: None},
                    {"view_count": 0},
                    {"editor_name": "C"},
                ]
                faults += [
                    {"channel_name": rng.choice(VIDEO_CHANNELS)},
                    {"like_count": 2**40},
                ]
                rows.append(row | rng.choice(faults) if rng.random() < 0.25 else row)
    return _add_duplicates(rng, rows)


def _generate_scrapes(rng: Random, snapshots: list[dict]) -> list[dict]:
    faults = [
        {"view_count": text} for text in ("1.2K", "21.0", "+11", " -1 ", "", "9" * 20)
    ]
    faults += [
        {"log_date": text}
        for text in ("2026-02-30", "28/04/2026", " 2026-03-20 ", None)
    ]
    faults += [
        {"like_count": "n/a", "published_date": "2026"},
        {"video_id": "new"},
        {},
        {},
        {},
    ]
    rows = []
    for row in rng.sample(snapshots, 70):
        updates = rng.choice([{}, {"log_date": _random_date(rng)}, {"view_count": 777}])
        load_metadata = {"loaded_at": datetime(2026, 3, rng.choice([10, 21]), 20)}
        rows.append(to_scrape_row(row | updates | load_metadata) | rng.choice(faults))
    return _add_duplicates(rng, rows)


def _generate_sales(rng: Random) -> list[dict]:
    rows = [
        make_sale(
            rng.choice(SALES_NAMES),
            _random_date(rng),
            rng.choice(
                [100.0, 200.0, 250.5, 300.0, 300.0, 9000.0, 4.0, 0.0, -150.0, None]
            ),
            product_type=rng.choice(["Hardware", "Hardware", "Bundle", None]),
            record_id=rng.choice([None, "", *(f"r{n}" for n in range(40))]),
            channel_raw=rng.choice(SOURCES[:-2]),
            platform=rng.choice(["tiktok", "instagram", None]),
            month_label=rng.choice(MONTHS),
            device_count=rng.choice([1, 1, 2, None]),
            order_count=rng.choice([1, 1, 1, 0, None]),
            created_at=datetime(2026, 2, 25, 8)
            + timedelta(hours=12 * rng.randrange(40)),
        )
        for _ in range(160)
    ]
    return _add_duplicates(rng, rows)


def _generate_item(rng: Random, feed_pos: int) -> object:
    value_pools = SOURCES, AMOUNTS, [1, "2.7", "x", 2**31], DATES, MONTHS, ["W1", ""]
    order_codes = [
        "-",
        " A-17 ",
        "A-17",
        "B-203",
        "C-999",
        "",
        None,
        {"text": "{nested}"},
    ]
    values = [rng.choice(pool) for pool in (*value_pools, order_codes)]
    cells = dict(rng.sample(list(zip(HEADERS[feed_pos], values)), rng.randint(5, 7)))
    record_id = rng.choice(
        [None, None, "", 0, "0", False, 7, *(f"r{n}" for n in range(30))]
    )
    standard_item = {"record_id": record_id, "fields": cells}
    variants = [
        {"id": record_id} | cells,
        standard_item | {"id": "fallback"},
        {"fields": {}},
        "{}",
        None,
    ]
    return rng.choice([standard_item] * 10 + variants)


def _generate_responses(rng: Random) -> list[dict]:
    items_by_feed = [
        [_generate_item(rng, feed_pos) for _ in range(24)] for feed_pos in range(3)
    ]
    # Keyed by (snapshot_id, feed_pos, page_number).
    faults = {
        (2, 0, 1): {"status": 503},
        (6, 1, 0): {"body": '{"sources": [{"record_id": "cut", "fields": {"Chan'},
        (6, 2, 0): {"body": '{"sources": [{"id": "sound"}, {"fields": null}]}'},
        (5, 2, 1): {"body": '{"message": "no sources"}'},
    }
    pages = []
    for snapshot_id in range(1, 9):
        for feed_pos, items in enumerate(items_by_feed[: 2 if snapshot_id == 7 else 3]):
            items[rng.randrange(24)] = _generate_item(rng, feed_pos)
            sampled_items = [entry for entry in items if rng.random() > 0.1]
            regional_sources = {
                "south": sampled_items[:8],
                "count": 3,
                "north": sampled_items[6:14],
                "note": "[{}]",
            }
            for page_number, sources in enumerate(
                [regional_sources, sampled_items[12:]]
            ):
                fetch_metadata = {
                    "fetched_at": RUN_AT
                    + timedelta(minutes=snapshot_id * 3 + page_number)
                }
                fault = faults.get((snapshot_id, feed_pos, page_number), {})
                pages.append(
                    make_response(snapshot_id, feed_pos, sources, page_number)
                    | fetch_metadata
                    | fault
                )
    return rng.sample(pages, len(pages))


def _generate_targets(rng: Random) -> list[dict]:
    rows = [
        {
            "month_label": rng.choice(MONTHS),
            "channel_name": rng.choice(
                ["ch000", "ch001", "Ch002", "ch002", "Nobody", None]
            ),
            "target_revenue": rng.choice(TARGET_AMOUNTS),
            "target_leads": rng.choice(["5", "five", None]),
        }
        for _ in range(60)
    ]
    return _add_duplicates(rng, rows)


def _generate_target_responses(rng: Random) -> list[tuple]:
    rows = _generate_targets(rng)[:12]
    near_duplicates = [
        dict(reversed(row.items())) | {"Note (a.b)": None} for row in rows[:4]
    ]
    near_duplicates += [
        rows[4] | {"target_leads": 5},
        rows[5] | {"note": "x", "NOTE": "y", "": "z"},
    ]
    regions = {
        "a": [{"id": n, "fields": row} for n, row in enumerate(rows)],
        "b": near_duplicates,
    }
    return [
        (4, 200, json.dumps({"sources": [rows[0], {"fields": {}}]})),
        (1, 500, json.dumps({"sources": [{"month_label": "stale"}]})),
        (2, 200, '{"sources": {"a": [{"month_label": "cut'),
        (3, 200, json.dumps({"sources": regions})),
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for every source table, keyed by table name."""
    rng = Random(seed)
    snapshots = _generate_snapshots(rng)
    return {
        "video_snapshots": snapshots,
        "video_scrapes": _generate_scrapes(rng, snapshots),
        "feed_runs": [*runs(1, 2, 3, 4, 5, 6, 7), (9, RUN_AT, None)],
        "feed_responses": _generate_responses(rng),
        "tiktok_sales": _generate_sales(rng),
        "instagram_sales": _generate_sales(rng),
        "legacy_sales": _generate_sales(rng),
        "target_responses": _generate_target_responses(rng),
        "channel_targets": _generate_targets(rng),
        "channel_rules": RULES,
    }
