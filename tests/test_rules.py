"""Test rule precedence with large rule tables. Names are synthetic."""

from tests.tables import make_sale, snapshot

MANY_RULES = [
    (2 * (3000 - n) + offset, rule_set, template.format(n % 1500), None, f"handle{n}")
    for n in range(3000)
    for offset, rule_set, template in [
        (0, "sales_handle", "%shop {}"),
        (1, "handle_alias", "n{}"),
    ]
]


def test_lowest_numbered_pattern_rule_takes_precedence(worked):
    sales = [
        make_sale(name, None, 1) for name in ("My Shop 7", "shop 1499", "shop 1500")
    ]
    example = worked("stage_sales", tiktok_sales=sales, channel_rules=MANY_RULES)
    example.only("channel_key").gives(("handle1507",), ("handle2999",), ("shop 1500",))


def test_lowest_numbered_exact_rule_takes_precedence(worked):
    snapshots = [
        snapshot("v", None, channel_name=name) for name in ("@N0", "n1500", None)
    ]
    example = worked(
        "stage_video_stats", video_snapshots=snapshots, channel_rules=MANY_RULES
    )
    example.only("channel_key").gives(("handle1500",), ("n1500",), (None,))
