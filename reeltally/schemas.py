"""Column names and types of the tables that the jobs read and write."""

from __future__ import annotations

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]
ColumnDefaults = Mapping[str, int]

COUNTERS = ("views", "likes", "comments", "shares", "saves")
TOTAL_COLUMNS = tuple(f"total_{counter}" for counter in COUNTERS)
GAIN_COLUMNS = tuple(f"daily_{counter}" for counter in COUNTERS)
RAW_COUNTER_COLUMNS = (
    "view_count",
    "like_count",
    "comment_count",
    "share_count",
    "save_count",
)

# Sort key that gives the arrival order of records within a snapshot.
ARRIVAL_ORDER_COLUMNS = ("feed_pos", "response_id", "item_no")

SALES_SCHEMA = {
    "product_type": "string",
    "record_id": "string",
    "channel_raw": "string",
    "channel_name": "string",
    "platform": "string",
    "week_label": "string",
    "month_label": "string",
    "log_date": "date",
    "revenue": "double",
    "device_count": "int",
    "order_count": "int",
    "created_at": "timestamp_ntz",
}

# Columns added to the sales tables through schema evolution, and the defaults for older rows.
LATER_SALES_COLUMNS = {
    "platform": "string",
    "channel_raw": "string",
    "device_count": "int",
    "order_count": "int",
    "record_id": "string",
    "week_label": "string",
    "month_label": "string",
    "product_type": "string",
}
SALES_DEFAULTS = {"device_count": 0, "order_count": 1}

VIDEO_SNAPSHOTS_SCHEMA = {
    "video_id": "string",
    "channel_name": "string",
    "editor_name": "string",
    **dict.fromkeys(RAW_COUNTER_COLUMNS, "bigint"),
    "follower_count": "bigint",
    "log_date": "date",
    "published_date": "date",
    "loaded_at": "timestamp_ntz",
}

VIDEO_STATS_SCHEMA = {
    "video_id": "string",
    "channel_key": "string",
    "editor_name": "string",
    **dict.fromkeys(TOTAL_COLUMNS, "bigint"),
    "follower_count": "bigint",
    "log_date": "date",
    "published_date": "date",
}
VIDEO_DAYS_SCHEMA = VIDEO_STATS_SCHEMA | {"loaded_at": "timestamp_ntz"}

TARGETS_SCHEMA = dict.fromkeys(
    ("month_label", "channel_name", "target_revenue", "target_leads"), "string"
)

DAILY_PERFORMANCE_SCHEMA = {
    "log_date": "date",
    "channel_key": "string",
    "editor_name": "string",
    "total_views": "bigint",
    "total_engagement": "bigint",
    "total_likes": "bigint",
    "total_comments": "bigint",
    "total_shares": "bigint",
    "total_saves": "bigint",
    "viral_score": "bigint",
    "new_videos": "bigint",
    "revenue": "double",
    "leads": "bigint",
}

SOURCE_SCHEMAS: Mapping[str, ColumnTypes] = {
    "video_snapshots": VIDEO_SNAPSHOTS_SCHEMA,
    "video_scrapes": dict.fromkeys(VIDEO_SNAPSHOTS_SCHEMA, "string")
    | {"loaded_at": "timestamp_ntz"},
    "feed_runs": {
        "snapshot_id": "bigint",
        "run_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
    },
    "feed_responses": {
        "response_id": "bigint",
        "snapshot_id": "bigint",
        "feed": "string",
        "feed_pos": "int",
        "status": "int",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "tiktok_sales": SALES_SCHEMA,
    "instagram_sales": SALES_SCHEMA,
    "legacy_sales": {
        name: dtype
        for name, dtype in SALES_SCHEMA.items()
        if name not in LATER_SALES_COLUMNS
    },
    "target_responses": {"response_id": "bigint", "status": "int", "body": "string"},
    "channel_targets": TARGETS_SCHEMA,
    "channel_rules": {
        "rule_id": "bigint",
        "rule_set": "string",
        "match_text": "string",
        "unless_text": "string",
        "maps_to": "string",
    },
}


def quote_identifier(name: str) -> str:
    """Quote a column or table name for Spark SQL, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: ColumnTypes) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in schema.items()
    )
