"""Business settings: order sheet layout and KPI parameters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

TIKTOK = "tiktok"
INSTAGRAM = "instagram"
UNKNOWN = "unknown"
PLATFORMS = (TIKTOK, INSTAGRAM)
SALES_TABLES = {TIKTOK: "tiktok_sales", INSTAGRAM: "instagram_sales"}

# Keywords that map a lowercased sheet header to each order field.
FIELD_KEYWORDS = {
    "channel_raw": ("nguồn khách", "nguon khach", "channel"),
    "amount_text": ("tổng tiền bán", "revenue", "số tiền"),
    "boxes_text": ("số box", "so box"),
    "routers_text": ("số router", "so router"),
    "date_text": ("ngày mua", "log_date", "ngày thanh toán"),
    "week_text": ("tuần",),
    "month_text": ("tháng", "month"),
    "code_text": ("mã đơn hàng", "bill id"),
}

# Maps the second feed's headers to those of the first feed, including its typo.
HEADER_RENAMES = {
    1: {
        "Số tiền": "Tổng tiền bán",
        "Tuần": "Tuần ttrong tháng",
        "Ngày thanh toán": "Ngày mua",
    },
}

# Regexes for the tags that staff enter for each platform, longer spellings first.
PLATFORM_TAGS = {
    TIKTOK: ("tiktok", r"tik[\s\-_.]tok", "tt", "douyin"),
    INSTAGRAM: ("instagram", "insta", "ig", "reels", "reel"),
}


@dataclass(frozen=True)
class Settings:
    """Settings that can be overridden without code changes.

    Attributes:
        feed_positions: Positions of the feeds required for a snapshot to be complete.
        header_renames: Exact header renames, by feed position.
        field_keywords: For each order field, the keywords that map a header to it.
        field_exclusions: For each order field, the keywords that exclude a matching header.
        header_order: The headers to read, after renaming, in priority order. If empty, all
            headers are read in order of appearance.
        platform_tags: For each platform, the tags that identify it in a customer source.
        profile_host: The host of the profile URLs in the video tables.
        time_zone: The time zone used to derive a sale's business date.
        freeform_dates: Whether ingestion also accepts free-form dates such as ``3 Apr 2026``.
        weekly_quota: Posts expected of an editor per channel and week.
        monthly_quota: Posts expected of an editor per channel and month.
        engagement_weight: The weight of one like, comment, share or save relative to one view.
    """

    feed_positions: Sequence[int] = (0, 1, 2)
    header_renames: Mapping[int, Mapping[str, str]] = field(
        default_factory=HEADER_RENAMES.copy
    )
    field_keywords: Mapping[str, Sequence[str]] = field(
        default_factory=FIELD_KEYWORDS.copy
    )
    field_exclusions: Mapping[str, Sequence[str]] = field(default_factory=dict)
    header_order: Sequence[str] = ()
    platform_tags: Mapping[str, Sequence[str]] = field(
        default_factory=PLATFORM_TAGS.copy
    )
    profile_host: str = "tiktok.example"
    time_zone: str = "Asia/Ho_Chi_Minh"
    freeform_dates: bool = False
    weekly_quota: int = 4
    monthly_quota: int = 16
    engagement_weight: int = 5

    @classmethod
    def from_mapping(cls, overrides: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON, using defaults for omitted keys."""
        values = dict(overrides)
        values["field_keywords"] = FIELD_KEYWORDS | values.get("field_keywords", {})
        renames = values.get("header_renames", HEADER_RENAMES)
        values["header_renames"] = {
            int(position): pairs for position, pairs in renames.items()
        }
        return cls(**values)


DEFAULTS = Settings()
