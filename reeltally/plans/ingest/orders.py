"""Normalize raw order fields into deduplicated orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reeltally.config import DEFAULTS, Settings
from reeltally.functions import channels, dates, numbers
from reeltally.functions.text import null_to_empty, strip
from reeltally.operators.aliases import apply_channel_aliases, fill_missing_platform
from reeltally.operators.dedup import dedup_id_or_row
from reeltally.operators.projections import tag_feed
from reeltally.plans.ingest.freeform import parse_freeform_dates, parse_standard_dates
from reeltally.rules import ChannelRules

# Deduplication key for orders without an ID.
ORDER_DEDUP_COLUMNS = (
    "product_type",
    "channel_raw",
    "week_label",
    "month_label",
    "log_date",
    "revenue",
    "device_count",
    "order_code",
)


def normalize_labels(resolved: DataFrame) -> DataFrame:
    """Normalize the customer source, week, month and order code. Nulls become empty strings."""
    return resolved.withColumns(
        {
            "channel_raw": null_to_empty("channel_raw"),
            "week_label": null_to_empty("week_text"),
            "month_label": dates.shorten_month_label(null_to_empty("month_text")),
            "order_code": strip(null_to_empty("code_text")),
        }
    )


def attribute_channels(
    df: DataFrame, rules: ChannelRules, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split the customer source, ``channel_raw``, into ``platform`` and ``channel_name``."""
    tags = settings.platform_tags
    channel_cols = {
        "platform": channels.classify_platform("channel_raw", tags),
        "channel_name": channels.strip_platform_tag("channel_raw", tags),
    }
    return fill_missing_platform(
        apply_channel_aliases(df.withColumns(channel_cols), rules), rules
    )


def parse_order_values(resolved: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse the raw text fields into ``log_date``, ``revenue`` and ``device_count``."""
    parse_dates = (
        parse_freeform_dates if settings.freeform_dates else parse_standard_dates
    )
    numeric_cols = {
        "revenue": numbers.coerce_amount("amount_text"),
        "device_count": numbers.count_devices("boxes_text", "routers_text"),
    }
    return parse_dates(resolved, settings).drop("date_style").withColumns(numeric_cols)


def normalize_orders(
    resolved: DataFrame, rules: ChannelRules, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per order and snapshot, preserving its position and raw text columns.

    Deduplication runs before platform attribution, so an untagged first occurrence is kept over
    a later duplicate that has a platform tag.
    """
    cleaned = parse_order_values(
        normalize_labels(tag_feed(resolved, col("feed"))), settings
    )
    return attribute_channels(
        dedup_id_or_row(cleaned, ORDER_DEDUP_COLUMNS), rules, settings
    )
