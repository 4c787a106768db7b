"""Validate order feed snapshots before they overwrite the sales tables.

A load replaces all orders, so a snapshot with a missing page would silently delete that page's orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    size,
    when,
)

from reeltally.config import DEFAULTS, Settings
from reeltally.operators.headers import has_field
from reeltally.operators.unions import union_all
from reeltally.sources.responses import HTTP_OK, MALFORMED

LOADABLE = "loadable"

_LANDING_COUNT_COLUMNS = ("responses", "feeds", "failed")
_CONTENT_COUNT_COLUMNS = ("malformed", "records", "with_channel")


def check_landing(
    runs: DataFrame, responses: DataFrame, settings: Settings
) -> DataFrame:
    """Validate each snapshot without reading response bodies. ``landing_fault`` is null if it passes."""
    is_expected_feed = col("feed_pos").isin(*settings.feed_positions)
    runs_and_responses = union_all([runs, responses])
    counts = runs_and_responses.groupBy("snapshot_id").agg(
        F.max("finished_at").alias("finished_at"),
        count("response_id").alias("responses"),
        size(collect_set(when(is_expected_feed, col("feed_pos"))))
        .cast("bigint")
        .alias("feeds"),
        count_if(col("status") != HTTP_OK).alias("failed"),
    )
    failure_reason = (
        when(col("finished_at").isNull(), "unfinished")
        .when(col("feeds") < len(settings.feed_positions), "missing_feed")
        .when(col("failed") > 0, "failed_response")
    )
    return counts.select(
        "snapshot_id", *_LANDING_COUNT_COLUMNS, failure_reason.alias("landing_fault")
    )


def check_feeds_present(pages: DataFrame) -> DataFrame:
    """Count, per snapshot, the feeds that responded and those that returned at least one record."""
    non_empty_feed_pos = when(array_size("records") > 0, col("feed_pos"))
    return (
        pages.groupBy("snapshot_id")
        .agg(
            count_distinct("feed_pos").alias("feeds"),
            count_distinct(non_empty_feed_pos).alias("feeds_with_records"),
        )
        .withColumn("passed", col("feeds_with_records") > 0)
    )


def count_content(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count each snapshot's malformed pages, records, and records with a channel.

    The ``records`` input includes the marker row for each page.
    """
    return records.groupBy("snapshot_id").agg(
        count_if(col("page_state") == MALFORMED).alias("malformed"),
        count("item_no").alias("records"),
        count_if(has_field("channel_raw", settings)).alias("with_channel"),
    )


def content_validation_status() -> Column:
    """Derive the validation status of a fully landed snapshot from its content counts."""
    return (
        when(col("malformed") > 0, "malformed")
        .when(col("records") == 0, "empty")
        .when(col("with_channel") == 0, "no_channel")
        .otherwise(LOADABLE)
    )


def combine_validation_results(
    landing_checks: DataFrame, content_counts: DataFrame
) -> DataFrame:
    """Return each snapshot's counts and its first rejection reason, or ``loadable`` if it has none."""
    status = coalesce("landing_fault", content_validation_status()).alias("verdict")
    return (
        landing_checks.join(content_counts, "snapshot_id", "left")
        .fillna(0, list(_CONTENT_COUNT_COLUMNS))
        .select("snapshot_id", *_LANDING_COUNT_COLUMNS, *_CONTENT_COUNT_COLUMNS, status)
    )
