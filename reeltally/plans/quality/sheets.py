"""Data quality checks on the manually entered order sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_union,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    forall,
    inline,
    lag,
    length,
    lit,
    lower,
    map_filter,
    map_keys,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from reeltally.config import DEFAULTS, INSTAGRAM, TIKTOK, UNKNOWN, Settings
from reeltally.functions import dates
from reeltally.functions.numbers import parse_number
from reeltally.functions.text import empty_to_null
from reeltally.operators.components import build_star_edges, with_component
from reeltally.operators.dedup import canonicalize_cells
from reeltally.operators.joins import join_skewed_aggregate
from reeltally.schemas import ARRIVAL_ORDER_COLUMNS
from reeltally.session import materialize

# Shorter order codes are placeholders such as "-", which unrelated orders share.
MIN_CODE_LENGTH = 4


def faulty_orders(orders: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per order and failed check, with the raw input text for staff to correct."""
    order_date = col("log_date")
    date_text = col("date_text")
    run_date = dates.to_business_date(
        dates.ntz_to_timestamp(col("created_at")), settings.time_zone
    )

    def flag_fault(name: str, condition: Column, raw_text: Column) -> Column:
        return when(
            condition, struct(lit(name).alias("fault"), raw_text.alias("typed_text"))
        )

    month_mismatch = col("month_label") != dates.format_month_label(order_date)
    faults = array(
        flag_fault("no_id", col("record_id").isNull(), lit(None).cast("string")),
        flag_fault(
            "no_platform", col("platform") == UNKNOWN, empty_to_null("channel_raw")
        ),
        flag_fault("bad_date", order_date.isNull(), date_text),
        flag_fault("future_date", order_date > run_date, date_text),
        flag_fault(
            "bad_amount", parse_number("amount_text").isNull(), col("amount_text")
        ),
        flag_fault("wrong_month", month_mismatch, col("month_text")),
    )
    return orders.select(
        "response_id", "item_no", "record_id", inline(array_compact(faults))
    )


def untagged_revenue(orders: DataFrame) -> DataFrame:
    """Total the untagged orders per channel name and suggest that name's most common platform."""
    platform = col("platform")
    tiktok_count = col("tiktok_orders")
    instagram_count = col("instagram_orders")
    top_platform = when(tiktok_count > instagram_count, TIKTOK).when(
        instagram_count > tiktok_count, INSTAGRAM
    )
    return (
        orders.groupBy(lower("channel_name").alias("name_key"))
        .agg(
            count_if(platform == UNKNOWN).alias("lost_orders"),
            F.sum(when(platform == UNKNOWN, col("revenue"))).alias("lost_revenue"),
            count_if(platform == TIKTOK).alias("tiktok_orders"),
            count_if(platform == INSTAGRAM).alias("instagram_orders"),
        )
        .filter(col("lost_orders") > 0)
        .withColumn("suggested_platform", top_platform)
    )


def _count_records_by_header(records: DataFrame) -> DataFrame:
    """Count records per snapshot, feed and header. The null header holds the total record count."""
    populated_headers = map_keys(map_filter("cells", lambda _, text: text != ""))
    layout_counts = records.groupBy(
        "snapshot_id",
        "feed_pos",
        map_keys("cells").alias("headers"),
        populated_headers.alias("with_text"),
    ).count()
    headers = array_union("headers", array(lit(None).cast("string")))
    has_text = array_contains("with_text", col("header"))
    return (
        layout_counts.withColumn("header", explode(headers))
        .groupBy("snapshot_id", "feed_pos", "header")
        .agg(
            F.sum("count").alias("records"),
            F.sum(when(has_text, col("count")).otherwise(0)).alias("filled"),
        )
    )


def detect_header_drift(records: DataFrame) -> DataFrame:
    """Report each header's fill rate per feed and snapshot, and whether it was added or removed."""
    fetch_keys = ["snapshot_id", "feed_pos"]
    counts = materialize(_count_records_by_header(records), "header-counts")
    current_headers = counts.filter(col("header").isNotNull())
    feed_window = Window.partitionBy("feed_pos").orderBy("snapshot_id")
    fetches = counts.filter(col("header").isNull()).select(
        *fetch_keys,
        col("records").alias("all_records"),
        lag("snapshot_id").over(feed_window).alias("previous_id"),
    )
    previous_headers = (
        current_headers.withColumnRenamed("snapshot_id", "previous_id")
        .join(fetches, ["previous_id", "feed_pos"])
        .select(*fetch_keys, "header", lit(True).alias("seen_before"))
    )
    drift = (
        when(col("previous_id").isNull(), "first")
        .when(col("seen_before").isNull(), "new")
        .when(col("records") == 0, "gone")
        .otherwise("kept")
    )
    fill_rate = (col("filled") / col("all_records")).alias("fill_rate")
    return (
        current_headers.join(previous_headers, [*fetch_keys, "header"], "full")
        .fillna(0, ["records", "filled"])
        .join(fetches, fetch_keys)
        .select(
            *fetch_keys, "header", "records", "filled", fill_rate, drift.alias("drift")
        )
    )


def find_conflicting_duplicates(records: DataFrame) -> DataFrame:
    """List record ids with conflicting duplicates in a snapshot, and the copy ingestion keeps."""
    content = canonicalize_cells(col("cells"), ignored_headers=["id", "record_id"])
    # Compare hashes to avoid shuffling the cells themselves.
    content_hash = unhex(sha2(to_json(content), 256))
    first_arrival = F.min(struct(*ARRIVAL_ORDER_COLUMNS))
    return (
        records.filter(col("record_id").isNotNull())
        .groupBy("snapshot_id", "record_id")
        .agg(
            count("*").alias("copies"),
            count_distinct(content_hash).alias("variants"),
            size(collect_set("feed_pos")).cast("bigint").alias("feeds"),
            first_arrival["response_id"].alias("kept_response_id"),
            first_arrival["item_no"].alias("kept_item_no"),
        )
        .filter(col("variants") > 1)
    )


def duplicate_order_clusters(orders: DataFrame) -> DataFrame:
    """Cluster likely duplicate orders within one snapshot using connected components.

    Two orders are linked if they share an order code, or the same source, date and amount.
    """
    order_code = col("order_code")
    composite_key = array(empty_to_null("channel_raw"), "date_text", "amount_text")
    match_keys = array(
        when(length(order_code) >= MIN_CODE_LENGTH, array(order_code)),
        when(forall(composite_key, lambda text: text.isNotNull()), composite_key),
    )
    keyed_orders = materialize(
        orders.select(
            struct(*ARRIVAL_ORDER_COLUMNS).alias("order"),
            "record_id",
            array_compact(match_keys).alias("marks"),
        ),
        "order-marks",
    )
    edges = build_star_edges(
        keyed_orders.select("order", explode("marks").alias("mark")), "order", "mark"
    )
    members = materialize(
        with_component(keyed_orders.drop("marks"), "order", edges), "members"
    )
    clusters = (
        members.groupBy("component")
        .agg(F.min("order").alias("lead"), count("*").alias("cluster_size"))
        .filter(col("cluster_size") > 1)
    )
    return join_skewed_aggregate(members, clusters, ["component"]).select(
        "order.response_id",
        "order.item_no",
        "record_id",
        col("lead.response_id").alias("lead_response_id"),
        col("lead.item_no").alias("lead_item_no"),
        "cluster_size",
    )
