"""Data quality checks on the channel names and mapping rules that join sales, videos and targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct

from reeltally.functions.channels import target_lookup_name
from reeltally.functions.columns import all_not_null
from reeltally.functions.metrics import sum_or_zero
from reeltally.functions.text import normalize_name
from reeltally.operators.components import build_star_edges, with_component
from reeltally.operators.dedup import keep_first_per_group
from reeltally.operators.joins import join_skewed_aggregate
from reeltally.operators.similarity import fuzzy_match
from reeltally.plans.reports.staging import with_sales_handle
from reeltally.rules import ChannelRules
from reeltally.session import materialize


def _aggregate_by_sales_name(tiktok_sales: DataFrame, rules: ChannelRules) -> DataFrame:
    """Aggregate orders by channel name first, so that the rules are evaluated once per name."""
    totals_by_name = (
        tiktok_sales.filter(all_not_null("channel_name"))
        .groupBy("channel_name")
        .agg(count("*").alias("order_rows"), sum_or_zero("revenue").alias("revenue"))
    )
    return with_sales_handle(totals_by_name, rules).withColumnRenamed(
        "channel_key", "sales_key"
    )


def find_rule_conflicts(
    tiktok_sales: DataFrame, handles: DataFrame, targets: DataFrame, rules: ChannelRules
) -> DataFrame:
    """Report per sales name whether both rule lists agree and whether it has videos and targets."""
    match_flag = lit(True)
    video_keys = handles.select(
        col("channel_key").alias("sales_key"), match_flag.alias("has_videos")
    )
    target_names = targets.select(
        col("channel_name").alias("target_name"), match_flag.alias("has_target")
    )
    return (
        _aggregate_by_sales_name(tiktok_sales, rules)
        .withColumn(
            "target_name", target_lookup_name(col("channel_name"), rules.target_handle)
        )
        .join(video_keys, "sales_key", "left")
        .join(target_names.distinct(), "target_name", "left")
        .fillna(False, ["has_videos", "has_target"])
        .select(
            "channel_name",
            "sales_key",
            "target_name",
            (normalize_name("target_name") == col("sales_key")).alias("rules_agree"),
            "has_videos",
            "has_target",
            "order_rows",
            "revenue",
        )
    )


def suggest_aliases(
    tiktok_sales: DataFrame, handles: DataFrame, rules: ChannelRules
) -> DataFrame:
    """Suggest the closest handle within edit distance 2 for each sales key that matches no videos.

    Ties go to the handle with more snapshots.
    """
    known_handles = materialize(
        handles.filter(col("channel_key") != "").withColumnRenamed(
            "channel_key", "suggested_handle"
        ),
        "handles",
    )
    unmatched_sales = materialize(
        _aggregate_by_sales_name(tiktok_sales, rules)
        .groupBy("sales_key")
        .agg(F.sum("revenue").alias("revenue"))
        .filter(col("sales_key") != "")
        .join(known_handles, col("sales_key") == col("suggested_handle"), "left_anti"),
        "orphans",
    )
    candidates = fuzzy_match(
        unmatched_sales.select("sales_key"), known_handles.select("suggested_handle")
    )
    order_by = ["distance", desc("snapshot_rows"), "suggested_handle"]
    best_matches = keep_first_per_group(
        candidates.join(known_handles, "suggested_handle"), ["sales_key"], order_by
    )
    return unmatched_sales.join(best_matches, "sales_key", "left").select(
        "sales_key", "suggested_handle", "distance", "revenue"
    )


def cluster_channel_handles(stats: DataFrame) -> DataFrame:
    """Cluster the handles of renamed channels into connected components linked by shared videos.

    A cluster's canonical key is the handle with the most snapshots.
    """
    keyed_stats = stats.filter(col("channel_key") != "")
    handle_videos = materialize(
        keyed_stats.groupBy("channel_key", "video_id").count(), "handle-videos"
    )
    edges = build_star_edges(
        handle_videos.filter(col("video_id") != ""), "channel_key", "video_id"
    )
    handles = handle_videos.groupBy("channel_key").agg(
        F.sum("count").alias("snapshot_rows")
    )
    members = materialize(with_component(handles, "channel_key", edges), "members")
    canonical_handle = F.min(struct(-col("snapshot_rows"), "channel_key"))
    clusters = members.groupBy("component").agg(
        canonical_handle["channel_key"].alias("canonical_key"),
        count("*").alias("cluster_size"),
    )
    return join_skewed_aggregate(members, clusters, ["component"]).select(
        "channel_key", "canonical_key", "snapshot_rows", "cluster_size"
    )
