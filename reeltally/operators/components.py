"""Connected components by iterative graph contraction.

Implements the randomised contraction of Bögeholz, Brand and Todor, "In-database connected
component analysis" (2020). Every node merges into the neighbour with the smallest hash, which
shrinks the graph by a constant factor. A chain of any length therefore takes a logarithmic number
of iterations, and fully contracted components cost nothing in later ones. Every second iteration
orders by node id instead, which collapses a star centred on its smallest node in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from reeltally.operators.joins import join_skewed_aggregate
from reeltally.session import materialize


def build_star_edges(members_df: DataFrame, node_col: str, group_col: str) -> DataFrame:
    """Connect each node to the smallest node in its group, instead of generating all pairs."""
    hubs_df = (
        members_df.groupBy(group_col)
        .agg(F.min(node_col).alias("one"), F.max(node_col).alias("largest"))
        .filter(col("one") != col("largest"))
    )
    return join_skewed_aggregate(members_df, hubs_df, [group_col]).select(
        "one", col(node_col).alias("other")
    )


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = least("one", "other").alias("one"), greatest("one", "other").alias(
        "other"
    )
    canonical_edges_df = edges_df.filter(col("one") != col("other")).select(*endpoints)
    return materialize(canonical_edges_df.distinct(), "links")


def _choose_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint_col: str):
        node_hash = xxhash64(lit(seed), endpoint_col) if seed % 2 else lit(0)
        return struct(node_hash.alias("hash"), col(endpoint_col).alias("node"))

    min_endpoint = least(sort_key("one"), sort_key("other")).alias("winner")
    leaders_df = (
        edges_df.select(explode(array("one", "other")).alias("node"), min_endpoint)
        .groupBy("node")
        .agg(F.min("winner")["node"].alias("component"))
    )
    return materialize(leaders_df, "leaders")


def _relabel_with_leaders(
    df: DataFrame, column: str, leaders_df: DataFrame
) -> DataFrame:
    mapping_df = leaders_df.select(
        col("node").alias(column), col("component").alias("_leader")
    )
    relabelled_df = df.join(mapping_df, column, "left").withColumn(
        column, coalesce("_leader", column)
    )
    return relabelled_df.select(*df.columns)


def with_component(df: DataFrame, node_col: str, edges_df: DataFrame) -> DataFrame:
    """Add ``component``, each node's connected component id given the ``(one, other)`` edges."""
    leader_mappings = []
    edges_df = _deduplicate_edges(edges_df)
    while not edges_df.isEmpty():
        leaders_df = _choose_leaders(edges_df, seed=len(leader_mappings))
        leader_mappings.append(leaders_df)
        edges_df = _deduplicate_edges(
            _relabel_with_leaders(
                _relabel_with_leaders(edges_df, "one", leaders_df), "other", leaders_df
            )
        )

    labelled_df = df.withColumn("component", col(node_col))
    if not leader_mappings:
        return labelled_df
    # Later iterations produce smaller mappings, so compose them in reverse order.
    resolved_df = leader_mappings.pop()
    while leader_mappings:
        resolved_df = _relabel_with_leaders(
            leader_mappings.pop(), "component", resolved_df
        )
    return _relabel_with_leaders(labelled_df, "component", resolved_df)
