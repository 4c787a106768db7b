"""Near-duplicate clustering using an exact Jaccard similarity join on word shingles.

Identical texts share one shingle set. Sets with a common prefix signature are candidate pairs,
which are verified against the sets themselves. Clustering avoids enumerating all pairs within a
component: each set is first compared with one hub per signature, which connects most of a
component, and after that only sets still in different components are compared. No link that could
change a component is skipped.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reeltally.llm.shingles import SimilarityConfig, build_ranked_shingle_sets, text_key
from reeltally.llm.signatures import prefix_signatures
from reeltally.llm.tasks import nest_other_columns, unnest_other_columns
from reeltally.operators.components import with_component
from reeltally.operators.joins import join_skewed_aggregate
from reeltally.session import materialize, materialize_and_cleanup

# Frequent signatures are salted into buckets of about this many sets to limit join skew.
_SETS_PER_SALT = 256
# Retry with new hubs while more than this many pairs remain per index entry, provided that each
# round at least halves the pair count.
_PAIRS_PER_ENTRY = 32
_INDEX_COLUMNS = ("signature", "id", "size", "reach", "component")


class SimilarTexts(NamedTuple):
    """Similarity ``links`` between distinct texts, and the ``members`` (documents) of each text."""

    links: DataFrame
    members: DataFrame


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the ``(id, partner)`` pairs that meet the similarity threshold, and add ``jaccard``."""
    left_sets = sets.select("id", "size", "shared")
    right_sets = left_sets.toDF("partner", "partner_size", "partner_shared")
    overlap = size(array_intersect("shared", "partner_shared")).cast("long")
    total_size = col("size") + col("partner_size")
    return (
        pairs.join(left_sets, "id")
        .join(right_sets, "partner")
        .filter(overlap * (100 + percent) >= percent * total_size)
        .select(*pairs.columns, (overlap / (total_size - overlap)).alias("jaccard"))
    )


def _hub_candidate_pairs(entries: DataFrame, attempt: int) -> DataFrame:
    """Pair each set with its signatures' hubs: the most typical set, or a random one on retries."""
    sort_key = xxhash64("id", lit(attempt)) if attempt else col("id")
    hub = F.min(struct(sort_key.alias("draw"), *_INDEX_COLUMNS[1:])).alias("hub")
    hubs = entries.filter(col("reach") >= col("size")).groupBy("signature").agg(hub)
    return _filter_candidate_pairs(
        join_skewed_aggregate(entries, hubs, ["signature"]), "hub"
    )


def _filter_candidate_pairs(candidates: DataFrame, partner_col: str) -> DataFrame:
    """Return distinct cross-component pairs where neither size exceeds the other's ``reach``."""
    other = col(partner_col)
    return (
        candidates.filter(col("component") != other["component"])
        .filter((col("size") <= other["reach"]) & (other["size"] <= col("reach")))
        .select(
            "id",
            other["id"].alias("partner"),
            col("component").alias("one"),
            other["component"].alias("other"),
        )
        .distinct()
    )


def _unresolved_entries(entries: DataFrame) -> DataFrame:
    """Keep the entries that may still link to another component.

    Adds each signature's largest component as ``main`` and its entry count as ``members``.
    """
    component_stats = entries.groupBy("signature", "component").agg(
        F.count("*").alias("members"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    mixed_signatures = (
        component_stats.groupBy("signature")
        .agg(
            F.max(struct("members", "component"))["component"].alias("main"),
            F.sum("members").alias("members"),
            F.max("members").alias("main_members"),
            F.min("size").alias("min_size"),
            F.max("reach").alias("max_reach"),
        )
        .filter(col("members") > col("main_members"))
    )
    size_filter = (col("reach") >= col("min_size")) & (col("size") <= col("max_reach"))
    mixed_entries = join_skewed_aggregate(entries, mixed_signatures, ["signature"])
    return mixed_entries.filter(size_filter).select(*_INDEX_COLUMNS, "main", "members")


def _remaining_candidate_pairs(unresolved: DataFrame) -> DataFrame:
    """Per signature, pair sets outside the largest component with all sets in other components."""
    n_salts = ceil(col("members") / _SETS_PER_SALT)
    minority_entries = unresolved.filter(col("component") != col("main")).select(
        "signature",
        explode(sequence(lit(0), n_salts - 1)).alias("lane"),
        struct(*_INDEX_COLUMNS[1:]).alias("outsider"),
    )
    candidates = unresolved.withColumn("lane", pmod(xxhash64("id"), n_salts)).join(
        minority_entries, ["signature", "lane"]
    )
    is_canonical = (col("component") == col("main")) | (col("id") < col("outsider.id"))
    return _filter_candidate_pairs(candidates.filter(is_canonical), "outsider")


def _compute_component_merges(links: DataFrame) -> DataFrame:
    """Map each linked component (``was``) to the ``component`` it merges into."""
    links = materialize(links.select("one", "other").distinct(), "links")
    vertices = links.select(explode(array("one", "other")).alias("was")).distinct()
    return materialize(with_component(vertices, "was", links), "merges")


def _apply_component_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    joined = df.withColumnRenamed("component", "was").join(merges, "was", "left")
    return joined.withColumn("component", coalesce("component", "was")).select(
        *df.columns
    )


def _build_signature_index(
    documents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts' shingle sets and index entries, with one component per set."""
    sets = materialize(build_ranked_shingle_sets(documents, similarity), "sets")
    entries = materialize(prefix_signatures(sets, similarity), "signatures")
    return sets, entries.withColumn("component", col("id"))


def _cluster_shingle_sets(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the set ``size`` and connected ``component`` for each distinct ``text_key``."""
    sets, entries = _build_signature_index(documents, similarity)
    candidate_sets = sets.filter(size("shared") > 0)
    components = sets.select("text_key", "size", col("id").alias("component"))

    prev_n_pairs = float("inf")
    for attempt in count():
        merges = _compute_component_merges(
            _verified(
                _hub_candidate_pairs(entries, attempt),
                candidate_sets,
                similarity.percent,
            )
        )
        components = _apply_component_merges(components, merges)
        unresolved = materialize(
            _unresolved_entries(_apply_component_merges(entries, merges)), "unsettled"
        )
        pair_count = when(
            col("component") != col("main"), col("members").cast("double")
        )
        n_entries, n_pairs = unresolved.agg(F.count("*"), F.sum(pair_count)).first()
        if not n_pairs:
            return components
        if n_pairs <= _PAIRS_PER_ENTRY * n_entries or n_pairs > prev_n_pairs / 2:
            break
        entries = unresolved.select(*_INDEX_COLUMNS)
        prev_n_pairs = n_pairs
    links = _verified(
        _remaining_candidate_pairs(unresolved), candidate_sets, similarity.percent
    )
    return _apply_component_merges(components, _compute_component_merges(links))


def _assign_document_components(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map ``doc_id`` and ``text_key`` to ``size`` and ``component`` (null if there are no words)."""
    components = _cluster_shingle_sets(documents, similarity).filter(col("size") > 0)
    return documents.select("doc_id", text_key()).join(components, "text_key", "left")


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for every row.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the
    shingle width is a single shingle. ``component_id`` is the smallest ``doc_id`` in the connected
    component. A text that is null or has no words has no shingles and is a singleton component.
    Duplicate rows each get a result, and other columns are ignored. Shingles are compared by
    56-bit hashes.
    """

    def build_groups() -> DataFrame:
        members = materialize(
            _assign_document_components(documents, similarity).drop("text_key"),
            "members",
        )
        groups = members.groupBy("component").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("rows")
        )
        return members.join(materialize(groups, "groups"), "component", "left").select(
            "doc_id",
            coalesce("size", lit(0)).alias("n_shingles"),
            coalesce("first", "doc_id").alias("component_id"),
            coalesce("rows", lit(1)).alias("component_size"),
        )

    return materialize_and_cleanup(
        documents.sparkSession, build_groups, "near-duplicates"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest ``doc_id``, with all columns.

    Null ids sort last, and ties are broken by a digest of the text. Rows with no words have no
    links and are only deduplicated by id and text. Selecting the rows shuffles the texts only once.
    """

    def select_representatives() -> DataFrame:
        row_key = struct("doc_id", "text_key").alias("row")
        min_key = F.min(struct(isnull("doc_id"), row_key))["row"].alias("row")
        singleton_key = when(isnull("component"), row_key)
        return (
            _assign_document_components(documents, similarity)
            .groupBy("component", singleton_key)
            .agg(min_key)
            .select("row")
        )

    representatives = materialize_and_cleanup(
        documents.sparkSession, select_representatives, "firsts"
    )
    keyed = nest_other_columns(documents).withColumn(
        "row", struct("others.doc_id", text_key())
    )
    return unnest_other_columns(
        keyed.dropDuplicates(["row"]).join(representatives, "row", "semi"),
        documents.columns,
    )


def find_similar_texts(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarTexts:
    """Return all similar pairs of distinct texts, for callers that need more than the components.

    A text's ``text_id`` is the smallest ``doc_id`` among its exact duplicates. ``members`` maps each
    row's ``doc_id`` to its ``text_id``. ``links`` lists each pair once as ``text_id``, ``other_id``
    and ``jaccard``, with the smaller id first. Null texts count as one text which, like any text
    with no words, has no links. Exact duplicates add no pairs, but the cost scales with the number
    of near-duplicate pairs.
    """
    key = coalesce(text_key(), lit(b"")).alias("text_key")
    keyed = materialize(documents.select("doc_id", key), "keys")
    text_ids = materialize(
        keyed.groupBy("text_key").agg(F.min("doc_id").alias("text_id")), "names"
    )

    def build_links() -> DataFrame:
        sets, entries = _build_signature_index(documents, similarity)
        candidates = _remaining_candidate_pairs(
            materialize(_unresolved_entries(entries), "unsettled")
        )
        endpoints = least("id", "partner"), greatest("id", "partner")
        pairs = candidates.select(*endpoints).toDF("id", "partner").distinct()
        id_mapping = sets.join(text_ids, "text_key").select("id", "text_id")
        sorted_ids = sort_array(array("text_id", "other_id"))
        return (
            _verified(pairs, sets.filter(size("shared") > 0), similarity.percent)
            .join(id_mapping, "id")
            .join(id_mapping.toDF("partner", "other_id"), "partner")
            .select(
                sorted_ids[0].alias("text_id"),
                sorted_ids[1].alias("other_id"),
                "jaccard",
            )
        )

    members = join_skewed_aggregate(keyed, text_ids, ["text_key"]).select(
        "doc_id", "text_id"
    )
    return SimilarTexts(
        materialize_and_cleanup(documents.sparkSession, build_links, "links"), members
    )
