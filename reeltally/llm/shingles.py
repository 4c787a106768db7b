"""Shingle sets for the distinct texts of a corpus, sorted by ascending document frequency.

Texts are hash-partitioned into blocks of bounded size. Each block pre-aggregates its shingle counts,
sends them to the buckets that own those shingles, and receives the corpus-wide frequencies back. A
shingle is therefore shuffled once per block, no matter how many texts contain it, and all the data
for one (block, bucket) pair is packed into a single row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    octet_length,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from reeltally.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    from_binary_array,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
    to_binary_array,
)
from reeltally.llm.tasks import (
    Columns,
    map_batches,
    map_cogroups,
    map_groups,
    get_shuffle_partitions,
    split_text_batches,
    as_utf8_text,
)
from reeltally.llm.words import TokenizedTexts, window_hashes

# The most significant byte of a shingle stores its frequency level, so the rarest sort first.
LEVEL_SHIFT = 56

_BLOCK_BYTES = 5 << 20
_MAX_CACHED_KEYS = 1 << 18
_SETS_SCHEMA = "text_key binary, id long, size long, shared array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Two texts match when their sets of ``width``-word shingles are at least ``percent`` % similar.

    Shingles with a document frequency of up to about ``class_limits[0]`` are indexed individually,
    those up to the next limit in pairs, and the rest in triples. The limits affect only the cost of
    the join, not its result.
    """

    width: int = 5
    percent: int = 75
    class_limits: tuple[int, ...] = (32, 32_768)

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )
        if len(self.class_limits) > 2:
            raise ValueError(
                "combinations of more than three shingles are too many to index"
            )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles a set of each size must share with a match."""
        return -(-sizes * self.percent // 100)


def frequency_level(counts: np.ndarray) -> np.ndarray:
    """Quantize document frequencies to a log scale from 0 (a single text) to 127."""
    return np.ceil(3 * np.log2(counts)).clip(max=127).astype(np.uint8)


def text_key() -> Column:
    """Return a 128-bit hash of the text, used to identify exact duplicates."""
    return substring(unhex(sha2(as_utf8_text(), 256)), 1, 16).alias("text_key")


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes and count. Short texts are padded to one shingle."""
    words = TokenizedTexts.lowered(texts)
    offsets = lengths_to_offsets(
        np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    )
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    shingles, _, text_indices = window_hashes(padded_hashes, offsets, width)
    for text_shingles in np.split(shingles, run_offsets(text_indices)[1:-1]):
        text_shingles.sort()
    unique_indices = run_offsets(combine_hashes(shingles, text_indices))[:-1]
    return shingles[unique_indices], np.bincount(
        text_indices[unique_indices], minlength=len(texts)
    )


def _block_shingle_sets(
    block: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the shingles, set sizes and keys of a block's distinct texts, sorted by key."""
    keys = pc.unique(block["text_key"]).sort()
    unique_texts = block.take(pc.index_in(keys, block["text_key"].combine_chunks()))
    batch_sets = [
        _shingle_sets(batch["text"], width)
        for batch in split_text_batches(unique_texts.to_batches())
    ]
    shingles, sizes = map(np.concatenate, zip(*batch_sets))
    return shingles, sizes, keys


def _count_block_shingles(block: pa.Table, width: int, buckets: int) -> Columns:
    """Count a block's shingles in hash order, returning one row per bucket (hash range).

    Within a bucket, shingles are identified by 32 bits of their hash. A collision inflates a
    shingle's frequency equally for every block, so the global ordering stays consistent.
    """
    shingles = np.sort(_block_shingle_sets(block, width)[0])
    shingle_offsets = run_offsets(shingles)
    unique_shingles = shingles[shingle_offsets[:-1]]
    bucket_ids = (unique_shingles >> 32) * np.uint64(buckets) >> 32
    bucket_offsets = run_offsets(bucket_ids)
    return [
        bucket_ids[bucket_offsets[:-1]].astype(np.int64),
        np.full(len(bucket_offsets) - 1, block["block"][0].as_py()),
        to_binary_array(unique_shingles.astype(np.uint32), bucket_offsets),
        to_binary_array(np.diff(shingle_offsets).astype(np.uint32), bucket_offsets),
    ]


def _aggregate_frequency_levels(requests: pa.Table) -> Columns:
    """Sum a bucket's shingle counts and return each block's frequency levels in request order."""
    shingles, block_offsets = from_binary_array(requests["shingles"], np.uint32)
    order = np.argsort(shingles)
    shingle_offsets = run_offsets(shingles[order])
    totals = segment_sums(
        from_binary_array(requests["counts"], np.uint32)[0][order], shingle_offsets
    )
    levels = np.empty(len(shingles), np.uint8)
    levels[order] = np.repeat(frequency_level(totals), np.diff(shingle_offsets))
    return [
        requests["block"],
        requests["bucket"],
        to_binary_array(levels, block_offsets),
    ]


def _rank_block_shingles(
    block: pa.Table, answers: pa.Table, similarity: SimilarityConfig
) -> Columns:
    shingles, sizes, keys = _block_shingle_sets(block, similarity.width)
    order = np.argsort(shingles)
    global_levels, _ = from_binary_array(answers.sort_by("bucket")["levels"])
    levels = np.empty(len(shingles), np.uint8)
    levels[order] = np.repeat(global_levels, np.diff(run_offsets(shingles[order])))

    shared_counts = segment_sums(levels > 0, lengths_to_offsets(sizes))
    shared_counts[shared_counts < similarity.least_overlap(sizes)] = 0
    keep_mask = (levels > 0) & np.repeat(shared_counts > 0, sizes)
    ranked = levels[keep_mask].astype(np.int64) << LEVEL_SHIFT | (
        shingles[keep_mask] >> 8
    ).astype(np.int64)
    ranked = ranked[np.lexsort((ranked, lengths_to_segment_ids(shared_counts)))]
    rarity = segment_sums(
        np.exp2(levels / np.float32(-3)), lengths_to_offsets(sizes)
    ) / sizes.clip(1)
    row_ids = block["block"][0].as_py() << 24 | np.arange(len(keys))
    ids = (rarity * 1023).astype(np.int64) << 53 | row_ids
    return [
        keys,
        ids,
        sizes,
        pa.ListArray.from_arrays(lengths_to_offsets(shared_counts), ranked),
    ]


def _deduplicate_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Deduplicate texts within a task (best effort), using a bounded cache of recent keys."""
    seen: set[bytes] = set()
    for batch in batches:
        if len(seen) > _MAX_CACHED_KEYS:
            seen.clear()
        keys = batch["text_key"].to_pylist()
        unseen_rows = {
            key: row_index for row_index, key in enumerate(keys) if key not in seen
        }
        seen.update(unseen_rows)
        yield batch.take(pa.array(unseen_rows.values(), pa.int64())).columns


def build_ranked_shingle_sets(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per distinct text with its ``text_key``, ``id`` and shingle set ``size``.

    ``shared`` lists the shingles that also occur in another text, rarest first, since only those can
    contribute to an overlap. It is empty if there are too few to reach the similarity threshold.
    Texts with more frequent shingles get smaller ids, so the smallest id in a group of near
    duplicates belongs to its most representative text.
    """
    texts_df = documents.select(as_utf8_text()).filter(col("text").isNotNull())
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_blocks = max(
        math.ceil(total_bytes / _BLOCK_BYTES),
        get_shuffle_partitions(documents.sparkSession),
    )
    keyed_df = texts_df.select("text", text_key())
    blocks_df = map_batches(
        keyed_df, _deduplicate_texts, "text string, text_key binary"
    )
    blocks_df = blocks_df.withColumn(
        "block", pmod(xxhash64("text_key"), num_blocks)
    ).repartition("block")
    counts_df = map_groups(
        blocks_df,
        ["block"],
        partial(_count_block_shingles, width=similarity.width, buckets=num_blocks),
        "bucket long, block long, shingles binary, counts binary",
    )
    levels_df = map_groups(
        counts_df,
        ["bucket"],
        _aggregate_frequency_levels,
        "block long, bucket long, levels binary",
    )
    rank_shingles = partial(_rank_block_shingles, similarity=similarity)
    return map_cogroups(blocks_df, levels_df, "block", rank_shingles, _SETS_SCHEMA)
