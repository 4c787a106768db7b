"""Prefix-filter signatures built from single rare shingles and combinations of frequent ones.

Based on Wang, Xiao, Qin, Wang, Zhang and Ishikawa, "Local similarity search for unstructured text"
(2016). Shingles in the k-th frequency class are partitioned into groups, and any k shingles from one
group form a signature. A set that shares no signature with n shingles of a group must be missing at
least n - k + 1 of them. The prefix is extended until these misses exceed what the similarity
threshold allows, so two matching sets always share a signature. Combinations are rarely shared by
chance, which keeps the number of candidate pairs low.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from reeltally.llm.arrays import (
    chunk_slices,
    combine_hashes,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    hash64,
)
from reeltally.llm.shingles import LEVEL_SHIFT, SimilarityConfig, frequency_level
from reeltally.llm.tasks import Columns, map_batches

_SHINGLE_BATCH_SIZE = 1 << 18
_GROUP_SHINGLES = 8


def _ranks_within_runs(keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal keys."""
    run_lengths = np.diff(run_offsets(keys))
    return concat_ranges(np.zeros_like(run_lengths), run_lengths)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the size band of each set, ``floor(log2(size))``."""
    return np.frexp(sizes)[1].astype(np.int64) - 1


class _PrefixSignatureBuilder:
    """Generates signatures for a batch of sets. Each array has one element per shared shingle."""

    def __init__(self, shingle_sets: pa.RecordBatch, similarity: SimilarityConfig):
        self._similarity = similarity
        shared_counts = pc.list_value_length(shingle_sets["shared"]).to_numpy()
        self._shingles = shingle_sets["shared"].flatten().to_numpy()
        self._owners = lengths_to_segment_ids(shared_counts)
        self._ids = shingle_sets["id"].to_numpy()[self._owners]
        self._sizes = shingle_sets["size"].to_numpy()[self._owners]
        self._places = (
            self._sizes - shared_counts[self._owners] + _ranks_within_runs(self._owners)
        )
        level_limits = frequency_level(np.array(similarity.class_limits))
        self._classes = np.searchsorted(level_limits, self._shingles >> LEVEL_SHIFT)
        self._least = similarity.least_overlap(self._sizes)

    def __iter__(self) -> Iterator[Columns]:
        rare = np.flatnonzero(
            (self._classes == 0) & (self._sizes - self._places >= self._least)
        )
        yield self._entries(
            self._shingles[rare], rare, self._reach(rare, self._places[rare])
        )
        # Both sets in a pair must use the same grouping, so each set is also indexed in the size
        # bands of any smaller sets it could match.
        own_bands = _size_band(self._sizes)
        min_bands = _size_band(self._least)
        for band_offset in range(int((own_bands - min_bands).max()) + 1):
            frequent = np.flatnonzero(
                (self._classes > 0) & (own_bands - band_offset >= min_bands)
            )
            yield from self._combinations(
                frequent, own_bands[frequent] - band_offset, guest=band_offset > 0
            )

    def _combinations(
        self, indices: np.ndarray, bands: np.ndarray, guest: bool
    ) -> Iterator[Columns]:
        num_groups = self._groups_per_class(1 << bands)
        widths = np.where(num_groups > 0, self._classes[indices] + 1, 1)
        group_ids = self._shingles[indices] % num_groups.clip(1)
        group_keys = combine_hashes(
            combine_hashes(hash64(self._owners[indices]), widths), group_ids
        )
        order = np.argsort(group_keys, kind="stable")
        ranks = _ranks_within_runs(group_keys[order])

        completes_signature = np.empty(len(indices), bool)
        completes_signature[order] = ranks >= widths[order] - 1
        prior_completions = np.cumsum(completes_signature) - completes_signature
        set_starts = np.arange(len(indices)) - _ranks_within_runs(self._owners[indices])
        misses = (
            self._places[indices[set_starts]]
            + prior_completions
            - prior_completions[set_starts]
        )
        in_prefix = completes_signature & (
            self._sizes[indices] - misses >= self._least[indices]
        )
        max_match_sizes = self._reach(indices, misses)
        if guest:
            max_match_sizes = np.minimum(max_match_sizes, (2 << bands) - 1)

        grouped_shingles = self._shingles[indices[order]]
        for width in np.unique(widths):
            first_pos = np.flatnonzero((in_prefix & (widths == width))[order])
            last_pos = order[first_pos]
            signatures = combine_hashes(
                hash64(bands[last_pos]), grouped_shingles[first_pos]
            )
            for _ in range(width - 1):
                fanout = ranks[first_pos]
                first_pos = concat_ranges(first_pos - fanout, fanout)
                last_pos = np.repeat(last_pos, fanout)
                signatures = combine_hashes(
                    np.repeat(signatures, fanout), grouped_shingles[first_pos]
                )
            yield self._entries(
                signatures.view(np.int64), indices[last_pos], max_match_sizes[last_pos]
            )

    def _groups_per_class(self, min_sizes: np.ndarray) -> np.ndarray:
        """Return the number of groups per frequency class, or 0 to index shingles individually.

        More groups keep each one small, but the count is capped so that every prefix terminates.
        """
        slack_per_group = max(sum(range(len(self._similarity.class_limits) + 1)), 1)
        max_groups = (self._similarity.least_overlap(min_sizes) - 1) // slack_per_group
        return np.minimum(min_sizes // _GROUP_SHINGLES, max_groups)

    def _reach(self, indices: np.ndarray, misses: np.ndarray) -> np.ndarray:
        sizes = self._sizes[indices]
        percent = self._similarity.percent
        return (sizes - misses) * (100 + percent) // percent - sizes

    def _entries(
        self, signatures: np.ndarray, indices: np.ndarray, max_match_sizes: np.ndarray
    ) -> Columns:
        return signatures, self._ids[indices], self._sizes[indices], max_match_sizes


def _generate_signatures(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[Columns]:
    for batch in batches:
        for row_slice in chunk_slices(batch["size"].to_numpy(), _SHINGLE_BATCH_SIZE):
            yield from _PrefixSignatureBuilder(batch[row_slice], similarity)


def prefix_signatures(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build an inverted index of ranked shingle sets: ``signature``, ``id``, ``size``, ``reach``.

    ``reach`` is the maximum size of a matching set, assuming this is the first signature the two
    sets share. Every matching pair shares a signature for which each set's ``size`` is at most the
    other's ``reach``.
    """
    candidates_df = shingle_sets.filter(size("shared") > 0).select(
        "id", "size", "shared"
    )
    schema = "signature long, id long, size long, reach long"
    return map_batches(
        candidates_df, partial(_generate_signatures, similarity=similarity), schema
    )
