"""Detect benchmark items in a corpus with greedy string tiling, even if their parts are reordered.

Texts are compared as lowercase words without punctuation. A seed is an n-gram of ``min_tile`` words
that a document shares with an item. Every tile consists of seeds, so an item's seed coverage is an
upper bound on its tile coverage. Only pairs that pass this filter are tiled, and only on the words
of their own seeds, so the cost per item does not grow when a text contains many items.
The algorithm follows Wise, "String similarity via greedy string tiling and running Karp-Rabin
matching" (1993).

The corpus is never shuffled. The benchmark is split into shards of bounded size, and each task
joins its documents' seeds to one broadcast shard.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from reeltally.llm.arrays import chunk_slices, concat_ranges, run_offsets, segment_sums
from reeltally.llm.tasks import (
    Columns,
    TextKernel,
    columns_except,
    map_texts,
    nest_other_columns,
    as_utf8_text,
    unnest_other_columns,
    unique_column_name,
)
from reeltally.llm.words import TokenizedTexts, window_hashes
from reeltally.session import materialize

# The base must be odd so that its powers are invertible modulo 2 ** 64.
_HASH_BASE = 0x9FB21C651E98DF25
_SEED_BATCH_SIZE = 1 << 20
_MATCHES_SCHEMA = (
    "array<struct<item_id: long, coverage: double, n_tiles: int, longest_tile: int>>"
)


class _RollingHash:
    """Karp-Rabin hashes for windows of any width, computed from a single prefix sum."""

    def __init__(self, words: np.ndarray):
        powers = np.cumprod(np.full(len(words), _HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(words), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        self._running = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(words * powers)]
        )
        self.marked = np.zeros(len(words), bool)

    def unmarked_windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and start positions of the windows that contain no marked word."""
        marked_counts = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(marked_counts[width:] == marked_counts[:-width])
        hashes = (
            self._running[starts + width] - self._running[starts]
        ) * self._inverses[starts]
        return hashes, starts


def greedy_tiles(
    item: np.ndarray, text: np.ndarray, min_tile: int
) -> list[tuple[int, int, int]]:
    """Tile two sequences of word hashes, returning ``(item_start, text_start, length)`` tuples.

    The longest match of unmarked words is marked first. Ties are broken by the earliest position
    in the item, then in the text.
    """
    left = _RollingHash(item)
    right = _RollingHash(text)

    def has_common_window(width: int) -> bool:
        return np.isin(
            left.unmarked_windows(width)[0], right.unmarked_windows(width)[0]
        ).any()

    tiles, max_width = [], min(len(item), len(text))
    while max_width >= min_tile and has_common_window(min_tile):
        width = min_tile
        while width < max_width:
            mid = (width + max_width + 1) // 2
            width, max_width = (
                (mid, max_width) if has_common_window(mid) else (width, mid - 1)
            )
        starts_by_hash = defaultdict(list)
        for window_hash, start in zip(
            *map(np.ndarray.tolist, right.unmarked_windows(width))
        ):
            starts_by_hash[window_hash].append(start)
        for window_hash, start in zip(
            *map(np.ndarray.tolist, left.unmarked_windows(width))
        ):
            item_span = slice(start, start + width)
            for text_start in (
                () if left.marked[start] else starts_by_hash.get(window_hash, ())
            ):
                text_span = slice(text_start, text_start + width)
                if not right.marked[text_span].any() and np.array_equal(
                    item[item_span], text[text_span]
                ):
                    left.marked[item_span] = right.marked[text_span] = True
                    tiles.append((start, text_start, width))
                    break
        max_width = width - 1
    return tiles


def _extract_window_words(
    words: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return the words in the given windows, replacing each gap with a non-matching sentinel."""
    positions = np.unique(starts[:, None] + np.arange(width))
    return np.insert(words[positions], np.flatnonzero(np.diff(positions) > 1) + 1, 0)


@dataclass(frozen=True)
class TilingRules:
    """Minimum tile length in words, and minimum fraction of an item that tiles must cover."""

    min_tile: int = 4
    min_coverage: float = 0.5


class BenchmarkShard:
    """A subset of the benchmark items, indexed by seed."""

    def __init__(self, items: pa.Table, rules: TilingRules):
        self._rules = rules
        self._ids = items["item_id"].to_pylist()
        words = TokenizedTexts.plain(items["text"].combine_chunks())
        self._words = words.hashes()
        self._bounds = words.bounds
        self._item_of = words.owners
        self._needed = np.ceil(words.counts * rules.min_coverage - 1e-9)
        seeds, starts, _ = window_hashes(self._words, self._bounds, rules.min_tile)
        order = np.argsort(seeds)
        self._seeds = seeds[order]
        self._starts = starts[order]
        # A seed's id is the index of its first occurrence in the sorted seed array.
        self._seed_at = np.zeros(len(self._words), np.int64)
        self._seed_at[self._starts] = np.searchsorted(self._seeds, self._seeds)
        # Most windows are not seeds, so prefilter on the leading hash bits to avoid a search.
        self._shift = 64 - (len(seeds).bit_length() + 5)
        self._present = np.zeros(1 << (64 - self._shift), bool)
        self._present[seeds >> self._shift] = True

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """For each text, return the items that meet the coverage threshold."""
        words = TokenizedTexts.plain(texts)
        min_tile = self._rules.min_tile
        hashes = words.hashes()
        windows, starts, text_indices = window_hashes(hashes, words.bounds, min_tile)
        prefiltered = np.flatnonzero(self._present[windows >> self._shift])
        seed_ids = np.searchsorted(self._seeds, windows[prefiltered])
        is_seed = (
            self._seeds[np.minimum(seed_ids, len(self._seeds) - 1)]
            == windows[prefiltered]
        )
        hits = prefiltered[is_seed]
        stride = len(self._words) + 1
        keys = text_indices[hits] * stride + seed_ids[is_seed]
        order = np.argsort(keys)
        keys, starts = keys[order], starts[hits[order]]

        results: list[list[tuple]] = [[] for _ in range(len(texts))]
        for text_idx, item_idx in self._candidates(*np.divmod(np.unique(keys), stride)):
            begin, end = self._bounds[item_idx : item_idx + 2]
            item_keys = text_idx * stride + np.unique(
                self._seed_at[begin : end - min_tile + 1]
            )
            low = np.searchsorted(keys, item_keys)
            high = np.searchsorted(keys, item_keys, "right")
            excerpt = _extract_window_words(
                hashes, starts[concat_ranges(low, high - low)], min_tile
            )
            item_words = self._words[begin:end]
            tiles = greedy_tiles(item_words, excerpt, min_tile)
            lengths = [length for _, _, length in tiles]
            if lengths and sum(lengths) >= self._needed[item_idx]:
                coverage = sum(lengths) / len(item_words)
                results[text_idx].append(
                    (self._ids[item_idx], coverage, len(tiles), max(lengths))
                )
        return results

    def _candidates(
        self, texts: np.ndarray, first: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Join seeds to items and yield ``(text, item)`` index pairs with enough seed coverage."""
        stride = len(self._words) + 1
        seed_counts = np.searchsorted(self._seeds, self._seeds[first], "right") - first
        text_offsets = run_offsets(texts)
        for chunk in chunk_slices(
            segment_sums(seed_counts, text_offsets), _SEED_BATCH_SIZE
        ):
            hits = slice(text_offsets[chunk.start], text_offsets[chunk.stop])
            positions = self._starts[concat_ranges(first[hits], seed_counts[hits])]
            joined = np.sort(
                np.repeat(texts[hits], seed_counts[hits]) * stride + positions
            )
            covered = np.diff(joined, append=joined[-1] + stride).clip(
                max=self._rules.min_tile
            )
            text_idx = joined // stride
            item_idx = self._item_of[joined % stride]
            pair_offsets = run_offsets(text_idx * stride + item_idx)
            selected = pair_offsets[:-1][
                segment_sums(covered, pair_offsets)
                >= self._needed[item_idx[pair_offsets[:-1]]]
            ]
            yield from zip(text_idx[selected].tolist(), item_idx[selected].tolist())


def _iter_benchmark_shards(
    benchmark: DataFrame, shard_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct items in shards that exceed ``shard_bytes`` by at most one item."""
    items = benchmark.select(col("item_id").cast("long"), as_utf8_text())
    items = items.filter(col("text") != "").distinct()
    size = octet_length("text")
    item_hash = xxhash64("item_id", "text")

    def has_oversized_shard(n_shards: int) -> bool:
        shards = items.groupBy(pmod(item_hash, n_shards)).agg(
            (F.sum(size) - F.max(size)).alias("rest")
        )
        return not shards.filter(col("rest") > shard_bytes).isEmpty()

    n_shards = 1
    while has_oversized_shard(n_shards):
        n_shards *= 2
    for shard_id in range(n_shards):
        yield items.filter(pmod(item_hash, n_shards) == shard_id).toArrow()


def _make_matching_kernel(items: Broadcast[pa.Table], rules: TilingRules) -> TextKernel:
    shard = BenchmarkShard(items.value, rules)

    def match_batch(texts: pa.Array) -> Columns:
        return [shard.matches(texts)]

    return match_batch


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: TilingRules = TilingRules(),
    shard_bytes: int = 8 << 20,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return a document-level ``contaminated`` flag and the ``matches``, sorted by item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Each match reports the item's ``coverage``,
    the tile count and the longest tile length. The corpus is scanned once per ``shard_bytes`` of
    benchmark text.

    Null or empty texts never match. Neither do items shorter than one tile, since such matches are
    indistinguishable from chance. Items are deduplicated, and an empty benchmark flags nothing.
    """
    keep_cols = [
        name for name in keep if name.lower() not in ("contaminated", "matches")
    ]
    empty_matches = array().cast(_MATCHES_SCHEMA).alias("matches")
    df = documents.select(*columns_except(keep_cols, ["text"]), "text", empty_matches)
    shard_matches_col = unique_column_name(df.columns)
    for shard_id, items in enumerate(_iter_benchmark_shards(benchmark, shard_bytes)):
        if shard_id:
            df = materialize(df, "screened")
        broadcast_items = documents.sparkSession.sparkContext.broadcast(items)
        kernel_factory = partial(_make_matching_kernel, broadcast_items, rules)
        df = map_texts(
            df, df.columns, kernel_factory, f"{shard_matches_col} {_MATCHES_SCHEMA}"
        )
        df = df.withColumn(
            "matches", sort_array(concat("matches", shard_matches_col))
        ).drop(shard_matches_col)
    contaminated = (F.size("matches") > 0).alias("contaminated")
    return df.select(*columns_except(keep_cols), contaminated, "matches")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: TilingRules = TilingRules()
) -> DataFrame:
    """Return the rows that match no benchmark item, preserving all columns."""
    flagged = find_benchmark_items(
        nest_other_columns(documents), benchmark, rules, keep=["text", "others"]
    )
    return unnest_other_columns(flagged.filter(~col("contaminated")), documents.columns)
