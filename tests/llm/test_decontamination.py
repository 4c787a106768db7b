"""Tests for greedy string tiling, checked against a naive cubic-time implementation."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm import decontamination
from reeltally.llm.arrays import hash64
from reeltally.llm.decontamination import (
    BenchmarkShard,
    TilingRules,
    drop_contaminated,
    find_benchmark_items,
    greedy_tiles,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    add_duplicates_and_columns,
    make_documents_df,
    generate_sentence,
    generate_words,
)

TOKEN_SEQUENCES = st.lists(st.integers(0, 2), max_size=30)


def reference_tiles(item, text, min_tile):
    item, text, tiles = [*item, "end of item"], [*text, "end of text"], []
    while True:
        longest = (0, 0, 0)
        for i, j in product(range(len(item)), range(len(text))):
            length = next(n for n in range(len(item)) if item[i + n] != text[j + n])
            longest = (i, j, length) if length > longest[2] else longest
        i, j, length = longest
        if length < min_tile:
            return tiles
        item[i : i + length], text[j : j + length] = ["used"] * length, [
            "taken"
        ] * length
        tiles.append(longest)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@settings(deadline=None, database=None, max_examples=200)
@given(TOKEN_SEQUENCES, TOKEN_SEQUENCES, st.integers(1, 4))
def test_greedy_tiles_match_reference(item, text, min_tile):
    hashed = [hash64(np.array(words, np.int64)) for words in (item, text)]
    assert greedy_tiles(*hashed, min_tile) == reference_tiles(item, text, min_tile)


@settings(deadline=None, database=None)
@given(
    st.lists(TOKEN_SEQUENCES, max_size=4),
    st.lists(TOKEN_SEQUENCES, min_size=1, max_size=4),
)
def test_seed_join_finds_all_matching_pairs(items, texts):
    def to_string_array(sequences):
        return pa.array([" ".join(map(str, words)) for words in sequences], pa.string())

    table = pa.table(
        {
            "item_id": pa.array(range(len(items)), pa.int64()),
            "text": to_string_array(items),
        }
    )
    actual = BenchmarkShard(table, TilingRules(min_tile=3)).matches(
        to_string_array(texts)
    )
    for text, matches in zip(texts, actual, strict=True):
        tiled_counts = [
            sum(tile[2] for tile in reference_tiles(item, text, 3)) for item in items
        ]
        coverages = [
            count / max(len(item), 1) for count, item in zip(tiled_counts, items)
        ]
        assert [match[:2] for match in matches] == [
            c for c in enumerate(coverages) if c[1] >= 0.5
        ]


def make_benchmark_shard(items):
    return BenchmarkShard(
        pa.table({"item_id": range(len(items)), "text": items}), TilingRules()
    )


def test_tiles_do_not_span_unmatched_words():
    shard = make_benchmark_shard(["a b c d x e f g h i", "p q r s t u v w y z"])
    text = "a b c d gap p q r s e gap gap f g h i"
    assert shard.matches(pa.array([text])) == [[(0, 0.8, 2, 4)]]


def test_text_containing_entire_benchmark_is_tiled_per_item(monkeypatch):
    text_lengths = []

    def spy_greedy_tiles(item, text, min_tile):
        text_lengths.append(len(text))
        return greedy_tiles(item, text, min_tile)

    monkeypatch.setattr(decontamination, "greedy_tiles", spy_greedy_tiles)
    items = [
        " ".join(f"w{item_id}x{position}" for position in range(40))
        for item_id in range(500)
    ]
    actual = make_benchmark_shard(items).matches(pa.array([" ".join(items)]))
    assert actual == [[(item_id, 1.0, 1, 40) for item_id in range(500)]]
    assert set(text_lengths) == {40}


def test_finds_reordered_and_reformatted_items_regardless_of_shard_count(spark):
    rng = random.Random(1)
    items = [generate_words(rng, 40, "south") for _ in range(3)]
    first, second, third = items
    texts = [
        f"{generate_sentence(rng, 100_000)} “{', '.join(first).upper()}”",
        " and ".join(" ".join(second[i : i + 5]) for i in range(35, -1, -5)),
        " ".join(third[:20] + ["then"] + first[:19]),
        " ".join(third[:10] * 5),
        generate_sentence(rng, 500, "south"),
    ]
    benchmark_df = make_benchmark_df(
        spark, [(item_id, " ".join(words)) for item_id, words in enumerate(items)] * 2
    )
    for shard_bytes in (1 << 20, 300):
        rows = collect_sorted_by_id(
            find_benchmark_items(
                make_documents_df(spark, texts), benchmark_df, shard_bytes=shard_bytes
            )
        )
        actual = [list(map(tuple, row.matches)) for row in rows]
        assert actual == [
            [(0, 1.0, 1, 40)],
            [(1, 1.0, 8, 5)],
            [(2, 0.5, 1, 20)],
            [],
            [],
        ]


def test_edge_case_documents_and_items_produce_no_matches(spark):
    edge_case_df = add_duplicates_and_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS), "matches", "contaminated"
    )
    benchmark_df = make_benchmark_df(
        spark, [(1, None), (2, ""), (None, "one"), (3, "no text has these words")]
    )
    assert collect_sorted_by_id(
        drop_contaminated(edge_case_df, benchmark_df)
    ) == collect_sorted_by_id(edge_case_df)
    assert (
        drop_contaminated(edge_case_df, benchmark_df.limit(0)).count()
        == edge_case_df.count()
    )
    assert find_benchmark_items(make_documents_df(spark, []), benchmark_df).count() == 0
