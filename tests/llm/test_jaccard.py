"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from reeltally.llm import jaccard
from reeltally.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_texts,
)
from reeltally.llm.shingles import SimilarityConfig, build_ranked_shingle_sets
from reeltally.llm.signatures import prefix_signatures
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    add_duplicates_and_columns,
    make_documents_df,
    generate_words,
)
from tests.llm.plain import reference_duplicate_groups, reference_similar_pairs


def generate_near_duplicates(seed, count):
    """Generate texts by repeated random edits, so many pairs fall just above or below the threshold."""
    rng = random.Random(seed)
    passage = generate_words(rng, 40)
    texts = [generate_words(rng, size) for size in (3, 6, 9, 20, 36, 70, 140)]
    texts += [passage + generate_words(rng, size) for size in range(2, 18)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 1 + len(words) // 25)):
            position = rng.choice([len(words), rng.randrange(len(words) + 1)])
            words[position : position + rng.randint(0, 1)] = generate_words(
                rng, rng.randint(1, 3)
            )
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("limits", [SimilarityConfig().class_limits, (2, 6)])
def test_duplicate_groups_match_reference(spark, limits):
    texts = [*EDGE_CASE_TEXTS, "ONE\n", "É", "é", *generate_near_duplicates(1, 400)]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, texts), SimilarityConfig(class_limits=limits)
    )
    assert list(
        map(tuple, collect_sorted_by_id(groups_df))
    ) == reference_duplicate_groups(texts)


def test_similar_pairs_of_distinct_texts_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, None, "ONE\n", *generate_near_duplicates(5, 300)]
    documents_df = add_duplicates_and_columns(
        make_documents_df(spark, texts), "text_id", "jaccard"
    )
    pairs_df, members_df = find_similar_texts(
        documents_df, SimilarityConfig(class_limits=(2, 6))
    )
    assert sorted(map(tuple, pairs_df.collect())) == reference_similar_pairs(texts)
    assert [row.text_id for row in collect_sorted_by_id(members_df)[::2]] == list(
        map(texts.index, texts)
    )


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(5, 75, (1,)),
        SimilarityConfig(2, 40, (2, 8)),
        SimilarityConfig(1, 90, ()),
        SimilarityConfig(3, 100),
    ],
)
def test_similar_sets_share_a_signature_within_size_bounds(spark, similarity):
    sets_df = build_ranked_shingle_sets(
        make_documents_df(spark, generate_near_duplicates(2, 300) + ["a b", "A b"]),
        similarity,
    ).cache()
    size_bounds = defaultdict(dict)
    for entry in prefix_signatures(sets_df, similarity).toArrow().to_pylist():
        size_bounds[entry["id"]][entry["signature"]] = entry["reach"]
    similar_pair_count = 0
    for left, right in combinations(sets_df.collect(), 2):
        overlap = len(set(left.shared) & set(right.shared))
        if 100 * overlap >= similarity.percent * (left.size + right.size - overlap):
            similar_pair_count += 1
            assert any(
                max_size >= right.size
                and size_bounds[right.id].get(signature, 0) >= left.size
                for signature, max_size in size_bounds[left.id].items()
            )
    assert similar_pair_count


def test_rejects_more_than_three_classes():
    with pytest.raises(ValueError, match="too many"):
        SimilarityConfig(class_limits=(2, 4, 16))


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, shingle_count):
        return " ".join(f"{prefix}{i}" for i in range(shingle_count + 4))

    texts = [
        make_text("a", 75),
        make_text("a", 100),
        make_text("b", 75),
        make_text("b", 101),
    ]
    groups = collect_sorted_by_id(
        near_duplicate_groups(make_documents_df(spark, texts))
    )
    assert [row.component_id for row in groups] == [0, 0, 2, 3]


def test_deduplicates_large_group_and_preserves_columns(spark):
    base_text = " ".join(generate_words(random.Random(3), 100))
    texts = [None, "", *(f"{base_text} {i % 1500}" for i in range(3000)), "alone"]
    documents_df = add_duplicates_and_columns(
        make_documents_df(spark, texts), "component_id", "size", "text_key"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated_df)] == [
        0,
        1,
        2,
        3002,
    ]


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rows = [
        (1, "a b"),
        (1, "A b"),
        (1, "c"),
        (0, "c"),
        (None, "c"),
        (None, "d"),
        (None, "D"),
    ]
    blank_rows = [(1, None), (1, ""), (None, None)]
    deduplicated_df = drop_near_duplicates(
        spark.createDataFrame(rows + blank_rows * 2, "doc_id long, text string")
    )
    actual = Counter(
        (row.doc_id, row.text and row.text.lower()) for row in deduplicated_df.collect()
    )
    assert actual == Counter([(1, "a b"), (0, "c"), (None, "d"), *blank_rows])


@pytest.mark.parametrize(("own_words", "groups"), [(3, 1), (20, 1000)])
def test_shared_passage_does_not_produce_quadratic_candidate_pairs(
    spark, monkeypatch, own_words, groups
):
    candidate_counts = []
    original_verify = jaccard._verified

    def spy_verify(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", spy_verify)
    passage = generate_words(random.Random(4), 100)
    texts = [
        " ".join(passage + [f"{n}-{k}" for k in range(own_words)]) for n in range(1000)
    ]
    groups_df = near_duplicate_groups(make_documents_df(spark, texts))
    assert groups_df.select("component_id").distinct().count() == groups
    assert sum(candidate_counts) < 3 * len(texts)


@pytest.mark.parametrize("texts", [[], [None, None], [" ", " "]])
def test_empty_or_blank_corpus_has_no_near_duplicates(spark, texts):
    groups_df = near_duplicate_groups(make_documents_df(spark, texts))
    assert list(
        map(tuple, collect_sorted_by_id(groups_df))
    ) == reference_duplicate_groups(texts)
