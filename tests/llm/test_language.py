"""Tests for language identification, using a reference Kneser-Ney formula and held-out texts."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from reeltally.llm.language import (
    CharacterModel,
    cross_entropies,
    fit_language_identifier,
    identify_languages,
)
from reeltally.llm.sampling import sample_training_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    add_duplicates_and_columns,
    make_documents_df,
    generate_sentence,
)


def make_labelled_df(spark, seed, count):
    rng = random.Random(seed)
    languages = [rng.choice(list(SYLLABLES)) for _ in range(count)]
    texts = [
        generate_sentence(rng, rng.randint(3, 80), language) for language in languages
    ]
    return make_documents_df(spark, texts, lang=languages)


@pytest.fixture(scope="module")
def identifier(spark):
    return fit_language_identifier(make_labelled_df(spark, 1, 1500))


def kneser_ney(counts, ngram):
    if not ngram:
        return 2**-16
    lower_order_prob = kneser_ney(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_character_model_matches_reference_kneser_ney():
    def trigrams(text):
        return [
            f"  {word} "[i : i + 3]
            for word in text.split()
            for i in range(len(word) + 1)
        ]

    train_text = "abra cadabra abra bra cab dab été"
    test_text = "abracadabra bad zèbre"
    model = CharacterModel.fit(pa.array([train_text]), order=3)
    entropies, lengths = cross_entropies([model], 3, pa.array([test_text]))
    bits = [
        -math.log2(kneser_ney(Counter(trigrams(train_text)), ngram))
        for ngram in trigrams(test_text)
    ]
    assert lengths[0] == len(bits)
    assert entropies[0, 0] == pytest.approx(sum(bits) / len(bits), rel=1e-6)


def test_identifies_held_out_texts_with_low_rejection_rate(spark, identifier):
    rows = identify_languages(
        make_labelled_df(spark, 2, 400), identifier, keep=["lang"]
    ).collect()
    assert sum(row.language == row.lang for row in rows) >= 398
    assert sum(row.rejected for row in rows) <= 12
    assert all(1 / 3 <= row.score <= 1 for row in rows)


def test_unknown_language_is_rejected_but_still_gets_a_prediction(spark, identifier):
    unknown_texts = [
        "The quick brown fox jumps over the lazy dog.",
        "これは 日本語 の 文章 です",
    ]
    rows = identify_languages(
        make_documents_df(spark, unknown_texts), identifier
    ).collect()
    assert all(row.rejected and row.language in SYLLABLES for row in rows)


def test_prediction_uses_full_text(spark, identifier):
    rng = random.Random(3)
    text = (
        generate_sentence(rng, 20_000, "north")
        + " "
        + generate_sentence(rng, 90_000, "south")
    )
    assert (
        identify_languages(make_documents_df(spark, [text]), identifier)
        .first()
        .language
        == "south"
    )


def test_handles_edge_case_rows(spark, identifier):
    edge_case_df = add_duplicates_and_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS), "Score", "language"
    )
    rows = collect_sorted_by_id(
        identify_languages(edge_case_df, identifier, keep=edge_case_df.columns)
    )
    assert [row.doc_id for row in rows if row.language == "und"] == [
        0,
        0,
        1,
        1,
        2,
        2,
        6,
        6,
    ]
    assert (rows[0].text, rows[0].score, rows[0].cross_entropy) == (None, 0.0, None)
    assert identify_languages(make_documents_df(spark, []), identifier).count() == 0


def test_training_ignores_rows_without_label_or_letters(spark):
    examples_df = make_documents_df(
        spark, ["some words", None, "123"], lang=[None, "north", "north"]
    )
    rows = identify_languages(
        examples_df, fit_language_identifier(examples_df)
    ).collect()
    assert {row.language for row in rows} == {"und"}


def test_training_sample_is_bounded_and_keeps_rare_labels(spark):
    texts = [f"text {i:04d}" for i in range(1000)] + ["copy"] * 500 + ["rare"]
    examples_df = make_documents_df(spark, texts, lang=["common"] * 1500 + ["rare"])
    sample_df = sample_training_data(examples_df, "lang", max_rows=100, max_bytes=450)
    sampled_texts = sorted(row.text for row in sample_df.collect())
    assert "rare" in sampled_texts and len(set(sampled_texts)) == len(sampled_texts)
    assert 400 < sum(map(len, sampled_texts)) <= 450
    resampled_df = sample_training_data(
        examples_df.repartition(5), "lang", max_rows=100, max_bytes=450
    )
    assert sorted(row.text for row in resampled_df.collect()) == sampled_texts
