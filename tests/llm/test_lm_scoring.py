"""Tests for language model scoring, using reference token counts and held-out texts."""

import math
import pickle
import random
from collections import Counter

import numpy as np
import pytest
from pyspark import Broadcast

from reeltally.llm.lm_scoring import TrainingSchedule, score_texts, train_language_model
from reeltally.llm.maxent import ModelShape, Predictor, _round_robin_batches
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    add_duplicates_and_columns,
    make_documents_df,
    generate_sentence,
)
from tests.llm.plain import reference_tokenize

SMALL_MODEL_SHAPE = ModelShape(classes=8, row_bits=14)


def test_next_token_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=SMALL_MODEL_SHAPE.zero_weights().shape).astype(np.float32)
    predictor = Predictor(
        SMALL_MODEL_SHAPE, rng.dirichlet(np.ones(SMALL_MODEL_SHAPE.slots)), weights
    )
    texts = np.array(
        [[3, 17, next_token] for next_token in range(SMALL_MODEL_SHAPE.slots)]
    )
    tokens = texts.ravel()
    scores = predictor.log10_probabilities(
        tokens, tokens, np.arange(0, texts.size + 1, 3)
    )
    assert (10 ** scores[2::3]).sum() == pytest.approx(1, rel=1e-5)


@pytest.mark.parametrize("count", [0, 2, 512, 514, 1024, 5000])
def test_round_robin_assigns_each_example_to_one_batch(count):
    examples = np.arange(8 * count, dtype=np.int32).reshape(8, count)
    num_batches = math.ceil(count / 512)
    expected = [
        examples[:, start::num_batches].tolist() for start in range(num_batches)
    ]
    assert [batch.tolist() for batch in _round_robin_batches(examples)] == expected


@pytest.mark.parametrize("head_words", [0, 30, 100_000])
def test_unigram_scores_are_exact_for_any_broadcast_vocabulary_size(spark, head_words):
    rng = random.Random(2)
    texts = EDGE_CASE_TEXTS + [
        generate_sentence(rng, rng.randint(1, 80)) for _ in range(60)
    ]
    training_df = add_duplicates_and_columns(
        make_documents_df(spark, texts[:50]), "count", "word"
    )
    model = train_language_model(
        training_df, SMALL_MODEL_SHAPE, TrainingSchedule(rounds=1), head_words
    )
    counts = Counter(
        token for text in texts[:50] * 2 for token in reference_tokenize(text)
    )
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert len(model.lexicon.value.words) <= head_words

    rows = collect_sorted_by_id(
        score_texts(
            add_duplicates_and_columns(make_documents_df(spark, texts), "row", "score"),
            model,
        )
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for row, tokens in zip(rows[::2], map(reference_tokenize, texts), strict=True):
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(t in counts for t in tokens),
        )
        expected = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        assert row.unigram_score == pytest.approx(expected, rel=1e-9)
        assert -math.inf < row.score <= 0


def test_distributed_training_learns_skip_gram_dependency(spark):
    rng = random.Random(3)

    def generate_skip_gram_words():
        numbers = rng.choices(range(12), k=30)
        return " ".join(
            f"ask{n} any{rng.randrange(12)} say{n}" for n in numbers
        ).split()

    training_df = make_documents_df(
        spark, [" ".join(generate_skip_gram_words()) for _ in range(1500)]
    )
    model = train_language_model(
        training_df, SMALL_MODEL_SHAPE, TrainingSchedule(worker_tokens=16_000, rate=0.2)
    )
    held_out_words = generate_skip_gram_words()
    texts = [
        " ".join(held_out_words),
        " ".join(rng.sample(held_out_words, len(held_out_words))),
    ]
    original, shuffled = collect_sorted_by_id(
        score_texts(make_documents_df(spark, texts), model)
    )
    # A model that only learned the next word's type (ask/any/say) would have a perplexity of 12.
    assert original.perplexity < 9
    assert shuffled.score < original.unigram_score < original.score


def test_words_sharing_a_slot_are_distinguished_as_context(spark):
    # More frequent words fill all the dedicated slots, and the two cue words share a prefix.
    frequent_text = " ".join(
        ["left", "right", *(f"w{n}" for n in range(SMALL_MODEL_SHAPE.slots))]
    )
    texts = [frequent_text] * 3001 + ["cue1 left", "cue2 right"] * 3000
    model = train_language_model(
        make_documents_df(spark, texts), SMALL_MODEL_SHAPE, TrainingSchedule(rounds=1)
    )
    test_df = make_documents_df(
        spark, ["cue1 left", "cue2 left", "cue2 right", "cue1 right"]
    )
    scores = [row.score for row in collect_sorted_by_id(score_texts(test_df, model))]
    assert scores[0] > scores[1] + 0.5
    assert scores[2] > scores[3] + 0.5


def test_model_trained_on_empty_corpus_has_empty_vocabulary(spark):
    model = train_language_model(make_documents_df(spark, []), SMALL_MODEL_SHAPE)
    row = score_texts(make_documents_df(spark, ["two words"]), model).first()
    assert (row.n_tokens, row.n_known, row.unigram_score) == (3, 0, pytest.approx(0))
    assert score_texts(make_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize("worker_tokens", [4_000_000, 1000])
def test_weight_updates_are_collected_in_small_partitions(
    spark, monkeypatch, worker_tokens
):
    dataframe_cls = type(spark.range(0))
    partition_sizes = []

    def record_partition_sizes(action):
        def wrapper(df):
            partition_sizes.extend(
                df.rdd.glom()
                .map(lambda partition: len(pickle.dumps(partition)))
                .collect()
            )
            return action(df)

        return wrapper

    for name in ("collect", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, record_partition_sizes(getattr(dataframe_cls, name))
        )
    rng = random.Random(4)
    training_df = make_documents_df(
        spark, [generate_sentence(rng, 50) for _ in range(50)]
    )
    model = train_language_model(
        training_df, schedule=TrainingSchedule(1, worker_tokens)
    )
    assert sum(partition_sizes) > model.weights.nbytes > 20 << 20
    assert max(partition_sizes) < 1 << 20


def test_scoring_destroys_broadcast_weights(spark, monkeypatch):
    documents_df = make_documents_df(spark, ["one two", "two one"])
    model = train_language_model(
        documents_df, SMALL_MODEL_SHAPE, TrainingSchedule(rounds=1)
    )
    destroyed_values = []
    original_destroy = Broadcast.destroy

    def spy_destroy(broadcast):
        destroyed_values.append(broadcast.value)
        original_destroy(broadcast)

    monkeypatch.setattr(Broadcast, "destroy", spy_destroy)
    first_df = score_texts(documents_df, model)
    second_df = score_texts(documents_df, model)
    assert np.array_equal(destroyed_values, [model.weights] * 2)
    assert collect_sorted_by_id(first_df) == collect_sorted_by_id(second_df)
