"""Tests for toxicity scoring on held-out texts."""

import random

import pytest

from reeltally.llm.queries import labelled_toxicity_model
from reeltally.llm.sampling import MAX_ROWS
from reeltally.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    add_duplicates_and_columns,
    make_documents_df,
    generate_toxic_text,
    generate_sentence,
)


def make_labelled_df(spark, seed, count):
    rng = random.Random(seed)
    labels = [int(i % 5 == 0) for i in range(count)]
    texts = [
        (generate_toxic_text if label else generate_sentence)(rng, rng.randint(10, 150))
        for label in labels
    ]
    return make_documents_df(spark, texts, toxic=labels)


def make_noisy_labelled_df(spark, count):
    """Build documents where 1 in 40 contains a synthetic insult and 40% of those are labelled toxic."""
    texts = [f"{'blorg' if i % 200 < 5 else 'hello'} {i:06}" for i in range(count)]
    return make_documents_df(
        spark, texts, toxic=[int(i % 200 < 2) for i in range(count)]
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity_model(make_labelled_df(spark, 1, 400))


def test_classifies_held_out_texts(spark, model):
    rows = score_toxicity(
        make_labelled_df(spark, 2, 300), model, keep=["toxic"]
    ).collect()
    assert sum((row.toxicity >= 0.7) == row.toxic for row in rows) >= 297
    assert all(0 <= row.toxicity <= 1 for row in rows)


@pytest.mark.parametrize("bound", [{}, {"max_rows": 4_000}, {"max_bytes": 48_000}])
def test_scores_are_calibrated_regardless_of_sample_size(spark, bound):
    model = fit_toxicity_model(make_noisy_labelled_df(spark, MAX_ROWS), **bound)
    borderline_df = make_documents_df(spark, ["blorg"])
    assert score_toxicity(borderline_df, model).first().toxicity == pytest.approx(
        0.4, abs=0.07
    )
    assert drop_toxic(borderline_df, model).count() == 1


def test_calibration_includes_unsampled_labels(spark, tmp_path):
    labelled_df = make_noisy_labelled_df(spark, 5 * MAX_ROWS)
    labelled_df.drop("toxic").write.parquet(str(tmp_path / "documents.parquet"))
    labelled_df.drop("text").write.parquet(str(tmp_path / "labels.parquet"))
    model = labelled_toxicity_model(spark, str(tmp_path))
    borderline_row = score_toxicity(make_documents_df(spark, ["blorg"]), model).first()
    assert borderline_row.toxicity == pytest.approx(0.4, abs=0.07)


def test_detects_uppercase_toxic_passage_at_end_of_long_text(spark, model):
    rng = random.Random(3)
    clean_text = generate_sentence(rng, 400_000)
    texts = [clean_text, f"{clean_text} {generate_toxic_text(rng, 20).upper()}!!"]
    assert [
        row.doc_id
        for row in drop_toxic(make_documents_df(spark, texts), model).collect()
    ] == [0]


def test_edge_case_rows_score_low_and_pass_through_unchanged(spark, model):
    edge_case_df = add_duplicates_and_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS), "toxicity", "others"
    )
    assert [
        row.toxicity < 0.1 for row in score_toxicity(edge_case_df, model).collect()
    ] == [True] * 18
    assert collect_sorted_by_id(
        drop_toxic(edge_case_df, model)
    ) == collect_sorted_by_id(edge_case_df)
    assert score_toxicity(make_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize("labels", [[None, None, 1], [0, 0, 0], [1, 1, 1]])
def test_single_class_training_gives_constant_score_and_drops_nothing(spark, labels):
    training_df = make_documents_df(spark, ["some words", "...", None], toxic=labels)
    model = fit_toxicity_model(training_df)
    assert (
        len({row.toxicity for row in score_toxicity(training_df, model).collect()}) == 1
    )
    assert drop_toxic(training_df, model).count() == 3
