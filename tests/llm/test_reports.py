"""Tests for report queries on sample data, using reference implementations and held-out documents."""

import math
import re
import struct
import zlib
from collections import Counter
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from reeltally.llm import queries
from reeltally.llm.tokenizing import DEFAULT_TOKENIZER, read_vocabulary
from tests.llm.corpus import collect_sorted_by_id, make_documents_df
from tests.llm.plain import (
    reference_quality_counts,
    reference_duplicate_groups,
    reference_tokenize,
)

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = {
    "assign": (SECRET_ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return collect_sorted_by_id(queries.read_table(spark, sample_dir, "documents"))


def fold(row, num_folds):
    return zlib.crc32(str(row.doc_id).encode()) % num_folds


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir, sample):
    rows = collect_sorted_by_id(queries.language_id(spark, sample_dir))
    assert [row.held_out for row in rows] == [fold(row, 4) == 2 for row in sample]
    is_correct = [
        row.lang_pred == document.lang
        for row, document in zip(rows, sample)
        if row.held_out
    ]
    assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_dir):
    scored_df = queries.toxicity(spark, large_dir).filter("held_out")
    rows = scored_df.join(
        queries.read_table(spark, large_dir, "labels"), "doc_id"
    ).collect()
    assert {fold(row, 3) for row in rows} == {1}
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.85 * sum(row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)


def test_near_duplicate_groups_match_reference(spark, sample_dir, sample):
    rows = collect_sorted_by_id(queries.jaccard_join(spark, sample_dir))
    assert list(map(tuple, rows)) == reference_duplicate_groups(
        [row.text for row in sample]
    )


def test_decontamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_dir, sample
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", (text or "").lower()))

    benchmark = queries.read_table(spark, sample_dir, "benchmark").collect()
    items, texts = (
        [normalize(row.text) for row in rows] for rows in (benchmark, sample)
    )
    expected = [any(item in text for item in items) for text in texts]
    rows = collect_sorted_by_id(queries.decontamination(spark, sample_dir))
    assert any(expected) and [row.contaminated for row in rows] == expected


def test_quality_counts_match_reference(spark, sample_dir, sample):
    rows = collect_sorted_by_id(queries.quality_rules(spark, sample_dir))
    assert [row[1:7] for row in rows] == [
        reference_quality_counts(row.text) for row in sample
    ]


def test_packed_chunks_and_token_counts_match_tokenizer(spark, sample_dir, sample):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(spark, None, DEFAULT_TOKENIZER))
    ids_by_doc = {
        row.doc_id: [*tokenizer.encode(row.text or "").ids, 2] for row in sample
    }
    sequence_lengths = Counter()
    for row in queries.packing(spark, sample_dir).orderBy("offset").collect():
        chunk = ids_by_doc[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{row.length}I", *chunk))
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 1024 and sequence_lengths.total() == sum(
        map(len, ids_by_doc.values())
    )
    assert len(sequence_lengths) <= 1.02 * sequence_lengths.total() / 1024
    token_counts_df = (
        queries.token_counts(spark, sample_dir).groupBy("doc_id").sum("n_tokens")
    )
    assert dict(token_counts_df.collect()) == {
        doc_id: len(ids) - 1 for doc_id, ids in ids_by_doc.items()
    }


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir, sample
):
    counts = Counter(
        token
        for row in sample
        if fold(row, 10)
        for token in reference_tokenize(row.text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    tokenized_texts = [reference_tokenize(row.text) for row in sample]
    expected = [
        sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens)
        for tokens in tokenized_texts
    ]
    rows = collect_sorted_by_id(queries.lm_scoring(spark, sample_dir))
    assert [row.base_score for row in rows] == pytest.approx(expected, rel=1e-9)
    assert {row.train_tokens for row in rows} == {counts.total()}
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
