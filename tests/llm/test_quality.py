"""Tests for line-level quality filtering, using reference counts and handwritten examples."""

import random

from reeltally.llm.quality import clean_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    add_duplicates_and_columns,
    make_documents_df,
)
from tests.llm.plain import reference_quality_counts

FIRST_SENTENCE = "The harbour opened late in the spring, once the last of the ice had gone out to sea."
SECOND_SENTENCE = "Few of the older boats, by then hauled high on the shingle, ever sailed from it again."


def test_quality_counts_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "A ", "b ", "é#", "\n", "\r\n", "<|>\t"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(1, 150))) for _ in range(300)
    ]
    rows = collect_sorted_by_id(
        clean_lines(
            add_duplicates_and_columns(
                make_documents_df(spark, texts), "n_words", "KEPT"
            )
        )
    )[::2]
    assert [tuple(row)[1:7] for row in rows] == list(
        map(reference_quality_counts, texts)
    )
    assert not any(row.kept and row.base_failed for row in rows)
    assert clean_lines(make_documents_df(spark, [])).count() == 0


def test_each_rule_removes_only_its_matching_line(spark):
    bad_lines = [
        "Home | News | About us",
        "All rights reserved.",
        "### $$$ win!!!",
        "Read more",
        FIRST_SENTENCE,
    ]
    row = clean_lines(
        make_documents_df(
            spark, ["\n".join([FIRST_SENTENCE, *bad_lines, "", SECOND_SENTENCE])]
        )
    ).first()
    assert set(row.removed_lines) == {1}
    assert row.clean_text == f"{FIRST_SENTENCE}\n\n{SECOND_SENTENCE}"
    assert row.base_failed


def test_rejects_document_when_more_than_half_is_removed(spark):
    char_count = len(FIRST_SENTENCE.replace(" ", ""))
    texts = [
        f"{FIRST_SENTENCE}\n{'x' * char_count}",
        f"{FIRST_SENTENCE}\n{'x' * (char_count + 1)}",
    ]
    rows = collect_sorted_by_id(clean_lines(make_documents_df(spark, texts)))
    assert [(row.base_failed, row.kept) for row in rows] == [
        (False, True),
        (False, False),
    ]
