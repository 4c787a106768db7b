"""Tests for encoding, token counts and sequence packing, checked against the underlying tokenizer."""

import random
import struct
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from reeltally.llm.genetic import Island
from reeltally.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    tokenize_and_split,
    pack,
)
from reeltally.llm.token_counts import ALLOCATION_RULES, count_tokens, join_fields
from reeltally.llm.tokenizing import DEFAULT_TOKENIZER, Encoder, read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_duplicates_and_columns,
    make_documents_df,
    generate_sentence,
)

EDGE_CASE_TEXT_STRATEGY = st.text(" \n\t\r\x1c\x85\xa0 　'’aset1.é¿漢😀", max_size=30)


@pytest.fixture(scope="module")
def tokenizer(spark):
    reference_tokenizer = Tokenizer.from_buffer(
        read_vocabulary(spark, None, DEFAULT_TOKENIZER)
    )
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(read_vocabulary(spark, None, DEFAULT_TOKENIZER))


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1, max_size=6))
def test_batch_ids_and_offsets_match_per_text_encoding(tokenizer, encoder, texts):
    batch = pa.array(texts, pa.string())
    encoded = encoder.encode(batch)
    spans = np.column_stack(encoder.offsets(batch, encoded))
    for i, text in enumerate(texts):
        expected = tokenizer.encode(text)
        token_slice = slice(*encoded.bounds[i : i + 2])
        assert encoded.ids[token_slice].tolist() == expected.ids
        assert (
            list(map(tuple, spans[token_slice] - sum(map(len, texts[:i]))))
            == expected.offsets
        )


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_tokens_spanning_sections_follow_allocation_rule(spark, tokenizer, rule):
    rng = random.Random(1)
    texts = ["Extraordinary international understanding 😀 of nothing"] * 40
    section_starts = [
        [0, *sorted(rng.choices(range(len(texts[0]) + 5), k=9))] for _ in texts
    ]
    expected = Counter()
    for doc_id, starts in enumerate(section_starts):
        for start, end in tokenizer.encode(texts[doc_id]).offsets:
            section_keys = [
                (doc_id, sum(boundary <= offset for boundary in starts) - 1)
                for offset in range(start, end)
            ]
            majority = max(section_keys, key=section_keys.count)
            keys_by_rule = {
                "first": section_keys[:1],
                "last": section_keys[-1:],
                "majority": [majority],
            }
            for key in keys_by_rule.get(rule, section_keys):
                expected[key] += 1 / len(keys_by_rule.get(rule, section_keys))

    sections = [
        [{"name": "part", "start": start} for start in starts]
        for starts in section_starts
    ]
    rows = count_tokens(
        make_documents_df(spark, texts, cuts=sections), col("cuts"), rule
    ).collect()
    assert len(rows) == 400
    actual = {(row.doc_id, row.section): row.n_tokens for row in rows if row.n_tokens}
    assert actual == pytest.approx(dict(expected))


def test_paragraph_counts_sum_to_document_total_for_edge_cases(spark, tokenizer):
    rows = count_tokens(
        add_duplicates_and_columns(
            make_documents_df(spark, EDGE_CASE_TEXTS), "start", "section"
        )
    ).collect()
    for doc_id, text in enumerate(text or "" for text in EDGE_CASE_TEXTS):
        doc_rows = sorted(row for row in rows if row.doc_id == doc_id)[::2]
        assert [
            text[row.start : row.end].removesuffix("\n") for row in doc_rows
        ] == text.split("\n")
        total = len(tokenizer.encode(text))
        assert (
            sum(row.n_tokens for row in doc_rows)
            == doc_rows[0].document_tokens
            == total
        )
    assert count_tokens(make_documents_df(spark, [])).count() == 0


def test_counts_tokens_for_joined_fields_and_implicit_sections(spark):
    schema = "doc_id long, a string, b string, c string"
    records_df = spark.createDataFrame([(1, "Hello", None, "world")], schema)
    joined_df = join_fields(records_df, ["a", "b", "c"], separator=" ")

    def get_section_counts(sections):
        return [
            (row.name, row.n_tokens)
            for row in count_tokens(joined_df, sections).collect()
        ]

    assert get_section_counts(col("sections")) == [("a", 2), ("b", 0), ("c", 1)]
    assert get_section_counts(F.slice("sections", 3, 1)) == [(None, 2), ("c", 1)]
    assert get_section_counts(lit(None)) == [(None, 3)]


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, " a" * 127, " a" * 128]
    texts += [generate_sentence(rng, rng.randint(1, 40)) for _ in range(400)]
    chunks_df = tokenize_and_split(
        add_duplicates_and_columns(make_documents_df(spark, texts), "length", "ids"),
        capacity=128,
    )
    labelled_df = chunks_df.withColumn("shard", lit("mine"))
    packed_df = pack(labelled_df, 128, EvolutionConfig(shard_pieces=1000)).cache()
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }

    restored_ids = defaultdict(list)
    for row in sorted(packed_df.collect())[::2]:
        assert row.start == len(restored_ids[row.doc_id]) and row.shard == "mine"
        assert row.length == 128 or row.piece == 0
        restored_ids[row.doc_id] += struct.unpack_from(
            f"<{row.length}I", sequences[row.sequence_id], 4 * row.offset
        )
    assert list(restored_ids.values()) == [
        [*tokenizer.encode(text or "").ids, 2] for text in texts
    ]
    sequence_lengths = [len(ids) // 4 for ids in sequences.values()]
    assert max(sequence_lengths) == 128 and sum(sequence_lengths) == 2 * sum(
        map(len, restored_ids.values())
    )
    assert sum(sequence_lengths) >= 0.98 * 128 * len(sequence_lengths)


def test_genetic_packing_beats_best_fit_on_adversarial_input(spark):
    rng, sizes = random.Random(3), []
    for _ in range(40):
        large = rng.randint(380, 490)
        small = rng.randint(250, (1000 - large) // 2)
        sizes += [large, small, 1000 - large - small]
    island = Island(np.array(sorted(sizes, reverse=True)), 1000, seed=(0,))
    best_fit_bins, _ = island.cost(island.founders(1)[0])
    packed_df = pack(spark.createDataFrame(zip(sizes), "length long"), 1000)
    sequence_lengths = packed_df.groupBy("sequence_id").sum("length").collect()
    assert island.lower_bound() == 40 <= len(sequence_lengths) <= best_fit_bins - 3
    assert max(length for _, length in sequence_lengths) <= 1000


def test_pack_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack(tokenize_and_split(make_documents_df(spark, []))).count() == 0
    with pytest.raises(ValueError, match="3 pieces"):
        pack(
            spark.createDataFrame([(None,), (0,), (5,), (6,)], "length long"),
            capacity=5,
        )
