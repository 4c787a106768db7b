"""Line-level quality filtering: remove non-prose lines, then flag texts by how much was removed."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reeltally.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    window_coverage_mask,
    factorize,
    from_binary_array,
    lengths_to_segment_ids,
    segment_sums,
)
from reeltally.llm.tasks import Columns, map_texts
from reeltally.llm.words import TokenizedTexts, window_hashes

LINE_RULES = ("duplicate", "boilerplate", "navigation", "symbols", "unfinished")

# Phrases typical of legal notices and website boilerplate.
BOILERPLATE = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "copyright (c)",
    "copyright ©",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "skip to content",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5
_MENU_SEPARATOR = r"\s[|/>»›•·]\s"
_SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*(\s|$)|[。！？]"""
_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, lost_share double,"
    f" removed_lines struct<{', '.join(f'{rule}: long' for rule in LINE_RULES)}>, clean_text string"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level filters."""

    boilerplate: tuple[str, ...] = BOILERPLATE
    max_notice_words: int = 30
    max_menu_item_words: float = 4
    max_symbol_share: float = 0.15
    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_share: float = 0.5


def _count_bytes(strings: pa.Array, target_bytes: bytes) -> np.ndarray:
    data, offsets = from_binary_array(strings)
    is_target = np.isin(np.arange(256), list(target_bytes))
    return np.diff(np.searchsorted(np.flatnonzero(is_target[data]), offsets))


def _regex_match_mask(strings: pa.Array, pattern: str) -> np.ndarray:
    matches = pc.match_substring_regex(strings, pattern, ignore_case=True)
    return matches.to_numpy(zero_copy_only=False)


def _duplicate_line_mask(lines: pa.Array, doc_indices: np.ndarray) -> np.ndarray:
    codes = lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(doc_indices * len(lines) + codes, return_index=True)[1]] = (
        False
    )
    return is_duplicate


def _first_failed_line_rule(
    lines: pa.Array,
    doc_indices: np.ndarray,
    word_counts: np.ndarray,
    char_counts: np.ndarray,
    rules: QualityRules,
) -> np.ndarray:
    """Return the ``LINE_RULES`` index of the first rule each line fails, or -1 if it passes all."""
    boilerplate_pattern = "|".join(map(re.escape, rules.boilerplate)) or "^$"
    n_menu_items = pc.count_substring_regex(lines, _MENU_SEPARATOR).to_numpy() + 1
    failures = {
        "duplicate": _duplicate_line_mask(lines, doc_indices),
        "boilerplate": _regex_match_mask(lines, boilerplate_pattern)
        & (word_counts <= rules.max_notice_words),
        "navigation": (n_menu_items > 2)
        & (
            word_counts - (n_menu_items - 1) <= rules.max_menu_item_words * n_menu_items
        ),
        "symbols": _count_bytes(lines, _SYMBOLS + b"!")
        > rules.max_symbol_share * char_counts + 1,
        "unfinished": ~_regex_match_mask(lines, _SENTENCE_END_PATTERN),
    }
    failure_masks = [failures[rule] & (word_counts > 0) for rule in LINE_RULES]
    return np.select(failure_masks, range(len(LINE_RULES)), -1)


def _count_repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    ngram_hashes, starts, doc_indices = window_hashes(hashes, offsets, _REPEAT_WINDOW)
    _, codes = factorize(combine_hashes(ngram_hashes, doc_indices))
    repeated_starts = starts[np.bincount(codes)[codes] > 1]
    return segment_sums(
        window_coverage_mask(repeated_starts, _REPEAT_WINDOW, len(hashes)), offsets
    )


def _clean_batch(texts: pa.Array, rules: QualityRules) -> Columns:
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.flatten()
    line_counts = pc.list_value_length(lines_by_doc).to_numpy()
    offsets = lengths_to_offsets(line_counts)
    words = TokenizedTexts.split(lines)
    char_counts = words.total(pc.utf8_length(words.vocabulary).to_numpy())
    failed_rules = _first_failed_line_rule(
        lines, lengths_to_segment_ids(line_counts), words.counts, char_counts, rules
    )
    removed_counts = {
        rule: segment_sums(failed_rules == index, offsets)
        for index, rule in enumerate(LINE_RULES)
    }
    is_valid = failed_rules < 0
    valid_lines = pa.LargeListArray.from_arrays(
        lengths_to_offsets(segment_sums(is_valid, offsets)), lines.filter(is_valid)
    )

    n_words = segment_sums(words.counts, offsets)
    word_chars = segment_sums(char_counts, offsets)
    n_repeat_words = _count_repeated_words(words.hashes(), words.bounds[offsets])
    too_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    removed_fraction = segment_sums(char_counts * ~is_valid, offsets) / np.maximum(
        word_chars, 1
    )
    return [
        n_words,
        word_chars,
        _count_bytes(texts, _SYMBOLS),
        removed_counts["duplicate"],
        n_repeat_words,
        base_failed,
        ~base_failed & (removed_fraction <= rules.max_lost_share),
        removed_fraction,
        pa.StructArray.from_arrays(list(removed_counts.values()), LINE_RULES),
        pc.binary_join(valid_lines, pa.scalar("\n", lines.type)),
    ]


def clean_lines(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute ``clean_text`` and the ``kept`` flag from each document's full text, without a shuffle.

    A line is removed if it duplicates an earlier line, is short boilerplate or a navigation menu,
    has too many symbols, or has no sentence-ending punctuation. ``removed_lines`` counts each line
    under the first rule it fails. Blank lines are preserved. ``lost_share`` is the fraction of word
    characters that were removed.

    The other counts describe the original text: words split on ASCII whitespace, their code points,
    symbols, duplicate lines, and words covered by a repeated 5-gram. ``base_failed`` flags texts
    that are too short or too repetitive. ``kept`` is true unless ``base_failed`` is set or
    ``lost_share`` exceeds its threshold. A null text is treated as empty: all counts are 0 and it is
    not kept.
    """
    return map_texts(
        documents, keep, lambda: partial(_clean_batch, rules=rules), _SCHEMA
    )
