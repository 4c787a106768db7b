"""Language identification with one interpolated Kneser-Ney character model per language.

Each model predicts every character of a word, and the end of the word, from the preceding
characters. A text is assigned the language with the lowest cross-entropy (bits per character). It
is rejected if that cross-entropy is higher than for nearly all held-out texts of the language.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reeltally.llm.arrays import (
    lengths_to_offsets,
    chunk_slices,
    combine_hashes,
    factorize,
    look_up,
    concat_ranges,
    segment_sums,
)
from reeltally.llm.sampling import MAX_BYTES, MAX_ROWS, sample_training_data
from reeltally.llm.tasks import BATCH_BYTES, Columns, map_texts
from reeltally.llm.words import TokenizedTexts

UNDETERMINED = "und"

# Size of the uniform base distribution that gives unseen characters a nonzero probability.
_ALPHABET_SIZE = 1 << 16
# Every Nth text is held out to calibrate the score and the rejection threshold.
_CALIBRATION_STRIDE = 5
# Cross-entropy varies by topic within a language, so its variance barely drops beyond this length.
_UNCERTAINTY_FLOOR_CHARS = 500
_TEMPERATURES = 2.0 ** np.arange(-2, 7)


def _character_ngrams(
    words: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct n-grams as code point rows, each word's n-gram indices, and word offsets."""
    padding = " " * (order - 1)
    padded = "".join(
        [f"{padding}{word} " for word in words.to_numpy(zero_copy_only=False)]
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(words).to_numpy() + 1
    starts = concat_ranges(lengths_to_offsets(lengths + order - 1)[:-1], lengths)
    hashes = np.zeros(len(starts), np.uint64)
    for position in range(order):
        hashes = combine_hashes(hashes, code_points[starts + position])
    unique_hashes, ngram_ids = factorize(hashes)
    ngram_starts = np.empty(len(unique_hashes), np.int64)
    ngram_starts[ngram_ids] = starts
    return (
        code_points[ngram_starts[:, None] + np.arange(order)],
        ngram_ids,
        lengths_to_offsets(lengths),
    )


def _hashes_by_order(ngrams: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (context hashes, n-gram hashes) for each suffix length, shortest first."""
    contexts = [np.zeros(len(ngrams), np.uint64)]
    for suffix_length in range(2, ngrams.shape[1] + 1):
        contexts.append(combine_hashes(contexts[-1], ngrams[:, -suffix_length]))
    return [(context, combine_hashes(context, ngrams[:, -1])) for context in contexts]


def _build_sorted_table(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, values = map(np.concatenate, zip(*parts))
    order = np.argsort(keys)
    return keys[order], values[order].astype(np.float32)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class CharacterModel:
    """Kneser-Ney lookup tables, sorted by hash.

    ``shares`` holds the discounted probabilities of ``grams``, and ``leftovers`` holds the backoff
    weights of ``contexts``.
    """

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    leftovers: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, order: int) -> CharacterModel:
        """Fit the model, using continuation counts for the lower-order n-grams."""
        words = TokenizedTexts.plain(texts)
        word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
        has_letter = _has_letter(words.vocabulary)
        ngrams, ngram_ids, offsets = _character_ngrams(
            words.vocabulary.filter(has_letter), order
        )
        weights = np.bincount(
            ngram_ids, np.repeat(word_counts[has_letter], np.diff(offsets))
        )
        rows = np.arange(len(ngrams))
        discounted_probs, backoff_weights = [], []
        for context_hashes, ngram_hashes in reversed(_hashes_by_order(ngrams)):
            keys, first_indices, inverse = np.unique(ngram_hashes[rows], True, True)
            counts = np.bincount(inverse, weights)
            rows = rows[first_indices]
            n_singletons = np.sum(counts == 1)
            n_doubletons = np.sum(counts == 2)
            discount = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
            contexts, context_ids, n_successors = np.unique(
                context_hashes[rows], False, True, True
            )
            totals = np.bincount(context_ids, counts)
            discounted_probs.append((keys, (counts - discount) / totals[context_ids]))
            backoff_weights.append((contexts, discount * n_successors / totals))
            weights = np.ones(len(rows))
        return cls(
            *_build_sorted_table(discounted_probs),
            *_build_sorted_table(backoff_weights),
        )

    def bits(self, hashes: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Return the negative log2 probability of the last character of each n-gram."""
        probability = 1 / _ALPHABET_SIZE
        for contexts, ngrams in hashes:
            backoff_weight = look_up(self.contexts, self.leftovers, contexts, 1).astype(
                np.float64
            )
            probability = (
                look_up(self.grams, self.shares, ngrams, 0)
                + backoff_weight * probability
            )
        return -np.log2(probability)


def cross_entropies(
    models: Sequence[CharacterModel], order: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return bits per character for each text and model, and each text's character count.

    Words that contain no letter are ignored.
    """
    words = TokenizedTexts.plain(texts)
    has_letter = _has_letter(words.vocabulary)
    ngrams, ngram_ids, offsets = _character_ngrams(words.vocabulary, order)
    hashes = _hashes_by_order(ngrams)
    lengths = words.total(np.diff(offsets) * has_letter)
    bits = [
        words.total(segment_sums(model.bits(hashes)[ngram_ids], offsets) * has_letter)
        for model in models
    ]
    return np.column_stack(bits) / np.maximum(lengths, 1)[:, None], lengths


def _uncertainty(lengths: np.ndarray) -> np.ndarray:
    return np.sqrt(1 / np.maximum(lengths, 1) + 1 / _UNCERTAINTY_FLOOR_CHARS)


def _compute_posterior(
    entropies: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    logits = entropies.min(axis=1, keepdims=True) - entropies
    odds = np.exp2(logits / (temperature * _uncertainty(lengths)[:, None]))
    return odds / odds.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Calibration:
    """Median cross-entropy per language (``usual``), rejection tolerance and softmax temperature."""

    usual: np.ndarray
    tolerance: float = 0.0
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        entropies: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        false_rejection_rate: float,
    ) -> Calibration:
        """Calibrate on held-out texts. A language with no held-out texts is never rejected."""
        rows = np.arange(len(labels))
        label_entropies = entropies[rows, labels]
        medians = np.full(entropies.shape[1], np.inf)
        for language in np.unique(labels):
            medians[language] = np.median(label_entropies[labels == language])
        excess = (label_entropies - medians[labels]) / _uncertainty(lengths)

        def log_loss(temperature: float) -> float:
            return -np.log(
                _compute_posterior(entropies, lengths, temperature)[rows, labels] + 1e-6
            ).mean()

        tolerance = np.quantile(excess, 1 - false_rejection_rate, method="higher")
        return cls(medians, float(tolerance), float(min(_TEMPERATURES, key=log_loss)))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier. Its size is bounded by the size of the training sample."""

    languages: list[str]
    models: list[CharacterModel]
    order: int
    calibration: Calibration

    def classify(self, texts: pa.Array) -> Columns:
        """Return the output columns of ``identify_languages`` for a batch of texts."""
        n_texts = len(texts)
        if not self.languages:
            return (
                [UNDETERMINED] * n_texts,
                np.zeros(n_texts),
                [None] * n_texts,
                np.ones(n_texts, bool),
            )
        entropies, lengths = cross_entropies(self.models, self.order, texts)
        best = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        is_empty = lengths == 0
        calibration = self.calibration
        threshold = calibration.usual[best] + calibration.tolerance * _uncertainty(
            lengths
        )
        return (
            np.where(is_empty, UNDETERMINED, np.array(self.languages, object)[best]),
            np.where(
                is_empty,
                0.0,
                _compute_posterior(entropies, lengths, calibration.temperature).max(
                    axis=1
                ),
            ),
            pa.array(min_entropy, mask=is_empty),
            is_empty | (min_entropy > threshold),
        )


def fit_language_identifier(
    examples: DataFrame,
    label_col: str = "lang",
    order: int = 4,
    false_rejection_rate: float = 0.005,
    max_rows: int = MAX_ROWS,
    max_bytes: int = MAX_BYTES,
) -> LanguageIdentifier:
    """Fit one model per language on a sample of at most ``max_rows`` texts and ``max_bytes`` bytes.

    ``false_rejection_rate`` is the approximate fraction of texts in a trained language that will be
    rejected. Rows with no label or no letters are ignored.
    """
    with_letters_df = examples.filter(col("text").cast("string").rlike(r"\p{L}"))
    sample = (
        sample_training_data(with_letters_df, label_col, max_rows, max_bytes)
        .toArrow()
        .sort_by("ticket")
    )
    texts = sample["text"].combine_chunks()
    languages, labels = np.unique(
        np.array(sample["label"].to_pylist(), str), return_inverse=True
    )
    rows_by_language = [
        np.flatnonzero(labels == language) for language in range(len(languages))
    ]
    held_out = np.zeros(len(labels), bool)
    for rows in rows_by_language:
        held_out[rows[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]] = True

    calibration = Calibration(np.full(len(languages), np.inf))
    if held_out.any():
        calibration_models = [
            CharacterModel.fit(texts.take(rows[~held_out[rows]]), order)
            for rows in rows_by_language
        ]
        held_out_texts = texts.filter(held_out)
        batches = chunk_slices(pc.binary_length(held_out_texts).to_numpy(), BATCH_BYTES)
        batch_results = [
            cross_entropies(calibration_models, order, held_out_texts[rows])
            for rows in batches
        ]
        entropies, lengths = map(np.concatenate, zip(*batch_results))
        calibration = Calibration.fit(
            entropies, lengths, labels[held_out], false_rejection_rate
        )
    models = [CharacterModel.fit(texts.take(rows), order) for rows in rows_by_language]
    return LanguageIdentifier(languages.tolist(), models, order, calibration)


def identify_languages(
    documents: DataFrame,
    identifier: LanguageIdentifier,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Predict the most likely trained ``language`` from each document's full text, without a shuffle.

    ``score`` is its probability among the trained languages, ``cross_entropy`` is in bits per
    character, and ``rejected`` flags texts that are probably in none of those languages. Texts that
    are null or have no letters are labeled ``und`` and rejected with score 0, as are all texts if
    the identifier has no trained languages.
    """
    identifier_broadcast = documents.sparkSession.sparkContext.broadcast(identifier)
    schema = "language string, score double, cross_entropy double, rejected boolean"
    return map_texts(
        documents, keep, lambda: identifier_broadcast.value.classify, schema
    )
