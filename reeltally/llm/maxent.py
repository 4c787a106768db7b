"""A maximum-entropy next-word model with hashed features and a class-factored softmax.

Words map to output slots, numbered by descending frequency. A slot's probability is
P(class) * P(slot | class). Each of the two softmaxes adds one hashed weight row per feature to the
log prior frequencies, so a model with zero weights is the unigram model. Features hash the
preceding words themselves, so words that share a slot remain distinct as context.
See Mikolov, Deoras, Povey, Burget and Černocký, "Strategies for training large scale neural network
language models" (2011).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from reeltally.llm.arrays import combine_hashes, concat_ranges, hash64

_CHOICES_PER_STEP = 512
_MAX_LOGIT = 60
_CACHE_LINE_BYTES = 64
# Padding value for context positions before the start of a text.
_NO_WORD = -1
# Layout of an example ("choice"): softmax index, target outcome, then each feature's weight row.
_SOFTMAX, _OUTCOME, _ROWS = 0, 1, slice(2, None)


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions: ``classes`` classes of ``classes`` slots, and ``2 ** row_bits`` weight rows.

    A feature lists the distances back to its context words: ``(1, 2)`` is a trigram and ``(2,)`` a
    skip-gram. ``backoffs`` are features over the words' slots, which stay informative after a rare
    word.
    """

    classes: int = 48
    row_bits: int = 17
    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    backoffs: tuple[tuple[int, ...], ...] = ((1,), (2,))

    @property
    def slots(self) -> int:
        """The number of output slots."""
        return self.classes**2

    def zero_weights(self) -> np.ndarray:
        """Return the all-zero initial weight matrix."""
        return np.zeros((1 << self.row_bits, self.classes), np.float32)


def _aligned_copy(values: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy of an array, so its rows span as few lines as possible."""
    buffer = np.empty(values.nbytes + _CACHE_LINE_BYTES, np.uint8)
    aligned = np.ndarray(
        values.shape, values.dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES
    )
    aligned[:] = values
    return aligned


def _round_robin_batches(examples: np.ndarray) -> Iterator[np.ndarray]:
    """Split columns into mini-batches round-robin, transposing once to avoid strided reads."""
    n_fields, n_examples = examples.shape
    n_steps = -(-n_examples // _CHOICES_PER_STEP)
    padded = np.pad(examples, ((0, 0), (0, -n_examples % _CHOICES_PER_STEP)))
    by_step = padded.reshape(n_fields, _CHOICES_PER_STEP, n_steps).swapaxes(1, 2).copy()
    for step in range(n_steps):
        yield by_step[:, step, : len(range(step, n_examples, n_steps))].astype(np.intp)


class Predictor:
    """Scores and trains on token sequences, given each slot's relative frequency in the corpus.

    For each token, ``word_hashes`` holds the word's 64-bit hash and ``slots`` holds its slot. The
    predictor works on its own copy of the weights.
    """

    def __init__(
        self, shape: ModelShape, slot_frequencies: np.ndarray, weights: np.ndarray
    ):
        self.weights = _aligned_copy(weights)
        self._shape = shape
        by_class = slot_frequencies.reshape(shape.classes, shape.classes)
        class_totals = by_class.sum(axis=1, keepdims=True)
        # Softmax 0 predicts the class, and softmax 1 + c predicts the slot within class c.
        priors = np.vstack(
            [class_totals.T, by_class / np.maximum(class_totals, 1e-300)]
        )
        self._priors = np.log(np.maximum(priors, 1e-30)).astype(np.float32)
        self._across_outcomes = np.ones(shape.classes, np.float32)
        self._across_features = np.ones(
            len(shape.features + shape.backoffs), np.float32
        )

    def log10_probabilities(
        self, word_hashes: np.ndarray, slots: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each token's slot given the preceding words in its text."""
        examples = self._choices(word_hashes, slots, offsets)
        probabilities = []
        for start in range(0, examples.shape[1], _CHOICES_PER_STEP):
            batch = examples[:, start : start + _CHOICES_PER_STEP]
            odds = self._odds(self.weights.take(batch[_ROWS], axis=0), batch[_SOFTMAX])
            target_odds = odds[np.arange(len(odds)), batch[_OUTCOME]]
            probabilities.append(target_odds / (odds @ self._across_outcomes))
        return (
            np.log10(np.concatenate(probabilities).clip(1e-37))
            .reshape(2, -1)
            .sum(axis=0, dtype=float)
        )

    def learn(
        self,
        word_hashes: np.ndarray,
        slots: np.ndarray,
        offsets: np.ndarray,
        rate: float,
    ) -> None:
        """Run one pass of mini-batch SGD over the tokens, drawing each batch from across the texts.

        When tokens in a batch share a weight row, only one of their updates is applied, as in
        lock-free (Hogwild) SGD. This keeps frequent features from overshooting.
        """
        row_dtype = np.dtype((np.void, self.weights[0].nbytes))
        for batch in _round_robin_batches(self._choices(word_hashes, slots, offsets)):
            active_weights = self.weights.take(batch[_ROWS], axis=0)
            gradient = self._odds(active_weights, batch[_SOFTMAX])
            gradient *= (rate / (gradient @ self._across_outcomes))[:, None]
            gradient[np.arange(len(gradient)), batch[_OUTCOME]] -= rate
            active_weights -= gradient
            self.weights.view(row_dtype).put(
                batch[_ROWS], active_weights.view(row_dtype)
            )

    def _odds(self, active_weights: np.ndarray, softmax_ids: np.ndarray) -> np.ndarray:
        logits = self._priors.take(softmax_ids, axis=0)
        logits += (
            self._across_features @ active_weights.reshape(len(active_weights), -1)
        ).reshape(logits.shape)
        return np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)

    def _choices(
        self, word_hashes: np.ndarray, slots: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Build one column per example: all class predictions, then all within-class predictions."""
        shape, lengths = self._shape, np.diff(offsets)
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        class_ids, within_class_ids = np.divmod(slots.astype(np.int32), shape.classes)
        features = [(word_hashes, distances) for distances in shape.features]
        features += [(slots, distances) for distances in shape.backoffs]
        examples = np.zeros((2 + len(features), 2, len(slots)), np.int32)
        examples[_SOFTMAX, 1] = class_ids + 1
        examples[_OUTCOME] = class_ids, within_class_ids
        for feature_index, (rows, (tokens, distances)) in enumerate(
            zip(examples[_ROWS], features)
        ):
            context_hashes = hash64(np.array([feature_index]))
            for distance in distances:
                lagged_tokens = np.where(
                    positions >= distance, np.roll(tokens, distance), _NO_WORD
                )
                context_hashes = combine_hashes(context_hashes, lagged_tokens)
            rows[0] = context_hashes >> (64 - shape.row_bits)
            rows[1] = (rows[0] + examples[_SOFTMAX, 1]) & (len(self.weights) - 1)
        return examples.reshape(len(examples), -1)
