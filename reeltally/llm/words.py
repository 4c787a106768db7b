"""Vectorised tokenization of text batches, so Python code runs at most once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from reeltally.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    from_binary_array,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
    to_binary_array,
)

# Byte lookup table that maps non-alphanumeric ASCII to a space and leaves other bytes unchanged.
_ASCII_PUNCTUATION_TO_SPACES = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch: ``codes`` index ``vocabulary``, and ``bounds`` holds per-text offsets."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Split on ASCII whitespace, without normalising the words."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_non_empty = pc.binary_length(words).to_numpy() > 0
        counts = segment_sums(
            is_non_empty,
            lengths_to_offsets(pc.list_value_length(word_lists).to_numpy()),
        )
        encoded = words.filter(is_non_empty).dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(counts)
        )

    @classmethod
    def lowered(cls, texts: pa.Array) -> TokenizedTexts:
        """Lowercase ASCII letters and split on ASCII whitespace."""
        return cls.split(pc.ascii_lower(texts))

    @classmethod
    def plain(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into lowercase runs of Unicode letters and digits."""
        lowered = pc.utf8_lower(
            pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION_PATTERN, " ")
        )
        content, offsets = from_binary_array(lowered)
        return cls.split(
            to_binary_array(_ASCII_PUNCTUATION_TO_SPACES[content], offsets).view(
                pa.large_string()
            )
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_segment_ids(self.counts)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of every word occurrence."""
        return self.vocabulary_hashes()[self.codes]

    def total(self, vocabulary_values: np.ndarray) -> np.ndarray:
        """Sum values over the words of each text, given one value per vocabulary entry."""
        return segment_sums(vocabulary_values[self.codes], self.bounds)


def window_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every sliding window of ``width`` words that does not cross a text boundary.

    Returns each window's hash, the position of its first word and the index of its text.
    """
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    starts = concat_ranges(offsets[:-1], counts)
    combined_hashes = hashes
    for shift in range(1, width):
        combined_hashes = combine_hashes(combined_hashes[:-1], hashes[shift:])
    return combined_hashes[starts], starts, lengths_to_segment_ids(counts)


class WordCache:
    """Caches an expensive per-word function across batches, resetting above ``capacity`` bytes."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 16 << 20
    ):
        self._compute = compute
        self._capacity = capacity
        self._words: pa.Array | None = None
        self._values: pa.Array | None = None

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the function's value for each of ``words``, which must be distinct."""
        if (
            self._words is None
            or self._words.nbytes + self._values.nbytes > self._capacity
        ):
            self._words, self._values = words, self._compute(words)
            return self._values
        # The batch is the smaller side, so the hash table is built from it.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hit_indices = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[hit_indices]] = hit_indices
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._values = pa.concat_arrays([self._values, self._compute(uncached_words)])
        return self._values.take(cache_indices)
