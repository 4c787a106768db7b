"""Bloom filter for pre-filtering a large table by a small set of keys without shuffling it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

# Caps the filter at this many (word index, bitmask) rows, regardless of the number of keys.
_WORDS = 1 << 20


class KeyBloomFilter:
    """A Bloom filter over a DataFrame's keys, stored as a broadcast table of 64-bit words.

    Matching is null-safe and has no false negatives; the false positive rate grows with the number
    of keys. Keys are cast to their types in ``keys_df``, and equal keys always get the same result.
    """

    def __init__(self, keys_df: DataFrame, key: Sequence[str]):
        key_hash = xxhash64(
            *[col(name).cast(keys_df.schema[name].dataType) for name in key]
        )
        one = lit(1).cast("bigint")
        positions = (
            shiftright(key_hash, n).bitwiseAND(63).cast("int") for n in (32, 40, 48)
        )
        mask = reduce(
            Column.bitwiseOR, (call_function("shiftleft", one, p) for p in positions)
        )
        word_idx = key_hash.bitwiseAND(_WORDS - 1)
        words_df = keys_df.groupBy(word_idx.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        self._words = broadcast(words_df)
        self._passes = (word_idx == col("_word")) & (
            bitwise_not("_bits").bitwiseAND(mask) == 0
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return rows whose key may be in the filter, including false positives."""
        return df.join(self._words, self._passes, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is definitely not in the filter."""
        return df.join(self._words, self._passes, "left_anti")
