"""Similarity join that finds all pairs within edit distance two, without a cross join.

Each reference string is split into twelve segments. Two edits affect at most two segments, so for
some pair of segments the rest of the string appears unchanged, only shifted, in the misspelled
string. That remainder is the blocking key for the join. It covers five sixths of the string, which
keeps the candidate set small even when many strings share a prefix or suffix, and the number of
keys per string does not grow with its length.
"""

from __future__ import annotations

import json
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    from_json,
    inline,
    length,
    levenshtein,
    lit,
    substring,
    xxhash64,
)

MAX_EDIT_DISTANCE = 2
_NUM_SEGMENTS = 12

# Possible length changes of the two edited segments.
_LENGTH_DELTAS = [
    deltas
    for deltas in product(range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1), repeat=2)
    if sum(map(abs, deltas)) <= MAX_EDIT_DISTANCE
]


def _explode_int_pairs(pairs: list[tuple[int, ...]], col_a: str, col_b: str) -> Column:
    pairs_json = json.dumps([{col_a: a, col_b: b} for a, b in pairs])
    return inline(
        from_json(lit(pairs_json), f"array<struct<{col_a}: int, {col_b}: int>>")
    )


def _build_blocking_keys(
    df: DataFrame, text_col: str, deltas: list[tuple[int, ...]]
) -> DataFrame:
    text = col(text_col)
    delta_a = col("growth_a")
    delta_b = col("growth_b")
    segment_a = col("piece_a")
    segment_b = col("piece_b")
    ref_length = col("known_length")

    def offset(segment: Column) -> Column:
        return floor(segment * ref_length / _NUM_SEGMENTS).cast("int")

    def slice_text(start: Column, end: Column) -> Column:
        return substring(text, start + 1, end - start)

    start_a = offset(segment_a)
    end_a = offset(segment_a + 1) + delta_a
    start_b = offset(segment_b) + delta_a
    end_b = offset(segment_b + 1) + delta_a + delta_b
    key_parts = (
        slice_text(lit(0), start_a),
        slice_text(end_a, start_b),
        slice_text(end_b, length(text)),
    )
    return (
        df.select("id", text_col, _explode_int_pairs(deltas, "growth_a", "growth_b"))
        .withColumn("known_length", length(text) - delta_a - delta_b)
        .select(
            "*",
            _explode_int_pairs(
                list(combinations(range(_NUM_SEGMENTS), 2)), "piece_a", "piece_b"
            ),
        )
        .filter((ref_length >= 0) & (end_a >= start_a) & (end_b >= start_b))
        .select(
            "id",
            xxhash64(ref_length, segment_a, segment_b, *key_parts).alias("remainder"),
        )
    )


def fuzzy_match(input_df: DataFrame, ref_df: DataFrame) -> DataFrame:
    """Join each input string to all reference strings within two edits, adding ``distance``.

    Each DataFrame must have a single column of distinct strings, and the column names must differ.
    An edit is the insertion, deletion or substitution of one code point.
    """
    (input_col,), (ref_col,) = input_df.columns, ref_df.columns
    # Shuffle hashes instead of strings. A collision only adds candidates that are filtered out.
    input_df = input_df.withColumn("id", xxhash64(input_col))
    ref_df = ref_df.withColumn("id", xxhash64(ref_col))
    ref_keys = _build_blocking_keys(ref_df, ref_col, [(0, 0)]).withColumnRenamed(
        "id", "known_id"
    )
    # explode() blocks filter pushdown into the join, which would compute the distance twice.
    distance = explode(array(levenshtein(input_col, ref_col, MAX_EDIT_DISTANCE)))
    return (
        _build_blocking_keys(input_df, input_col, _LENGTH_DELTAS)
        .join(ref_keys.hint("merge"), "remainder")
        .select("id", "known_id")
        .distinct()
        .join(input_df, "id")
        .join(ref_df.withColumnRenamed("id", "known_id"), "known_id")
        .select(input_col, ref_col, distance.alias("distance"))
        .filter(col("distance") >= 0)
    )
