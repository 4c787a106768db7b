"""Per-field or per-section token counts that sum to the document's total.

Tokens can span section boundaries, so encoding each section separately would count tokens that a
model never sees. Instead, each document is encoded once and its token spans are joined to its
section spans. Both are sorted and belong to the same row, so the interval join is a binary search
inside the task and tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    signum,
    struct,
    when,
)

from reeltally.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from reeltally.llm.tasks import (
    Columns,
    prepare_passthrough_columns,
    map_batches,
    split_text_batches,
    as_utf8_text,
)
from reeltally.llm.tokenizing import Encoder, broadcast_tokenizer

ALLOCATION_RULES = ("first", "last", "majority", "proportional")

_SECTIONS_SCHEMA = "array<struct<name: string, start: long>>"
_COUNTS_SCHEMA = (
    "section int, name string, start long, end long, n_tokens double, n_crossing long,"
    " document_tokens long"
)


def join_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate fields into ``text`` and record their start offsets in ``sections``.

    Null fields are treated as empty strings. Each separator belongs to the preceding field.
    """
    values = [coalesce(as_utf8_text(field), lit("")) for field in fields]
    start, sections = lit(0).cast("long"), []
    for field, value in zip(fields, values):
        sections.append(struct(lit(field).alias("name"), start.alias("start")))
        start = start + length(value) + len(separator)
    return df.withColumns(
        {"text": concat_ws(separator, *values), "sections": array(*sections)}
    )


def allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each section's allocated token count and its number of boundary-crossing tokens."""
    num_sections = len(boundaries) - 1
    first_section = np.searchsorted(boundaries, starts, "right") - 1
    is_crossing = ends > boundaries[first_section + 1]
    contained_counts = np.bincount(first_section[~is_crossing], minlength=num_sections)

    starts = starts[is_crossing]
    ends = ends[is_crossing]
    first_section = first_section[is_crossing]
    num_spanned = np.searchsorted(boundaries, ends) - first_section
    tokens = lengths_to_segment_ids(num_spanned)
    sections = concat_ranges(first_section, num_spanned)
    offsets = lengths_to_offsets(num_spanned)
    overlap_starts = np.maximum(starts[tokens], boundaries[sections])
    overlaps = np.minimum(ends[tokens], boundaries[sections + 1]) - overlap_starts
    weights = np.zeros(len(sections))
    if rule == "proportional":
        weights = overlaps / (ends - starts)[tokens]
    elif rule == "majority":
        weights[np.lexsort((-overlaps, tokens))[offsets[:-1]]] = 1
    else:
        weights[offsets[:-1] if rule == "first" else offsets[1:] - 1] = 1
    crossing_counts = np.bincount(sections[overlaps > 0], minlength=num_sections)
    return (
        contained_counts + np.bincount(sections, weights, num_sections),
        crossing_counts,
    )


def _paragraph_sections(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the line count of each text, and the start offset and section name of each line."""
    lines = pc.split_pattern(texts, "\n")
    line_counts = pc.list_value_length(lines).to_numpy()
    starts = lengths_to_offsets(pc.utf8_length(lines.flatten()).to_numpy() + 1)[:-1]
    starts -= np.repeat(starts[lengths_to_offsets(line_counts)[:-1]], line_counts)
    return line_counts, starts, pc.if_else(starts == 0, "lead", "body")


def _explicit_sections(sections: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    names, starts = sections.flatten().flatten()
    return pc.list_value_length(sections).to_numpy(), starts.to_numpy(), names


def _normalize_sections(sections: Column) -> Column:
    """Sort sections by start offset, prepending an unnamed one if none covers the text's start."""
    valid_sections = F.filter(
        sections.cast(_SECTIONS_SCHEMA), lambda section: section["start"].isNotNull()
    )
    sorted_sections = array_sort(
        valid_sections, lambda a, b: signum(a["start"] - b["start"]).cast("int")
    )
    unnamed_section = array(struct(lit(None), lit(0))).cast(_SECTIONS_SCHEMA)
    covers_start = get(sorted_sections, 0)["start"] <= 0
    return coalesce(
        when(covers_start, sorted_sections),
        concat(unnamed_section, sorted_sections),
        unnamed_section,
    )


def count_tokens(
    documents: DataFrame,
    sections: Column | None = None,
    rule: str = "majority",
    tokenizer_path: str | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per section of each text, with its span in code points and ``n_tokens``.

    ``sections`` is an array of ``(name, start)`` structs; each section ends where the next begins.
    By default, each line is a section, including its line feed. The first is named ``lead`` and the
    rest ``body``.

    ``rule`` determines how a token that crosses a boundary is allocated: to the section containing
    its ``first`` or ``last`` character, to the section with the ``majority`` of its characters (the
    earliest on a tie), or to all of them in ``proportional`` fractions. ``n_crossing`` counts the
    tokens that cross either boundary of a section.

    Start offsets are clipped to the text, and sections with a null start are ignored. Any text
    before the first section becomes an unnamed section. A null or empty text produces at least one
    section, with zero tokens.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ALLOCATION_RULES)}")
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    input_columns, aliases, output_schema = prepare_passthrough_columns(
        documents, keep, _COUNTS_SCHEMA
    )
    by_line = sections is None

    def count_section_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = Encoder(tokenizer.value)
        for batch in split_text_batches(batches):
            texts = batch["text"].fill_null("")
            section_counts, starts, names = (
                _paragraph_sections(texts)
                if by_line
                else _explicit_sections(batch["sections"])
            )
            text_indices, text_lengths = (
                lengths_to_segment_ids(section_counts),
                pc.utf8_length(texts).to_numpy(),
            )
            text_offsets = lengths_to_offsets(text_lengths)
            starts = starts.clip(0, text_lengths[text_indices])
            boundaries = np.append(
                text_offsets[text_indices] + starts, text_offsets[-1]
            )
            encoded = encoder.encode(texts)
            yield [
                *(batch[alias].take(text_indices) for alias in aliases),
                concat_ranges(np.zeros_like(section_counts), section_counts),
                names,
                starts,
                starts + np.diff(boundaries),
                *allocate_tokens(*encoder.offsets(texts, encoded), boundaries, rule),
                np.diff(encoded.bounds)[text_indices],
            ]

    section_columns = (
        [] if by_line else [_normalize_sections(sections).alias("sections")]
    )
    counts_df = map_batches(
        documents.select(*input_columns, *section_columns),
        count_section_tokens,
        output_schema,
    )
    if rule == "proportional":
        return counts_df
    return counts_df.withColumn("n_tokens", col("n_tokens").cast("long"))
