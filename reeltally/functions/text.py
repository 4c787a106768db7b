"""String helpers shared by the other column functions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    create_map,
    get,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    trim,
    try_element_at,
    when,
)

from reeltally.functions.columns import as_column

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. ``trim`` removes only ASCII spaces."""
    return btrim(text, lit(WHITESPACE))


def normalize_name(name: Column | str) -> Column:
    """Trim ASCII spaces and lowercase, so that variants of the same name compare equal."""
    return lower(trim(name))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace the empty string with null."""
    return when(octet_length(text) > 0, as_column(text))


def full_match_or_null(text: Column | str, pattern: str) -> Column:
    """Return the text if it fully matches the regex, otherwise null."""
    return get(regexp_extract_all(text, lit(rf"\A(?:{pattern})\z"), 0), 0)


def lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up a string key in a small mapping. Missing keys return null."""
    if not mapping:
        return lit(None).cast("string")
    map_col = create_map(*[lit(text) for pair in mapping.items() for text in pair])
    return try_element_at(map_col, key)


def first_matching_label(
    cases: Iterable[tuple[Column, str]], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if there is none."""
    case_expr = None
    for condition, label in cases:
        case_expr = (
            when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    return (
        lit(default).cast("string")
        if case_expr is None
        else case_expr.otherwise(default)
    )
