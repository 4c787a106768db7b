"""Map free-text customer sources, sales channel names and profile URLs to platforms and handles."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    like,
    lit,
    lower,
    md5,
    regexp_extract,
    regexp_replace,
    substr,
    when,
)

from reeltally.config import UNKNOWN
from reeltally.functions.columns import as_column
from reeltally.functions.text import (
    empty_to_null,
    first_matching_label,
    normalize_name,
    null_to_empty,
    strip,
)
from reeltally.rules import PatternRule

PlatformTags = Mapping[str, Sequence[str]]

# Separators that staff enter between a platform tag and the channel name.
TAG_SEPARATORS = r"[\s\-_.:|]"
_WORD_CHARACTERS = r"\p{L}\p{N}_"
_RULES_SCHEMA = (
    "array<struct<clue: string, pattern: string, unless: string, maps_to: string>>"
)


def _any_tag_pattern(tags: PlatformTags) -> str:
    return "|".join(tag for patterns in tags.values() for tag in patterns)


def classify_platform(source: Column | str, tags: PlatformTags) -> Column:
    """Return the platform that a customer source is tagged with, or ``unknown``.

    A leading tag takes precedence, even with no separator before the name. Otherwise the first
    tag that appears as a whole word is used.
    """
    text = strip(null_to_empty(source))
    tag = _any_tag_pattern(tags)
    pattern = rf"(?iU)(?:\A|[^{_WORD_CHARACTERS}](?=(?:{tag})(?![{_WORD_CHARACTERS}])))({tag})"
    matched_tag = regexp_extract(text, pattern, 1)
    cases = [
        (matched_tag.rlike(rf"(?iU)\A(?:{'|'.join(aliases)})\z"), name)
        for name, aliases in tags.items()
    ]
    return first_matching_label(cases, UNKNOWN)


def strip_platform_tag(source: Column | str, tags: PlatformTags) -> Column:
    """Remove one leading tag and its separators, unless the result would be empty."""
    text = strip(null_to_empty(source))
    untagged = regexp_replace(
        text, rf"(?iU)\A(?:{_any_tag_pattern(tags)}){TAG_SEPARATORS}*+", ""
    )
    return coalesce(empty_to_null(untagged), text)


def default_profile_url_prefix(profile_host: str) -> str:
    """Return the prefix used by nearly all profile URLs."""
    return f"https://www.{profile_host}/@"


def first_url_prefix_pattern(profile_host: str) -> str:
    """Return a regex matching through the first URL prefix. Group 1 is the text before it."""
    return rf"(?s)\A(.*?)https?://(?:www\.)?{re.escape(profile_host)}/@?"


def handle_from_url(name: Column | str, profile_host: str) -> Column:
    """Extract a lowercase handle from a profile URL or ``@handle``, removing only one prefix."""
    name = as_column(name)
    prefix = default_profile_url_prefix(profile_host)
    # This runs on the largest table, so the common formats take a fast path that skips the regex.
    handle = (
        when(name.startswith("@"), substr(name, lit(2)))
        .when(name.startswith(prefix), substr(name, lit(len(prefix) + 1)))
        .when(
            name.contains("://"),
            regexp_replace(name, first_url_prefix_pattern(profile_host), "$1"),
        )
        .otherwise(name)
    )
    return normalize_name(handle)


def _build_rule_array(rules: Iterable[PatternRule]) -> Column:
    """Encode the rules as one constant array. ``clue`` is a substring every match must contain."""

    def escape_backslashes(pattern: str | None) -> str | None:
        return pattern and pattern.replace("\\", "\\\\")

    entries = [
        {
            "clue": max(re.split("[%_]", rule.pattern), key=len),
            "pattern": escape_backslashes(rule.pattern),
            "unless": escape_backslashes(rule.unless),
            "maps_to": rule.maps_to,
        }
        for rule in rules
    ]
    return from_json(lit(json.dumps(entries)), _RULES_SCHEMA)


def _apply_first_matching_rule(
    normalized_name: Column, rules: Iterable[PatternRule], name: Column | None = None
) -> Column:
    """Return ``maps_to`` of the first matching rule. Exclusions apply to ``name``, if given."""

    def rule_matches(rule: Column) -> Column:
        # LIKE compiles the pattern on every evaluation, so prefilter with a substring check.
        matches = normalized_name.contains(rule["clue"]) & like(
            normalized_name, rule["pattern"]
        )
        if name is None:
            return matches
        return matches & (rule["unless"].isNull() | ~like(name, rule["unless"]))

    return get(F.filter(_build_rule_array(rules), rule_matches), 0)["maps_to"]


def map_sales_channel(normalized_name: Column, rules: Sequence[PatternRule]) -> Column:
    """Map a trimmed, lowercased sales channel name to its video handle, defaulting to the name."""
    return coalesce(_apply_first_matching_rule(normalized_name, rules), normalized_name)


def target_handle(name: Column, rules: Sequence[PatternRule]) -> Column:
    """Return the handle that a sales channel's targets are keyed by, or null.

    Patterns are case-insensitive, but their ``unless`` exclusions are case-sensitive.
    """
    lowercase_rules = (rule._replace(pattern=rule.pattern.lower()) for rule in rules)
    return _apply_first_matching_rule(lower(name), lowercase_rules, name)


def target_lookup_name(name: Column, rules: Sequence[PatternRule]) -> Column:
    """Return the lookup key for a sales channel's targets: its handle, or the name if unmapped."""
    return coalesce(target_handle(name, rules), name)


def stats_display_name(name: Column, rules: Sequence[PatternRule]) -> Column:
    """Return a sales channel's name in video statistics: ``@handle``, or the name if unmapped."""
    return coalesce(concat(lit("@"), target_handle(name, rules)), name)


def surrogate_key(name: Column | str) -> Column:
    """Derive a deterministic surrogate key by hashing the name without normalizing it."""
    return md5(name)
