"""Parse the JSON body of a landed response, preserving document order and the original text.

Spark's built-in JSON functions round-trip decimals through a double, and cannot distinguish an
object from a string containing the same JSON. This step therefore runs Python's parser on the
executors.
"""

from __future__ import annotations

import json
from typing import Any, NoReturn

FIELDS_SCHEMA = "map<string, string>"

Item = dict[str, Any]


class _RawNumber(str):
    """A JSON number stored as its original text."""


def _reject_json_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")


_DECODER = json.JSONDecoder(
    parse_int=_RawNumber, parse_float=_RawNumber, parse_constant=_reject_json_constant
)
_ENCODER = json.JSONEncoder(ensure_ascii=False)


def to_compact_json(value: Any) -> str:
    """Serialize a parsed value as JSON with no whitespace between tokens."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{to_compact_json(k)}:{to_compact_json(v)}" for k, v in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(to_compact_json, value)) + "]"
    return value if isinstance(value, _RawNumber) else _ENCODER.encode(value)


def items(body: str) -> list[tuple[str | None, Item]]:
    """Return ``(region, item)`` for each object under ``sources``.

    ``sources`` is either an object mapping regions to arrays, or a single array with no region.
    Invalid JSON raises ``ValueError``.
    """
    document = _DECODER.decode(body)
    sources = document.get("sources") if isinstance(document, dict) else None
    regions = sources if isinstance(sources, dict) else {None: sources}
    return [
        (region, item)
        for region, region_items in regions.items()
        if isinstance(region_items, list)
        for item in region_items
        if isinstance(item, dict)
    ]


def record_id(item: Item) -> str | None:
    """Return ``record_id`` as a string, falling back to ``id`` if it is null, false, 0 or empty."""
    raw_id = item.get("record_id")
    if (
        raw_id in (None, False, "")
        or isinstance(raw_id, _RawNumber)
        and float(raw_id) == 0
    ):
        raw_id = item.get("id")
    return (
        raw_id if raw_id is None or isinstance(raw_id, str) else to_compact_json(raw_id)
    ) or None


def extract_fields(item: Item) -> dict[str, str | None]:
    """Return ``fields``, which must be an object, as a string map. Defaults to the item itself."""
    fields = item.get("fields", item)
    if not isinstance(fields, dict):
        raise ValueError("the fields of a record are not an object")
    return {
        header: (
            value if isinstance(value, str) or value is None else to_compact_json(value)
        )
        for header, value in fields.items()
    }
