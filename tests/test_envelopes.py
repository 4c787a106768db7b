"""Tests comparing the JSON reader with Python's ``json`` module. The malformed bodies are synthetic."""

import json

import pytest

from reeltally.catalog import QUERIES
from reeltally.sources.responses import parse_pages
from reeltally.sources.tables import SourceTables
from tests.tables import make_feed_responses, create_df

BODIES = [
    '{"sources": {"z": [{"id": 1}], "n": 4, "a": [7, null, [{"id": 9}], {"id": 2}], "o": {}}}',
    '\n {"code": 0, "sources": [{"record_id": "a", "fields": {"z": 1, "a": null, "": ""}}]} \n',
    '{"sources": [{"fields": {"list": [1, {"b": "x", "a": true}], "text": "{\\"a\\": [1]}"}}]}',
    '{"sources": ["{}", "\\u007b\\"id\\": 1}", {"{k": "[v", "Ngu\\u1ed3n": "\\ud83d\\udce6"}]}',
    '{"sources": {"text": "[{\\"id\\": 1}]", "[name": [{"id": 2}]}}',
    '{"sources": "[{\\"id\\": 1}]"}',
    '{"sources": [{"record_id": 0, "id": "a"}, {"record_id": "0"}, {"record_id": 0.0, "id": 0}]}',
    '{"sources": [{"record_id": false}, {"record_id": "false"}, {"record_id": "", "id": ""}]}',
    '{"sources": [{"record_id": null, "id": 5}, {"record_id": true}, {"RECORD_ID": "upper"}, {}]}',
    '{"sources": [{"id": 1}, {"fields": null}]}',
    '{"sources": [{"fields": "{}"}]}',
    '{"sources": [{"fields": []}]}',
    '{"sources": [{"fields": ""}]}',
    '{"Sources": [{"id": 1}]}',
    '{"sources": null}',
    '[{"sources": [{"id": 1}]}]',
    '"text"',
    "null",
    "",
    "<html>Bad gateway</html>",
    '{"sources": [{"id": 1}',
    '{"sources": [{"id": 1},]}',
    '{"sources": [{"id": 1}]} junk',
    '{"sources": [{"id": 1}]}]]',
    '{"sources": []}, {"sources": []}',
    "{'sources': [{'id': 1}]}",
    '{"sources": [{"id": NaN}]}',
]


def reject_json_constant(constant):
    raise ValueError(constant)


def reference_items(body):
    document = json.loads(body, parse_constant=reject_json_constant)
    sources = document.get("sources") if isinstance(document, dict) else None
    regions = sources if isinstance(sources, dict) else {None: sources}
    arrays = (
        (region, items) for region, items in regions.items() if isinstance(items, list)
    )
    return [
        (region, item)
        for region, items in arrays
        for item in items
        if isinstance(item, dict)
    ]


def to_cell_text(value):
    is_str_or_none = value is None or isinstance(value, str)
    return (
        value
        if is_str_or_none
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )


def parse_records_or_none(body):
    """Return the records in a response body, or ``None`` if it is malformed."""
    try:
        items = reference_items(body)
    except ValueError:
        return None
    records = []
    for region, item in items:
        cells = item.get("fields", item)
        if not isinstance(cells, dict):
            return None
        record_id = to_cell_text(item.get("record_id") or item.get("id")) or None
        records.append(
            (region, record_id, [(key, to_cell_text(cells[key])) for key in cells])
        )
    return records


def test_parse_pages_matches_reference_parser(spark):
    pages_df = parse_pages(
        create_df(spark, [(200, body) for body in BODIES], status="int", body="string")
    )
    records_expr = (
        "transform(records, r -> struct(r.region, r.record_id, map_entries(r.cells)))"
    )
    for body, state, records in pages_df.selectExpr(
        "body", "page_state", records_expr
    ).collect():
        expected = parse_records_or_none(body)
        assert state == ("malformed" if expected is None else "readable"), body
        assert (records or []) == (expected or []), body


def test_failed_page_has_no_records_regardless_of_body(spark):
    failed_page = parse_pages(
        create_df(spark, [(503, BODIES[0])], status="int", body="string")
    ).first()
    assert (failed_page.page_state, failed_page.records) == ("failed", None)


@pytest.mark.parametrize("name", ["scan_regional_envelope", "scan_flat_envelope"])
def test_envelope_scans_return_complete_items(spark, odd_dir, name):
    expected = {}
    for response in SourceTables(spark, odd_dir).read("feed_responses").collect():
        if response.status == 200 and response.body.endswith("}"):
            for item_no, (region, item) in enumerate(reference_items(response.body)):
                if (region is None) == (name == "scan_flat_envelope"):
                    expected[response.response_id, item_no] = item
    actual = QUERIES[name](spark, odd_dir).collect()
    assert len(actual) == len(expected) > 0
    assert {
        (row.response_id, row.item_no): json.loads(row.item) for row in actual
    } == expected


def test_numeric_literals_are_preserved_verbatim(worked):
    amounts = [
        "15000000.5",
        '"15000000.5"',
        "12345678901234567.89",
        "[1E5, 0.10]",
        '"\\ud83d"',
    ]
    body = (
        '{"sources": ['
        + ", ".join(f'{{"target_revenue": {text}}}' for text in amounts)
        + "]}"
    )
    worked("load_targets", target_responses=[(1, 200, body)]).only(
        "target_revenue"
    ).gives(("15000000.5",), ("12345678901234567.89",), ("[1E5,0.10]",), ("\\ud83d",))


def test_unicode_noncharacter_is_preserved_in_record_id(worked):
    pages = make_feed_responses(1, [{"record_id": "a"}, {"record_id": "a\ufdd0"}])
    worked("normalize_sales", feed_responses=pages).only("record_id").gives(
        ("a",), ("a\ufdd0",)
    )
