"""Round-trip tests for chat formatting. All conversations are synthetic."""

import random
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm.chat import (
    ChatTemplate,
    digest_conversations,
    events_from_turns,
    format_conversations,
)
from tests.llm.corpus import add_duplicates_and_columns

EVENTS_SCHEMA = "conv_id long, seq long, turn long, message_id long, kind string, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ESCAPING_EDGE_CASES = [
    "\\",
    "<",
    "turn>",
    "<turn>",
    "</turn>",
    "<says>",
    "<\\/turn>",
    "\n",
    "😀",
    "a",
]


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(ESCAPING_EDGE_CASES)).map("".join))
def test_escape_removes_delimiters_and_is_reversible(text):
    template = ChatTemplate()
    escaped = template.escape(text)
    assert not any(
        delimiter in escaped
        for delimiter in (template.start, template.body, template.end)
    )
    assert template.unescape(escaped) == text


def test_rejects_unescapable_delimiters():
    with pytest.raises(ValueError):
        ChatTemplate(start="###")


def test_event_replay_produces_final_messages(spark):
    history = [
        (0, "message", "user", "Helo"),
        (1, "delta", "assistant", "Wrong "),
        (0, "edit", None, "Hello"),
        (1, "regenerate", None, None),
        (1, "delta", None, "ha"),
        (2, "message", "user", "Never mind"),
        (1, "delta", None, "ha"),
        (1, "typing", None, "ignored"),
        (2, "delete", None, None),
        (2, "delta", None, "too late"),
    ]
    events = [
        (7, seq, turn, 100 - turn, *event) for seq, (turn, *event) in enumerate(history)
    ]
    events_df = add_duplicates_and_columns(
        spark.createDataFrame(events[::-1], EVENTS_SCHEMA), "stretch"
    )
    (row,) = format_conversations(events_df).collect()
    assert (
        row.text == "<turn>user<says>Hello</turn>\n<turn>assistant<says>haha</turn>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["haha"]


def test_round_trip_preserves_edge_case_turns_and_large_conversations(spark):
    rng = random.Random(1)
    roles = ["user", "assistant", None, "<says>"]
    conversations = {
        1: [
            (n, rng.choice(roles), "".join(rng.choices(ESCAPING_EDGE_CASES, k=6)))
            for n in range(-5, 2000)
        ],
        2: [
            (0, "user", "same"),
            (0, "user", "same"),
            (1, "assistant", None),
            (None, "user", "?"),
        ],
        None: [(0, "assistant", "long " * 300_000), (1, "assistant", "")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    formatted_df = format_conversations(
        events_from_turns(spark.createDataFrame(rows, TURNS_SCHEMA))
    ).cache()
    assert formatted_df.count() == 9 + 2 + 2
    digests = {
        row.conv_id: row[1:5] for row in digest_conversations(formatted_df).collect()
    }
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        hashes = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        assert digests[conv_id] == (len(turns), hashes[0], len(loss_text), hashes[1])


def test_empty_event_log_returns_no_rows(spark):
    assert digest_conversations(
        format_conversations(spark.createDataFrame([], EVENTS_SCHEMA))
    ).isEmpty()
