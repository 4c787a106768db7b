"""Build training text from chat logs: replay message events and render turns with a loss mask.

Each event has a ``conv_id``, a ``seq``, the ``turn`` and ``message_id`` it applies to, a ``kind``,
a ``role`` and a ``text``. The event kinds are:

- ``message``, ``edit`` and ``regenerate`` overwrite the message's text;
- ``delta`` appends to it;
- ``delete`` removes the message until a later event overwrites its text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    floor,
    lit,
    row_number,
)

from reeltally.llm.tasks import (
    BATCH_BYTES,
    Columns,
    map_batches,
    split_text_batches,
    as_utf8_text,
)

EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_RENDERED_SCHEMA = (
    "conv_id long, first_turn long, first_message_id long, n_turns long, text string,"
    " loss_spans array<struct<start: long, end: long>>"
)
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: start marker, role, body marker, text, end marker. Markers look like ``<name>``.

    Roles and texts are escaped by doubling backslashes and inserting one after the ``<`` of any
    marker. This prevents marker injection and is reversed by dropping each escaping backslash.
    """

    start: str = "<turn>"
    body: str = "<says>"
    end: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        markers = {self.start, self.body, self.end}
        if len(markers) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in markers
        ):
            raise ValueError(
                "a template needs three different marks of the form <name>"
            )

    def escape(self, text: str) -> str:
        """Escape backslashes and template markers in a role or text."""
        text = text.replace("\\", "\\\\")
        for marker in (self.start, self.body, self.end):
            text = text.replace(marker, f"<\\{marker[1:]}")
        return text

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse ``escape``."""
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def parse(self, rendered: str) -> Iterator[tuple[str, str]]:
        """Parse rendered text into one ``(role, text)`` pair per turn."""
        for turn in rendered.split(self.start)[1:]:
            role, _, text = turn.removesuffix(f"{self.end}\n").partition(self.body)
            yield self.unescape(role), self.unescape(text)


class _Message(NamedTuple):
    conv_id: int | None
    stretch: int | None
    turn: int | None
    message_id: int | None
    role: str
    text: str


@dataclass
class _Transcript:
    """Accumulates consecutive rendered turns into one output row."""

    template: ChatTemplate
    first: _Message
    length: int = 0
    turns: list[str] = field(default_factory=list)
    loss_spans: list[tuple[int, int]] = field(default_factory=list)

    def add(self, message: _Message) -> None:
        template = self.template
        header = template.start + template.escape(message.role) + template.body
        text = template.escape(message.text)
        if message.role in template.trained_roles:
            start = self.length + len(header)
            self.loss_spans.append((start, start + len(text)))
        self.turns.append(f"{header}{text}{template.end}\n")
        self.length += len(self.turns[-1])

    def row(self) -> tuple:
        first, text = self.first, "".join(self.turns)
        return (
            first.conv_id,
            first.turn,
            first.message_id,
            len(self.turns),
            text,
            self.loss_spans,
        )


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Convert each completed ``(conv_id, turn, role, text)`` row to a ``message`` event.

    Rows of the same turn, including duplicates, become separate messages ordered by role and text.
    """
    turn_window = Window.partitionBy("conv_id", "turn").orderBy(
        asc_nulls_last("role"), asc_nulls_last("text")
    )
    return turns.select(
        "conv_id",
        col("turn").alias("seq"),
        "turn",
        row_number().over(turn_window).alias("message_id"),
        lit("message").alias("kind"),
        "role",
        "text",
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in split_text_batches(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _columns(rows: Iterable[tuple]) -> Iterator[Columns]:
    """Group rows into columnar batches sized by total string length rather than row count."""
    buffer, n_chars = [], 0
    for row in rows:
        buffer.append(row)
        n_chars += sum(len(value) for value in row if isinstance(value, str))
        if n_chars >= BATCH_BYTES:
            yield list(map(list, zip(*buffer)))
            buffer, n_chars = [], 0
    if buffer:
        yield list(map(list, zip(*buffer)))


def _replay_events(events: Iterable[tuple]) -> Iterator[_Message]:
    for message_key, message_events in groupby(events, itemgetter(0, 1, 2, 3)):
        last_role, parts = "", []
        # Deduplicate consecutive identical events, which are redeliveries.
        for (*_, kind, role, text), _ in groupby(message_events):
            last_role = role or last_role
            if kind == "delete":
                parts = None
            elif kind != "delta":
                parts = [text or ""]
            elif parts is not None:
                parts.append(text or "")
        if parts is not None:
            yield _Message(*message_key, last_role, "".join(parts))


def _render_transcripts(
    messages: Iterable[_Message], template: ChatTemplate, max_chars: int
) -> Iterator[tuple]:
    for _, bucket_messages in groupby(messages, attrgetter("conv_id", "stretch")):
        transcript = None
        for message in bucket_messages:
            if transcript and transcript.length >= max_chars:
                yield transcript.row()
                transcript = None
            transcript = transcript or _Transcript(template, message)
            transcript.add(message)
        yield transcript.row()


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_bucket: int = 256,
    max_chars: int = 1 << 20,
) -> DataFrame:
    """Render each conversation's final messages as ``text``, with ``loss_spans`` in code points.

    Events are partitioned by conversation and turn bucket (``stretch``), which spreads a very large
    conversation across tasks, and are replayed as a sorted stream. A new row starts at each bucket
    and once ``max_chars`` is reached; sort by ``first_turn`` and ``first_message_id`` to restore a
    conversation's row order.

    Messages are ordered by turn and id, and their events by ``seq``, all with nulls last. Ties are
    broken by kind, role and text. Duplicate events are applied once and unknown kinds are ignored.
    Null text is treated as empty. A message takes its last non-empty role, or the empty string if
    it has none. Null ids are grouped together as one id.
    """
    numeric_cols = [col(name).cast("long") for name in ("turn", "message_id", "seq")]
    bucket = floor(col("turn") / turns_per_bucket).alias("stretch")
    log = events.filter(col("kind").isin(*EVENT_KINDS)).select(
        col("conv_id").cast("long"),
        bucket,
        *numeric_cols,
        "kind",
        as_utf8_text("role"),
        as_utf8_text(),
    )
    kind_rank = array_position(lit(list(EVENT_KINDS)), col("kind"))
    sort_keys = [
        *map(asc_nulls_last, ("conv_id", "stretch", "turn", "message_id", "seq")),
        kind_rank,
    ]
    log = log.repartition("conv_id", "stretch").sortWithinPartitions(
        *sort_keys, "role", "text"
    )

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _columns(
            _render_transcripts(_replay_events(_rows(batches)), template, max_chars)
        )

    return map_batches(log, render_partition, _RENDERED_SCHEMA)


def _compute_digests(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[Columns]:
    def compute_digest(conv_id: int | None, rows: Iterable[tuple]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, rendered, spans in rows:
            formatted_chars += len(rendered)
            for role, text in template.parse(rendered):
                n_turns += 1
                turns_hash.update(f"{role}\n{text}\n".encode())
            for span in spans:
                loss_text = template.unescape(rendered[span["start"] : span["end"]])
                loss_chars += len(loss_text)
                loss_hash.update(loss_text.encode())
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    return _columns(
        compute_digest(*group) for group in groupby(_rows(batches), itemgetter(0))
    )


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute checksums of rendered conversations for validation against their source.

    Returns the count and SHA-256 of the turns, each serialized as a newline-terminated role and
    text, and the length and SHA-256 of the unescaped text under the loss mask. Partial hashes
    cannot be merged, so each conversation is streamed row by row through a single task.
    """
    sort_keys = map(asc_nulls_last, ("conv_id", "first_turn", "first_message_id"))
    sorted_df = formatted.repartition("conv_id").sortWithinPartitions(*sort_keys)
    texts = sorted_df.select("conv_id", "text", "loss_spans")
    return map_batches(
        texts, partial(_compute_digests, template=template), _DIGEST_SCHEMA
    )
