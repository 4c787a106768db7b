"""Synthetic text generators and DataFrame helpers for the corpus operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "north": "sk rå vin dal fjo ør hel ga sny ut".split(),
    "south": "la mi có ra ñe do sa llo ti ve".split(),
    "east": "ка ри то ну ше мо ла ды за ве".split(),
}
# Synthetic toxic word stems; the generator appends an ordinary word as a suffix.
TOXIC_WORDS = ["blorg", "quux", "жмых"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "one",
    "\n\nÉ é   x　 \x1c y\x00z \x85 😀😀  \n 漢字 it's <|endoftext|> ",
    "12345 ... !!!",
    "long " * 60_000,
    "x" * 50_000,
]
_ASCII_LOWERCASE_MAP = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
)


def generate_words(
    dice: random.Random, count: int, language: str = "north"
) -> list[str]:
    """Generate `count` random words of one to four syllables."""
    return [
        "".join(dice.choices(SYLLABLES[language], k=dice.randint(1, 4)))
        for _ in range(count)
    ]


def generate_sentence(dice: random.Random, count: int, language: str = "north") -> str:
    """Generate a random sentence of `count` words."""
    return " ".join(generate_words(dice, count, language)).capitalize() + "."


def generate_toxic_text(dice: random.Random, count: int) -> str:
    """Generate a text of `count` random words with three toxic words inserted."""
    words = generate_words(dice, count)
    for _ in range(3):
        words.insert(
            dice.randrange(count), dice.choice(TOXIC_WORDS) + generate_words(dice, 1)[0]
        )
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_MAP if lower else {}),
    )


def make_documents_df(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Create a three-partition documents DataFrame with sequential IDs starting at 0."""
    doc_ids = pa.array(range(len(texts)), pa.int64())
    table = pa.table(
        {"doc_id": doc_ids, "text": pa.array(texts, pa.string()), **columns}
    )
    return spark.createDataFrame(table).repartition(3)


def add_duplicates_and_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Duplicate every row and add columns whose names may collide with an operator's own."""
    return df.union(df).withColumns(
        {name: lit("clutter") for name in (*column_names, "a.b`c")}
    )


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect the rows of a DataFrame, sorted by `doc_id`."""
    return sorted(df.collect(), key=lambda row: row.doc_id)
