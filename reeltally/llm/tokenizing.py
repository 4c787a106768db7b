"""Byte-level BPE encoding with a word cache, so tokenizer cost scales with distinct words."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reeltally.llm.arrays import lengths_to_offsets, from_binary_array, to_binary_array
from reeltally.llm.words import WordCache

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Uncached words are concatenated into lines of this many to amortize the tokenizer's call overhead.
_WORDS_PER_LINE = 128
_MAX_CACHE_BYTES = 32 << 20


def read_vocabulary(spark: SparkSession, path: str | None, default_name: str) -> bytes:
    """Read a vocabulary from a local path or URI, defaulting to a file in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    return Path(path).read_bytes()


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast[bytes]:
    """Validate that ``Encoder`` supports the tokenizer, then broadcast its file to the executors."""
    content = read_vocabulary(spark, path, DEFAULT_TOKENIZER)
    config = json.loads(content)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    only_special = all(token["special"] for token in config["added_tokens"])
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or not only_special
    ):
        raise ValueError(
            "the tokenizer must be byte-level BPE that leaves the text as it is"
        )
    return spark.sparkContext.broadcast(content)


@dataclass(frozen=True)
class EncodedBatch:
    """Concatenated token ids for a batch of texts, with the offsets that delimit each text."""

    ids: np.ndarray
    bounds: np.ndarray


def _word_breaks(content: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that follow a non-whitespace character.

    The byte-level pre-tokenizer always splits at these positions and has no lookbehind, so encoding
    the segments between them separately gives the same ids as encoding the whole text.
    """
    is_non_space = content > ord(" ")
    # Non-ASCII whitespace has the UTF-8 lead byte C2, or E1 to E3 for three-byte characters.
    is_non_space[1:] &= content[:-1] != 0xC2
    is_non_space[2:] &= (content[:-2] < 0xE1) | (content[:-2] > 0xE3)
    is_break = np.zeros(len(content) + 1, bool)
    is_break[1:-1] = (
        (content[1:] == ord(" ")) | (content[1:] == ord("\n"))
    ) & is_non_space[:-1]
    return is_break


class Encoder:
    """Encodes texts to the same ids as the tokenizer, treating special tokens as plain text."""

    def __init__(self, tokenizer_bytes: bytes):
        # Disable tokenizer parallelism because each Spark task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level vocabulary uses one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._ids_of = WordCache(self._encode_words, _MAX_CACHE_BYTES)

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode a batch of texts without truncation."""
        content, text_offsets = from_binary_array(texts)
        is_break = _word_breaks(content)
        is_break[text_offsets] = True
        word_offsets = np.flatnonzero(is_break)
        words = to_binary_array(content, word_offsets).dictionary_encode()
        ids, id_offsets = from_binary_array(
            self._ids_of(words.dictionary).take(words.indices), "<u4"
        )
        return EncodedBatch(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def offsets(
        self, texts: pa.Array, encoded: EncodedBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end in code points, relative to the concatenated texts.

        A token that covers only part of a multi-byte character spans the whole character.
        """
        content, _ = from_binary_array(texts)
        char_offsets = lengths_to_offsets((content & 0xC0) != 0x80)
        byte_offsets = lengths_to_offsets(self._token_bytes[encoded.ids])
        return char_offsets[byte_offsets[:-1] + 1] - 1, char_offsets[byte_offsets[1:]]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        content, word_offsets = from_binary_array(words)
        is_line_boundary = ~_word_breaks(content)[word_offsets]
        is_line_boundary[::_WORDS_PER_LINE] = True
        lines = pc.cast(
            to_binary_array(content, word_offsets[is_line_boundary]), pa.large_string()
        ).to_pylist()
        encodings = (
            self._tokenizer.encode_batch_fast([line], False, False)[0] for line in lines
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )
        return to_binary_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
        )
