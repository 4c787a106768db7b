"""Toxicity scoring by compression distance, with one Zstandard dictionary per class.

A sliding window of words is compressed with both dictionaries. The maximum number of bytes that
the toxic dictionary saves in any window is mapped to a probability, calibrated by
cross-validation. Each word is compressed as a separate frame, so a window's compressed size is the
sum over its words and each distinct word is compressed only once.

Toxic texts consist mostly of ordinary words, so dictionaries based on per-class frequency alone
would differ mainly by noise. They are trained contrastively instead: the toxic dictionary on the
stems (word prefixes) that distinguish toxic texts, and the ordinary dictionary on the substrings of
those stems that occur in ordinary texts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from reeltally.llm.arrays import lengths_to_offsets, from_binary_array, run_offsets
from reeltally.llm.sampling import MAX_BYTES, MAX_ROWS, sample_training_data
from reeltally.llm.tasks import (
    Columns,
    TextKernel,
    map_groups,
    map_texts,
    nest_other_columns,
    split_text_batches,
    as_utf8_text,
    unnest_other_columns,
)
from reeltally.llm.words import WordCache, TokenizedTexts, window_hashes

TOXICITY_THRESHOLD = 0.7

# Knuth's 32-bit multiplicative hash constant.
_HASH_MULTIPLIER = np.uint32(2_654_435_761)
_STEM_LENGTHS = range(3, 13)
# Minimum ratio of a stem's frequency in toxic text to its frequency in ordinary text.
_MIN_LIFT = 12
# During stem selection, a text's weight is multiplied by this for each selected stem it contains.
_COVER_DECAY = 0.7
_SHINGLE_WORDS = 5
_NUM_FOLDS = 4


def _encode_for_compression(text: str) -> bytes:
    """Hash each character to four bytes, so that no byte is constant across a Unicode script.

    A matched character then saves the same number of bytes in every script, and more than it costs
    to encode the match offset.
    """
    return (
        np.frombuffer(text.encode("utf-32-le"), np.uint32) * _HASH_MULTIPLIER
    ).tobytes()


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw content of the toxic and ordinary dictionaries."""

    toxic: bytes
    ordinary: bytes


class WordSavingsScorer:
    """Computes the bytes saved per word by the toxic dictionary relative to the ordinary one."""

    def __init__(self, dictionaries: CompressionDictionaries):
        self._toxic = self._compressor(dictionaries.toxic)
        self._ordinary = self._compressor(dictionaries.ordinary)

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_BTOPT,
            window_log=17,
            hash_log=14,
            chain_log=16,
            search_log=8,
            min_match=6,
            target_length=256,
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)

    def __call__(self, words: pa.Array) -> pa.Array:
        content = _encode_for_compression(
            "".join([f" {word} " for word in words.to_numpy(zero_copy_only=False)])
        )
        offsets = 4 * lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2)
        frames = [content[start:end] for start, end in pairwise(offsets.tolist())]

        def compressed_sizes(compressor: zstandard.ZstdCompressor) -> np.ndarray:
            return np.fromiter(
                map(len, map(compressor.compress, frames)), np.int32, len(frames)
            )

        return pa.array(
            compressed_sizes(self._ordinary) - compressed_sizes(self._toxic)
        )


class WindowSavingsScorer:
    """Computes the maximum bytes saved in any sliding window, for each text in a batch."""

    def __init__(self, dictionaries: CompressionDictionaries, window_words: int):
        self._word_savings = WordCache(WordSavingsScorer(dictionaries))
        self._window_words = window_words

    def __call__(self, texts: pa.Array) -> np.ndarray:
        tokens = TokenizedTexts.plain(texts)
        prefix_sums = lengths_to_offsets(
            self._word_savings(tokens.vocabulary).to_numpy()[tokens.codes]
        )
        text_ids = tokens.owners
        window_ends = np.minimum(
            np.arange(len(text_ids)) + self._window_words, tokens.bounds[1:][text_ids]
        )
        max_savings = np.zeros(len(texts), np.int64)
        np.maximum.at(
            max_savings, text_ids, prefix_sums[window_ends] - prefix_sums[:-1]
        )
        return max_savings


class _Stem(NamedTuple):
    """A toxic word prefix, its log-likelihood ratio, and the ids of toxic texts containing it."""

    spelling: str
    nats: float
    texts: np.ndarray


def _word_occurrences(sample: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, and the word id and text id of each distinct (word, text) pair.

    Texts with the same label and MinHash are likely near-duplicates, so only the first is counted.
    """
    word_chunks = [pa.array([], pa.large_string()).dictionary_encode()]
    text_id_chunks, seen, offset = [], {}, 0
    for batch in split_text_batches(sample.to_batches()):
        tokens = TokenizedTexts.plain(batch["text"])
        shingles, _, shingle_text_ids = window_hashes(
            tokens.hashes(), tokens.bounds, _SHINGLE_WORDS
        )
        min_hashes = ~np.arange(offset, offset + len(batch), dtype=np.uint64)
        np.minimum.at(min_hashes, shingle_text_ids, shingles)
        dedup_keys = enumerate(
            zip(min_hashes.tolist(), batch["label"].to_pylist()), offset
        )
        is_first = np.array(
            [seen.setdefault(key, text_id) == text_id for text_id, key in dedup_keys]
        )
        pairs = np.sort((tokens.owners << 32 | tokens.codes)[is_first[tokens.owners]])
        pairs = pairs[run_offsets(pairs)[:-1]]
        word_chunks.append(
            pa.DictionaryArray.from_arrays(pairs.astype(np.int32), tokens.vocabulary)
        )
        text_id_chunks.append((pairs >> 32).astype(np.int32) + offset)
        offset += len(batch)
    merged = pa.chunked_array(word_chunks).unify_dictionaries().combine_chunks()
    text_ids = pa.chunked_array(text_id_chunks, pa.int32()).to_numpy()
    return merged.dictionary, merged.indices.to_numpy(), text_ids


def train_dictionaries(sample: pa.Table, max_stems: int) -> CompressionDictionaries:
    """Train both dictionaries on a bounded sample of ``text`` with a boolean ``label``."""
    vocabulary, word_ids, text_ids = _word_occurrences(sample)
    padded_words = pc.binary_join_element_wise(
        " ", vocabulary.cast(pa.string()), " ", ""
    )
    is_toxic = sample["label"].to_numpy()[text_ids]
    ordinary_word_counts = np.bincount(word_ids[~is_toxic], minlength=len(padded_words))
    # Roughly the highest log-likelihood ratio expected by chance in a vocabulary of this size.
    min_llr = np.log(len(padded_words) + 1) - 2
    candidates = _find_toxic_stems(
        padded_words,
        word_ids[is_toxic],
        text_ids[is_toxic],
        ordinary_word_counts,
        min_llr,
    )
    stems = _select_stems_greedily(
        list(candidates), len(sample), min_llr / 2, max_stems
    )

    ordinary_text = (
        from_binary_array(padded_words.filter(ordinary_word_counts > 0))[0]
        .tobytes()
        .decode()
    )
    ordinary_substrings = [
        substring
        for stem in stems
        for substring in _matching_substrings(stem, ordinary_text)
    ]
    # The dictionaries share a suffix, so a word with no toxic stem gets the same matches in both.
    shared_suffix = "\n".join(["", *dict.fromkeys(ordinary_substrings), "\n"])
    return CompressionDictionaries(
        _encode_for_compression("\n".join(["", *stems]) + shared_suffix),
        _encode_for_compression(shared_suffix),
    )


def _find_toxic_stems(
    padded_words: pa.Array,
    word_ids: np.ndarray,
    texts: np.ndarray,
    ordinary_word_counts: np.ndarray,
    min_llr: float,
) -> Iterator[_Stem]:
    """Yield word prefixes from toxic ``texts`` that meet the lift and log-likelihood thresholds."""
    if not len(word_ids) or not ordinary_word_counts.any():
        return
    base_rate = len(word_ids) / (len(word_ids) + ordinary_word_counts.sum())
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(padded_words, 0, 1 + length).dictionary_encode()
        word_to_stem = stems.indices.to_numpy()
        toxic_counts = (
            np.bincount(word_to_stem[word_ids], minlength=len(stems.dictionary)) + 1e-9
        )
        ordinary_counts = np.bincount(word_to_stem, ordinary_word_counts) + 1e-9
        toxic_rate = toxic_counts / (toxic_counts + ordinary_counts)
        llr = toxic_counts * np.log(toxic_rate / base_rate) + ordinary_counts * np.log(
            (1 - toxic_rate) / (1 - base_rate)
        )
        is_candidate = (
            toxic_counts / base_rate >= _MIN_LIFT * ordinary_counts / (1 - base_rate)
        ) & (llr >= min_llr)
        occurrences = np.flatnonzero(is_candidate[word_to_stem[word_ids]])
        occurrences = occurrences[
            np.argsort(word_to_stem[word_ids[occurrences]], kind="stable")
        ]
        for start, end in pairwise(run_offsets(word_to_stem[word_ids[occurrences]])):
            stem_id = word_to_stem[word_ids[occurrences[start]]]
            text_ids = texts[occurrences[start:end]]
            if text_ids[0] != text_ids[-1]:
                yield _Stem(stems.dictionary[stem_id].as_py(), llr[stem_id], text_ids)


def _select_stems_greedily(
    stems: list[_Stem], texts: int, min_gain: float, max_stems: int
) -> list[str]:
    """Select stems greedily, down-weighting texts already covered by a selected stem."""
    weights = np.ones(texts)
    heap = [
        (-stem.nats, -len(stem.spelling), index) for index, stem in enumerate(stems)
    ]
    heapq.heapify(heap)
    selected: list[str] = []
    while heap and len(selected) < max_stems:
        _, neg_length, index = heapq.heappop(heap)
        prefix, llr, text_ids = stems[index]
        gain = llr * weights[text_ids].mean()
        overlaps = any(
            prefix.startswith(other) or other.startswith(prefix) for other in selected
        )
        if overlaps or gain < min_gain:
            continue
        if heap and (-gain, neg_length, index) > heap[0]:
            heapq.heappush(heap, (-gain, neg_length, index))
            continue
        selected.append(prefix)
        weights[text_ids] *= _COVER_DECAY
    return selected


def _matching_substrings(stem: str, text: str) -> Iterator[str]:
    """Yield the maximal proper substrings of ``stem`` that occur in ``text``."""
    last_end = 0
    for start in range(len(stem) - 1):
        end = max(last_end, start + 1)
        while end < len(stem) - (start == 0) and stem[start : end + 1] in text:
            end += 1
        if end > max(last_end, start + 1):
            last_end = end
            yield stem[start:end]


def _sample_weights(is_toxic: np.ndarray, class_totals: dict[bool, int]) -> np.ndarray:
    """Weight each text by the inverse sampling rate of its class, normalised to a mean of 1."""
    class_ids = is_toxic.astype(np.intp)
    weights = (
        np.where(is_toxic, class_totals.get(True, 1), class_totals.get(False, 1))
        / np.bincount(class_ids)[class_ids]
    )
    return weights / weights.mean() if len(weights) else weights


def _fit_isotonic_calibration(
    savings: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing mapping from savings to toxicity probability by isotonic regression."""
    levels, level_ids = np.unique(savings, return_inverse=True)
    level_sums = np.bincount(level_ids, is_toxic * weights), np.bincount(
        level_ids, weights
    )
    pools: list[tuple[float, float, float]] = []
    for level, positives, count in zip(levels, *level_sums):
        while pools and pools[-1][1] * count >= positives * pools[-1][2]:
            level, prev_positives, prev_count = pools.pop()
            positives = positives + prev_positives
            count = count + prev_count
        pools.append((level, positives, count))
    thresholds, positives, counts = np.array(pools or [(0, 0, 0)], float).T
    return thresholds, np.maximum.accumulate((positives + 0.25) / (counts + 0.5))


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries and the calibrated probability for each savings threshold."""

    dictionaries: CompressionDictionaries
    window_words: int
    thresholds: np.ndarray
    probabilities: np.ndarray

    def kernel(self) -> TextKernel:
        """Build the function that computes the ``score_toxicity`` output columns for a batch."""
        scorer = WindowSavingsScorer(self.dictionaries, self.window_words)

        def score(texts: pa.Array) -> Columns:
            max_savings = scorer(texts)
            return (
                np.interp(max_savings, self.thresholds, self.probabilities),
                max_savings,
            )

        return score


def _train_without_fold(sample: pa.Table, window_words: int, max_stems: int) -> Columns:
    """Train with one fold held out, then score that fold.

    The last fold is empty, so it produces the dictionaries trained on the full sample.
    """
    sample, fold = sample.sort_by("ticket"), sample["fold"][0].as_py()
    is_held_out = np.arange(len(sample)) % _NUM_FOLDS == fold
    dictionaries = train_dictionaries(sample.filter(~is_held_out), max_stems)
    scorer = WindowSavingsScorer(dictionaries, window_words)
    holdout = sample.filter(is_held_out)
    batches = split_text_batches(holdout.to_batches())
    savings = [
        saved_bytes for batch in batches for saved_bytes in scorer(batch["text"])
    ]
    row = (
        fold,
        dictionaries.toxic,
        dictionaries.ordinary,
        savings,
        holdout["label"].to_pylist(),
    )
    return [[value] for value in row]


def fit_toxicity_model(
    examples_df: DataFrame,
    label: str = "toxic",
    window_words: int = 256,
    max_stems: int = 1_000,
    max_rows: int = MAX_ROWS,
    max_bytes: int = MAX_BYTES,
    drawn_from: DataFrame | None = None,
) -> ToxicityModel:
    """Train and calibrate on at most ``max_rows`` labelled texts and ``max_bytes`` in total.

    Any non-zero label is toxic. Rows with no label or text are ignored. Probabilities are
    calibrated to the class distribution of all examples, not that of the training sample. If
    ``examples_df`` is itself a sample, pass the full set of labels as ``drawn_from``. Unless both
    classes are present, all texts get the same score.
    """
    is_toxic = col(label).cast("boolean").alias("toxic")
    population_df = (
        examples_df.filter(as_utf8_text() != "") if drawn_from is None else drawn_from
    )
    class_totals = dict(population_df.groupBy(is_toxic).count().collect())
    sample_df = sample_training_data(
        examples_df.select("text", is_toxic), "toxic", max_rows, max_bytes
    )
    replicated_df = sample_df.withColumn(
        "fold", explode(lit(list(range(_NUM_FOLDS + 1))))
    )
    fold_results = map_groups(
        replicated_df.repartitionById(_NUM_FOLDS + 1, "fold"),
        ["fold"],
        partial(_train_without_fold, window_words=window_words, max_stems=max_stems),
        "fold int, toxic binary, ordinary binary, savings array<long>, labels array<boolean>",
    ).collect()
    full_sample_fits = [
        CompressionDictionaries(bytes(row.toxic), bytes(row.ordinary))
        for row in fold_results
        if row.fold == _NUM_FOLDS
    ]
    savings = np.array(
        [saved_bytes for row in fold_results for saved_bytes in row.savings], np.int64
    )
    labels = np.array([label for row in fold_results for label in row.labels], bool)
    dictionaries = (
        full_sample_fits[0] if full_sample_fits else CompressionDictionaries(b"", b"")
    )
    calibration = _fit_isotonic_calibration(
        savings, labels, _sample_weights(labels, class_totals)
    )
    return ToxicityModel(dictionaries, window_words, *calibration)


def score_toxicity(
    documents_df: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute a ``toxicity`` score from 0 to 1 over each full text, without a shuffle.

    ``saved_bytes`` is the number of bytes saved in the text's most toxic window. A null or empty
    text saves 0 bytes and gets the lowest score.
    """
    return map_texts(
        documents_df, keep, model.kernel, "toxicity double, saved_bytes long"
    )


def drop_toxic(
    documents_df: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows that score below ``threshold`` or save 0 bytes, preserving all input columns."""
    scored_df = score_toxicity(
        nest_other_columns(documents_df), model, keep=["text", "others"]
    )
    is_non_toxic = (col("toxicity") < threshold) | (col("saved_bytes") == 0)
    return unnest_other_columns(scored_df.filter(is_non_toxic), documents_df.columns)
