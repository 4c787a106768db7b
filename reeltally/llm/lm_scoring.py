"""Train a maximum-entropy language model on a corpus and score texts with it.

Counts for the full vocabulary stay in a DataFrame. The most frequent words get dedicated output
slots in the model. The rest are hashed by prefix into shared slots, and split the slot's
probability in proportion to their counts. Context features use the words themselves. Training uses
iterative parameter mixing: in each round, workers start from the same weights and take gradient
steps on their own partitions, and their updates are averaged through a shuffle.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from reeltally.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    look_up,
    segment_sums,
    to_binary_array,
)
from reeltally.llm.maxent import ModelShape, Predictor
from reeltally.llm.tasks import (
    Columns,
    TextKernel,
    map_batches,
    map_groups,
    map_texts,
    split_text_batches,
    as_utf8_text,
)
from reeltally.llm.words import TokenizedTexts
from reeltally.session import (
    eager_shuffle_cleanup,
    materialize,
    materialize_and_cleanup,
)

SMOOTHING = 0.1

_PREFIX_CHARS = 3
_MAX_BUFFERED_COUNTS = 1 << 20
_WEIGHT_BLOCKS = 512
_UPDATES_PER_SUM = 256
_MAX_RESULT_BYTES = 1 << 18
_UPDATES_SCHEMA = "block int, worker int, changes binary"


@dataclass(frozen=True)
class TrainingSchedule:
    """Number of rounds, target tokens per worker and learning rate. Each text is used in one round."""

    rounds: int = 3
    worker_tokens: int = 4_000_000
    rate: float = 0.1


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words and append the empty string as an end-of-text token."""
    words = TokenizedTexts.lowered(texts)
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([""], words.vocabulary.type)]
    )
    codes = np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
    return TokenizedTexts(vocabulary, codes, lengths_to_offsets(words.counts + 1))


def _num_shared_slots(shape: ModelShape) -> int:
    return shape.slots // 4


def _prefix_slots(vocabulary: pa.Array, shape: ModelShape) -> np.ndarray:
    """Map each word to a shared slot by hashing its prefix."""
    prefixes = pc.utf8_slice_codeunits(vocabulary, 0, _PREFIX_CHARS).dictionary_encode()
    prefix_bytes = prefixes.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(map(zlib.crc32, prefix_bytes), np.int64, len(prefix_bytes))
    return (hashes % _num_shared_slots(shape))[prefixes.indices.to_numpy()]


@dataclass(frozen=True)
class Lexicon:
    """A size-bounded lookup table of the most frequent words by hash, broadcast to every task."""

    shape: ModelShape
    words: np.ndarray
    counts: np.ndarray
    word_slots: np.ndarray
    onset_slots: np.ndarray
    slot_masses: np.ndarray

    @classmethod
    def build(
        cls, shape: ModelShape, top_words: pa.Table, prefix_masses: pa.Table
    ) -> Lexicon:
        """Assign words to slots. Each shared slot reserves one pseudocount for all unknown words."""
        top_words = top_words.sort_by("word")
        counts = top_words["count"].to_numpy()
        slots = top_words["onset"].to_numpy().astype(np.int64)
        n_shared = _num_shared_slots(shape)
        masses = np.zeros(shape.slots)
        masses[:n_shared] = SMOOTHING
        masses[prefix_masses["onset"].to_numpy()] += prefix_masses["mass"].to_numpy()

        most_frequent = np.argsort(-counts, kind="stable")[: shape.slots - n_shared]
        masses -= np.bincount(
            slots[most_frequent], counts[most_frequent] + SMOOTHING, shape.slots
        )
        slots[most_frequent] = n_shared + np.arange(len(most_frequent))
        masses[slots[most_frequent]] = counts[most_frequent] + SMOOTHING

        by_mass = np.argsort(-masses, kind="stable")
        ranks = np.argsort(by_mass)
        word_hashes = top_words["word"].to_numpy()
        return cls(
            shape, word_hashes, counts, ranks[slots], ranks[:n_shared], masses[by_mass]
        )

    def predictor(self, weights: np.ndarray) -> Predictor:
        """Create a predictor that uses this lexicon's slot frequencies as priors."""
        return Predictor(self.shape, self.slot_masses / self.slot_masses.sum(), weights)

    def slots_of(self, vocabulary: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return the slot of each distinct word, falling back to its prefix slot."""
        fallback_slots = self.onset_slots[_prefix_slots(vocabulary, self.shape)]
        return look_up(self.words, self.word_slots, hashes, fallback_slots)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` holds the ``count`` of each ``word``, stored as a 64-bit hash."""

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Broadcast[Lexicon]
    weights: np.ndarray


def _count_words(
    batches: Iterator[pa.RecordBatch], shape: ModelShape
) -> Iterator[Columns]:
    """Count the words in a partition, pre-aggregating across batches in a bounded buffer."""
    buffer: list[Columns] = []

    def flush() -> Columns:
        word_hashes, prefix_slots, counts = map(np.concatenate, zip(*buffer))
        buffer.clear()
        unique_hashes, first_indices, inverse = np.unique(
            word_hashes, return_index=True, return_inverse=True
        )
        return (
            unique_hashes,
            prefix_slots[first_indices],
            np.bincount(inverse, counts).astype(np.int64),
        )

    for batch in split_text_batches(batches):
        tokens = _tokenize(batch["text"].fill_null(""))
        word_hashes = tokens.vocabulary_hashes().view(np.int64)
        buffer.append(
            (
                word_hashes,
                _prefix_slots(tokens.vocabulary, shape),
                np.bincount(tokens.codes),
            )
        )
        if sum(len(part[0]) for part in buffer) >= _MAX_BUFFERED_COUNTS:
            yield flush()
    if buffer:
        yield flush()


def _build_lexicon(
    vocabulary: DataFrame, shape: ModelShape, max_lexicon_words: int
) -> Lexicon:
    """Build a lexicon using the lowest count cutoff that keeps at most ``max_lexicon_words`` words.

    The histogram is safe to collect: a corpus of n tokens has fewer than sqrt(2n) distinct counts.
    """
    histogram = vocabulary.groupBy("count").agg(count("*").alias("words")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    over_limit = np.cumsum(histogram["words"].to_numpy()) > max_lexicon_words
    cutoff = int(histogram["count"].to_numpy()[over_limit].max(initial=0))
    mass = F.sum("count") + SMOOTHING * count("*")
    prefix_masses = vocabulary.groupBy("onset").agg(mass.alias("mass")).toArrow()
    return Lexicon.build(
        shape, vocabulary.filter(col("count") > cutoff).toArrow(), prefix_masses
    )


def _train_worker(
    batches: Iterator[pa.RecordBatch],
    lexicon: Broadcast[Lexicon],
    start: Broadcast[np.ndarray],
    rate: float,
) -> Iterator[Columns]:
    """Train on a partition and yield weight deltas by block, with a last column flagging changed rows."""
    predictor = lexicon.value.predictor(start.value)
    for batch in split_text_batches(batches):
        tokens = _tokenize(batch["text"].fill_null(""))
        word_hashes = tokens.vocabulary_hashes().view(np.int64)
        slots = lexicon.value.slots_of(tokens.vocabulary, word_hashes)
        predictor.learn(
            word_hashes[tokens.codes], slots[tokens.codes], tokens.bounds, rate
        )
    worker_id = TaskContext.get().partitionId()
    for block_id, delta in enumerate(
        np.array_split(predictor.weights - start.value, _WEIGHT_BLOCKS)
    ):
        if delta.any():
            yield [block_id], [worker_id], [
                np.column_stack([delta, delta.any(axis=1)]).tobytes()
            ]


def _sum_updates(updates: pa.Table) -> Columns:
    deltas, _ = from_binary_array(updates["changes"], np.float32)
    total = (
        deltas.reshape(len(updates), -1)
        .sum(axis=0, dtype=np.float64)
        .astype(np.float32)
    )
    return (
        updates["block"][:1],
        updates["worker"][:1],
        to_binary_array(total, np.array([0, len(total)])),
    )


def _apply_mean_updates(
    weights: np.ndarray, updates: DataFrame, n_workers: int
) -> None:
    """Tree-aggregate the deltas and add to each row the mean over the workers that updated it.

    The driver JVM copies each task result several times. To limit its memory use, the sums are
    collected from many small tasks as Arrow batches, which it forwards as they arrive.
    """
    while n_workers > 1:
        n_workers = math.ceil(n_workers / _UPDATES_PER_SUM)
        regrouped_df = updates.withColumn("worker", col("worker") % n_workers)
        updates = map_groups(
            regrouped_df, ["block", "worker"], _sum_updates, _UPDATES_SCHEMA
        )
    n_partitions = min(math.ceil(weights.nbytes / _MAX_RESULT_BYTES), _WEIGHT_BLOCKS)
    totals = updates.repartition(n_partitions).toArrow()
    blocks = np.array_split(weights, _WEIGHT_BLOCKS)
    for block_id, deltas in zip(totals["block"].to_pylist(), totals["changes"]):
        total = np.frombuffer(deltas.as_buffer(), np.float32).reshape(
            len(blocks[block_id]), -1
        )
        blocks[block_id] += total[:, :-1] / np.maximum(total[:, -1:], 1)


def train_language_model(
    documents: DataFrame,
    shape: ModelShape = ModelShape(),
    schedule: TrainingSchedule = TrainingSchedule(),
    max_lexicon_words: int = 1 << 19,
) -> LanguageModel:
    """Train a language model on the full text of every document.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null texts
    are treated as empty, and duplicate rows each count. With empty input, all words are unknown.
    Only the weights and at most ``max_lexicon_words`` words are collected and broadcast.
    """
    spark = documents.sparkSession
    texts_df = documents.select(as_utf8_text())
    partial_counts_df = map_batches(
        texts_df, partial(_count_words, shape=shape), "word long, onset int, n long"
    )
    word_counts_df = partial_counts_df.groupBy("word", "onset").agg(
        F.sum("n").alias("count")
    )
    vocabulary = materialize_and_cleanup(spark, lambda: word_counts_df, "vocabulary")
    n_tokens, n_distinct = vocabulary.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    lexicon = spark.sparkContext.broadcast(
        _build_lexicon(vocabulary, shape, max_lexicon_words)
    )

    weights = shape.zero_weights()
    n_workers = max(math.ceil(n_tokens / schedule.rounds / schedule.worker_tokens), 1)
    for round_index in range(schedule.rounds):
        round_df = texts_df.filter(
            pmod(xxhash64("text"), schedule.rounds) == round_index
        )
        weights_broadcast = spark.sparkContext.broadcast(weights)
        train = partial(
            _train_worker, lexicon=lexicon, start=weights_broadcast, rate=schedule.rate
        )
        updates = map_batches(round_df.coalesce(n_workers), train, _UPDATES_SCHEMA)
        with eager_shuffle_cleanup(spark):
            _apply_mean_updates(weights, updates, n_workers)
        weights_broadcast.destroy()
    return LanguageModel(vocabulary, n_tokens, n_distinct, lexicon, weights)


def _make_scoring_kernel(
    shared: Broadcast[Lexicon], weights: Broadcast[np.ndarray]
) -> TextKernel:
    lexicon = shared.value
    predictor = lexicon.predictor(weights.value)

    def score_batch(texts: pa.Array) -> Columns:
        tokens = _tokenize(texts)
        word_hashes = tokens.vocabulary_hashes().view(np.int64)
        counts = look_up(lexicon.words, lexicon.counts, word_hashes, 0)
        slots = lexicon.slots_of(tokens.vocabulary, word_hashes)[tokens.codes]
        log_per_mass = predictor.log10_probabilities(
            word_hashes[tokens.codes], slots, tokens.bounds
        )
        log_per_mass -= np.log10(lexicon.slot_masses[slots])
        is_rare = (counts == 0)[tokens.codes]
        rare_offsets = lengths_to_offsets(segment_sums(is_rare, tokens.bounds))
        return [
            tokens.counts,
            segment_sums(log_per_mass, tokens.bounds),
            tokens.total(np.log10(counts + SMOOTHING)),
            pa.ListArray.from_arrays(rare_offsets, word_hashes[tokens.codes[is_rare]]),
        ]

    return score_batch


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the ``score`` (log10 probability) and ``perplexity`` of each document's full text.

    ``unigram_score`` is the log10 probability under a unigram model with additive smoothing.
    ``n_known`` is how many of the ``n_tokens`` were seen in training. A null or empty text is scored
    as just the end token. Duplicate rows each get a result, and ``doc_id`` is the only input column
    passed through.

    Texts are not shuffled. Only words missing from the lexicon are joined to the vocabulary.
    """
    weights = documents.sparkSession.sparkContext.broadcast(model.weights)
    kernel_factory = partial(_make_scoring_kernel, model.lexicon, weights)
    schema = "n_tokens long, log_per_mass double, log_masses double, tail array<long>"
    scored_df = map_texts(documents, ["doc_id"], kernel_factory, schema)
    scored_df = materialize(
        scored_df.withColumn("row", monotonically_increasing_id()), "scores"
    )
    weights.destroy()

    rare_words_df = scored_df.select("row", explode("tail").alias("word")).join(
        model.vocabulary, "word"
    )
    rare_stats_df = rare_words_df.groupBy("row").agg(
        count("*").alias("n_found"),
        F.sum(log10(1 + col("count") / SMOOTHING)).alias("lift"),
    )
    n_tokens = col("n_tokens")
    log_masses = col("log_masses") + zeroifnull("lift")
    total_mass = model.n_tokens + SMOOTHING * (model.n_distinct + 1)
    score = col("log_per_mass") + log_masses
    return scored_df.join(rare_stats_df, "row", "left").select(
        "doc_id",
        n_tokens,
        (n_tokens - size("tail") + zeroifnull("n_found")).alias("n_known"),
        (log_masses - n_tokens * math.log10(total_mass)).alias("unigram_score"),
        score.alias("score"),
        F.pow(10, -score / n_tokens).alias("perplexity"),
    )
