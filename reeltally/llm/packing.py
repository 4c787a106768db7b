"""Bin-pack documents into training sequences, splitting only those longer than one sequence.

Pieces are hash-partitioned into shards of bounded size, so each shard has the same length
distribution as the corpus. An island-model genetic algorithm optimizes each shard's packing in
parallel. Between epochs, a shuffle migrates each island's best packing to the next island in a
ring. The search uses only the lengths; the pieces themselves are shuffled once, to be cogrouped
with their shard's packings and placed according to the best one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from reeltally.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    to_binary_array,
)
from reeltally.llm.genetic import Island
from reeltally.llm.tasks import (
    Columns,
    columns_except,
    map_batches,
    map_cogroups,
    map_groups,
    get_shuffle_partitions,
    split_text_batches,
    as_utf8_text,
)
from reeltally.llm.tokenizing import Encoder, broadcast_tokenizer
from reeltally.session import materialize

_PLACEMENT_SCHEMA = "sequence_id long, offset long"
_PACKINGS_SCHEMA = "shard int, island int, sizes array<int>, packing binary"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings for each shard of about ``shard_pieces`` pieces."""

    shard_pieces: int = 16_384
    islands: int = 3
    population: int = 4
    epochs: int = 3
    births_per_epoch: int = 40


def tokenize_and_split(
    documents: DataFrame,
    capacity: int = 1024,
    eos_id: int = 2,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document's full text, append ``eos_id``, and split it if it exceeds ``capacity``.

    Every piece of a document except the first has exactly ``capacity`` tokens. Each row has
    ``doc_id``, the ``piece`` index, its ``start`` and ``length`` in tokens, and its ``ids`` as
    little-endian uint32. A null or empty text yields just the end token. Duplicate rows are each
    encoded.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = Encoder(tokenizer.value)
        for batch in split_text_batches(batches):
            encoded = encoder.encode(batch["text"].fill_null(""))
            ids = np.insert(encoded.ids, encoded.bounds[1:], eos_id)
            token_counts = np.diff(encoded.bounds) + 1
            piece_counts = -(-token_counts // capacity)
            doc_indices = lengths_to_segment_ids(piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                token_counts[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            binary_ids = to_binary_array(ids, lengths_to_offsets(lengths))
            yield batch["doc_id"].take(
                doc_indices
            ), piece_indices, ends - lengths, lengths, binary_ids

    texts_df = documents.select(col("doc_id").cast("long"), as_utf8_text())
    return map_batches(
        texts_df,
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _load_population(rows: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a shard's sizes and packings, sorted so the result is independent of row order."""
    packings, offsets = from_binary_array(rows["packing"].drop_null().sort(), np.int32)
    population = np.split(packings, offsets[1:])[:-1]
    return rows["sizes"][0].values.to_numpy(), population


def _run_epoch(
    rows: pa.Table, capacity: int, evolution: EvolutionConfig, epoch: int
) -> Columns:
    shard_id = rows["shard"][0].as_py()
    island_id = rows["island"][0].as_py()
    sizes, population = _load_population(rows)
    island = Island(sizes, capacity, seed=(shard_id, island_id, epoch))
    population = population or island.founders(evolution.population)
    population = island.evolve(
        population, evolution.population, evolution.births_per_epoch
    )
    packings = [population[0], *population]
    destinations = [(island_id + 1) % evolution.islands] + [island_id] * len(population)
    return (
        [shard_id] * len(destinations),
        destinations,
        [sizes] * len(destinations),
        [packing.tobytes() for packing in packings],
    )


def _evolve_packings(
    pieces: DataFrame, n_shards: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Return the final packings of all islands. Full-length pieces are excluded from the search."""
    sizes = sort_array(collect_list(col("length").cast("int")), asc=False)
    packings = (
        pieces.filter(col("length") < capacity)
        .groupBy("shard")
        .agg(sizes.alias("sizes"))
        .withColumn("island", explode(lit(list(range(evolution.islands)))))
        .withColumn("packing", lit(None).cast("binary"))
    )
    # The rows are few but expensive to process, so set the partition count to prevent AQE coalescing.
    n_partitions = min(
        n_shards * evolution.islands, get_shuffle_partitions(pieces.sparkSession)
    )
    for epoch in range(evolution.epochs):
        run_epoch = partial(
            _run_epoch, capacity=capacity, evolution=evolution, epoch=epoch
        )
        group_keys = ["shard", "island"]
        packings = map_groups(
            packings.repartition(n_partitions, *group_keys),
            group_keys,
            run_epoch,
            _PACKINGS_SCHEMA,
        )
    return packings


def _place_pieces(pieces: pa.Table, packings: pa.Table, capacity: int) -> Columns:
    """Assign each piece in a shard a sequence and an offset, using the best packing.

    On input, ``sequence_id`` holds the shard ID and ``offset`` holds the unique row ID.
    """
    lengths = pieces["length"].to_numpy()
    largest_first = np.lexsort((pieces["offset"].to_numpy(), -lengths))
    bins = np.arange(len(pieces))
    if len(packings):
        sizes, population = _load_population(packings)
        best = min(population, key=Island(sizes, capacity, seed=(0,)).cost)
        bins[-len(best) :] = len(pieces) - len(best) + best
    by_bin = np.argsort(bins, kind="stable")
    order, bins = largest_first[by_bin], bins[by_bin]
    starts = lengths_to_offsets(lengths[order])[:-1]
    sequence_ids = pieces["sequence_id"][0].as_py() << 32 | bins
    offsets = starts - starts[run_offsets(bins)[bins]]
    return [*pieces.take(order).columns[:-2], sequence_ids, offsets]


def pack(
    pieces: DataFrame,
    capacity: int = 1024,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Bin-pack rows into sequences by ``length``, adding ``sequence_id`` and ``offset`` columns.

    Each sequence is filled contiguously from offset 0. No shard uses more sequences than best-fit
    decreasing would. Other columns are passed through, and duplicate rows are each placed. Raises
    ``ValueError`` if a length is null, below 1 or above ``capacity``.
    """
    placement_schema = StructType.fromDDL(_PLACEMENT_SCHEMA)
    passthrough_df = pieces.select(
        *columns_except(pieces.columns, placement_schema.names)
    )
    # Materialize the row IDs so that a retried task assigns its pieces to the same shards.
    indexed_df = materialize(
        passthrough_df.withColumn("offset", monotonically_increasing_id()), "pieces"
    )
    has_valid_length = col("length").between(1, capacity)
    n_pieces, n_valid = indexed_df.agg(count("*"), count_if(has_valid_length)).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
        )

    n_shards = max(math.ceil(n_pieces / evolution.shard_pieces), 1)
    shard_id = pmod(xxhash64("offset"), n_shards).cast("int")
    packings = _evolve_packings(
        indexed_df.select(shard_id.alias("shard"), "length"),
        n_shards,
        capacity,
        evolution,
    )
    return map_cogroups(
        indexed_df.withColumn("sequence_id", shard_id).repartitionById(
            n_shards, "sequence_id"
        ),
        packings.withColumnRenamed("shard", "sequence_id").repartitionById(
            n_shards, "sequence_id"
        ),
        "sequence_id",
        partial(_place_pieces, capacity=capacity),
        StructType([*passthrough_df.schema.toNullable(), *placement_schema]),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence with ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, part: concat(acc, part)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
