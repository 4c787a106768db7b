"""Size-limited stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from reeltally.llm.tasks import as_utf8_text

MAX_ROWS = 20_000
MAX_BYTES = 16 << 20


def _stratified_sample(
    df: DataFrame, label_col: str, weight: Column, max_rows: int
) -> DataFrame:
    """Sample rows by the hash in ``ticket``, ordered so that each label gets equal weight."""
    label_weights_df = df.groupBy(label_col).agg(F.sum(weight).alias("label_weight"))
    sort_key = (col("ticket") / 2.0**64 + 0.5) * col("label_weight")
    return (
        df.join(label_weights_df, label_col).orderBy(sort_key, "ticket").limit(max_rows)
    )


def join_labels_to_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int = MAX_ROWS
) -> DataFrame:
    """Join up to ``max_rows`` labels to their texts on ``doc_id`` without shuffling the corpus."""
    hashed_df = labels.select("doc_id", label_col, xxhash64("doc_id").alias("ticket"))
    sampled_df = _stratified_sample(hashed_df, label_col, lit(1), max_rows).select(
        "doc_id", label_col
    )
    return documents.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")


def sample_training_data(
    examples: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample up to ``max_rows`` untruncated texts, totalling at most ``max_bytes``.

    Returns ``label`` and ``text`` rows, deduplicated and roughly balanced across labels. Rare labels
    are included in full. Rows with no label or text are dropped, as is any text that exceeds the
    remaining byte budget. Sampling is deterministic: it uses ``ticket``, a hash of only the text
    and its label.
    """
    texts_df = (
        examples.select(col(label_col).alias("label"), as_utf8_text())
        .filter(col("label").isNotNull() & (col("text") != ""))
        .withColumn("ticket", xxhash64("text", "label"))
    )
    hashes_df = texts_df.select(
        "label", "ticket", octet_length("text").alias("size")
    ).distinct()
    sampled_df = _stratified_sample(hashes_df, "label", col("size"), max_rows)

    selected_hashes, remaining_bytes = [], max_bytes
    for row_hash, size in sampled_df.select("ticket", "size").collect():
        if size <= remaining_bytes:
            selected_hashes.append(row_hash)
            remaining_bytes -= size
    selected_df = examples.sparkSession.createDataFrame(
        pa.table({"ticket": pa.array(selected_hashes, "int64")})
    )
    return texts_df.join(broadcast(selected_df), "ticket", "semi").distinct()
