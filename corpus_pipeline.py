"""Pipeline that turns a raw corpus into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT

Each stage takes the session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve the input
columns. A document without text passes every stage and is packed as just the end token.
"""

from __future__ import annotations

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from reeltally.llm.decontamination import drop_contaminated
from reeltally.llm.jaccard import drop_near_duplicates
from reeltally.llm.packing import tokenize_and_split, pack
from reeltally.llm.queries import labelled_toxicity_model, read_table
from reeltally.llm.secrets import redact_secrets
from reeltally.llm.toxicity import drop_toxic
from reeltally.session import build_session, materialize_and_cleanup, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    return drop_toxic(docs, labelled_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No documents are dropped."""
    return redact_secrets(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, pack the chunks into sequences, and checksum the token ids."""
    return pack(tokenize_and_split(docs)).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result in shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_cleanup(spark, partial(stage, spark, docs, sf_dir), name)
    return docs


def main(data_dir: str, output: str) -> None:
    """Run the pipeline on ``data_dir`` and write the packed chunks as Parquet."""
    spark = build_session()
    with scratch_scope(spark):
        run(spark, data_dir).write.parquet(output)


if __name__ == "__main__":
    main(*sys.argv[1:])
