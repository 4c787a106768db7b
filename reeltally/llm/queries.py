"""Report queries that run the corpus operators on the tables in a data directory.

The input tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic) and
``benchmark`` (item_id, text). Models are trained on all but one fold of the documents. That fold is
flagged as ``held_out`` so that model accuracy can be evaluated from the report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    length,
    lit,
    size,
)

from reeltally.llm.decontamination import find_benchmark_items
from reeltally.llm.jaccard import near_duplicate_groups
from reeltally.llm.language import fit_language_identifier, identify_languages
from reeltally.llm.lm_scoring import score_texts, train_language_model
from reeltally.llm.packing import tokenize_and_split, pack
from reeltally.llm.quality import LINE_RULES, clean_lines
from reeltally.llm.sampling import join_labels_to_texts
from reeltally.llm.token_counts import count_tokens
from reeltally.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)

_TOXICITY_FOLD = (1, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    doc_fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return doc_fold.eqNullSafe(fold).alias("held_out")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions_df = identify_languages(
        documents, fit_language_identifier(documents.filter(~held_out))
    )
    lang_pred = col("language").alias("lang_pred")
    return predictions_df.select(
        "doc_id", held_out, lang_pred, "score", "cross_entropy", "rejected"
    )


def labelled_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the training folds, resolving conflicting labels as toxic."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(*_TOXICITY_FOLD))
    resolved_df = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    documents = read_table(spark, data_dir, "documents")
    return fit_toxicity_model(
        join_labels_to_texts(documents, resolved_df, "toxic"), drawn_from=resolved_df
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    model = labelled_toxicity_model(spark, data_dir)
    return score_toxicity(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        _in_fold(*_TOXICITY_FOLD),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "saved_bytes",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a group of exact and near duplicates."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and maximum coverage."""
    documents = read_table(spark, data_dir, "documents")
    matches_df = find_benchmark_items(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return matches_df.select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("coverage"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("item_ids"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the line-level quality rules to each document and report whether enough text remains."""
    cleaned_df = clean_lines(read_table(spark, data_dir, "documents"))
    removed_counts = {
        f"n_{rule}_removed": col("removed_lines")[rule] for rule in LINE_RULES
    }
    metrics_df = cleaned_df.withColumns(
        {**removed_counts, "clean_chars": length("clean_text").cast("long")}
    )
    return metrics_df.drop("removed_lines", "clean_text")


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into chunks and assign each chunk a position in a 1024-token sequence."""
    chunks_df = tokenize_and_split(read_table(spark, data_dir, "documents"))
    return pack(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each paragraph of every document."""
    return count_tokens(read_table(spark, data_dir, "documents"))


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on the corpus and a unigram baseline."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 10)
    model = train_language_model(documents.filter(~held_out))
    return score_texts(documents, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )
