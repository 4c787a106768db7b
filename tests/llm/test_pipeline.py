"""End-to-end test of the corpus pipeline on synthetic data with injected bad documents."""

import random
import struct

from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from reeltally.llm.tokenizing import DEFAULT_TOKENIZER, read_vocabulary
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents_df,
    generate_toxic_text,
    generate_sentence,
)


def test_drops_or_redacts_bad_documents_and_keeps_clean_ones(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [generate_sentence(rng, 60) for _ in range(120)] + [None, ""]
    benchmark_item = generate_sentence(rng, 30, "south")
    # This is a fake credential used only for testing.
    text_with_secret = f"{generate_sentence(rng, 40)} password = not.a.real.password"
    toxic_texts = [generate_toxic_text(rng, 60) for _ in range(40)]
    texts = [
        *clean_texts,
        text_with_secret,
        clean_texts[0],
        clean_texts[1] + " Edited.",
        f"{generate_sentence(rng, 60)} {benchmark_item}",
        *toxic_texts,
    ]
    labels = [
        (doc_id, int(text in toxic_texts))
        for doc_id, text in enumerate(texts)
        if doc_id % 4
    ]
    tables = {
        "documents": make_documents_df(spark, texts).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(0, benchmark_item)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    tokenizer = Tokenizer.from_buffer(read_vocabulary(spark, None, DEFAULT_TOKENIZER))
    chunks = collect_sorted_by_id(corpus_pipeline.run(spark, str(tmp_path)))
    decoded_texts = [
        tokenizer.decode(struct.unpack(f"<{row.length}I", row.ids)[:-1])
        for row in chunks
    ]
    redacted_text = text_with_secret.replace("not.a.real.password", "[SECRET]")
    assert decoded_texts == [text or "" for text in [*clean_texts, redacted_text]]
