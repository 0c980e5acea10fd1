"""Five-stage pipeline that converts raw documents into training tokens.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

TABLES is a directory containing the Parquet tables `documents`, `labels` and `benchmark`. Each
stage consumes the previous stage's output. All but the last preserve the `documents` schema and
pass extra columns through. No stage truncates long texts, and empty input produces empty
output.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, size

from tillroll.llm import queries
from tillroll.llm.bpe import Tokenizer
from tillroll.llm.columns import sanitize_text
from tillroll.llm.decontamination import drop_leaks
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that score below the quality threshold.

    Null or empty texts are scored by the bias term alone, and duplicate rows are scored
    independently. If no documents are labelled, all rows are kept and a warning is logged.
    """
    classifier = queries.build_quality_classifier(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    if not classifier.weights.any():
        logging.getLogger(__name__).warning(
            "no document has a label, so none is rejected"
        )
        return docs
    return docs.where(classifier.score("text") >= queries.QUALITY_THRESHOLD)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate near-duplicate documents, keeping the row with the lowest id in each group.

    Only one row is kept even if that row is duplicated. Null and empty texts form a single group.
    """
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, checking each row (even duplicates) separately.

    Null and empty texts never match, and an empty benchmark drops nothing.
    """
    return drop_leaks(docs, queries.read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, preserving all rows (including duplicates) and null texts.

    If the columns are present, `source` is used as the file path and `n_chars` is updated.
    """
    column_names = set(map(str.lower, docs.columns))
    scanner = queries.build_secret_scanner(docs)
    path = col("source") if "source" in column_names else None
    if "n_chars" not in column_names:
        return scanner.redact(docs, path)
    text_length = char_length(sanitize_text("text"))
    redacted_df = scanner.redact(
        docs.withColumn("n_chars", col("n_chars") - text_length), path
    )
    return redacted_df.withColumn("n_chars", col("n_chars") + text_length)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether its token ids decode back to the original text.

    Null or empty texts produce no tokens. Duplicate rows are preserved. Only `doc_id`, `lang` and
    `source` are carried over from the input.
    """
    tokens = Tokenizer.load(queries.VOCABULARY_FILE).round_trip("text")
    encoded_df = docs.select("doc_id", "lang", "source", "text", tokens.alias("tokens"))
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        col("tokens.ids").alias("token_ids"),
        size("tokens.ids").cast("long").alias("n_tokens"),
        (col("tokens.decoded") == sanitize_text("text").cast("binary")).alias(
            "decodes_to_text"
        ),
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_copies", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the tokens")
    arguments = parser.parse_args()
    run_pipeline(SparkSession.builder.getOrCreate(), arguments.tables).write.parquet(
        arguments.output
    )
