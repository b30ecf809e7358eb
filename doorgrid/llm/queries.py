"""Corpus jobs that run each operator on a data directory with its production settings.

The directory contains ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic) and
``benchmark`` (item_id, text). Jobs that tokenize load their vocabulary from ``tokenizer_dir``,
which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorgrid.llm.decontamination import decontaminate
from doorgrid.llm.near_duplicates import group_near_duplicates
from doorgrid.llm.packing import split_into_pieces, pack_pieces
from doorgrid.llm.quality_classifier import QualityClassifier
from doorgrid.llm.quality_rules import (
    BASE_MEASURES,
    apply_quality_rules,
    select_trusted,
)
from doorgrid.llm.repeated_passages import remove_repeated_passages
from doorgrid.llm.token_counts import count_tokens
from doorgrid.llm.token_files import read_token_files, write_token_files
from doorgrid.llm.toxicity import ToxicityClassifier
from doorgrid.sources.scratch import scratch_path
from doorgrid.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS, SEQUENCE_END_ID = 1024, 2
FILE_END_ID = 0

# Predicates for each classifier's holdout set, which is excluded from training for evaluation.
QUALITY_HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"
TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer vocabulary file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityClassifier:
    """Train the toxicity classifier on the labels outside the holdout set."""
    labels = _read_training_labels(spark, data_dir, "toxic", TOXICITY_HELD_OUT)
    return ToxicityClassifier.fit(_read_texts(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier, excluding the holdout set, and score every document."""
    docs = _read_texts(spark, data_dir)
    labels = _read_training_labels(spark, data_dir, "quality", QUALITY_HELD_OUT)
    return _select_predictions(
        QualityClassifier.fit(docs, labels).score(docs), QUALITY_HELD_OUT
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity classifier, excluding the holdout set, and score every document."""
    scored_df = fit_toxicity(spark, data_dir).score(_read_texts(spark, data_dir))
    return _select_predictions(scored_df, TOXICITY_HELD_OUT)


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as Simple-8b token files, read them back and checksum each document."""
    output_dir = output_dir or scratch_path(spark, "tokens")
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    write_token_files(
        _read_texts(spark, data_dir), output_dir, tokenizer_file, FILE_END_ID
    )
    return _with_checksum(read_token_files(spark, output_dir))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; report word counts and a hash of what remains."""
    deduplicated_df = remove_repeated_passages(_read_texts(spark, data_dir))
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its smallest ``doc_id``."""
    return group_near_duplicates(_read_texts(spark, data_dir)).select(
        "doc_id", "class_id"
    )


def token_count_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window."""
    counts_df = count_tokens(
        _read_texts(spark, data_dir), tokenizer_path(PIECE_TOKENIZER, tokenizer_dir)
    )
    return counts_df.drop("text").withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count and matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontaminate(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to all documents, using those labelled good as the trusted set."""
    docs = _read_texts(spark, data_dir)
    positive_labels = read_corpus_table(spark, data_dir, "labels").filter("quality = 1")
    evaluated_df = apply_quality_rules(docs, select_trusted(docs, positive_labels))
    return evaluated_df.select(
        "doc_id", *BASE_MEASURES, "base_failed", "kept", "log_ratio"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and report the position of each piece."""
    docs = _read_texts(spark, data_dir)
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    pieces = split_into_pieces(docs, tokenizer_file, SEQUENCE_END_ID, SEQUENCE_TOKENS)
    return pack_pieces(_with_checksum(pieces), docs.count(), SEQUENCE_TOKENS)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, holdout_expr: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT ({holdout_expr})"
    )
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _select_predictions(scored_df: DataFrame, holdout_expr: str) -> DataFrame:
    columns = f"{holdout_expr} AS held_out", "score", "int(score >= 0.5) AS predicted"
    return scored_df.selectExpr("doc_id", *columns)


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
