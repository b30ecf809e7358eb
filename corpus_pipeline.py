"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the
``documents``, ``labels`` and ``benchmark`` tables. All but the last return the columns of ``docs``.

Every stage treats null text as empty, processes long texts without truncation, and returns no rows
for empty input. Extra columns may have any name and may contain nulls.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorgrid.llm import queries
from doorgrid.llm.decontamination import decontaminate
from doorgrid.llm.frames import shuffle_cleanup
from doorgrid.llm.near_duplicates import drop_near_duplicates
from doorgrid.llm.packing import split_into_pieces, pack_pieces
from doorgrid.llm.repeated_passages import remove_repeated_passages
from doorgrid.session import build_session
from doorgrid.sources.scratch import scratch_scope
from doorgrid.sources.store import TableStore
from doorgrid.sources.tables import files_signature, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity classifier.

    Rows are scored on text only, so null and duplicate ids have no effect. Empty texts are kept.
    """
    scored_df = queries.fit_toxicity(spark, sf_dir).score(_nest_metadata_columns(docs))
    return scored_df.filter("score < 0.5").select(_restore_input_columns(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of near duplicates.

    Empty texts form one group, as do rows with the same id. Rows with a null id are always kept.
    """
    return drop_near_duplicates(_nest_metadata_columns(docs)).select(
        _restore_input_columns(docs)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents that lose every word.

    Rows with the same id are not deduplicated against each other. Rows with null ids are unchanged.
    """
    return _apply_text_removals(
        docs, remove_repeated_passages(_nest_metadata_columns(docs)), "n_removed"
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match the benchmark, and drop documents that lose every word.

    Rows are matched on text only, so null and duplicate ids have no effect.
    """
    benchmark = queries.read_corpus_table(spark, sf_dir, "benchmark")
    return _apply_text_removals(
        docs, decontaminate(_nest_metadata_columns(docs), benchmark), "n_hit"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and its position in a sequence.

    Every row is packed regardless of its id. An empty text yields only the end-of-sequence token.
    """
    tokenizer = queries.tokenizer_path(queries.BYTE_TOKENIZER)
    capacity = queries.SEQUENCE_TOKENS
    pieces = split_into_pieces(docs, tokenizer, queries.SEQUENCE_END_ID, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")), docs.count(), capacity
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as Parquet for the next.

    Results are written under ``output`` (a scratch directory by default) with a fingerprint of
    their inputs. Stages with an unchanged fingerprint are skipped, so rerunning resumes an
    interrupted run. A stage's intermediate tables are deleted as soon as its result is written.
    """
    store = TableStore(spark, output)
    input_paths = [
        table_path(sf_dir, name) for name in ("documents", "labels", "benchmark")
    ]
    fingerprint = {
        "inputs": files_signature(spark, input_paths),
        "tokenizer": queries.tokenizer_path(queries.BYTE_TOKENIZER),
    }
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if store.stamp(name) != fingerprint:
            with scratch_scope(), shuffle_cleanup(spark):
                store.replace(name, stage(spark, docs, sf_dir), fingerprint)
        docs = store.read(name)
        fingerprint = fingerprint | {name: store.version(name)}
    return docs


def main() -> None:
    """Run the pipeline from the command line or under ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="folder for the stages' results; name it again to resume"
    )
    args, spark = parser.parse_args(), build_session()
    run(spark, args.data, args.output)
    store = TableStore(spark, args.output)
    for name, _ in STAGES:
        print(f"{name}: {store.read(name).count()} rows in {store.data_folder(name)}")


def _nest_metadata_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct so operator outputs cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )


def _restore_input_columns(docs: DataFrame, **overrides: Column) -> list[Column]:
    """Return expressions that unnest the original columns of ``docs``, applying ``overrides``."""
    columns = {"text": F.col("text"), **overrides}
    return [
        columns.get(name, F.col("others")[name]).alias(name) for name in docs.columns
    ]


def _apply_text_removals(
    docs: DataFrame, annotated_df: DataFrame, n_removed_col: str
) -> DataFrame:
    """Apply text removals and drop fully removed documents. Those with no removals are unchanged."""
    is_unchanged = F.col(n_removed_col) == 0
    text = F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text"))
    n_chars = F.when(is_unchanged, F.col("others.n_chars")).otherwise(
        F.length("kept_text")
    )
    remaining_df = annotated_df.filter(
        is_unchanged | (F.col(n_removed_col) < F.col("n_words"))
    )
    return remaining_df.select(_restore_input_columns(docs, text=text, n_chars=n_chars))


if __name__ == "__main__":
    main()
