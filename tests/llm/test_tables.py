"""Test how each operator handles empty input, column name collisions and task failures."""

import pytest
from pyspark.sql import functions as F

from doorgrid.llm import frames, packing, simple8b
from doorgrid.llm.decontamination import decontaminate
from doorgrid.llm.near_duplicates import group_near_duplicates
from doorgrid.llm.packing import split_into_pieces, pack_pieces
from doorgrid.llm.quality_classifier import QualityClassifier
from doorgrid.llm.quality_rules import apply_quality_rules
from doorgrid.llm.repeated_passages import remove_repeated_passages
from doorgrid.llm.token_counts import count_tokens
from doorgrid.llm.token_files import read_token_files, write_token_files
from doorgrid.llm.toxicity import ToxicityClassifier
from doorgrid.sources.scratch import scratch_path
from tests.llm.support import BYTE_TOKENIZER_PATH, corpus
from tests.support import assert_same_rows, rows

INTERNAL_COLUMN_NAMES = (
    "label words phrases lines starts bucket digest count lowest a b size dotted.name"
)


def make_labels(docs):
    return docs.selectExpr("doc_id", "int(doc_id % 2) AS label")


def stored(docs):
    output_dir = scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, output_dir, BYTE_TOKENIZER_PATH, 0)
    return read_token_files(docs.sparkSession, output_dir)


OPERATORS = {
    "quality": lambda docs: QualityClassifier.fit(docs, make_labels(docs)).score(docs),
    "toxicity": lambda docs: ToxicityClassifier.fit(docs, make_labels(docs)).score(
        docs
    ),
    "token_files": stored,
    "passages": lambda docs: remove_repeated_passages(docs, window=2),
    "near_duplicates": group_near_duplicates,
    "token_counts": lambda docs: count_tokens(docs, BYTE_TOKENIZER_PATH),
    "benchmarks": lambda docs: decontaminate(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "rules": lambda docs: apply_quality_rules(docs, docs),
    "packing": lambda docs: pack_pieces(
        split_into_pieces(docs, BYTE_TOKENIZER_PATH, 2, 4), docs.count(), 4
    ),
}


@pytest.mark.usefixtures("bare_executors")
@pytest.mark.parametrize("name", OPERATORS)
def test_operators_handle_extra_columns_and_empty_input(spark, name):
    operator = OPERATORS[name]
    docs = corpus(
        spark, [(1, "a b c d e f"), (2, "a b c d e f"), (3, "g h"), (4, None)]
    )
    baseline_df = operator(docs)
    extra_columns = {*baseline_df.columns, *INTERNAL_COLUMN_NAMES.split()} - set(
        docs.columns
    )
    result_df = operator(
        docs.withColumns({column: F.lit("mine") for column in extra_columns})
    )
    assert_same_rows(rows(result_df.select(baseline_df.columns)), rows(baseline_df))
    if "text" in baseline_df.columns:
        assert {
            row[column]
            for row in rows(result_df)
            for column in INTERNAL_COLUMN_NAMES.split()
        } == {"mine"}

    empty_df = operator(corpus(spark, []))
    assert rows(empty_df) == [] and empty_df.dtypes == baseline_df.dtypes


# Failure injection points by operator. All others fail in the step that slices a batch of texts.
FAILING_STEPS = {"token_files": (simple8b, "encode"), "packing": (packing, "OpenBins")}


@pytest.mark.parametrize("name", sorted(OPERATORS.keys() - {"rules"}))
def test_python_task_failures_do_not_change_results(spark, lose_tasks, name):
    words = [f"word{i}" for i in range(40)]
    texts = [words, words, words[:-1], words[20:] + ["own"] * 20, ["own"], []]
    docs = corpus(spark, enumerate(map(" ".join, texts)))
    expected = rows(OPERATORS[name](docs))
    failure_marker_dir = lose_tasks(
        *FAILING_STEPS.get(name, (frames, "balanced_slices"))
    )
    assert_same_rows(rows(OPERATORS[name](docs)), expected)
    assert any(failure_marker_dir.iterdir())
