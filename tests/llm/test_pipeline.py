"""Test the corpus pipeline on a synthetic corpus with one injected test case per stage."""

import random
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from doorgrid.sources.scratch import materialize
from tests.llm.support import (
    byte_ids,
    corpus,
    insulting,
    make_edge_case_records,
    prose,
    unpacked,
)
from tests.support import arrow_table, group_records, rows

RNG = random.Random(9)
CLEAN = {doc_id: " ".join(prose(RNG, 120)) for doc_id in range(100, 200)}
TOXIC = {doc_id: " ".join(insulting(RNG, 120)) for doc_id in range(200, 240)}
ITEM, OWN_START, OWN_END = (" ".join(prose(RNG, 100)) for _ in range(3))
PLANTED = {
    300: CLEAN[100],
    301: f"{CLEAN[101]} postscript",
    302: f"{OWN_START} {' '.join(CLEAN[102].split()[:60])}",
    303: f"{ITEM.upper().rstrip('.')} {OWN_END}",
    304: " ".join(insulting(RNG, 500)),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    documents = [
        (doc_id, text, len(text)) for doc_id, text in (CLEAN | TOXIC | PLANTED).items()
    ]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in CLEAN | TOXIC]
    tables = {
        "documents": arrow_table("doc_id long, text string, n_chars long", documents),
        "labels": arrow_table("doc_id long, toxic int", labels),
        "benchmark": arrow_table("item_id long, text string", [(1, ITEM)]),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_packed_sequences_contain_only_clean_text(spark, folder):
    pieces = rows(corpus_pipeline.run(spark, folder).orderBy("piece"))
    actual = {
        doc_id: unpacked(b"".join(piece["ids"] for piece in doc_pieces))
        for doc_id, doc_pieces in group_records(pieces, "doc_id").items()
    }
    expected = CLEAN | {302: OWN_START, 303: OWN_END}
    assert actual == {doc_id: [*byte_ids(text), 2] for doc_id, text in expected.items()}


def test_resumes_after_failure_and_restarts_when_inputs_change(
    spark, folder, tmp_path, monkeypatch
):
    data_dir = shutil.copytree(folder, str(tmp_path / "data"))
    output_dir = str(tmp_path / "output")
    stage_calls = []

    def make_drop_stage(doc_id):
        def stage(_spark, docs, _data_dir):
            stage_calls.append(doc_id)
            if len(stage_calls) == 2:
                return docs.withColumn(
                    "text", F.expr("string(raise_error('made-up failure'))")
                )
            return docs.filter(F.col("doc_id") != doc_id)

        return f"without_{doc_id}", stage

    def run_and_collect_ids():
        return {
            row["doc_id"]
            for row in rows(corpus_pipeline.run(spark, data_dir, output_dir))
        }

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(100), make_drop_stage(101)]
    )
    with pytest.raises(Exception, match="made-up failure"):
        run_and_collect_ids()
    assert (
        run_and_collect_ids()
        == run_and_collect_ids()
        == (CLEAN | TOXIC | PLANTED).keys() - {100, 101}
    )
    assert stage_calls == [100, 101, 101]

    documents_path = f"{data_dir}/documents.parquet"
    pq.write_table(pq.read_table(documents_path)[:3], documents_path)
    assert run_and_collect_ids() == {102} and stage_calls[3:] == [100, 101]


def test_passage_removal_updates_n_chars_and_drops_emptied_documents(spark, folder):
    records = [(1, ITEM), (2, PLANTED[303]), (3, " untouched ")]
    docs = corpus(spark, records).withColumn("n_chars", F.lit(-1).cast("long"))
    remaining = rows(
        corpus_pipeline.cut_benchmark_passages(spark, docs, folder).orderBy("doc_id")
    )
    assert [tuple(row.values()) for row in remaining] == [
        (2, OWN_END, len(OWN_END)),
        (*records[2], -1),
    ]


def test_stages_preserve_input_columns_on_edge_cases(spark, folder):
    extra_columns = [
        "score",
        "class_id",
        "n_words",
        "spans",
        "kept_text",
        "others",
        "n_hit",
        "a.b",
        "ids",
    ]
    docs = corpus(spark, make_edge_case_records()).withColumns(
        {name: F.lit("mine") for name in extra_columns}
    )
    expected_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == expected_dtypes
    remaining = rows(docs)
    assert {row[name] for row in remaining for name in extra_columns} == {"mine"}
    id_counts = Counter(row["doc_id"] for row in remaining)
    assert (
        id_counts[0],
        id_counts[1],
        id_counts[20],
        id_counts[21],
        id_counts[None],
    ) == (1, 0, 1, 0, 2)
    pieces = rows(
        corpus_pipeline.pack_sequences(spark, docs, folder).filter("piece = 0")
    )
    assert Counter(piece["doc_id"] for piece in pieces) == id_counts


def test_stages_return_no_rows_for_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert rows(stage(spark, corpus(spark, []), folder)) == []
