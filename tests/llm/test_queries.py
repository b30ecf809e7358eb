"""Test the built-in corpus jobs on sample data against SQL, brute force or held-out labels."""

import zlib
from functools import cache
from itertools import accumulate
from statistics import fmean

import duckdb
import numpy as np
import pytest

from doorgrid.llm import queries, queries_sql
from tests.llm import support
from tests.support import assert_same_rows, group_records, rows


@cache
def sql(data_dir, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "labels", "benchmark"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").to_view(name)
        return conn.sql(statement).to_arrow_table().to_pylist()


def texts(data_dir):
    return {
        row["doc_id"]: row["text"]
        for row in sql(data_dir, "FROM documents ORDER BY doc_id")
    }


def labels(data_dir, label_column):
    return {row["doc_id"]: row[label_column] for row in sql(data_dir, "FROM labels")}


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.repeated_passage_report, queries_sql.REPEATED_PASSAGE_REPORT),
        (queries.contamination_report, queries_sql.CONTAMINATION_REPORT),
    ],
    ids=["repeated", "benchmark"],
)
def test_passage_reports_match_reference_sql(spark, folders, job, statement):
    assert_same_rows(
        rows(job(spark, folders["sample"])), sql(folders["sample"], statement)
    )


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 3, 1),
        (queries.toxicity_scores, "toxic", 5, 0),
    ],
)
def test_classifiers_meet_per_class_recall_on_held_out_documents(
    spark, folders, job, label, folds, fold
):
    scored = rows(job(spark, folders["sample"]))
    true_labels = labels(folders["sample"], label)
    assert sorted(row["doc_id"] for row in scored) == list(texts(folders["sample"]))
    for row in scored:
        assert row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
        )
        assert row["predicted"] == (row["score"] >= 0.5)
    for label_value in (0, 1):
        held_out = [
            row
            for row in scored
            if row["held_out"] and true_labels.get(row["doc_id"]) == label_value
        ]
        assert fmean(row["predicted"] == label_value for row in held_out) >= 0.9


def test_stored_token_ids_match_reference_tokenizer(spark, folders):
    encoded = {
        doc_id: [*support.byte_ids(text), 0]
        for doc_id, text in texts(folders["tiny"]).items()
    }
    starts = accumulate(map(len, encoded.values()), initial=0)
    expected = [
        {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": checksum(ids),
        }
        for (doc_id, ids), start in zip(encoded.items(), starts)
    ]
    assert_same_rows(rows(queries.stored_token_ids(spark, folders["tiny"])), expected)


def test_token_counts_match_reference_tokenizer(spark, folders):
    expected = {
        doc_id: len(support.piece_ids(text))
        for doc_id, text in texts(folders["tiny"]).items()
    }
    report = rows(queries.token_count_report(spark, folders["tiny"]))
    assert {row["doc_id"]: row["n_tokens"] for row in report} == expected
    assert {(row["over_limit"], row["n_tokens"] > 4096) for row in report} == {
        (0, 0),
        (1, 1),
    }


def test_near_duplicate_clusters_match_brute_force(spark, folders):
    actual = rows(queries.near_duplicate_classes(spark, folders["tiny"]))
    expected = support.cluster_near_duplicates(list(texts(folders["tiny"]).items()))
    assert {row["doc_id"]: row["class_id"] for row in actual} == expected


def test_quality_rules_keep_good_documents_and_reject_most_junk(spark, folders):
    report = rows(queries.quality_rule_report(spark, folders["sample"]))
    text_by_id = texts(folders["sample"])
    quality_by_id = labels(folders["sample"], "quality")
    for row in report:
        assert (
            support.compute_base_metrics(text_by_id[row["doc_id"]]).items()
            <= row.items()
        )
    for label_value, min_recall in ((1, 0.99), (0, 0.8)):
        eligible = [
            r
            for r in report
            if quality_by_id.get(r["doc_id"]) == label_value and not r["base_failed"]
        ]
        assert fmean(row["kept"] == label_value for row in eligible) >= min_recall


def test_packing_is_lossless_and_space_efficient(spark, folders):
    encoded = {
        doc_id: [*support.byte_ids(text), 2]
        for doc_id, text in texts(folders["tiny"]).items()
    }
    pieces = rows(queries.packed_pieces(spark, folders["tiny"]))
    for piece in pieces:
        ids = encoded[piece["doc_id"]][piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == checksum(ids)
    total_tokens = sum(map(len, encoded.values()))
    assert sum(piece["length"] for piece in pieces) == total_tokens
    assert len(group_records(pieces, "sequence_id")) <= 1.03 * total_tokens / 1024
