"""Tests for model persistence, label leakage and convergence in the ML jobs."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from doorgrid import TableStore
from doorgrid.columns import INITIAL_TURF
from doorgrid.models import clustering, scoring
from doorgrid.plans.inputs import read_clean_targets
from doorgrid.plans.learning import CUTOFF, contact_chance_model, support_score_model
from doorgrid.sources.tables import read_table
from tests.brute_force import area_under_roc
from tests.support import (
    collect_by_id,
    copy_tables,
    group_records,
    points,
    rows,
    sql_rows,
    write_table,
)


def test_held_out_labels_do_not_leak_into_predictions(spark, folders, tmp_path):
    relabeled_dir = tmp_path / "altered"
    copy_tables(folders["odd"], relabeled_dir, without="door_knocks")
    relabel_sql = f"""SELECT * REPLACE (
        if(knocked_at >= TIMESTAMPTZ '{CUTOFF}' AND outcome = 'not_home', 'talked', outcome)
        AS outcome) FROM door_knocks"""
    write_table(relabeled_dir, "door_knocks", sql_rows(folders["odd"], relabel_sql))
    before, after = (
        {
            row["knock_id"]: row["chance"]
            for row in rows(contact_chance_model(spark, data_dir))
        }
        for data_dir in (folders["odd"], str(relabeled_dir))
    )
    assert before and after == pytest.approx(before, abs=1e-4)


def test_saved_model_and_quality_report_match_scores(spark, folders, tmp_path):
    data_dir = folders["sample"]
    store = TableStore(spark, str(tmp_path))
    scores = rows(support_score_model(spark, data_dir, str(tmp_path)))

    targets_df = read_clean_targets(spark, data_dir)
    knocks_df = read_table(spark, data_dir, "door_knocks")
    model = PipelineModel.load(store.data_folder("support_model"))
    rescored_df = scoring.with_probability(
        model, scoring.supporter_examples(targets_df, knocks_df, CUTOFF)
    )
    assert collect_by_id(rescored_df, "chance") == pytest.approx(
        {r["id"]: r["score"] / 100 for r in scores}
    )

    held_out = [
        (row["score"], row["supporter"]) for row in scores if row["subset"] == "test"
    ]
    (report,) = rows(store.read("support_model_quality"))
    assert report["examples"] == len(held_out)
    assert report["area_under_roc"] == pytest.approx(
        area_under_roc(held_out), abs=0.005
    )


def test_contact_model_trains_until_convergence(spark, folders, tmp_path):
    contact_chance_model(spark, folders["sample"], str(tmp_path))
    (report,) = rows(TableStore(spark, str(tmp_path)).read("contact_model_quality"))
    assert 30 < report["iterations"] < 1000


def test_clustering_converges_per_geo(spark):
    """Three centres initialized at one end of a street need many iterations to converge."""
    street = [(n, "street", 0.0, n / 1000) for n in range(90)]
    hamlet = [(90 + n, "hamlet", 1.0, n / 1000) for n in range(3)]
    assigned_df = points(spark, street + hamlet).withColumn(
        INITIAL_TURF, F.expr("string(least(id, 2))")
    )
    centres = group_records(rows(clustering.fit_centres(assigned_df)), "geo")
    assert [row["center_longitude"] for row in centres["hamlet"]] == pytest.approx(
        [0.001]
    )
    street_longitudes = sorted(row["center_longitude"] for row in centres["street"])
    assert street_longitudes == pytest.approx([0.0145, 0.0445, 0.0745], abs=0.003)
