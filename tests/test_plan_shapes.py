"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from doorgrid import Cut
from doorgrid.operators.density import assign_turfs
from doorgrid.operators.matching import SHORTLIST_LENGTHS
from doorgrid.operators.nearest import PointIndex
from doorgrid.operators.ranking import top_k_per_group
from doorgrid.operators.shapes import turf_hulls
from doorgrid.plans import canvass, cutting, intake
from doorgrid.plans.inputs import read_points
from doorgrid.sources.scratch import materialize

HOT_KEY_ROWS = 30_000


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def max_rows_per_task(df):
    """Return the largest row count produced by any task in the DataFrame's final stage."""
    task_ids_df = df.select(F.spark_partition_id().alias("task"), F.hash(*df.columns))
    return task_ids_df.toPandas()["task"].value_counts().max()


@pytest.fixture
def skewed(configure):
    """Return a universe with a third of its rows on one quadkey, using a 100 kB skew threshold."""
    session = configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    universe_df = session.range(3 * HOT_KEY_ROWS, numPartitions=12).selectExpr(
        "id",
        "'A' AS geo",
        "40D AS address_latitude",
        "-74D AS address_longitude",
        "lpad(conv(if(id % 3 = 0, 0, id % 1000), 10, 4), 14, '0') AS quadkey",
    )
    return materialize(universe_df)


@pytest.mark.parametrize(
    "job", [cutting.cut_turfs, intake.infer_missing_county, canvass.launch_site_reach]
)
def test_core_jobs_use_equi_joins_and_no_python_udfs(
    configure, folders, monkeypatch, job
):
    session = configure({})
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        if writer._spark is session:
            plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    plans.append(get_executed_plan(job(session, folders["tiny"])))
    assert len(plans) > 1
    assert not re.findall("Cartesian|NestedLoop|Python|Pandas|Arrow", "".join(plans))


def test_unused_columns_are_pruned_from_scan_and_shuffle(spark, folders):
    quadkey_plan = get_executed_plan(intake.with_quadkey(spark, folders["tiny"]))
    assert (
        "ReadSchema: struct<business_id:bigint,latitude:double,longitude:double>"
        in quadkey_plan
    )
    shuffled_columns = re.findall(
        r"partial_first\((\w+)", get_executed_plan(read_points(spark, folders["tiny"]))
    )
    assert set(shuffled_columns) == {"county", "address_latitude", "address_longitude"}


def test_excluded_rows_are_nulled_before_shuffle(spark, folders):
    pre_shuffle_plan = get_executed_plan(read_points(spark, folders["tiny"])).partition(
        "partial_first"
    )[2]
    assert re.search(r"CASE WHEN .* THEN county#\d+ END", pre_shuffle_plan)


def test_second_stage_writes_full_rows_only_for_final_output(
    configure, folders, tmp_path, monkeypatch
):
    session = configure({})
    written_paths = []
    original_write = DataFrameWriter.parquet
    cutting.assign_turfs(session, folders["tiny"], str(tmp_path))

    def record_and_write(writer, path):
        if writer._spark is session and "address" in writer._df.columns:
            written_paths.append(path)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    cutting.turf_alternatives(session, folders["tiny"], str(tmp_path))
    assert len(written_paths) == 1


def test_nearest_neighbor_partitions_scale_with_query_count(spark):
    sites_df = spark.range(30).selectExpr("id AS site", "id / 10 AS lat", "0D AS lon")
    queries_df = spark.range(10**10).selectExpr(
        "id", "id % 50 / 10 AS lat", "1D AS lon"
    )
    plan = get_executed_plan(
        PointIndex(sites_df, [], ["site"]).nearest(queries_df, ["id"])
    )
    assert (
        int(re.search(r"hashpartitioning\(id#\d+L, (\d+)\), REPARTITION", plan)[1])
        > 2000
    )


def test_top_k_limit_applies_before_shuffle_at_max_shortlist_length(spark):
    colocated_df = spark.range(10**6).selectExpr("id", "id % 2 AS spot")
    plan = get_executed_plan(
        top_k_per_group(colocated_df, ["spot"], ["id"], max(SHORTLIST_LENGTHS))
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_skewed_tile_is_split_across_tasks(skewed):
    assert max_rows_per_task(assign_turfs(skewed)) < HOT_KEY_ROWS / 2


def test_skewed_turf_labeling_and_hulls_are_split_across_tasks(skewed):
    cut = Cut(skewed)
    assert max_rows_per_task(cut.lists) < HOT_KEY_ROWS / 2
    assert re.search(
        r"hashpartitioning\([^)]*salt",
        get_executed_plan(turf_hulls(cut.members, cut.turfs)),
    )
