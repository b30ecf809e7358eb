"""Tests for the table store, scratch tables, input validation and exports."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from doorgrid import TableStore
from doorgrid.columns import FINAL_COUNT, FINAL_LIST
from doorgrid.sources import exports
from doorgrid.sources.scratch import materialize, scratch_scope, shared_folder
from doorgrid.sources.tables import files_signature, read_table, table_path
from tests.odd_tables import TEXTS
from tests.support import (
    assert_same_rows,
    create_dataframe,
    group_records,
    rows,
    write_table,
)


@pytest.fixture
def tables(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def pairs(spark, *records):
    return create_dataframe(spark, "k string, v long", records)


def read_stored_rows(store):
    return [(row["k"], row["v"]) for row in rows(store.read("t").orderBy("v"))]


def get_input_paths(df):
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


def test_partial_updates_preserve_existing_files(spark, tables):
    initial_df = tables.replace(
        "t", pairs(spark, ("a", 1), ("b", 2), (None, 3), ("c", 4))
    )
    tables.upsert("t", pairs(spark, ("a", 5), ("d", 6)), ["k"])
    tables.replace_keys(
        "t",
        create_dataframe(spark, "k string", [("b",), (None,)]),
        pairs(spark, (None, 7)),
    )
    tables.append("t", pairs(spark, ("b", 8)), stamp={"batch": 3})
    assert read_stored_rows(tables) == [
        ("c", 4),
        ("a", 5),
        ("d", 6),
        (None, 7),
        ("b", 8),
    ]
    assert set(initial_df.inputFiles()) <= set(tables.read("t").inputFiles())
    assert (tables.version("t"), tables.stamp("t")) == (4, {"batch": 3})


def test_repeated_upserts_are_compacted(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), max_layers=2)
    for batch_id in range(7):
        store.upsert(
            "t", pairs(spark, ("ab"[batch_id % 2], batch_id)), ["k"], stamp=batch_id
        )
    assert read_stored_rows(store) == [("b", 5), ("a", 6)] and store.stamp("t") == 6
    assert len(list(Path(store.path("t")).glob("data-*"))) <= 4


def test_repeated_batches_do_not_rewrite_other_buckets_or_appended_files(spark, tables):
    initial_df = pairs(spark, *((f"k{n}", n) for n in range(100, 140)))
    files_before = set(
        get_input_paths(tables.replace("t", initial_df, bucket_by=["k"], buckets=16))
    )
    bucket_files = set(get_input_paths(tables.read("t", pairs(spark, ("k100", 0)))))
    appended_files = set()
    for batch_id in range(30):
        batch_df = pairs(spark, ("k100", batch_id))
        tables.upsert("t", batch_df, ["k"])
        if batch_id < 15:
            tables.append("log", batch_df)
            appended_files |= set(get_input_paths(tables.read("log")))
    assert read_stored_rows(tables) == [
        ("k100", 29),
        *((f"k{n}", n) for n in range(101, 140)),
    ]
    files_after = set(get_input_paths(tables.read("t")))
    assert (
        len(bucket_files) == 1
        and files_before - files_after == bucket_files
        and len(files_after - files_before) <= 13
    )
    assert set(get_input_paths(tables.read("log"))) == appended_files
    with pytest.raises(ValueError, match="key"):
        tables.upsert("t", initial_df, ["v"])


def test_failed_export_preserves_previous_export(spark, tables):
    export_dir = exports.write_features(
        spark.range(1).selectExpr("'{}' AS feature"), tables
    )
    failing_df = spark.range(9).selectExpr(
        "if(id = 8, raise_error('stopped'), '[]') AS feature"
    )
    with pytest.raises(PySparkException, match="stopped"):
        exports.write_features(failing_df, tables)
    assert tables.data_folder(exports.TURF_MAP) == export_dir
    assert rows(spark.read.text(export_dir)) == [{"value": "{}"}]


def test_failed_write_preserves_previous_table_version(spark, tables):
    tables.replace("t", pairs(spark, ("a", 1)), stamp="good")
    failing_df = spark.range(9).selectExpr(
        "if(id = 8, raise_error('stopped'), 'a') AS k", "id AS v"
    )
    with pytest.raises(PySparkException, match="stopped"):
        tables.replace("t", failing_df, "bad")
    with pytest.raises(PySparkException, match="stopped"):
        tables.upsert("t", failing_df, ["k"])
    assert read_stored_rows(tables) == [("a", 1)] and tables.stamp("t") == "good"


def test_store_does_not_delete_files_written_by_another_instance(
    spark, tables, tmp_path
):
    original_paths = get_input_paths(tables.replace("t", pairs(spark, ("a", 1))))
    new_store = TableStore(spark, str(tmp_path))
    for value in range(3):
        new_store.replace("t", pairs(spark, ("a", value)))
    assert all(path.exists() for path in original_paths)
    unused_dirs = new_store.unused_folders("t")
    assert (
        str(original_paths[0].parent) in unused_dirs
        and new_store.data_folder("t") not in unused_dirs
    )


def test_store_rejects_missing_table_and_mismatched_schema_or_key(spark, tables):
    with pytest.raises(FileNotFoundError):
        tables.read("t")
    tables.upsert("t", pairs(spark, ("a", 1)), ["k"])
    with pytest.raises(ValueError, match="columns"):
        tables.append("t", create_dataframe(spark, "k string, v string", [("a", "1")]))
    with pytest.raises(ValueError, match="key"):
        tables.upsert("t", pairs(spark, ("a", 1)), ["v"])


def test_scratch_tables_use_shared_directory_and_are_deleted_on_scope_exit(spark):
    unscoped_paths = get_input_paths(materialize(spark.range(3)))
    with scratch_scope():
        scoped_paths = get_input_paths(materialize(spark.range(3)))
        shared_dir = shared_folder(spark).removeprefix("file:")
        assert all(path.is_relative_to(shared_dir) for path in scoped_paths)
    assert all(path.exists() for path in unscoped_paths) and not any(
        path.exists() for path in scoped_paths
    )


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch"}, sparkContext=context
    )
    assert shared_folder(session) == "hdfs:///scratch"


def test_read_table_raises_on_missing_column(spark, tmp_path):
    spark.range(1).write.parquet(table_path(tmp_path, "person_quadkeys"))
    with pytest.raises(ValueError, match="person_quadkeys lacks columns: quadkey"):
        read_table(spark, str(tmp_path), "person_quadkeys")


def test_signature_changes_only_when_files_change(spark, tmp_path):
    paths = [table_path(tmp_path, "person_quadkeys")]
    write_table(tmp_path, "person_quadkeys", [(1, "0")])
    before = files_signature(spark, paths)
    assert files_signature(spark, paths) == before
    write_table(tmp_path, "person_quadkeys", [(2, "0")])
    assert files_signature(spark, paths) != before


def test_walk_lists_are_not_split_across_files_and_overwrite_previous_export(
    cluster_like, tmp_path
):
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in exports.WALK_LIST_SCHEMA.items()
    )
    store = TableStore(cluster_like, str(tmp_path))

    def export(geos):
        records = [
            (
                n,
                geo,
                f"{geo} - {n % 7 + 1:02d}",
                "012",
                *[text] * 4,
                float("nan"),
                1e-300,
            )
            for geo in geos
            for n, text in enumerate(TEXTS)
        ]
        df = create_dataframe(cluster_like, schema, records)
        exports.write_walk_lists(
            df.withColumn(FINAL_COUNT, F.lit(2)), store, rows_per_file=4
        )
        return rows(df)

    export(["Gone"])
    geos = ["Velm", "VELM", "Velm ", "", "../up", "é" * 300]
    expected = export(geos)
    exported_df = exports.read_walk_lists(store)
    assert_same_rows(rows(exported_df), expected)
    list_files_df = exported_df.selectExpr(
        "geo", "alternative_list_number", "_metadata.file_path AS file"
    )
    files = rows(list_files_df.distinct())
    assert len(files) == 7 * len(geos) and len(group_records(files, "file")) > len(geos)
    assert len({(row["geo"], Path(row["file"]).parent) for row in files}) == len(geos)
    partition_dirs = Path(store.data_folder(exports.WALK_LISTS)).glob("*/")
    assert len({path.name.lower() for path in partition_dirs}) == len(geos)


def test_large_lists_in_one_geo_are_written_by_multiple_tasks(configure, tmp_path):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    store = TableStore(configure(settings), str(tmp_path))
    null_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in exports.WALK_LIST_SCHEMA.items()
    }
    label = F.expr("'A - ' || (id % 20 + 1)")
    list_columns = {"geo": F.lit("A"), FINAL_LIST: label, FINAL_COUNT: F.lit(60)}
    exports.write_walk_lists(
        store.spark.range(1200).withColumns(null_columns | list_columns), store, 100
    )
    rows_per_file_df = (
        exports.read_walk_lists(store).groupBy("_metadata.file_path").count()
    )
    assert max(row["count"] for row in rows(rows_per_file_df)) <= 3 * 60
