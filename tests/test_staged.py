"""Test validation, quarantine, stage reuse and recovery in the persisted three-stage pipeline."""

import pytest
from pyspark.errors import PySparkException

from doorgrid import TableStore, TurfRules
from doorgrid.cli import main
from doorgrid.columns import (
    FINAL_TURF,
    FINAL_COUNT,
    FINAL_LIST,
    INITIAL_TURF,
    INITIAL_LIST,
)
from doorgrid.operators.universe import DEFAULT_FILTER, TARGET_COLUMNS, clean_targets
from doorgrid.plans import cutting, cutting_sql, staged
from doorgrid.plans.catalog import all_jobs
from doorgrid.plans.common_sql import CLEAN, query
from doorgrid.plans.loading import CONFLICTING_TARGETS
from doorgrid.plans.staged import (
    FIRST_STAGE,
    SECOND_STAGE,
    THIRD_STAGE,
    CutInputs,
    run_stages,
)
from tests.support import (
    assert_same_rows,
    collect_by_id,
    create_dataframe,
    rows,
    sql_rows,
    write_table,
)
from tests.test_cut import WORKED_EXAMPLE, after_root


class SecondStageFailingStore(TableStore):
    def replace(self, name, table, stamp=None):
        if name == SECOND_STAGE:
            table = table.filter("id < 900 OR raise_error('power cut')")
        return super().replace(name, table, stamp)


def get_stage_versions(store):
    return [store.version(stage) for stage in (FIRST_STAGE, SECOND_STAGE, THIRD_STAGE)]


def test_resumes_after_second_stage_failure(spark, folders, tmp_path):
    store = TableStore(spark, str(tmp_path))
    inputs = CutInputs.in_folder(folders["odd"])
    previous_rows = rows(run_stages(store, inputs, TurfRules(split_at=40)))

    with pytest.raises(PySparkException, match="power cut"):
        run_stages(SecondStageFailingStore(spark, str(tmp_path)), inputs)
    assert get_stage_versions(store) == [2, 1, 1]
    assert_same_rows(rows(store.read(THIRD_STAGE)), previous_rows)

    for _ in range(2):
        resumed_rows = rows(run_stages(TableStore(spark, str(tmp_path)), inputs))
        assert get_stage_versions(store) == [2, 2, 2]
        assert_same_rows(resumed_rows, sql_rows(folders["odd"], cutting_sql.CUT_TURFS))

    conflicts_sql = query(CLEAN, "FROM targets ANTI JOIN clean USING (id)")
    assert_same_rows(
        rows(store.read(CONFLICTING_TARGETS)), sql_rows(folders["odd"], conflicts_sql)
    )

    run_stages(store, inputs, TurfRules(small_below=3))
    assert get_stage_versions(store) == [2, 3, 3]


def test_changed_input_files_invalidate_first_stage(spark, tmp_path):
    write_table(tmp_path, "person_quadkeys", [])
    for target_id in (1, 2):
        target = {"id": target_id, "registration_status": "active", "support_score": 50}
        write_table(tmp_path, "targets", [target])
        assert (
            cutting.assign_turfs(spark, str(tmp_path), str(tmp_path / "out")).count()
            == target_id
        )


def test_downstream_stages_require_only_previous_stage_output(spark, folders, tmp_path):
    cutting.assign_turfs(spark, folders["tiny"], str(tmp_path))
    lists = cutting.ship_lists(spark, "no such folder", str(tmp_path))
    assert_same_rows(rows(lists), sql_rows(folders["tiny"], cutting_sql.CUT_TURFS))


def test_rejects_stored_stage_with_missing_columns(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    next_stage_runners = {
        FIRST_STAGE: staged.run_second_stage,
        SECOND_STAGE: staged.run_third_stage,
    }
    for stage, run_next in next_stage_runners.items():
        store.replace(stage, spark.range(1))
        with pytest.raises(ValueError, match=f"{stage} lacks columns"):
            run_next(store)


@pytest.mark.parametrize(
    ("settings", "rules"),
    [
        ({"geo": "ward"}, TurfRules()),
        ({"where": "shoe_size > 40"}, TurfRules()),
        ({"where": "score >"}, TurfRules()),
        ({}, TurfRules(barriers=("river",))),
        ({}, TurfRules(candidate_filter="precinct = 'P1'")),
    ],
)
def test_rejects_invalid_settings_before_writing(
    spark, folders, tmp_path, settings, rules
):
    inputs = CutInputs.in_folder(folders["tiny"], **settings)
    with pytest.raises(ValueError):
        run_stages(TableStore(spark, str(tmp_path)), inputs, rules)
    assert not list(tmp_path.iterdir())


def test_cli_cut_applies_custom_settings(spark, folders, tmp_path, capsys):
    inputs = CutInputs.in_folder(folders["tiny"])
    path_args = [
        "--targets",
        inputs.targets,
        "--keys",
        inputs.keys,
        "--output",
        str(tmp_path),
    ]
    settings = [
        "--geo",
        "state",
        "--where",
        "true",
        "--min-zoom",
        "6",
        "--on-no-neighbor",
        "keep",
    ]
    main(["cut", *path_args, *settings])
    lists = rows(spark.read.parquet(capsys.readouterr().out.strip()))
    assert len(lists) == len(sql_rows(folders["tiny"], query(CLEAN, "FROM clean")))
    assert min(row["size"] for row in lists) == "06"
    for row in lists:
        assert row["geo"] == row["state"]
        assert (row["list_number"] is None) == (row["alternative_list_number"] is None)


@pytest.fixture
def cut_shops(spark, tmp_path, capsys):
    """Return a function that cuts the example shops without quadkeys into turfs and lists by ID."""
    shops = [(*row[:4], "west" if row[0] <= 7 else "east", 0) for row in WORKED_EXAMPLE]
    invalid_rows = [
        (shop_id, "A", 1.0, 1.0, "", row_id)
        for row_id, shop_id in enumerate([15, 15, None])
    ]
    schema = "shop long, ward string, y double, x double, bank string, id int"
    create_dataframe(spark, schema, shops + shops[:2] + invalid_rows).write.parquet(
        str(tmp_path / "shops")
    )

    def run_cut(settings):
        path_args = ["--targets", str(tmp_path / "shops"), "--output", str(tmp_path)]
        column_args = "--id shop --geo ward --latitude y --longitude x"
        size_args = "--max-zoom 11 --small-below 2 --target-min 2 --target-max 3"
        main(["cut", *path_args, *f"{column_args} {size_args} {settings}".split()])
        output_columns = [
            "size",
            INITIAL_TURF,
            INITIAL_LIST,
            FINAL_TURF,
            FINAL_COUNT,
            FINAL_LIST,
        ]
        lists = rows(spark.read.parquet(capsys.readouterr().out.strip()))
        return {
            row["id"]: tuple(after_root(row[name]) for name in output_columns)
            for row in lists
        }

    return run_cut


def test_cuts_custom_geocoded_table_without_quadkeys(spark, cut_shops, tmp_path):
    assert cut_shops("--split-at 3") == {row[0]: row[4:] for row in WORKED_EXAMPLE}
    quarantined_rows = rows(
        TableStore(spark, str(tmp_path)).read(CONFLICTING_TARGETS).orderBy("shop")
    )
    assert [row["shop"] for row in quarantined_rows] == [None, 15, 15]


def test_centroid_repair_updates_final_lists_and_honors_barriers(cut_shops):
    """Shop 5 is nearest to the centroid of turf 1, which lies entirely across the `bank` barrier."""
    without_barrier = cut_shops("--split-at 3 --repair centroid")
    assert without_barrier[5][3:] == without_barrier[11][3:] == ("1", 5, "A - 01")
    with_barrier = cut_shops("--split-at 3 --repair centroid --barrier bank")
    assert (with_barrier[5][3:], with_barrier[11][3:]) == (
        ("02", 3, "A - 03"),
        ("1", 4, "A - 02"),
    )


def test_nested_turfs_are_repaired_and_numbered(cut_shops):
    """Shops 8 to 11 miss the zoom 10 threshold and stay in the root tile enclosing the small turfs."""
    lists = cut_shops("--split-at 10=8,11=3")
    assert lists[8] == lists[11] == ("09", "", "A - 01", "", 4, "A - 01")
    assert lists[1] == ("11", "00", "A - 02", "00", 4, "A - 02")
    assert lists[5] == ("11", "01", "A - 04", "02", 3, "A - 03")


def test_resume_does_not_rewrite_completed_output(spark, folders, tmp_path):
    expected = collect_by_id(
        cutting.cut_turfs(spark, folders["tiny"], str(tmp_path)), FINAL_LIST
    )
    resumed_df = cutting.cut_turfs_resume(spark, folders["tiny"], str(tmp_path))
    assert collect_by_id(resumed_df, FINAL_LIST) == expected
    assert get_stage_versions(TableStore(spark, str(tmp_path))) == [1, 1, 1]


def test_cli_reads_catalog_tables_with_custom_columns_and_creates_views(
    spark, folders, tmp_path
):
    inputs = CutInputs.in_folder(folders["tiny"])
    string_id_expr = "concat('V', id) AS id"
    clean_df = clean_targets(spark.read.parquet(inputs.targets))
    voters = clean_df.selectExpr(
        string_id_expr, *TARGET_COLUMNS[1:], f"{DEFAULT_FILTER} AS wanted"
    )
    voters.createOrReplaceTempView("voters")
    spark.read.parquet(inputs.keys).selectExpr(
        string_id_expr, "quadkey"
    ).createOrReplaceTempView("tiles")

    table_args = [
        "--targets",
        "table:voters",
        "--keys",
        "table:tiles",
        "--output",
        str(tmp_path),
    ]
    main(["cut", *table_args, "--where", "wanted", "--schema", "default"])
    expected = sql_rows(folders["tiny"], cutting_sql.CUT_TURFS)
    lists = rows(spark.table(f"default.{THIRD_STAGE}"))
    assert_same_rows(lists, [{**row, "id": f"V{row['id']}"} for row in expected])


def test_cli_lists_and_runs_jobs(spark, folders, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )
    main(["run", "turf_sizes", "--data", folders["tiny"], "--output", str(tmp_path)])
    sizes = rows(spark.read.parquet(capsys.readouterr().out.strip()))
    assert_same_rows(sizes, sql_rows(folders["tiny"], cutting_sql.TURF_SIZES))
