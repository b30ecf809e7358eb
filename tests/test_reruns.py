"""Tests for incremental loads, failure recovery and idempotency in jobs that persist tables."""

import json
import shutil
import stat
from collections import Counter
from datetime import datetime
from itertools import chain
from pathlib import Path

import pytest

from doorgrid import TableStore
from doorgrid.operators.changes import changed_universes
from doorgrid.plans import (
    intake,
    intake_sql,
    live,
    live_sql,
    loading,
    maintenance,
    maintenance_sql,
    outreach,
    outreach_sql,
    reporting,
)
from doorgrid.plans.inputs import read_keyed_targets
from doorgrid.sources.tables import SCHEMAS
from doorgrid.streaming import field, targets
from doorgrid.streaming.feeds import run_available_now, for_each_batch, read_feed
from tests.support import (
    assert_same_rows,
    copy_tables,
    create_dataframe,
    group_records,
    rows,
    sql_rows,
    write_table,
)


class IncrementalFeed:
    """A copy of a data directory in which one feed's rows are delivered incrementally."""

    def __init__(self, source, base_dir, feed, order="hash(feed)"):
        self.data_dir = str(base_dir / "data")
        self.output = str(base_dir / "output")
        self._feed = feed
        copy_tables(source, self.data_dir, without=feed)
        self._waiting = sql_rows(source, f"FROM {feed} feed ORDER BY {order}")

    def deliver(self, fraction=1.0):
        count = round(len(self._waiting) * fraction)
        write_table(self.data_dir, self._feed, self._waiting[:count])
        self._waiting = self._waiting[count:]


def fail_after_next_write(monkeypatch, table_path):
    """Make a job fail just after it has published a table, before it can record its progress."""
    original_publish = TableStore._publish

    def publish_and_fail(store, name, manifest):
        original_publish(store, name, manifest)
        if store.path(name) == table_path:
            monkeypatch.setattr(TableStore, "_publish", original_publish)
            raise RuntimeError("power cut")

    monkeypatch.setattr(TableStore, "_publish", publish_and_fail)


@pytest.mark.parametrize(
    ("name", "feed", "table"),
    [
        ("stream_returf", "target_changes", targets.LIVE_LISTS),
        ("stream_tile_counts", "target_changes", targets.TILE_COUNTS),
        ("stream_place_additions", "target_changes", targets.PLACEMENTS),
        ("stream_nearest_doors", "list_requests", field.ANSWERS),
        ("stream_turf_progress", "door_knocks", field.DAILY_TOTALS),
        ("stream_ballot_chase", "ballot_updates", field.BALLOT_COUNTS),
        ("stream_turf_visits", "door_knocks", field.VISITS),
    ],
)
def test_stream_resumes_after_failure(
    spark, folders, tmp_path, monkeypatch, name, feed, table
):
    """Rows arrive out of order, with duplicates spread across batches."""
    job = getattr(live, name)
    sql = getattr(live_sql, name.upper())
    source = IncrementalFeed(
        folders["odd"], tmp_path, feed, order="hash(row_number() OVER ())"
    )
    source.deliver(0.5)
    job(spark, source.data_dir, source.output)
    source.deliver()
    fail_after_next_write(monkeypatch, f"{source.output}/{table}")
    with pytest.raises(Exception, match="power cut"):
        job(spark, source.data_dir, source.output)
    assert_same_rows(
        rows(job(spark, source.data_dir, source.output)), sql_rows(folders["odd"], sql)
    )


@pytest.mark.parametrize(
    ("name", "feed"),
    [
        ("stream_nearest_doors", "list_requests"),
        ("stream_turf_progress", "door_knocks"),
    ],
)
def test_stream_starts_with_empty_source_directory(
    configure, folders, tmp_path, name, feed
):
    spark = configure({})
    job = getattr(live, name)
    source = IncrementalFeed(folders["odd"], tmp_path, feed)
    Path(source.data_dir, f"{feed}.parquet").mkdir()
    assert rows(job(spark, source.data_dir, source.output)) == []
    source.deliver()
    expected = sql_rows(folders["odd"], getattr(live_sql, name.upper()))
    assert_same_rows(rows(job(spark, source.data_dir, source.output)), expected)
    assert (
        "RocksDB"
        in next(Path(source.output).glob("*_checkpoint/offsets/0")).read_text()
    )


def test_single_file_is_replayed_once_in_multiple_batches(spark, folders, tmp_path):
    path = shutil.copyfile(
        f"{folders['tiny']}/door_knocks.parquet", tmp_path / "knocks.parquet"
    )
    store = TableStore(spark, str(tmp_path / "output"))
    batches = []
    for _ in range(2):
        feed = read_feed(store, str(path), "door_knocks")
        run_available_now(
            for_each_batch(
                feed, store, "copy", lambda batch, _: batches.append(rows(batch))
            )
        )
    assert len(batches) == 3 and all(batches)
    assert_same_rows(chain(*batches), sql_rows(folders["tiny"], "FROM door_knocks"))

    shutil.copyfile(f"{folders['sample']}/door_knocks.parquet", path)
    with pytest.raises(ValueError, match="changed since it was replayed"):
        read_feed(store, str(path), "door_knocks")


def test_merge_handles_out_of_order_changes_and_is_idempotent(spark, folders, tmp_path):
    source = IncrementalFeed(
        folders["odd"], tmp_path, "target_changes", order="changed_at DESC"
    )
    for fraction in (0.5, 1, 1):
        source.deliver(fraction)
        merged = rows(
            maintenance.merge_target_changes(spark, source.data_dir, source.output)
        )
    assert_same_rows(
        merged, sql_rows(folders["odd"], maintenance_sql.MERGE_TARGET_CHANGES)
    )
    ignored = rows(TableStore(spark, source.output).read(maintenance.IGNORED_CHANGES))
    expected_reasons = {
        ("add", "no_new_row"),
        ("ADD", "unknown_type"),
        ("review", "unknown_type"),
    }
    assert group_records(ignored, "change_type", "reason").keys() == expected_reasons
    assert len(group_records(ignored, "change_id")) == len(ignored)


def test_rewrites_only_changed_geos_and_removes_empty_geos(spark, folders, tmp_path):
    source = IncrementalFeed(folders["odd"], tmp_path, "target_changes")
    removals_sql = """SELECT DISTINCT id AS change_id, id, 'remove' AS change_type,
               now() AS changed_at, now() AS received_at
               FROM targets WHERE county = 'Dateline' OR county IS NULL AND id % 2 = 0"""
    write_table(
        source.data_dir, "target_changes", sql_rows(folders["odd"], removals_sql)
    )
    for _ in range(2):
        lists = rows(
            maintenance.returf_changed_geos(spark, source.data_dir, source.output)
        )
        assert_same_rows(
            lists, sql_rows(source.data_dir, maintenance_sql.RETURF_CHANGED_GEOS)
        )
    assert "Dateline" not in group_records(lists, "geo")
    assert {row["geo"] for row in lists if row["rewritten"]} == {None}
    assert TableStore(spark, source.output).version(targets.LIVE_LISTS) == 2


def test_single_geo_batch_reads_only_matching_buckets(spark, folders, tmp_path):
    scanned_buckets = []

    class RecordingTableStore(TableStore):
        def read(self, name, around=None):
            df = super().read(name, around)
            scanned_buckets.extend(
                (name, Path(file).parent.name) for file in df.inputFiles()
            )
            return df

    lists = targets.LiveLists(
        RecordingTableStore(spark, str(tmp_path / "output")), buckets=16
    )
    lists.start(read_keyed_targets(spark, folders["odd"]))
    assert len(set(scanned_buckets)) > 20
    removed_id = lists.lists().filter("geo = 'Dateline'").first()["id"]
    removal = {
        "change_id": 1,
        "id": removed_id,
        "change_type": "remove",
        "changed_at": datetime.now(),
    }
    scanned_buckets.clear()
    lists.apply(create_dataframe(spark, SCHEMAS["target_changes"], [removal]))
    buckets_read = Counter(name for name, _ in set(scanned_buckets))
    assert buckets_read[targets.LIVE_LISTS] == buckets_read[targets.LIVE_TARGETS] == 1
    assert group_records(rows(lists.lists().filter("rewritten")), "geo").keys() == {
        "Dateline"
    }


def test_geo_is_recomputed_only_in_runs_that_change_it(spark):
    intervals = [
        (1, ("quiet",), 0, 9),
        (2, ("busy",), 0, 9),
        (3, ("busy",), 0, 3),
        (3, (None,), 4, 9),
    ]
    df = create_dataframe(
        spark, "id long, point struct<geo: string>, since int, until int", intervals
    )
    actual = [
        (row["id"], row["run"], row["to_run"]) for row in rows(changed_universes(df))
    ]
    assert sorted(actual) == [(1, 0, 9), (2, 0, 3), (2, 4, 9), (3, 0, 3), (3, 4, 9)]


def test_assignment_history_is_built_incrementally(spark, folders, tmp_path):
    source = IncrementalFeed(
        folders["odd"], tmp_path, "target_changes", order="received_at"
    )
    for fraction in (0.3, 1, 1):
        source.deliver(fraction)
        history = rows(
            maintenance.turf_assignment_history(
                spark, source.data_dir, source.output, 2
            )
        )
    assert_same_rows(
        history, sql_rows(folders["odd"], maintenance_sql.TURF_ASSIGNMENT_HISTORY)
    )


def test_retired_labels_are_not_reused(spark, folders, tmp_path):
    source = IncrementalFeed(
        folders["sample"], tmp_path, "target_changes", order="received_at"
    )
    assert Path(source.data_dir).stat().st_mode & stat.S_IWUSR
    snapshots = []
    for fraction in (0.5, 1):
        source.deliver(fraction)
        active_labels = rows(
            maintenance.stable_list_numbers(spark, source.data_dir, source.output)
        )
        registry = rows(
            TableStore(spark, source.output).read(maintenance.LABEL_REGISTER)
        )
        assert len(group_records(registry, "geo", "list_label")) == len(registry)
        snapshots.append({(row["geo"], row["list_label"]): row for row in registry})
    before, after = snapshots
    assert any(row["retired"] for row in before.values())
    for label, row in before.items():
        if not after[label]["retired"]:
            assert not row["retired"] and after[label]["inherited_from"] == row["turf"]
    full_load_rows = sql_rows(folders["sample"], maintenance_sql.STABLE_LIST_NUMBERS)
    keys = ("geo", "turf", "n")
    assert (
        group_records(active_labels, *keys).keys()
        == group_records(full_load_rows, *keys).keys()
    )
    rerun_df = maintenance.stable_list_numbers(spark, source.data_dir, source.output)
    assert_same_rows(rows(rerun_df), active_labels)


def test_rerunning_one_program_preserves_other_programs(spark, folders, tmp_path):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    copy_tables(folders["odd"], data_dir, without="programs")
    write_table(data_dir, "programs", [("swaps", "county", 30, 9, 14, 20, 5, 5, 40)])
    before = rows(outreach.cut_turfs_per_program(spark, folders["odd"], output_dir))
    rejected = rows(TableStore(spark, output_dir).read(outreach.REFUSED_PROGRAMS))
    assert len(rejected) == 6 and len(group_records(rejected, "refusal")) == 5

    after = rows(
        outreach.cut_turfs_per_program(spark, data_dir, output_dir, only=["swaps"])
    )
    unchanged = [row for row in before if row["program_name"] != "swaps"]
    assert_same_rows(
        after, unchanged + sql_rows(data_dir, outreach_sql.CUT_TURFS_PER_PROGRAM)
    )


def test_form_file_ingestion_is_idempotent(spark, folders, tmp_path):
    source = IncrementalFeed(folders["odd"], tmp_path, "form_lines", order="file_name")
    for fraction in (0.5, 1, 1):
        source.deliver(fraction)
        report = rows(intake.ingest_form_files(spark, source.data_dir, source.output))
    assert_same_rows(report, sql_rows(folders["odd"], intake_sql.INGEST_FORM_FILES))
    rejected = rows(TableStore(spark, source.output).read(loading.REJECTED_LINES))
    reasons = {row["line_text"]: row["verdict"] for row in rejected}
    assert reasons[""] == reasons['A,"x"y,,,,,,'] == "bad_shape"
    assert (reasons[",,,,,,,"], reasons["I,,,,,1e3,1,"]) == ("no_ref", "bad_number")


def test_quadkey_refresh_is_idempotent(spark, folders, tmp_path):
    first = rows(intake.refresh_person_quadkeys(spark, folders["odd"], str(tmp_path)))
    second = rows(intake.refresh_person_quadkeys(spark, folders["odd"], str(tmp_path)))
    assert group_records(first, "action").keys() == {
        "missing",
        "inserted",
        "replaced",
        "kept",
    }
    assert group_records(second, "action").keys() == {"missing", "kept"}
    expected = [
        {"id": row["id"], "quadkey": row["quadkey"]} for row in first if row["quadkey"]
    ]
    assert_same_rows(
        rows(TableStore(spark, str(tmp_path)).read(intake.KEY_TABLE)), expected
    )


def test_map_export_overwrites_previous_export(spark, folders, tmp_path):
    reporting.export_turf_map(spark, folders["tiny"], str(tmp_path))
    hulls = rows(reporting.export_turf_map(spark, folders["odd"], str(tmp_path)))
    part_files = Path(TableStore(spark, str(tmp_path)).data_folder("turf_map")).glob(
        "part-*"
    )
    lines = [
        line
        for part_file in part_files
        for line in part_file.read_text("utf-8").splitlines()
    ]
    assert sorted(lines) == sorted(row["feature"] for row in hulls)
    assert {json.loads(line)["type"] for line in lines} == {"Feature"}
