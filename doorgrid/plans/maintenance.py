"""Jobs that re-turf after targets are added or removed, and track the resulting changes."""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorgrid.columns import CUT_COLUMNS, FINAL_TURF, FINAL_COUNT, FINAL_LIST, LAT, LON
from doorgrid.functions.calendar import utc_week
from doorgrid.operators import changes, lineage
from doorgrid.operators.cut import Cut
from doorgrid.operators.lists import turf_sizes
from doorgrid.plans.inputs import read_keyed_targets
from doorgrid.plans.staged import CutInputs, run_stages
from doorgrid.rules import TurfRules
from doorgrid.sources.scratch import materialize, scratch_scope
from doorgrid.sources.store import TableStore
from doorgrid.sources.tables import files_signature, read_table, table_path
from doorgrid.streaming.targets import LiveLists

MERGED_TARGETS = "merged_targets"
IGNORED_CHANGES = "ignored_changes"
LABEL_REGISTER = "label_register"
TURF_HISTORY = "turf_history"

BY_RUN = TurfRules(cut_by=("run",), bulk_search=True)


def merge_target_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the change feed into the stored targets, writing only changed rows."""
    store = TableStore(spark, output)
    feed = read_table(spark, data_dir, "target_changes")
    if not store.exists(MERGED_TARGETS):
        store.replace(
            MERGED_TARGETS,
            changes.with_baseline_version(read_keyed_targets(spark, data_dir)),
        )
    store.replace(IGNORED_CHANGES, changes.ignored_changes(feed))
    updates = changes.newer_changes(
        store.read(MERGED_TARGETS), changes.latest_changes(feed)
    )
    store.upsert(MERGED_TARGETS, updates, ["id"])
    person_columns = [
        "id",
        "first_name",
        "last_name",
        "county",
        "zip",
        "address",
        LAT,
        LON,
    ]
    status_columns = [
        "registration_status",
        "support_score",
        "quadkey",
        "last_change_id",
    ]
    return (
        store.read(MERGED_TARGETS)
        .filter("NOT removed")
        .select(*person_columns, *status_columns)
    )


def returf(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Apply the change feed and rerun all three stages so that turfs reflect the new density."""
    inputs = CutInputs.in_folder(
        data_dir, changes=table_path(data_dir, "target_changes")
    )
    return run_stages(TableStore(spark, output), inputs).select(
        "id", "geo", *CUT_COLUMNS
    )


def returf_changed_geos(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update stored lists, recutting and rewriting only the geos that changed."""
    live_lists = LiveLists(TableStore(spark, output))
    live_lists.start(read_keyed_targets(spark, data_dir))
    live_lists.apply(read_table(spark, data_dir, "target_changes"))
    return live_lists.lists().select(
        "id", "geo", FINAL_TURF, FINAL_COUNT, FINAL_LIST, "rewritten"
    )


def _cut_before_and_after(
    spark: SparkSession, data_dir: str, first_run: int = 0
) -> Cut:
    """Cut two universes in one pass: run 0 without the change feed and run 1 with it."""
    targets = read_keyed_targets(spark, data_dir)
    feed = read_table(spark, data_dir, "target_changes").withColumn("run", F.lit(1))
    spans = changes.build_validity_spans(targets, feed, first_run, last_run=1)
    return Cut(changes.universes_by_run(spans), BY_RUN)


def returf_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the targets that a re-turf adds, removes, moves or relabels."""
    return lineage.list_differences(_cut_before_and_after(spark, data_dir).lists)


def turf_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map old turfs to new turfs, showing which ones a re-turf keeps, splits or merges."""
    cut = _cut_before_and_after(spark, data_dir)
    sizes = turf_sizes(cut.reassigned, FINAL_TURF, BY_RUN)
    return lineage.turf_lineage(lineage.turf_overlaps(cut.members), sizes)


@scratch_scope()
def stable_list_numbers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep list numbers stable across re-turfs using a persisted label register.

    The register is initialized from the baseline cut. Each update compares the last stored turfs
    with those after the full change feed, and retires labels that no new turf inherits.
    """
    store = TableStore(spark, output)
    signature = _input_signature(
        spark, data_dir, "targets", "person_quadkeys", "target_changes"
    )
    if store.stamp(LABEL_REGISTER) != signature:
        register_exists = store.exists(LABEL_REGISTER)
        cut = _cut_before_and_after(
            spark, data_dir, first_run=1 if register_exists else 0
        )
        members = cut.members.select("run", "id", "geo", "turf")
        if not register_exists:
            register = lineage.init_register(cut.turfs.filter("run = 0"))
            _store_register(store, register, members.filter("run = 0"), None)
        old_members = store.read(_members_table_name(store.version(LABEL_REGISTER)))
        old_members = old_members.withColumn("run", F.lit(0))
        overlaps = lineage.turf_overlaps(
            old_members.unionByName(members.filter("run = 1"))
        )
        new_turfs = cut.turfs.filter("run = 1")
        register = lineage.inherit_labels(
            store.read(LABEL_REGISTER), new_turfs, overlaps
        )
        _store_register(store, register, members.filter("run = 1"), signature)
    active_labels = store.read(LABEL_REGISTER).filter("NOT retired")
    return active_labels.select("geo", "turf", "n", "list_label", "inherited_from")


def _members_table_name(version: int) -> str:
    """Return the members table name for a register version.

    Versions alternate between two tables so an interrupted update cannot corrupt the current one.
    """
    return f"{LABEL_REGISTER}_members_{version % 2}"


def _store_register(
    store: TableStore, register: DataFrame, members: DataFrame, stamp: str | None
) -> None:
    store.replace(
        _members_table_name(store.version(LABEL_REGISTER) + 1), members.drop("run")
    )
    store.replace(LABEL_REGISTER, register, stamp)


def turf_assignment_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    runs_per_pass: int = 16,
) -> DataFrame:
    """Maintain an SCD Type 2 history of each target's turf across weekly re-turfs.

    Run 0 is the baseline; run k includes changes received through the k-th week that has any. Each
    call computes the missing runs and recomputes the last stored run, whose week may have been
    incomplete. Runs are processed in batches of up to ``runs_per_pass``, and each geo is recut only
    for the weeks in which it changed.
    """
    store = TableStore(spark, output)
    targets = read_keyed_targets(spark, data_dir)
    feed = read_table(spark, data_dir, "target_changes")
    feed = feed.withColumn("week", F.unix_date(utc_week("received_at")))
    weeks = feed.agg(F.expr("sort_array(collect_set(week))")).first()[0]
    feed = feed.withColumn(
        "run", F.array_position(F.lit(weeks), F.col("week")).cast("int")
    )

    week_pairs = zip(store.stamp(TURF_HISTORY) or [], weeks)
    resume_at = len(list(takewhile(lambda pair: pair[0] == pair[1], week_pairs)))
    for first_run in range(resume_at, len(weeks) + 1, runs_per_pass):
        last_run = min(first_run + runs_per_pass - 1, len(weeks))
        with scratch_scope():
            spans = changes.build_validity_spans(targets, feed, first_run, last_run)
            spans = materialize(changes.sort_by_tile(spans))
            assignments = Cut(changes.changed_universes(spans), BY_RUN).reassigned
            history = store.read(TURF_HISTORY) if first_run else None
            history = lineage.extend_history(history, assignments, first_run, last_run)
            store.replace(TURF_HISTORY, history, stamp=weeks[:last_run])
    return store.read(TURF_HISTORY)


def _input_signature(spark: SparkSession, data_dir: str, *tables: str) -> str:
    return files_signature(spark, [table_path(data_dir, table) for table in tables])
