"""Tests for how many rows jobs shuffle and store when Spark treats their tables as large."""

import re
import uuid

from doorgrid import Cut, TableStore, TurfRules
from doorgrid.columns import FINAL_TURF, INITIAL_TURF, INITIAL_COUNT, LAT, LON
from doorgrid.functions.tiles import quadkey
from doorgrid.models import clustering
from doorgrid.operators import density, lineage, lookup, reassign, shapes
from doorgrid.plans import loading, staged
from doorgrid.sources.scratch import materialize
from doorgrid.streaming.targets import LiveLists
from tests.support import assert_same_rows, rows

NUM_TARGETS = 20_000


def generate_universe(spark):
    """Generate synthetic targets distributed uniformly over about 600 tiles at zoom 14."""
    offset_sql = "pmod(xxhash64(id, {}), 1000000) / 2e6"
    targets_df = spark.range(NUM_TARGETS, numPartitions=2).selectExpr(
        "id",
        "'A' AS geo",
        f"40 + {offset_sql.format(1)} AS {LAT}",
        f"{offset_sql.format(2)} AS {LON}",
    )
    return materialize(targets_df.withColumn("quadkey", quadkey(LAT, LON, 14)))


def generate_universe_with_turfs(spark):
    """Generate synthetic targets with each tile as an initial turf within the target size range."""
    return generate_universe(spark).selectExpr(
        "*", f"quadkey AS {INITIAL_TURF}", f"30L AS {INITIAL_COUNT}"
    )


def shuffled_rows_per_target(spark, build_df):
    """Return the shuffle records written per target while building and evaluating a DataFrame."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        build_df().write.format("noop").mode("overwrite").save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        s
        for j in tracker.getJobIdsForGroup(job_group)
        for s in tracker.getJobInfo(j).stageIds
    }
    tracked_stages = [stage for stage in stage_ids if tracker.getStageInfo(stage)]
    assert tracked_stages
    return (
        sum(
            status_store.lastStageAttempt(stage).shuffleWriteRecords()
            for stage in tracked_stages
        )
        / NUM_TARGETS
    )


def test_cluster_assignment_shuffles_each_target_once(cluster_like):
    assigned_df = generate_universe_with_turfs(cluster_like)
    centres_df = assigned_df.filter("id < 600").select("geo", "id", LAT, LON)
    centres_df = centres_df.toDF(*clustering.CENTRE_COLUMNS)
    shuffle_ratio = shuffled_rows_per_target(
        cluster_like, lambda: clustering.assign_clusters(assigned_df, centres_df)
    )
    assert 1 <= shuffle_ratio < 1.2


def test_cut_with_many_reassignments_shuffles_each_target_about_twice(cluster_like):
    universe_df = generate_universe(cluster_like).selectExpr(
        "*", "'petition' AS program", "25 AS small_below"
    )
    rules = TurfRules(cut_by=("program",), per_row=("small_below",), bulk_search=True)
    assert (
        shuffled_rows_per_target(cluster_like, lambda: Cut(universe_df, rules).lists)
        < 3
    )


def test_skew_aware_join_preserves_rows_when_lookup_exceeds_broadcast_limit(
    spark, monkeypatch
):
    targets_df = spark.range(400).selectExpr("id", "nullif(floor(sqrt(id)), 3) AS tile")
    tile_counts_df = materialize(targets_df.filter("tile != 5").groupBy("tile").count())
    with monkeypatch.context() as patch:
        patch.setattr(lookup, "BROADCAST_ENTRIES", 6)
        joined_df = lookup.skew_aware_join(
            targets_df, tile_counts_df, ["tile"], "count"
        )
    assert "Union" in joined_df._jdf.queryExecution().analyzed().toString()
    assert_same_rows(
        rows(joined_df), rows(targets_df.join(tile_counts_df, "tile", "left"))
    )


def test_nearest_neighbor_search_shuffles_each_side_once(cluster_like):
    assigned_df = generate_universe_with_turfs(cluster_like)
    shuffle_ratio = shuffled_rows_per_target(
        cluster_like, lambda: reassign.nearest_eligible_neighbor(assigned_df)
    )
    assert shuffle_ratio < 2.1


def test_history_shuffles_intervals_instead_of_individual_runs(cluster_like):
    """Every target stays in the same turf for 40 runs, except that id 0 is missing from run 35."""
    snapshots_df = generate_universe(cluster_like).selectExpr(
        "*", "explode(sequence(0, 39)) AS run"
    )
    snapshots_df = snapshots_df.filter("id > 0 OR run != 35")
    assignments_df = snapshots_df.selectExpr(
        "id", "run", "run AS to_run", "geo", f"quadkey AS {FINAL_TURF}"
    )
    history_df = lineage.extend_history(None, assignments_df, 0, 39)
    assert shuffled_rows_per_target(cluster_like, lambda: history_df) < 5
    intervals = history_df.filter("id < 2").select("id", "from_run", "to_run").collect()
    assert sorted(map(tuple, intervals)) == [(0, 0, 34), (0, 36, None), (1, 0, None)]


def test_threshold_change_retiles_stored_universe_without_shuffling_targets(
    cluster_like, tmp_path
):
    generate_universe(cluster_like).write.parquet(str(tmp_path / "people"))
    inputs = staged.GeocodedInputs(str(tmp_path / "people"), geo="geo")
    store, fresh_store = (
        TableStore(cluster_like, str(tmp_path / name)) for name in ("used", "fresh")
    )
    staged.run_first_stage(store, inputs, TurfRules(split_at=400))
    assert (
        shuffled_rows_per_target(
            cluster_like, lambda: staged.run_first_stage(store, inputs)
        )
        < 0.5
    )
    expected_df = staged.run_first_stage(fresh_store, inputs)
    assert sorted(store.read(staged.FIRST_STAGE).collect()) == sorted(
        expected_df.collect()
    )


def test_turf_compactness_shuffles_each_side_of_both_searches_once(cluster_like):
    members_df = generate_universe(cluster_like).withColumnRenamed("quadkey", "turf")
    assert (
        shuffled_rows_per_target(
            cluster_like, lambda: shapes.turf_compactness(members_df)
        )
        < 6
    )


def test_capped_turfs_scales_partitions_with_input_and_sorts_each_once(spark):
    def get_physical_plan(num_addresses):
        quadkey_sql = "lpad(conv(id, 10, 4), 23, '0') AS quadkey"
        points_df = spark.range(num_addresses).selectExpr(
            "id", "string(id % 7) AS geo", quadkey_sql
        )
        return (
            density.capped_turfs(points_df, 6)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    def get_min_partitions(num_addresses):
        return min(
            map(
                int,
                re.findall(r"(\d+)\), REPARTITION", get_physical_plan(num_addresses)),
            )
        )

    assert get_min_partitions(10**9) >= 10 * get_min_partitions(10**8)
    assert len(re.findall(r"Sort \[.*_tile_", get_physical_plan(10**8))) == 2


def test_recutting_live_lists_shuffles_each_target_less_than_twice(
    cluster_like, tmp_path
):
    live_lists = LiveLists(TableStore(cluster_like, str(tmp_path)))
    universe_df = generate_universe(cluster_like)
    assert (
        shuffled_rows_per_target(
            cluster_like, lambda: live_lists._cut(universe_df, rewritten=True)
        )
        < 2
    )


def test_rare_conflicts_are_quarantined_without_shuffling_targets(
    cluster_like, tmp_path
):
    store = TableStore(cluster_like, str(tmp_path))
    targets_df = generate_universe(cluster_like)
    flagged_df = targets_df.selectExpr("*", "id < 3 AS conflicting")
    shuffle_ratio = shuffled_rows_per_target(
        cluster_like,
        lambda: loading.quarantine_conflicts(store, targets_df, flagged_df),
    )
    assert shuffle_ratio < 0.1
    assert sorted(
        row["id"] for row in rows(store.read(loading.CONFLICTING_TARGETS))
    ) == [0, 1, 2]
