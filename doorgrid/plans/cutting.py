"""Jobs for the standard turf cut: its three persisted stages and their individual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorgrid.columns import (
    CUT_COLUMNS,
    FINAL_TURF,
    FINAL_COUNT,
    FINAL_LIST,
    INITIAL_TURF,
    INITIAL_COUNT,
    INITIAL_LIST,
    LAT,
    LON,
)
from doorgrid.operators import density, lists
from doorgrid.plans import staged
from doorgrid.plans.inputs import read_initial_turfs, read_points, standard_cut
from doorgrid.plans.staged import CutInputs, GeocodedInputs
from doorgrid.rules import TurfRules
from doorgrid.sources.scratch import materialize
from doorgrid.sources.store import TableStore
from doorgrid.sources.tables import table_path

# Split thresholds per child zoom, chosen so that urban tiles split more readily than rural ones.
GRADED_RULES = TurfRules(split_at={10: 80, 11: 50, 12: 30, 13: 20, 14: 10})

CENTROID_RULES = TurfRules(repair="centroid", barriers=("county",))

_BOTH_LISTS = ("size", INITIAL_TURF, INITIAL_LIST, FINAL_TURF, FINAL_COUNT, FINAL_LIST)
_AS_INITIAL = (f"n AS {INITIAL_COUNT}", f"list_label AS {INITIAL_LIST}")


def cut_turfs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cut the universe into turfs, dissolve undersized ones and assign numbered lists."""
    return staged.run_stages(TableStore(spark, output), CutInputs.in_folder(data_dir))


def cut_geocoded_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cut all targets and all volunteers separately, computing quadkeys from their coordinates."""
    root_store = TableStore(spark, output)

    def cut_table(source: str, **columns: str) -> DataFrame:
        inputs = GeocodedInputs(table_path(data_dir, source), **columns)
        last_stage = staged.run_stages(
            TableStore(spark, root_store.path(source)), inputs
        )
        quadkey_expr = "max_zoom_level_quadkey AS quadkey"
        return last_stage.selectExpr(
            f"'{source}' AS source", "id", "geo", quadkey_expr, *_BOTH_LISTS
        )

    home_columns = {"latitude": "home_latitude", "longitude": "home_longitude"}
    return cut_table("targets").union(
        cut_table("volunteers", id_column="volunteer_id", **home_columns)
    )


def cut_turfs_by_centroid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cut by district, reassigning small turfs' members by nearest centroid in their county."""
    inputs = CutInputs.in_folder(data_dir, geo="house_district")
    last_stage = staged.run_stages(TableStore(spark, output), inputs, CENTROID_RULES)
    return last_stage.select("id", "geo", "county", *_BOTH_LISTS)


def cut_turfs_zoom_thresholds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cut lists with per-zoom density thresholds, which can produce nested turfs."""
    store = TableStore(spark, output)
    inputs = CutInputs.in_folder(data_dir)
    return staged.run_stages(store, inputs, GRADED_RULES).select(
        "id", "geo", *_BOTH_LISTS
    )


def assign_turfs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run stage one: persist each eligible target with a tile sized by local density."""
    return staged.run_first_stage(
        TableStore(spark, output), CutInputs.in_folder(data_dir)
    )


def turf_alternatives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run stage two: persist each target's turf before and after dissolving undersized turfs."""
    return _run_through_second_stage(TableStore(spark, output), data_dir)


def ship_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run stage three: persist each target with the size and label of its final turf."""
    store = TableStore(spark, output)
    if not store.exists(staged.SECOND_STAGE):
        _run_through_second_stage(store, data_dir)
    return staged.run_third_stage(store)


def _run_through_second_stage(store: TableStore, data_dir: str) -> DataFrame:
    if not store.exists(staged.FIRST_STAGE):
        staged.run_first_stage(store, CutInputs.in_folder(data_dir))
    return staged.run_second_stage(store)


def cut_turfs_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate recovery from a run interrupted while overwriting an earlier run's tables.

    A complete run with a higher split threshold is followed by one with the default settings that
    stops after its first stage; the earlier lists remain readable. The restart reuses that stage
    and rebuilds the other two, whose metadata shows that they came from the earlier run.

    If the output already contains a stage, the simulation is skipped and it is only updated.
    """
    store = TableStore(spark, output)
    inputs = CutInputs.in_folder(data_dir)
    if not any(map(store.exists, staged.STAGES)):
        staged.run_stages(store, inputs, TurfRules(split_at=40))
        staged.run_first_stage(store, inputs)
    return staged.run_stages(store, inputs).select("id", "geo", *CUT_COLUMNS)


def tile_child_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the targets in every occupied child of every parent tile."""
    return density.tile_child_counts(read_points(spark, data_dir))


def max_child_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per target and zoom, the densest child tile's count, which determines splitting."""
    return density.max_child_density(materialize(read_points(spark, data_dir)))


def select_zoom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each target's zoom level using per-zoom split thresholds."""
    assigned = density.assign_turfs(
        materialize(read_points(spark, data_dir)), GRADED_RULES
    )
    return assigned.selectExpr("id", "geo", "size", f"{INITIAL_TURF} AS turf")


def turf_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members of each initial turf."""
    return read_initial_turfs(spark, data_dir).withColumnRenamed("n", INITIAL_COUNT)


def turf_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's coordinates with its initial turf and that turf's size."""
    assigned = density.assign_turfs(materialize(read_points(spark, data_dir)))
    return assigned.selectExpr(
        "id", LAT, LON, "geo", f"{INITIAL_TURF} AS turf", INITIAL_COUNT
    )


def number_turfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the initial turfs of each geo, largest first."""
    numbered = lists.number_turfs(materialize(read_initial_turfs(spark, data_dir)))
    return numbered.selectExpr("geo", "turf", *_AS_INITIAL)


def renumber_turfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final turfs with their size and label before and after reassignment."""
    cut = standard_cut(spark, data_dir)
    numbered = lists.number_turfs(lists.turf_sizes(cut.assigned))
    initial_turfs = numbered.selectExpr("geo", "turf", *_AS_INITIAL)
    final_columns = [
        "geo",
        f"turf AS {FINAL_TURF}",
        f"n AS {FINAL_COUNT}",
        f"list_label AS {FINAL_LIST}",
    ]
    return cut.turfs.join(initial_turfs, ["geo", "turf"]).selectExpr(
        *final_columns, INITIAL_COUNT, INITIAL_LIST
    )
