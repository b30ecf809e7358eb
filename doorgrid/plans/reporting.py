"""Jobs that report on final lists and export them for organizers and mapping tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorgrid.columns import FINAL_TURF, INITIAL_TURF
from doorgrid.operators import contacts, reach, reports, shapes
from doorgrid.plans.inputs import read_points, standard_cut
from doorgrid.rules import DEFAULT_RULES
from doorgrid.sources import exports
from doorgrid.sources.scratch import materialize, scratch_scope
from doorgrid.sources.store import TableStore
from doorgrid.sources.tables import read_table

SPOT_CHECKS_PER_LIST = 3

_TURF_SCHEMES = {"initial": INITIAL_TURF, "final": FINAL_TURF}
_BAND = (DEFAULT_RULES.target_min, DEFAULT_RULES.target_max)


def unassigned_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every target in the universe that is not assigned to a list, with the reason."""
    return reports.find_unassigned_targets(standard_cut(spark, data_dir).reassigned)


def turf_size_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each initial turf, final turf and zip area as too small, within range or too big."""
    targets = standard_cut(spark, data_dir, "zip").reassigned
    sizes = reports.group_sizes(targets, {**_TURF_SCHEMES, "zip": "zip"})
    return reports.audit_sizes(sizes, *_BAND)


def fixed_geography_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare group size distributions across zips, precincts, districts and turfs."""
    geo_schemes = {column: column for column in ("zip", "precinct", "house_district")}
    targets = standard_cut(spark, data_dir, *geo_schemes).reassigned
    return reports.compare_schemes(
        reports.group_sizes(targets, {**_TURF_SCHEMES, **geo_schemes}), *_BAND
    )


def turf_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report door-knock counts and remaining targets for each list."""
    cut = standard_cut(spark, data_dir)
    knocks = read_table(spark, data_dir, "door_knocks")
    return contacts.turf_progress(cut.members, cut.turfs, knocks)


def turf_compactness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each final turf's diameter and largest gap to identify unwalkable lists."""
    return shapes.turf_compactness(standard_cut(spark, data_dir).members)


def turf_audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Randomly sample three members per list for spot checks."""
    return reports.sample_members(
        standard_cut(spark, data_dir).members, SPOT_CHECKS_PER_LIST, seed
    )


def approx_tile_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store weekly sketches per tile and use them to estimate distinct people canvassed."""
    knocks = read_table(spark, data_dir, "door_knocks")
    sketches = reach.build_weekly_sketches(knocks, read_points(spark, data_dir))
    stored_sketches = TableStore(spark, output).replace(
        "weekly_tile_sketches", sketches
    )
    return reach.estimate_tile_reach(
        stored_sketches, DEFAULT_RULES.min_zoom, DEFAULT_RULES.max_zoom
    )


@scratch_scope()
def export_walk_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the lists as CSV partitioned by geo, then read back and return the exported rows."""
    store = TableStore(spark, output)
    cut = standard_cut(spark, data_dir, "name", "address", "city", "zip")
    exports.write_walk_lists(cut.lists, store)
    return exports.read_walk_lists(store)


def export_turf_map(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the outline of every final turf as GeoJSON, one feature per line."""
    cut = standard_cut(spark, data_dir)
    outlines = materialize(shapes.turf_outlines(cut.members, cut.turfs))
    exports.write_features(outlines, TableStore(spark, output))
    return outlines
