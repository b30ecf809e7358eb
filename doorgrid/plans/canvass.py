"""Canvassing jobs: launch sites, door lists and volunteer turf assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorgrid.columns import FINAL_TURF
from doorgrid.operators import launch
from doorgrid.operators.density import initial_turfs
from doorgrid.operators.lists import turf_sizes
from doorgrid.operators.spacing import select_spaced_sites
from doorgrid.plans.inputs import (
    read_initial_turfs,
    read_points,
    read_unkeyed_universe,
    standard_cut,
)
from doorgrid.sources.scratch import materialize, scratch_scope
from doorgrid.sources.store import TableStore
from doorgrid.sources.tables import read_table

SITE_SPACING_M = 3000


def _load_sites_and_doors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate sites, one per initial turf, and their materialized source universe."""
    universe = materialize(read_points(spark, data_dir))
    return launch.candidate_sites(initial_turfs(universe)), universe


def _site_report(top_sites: DataFrame) -> DataFrame:
    centre_columns = ["lat AS center_latitude", "lon AS center_longitude"]
    return top_sites.selectExpr(
        "geo", "turf", "n", "density", "site_rank AS rank", *centre_columns
    )


def rank_launch_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centres of each geo's ten densest turfs as launch sites."""
    sites = launch.candidate_sites(read_initial_turfs(spark, data_dir))
    return _site_report(launch.top_sites(sites))


@scratch_scope()
def launch_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ranked launch sites and the 40 doors nearest to each."""
    store = TableStore(spark, output)
    sites, universe = _load_sites_and_doors(spark, data_dir)
    top_sites = materialize(launch.top_sites(sites))
    store.replace("launch_sites", _site_report(top_sites))
    return store.replace("launch_lists", launch.site_lists(top_sites, universe))


def disjoint_launch_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 40 nearby doors to each ranked launch site, with each door on at most one list."""
    sites, universe = _load_sites_and_doors(spark, data_dir)
    return launch.disjoint_site_lists(launch.top_sites(sites), universe)


def launch_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the targets per geo that the launch lists cover, cover more than once or miss."""
    sites, universe = _load_sites_and_doors(spark, data_dir)
    return launch.list_coverage(
        launch.site_lists(launch.top_sites(sites), universe), universe
    )


def launch_site_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the doors within walking and driving distance of each candidate launch site."""
    sites, universe = _load_sites_and_doors(spark, data_dir)
    return launch.count_targets_near_sites(materialize(sites), universe)


def spaced_launch_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select dense launch sites at least three kilometres apart."""
    sites = materialize(launch.candidate_sites(read_initial_turfs(spark, data_dir)))
    return select_spaced_sites(sites, SITE_SPACING_M)


def volunteer_launch_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three ranked launch sites nearest to each volunteer's home."""
    sites = launch.top_sites(
        launch.candidate_sites(read_initial_turfs(spark, data_dir))
    )
    return launch.closest_sites(read_table(spark, data_dir, "volunteers"), sites)


def nearest_doors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 40 doors nearest to each list request's location, within its county."""
    index = launch.door_index(read_unkeyed_universe(spark, data_dir))
    return launch.requested_doors(read_table(spark, data_dir, "list_requests"), index)


def nearest_unknocked_doors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each list request's 40 nearest doors with no knock received before the request."""
    knocks = read_table(spark, data_dir, "door_knocks")
    index = launch.unknocked_door_index(read_unkeyed_universe(spark, data_dir), knocks)
    return launch.requested_doors(read_table(spark, data_dir, "list_requests"), index)


@scratch_scope()
def distribute_turfs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign final turfs to nearby volunteers, up to their capacity, and write the assignments."""
    turfs = materialize(
        turf_sizes(standard_cut(spark, data_dir).reassigned, FINAL_TURF)
    )
    assignments = launch.assign_turfs_to_volunteers(
        turfs, read_table(spark, data_dir, "volunteers")
    )
    return TableStore(spark, output).replace("turf_assignments", assignments)
