"""Jobs that repair undersized, oversized or geographically dispersed turfs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorgrid.columns import CUT_COLUMNS, FINAL_TURF, INITIAL_TURF
from doorgrid.models import clustering
from doorgrid.operators import reassign, regroup
from doorgrid.operators.balance import balance_turfs
from doorgrid.operators.cut import Cut
from doorgrid.operators.density import assign_turfs
from doorgrid.plans.inputs import read_initial_turfs, read_points, standard_cut
from doorgrid.rules import DEFAULT_RULES, TurfRules
from doorgrid.sources.scratch import materialize
from doorgrid.sources.store import TableStore

DISTRICT_RULES = TurfRules(barriers=("county",), max_move_m=10_000)
NEIGHBOR_TOLERANCE = 0.25


def nearest_eligible_neighbor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each target's nearest neighbor among members of eligible turfs in the same geo."""
    neighbors = reassign.nearest_eligible_neighbor(
        standard_cut(spark, data_dir).assigned
    )
    return neighbors.select(
        "id", "geo", "neighbor_id", "secondary_quadkey", "distance_m"
    )


def reassign_small_turfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign each member of a small turf to the turf of its nearest eligible neighbor."""
    return standard_cut(spark, data_dir).reassigned.select(
        "id", "geo", INITIAL_TURF, FINAL_TURF
    )


def keep_stranded_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut lists, keeping small-turf members with no eligible neighbor in their initial turf."""
    cut = Cut(read_points(spark, data_dir), TurfRules(on_no_neighbor="keep"))
    return cut.lists.select("id", "geo", *CUT_COLUMNS)


def rescue_unassigned_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a turf for each unassigned target by its coordinates, falling back to its quadkey."""
    return reassign.propose_turfs_for_unassigned(
        standard_cut(spark, data_dir).reassigned
    )


def approx_reassign_small_turfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign small-turf members using a cheaper, approximate nearest-neighbor search.

    Each selected neighbor is at most 25% farther away than the exact nearest neighbor.
    """
    assigned = standard_cut(spark, data_dir).assigned
    moves = reassign.find_neighbor_moves(assigned, tolerance=NEIGHBOR_TOLERANCE)
    moves = moves.withColumnRenamed("secondary_quadkey", FINAL_TURF)
    return moves.select("id", "geo", "neighbor_id", FINAL_TURF, "distance_m")


def turf_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each initial turf's centroid as the mean of its members' coordinates."""
    return reassign.turf_centroids(
        assign_turfs(materialize(read_points(spark, data_dir)))
    )


def reassign_by_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign each member of a small turf to the eligible turf with the nearest centroid."""
    reassigned = reassign.reassign_by_centroid(standard_cut(spark, data_dir).assigned)
    return reassigned.select("id", "geo", FINAL_TURF)


def reassign_with_constraints(
    spark: SparkSession,
    data_dir: str,
    rules: TurfRules = DISTRICT_RULES,
    geo: str = "house_district",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Cut by district and repair small turfs, by default within county lines and a 10 km limit.

    ``rules`` configures the barriers, distance limit and candidate filter; ``carry`` lists the
    target columns that the filter references.
    """
    cut = Cut(read_points(spark, data_dir, *rules.barriers, *carry, geo=geo), rules)
    return cut.reassigned.select(
        "id", "geo", *rules.barriers, INITIAL_TURF, FINAL_TURF, "neighbor_id"
    )


def reassign_whole_turfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign each small turf as a unit to the eligible turf nearest to any of its members."""
    return reassign.reassign_whole_turfs(standard_cut(spark, data_dir).assigned)


def reassign_across_geos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each small-turf member's nearest eligible turf in any geo.

    Both the unrestricted and the same-geo distance are returned, in metres, for comparison.
    """
    return reassign.reassign_across_geos(standard_cut(spark, data_dir).assigned)


def reassignment_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate move counts and distances per turf pair, flagging oversized destinations."""
    return reassign.reassignment_flows(standard_cut(spark, data_dir).assigned)


def reassign_with_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign small-turf members within capacity limits, trying the next turf if one is full."""
    return regroup.reassign_with_capacity(standard_cut(spark, data_dir).assigned)


def merge_small_turfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge small turfs with their nearest turfs of any size until they reach the minimum size."""
    return regroup.merge_small_turfs(standard_cut(spark, data_dir).assigned)


def pool_small_turfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll small turfs up into successive parent tiles, using only their quadkeys."""
    return regroup.pool_small_turfs(read_initial_turfs(spark, data_dir))


def split_oversized_turfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split final turfs too large for one canvasser into evenly sized packets of nearby doors."""
    members = standard_cut(spark, data_dir).members
    return regroup.split_into_packets(members, DEFAULT_RULES.target_max)


def balance_contiguous_turfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance adjacent turfs by moving border addresses, and flag disconnected areas."""
    return balance_turfs(standard_cut(spark, data_dir).assigned)


def clustered_turfs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tolerance: float = clustering.TOLERANCE,
) -> DataFrame:
    """Fit and store cluster centres, then assign each geocoded member to the nearest one."""
    assigned = standard_cut(spark, data_dir).assigned
    fitted_centres = clustering.fit_centres(assigned, tolerance)
    centres = TableStore(spark, output).replace("turf_centres", fitted_centres)
    return clustering.assign_clusters(assigned, centres)
