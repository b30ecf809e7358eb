"""Select launch sites for canvass teams and find nearby doors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgrid.columns import POSITION
from doorgrid.functions.sphere import valid_position
from doorgrid.functions.tiles import tile_centre
from doorgrid.operators.matching import match_nearest_first
from doorgrid.operators.nearest import ExpiringPointIndex, PointIndex
from doorgrid.operators.radius import pairs_within
from doorgrid.operators.ranking import top_k_per_group
from doorgrid.rules import DEFAULT_RULES
from doorgrid.sources.scratch import materialize

SITES_PER_GEO = 10
DOORS_PER_LIST = 40
_NO_EXPIRY = 2**63 - 1


def candidate_sites(
    turfs: DataFrame, min_zoom: int = DEFAULT_RULES.min_zoom
) -> DataFrame:
    """Add each turf's tile centre and ``density``, its count scaled to a ``min_zoom`` tile."""
    density = F.expr(f"n * shiftleft(1L, 2 * (length(turf) - {min_zoom}))")
    return turfs.withColumns({"density": density, **tile_centre("turf")})


def top_sites(sites: DataFrame, sites_per_geo: int = SITES_PER_GEO) -> DataFrame:
    """Return the densest sites in each geo with their ``site_rank``."""
    return top_k_per_group(
        sites, ["geo"], [F.desc("density"), "turf"], sites_per_geo, "site_rank"
    )


def door_index(universe: DataFrame, list_size: int = DOORS_PER_LIST) -> PointIndex:
    """Index the geocoded targets in each geo for queries of the nearest ``list_size`` doors."""
    return PointIndex(
        universe.selectExpr("geo", "id", *POSITION), ["geo"], ["id"], list_size
    )


def site_lists(
    sites: DataFrame, universe: DataFrame, list_size: int = DOORS_PER_LIST
) -> DataFrame:
    """Return each ranked site's nearest doors in its geo. A door may appear on several lists."""
    centres = sites.select("geo", "turf", "site_rank", "lat", "lon")
    nearest = door_index(universe, list_size).nearest(centres, ["geo", "turf"])
    return nearest.selectExpr(
        "geo", "turf", "site_rank", "id", "rank AS door_rank", "distance_m"
    )


def disjoint_site_lists(
    sites: DataFrame,
    universe: DataFrame,
    sites_per_geo: int = SITES_PER_GEO,
    list_size: int = DOORS_PER_LIST,
) -> DataFrame:
    """Greedily assign the nearest available doors to the top sites in each geo, in rank order.

    Sites ranked before r take ``(r - 1) * list_size`` doors, so site r only needs its nearest
    ``r * list_size`` candidates. These lists are bounded, so one array aggregate resolves each geo.
    """
    nearby = site_lists(
        sites.filter(f"site_rank <= {sites_per_geo}"),
        universe,
        sites_per_geo * list_size,
    )
    candidates = materialize(nearby.filter(f"door_rank <= site_rank * {list_size}"))
    assignment_sql = f"""aggregate(
        sort_array(collect_list(struct(site_rank, ids))),
        CAST(array() AS array<bigint>),
        (taken, site) -> concat(taken, slice(array_except(site.ids, taken), 1, {list_size})))"""
    assignments = (
        candidates.groupBy("geo", "site_rank")
        .agg(F.expr("sort_array(collect_list(struct(door_rank, id))).id AS ids"))
        .groupBy("geo")
        .agg(F.expr(f"{assignment_sql} AS taken"))
        .selectExpr("geo", "posexplode(taken) AS (place, id)")
        .withColumn("site_rank", F.expr(f"place DIV {list_size} + 1"))
        .withColumn("door_rank", F.expr(f"place % {list_size} + 1L"))
    )
    joined = assignments.join(candidates.drop("door_rank"), ["geo", "site_rank", "id"])
    return joined.select("id", "geo", "turf", "site_rank", "door_rank", "distance_m")


def list_coverage(lists: DataFrame, universe: DataFrame) -> DataFrame:
    """Count the targets per geo that the site lists cover, cover more than once or miss."""
    door_stats = lists.groupBy("geo", "id").agg(
        F.expr("count(*) AS times"),
        F.expr("count_if(door_rank = 1) AS heads"),
        F.expr("max(distance_m) AS reach"),
    )
    coverage = door_stats.groupBy("geo").agg(
        F.expr("sum(heads) AS sites"),
        F.expr("sum(times) AS list_rows"),
        F.expr("count(*) AS covered"),
        F.expr("count_if(times > 1) AS covered_twice"),
        F.expr("max(reach) AS longest_reach_m"),
    )
    count_cols = ["sites", "list_rows", "covered", "covered_twice"]
    geo_totals = (
        universe.filter("geo IS NOT NULL").groupBy("geo").agg(F.expr("count(*) AS n"))
    )
    joined = geo_totals.join(coverage, "geo", "left").fillna(0, count_cols)
    return joined.selectExpr(
        "geo", "n", *count_cols, "n - covered AS missed", "longest_reach_m"
    )


def count_targets_near_sites(
    sites: DataFrame, universe: DataFrame, radii_m: tuple[int, ...] = (500, 1500, 5000)
) -> DataFrame:
    """Count targets in the same geo within each radius of every site. ``sites`` is read twice."""
    positions = (
        universe.selectExpr("geo", *POSITION).groupBy("geo", "lat", "lon").count()
    )
    centres = sites.select("geo", "turf", "lat", "lon")
    pairs = pairs_within(centres, positions, ["geo"], max(radii_m))
    radius_cols = {radius: f"within_{radius}_m" for radius in radii_m}
    counts = pairs.groupBy("geo", "turf").agg(
        *(
            F.expr(f"sum(if(distance_m <= {r}, count, 0)) AS {name}")
            for r, name in radius_cols.items()
        )
    )
    joined = sites.select("geo", "turf", "n").join(counts, ["geo", "turf"], "left")
    return joined.fillna(0, list(radius_cols.values()))


def closest_sites(volunteers: DataFrame, sites: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` sites nearest to each volunteer's home, across all geos."""
    homes = volunteers.selectExpr(
        "volunteer_id", "home_latitude AS lat", "home_longitude AS lon"
    )
    index = PointIndex(
        sites.select("geo", "turf", "lat", "lon"), [], ["geo", "turf"], k
    )
    nearest = index.nearest(homes, ["volunteer_id"])
    return nearest.selectExpr(
        "volunteer_id", "int(rank) AS choice", "geo", "turf", "distance_m"
    )


def requested_doors(requests: DataFrame, index: PointIndex) -> DataFrame:
    """Return the nearest doors in each list request's county, one row per request and door."""
    query_points = requests.selectExpr(
        "request_id",
        "county AS geo",
        "latitude AS lat",
        "longitude AS lon",
        "unix_micros(requested_at) AS asked_at",
    )
    return index.nearest(query_points, ["request_id"]).select(
        "request_id", "id", "rank", "distance_m"
    )


def unknocked_door_index(
    universe: DataFrame, knocks: DataFrame, list_size: int = DOORS_PER_LIST
) -> PointIndex:
    """Like :func:`door_index`, but each door expires when its first knock is received."""
    first_knocks = knocks.groupBy("id").agg(
        F.expr("unix_micros(min(received_at)) AS heard")
    )
    points = universe.join(first_knocks, "id", "left").selectExpr(
        "geo", "id", *POSITION, f"coalesce(heard, {_NO_EXPIRY}) AS open_until"
    )
    return ExpiringPointIndex(materialize(points), ["geo"], ["id"], list_size)


def answer_requests(requests: DataFrame, index: PointIndex) -> DataFrame:
    """Return one row per request with its ``status`` and door ids, nearest first."""
    door_lists = (
        requested_doors(requests, index)
        .groupBy("request_id")
        .agg(
            F.expr("sort_array(collect_list(struct(rank, id))).id AS door_ids"),
            F.expr("max(distance_m) AS farthest_m"),
        )
    )
    status = (
        F.when(~valid_position("latitude", "longitude"), "bad_position")
        .when(F.isnull("door_ids"), "no_doors")
        .otherwise("served")
    )
    return requests.join(door_lists, "request_id", "left").select(
        "request_id",
        "volunteer_id",
        status.alias("status"),
        F.expr("coalesce(door_ids, array()) AS door_ids"),
        "farthest_m",
    )


def assign_turfs_to_volunteers(turfs: DataFrame, volunteers: DataFrame) -> DataFrame:
    """Match turfs to volunteers by county, nearest first. A null ``max_turfs`` defaults to 1."""
    centres = turfs.selectExpr("geo", "turf AS seeker").withColumns(
        tile_centre("seeker")
    )
    homes = volunteers.selectExpr(
        "county AS geo",
        "volunteer_id AS place",
        "coalesce(max_turfs, 1) AS room",
        "home_latitude AS lat",
        "home_longitude AS lon",
    )
    matches = match_nearest_first(centres, homes, ["geo"])
    return centres.join(matches, ["geo", "seeker"], "left").selectExpr(
        "geo", "seeker AS turf", "place AS volunteer_id", "distance_m"
    )
