"""Free-form turfs: k-means on the sphere, initialized from the tile turfs.

A geo can have millions of centres, too many to broadcast to every task as library k-means does.
Each assignment step is therefore a nearest-neighbor join, and each update step an aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgrid.columns import INITIAL_TURF, POSITION
from doorgrid.functions.sphere import EARTH_RADIUS_M, unit_vector, valid_position
from doorgrid.operators.bulk_nearest import BulkIndex
from doorgrid.operators.lists import number_turfs, turf_members
from doorgrid.operators.reassign import turf_centroids
from doorgrid.sources.scratch import materialize

CENTRE_COLUMNS = ("geo", "cluster", "center_latitude", "center_longitude")

# A geo has converged once an iteration reduces its cost by no more than this fraction.
TOLERANCE = 0.01


def _located_members(assigned_df: DataFrame) -> DataFrame:
    members_df = turf_members(assigned_df, INITIAL_TURF)
    return members_df.selectExpr("id", "geo", *POSITION).filter(valid_position())


def _build_centre_index(centres_df: DataFrame) -> BulkIndex:
    points_df = centres_df.selectExpr(
        "*", "center_latitude AS lat", "center_longitude AS lon"
    )
    return BulkIndex(points_df, ["geo"], ["cluster"])


def fit_centres(assigned_df: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Fit k-means centres to the target locations, with at most one centre per initial turf.

    A geo's cost is its sum of squared distances. The cost never increases, so the result is never
    worse than the initial turf centroids. Each geo converges independently, once its relative cost
    reduction is at most ``tolerance``, and is then excluded from later iterations.
    """
    if not tolerance > 0:
        raise ValueError("tolerance must be positive")
    points_df = all_points_df = materialize(
        _located_members(assigned_df).groupBy("geo", "lat", "lon").count()
    )
    centroids_df = number_turfs(
        materialize(turf_centroids(assigned_df).filter("located > 0"))
    )
    centres_df = materialize(
        centroids_df.select("geo", "rank", "lat", "lon").toDF(*CENTRE_COLUMNS)
    )
    active_geos_df = centres_df.selectExpr("geo", "double('inf') AS before").distinct()
    converged_dfs = []
    while True:
        nearest_df = _build_centre_index(centres_df).nearest(
            points_df, ["lat", "lon", "geo"]
        )
        updated_df = materialize(_update_centres(nearest_df))
        costs_df = (
            updated_df.groupBy("geo")
            .agg(F.expr("sum(cost) AS cost"))
            .join(active_geos_df, "geo")
        )
        improving_df = costs_df.filter(f"cost > 0 AND cost < {1 - tolerance}D * before")
        active_geos_df = materialize(improving_df.selectExpr("geo", "cost AS before"))
        converged_dfs.append(
            updated_df.drop("cost").join(active_geos_df, "geo", "left_anti")
        )
        if active_geos_df.isEmpty():
            return reduce(DataFrame.union, converged_dfs)
        centres_df = updated_df.drop("cost").join(active_geos_df, "geo", "left_semi")
        points_df = all_points_df.join(active_geos_df, "geo", "left_semi")


def _update_centres(points_df: DataFrame) -> DataFrame:
    """Average each centre's points in its tangent plane and map the mean back onto the sphere."""
    dot_product = "x * cx + y * cy + z * cz"
    tangent = {axis: f"({axis} - ({dot_product}) * c{axis})" for axis in "xyz"}
    tangent_norm = "sqrt({})".format(
        " + ".join(f"pow({component}, 2D)" for component in tangent.values())
    )
    log_map_scale = (
        f"coalesce(try_divide(distance_m / {EARTH_RADIUS_M}D, {tangent_norm}), 0)"
    )
    tangent_means_df = (
        points_df.withColumns(unit_vector())
        .withColumns(unit_vector("center_latitude", "center_longitude", "c"))
        .groupBy("geo", "cluster", "cx", "cy", "cz")
        .agg(
            *(
                F.expr(
                    f"sum(count * {log_map_scale} * {tangent[a]}) / sum(count) AS d{a}"
                )
                for a in "xyz"
            ),
            F.expr("sum(count * distance_m * distance_m) AS cost"),
        )
        .withColumn("angle", F.expr("sqrt(dx * dx + dy * dy + dz * dz)"))
    )
    exp_map_scale = "if(angle > 0, sin(angle) / angle, 0)"
    centre_exprs = [f"c{a} * cos(angle) + d{a} * {exp_map_scale} AS {a}" for a in "xyz"]
    return tangent_means_df.selectExpr(
        "geo", "cluster", "cost", *centre_exprs
    ).selectExpr(
        "geo",
        "cluster",
        "degrees(atan2(z, hypot(x, y))) AS center_latitude",
        "degrees(atan2(y, x)) AS center_longitude",
        "cost",
    )


def assign_clusters(assigned_df: DataFrame, centres_df: DataFrame) -> DataFrame:
    """Assign each initial turf member with valid coordinates to the nearest centre in its geo."""
    nearest_df = _build_centre_index(centres_df).nearest(
        _located_members(assigned_df), ["id"]
    )
    return nearest_df.select("id", *CENTRE_COLUMNS, "distance_m")
