"""Geometry of final turfs: compactness metrics, convex hulls and GeoJSON outlines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorgrid.columns import LAT, LON, POSITION
from doorgrid.functions.sphere import valid_position
from doorgrid.functions.tiles import tile_longitude
from doorgrid.operators.bulk_nearest import BulkIndex
from doorgrid.sources.scratch import materialize

_TURF_KEY_COLUMNS = ["turf", "geo"]

# Number of points per partial hull, and number of partial hulls merged at a time.
HULL_CHUNK_SIZE = 4096
HULL_FAN_IN = 64
# Areas below this, in square degrees, are floating-point error; the hull is treated as a line.
AREA_EPSILON = 1e-13


def turf_compactness(members: DataFrame) -> DataFrame:
    """Compute each turf's diameter and the maximum nearest-neighbor distance among its members."""
    locations = (
        members.selectExpr(*_TURF_KEY_COLUMNS, *POSITION)
        .groupBy(*_TURF_KEY_COLUMNS, "lat", "lon")
        .count()
    )
    locations = materialize(
        locations.selectExpr("*", "monotonically_increasing_id() AS spot")
    )
    candidates = locations.selectExpr(*_TURF_KEY_COLUMNS, "spot AS other", "lat", "lon")
    index = BulkIndex(candidates, _TURF_KEY_COLUMNS, ["other"], k=2)
    # Each location matches itself first and its nearest neighbor second. Co-located members are
    # skipped because their nearest-neighbor distance is zero.
    neighbor_distances = index.nearest(locations.filter("count = 1"), ["spot"])
    neighbor_distances = neighbor_distances.groupBy(*_TURF_KEY_COLUMNS).agg(
        F.expr("max(distance_m) AS gap")
    )
    diameters = index.farthest(locations, ["spot"])
    diameters = diameters.groupBy(*_TURF_KEY_COLUMNS).agg(
        F.expr("max(distance_m) AS diameter_m")
    )
    located_count = F.sum(F.when(valid_position(), F.col("count")).otherwise(0))
    sizes = locations.groupBy(*_TURF_KEY_COLUMNS).agg(
        F.expr("sum(count) AS n"), located_count.alias("located")
    )
    return (
        sizes.join(diameters, _TURF_KEY_COLUMNS, "left")
        .join(neighbor_distances, _TURF_KEY_COLUMNS, "left")
        .withColumn("max_gap_m", F.expr("if(located > 0, coalesce(gap, 0), NULL)"))
        .select("geo", "turf", "n", "located", "diameter_m", "max_gap_m")
    )


def convex_hulls(clouds: pa.Array) -> pa.Array:
    """Return the convex hull vertices, counterclockwise, for each list of ``[x, y]`` points.

    Uses the monotone chain algorithm, vectorized across all lists.
    """
    cloud_ids = np.repeat(np.arange(len(clouds)), clouds.value_lengths())
    points = np.c_[
        cloud_ids, np.asarray(clouds.flatten().flatten(), float).reshape(-1, 2)
    ]
    points = points[np.lexsort(points.T[::-1])]
    points = points[np.diff(points, axis=0, prepend=-1).any(axis=1)]
    lower = _keep_left_turns(points)
    upper = _keep_left_turns(points[::-1])
    vertices = np.r_[lower, upper[1:-1][upper[:-2, 0] == upper[2:, 0]]]
    vertices = vertices[np.argsort(vertices[:, 0], kind="stable")]
    pairs = pa.ListArray.from_arrays(
        2 * np.arange(len(vertices) + 1), vertices[:, 1:].ravel()
    )
    return pa.ListArray.from_arrays(
        vertices[:, 0].searchsorted(np.arange(len(clouds) + 1)), pairs
    )


def _keep_left_turns(chains: np.ndarray) -> np.ndarray:
    """Drop points where a chain does not turn left, given sorted ``(cloud_id, x, y)`` rows."""
    while True:
        previous = chains[:-2]
        current = chains[1:-1]
        following = chains[2:]
        (_, x1, y1), (cloud_id_diff, x2, y2) = (current - previous).T, (
            following - previous
        ).T
        non_left_turns = np.flatnonzero((cloud_id_diff == 0) & (x1 * y2 <= y1 * x2))
        if not len(non_left_turns):
            return chains
        chains = np.delete(chains, non_left_turns + 1, axis=0)


def turf_hulls(
    members: DataFrame, turfs: DataFrame, chunk: int = HULL_CHUNK_SIZE
) -> DataFrame:
    """Compute each turf's convex ``hull`` as ``[longitude, latitude]`` vertices.

    The hull of partial hulls equals the full hull, so large turfs are salted into chunks whose
    hulls are merged by tree aggregation. Longitudes are unwrapped around the turf's tile. Turfs
    with no valid member positions are omitted.
    """
    hull_udf = F.arrow_udf(convex_hulls, "array<array<double>>")
    lon_offset = F.col(LON) - tile_longitude("turf")
    unwrapped_lon = F.col(LON) + F.when(lon_offset > 180, -360).when(
        lon_offset < -180, 360
    ).otherwise(0)
    salt = F.expr(f"pmod(xxhash64(id), (n - 1) DIV {chunk} + 1)")
    hulls = (
        members.filter(valid_position(LAT, LON))
        .join(turfs.select(*_TURF_KEY_COLUMNS, "n"), _TURF_KEY_COLUMNS)
        .select(
            *_TURF_KEY_COLUMNS,
            salt.alias("salt"),
            F.array(F.array(unwrapped_lon, LAT)).alias("hull"),
        )
        # Without this, Spark would reuse the join's partitioning and run a whole turf in one task.
        .repartition(*_TURF_KEY_COLUMNS, "salt")
    )
    max_salt = (turfs.agg(F.expr("coalesce(max(n), 1)")).first()[0] - 1) // chunk
    while True:
        clouds = hulls.groupBy(*_TURF_KEY_COLUMNS, "salt").agg(
            F.expr("flatten(collect_set(hull)) AS cloud")
        )
        hulls = clouds.select(
            *_TURF_KEY_COLUMNS,
            F.expr(f"salt DIV {HULL_FAN_IN} AS salt"),
            hull_udf("cloud").alias("hull"),
        )
        if not max_salt:
            return hulls.drop("salt")
        max_salt //= HULL_FAN_IN


def _hull_area() -> Column:
    """Apply the shoelace formula relative to the first vertex to keep precision for small areas."""
    cross_product_sum = """aggregate(sequence(1, size(hull) - 2), 0D, (sum, i) -> sum
        + (hull[i][0] - hull[0][0]) * (hull[i + 1][1] - hull[0][1])
        - (hull[i][1] - hull[0][1]) * (hull[i + 1][0] - hull[0][0]))"""
    return F.expr(
        f"CASE WHEN size(hull) > 2 THEN {cross_product_sum} / 2 WHEN hull IS NOT NULL THEN 0 END"
    )


def _geojson_geometry() -> Column:
    def build_geometry_sql(geometry_type: str, coordinates: str) -> str:
        return f"to_json(named_struct('type', '{geometry_type}', 'coordinates', {coordinates}))"

    vertices_by_axis = "transform(hull, c -> struct(if(east - west > north - south, c[0], c[1]), c AS corner))"
    endpoints = f"array(array_min({vertices_by_axis}).corner, array_max({vertices_by_axis}).corner)"
    return F.expr(
        f"""CASE WHEN hull IS NULL THEN 'null'
                 WHEN size(hull) = 1 THEN {build_geometry_sql("Point", "hull[0]")}
                 WHEN hull_area = 0 THEN {build_geometry_sql("LineString", endpoints)}
                 ELSE {build_geometry_sql("Polygon", "array(concat(hull, slice(hull, 1, 1)))")} END"""
    )


def turf_outlines(
    members: DataFrame, turfs: DataFrame, chunk: int = HULL_CHUNK_SIZE
) -> DataFrame:
    """Return the bounding box, convex hull area and GeoJSON ``feature`` of each numbered turf."""
    properties = ["geo", "turf", "list_label", "n"]
    outlines = (
        turfs.join(turf_hulls(members, turfs, chunk), _TURF_KEY_COLUMNS, "left")
        .withColumn("area", _hull_area())
        .selectExpr(
            *properties,
            "hull",
            "array_min(transform(hull, corner -> corner[0])) AS west",
            "array_max(transform(hull, corner -> corner[0])) AS east",
            "array_min(transform(hull, corner -> corner[1])) AS south",
            "array_max(transform(hull, corner -> corner[1])) AS north",
            f"if(area < {AREA_EPSILON}, 0, area) AS hull_area",
        )
    )
    template = '{"type":"Feature","geometry":%s,"properties":%s}'
    feature = F.format_string(
        template, _geojson_geometry(), F.to_json(F.struct(*properties))
    )
    return outlines.withColumn("feature", feature).drop("hull")
