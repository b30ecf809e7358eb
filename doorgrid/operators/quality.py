"""Data quality checks and repairs for quadkeys, coordinates and counties, run before a cut."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorgrid.columns import LAT, LON, POSITION
from doorgrid.functions.sphere import geocoded, valid_position
from doorgrid.functions.tiles import is_malformed, quadkey
from doorgrid.operators.nearest import PointIndex
from doorgrid.operators.ranking import top_k_per_group
from doorgrid.operators.universe import with_supplied_keys
from doorgrid.rules import DEFAULT_RULES
from doorgrid.sources.scratch import materialize


def audit_keys(
    targets: DataFrame, keys: DataFrame, zoom: int = DEFAULT_RULES.max_zoom
) -> DataFrame:
    """Count the supplied quadkey rows that fail validation, per id and ``fault``."""
    key_status = (
        F.when(F.col("quadkey").isNull(), "null_key")
        .when(is_malformed("quadkey"), "malformed")
        .when(F.length("quadkey") < zoom, "short")
        .otherwise("usable")
    )
    tile = f"if(kind = 'usable', left(quadkey, {zoom}), NULL)"
    status_counts = (
        keys.withColumn("kind", key_status)
        .groupBy("id", "kind")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"min({tile}) != max({tile}) AS differ"),
        )
    )
    target_ids = targets.select("id").distinct().withColumn("known", F.lit(True))
    fault = """CASE WHEN known IS NULL THEN 'unknown_id'
                    WHEN kind IS NULL THEN 'absent'
                    WHEN kind != 'usable' THEN kind
                    WHEN differ THEN 'conflict' END"""
    faults = status_counts.join(target_ids, "id", "full").withColumn(
        "fault", F.expr(fault)
    )
    return (
        faults.filter("fault IS NOT NULL")
        .groupBy("id", "fault")
        .agg(F.expr("coalesce(sum(row_count), 0) AS row_count"))
    )


def refresh_keys(
    clean_targets: DataFrame, keys: DataFrame, zoom: int = DEFAULT_RULES.max_zoom
) -> DataFrame:
    """Recompute quadkeys from coordinates, returning the old key, new key and ``action`` per id."""
    supplied = with_supplied_keys(clean_targets, keys, zoom).withColumnRenamed(
        "quadkey", "old_quadkey"
    )
    computed_key = F.when(geocoded(LAT, LON), quadkey(LAT, LON, zoom))
    action = """CASE WHEN quadkey IS NULL THEN 'missing'
                     WHEN old_quadkey IS NULL THEN 'inserted'
                     WHEN old_quadkey != quadkey THEN 'replaced'
                     ELSE 'kept' END"""
    refreshed = supplied.withColumn("quadkey", F.coalesce(computed_key, "old_quadkey"))
    return refreshed.selectExpr("id", "old_quadkey", "quadkey", f"{action} AS action")


def find_mismatched_ids(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the ids whose rows differ between two tables, in values or in duplicate count."""
    signed = actual.withColumn("_sign", F.lit(-1)).unionByName(
        expected.withColumn("_sign", F.lit(1))
    )
    count_diffs = signed.groupBy(*actual.columns).agg(F.expr("sum(_sign) AS _balance"))
    return count_diffs.filter("_balance != 0").select("id").distinct()


def _inside_county(lat: str, lon: str) -> Column:
    lon_in_bounds = (
        f"if(west > east, {lon} >= west OR {lon} <= east, {lon} BETWEEN west AND east)"
    )
    return F.expr(f"{lat} BETWEEN south AND north AND {lon_in_bounds}")


def audit_geocodes(clean_targets: DataFrame, counties: DataFrame) -> DataFrame:
    """Return targets whose coordinates are missing, invalid or outside the county bounding box."""
    fault = (
        F.when(F.isnull(LAT) | F.isnull(LON), "missing")
        .when(~valid_position(LAT, LON), "invalid")
        .when(~geocoded(LAT, LON), "zero")
        .when(F.isnull("south"), "unknown_county")
        .when(_inside_county(LAT, LON), None)
        .when(_inside_county(LON, LAT), "swapped")
        .otherwise("outside")
    )
    county_bounds = counties.select("county", "south", "north", "west", "east")
    with_bounds = clean_targets.join(county_bounds, "county", "left")
    return with_bounds.select("id", "county", fault.alias("fault")).filter(
        "fault IS NOT NULL"
    )


def infer_counties(
    clean_targets: DataFrame, counties: DataFrame, num_neighbors: int = 5
) -> DataFrame:
    """Infer a county by k-nearest-neighbor vote for geocoded targets without a known one."""
    known_counties = counties.selectExpr("county", "true AS known")
    geocoded_targets = clean_targets.filter(geocoded(LAT, LON)).selectExpr(
        "id", "county", *POSITION
    )
    geocoded_targets = materialize(
        geocoded_targets.join(known_counties, "county", "left")
    )
    unlabeled = geocoded_targets.filter("known IS NULL").drop("known")
    labeled = geocoded_targets.filter("known").selectExpr(
        "id AS voter", "county AS inferred_county", "lat", "lon"
    )
    vote_counts = (
        PointIndex(labeled, [], ["voter"], num_neighbors)
        .nearest(unlabeled, ["id"])
        .groupBy("id", "inferred_county")
        .agg(
            F.expr("count(*) AS votes"),
            F.expr("min(rank) AS first_voter"),
            F.expr("min(distance_m) AS distance_m"),
        )
    )
    predictions = top_k_per_group(
        vote_counts, ["id"], [F.desc("votes"), "first_voter"], 1
    )
    return unlabeled.join(predictions, "id", "left").selectExpr(
        "id", "county", "inferred_county", "coalesce(votes, 0) AS votes", "distance_m"
    )
