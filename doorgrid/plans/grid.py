"""Tile grid analysis jobs, mostly for tuning zoom levels and thresholds before a cut."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorgrid.columns import LAT, LON
from doorgrid.functions.tiles import quadkey
from doorgrid.operators import density, reports, tiles
from doorgrid.operators.programs import BUSINESS_RULES, locate_businesses
from doorgrid.plans.inputs import read_initial_turfs, read_points, read_unkeyed_universe
from doorgrid.rules import DEFAULT_RULES
from doorgrid.sources.scratch import materialize
from doorgrid.sources.tables import read_table

SWEPT_THRESHOLDS = (5, 10, 15, 20, 30, 40, 60, 80)
ADDRESS_CAP = 6

# Zoom range, from a whole city down to a single block.
CITY_ZOOM = 8
BLOCK_ZOOM = 18


def tile_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link every occupied tile to its parent and its four children."""
    quadkeys = read_table(spark, data_dir, "person_quadkeys")
    return tiles.tile_hierarchy(
        tiles.occupied_tiles(quadkeys, 1, DEFAULT_RULES.max_zoom)
    )


def tile_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounds and center of each occupied tile in the turf zoom range."""
    quadkeys = read_table(spark, data_dir, "person_quadkeys")
    occupied = tiles.occupied_tiles(
        quadkeys, DEFAULT_RULES.min_zoom, DEFAULT_RULES.max_zoom
    )
    return tiles.with_geometry(occupied.selectExpr("tile AS quadkey", "zoom"))


def zoom_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tiles per zoom whose business count is below, within or above the target range."""
    businesses = locate_businesses(
        read_table(spark, data_dir, "inspections"), BLOCK_ZOOM
    )
    size_range = BUSINESS_RULES.target_min, BUSINESS_RULES.target_max
    return tiles.zoom_profile(businesses, CITY_ZOOM, BLOCK_ZOOM, *size_range)


def covering_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest tiles that cover 100% and at least 90% of each geo's targets."""
    return tiles.covering_tiles(read_points(spark, data_dir), DEFAULT_RULES.max_zoom)


def approx_tile_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of targets per occupied tile, by state and zoom."""
    universe = read_unkeyed_universe(spark, data_dir)
    points = universe.withColumn("quadkey", quadkey(LAT, LON, BLOCK_ZOOM))
    return tiles.tile_count_quantiles(
        points, "state", DEFAULT_RULES.min_zoom, BLOCK_ZOOM
    )


def split_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the split threshold per geo that puts the most targets in turfs of acceptable size."""
    return reports.sweep_thresholds(read_points(spark, data_dir), SWEPT_THRESHOLDS)


def capped_turfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split tiles until each has at most six addresses; flag those over the cap at maximum zoom."""
    universe = read_unkeyed_universe(spark, data_dir)
    points = materialize(
        universe.select("id", "geo", quadkey(LAT, LON).alias("quadkey"))
    )
    return density.capped_turfs(points, ADDRESS_CAP)


def turf_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of adjacent initial turfs, so that both can be assigned to one team."""
    turfs = materialize(read_initial_turfs(spark, data_dir))
    return tiles.turf_adjacency(turfs, DEFAULT_RULES.min_zoom)


def dense_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find walkable areas as connected components of dense tiles, ignoring county boundaries."""
    return tiles.dense_areas(
        read_points(spark, data_dir), dense_at=DEFAULT_RULES.split_at
    )
