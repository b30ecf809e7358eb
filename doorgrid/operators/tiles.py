"""Tile-level tables: hierarchy, geometry, count statistics and adjacency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgrid.functions.tiles import (
    enclosing_tiles,
    tile_to_quadkey,
    tile_centre,
    tile_latitude,
    tile_longitude,
    tile_x,
    tile_y,
    truncate_valid_key,
)
from doorgrid.operators.components import connected_components
from doorgrid.operators.density import leaf_counts, tile_counts
from doorgrid.sources.scratch import materialize

# Offsets are (column, row). Row numbers increase from north to south.
_EDGE_OFFSETS = {"north": (0, -1), "east": (1, 0), "south": (0, 1), "west": (-1, 0)}
# Only four of the eight directions, so each adjacent pair is found once.
_FORWARD_NEIGHBOR_OFFSETS = {
    "east": (1, 0),
    "southeast": (1, 1),
    "south": (0, 1),
    "southwest": (-1, 1),
}


def occupied_tiles(keys: DataFrame, min_zoom: int, max_zoom: int) -> DataFrame:
    """Return the distinct ``zoom, tile`` pairs for the valid values in the ``quadkey`` column."""
    leaves = (
        keys.select(truncate_valid_key("quadkey", max_zoom).alias("leaf"))
        .distinct()
        .dropna()
    )
    return leaves.select(enclosing_tiles("leaf", min_zoom, max_zoom)).distinct()


def tile_hierarchy(tiles: DataFrame) -> DataFrame:
    """Return four rows, one per child, for each parent of an occupied tile, with its own parent."""
    parents = tiles.filter("zoom > 1").groupBy(
        F.expr("left(tile, zoom - 1) AS quadkey")
    )
    child_bitmasks = parents.agg(
        F.expr("bit_or(shiftleft(1, int(right(tile, 1)))) AS occupied")
    )
    return child_bitmasks.selectExpr(
        "*", "explode(sequence(0, 3)) AS digit"
    ).selectExpr(
        "quadkey",
        "length(quadkey) AS zoom",
        "left(quadkey, length(quadkey) - 1) AS parent",
        "concat(quadkey, string(digit)) AS child",
        "getbit(occupied, digit) = 1 AS child_occupied",
    )


def with_geometry(tiles: DataFrame, key_column: str = "quadkey") -> DataFrame:
    """Add each tile's x and y indices, bounding box and centre."""
    return tiles.withColumns(
        {
            "tile_x": tile_x(key_column),
            "tile_y": tile_y(key_column),
            "west": tile_longitude(key_column, 0),
            "east": tile_longitude(key_column, 1),
            "north": tile_latitude(key_column, 0),
            "south": tile_latitude(key_column, 1),
            **tile_centre(key_column, "center_latitude", "center_longitude"),
        }
    )


def zoom_profile(
    universe: DataFrame, min_zoom: int, max_zoom: int, min_size: int, max_size: int
) -> DataFrame:
    """Count the occupied tiles below, within and above the size range, per geo and zoom."""
    tiles = tile_counts(leaf_counts(universe), ["geo"], min_zoom, max_zoom)
    return tiles.groupBy("geo", "zoom").agg(
        F.expr("count(*) AS tiles"),
        F.expr("min(n) AS min_count"),
        F.expr("max(n) AS max_count"),
        F.expr(f"count_if(n < {min_size}) AS tiles_below"),
        F.expr(f"count_if(n BETWEEN {min_size} AND {max_size}) AS tiles_within"),
        F.expr(f"count_if(n > {max_size}) AS tiles_above"),
    )


def tile_count_quantiles(
    points: DataFrame, group_column: str, min_zoom: int, max_zoom: int
) -> DataFrame:
    """Compute approximate tile count quantiles per group and zoom, with at most 0.1% rank error."""
    tiles = tile_counts(
        leaf_counts(points, [group_column]), [group_column], min_zoom, max_zoom
    )
    summary = tiles.groupBy(group_column, "zoom").agg(
        F.expr("count(*) AS tiles"),
        F.expr("max(n) AS max_count"),
        F.expr("percentile_approx(n, array(0.5D, 0.9D, 0.99D), 1000) AS q"),
    )
    return summary.selectExpr("*", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99").drop(
        "q"
    )


def covering_tiles(
    universe: DataFrame, max_zoom: int, main_percent: int = 90
) -> DataFrame:
    """Find the smallest tiles covering all, and at least ``main_percent``, of a geo's targets."""
    if not 50 < main_percent <= 100:
        raise ValueError(
            "main_percent must be above 50, or several tiles could qualify"
        )
    # Only the tile with the highest count can hold a majority, so keep one row per geo and zoom.
    top_tiles = tile_counts(leaf_counts(universe), ["geo"], 0, max_zoom).groupBy(
        "geo", "zoom"
    )
    top_tiles = top_tiles.agg(
        F.expr("max_by(tile, n) AS tile"), F.expr("max(n) AS held")
    )
    levels = top_tiles.withColumn("n", F.expr("max(held) OVER (PARTITION BY geo)"))
    return (
        levels.filter(f"100 * held >= {main_percent} * n")
        .groupBy("geo", "n")
        .agg(
            F.expr("max_by(tile, if(held = n, zoom, NULL)) AS covering_tile"),
            F.expr("max_by(tile, zoom) AS main_tile"),
            F.expr("min(held) AS main_count"),
        )
    )


def _explode_adjacent_tiles(
    tiles: DataFrame, key_column: str, offsets: dict[str, tuple[int, int]]
) -> DataFrame:
    """Return one row per tile and ``side``, with the same-zoom neighbor's quadkey in ``beside``.

    The grid wraps at the antimeridian but not at the top and bottom rows.
    """
    stack_args = ", ".join(
        f"'{side}', {dx}, {dy}" for side, (dx, dy) in offsets.items()
    )
    grid_width = f"shiftleft(1L, length({key_column}))"
    return (
        tiles.withColumns({"_x": tile_x(key_column), "_y": tile_y(key_column)})
        .selectExpr("*", f"stack({len(offsets)}, {stack_args}) AS (side, _dx, _dy)")
        .filter(f"_y + _dy BETWEEN 0 AND {grid_width} - 1")
        .withColumn(
            "beside",
            tile_to_quadkey(
                f"pmod(_x + _dx, {grid_width})", "_y + _dy", f"length({key_column})"
            ),
        )
        .select(*tiles.columns, "side", "beside")
    )


def turf_adjacency(
    turfs: DataFrame, min_zoom: int, scope: Sequence[str] = ("geo",)
) -> DataFrame:
    """Return the pairs of turfs whose tiles share an edge segment, regardless of zoom.

    ``turfs`` must be materialized and contain no nested tiles. Each pair is found from the smaller
    turf by looking up the ancestors of its adjacent tile, so each turf needs only a few lookups.
    """
    probes = (
        _explode_adjacent_tiles(turfs, "turf", _EDGE_OFFSETS)
        .select("*", enclosing_tiles("beside", min_zoom, "length(turf)"))
        .filter("NOT startswith(turf, tile) AND (zoom < length(turf) OR turf < tile)")
    )
    pairs = probes.join(
        turfs.selectExpr(*scope, "turf AS tile", "n AS other_n"), [*scope, "tile"]
    )
    opposite_side = (
        "map('north', 'south', 'south', 'north', 'east', 'west', 'west', 'east')[side]"
    )
    return pairs.selectExpr(
        *scope,
        "least(turf, tile) AS turf_a",
        "greatest(turf, tile) AS turf_b",
        f"if(turf < tile, side, {opposite_side}) AS side",
        "n + other_n AS combined_count",
    )


def dense_areas(universe: DataFrame, dense_at: int) -> DataFrame:
    """Group adjacent leaf tiles with at least ``dense_at`` targets each into connected areas."""
    counts = leaf_counts(universe, []).withColumnRenamed("quadkey", "tile")
    dense_tiles = materialize(counts.filter(f"n >= {dense_at}"))
    edges = _explode_adjacent_tiles(
        dense_tiles, "tile", _FORWARD_NEIGHBOR_OFFSETS
    ).selectExpr("tile AS a", "beside AS b")
    edges = edges.join(dense_tiles.selectExpr("tile AS b"), "b", "left_semi")
    areas = connected_components(edges).toDF("tile", "area")
    tiles = dense_tiles.join(areas, "tile", "left").withColumn(
        "area", F.coalesce("area", "tile")
    )
    totals = tiles.groupBy("area").agg(
        F.expr("count(*) AS area_tiles"), F.expr("sum(n) AS area_targets")
    )
    return tiles.join(materialize(totals), "area").select("tile", "n", *totals.columns)
