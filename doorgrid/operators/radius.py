"""Spatial joins between points within a fixed radius of each other."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgrid.functions.sphere import chord, distance_m, unit_vector, valid_position


def pairs_within(
    centres: DataFrame, points: DataFrame, within: Sequence[str], radius_m: float
) -> DataFrame:
    """Join each centre to the points of its group at most ``radius_m`` away, adding ``distance_m``.

    Both tables have ``lat`` and ``lon``; the result keeps the centre's. Points are bucketed into
    grid cells as wide as the radius, and each centre is joined to its own cell and the 26 adjacent
    ones. The grid is three-dimensional so that it is uniform at the poles and across the
    antimeridian. ``centres`` should be the sparser table, since each row is replicated 27 times.
    """
    cell_size = chord(radius_m) * (1 + 1e-9) + 1e-11
    cell_offsets = ", ".join(
        f"named_struct('_dx', {dx}, '_dy', {dy}, '_dz', {dz})"
        for dx, dy, dz in product((-1, 0, 1), repeat=3)
    )
    centre_cells = (
        centres.filter(valid_position())
        .withColumns(unit_vector(prefix="_c"))
        .selectExpr("*", f"inline(array({cell_offsets}))")
        .withColumns(
            {
                f"_cube_{a}": F.expr(f"floor(_c{a} / {cell_size}D) + _d{a}")
                for a in "xyz"
            }
        )
    )
    point_cells = (
        points.filter(valid_position())
        .withColumns(unit_vector(prefix="_p"))
        .withColumns(
            {f"_cube_{a}": F.expr(f"floor(_p{a} / {cell_size}D)") for a in "xyz"}
        )
        .withColumnsRenamed({"lat": "_lat", "lon": "_lon"})
    )
    squared_chord = " + ".join(f"pow(_c{a} - _p{a}, 2D)" for a in "xyz")
    payload_cols = [c for c in points.columns if c not in (*within, "lat", "lon")]
    # Force a sort-merge join: Spark's size estimate ignores the replicated rows, so it would
    # otherwise broadcast far too much data.
    return (
        centre_cells.hint("merge")
        .join(point_cells, [*within, "_cube_x", "_cube_y", "_cube_z"])
        .withColumn("distance_m", distance_m("lat", "lon", "_lat", "_lon"))
        .filter(f"{squared_chord} <= {cell_size**2}D AND distance_m <= {radius_m}D")
        .select(*centres.columns, *payload_cols, "distance_m")
    )
