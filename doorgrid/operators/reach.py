"""Approximate distinct counts of people knocked, using mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgrid.functions.calendar import utc_week
from doorgrid.functions.tiles import enclosing_tiles

# HyperLogLog with 2 ** 13 registers: about 1.2% standard error, and near exact for small counts.
SKETCH_BITS = 13


def build_weekly_sketches(knocks: DataFrame, universe: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of the knocked ids per finest-zoom tile and UTC week."""
    weekly_ids = knocks.select(
        "id", utc_week("knocked_at").alias("week_start")
    ).distinct()
    with_quadkey = weekly_ids.join(universe.select("id", "quadkey").dropna(), "id")
    sketch = F.hll_sketch_agg("id", SKETCH_BITS)
    return with_quadkey.groupBy("quadkey", "week_start").agg(sketch.alias("sketch"))


def estimate_tile_reach(sketches: DataFrame, min_zoom: int, max_zoom: int) -> DataFrame:
    """Merge sketches to estimate weekly and cumulative distinct people per tile at each zoom."""
    tiles = sketches.select(
        "week_start", "sketch", enclosing_tiles("quadkey", min_zoom, max_zoom)
    )
    merged_sketch = F.expr("hll_union_agg(sketch) AS sketch")
    weekly = tiles.groupBy("tile", "zoom", "week_start").agg(merged_sketch)
    cumulative_sketch = (
        "hll_union_agg(sketch) OVER (PARTITION BY tile ORDER BY week_start)"
    )
    return weekly.selectExpr(
        "tile",
        "zoom",
        "week_start",
        "hll_sketch_estimate(sketch) AS people_in_week",
        f"hll_sketch_estimate({cumulative_sketch}) AS people_to_date",
    )
