"""Rebalance turfs into the target size range by moving addresses between adjacent tiles.

1. An undersized turf fills its deficit from an adjacent tile with enough surplus, taking the
   addresses nearest to their shared edge. Failing that, it merges with its smallest neighbor.
   This repeats, using only tile-level counts, until no undersized turf has an eligible neighbor.
2. An oversized turf is always a single tile. It is split evenly by count into rectangles.

Addresses only move across an edge shared by two tiles, so every turf stays contiguous.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgrid.columns import INITIAL_TURF, LAT, LON
from doorgrid.functions.tiles import quadkey, tile_latitude, tile_longitude
from doorgrid.operators.lists import turf_members, turf_sizes
from doorgrid.operators.matching import match_nearest_first
from doorgrid.operators.ranking import rank_rows
from doorgrid.operators.tiles import turf_adjacency
from doorgrid.rules import DEFAULT_RULES, TurfRules
from doorgrid.sources.scratch import materialize

_TILE, _TURF = ["geo", "tile"], ["geo", "turf"]

# Midpoint of each side of a tile, as fractions of its width and height.
_SIDE_MIDDLES = {
    "north": (0.5, 0),
    "south": (0.5, 1),
    "east": (1, 0.5),
    "west": (0, 0.5),
}


def balance_turfs(assigned: DataFrame, rules: TurfRules = DEFAULT_RULES) -> DataFrame:
    """Assign each target a balanced ``turf`` of ``n`` members. Expects materialized input.

    ``tile_turf`` is the initial turf, and ``traded`` flags targets moved to a neighbor. For targets
    that are not ``in_band``, ``problem`` gives the reason: ``no_geo`` or ``no_key`` if they have no
    turf, or ``island`` if their turf has no neighbor to take addresses from or merge with.
    """
    rules.require_free_moves("balancing")
    min_size = max(rules.target_min, 1)
    max_size = rules.target_max
    if max_size < 2 * min_size - 1 or rules.turfs_may_nest or rules.scope != ["geo"]:
        raise ValueError(
            "balancing needs one cut, one threshold, and a band twice its lower end"
        )

    sizes = materialize(turf_sizes(assigned))
    tiles, transfers = _plan_rebalancing(
        sizes,
        materialize(_find_adjacent_tiles(sizes, min_size, rules)),
        min_size,
        max_size,
    )
    members = _with_member_positions(assigned, rules)
    transferred = _select_transferred_addresses(members, transfers).select(
        "id", "borrower"
    )
    owners = tiles.join(_turf_counts(tiles), _TURF).selectExpr(
        "geo", "tile AS owner", "turf", "n"
    )
    reassigned = materialize(
        members.join(transferred, "id", "left")
        .withColumn("owner", F.coalesce("borrower", "tile"))
        .join(materialize(owners), ["geo", "owner"])
        .select(
            "id",
            "geo",
            "tile",
            "turf",
            "n",
            "lat",
            "lon",
            F.expr("turf != tile AS traded"),
        )
    )
    split_members = _split_oversized_turfs(
        reassigned.filter(f"n > {max_size}"), max_size
    )
    balanced = reassigned.filter(f"n <= {max_size}").unionByName(split_members)
    unassigned = assigned.filter(f"geo IS NULL OR {INITIAL_TURF} IS NULL")
    unassigned = unassigned.selectExpr(
        "id", "geo", f"{INITIAL_TURF} AS tile", "false AS traded"
    )
    return balanced.unionByName(unassigned, allowMissingColumns=True).selectExpr(
        *("id", "geo", "tile AS tile_turf", "turf", "n", "traded"),
        f"(n >= {min_size}) IS TRUE AS in_band",
        f"""CASE WHEN geo IS NULL THEN 'no_geo' WHEN tile IS NULL THEN 'no_key'
                 WHEN n < {min_size} THEN 'island' END AS problem""",
    )


def _with_member_positions(assigned: DataFrame, rules: TurfRules) -> DataFrame:
    """Use each member's coordinates if they lie in its quadkey's tile, else the tile centre."""
    is_in_tile = quadkey(LAT, LON, rules.max_zoom) == F.col("quadkey")
    return turf_members(assigned, INITIAL_TURF).select(
        "id",
        "geo",
        F.col("turf").alias("tile"),
        F.when(is_in_tile, F.col(LAT)).otherwise(tile_latitude("quadkey")).alias("lat"),
        F.when(is_in_tile, F.col(LON))
        .otherwise(tile_longitude("quadkey"))
        .alias("lon"),
    )


def _find_adjacent_tiles(
    sizes: DataFrame, min_size: int, rules: TurfRules
) -> DataFrame:
    """Pair each undersized ``tile`` with its neighbors (``beside``) and shared edge midpoints."""

    def edge_midpoint(coordinate: Callable[[str, float], Column], axis: int) -> Column:
        a_is_smaller = F.expr("length(turf_a) >= length(turf_b)")
        by_side = []
        for side, frac in _SIDE_MIDDLES.items():
            mid_a = coordinate("turf_a", frac[axis])
            mid_b = coordinate("turf_b", 1 - frac[axis])
            midpoint = F.when(a_is_smaller, mid_a).otherwise(mid_b)
            by_side.append(F.when(F.col("side") == side, midpoint))
        return F.coalesce(*by_side)

    edges = turf_adjacency(sizes, rules.min_zoom).select(
        "geo",
        F.expr("stack(2, turf_a, turf_b, turf_b, turf_a) AS (tile, beside)"),
        edge_midpoint(tile_longitude, 0).alias("lon"),
        edge_midpoint(tile_latitude, 1).alias("lat"),
    )
    return edges.join(
        sizes.filter(f"n < {min_size}").withColumnRenamed("turf", "tile"), _TILE, "semi"
    )


def _turf_counts(tiles: DataFrame) -> DataFrame:
    return tiles.groupBy(*_TURF).agg(F.expr("sum(held) AS n"))


def _plan_rebalancing(
    sizes: DataFrame, adjacency: DataFrame, min_size: int, max_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each tile's new ``turf`` and address count (``held``), and the planned transfers."""
    tiles = sizes.selectExpr("geo", "turf AS tile", "turf", "n AS held")
    transfers = []
    while True:
        proposals = materialize(_propose_moves(tiles, adjacency, min_size, max_size))
        if proposals.isEmpty():
            return tiles, reduce(DataFrame.unionByName, transfers, proposals)
        accepted = materialize(_resolve_move_conflicts(proposals, min_size, max_size))
        transfers.append(accepted.filter("borrows"))
        count_deltas = (
            transfers[-1]
            .selectExpr("geo", "stack(2, tile, need, beside, -need) AS (tile, shift)")
            .groupBy(*_TILE)
            .agg(F.expr("sum(shift) AS shift"))
        )
        merges = accepted.filter("NOT borrows").select(*_TURF, "partner")
        tiles = materialize(
            tiles.join(count_deltas, _TILE, "left")
            .join(merges, _TURF, "left")
            .selectExpr(
                *_TILE, "nvl(partner, turf) AS turf", "held + nvl(shift, 0) AS held"
            )
        )


def _propose_moves(
    tiles: DataFrame, adjacency: DataFrame, min_size: int, max_size: int
) -> DataFrame:
    """Propose a transfer or merge for each undersized turf with an eligible neighbor.

    Prefer a transfer from the tile with the most surplus, else merge with the smallest ``partner``.
    """
    counted = tiles.join(_turf_counts(tiles), _TURF)
    undersized = counted.filter(f"n < {min_size}").selectExpr(
        *_TILE, "turf", "n", f"{min_size} - n AS need"
    )
    neighbors = counted.selectExpr(
        "geo",
        "tile AS beside",
        "turf AS partner",
        "n AS partner_n",
        f"held - {min_size} AS spare",
    )
    candidates = (
        adjacency.join(undersized, _TILE)
        .join(neighbors, ["geo", "beside"])
        .withColumn("borrows", F.expr("spare >= need"))
        .filter(f"partner != turf AND (borrows OR n + partner_n <= {max_size})")
    )
    # Break ties by hash: in key order, a row of equal-sized tiles would merge one per iteration.
    sort_key = (
        "struct(if(borrows, -spare, partner_n), hash(partner), partner, beside, tile)"
    )
    move = F.struct(*(column for column in candidates.columns if column not in _TURF))
    best = candidates.groupBy(*_TURF).agg(
        F.min_by(move, F.expr(sort_key)).alias("best")
    )
    return best.select(*_TURF, "best.*")


def _resolve_move_conflicts(
    proposals: DataFrame, min_size: int, max_size: int
) -> DataFrame:
    """Return non-conflicting proposals. A turf cannot be both a merge source and a destination."""
    merges = proposals.filter("NOT borrows")
    # When two turfs select each other, the one with the lower key is the merge destination.
    reversed_merges = merges.selectExpr("geo", "partner AS turf", "turf AS partner")
    outgoing = merges.join(
        reversed_merges.filter("turf < partner"), [*_TURF, "partner"], "anti"
    )
    valid_merges = outgoing.join(
        outgoing.selectExpr("geo", "turf AS partner"), ["geo", "partner"], "anti"
    )
    window = "OVER (PARTITION BY geo, borrows, if(borrows, beside, partner) ORDER BY need, turf)"
    return (
        proposals.filter("borrows")
        .unionByName(valid_merges)
        .withColumn("asked", F.expr(f"sum(if(borrows, need, n)) {window}"))
        .filter(
            f"asked <= if(borrows, spare, {max_size} - greatest(partner_n, {min_size}))"
        )
        .drop("asked")
    )


def _select_transferred_addresses(
    members: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Match addresses to destination tiles (``borrower``), nearest to the shared edge first."""
    edges = transfers.groupBy("geo", "beside", "tile", "lat", "lon").agg(
        F.expr("sum(need) AS room")
    )
    edges = edges.selectExpr(
        "geo", "beside AS tile", "tile AS place", "room", "lat", "lon"
    )
    candidates = members.join(edges, _TILE, "semi").withColumnRenamed("id", "seeker")
    matches = match_nearest_first(candidates, edges, _TILE)
    return matches.withColumnsRenamed({"seeker": "id", "place": "borrower"})


def _split_oversized_turfs(members: DataFrame, max_size: int) -> DataFrame:
    """Split turfs into strips from west to east, and each strip into parts from south to north."""
    num_parts = f"((group_size + {max_size - 1}) DIV {max_size})"
    part_index = f"CAST(rank - 1 AS decimal(18)) * {num_parts} DIV group_size"
    strip_index = f"({part_index}) DIV ceil(sqrt({num_parts}))"
    for axes, index_expr in (
        (["lon", "lat"], strip_index),
        (["lat", "lon"], part_index),
    ):
        ranked = rank_rows(members.drop("rank", "group_size"), _TURF, [*axes, "id"])
        members = ranked.withColumn(
            "turf", F.expr(f"concat(turf, '-', {index_expr} + 1)")
        )
    members = materialize(members.drop("n", "rank", "group_size"))
    return members.join(
        materialize(members.groupBy(*_TURF).agg(F.expr("count(*) AS n"))), _TURF
    )
