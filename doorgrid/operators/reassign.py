"""Reassign each member of a small turf (a *mover*) via its nearest neighbor in a workable turf.

The functions take *assigned* targets: the materialized output of ``density.assign_turfs``, which
includes each target's initial turf and its size. All sizes are measured before reassignment.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorgrid.columns import FINAL_TURF, INITIAL_TURF, INITIAL_COUNT, LAT, LON, POSITION
from doorgrid.functions.sphere import geocoded, valid_position
from doorgrid.functions.tiles import tile_latitude, tile_longitude
from doorgrid.operators.bulk_nearest import BulkIndex
from doorgrid.operators.lists import turf_members
from doorgrid.operators.nearest import PointIndex
from doorgrid.rules import DEFAULT_RULES, TurfRules
from doorgrid.sources.scratch import materialize

# Identifies a query's self-match among the candidates of a receiver index.
_SELF_MATCH_COLUMNS = ("neighbor_id", "id")
SELF_MATCH_CONDITION = " = ".join(_SELF_MATCH_COLUMNS)


def _boundary_columns(rules: TurfRules) -> list[str]:
    return [*rules.cut_by, "geo", *rules.barriers]


def _select_positions(
    targets: DataFrame, rules: TurfRules, *extra_cols: str
) -> DataFrame:
    return targets.selectExpr("id", *_boundary_columns(rules), *POSITION, *extra_cols)


def build_receiver_index(
    assigned: DataFrame,
    rules: TurfRules = DEFAULT_RULES,
    k: int = 1,
    within: Sequence[str] | None = None,
    carry: Sequence[str] = (),
) -> PointIndex:
    """Index the members of workable turfs as ``neighbor_id`` and ``secondary_quadkey``.

    Searches are restricted to the geo and the barriers in ``rules``, unless ``within`` is given.
    ``carry`` lists additional SQL expressions to return for each neighbor.
    """
    within = _boundary_columns(rules) if within is None else within
    return PointIndex(
        _select_receivers(assigned, rules, within, carry), within, ["neighbor_id"], k
    )


def _build_bulk_receiver_index(
    assigned: DataFrame, rules: TurfRules, k: int, carry: Sequence[str] = ()
) -> BulkIndex:
    within = _boundary_columns(rules)
    return BulkIndex(
        _select_receivers(assigned, rules, within, carry), within, ["neighbor_id"], k
    )


def _select_receivers(
    assigned: DataFrame, rules: TurfRules, within: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    members = assigned.filter(rules.is_workable()).filter(
        rules.candidate_filter or "true"
    )
    return members.selectExpr(
        *within,
        "id AS neighbor_id",
        f"{INITIAL_TURF} AS secondary_quadkey",
        *carry,
        *POSITION,
    )


def nearest_eligible_neighbor(
    assigned: DataFrame, rules: TurfRules = DEFAULT_RULES
) -> DataFrame:
    """For each located target, find the nearest other target in a workable turf of the same geo."""
    index = _build_bulk_receiver_index(assigned, rules, k=2)
    targets = _select_positions(assigned, rules)
    matches = index.nearest(
        targets, ["id", *rules.cut_by], rules.max_move_m, _SELF_MATCH_COLUMNS
    )
    return matches.select(
        "id",
        *_boundary_columns(rules),
        "neighbor_id",
        "secondary_quadkey",
        "distance_m",
    )


def find_neighbor_moves(
    assigned: DataFrame,
    rules: TurfRules = DEFAULT_RULES,
    tolerance: float = 0.0,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Find each mover's nearest eligible neighbor, omitting movers that have none.

    With a ``tolerance``, that neighbor may be up to ``1 + tolerance`` times as far as the nearest.
    """
    per_row_thresholds = {"small_below", "target_min"} & set(rules.per_row)
    may_self_match = per_row_thresholds or rules.target_min < rules.small_below
    k = 2 if may_self_match else 1
    key = ["id", *rules.cut_by]
    movers = _select_positions(assigned.filter(rules.is_small()), rules, INITIAL_TURF)
    if rules.bulk_search:
        index = _build_bulk_receiver_index(assigned, rules, k, carry)
        self_match = _SELF_MATCH_COLUMNS if may_self_match else None
        matches = index.nearest(movers, key, rules.max_move_m, self_match)
    else:
        index = build_receiver_index(assigned, rules, k, carry=carry)
        self_match = SELF_MATCH_CONDITION if may_self_match else None
        matches = index.nearest(movers, key, rules.max_move_m, tolerance, self_match)
    return matches.drop("lat", "lon", "rank")


def choose_moves(assigned: DataFrame, rules: TurfRules = DEFAULT_RULES) -> DataFrame:
    """Select each mover's new turf, ``secondary_quadkey``, using the ``rules.repair`` method.

    The nearest-neighbor method also returns ``neighbor_id``. Unmatched movers are omitted.
    """
    mover_cols = [*rules.cut_by, "id", "geo", INITIAL_TURF]
    if rules.repair == "centroid":
        return _find_centroid_moves(assigned, rules).select(
            *mover_cols, "secondary_quadkey"
        )
    return find_neighbor_moves(assigned, rules).select(
        *mover_cols, "neighbor_id", "secondary_quadkey"
    )


def final_turf(new_turf: str, rules: TurfRules) -> Column:
    """Return a target's final turf, given SQL for its destination turf, which may be null."""
    fallback = INITIAL_TURF if rules.on_no_neighbor == "keep" else "NULL"
    return F.expr(
        f"if({rules.is_small()}, coalesce({new_turf}, {fallback}), {INITIAL_TURF})"
    )


def reassign_small_turfs(
    assigned: DataFrame, rules: TurfRules = DEFAULT_RULES
) -> DataFrame:
    """Add every target's final turf and, for movers matched to a neighbor, the ``neighbor_id``.

    Runs in a single pass: a small turf may be split across receivers, and a receiver may exceed the
    target size range. Only the movers are joined; all other rows pass through without a shuffle.
    """
    moves = choose_moves(assigned, rules).drop("geo", INITIAL_TURF)
    moved = (
        assigned.filter(rules.is_small())
        .join(moves, [*rules.cut_by, "id"], "left")
        .withColumn(FINAL_TURF, final_turf("secondary_quadkey", rules))
        .drop("secondary_quadkey")
    )
    unchanged = assigned.filter(f"{rules.is_small()} IS NOT TRUE").withColumn(
        FINAL_TURF, F.expr(INITIAL_TURF)
    )
    return unchanged.unionByName(materialize(moved), allowMissingColumns=True)


def turf_centroids(assigned: DataFrame, rules: TurfRules = DEFAULT_RULES) -> DataFrame:
    """Return each initial turf's size ``n``, valid position count ``located``, and centroid."""
    members = turf_members(assigned, INITIAL_TURF, rules).withColumn(
        "_valid", valid_position(LAT, LON)
    )
    return members.groupBy(*rules.scope, "turf").agg(
        F.expr("count(*) AS n"),
        F.expr("count_if(_valid) AS located"),
        _deterministic_mean(LAT, "lat"),
        _deterministic_mean(LON, "lon"),
    )


def _deterministic_mean(coordinate_col: str, alias: str) -> Column:
    """Average as decimals, so row order has no effect and equal centroids stay exactly equal."""
    return F.expr(
        f"double(avg(CAST(if(_valid, {coordinate_col}, NULL) AS decimal(18, 14)))) AS {alias}"
    )


def reassign_by_centroid(
    assigned: DataFrame, rules: TurfRules = DEFAULT_RULES
) -> DataFrame:
    """Add the final turf, reassigning movers to the workable turf with the nearest centroid."""
    return reassign_small_turfs(assigned, replace(rules, repair="centroid"))


def _find_centroid_moves(assigned: DataFrame, rules: TurfRules) -> DataFrame:
    """Match each mover to the nearest centroid of a workable turf.

    A turf's single centroid is indexed on every side of the barriers where it has a member.
    """
    within = _boundary_columns(rules)
    workable = assigned.filter(rules.is_workable())
    receivers = turf_centroids(workable, rules)
    if rules.barriers or rules.candidate_filter:
        eligible = workable.filter(rules.candidate_filter or "true")
        turf_groups = eligible.selectExpr(*within, f"{INITIAL_TURF} AS turf").distinct()
        receivers = receivers.join(turf_groups, [*rules.cut_by, "geo", "turf"])
    centroids = receivers.selectExpr(*within, "turf AS secondary_quadkey", "lat", "lon")
    movers = _select_positions(assigned.filter(rules.is_small()), rules, INITIAL_TURF)
    index = PointIndex(centroids, within, ["secondary_quadkey"])
    return index.nearest(movers, ["id", *rules.cut_by], rules.max_move_m)


def reassign_whole_turfs(
    assigned: DataFrame, rules: TurfRules = DEFAULT_RULES
) -> DataFrame:
    """Return the workable turf each small turf merges into, based on their closest member pair."""
    turf_key = [*rules.cut_by, "geo", INITIAL_TURF]
    pair = f"struct(distance_m, neighbor_id, id AS member_id, secondary_quadkey AS {FINAL_TURF})"
    closest_pairs = (
        find_neighbor_moves(assigned, rules)
        .groupBy(*turf_key)
        .agg(F.expr(f"min({pair}) AS pair"))
    )
    small_turfs = (
        assigned.filter(rules.is_small())
        .groupBy(*turf_key)
        .agg(F.expr("count(*) AS n"))
    )
    pair_cols = [
        f"pair.{name}"
        for name in ("member_id", "neighbor_id", "distance_m", FINAL_TURF)
    ]
    joined = small_turfs.join(closest_pairs, turf_key, "left").select(
        *turf_key, "n", *pair_cols
    )
    return joined.withColumnRenamed(INITIAL_TURF, "turf")


def reassign_across_geos(
    assigned: DataFrame, rules: TurfRules = DEFAULT_RULES
) -> DataFrame:
    """Return each located mover's nearest neighbor in any geo, plus the same-geo distance."""
    key = ["id", *rules.cut_by]
    movers = _select_positions(assigned.filter(rules.is_small()), rules).filter(
        valid_position()
    )
    index = build_receiver_index(
        assigned, rules, k=2, within=rules.cut_by, carry=["geo AS neighbor_geo"]
    )
    any_geo_matches = index.nearest(
        movers, key, itself=SELF_MATCH_CONDITION
    ).selectExpr(
        *key,
        "neighbor_id",
        "neighbor_geo",
        "secondary_quadkey AS neighbor_turf",
        "distance_m",
    )
    same_geo_matches = find_neighbor_moves(assigned, rules).selectExpr(
        *key, "distance_m AS own_geo_distance_m"
    )
    return (
        movers.select(*key, "geo")
        .join(any_geo_matches, key, "left")
        .join(same_geo_matches, key, "left")
    )


def propose_turfs_for_unassigned(
    reassigned: DataFrame, rules: TurfRules = DEFAULT_RULES
) -> DataFrame:
    """Give each unassigned target the ``proposed_geo`` and ``turf`` of the nearest assigned one.

    A target without a geo is matched across all geos, and one without a geocode falls back to the
    centre of its quadkey's tile; ``located_by`` records the source. The neighbor columns are null
    if the target has neither a geocode nor a quadkey, or if its geo has no turf.
    """
    within = _boundary_columns(rules)
    key = ["id", *rules.cut_by]
    is_geocoded = geocoded(LAT, LON)
    unassigned = reassigned.filter(f"geo IS NULL OR {FINAL_TURF} IS NULL").select(
        "id",
        *within,
        F.when(is_geocoded, "position")
        .when(F.isnotnull("quadkey"), "key")
        .alias("located_by"),
        F.when(is_geocoded, F.col(LAT))
        .otherwise(tile_latitude("quadkey"))
        .alias("lat"),
        F.when(is_geocoded, F.col(LON))
        .otherwise(tile_longitude("quadkey"))
        .alias("lon"),
    )
    members = turf_members(reassigned, FINAL_TURF, rules).filter(is_geocoded)

    def find_nearest_member(queries: DataFrame, join_keys: list[str]) -> DataFrame:
        neighbor_cols = "id AS neighbor_id", "geo AS proposed_geo", "turf"
        index = PointIndex(
            members.selectExpr(*join_keys, *neighbor_cols, *POSITION),
            join_keys,
            ["neighbor_id"],
        )
        nearest = index.nearest(queries, key, rules.max_move_m)
        return nearest.select(*key, "neighbor_id", "proposed_geo", "turf", "distance_m")

    any_geo_matches = find_nearest_member(
        unassigned.filter("geo IS NULL"), [c for c in within if c != "geo"]
    )
    matches = find_nearest_member(unassigned, within).union(any_geo_matches)
    return unassigned.join(matches, key, "left").drop("lat", "lon")


def reassignment_flows(
    assigned: DataFrame, rules: TurfRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate move counts and distances per small turf and receiver, flagging overfilled ones."""
    receiver_key = [*rules.cut_by, "geo", "to_turf"]
    flows = materialize(
        find_neighbor_moves(assigned, rules, carry=[f"{INITIAL_COUNT} AS size_before"])
        .withColumnsRenamed({INITIAL_TURF: "from_turf", "secondary_quadkey": "to_turf"})
        .groupBy(*receiver_key, "from_turf", "size_before")
        .agg(
            F.expr("count(*) AS movers"),
            F.expr("avg(distance_m) AS mean_distance_m"),
            F.expr("max(distance_m) AS max_distance_m"),
        )
    )
    retained_count = f"max(if({rules.is_small('size_before')}, 0, size_before))"
    receiver_sizes = flows.groupBy(*receiver_key).agg(
        F.expr(f"{retained_count} + sum(movers) AS size_after")
    )
    return flows.join(receiver_sizes, receiver_key).selectExpr(
        *rules.cut_by,
        *("geo", "from_turf", "to_turf", "movers", "mean_distance_m", "max_distance_m"),
        *(
            "size_before",
            "size_after",
            f"size_after > {rules.target_max} AS overfilled",
        ),
    )
