"""Alternatives to nearest-neighbor reassignment for resizing turfs into workable lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgrid.columns import FINAL_TURF, INITIAL_TURF, INITIAL_COUNT, LAT, LON, POSITION
from doorgrid.functions.tiles import quadkey
from doorgrid.operators.components import connected_components
from doorgrid.operators.density import LEVELS_PER_SHUFFLE
from doorgrid.operators.lists import turf_members, turf_sizes
from doorgrid.operators.matching import match_nearest_first
from doorgrid.operators.nearest import PointIndex
from doorgrid.operators.ranking import rank_rows
from doorgrid.rules import DEFAULT_RULES, TurfRules
from doorgrid.sources.scratch import materialize


def reassign_with_capacity(
    assigned: DataFrame, rules: TurfRules = DEFAULT_RULES
) -> DataFrame:
    """Reassign members of small turfs, nearest first, within each receiving turf's capacity."""
    rules.require_free_moves("reassignment with capacity")
    to_reassign = assigned.filter(rules.is_small()).selectExpr(
        *rules.scope, "id AS seeker", *POSITION
    )
    capacity_sql = f"{rules.setting('target_max')} - {INITIAL_COUNT}"
    receivers = assigned.filter(
        f"{rules.is_workable()} AND NOT {rules.is_small()}"
    ).selectExpr(
        *rules.scope, f"{INITIAL_TURF} AS place", f"{capacity_sql} AS room", *POSITION
    )
    matches = match_nearest_first(to_reassign, receivers.distinct(), rules.scope)
    return to_reassign.join(matches, [*rules.scope, "seeker"], "left").selectExpr(
        "seeker AS id", *rules.scope, f"place AS {FINAL_TURF}", "distance_m"
    )


def merge_small_turfs(
    assigned: DataFrame, rules: TurfRules = DEFAULT_RULES
) -> DataFrame:
    """Iteratively merge each small group of turfs with its nearest group until none can merge.

    A small group has fewer than ``small_below`` members, so each member's nearest neighbor outside
    the group is always among its ``small_below`` nearest targets, and one k-nearest-neighbor search
    covers all iterations. Each iteration at least doubles the size of the groups that remain small,
    so about ``log2(small_below)`` iterations are needed.
    """
    rules.require_free_moves("merging")
    scope = rules.scope
    members = turf_members(assigned, INITIAL_TURF, rules)
    candidates = members.selectExpr(*scope, "id AS neighbor_id", "turf AS b", *POSITION)
    query_points = members.filter(rules.is_small()).selectExpr(
        *scope, "id", "turf AS a", *POSITION
    )
    index = PointIndex(candidates, scope, ["neighbor_id"], max(rules.small_below, 1))
    edges = index.nearest(query_points, ["id", *rules.cut_by])
    edges = edges.selectExpr(*scope, "a", "b", "struct(distance_m, neighbor_id) AS gap")

    turfs = turf_sizes(assigned, INITIAL_TURF, rules).withColumn("group", F.col("turf"))
    while True:
        edges = materialize(edges.filter("a != b"))
        if edges.isEmpty():
            break
        shortest_edges = edges.groupBy(*scope, "a").agg(F.expr("min_by(b, gap) AS b"))
        components = connected_components(shortest_edges, scope)
        turfs = materialize(_relabel_groups(turfs, "group", components, scope))
        sizes = turfs.groupBy(*scope, F.expr("group AS a")).agg(F.expr("sum(n) AS n"))
        edges = _relabel_groups(
            _relabel_groups(edges, "a", components, scope), "b", components, scope
        )
        edges = edges.join(
            sizes.filter(rules.is_small("n")), [*scope, "a"], "left_semi"
        )

    groups = turfs.groupBy(*scope, "group").agg(
        F.expr("min(struct(-n, turf)).turf AS merged_turf"),
        F.expr("sum(n) AS merged_count"),
    )
    labeled_turfs = turfs.join(materialize(groups), [*scope, "group"])
    return labeled_turfs.select(*scope, "turf", "merged_turf", "merged_count")


def _relabel_groups(
    df: DataFrame, group_column: str, components: DataFrame, scope: list[str]
) -> DataFrame:
    """Replace each label in ``group_column`` with its connected component's label, if any."""
    joined = df.join(
        components.withColumnRenamed("node", group_column),
        [*scope, group_column],
        "left",
    )
    return joined.withColumn(group_column, F.coalesce("component", group_column)).drop(
        "component"
    )


def pool_small_turfs(turfs: DataFrame, rules: TurfRules = DEFAULT_RULES) -> DataFrame:
    """Roll small turfs up into parent tiles until each pool is large enough or at ``min_zoom``."""
    pools = turfs.withColumns({"pool": F.col("turf"), "pool_count": F.col("n")})
    for step, zoom in enumerate(reversed(rules.child_zooms)):
        if step % LEVELS_PER_SHUFFLE == 0:
            block_zoom = max(rules.min_zoom, zoom - LEVELS_PER_SHUFFLE)
            pools = pools.withColumn("_block", F.expr(f"left(turf, {block_zoom})"))
            pools = pools.repartition(*rules.scope, "_block")
        needs_rollup = (
            f"{rules.is_small('pool_count')} AND {zoom} > {rules.setting('min_zoom')}"
        )
        pool_count_sql = (
            f"sum(n) OVER (PARTITION BY {', '.join(rules.scope)}, _block, pool)"
        )
        pools = pools.withColumn(
            "pool", F.expr(f"if({needs_rollup}, left(pool, {zoom - 1}), pool)")
        )
        pools = pools.withColumn("pool_count", F.expr(pool_count_sql))
    return pools.drop("_block")


def split_into_packets(members: DataFrame, packet_limit: int) -> DataFrame:
    """Split each turf into the fewest evenly sized packets of nearby members within a limit."""
    keyed = members.select("id", "geo", "turf", quadkey(LAT, LON).alias("_key"))
    ranked = rank_rows(keyed, ["geo", "turf"], [F.asc_nulls_last("_key"), "id"])
    # Use decimals because rank * packets overflows 64 bits in a turf of 10^11 members.
    return ranked.selectExpr(
        "id",
        "geo",
        "turf",
        "CAST(group_size AS decimal(18)) AS _n",
        f"(group_size + {packet_limit - 1}) DIV {packet_limit} AS packets",
        "CAST(rank - 1 AS decimal(18)) * packets DIV _n + 1 AS packet",
        "(packet * _n + packets - 1) DIV packets"
        " - ((packet - 1) * _n + packets - 1) DIV packets AS packet_size",
    ).drop("_n")
