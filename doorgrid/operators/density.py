"""Density-adaptive tiling: small tiles in dense areas and large tiles in sparse areas.

Targets are aggregated once per tile at the finest zoom (*leaf*). All split decisions use that much
smaller table, and the targets are only read again to join the result back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgrid.columns import INITIAL_TURF, INITIAL_COUNT
from doorgrid.functions.tiles import DEEPEST_ZOOM, enclosing_tiles
from doorgrid.operators.lookup import skew_aware_join
from doorgrid.rules import DEFAULT_RULES, TurfRules
from doorgrid.sources.scratch import materialize
from doorgrid.sources.sizing import estimate_partition_count

# Zoom levels processed per shuffle. Limits each window partition to 4 ** 7 tiles.
LEVELS_PER_SHUFFLE = 7

# Source table bytes per task when sorting leaves. Leaf rows are wide but compress very well, so
# Spark's sizing by shuffle bytes would put too many rows in each partition.
LEAF_BYTES_PER_TASK = 2 << 20


def leaf_counts(universe: DataFrame, scope: Sequence[str] = ("geo",)) -> DataFrame:
    """Count targets (``n``) per scope and ``quadkey``, excluding rows with a null grouping key."""
    leaf_keys = [*scope, "quadkey"]
    keys_not_null = " AND ".join(f"{column} IS NOT NULL" for column in leaf_keys)
    return (
        universe.filter(keys_not_null).groupBy(*leaf_keys).agg(F.expr("count(*) AS n"))
    )


def tile_counts(
    leaves: DataFrame, scope: Sequence[str], min_zoom: int, max_zoom: int
) -> DataFrame:
    """Roll up leaf counts (``n``) by scope, ``zoom`` and non-empty ``tile``."""
    tiles = leaves.select(*scope, "n", enclosing_tiles("quadkey", min_zoom, max_zoom))
    return tiles.groupBy(*scope, "zoom", "tile").agg(F.expr("sum(n) AS n"))


def with_level_counts(
    leaves: DataFrame, scope: Sequence[str], min_zoom: int, max_zoom: int
) -> DataFrame:
    """Add ancestor tile counts to each leaf.

    ``n_<z>`` is the count of its tile at zoom z, and ``fullest_<z>`` is the maximum count among
    that tile and its siblings. The windows are nested, so they share one shuffle and one sort. For
    wider zoom ranges, the coarse levels are pre-aggregated and joined back to avoid partition skew.
    """
    levels = leaves.selectExpr("*", f"n AS n_{max_zoom}")
    if min_zoom == max_zoom:
        return levels
    top_zoom = max(min_zoom, max_zoom - LEVELS_PER_SHUFFLE)
    # A non-nullable key gives both uses of the leaves the same plan, so they are aggregated once.
    top_tile = F.expr(f"coalesce(left(quadkey, {top_zoom}), '')")
    partition_cols = [*scope, f"_tile_{top_zoom}"]
    # Below the top tile, each additional quadkey digit distinguishes a tile from its siblings.
    digit_zooms = range(top_zoom + 1, max_zoom)
    digit_cols = {
        f"_digit_{z}": F.expr(f"ascii(substr(quadkey, {z}, 1))") for z in digit_zooms
    }
    num_partitions = estimate_partition_count(leaves, LEAF_BYTES_PER_TASK)
    levels = (
        levels.withColumn(partition_cols[-1], top_tile)
        .repartition(num_partitions, *partition_cols)
        .withColumns(digit_cols)
    )
    # Sort up front: Spark may reorder the windows coarsest first, which would add a sort for each.
    levels = levels.sortWithinPartitions(*partition_cols, *digit_cols)
    for zoom in reversed(range(top_zoom, max_zoom)):
        window_keys = ", ".join([*partition_cols, *list(digit_cols)[: zoom - top_zoom]])
        levels = levels.selectExpr(
            "*",
            f"sum(n) OVER (PARTITION BY {window_keys}) AS n_{zoom}",
            f"max(n_{zoom + 1}) OVER (PARTITION BY {window_keys}) AS fullest_{zoom + 1}",
        )
    if top_zoom > min_zoom:
        by_top_tile = leaves.groupBy(*scope, top_tile.alias("quadkey"))
        coarse = with_level_counts(
            by_top_tile.agg(F.expr("sum(n) AS n")), scope, min_zoom, top_zoom
        )
        coarse = coarse.drop("n", f"n_{top_zoom}").withColumnRenamed(
            "quadkey", f"_tile_{top_zoom}"
        )
        levels = levels.join(coarse.hint("shuffle_hash"), partition_cols)
    return levels.drop(partition_cols[-1], *digit_cols)


def _assign_deepest_turf(
    levels: DataFrame, zoom_conditions: dict[int, str]
) -> DataFrame:
    """Add the ``turf`` at the deepest zoom whose SQL condition holds, and that tile's count."""
    candidates = ", ".join(
        f"if({condition}, named_struct('zoom', {zoom}, 'n', n_{zoom}), NULL)"
        for zoom, condition in sorted(zoom_conditions.items(), reverse=True)
    )
    turf_cols = {
        "turf": F.expr("left(quadkey, _chosen.zoom)"),
        "tile_count": F.expr("_chosen.n"),
    }
    return levels.withColumn("_chosen", F.expr(f"coalesce({candidates})")).withColumns(
        turf_cols
    )


def choose_turfs(levels: DataFrame, rules: TurfRules) -> DataFrame:
    """Apply the split rule to leaves with ancestor counts (see :func:`with_level_counts`).

    A tile splits into all of its children, including sparse ones, when its densest child reaches
    the threshold. The deepest split takes precedence.
    """
    zoom_conditions = {rules.min_zoom: "true"}
    for zoom in rules.child_zooms:
        zoom_allowed = f"{zoom} <= {rules.setting('max_zoom')}"
        should_split = f"fullest_{zoom} >= {rules.threshold(zoom)} AND {zoom_allowed}"
        zoom_conditions[zoom] = (
            f"{should_split} OR {zoom} = {rules.setting('min_zoom')}"
        )
    leaves = _assign_deepest_turf(levels, zoom_conditions)
    return leaves.select(*rules.scope, "quadkey", "n", "turf", "tile_count")


def leaf_levels(universe: DataFrame, rules: TurfRules) -> DataFrame:
    """Return the universe's leaves with ancestor counts for the configured zoom range."""
    leaves = leaf_counts(universe, rules.scope)
    return with_level_counts(leaves, rules.scope, rules.min_zoom, rules.max_zoom)


def initial_turfs(universe: DataFrame, rules: TurfRules = DEFAULT_RULES) -> DataFrame:
    """Count members (``n``) per initial ``turf`` in a single pass over the universe."""
    leaves = choose_turfs(leaf_levels(universe, rules), rules)
    return leaves.groupBy(*rules.scope, "turf").agg(F.expr("sum(n) AS n"))


def assign_turfs(universe: DataFrame, rules: TurfRules = DEFAULT_RULES) -> DataFrame:
    """Add each target's zoom (``size``), its initial turf and that turf's member count.

    A null geo yields the coarsest tile and a null count; a null quadkey yields a null tile.
    ``universe`` is read more than once, so materialize it first.
    """
    leaves = choose_turfs(leaf_levels(universe, rules), rules)
    if rules.turfs_may_nest:
        # A tile's count includes the members of turfs nested inside it, so recount per turf.
        turf_counts = leaves.groupBy(*rules.scope, "turf").agg(
            F.expr("sum(n) AS tile_count")
        )
        leaves = leaves.drop("tile_count").join(turf_counts, [*rules.scope, "turf"])
    leaves = leaves.selectExpr(
        *rules.scope,
        "quadkey",
        "length(turf) AS _zoom",
        f"tile_count AS {INITIAL_COUNT}",
        "n AS _n",
    )
    zoom_sql = f"coalesce(_zoom, {rules.setting('min_zoom')})"
    return _join_leaf_assignments(universe, leaves, rules).select(
        *universe.columns,
        F.expr(f"lpad(string({zoom_sql}), 2, '0') AS size"),
        F.expr(f"left(quadkey, {zoom_sql}) AS {INITIAL_TURF}"),
        INITIAL_COUNT,
    )


def _join_leaf_assignments(
    universe: DataFrame, leaves: DataFrame, rules: TurfRules
) -> DataFrame:
    """Join each leaf's assigned zoom and turf count to its targets. ``_n`` is the leaf's row count.

    Cuts with the same settings share the same leaves, so their assignments are stored in one map
    per leaf. This keeps a target's rows for those cuts adjacent, which greatly improves compression.
    """
    if rules.per_row or not rules.cut_by:
        return skew_aware_join(
            universe, materialize(leaves), [*rules.scope, "quadkey"], "_n"
        )
    cut_key = f"struct({', '.join(rules.cut_by)})"
    map_sql = f"map_from_entries(collect_list(struct({cut_key}, struct(_zoom, {INITIAL_COUNT}))))"
    leaf_lookup = leaves.groupBy("geo", "quadkey").agg(
        F.expr(f"{map_sql} AS _choices"), F.expr("max(_n) AS _n")
    )
    joined = skew_aware_join(
        universe, materialize(leaf_lookup), ["geo", "quadkey"], "_n"
    )
    joined = joined.withColumn(
        "_choice", F.expr(f"try_element_at(_choices, {cut_key})")
    )
    return joined.select(*universe.columns, "_choice.*")


def tile_child_counts(
    universe: DataFrame, rules: TurfRules = DEFAULT_RULES
) -> DataFrame:
    """Count targets (``ct``) in each non-empty child (``small``) of each parent tile (``big``)."""
    leaves = leaf_counts(universe, rules.scope)
    tiles = tile_counts(leaves, rules.scope, rules.min_zoom, rules.max_zoom)
    return tiles.filter(f"zoom > {rules.min_zoom}").selectExpr(
        *rules.scope, "zoom", "left(tile, zoom - 1) AS big", "tile AS small", "n AS ct"
    )


def max_child_density(
    universe: DataFrame, rules: TurfRules = DEFAULT_RULES
) -> DataFrame:
    """Return the split rule's maximum child count (``max_ct``) for each target and child zoom."""
    level_structs = ", ".join(
        f"named_struct('zoom', {zoom}, 'max_ct', fullest_{zoom})"
        for zoom in rules.child_zooms
    )
    level_array = (
        f"CAST(array({level_structs}) AS array<struct<zoom int, max_ct bigint>>)"
    )
    join_keys = [*rules.scope, "quadkey"]
    joined = universe.select("id", *join_keys).join(
        leaf_levels(universe, rules), join_keys, "left"
    )
    return joined.selectExpr(*rules.cut_by, "id", f"inline({level_array})")


def capped_turfs(
    points: DataFrame, cap: int, min_zoom: int = DEFAULT_RULES.min_zoom
) -> DataFrame:
    """Split every tile with more than ``cap`` points, down to the deepest quadkey zoom.

    ``points`` has ``id``, ``geo`` and a full-length ``quadkey``, and is read twice. ``over_cap``
    flags co-located addresses that cannot be separated at any zoom.
    """
    levels = with_level_counts(leaf_counts(points), ["geo"], min_zoom, DEEPEST_ZOOM)
    zoom_conditions = {
        zoom + 1: f"n_{zoom} > {cap}" for zoom in range(min_zoom, DEEPEST_ZOOM)
    }
    leaves = _assign_deepest_turf(levels, {min_zoom: "true", **zoom_conditions})
    leaves = leaves.selectExpr("geo", "quadkey", "turf", "tile_count AS n")
    return points.join(leaves, ["geo", "quadkey"]).selectExpr(
        "id", "geo", "turf", "length(turf) AS zoom", "n", f"n > {cap} AS over_cap"
    )
