"""Exact nearest-neighbor joins that need neither a distance limit nor a cross join.

Candidates are sorted along a Z-order curve and split into *leaves* of a few rows. Consecutive
leaves are aggregated into a tree of *nodes*. Each node stores a bounding box of its points and a
*core*, a bounding sphere of ``k`` of them. A search runs one equi-join per level: the cores give
each query an upper bound on its search distance, and nodes whose bounding box is beyond that bound
are pruned. Since nodes hold a fixed number of rows rather than a fixed area, the work per query
stays small in a dense city centre, in a skewed geo with a third of all rows, and for an outlier
that was geocoded onto another continent.

Bounds are chord lengths on the unit sphere. The final ranking uses great-circle metres.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from doorgrid.functions.sphere import (
    chord,
    coarse_distance_m,
    distance_m,
    unit_vector,
    valid_position,
)
from doorgrid.functions.tiles import z_order
from doorgrid.operators.ranking import ROW_BITS, top_k_per_group, with_sorted_row_ids
from doorgrid.sources.scratch import materialize
from doorgrid.sources.sizing import estimate_partition_count

# Target input size per search task, measured on the source tables of the queries.
QUERY_BYTES_PER_TASK = 32 << 20

# Margin for floating-point error in a chord length, about 60 micrometres.
DISTANCE_EPSILON = "1e-11"


def _length(component: str) -> str:
    """Return SQL for the length of a vector, given its component along axis ``{a}``."""
    return "sqrt({})".format(
        " + ".join(f"pow({component.format(a=a)}, 2D)" for a in "xyz")
    )


# Chord distance from a query to a point, and its min and max to a node's bounding box and core.
POINT_DISTANCE = _length("_q{a} - _{a}")
MIN_BOX_DISTANCE = _length("greatest(_low_{a} - _q{a}, _q{a} - _high_{a}, 0D)")
MAX_BOX_DISTANCE = _length("greatest(_high_{a} - _q{a}, _q{a} - _low_{a})")
MIN_CORE_DISTANCE = _length("_q{a} - _core_{a}") + " - _core_radius"
MAX_CORE_DISTANCE = _length("_q{a} - _core_{a}") + " + _core_radius"

_ROW_IN_PARTITION = f"(_slot & {2**ROW_BITS - 1})"
_PARTITION_ID = f"shiftright(_slot, {ROW_BITS})"


class PointIndex:
    """A materialized spatial index of candidate points, reusable across query tables.

    Args:
        points: The candidates, with ``lat`` and ``lon``. Rows without a valid position are
            dropped. The other columns are included in the join result, so apart from ``within``
            their names must not collide with the query columns.
        within: Join keys that a query and its candidates must share. Null keys never match.
        tie_break: Columns that order candidates at the same distance.
        k: Number of neighbors to return per query.
        coarse: Round distances as :func:`doorgrid.functions.sphere.coarse_distance_m` does.
    """

    # A leaf holds 16 points, or more if k requires it. Fan-out is 16, and up to 64 at the root.
    leaf_bits = 4
    fan_out_bits = 4
    top_fan_out_bits = 6

    # A level with at most this many nodes, about 10 MB, is broadcast. Larger ones are shuffled.
    broadcast_nodes = 80_000

    # SQL predicates for whether a core, a node or a point is eligible for a query.
    _core_counts = _node_counts = _point_counts = "true"

    def __init__(
        self,
        points: DataFrame,
        within: Sequence[str],
        tie_break: Sequence[str],
        k: int = 1,
        coarse: bool = False,
    ) -> None:
        if k < 1:
            raise ValueError("k must be positive")
        self.within = list(within)
        self.tie_break = list(tie_break)
        self.k = k
        self._distance = coarse_distance_m if coarse else distance_m
        self._payload = [c for c in points.columns if c not in (*within, "lat", "lon")]

        candidates = self._thin_stacks(
            points.filter(valid_position()).dropna(subset=self.within)
        )
        with_z_order = candidates.withColumn("_curve", z_order())
        sort_cols = [*within, "_curve", "lat", "lon", *tie_break]
        sorted_points = with_sorted_row_ids(with_z_order, sort_cols).drop("_curve")
        materialized = materialize(
            sorted_points.withColumnsRenamed({"lat": "_lat", "lon": "_lon"})
        )
        self._size = self._measure(materialized)

        # Compact the row id gaps between partitions, so a right shift gives the node id at a level.
        row_id = F.expr(
            f"shiftleft({_PARTITION_ID}, {self._size.last_row.bit_length()}) + {_ROW_IN_PARTITION}"
        )
        self._points = materialized.withColumns(
            {"_slot": row_id, **unit_vector("_lat", "_lon", "_")}
        )
        self._shifts = [max(self.leaf_bits, (k - 1).bit_length())]
        while self._size.largest_group >> self._shifts[-1] > 2**self.top_fan_out_bits:
            self._shifts.append(self._shifts[-1] + self.fan_out_bits)
        self._nodes = materialize(self._summarize())

    @property
    def tables(self) -> tuple[DataFrame, DataFrame]:
        """The point and node tables of the index. Both have the ``within`` columns."""
        return self._points, self._nodes

    def over(self, points: DataFrame, nodes: DataFrame) -> PointIndex:
        """Return a copy backed by subsets of :attr:`tables`, which must contain whole groups."""
        subset = copy.copy(self)
        subset._points, subset._nodes = points, nodes
        return subset

    def nearest(
        self,
        queries: DataFrame,
        key: Sequence[str],
        max_distance_m: float | None = None,
        tolerance: float = 0.0,
        itself: str | None = None,
    ) -> DataFrame:
        """Join each query to its ``k`` nearest candidates, or to all if there are fewer.

        Args:
            queries: Rows with ``lat``, ``lon`` and the ``within`` columns. Queries without a valid
                position or without a candidate produce no rows.
            key: Columns that uniquely identify a query, the most selective first.
            max_distance_m: Exclude candidates beyond this distance.
            tolerance: Prune more nodes, and accept approximate neighbors up to ``1 + tolerance``
                times as far as the exact ones.
            itself: SQL predicate that identifies the query's single self-match. That candidate is
                excluded, leaving ``k - 1`` neighbors.

        Returns:
            The query and candidate columns, plus ``distance_m`` and ``rank``.
        """
        max_chord = chord(math.inf if max_distance_m is None else max_distance_m)
        lower_bound = MIN_BOX_DISTANCE
        upper_bound = f"if({self._core_counts}, {MAX_CORE_DISTANCE}, NULL)"
        if tolerance:
            # Inflate the lower bound, capped at the distance limit and the node's own upper bound.
            inflated_bound = f"least({MIN_BOX_DISTANCE} * {1 + tolerance}D, {max_chord}D, {upper_bound})"
            lower_bound = f"greatest({MIN_BOX_DISTANCE}, {inflated_bound})"
        leaves = self._find_leaves(queries, key, max_chord, lower_bound, upper_bound)
        matches = self._open_leaves(leaves, POINT_DISTANCE, queries.columns)
        if max_distance_m is not None:
            matches = matches.filter(F.col("distance_m") <= max_distance_m)
        if itself:
            matches = matches.filter(f"NOT ({itself})")
        return top_k_per_group(
            matches, key, ["distance_m", *self.tie_break], self.k - bool(itself)
        )

    def farthest(self, queries: DataFrame, key: Sequence[str]) -> DataFrame:
        """Join each query to its single farthest candidate by searching on negated distances."""
        leaves = self._find_leaves(
            queries, key, 0.0, f"-{MAX_BOX_DISTANCE}", f"-({MIN_CORE_DISTANCE})"
        )
        matches = self._open_leaves(leaves, f"-{POINT_DISTANCE}", queries.columns)
        return top_k_per_group(
            matches, key, [F.desc("distance_m"), *self.tie_break], 1
        ).drop("rank")

    def _thin_stacks(self, points: DataFrame) -> DataFrame:
        """Keep the first ``k`` points per position and group; the rest can never be selected."""
        position_cols = ["lat", "lon", *self.within]
        return top_k_per_group(
            points, position_cols, self.tie_break, self.k, "_place"
        ).drop("_place")

    def _measure(self, points: DataFrame) -> Row:
        group_stats = points.groupBy(*self.within).agg(
            F.expr("count(*) AS _points"),
            F.expr(f"max({_ROW_IN_PARTITION}) AS _row"),
            F.expr(f"max({_PARTITION_ID}) - min({_PARTITION_ID}) + 1 AS _parts"),
        )
        return group_stats.selectExpr(
            "coalesce(sum(_points), 0) AS points",
            "coalesce(max(_points), 0) AS largest_group",
            "coalesce(max(_row), 0) AS last_row",
            "coalesce(sum(_parts), 0) AS stretches",
        ).first()

    def _mark_cores(self, members: DataFrame) -> DataFrame:
        """Flag each node's first ``k`` points, which are adjacent in Z-order, as its core."""
        return members.selectExpr("*", f"_offset < {self.k} AS _in_core")

    def _node_fields(self) -> dict[str, str]:
        """Return the SQL aggregates that describe a node, keyed by column name."""
        core_min = "min(if(_in_core, _{a}, NULL))"
        core_max = "max(if(_in_core, _{a}, NULL))"
        radius = _length(f"{core_max} - {core_min}") + " / 2"
        fields = {"_core_radius": f"if(count_if(_in_core) = {self.k}, {radius}, NULL)"}
        for axis in "xyz":
            fields[f"_low_{axis}"] = f"min(_{axis})"
            fields[f"_high_{axis}"] = f"max(_{axis})"
            fields[f"_core_{axis}"] = f"({core_min} + {core_max}) / 2".format(a=axis)
        return fields

    def _summarize(self) -> DataFrame:
        """Build one row per leaf and node, with its parent id. Top-level nodes have parent 0."""
        parents = [f"shiftright(_slot, {shift})" for shift in self._shifts[1:]] + ["0L"]
        stack_args = ", ".join(
            f"{level}, shiftright(_slot, {shift}), {parent}, _slot & {2**shift - 1}"
            for level, (shift, parent) in enumerate(zip(self._shifts, parents))
        )
        members = self._points.selectExpr(
            "*",
            f"stack({len(parents)}, {stack_args}) AS (_level, _node, _parent, _offset)",
        )
        nodes = self._mark_cores(members).groupBy(
            *self.within, "_level", "_parent", "_node"
        )
        return nodes.agg(
            *(F.expr(f"{sql} AS {name}") for name, sql in self._node_fields().items())
        )

    def _nodes_at(self, level: int) -> DataFrame:
        """Return the nodes at ``level``, with a broadcast hint if there are few enough.

        The size estimate allows for at most two partly filled nodes per group and partition.
        """
        max_nodes = (
            self._size.points >> self._shifts[level]
        ) + 2 * self._size.stretches
        nodes = self._nodes.filter(f"_level = {level}")
        return F.broadcast(nodes) if max_nodes <= self.broadcast_nodes else nodes

    def _find_leaves(
        self,
        queries: DataFrame,
        key: Sequence[str],
        initial_bound: float,
        lower_bound: str,
        upper_bound: str,
    ) -> DataFrame:
        """Traverse the tree to find each query's candidate leaves, returned in ``_parent``.

        ``lower_bound`` and ``upper_bound`` are SQL for a node's best-case and guaranteed distance.
        As long as the levels are broadcast, the queries stay sorted and are not shuffled again.
        """
        # A literal 0 would be constant-folded, leaving an ungrouped search with no join key.
        initial_cols = {
            "_parent": F.expr("floor(0 * lat)"),
            "_bound": F.expr(f"{initial_bound}D"),
        }
        # Queries are small but compute-heavy, so repartition even a small table over all CPU cores.
        frontier = (
            queries.filter(valid_position())
            .repartition(estimate_partition_count(queries, QUERY_BYTES_PER_TASK), *key)
            .sortWithinPartitions(*key)
            .withColumns({**initial_cols, **unit_vector(prefix="_q")})
        )
        key_sql = ", ".join(key)
        frontier_cols = [*queries.columns, "_qx", "_qy", "_qz", "_bound"]
        tightest_bound = F.expr(
            f"min(least(_bound, {upper_bound})) OVER (PARTITION BY {key_sql})"
        )
        within_bound = f"_at_best <= _bound + {DISTANCE_EPSILON}"
        for level in reversed(range(len(self._shifts))):
            children = (
                frontier.join(self._nodes_at(level), ["_parent", *self.within])
                .selectExpr("*", f"{lower_bound} AS _at_best")
                .filter(f"{within_bound} AND {self._node_counts}")
                .withColumn("_bound", tightest_bound)
                .filter(within_bound)
            )
            frontier = self._skip_stacked(children, key_sql).selectExpr(
                *frontier_cols, "_node AS _parent"
            )
        return frontier

    def _skip_stacked(self, children: DataFrame, key_sql: str) -> DataFrame:
        """Return ``children`` unchanged: co-located points were limited to ``k`` at build time."""
        return children

    def _open_leaves(
        self, leaves: DataFrame, distance_sql: str, query_cols: Sequence[str]
    ) -> DataFrame:
        points = self._points.selectExpr(
            "*", f"shiftright(_slot, {self._shifts[0]}) AS _parent"
        )
        distance = self._distance("lat", "lon", "_lat", "_lon")
        return (
            leaves.join(points, ["_parent", *self.within])
            .filter(
                f"{distance_sql} <= _bound + {DISTANCE_EPSILON} AND {self._point_counts}"
            )
            .select(*query_cols, *self._payload, distance.alias("distance_m"))
        )


class ExpiringPointIndex(PointIndex):
    """A spatial index of points that have an expiry time.

    Points have a non-null ``open_until`` and queries an ``asked_at``; a query matches only points
    with ``open_until >= asked_at``. Expired points are filtered out during the search, so the
    next nearest ones are returned instead.
    """

    _core_counts = "_core_until >= asked_at"
    _node_counts = "_last_until >= asked_at"
    _point_counts = "open_until >= asked_at"

    def _thin_stacks(self, points: DataFrame) -> DataFrame:
        """Keep all co-located points, since any may be needed once higher-ranked ones expire."""
        return points

    def _mark_cores(self, members: DataFrame) -> DataFrame:
        """Use each node's ``k`` latest-expiring points as its core, to maximize its lifetime."""
        node_key = ["_node", "_level", *self.within]
        cores = top_k_per_group(
            members, node_key, [F.desc("open_until"), "_slot"], self.k, "_in_core"
        )
        cores = cores.withColumn("_in_core", F.lit(True))
        return members.withColumn("_in_core", F.lit(False)).unionByName(cores)

    def _node_fields(self) -> dict[str, str]:
        return {
            **super()._node_fields(),
            "_core_until": "min(if(_in_core, open_until, NULL))",
            "_last_until": "max(open_until)",
            "_stack_lat": "if(min(_lat) = max(_lat), min(_lat), NULL)",
            "_stack_lon": "if(min(_lon) = max(_lon), min(_lon), NULL)",
        }

    def _skip_stacked(self, children: DataFrame, key_sql: str) -> DataFrame:
        """Prune co-located nodes after the first with ``k`` unexpired points, which wins ties."""
        has_k_points = f"_core_radius IS NOT NULL AND {self._core_counts}"
        position_window = f"PARTITION BY {key_sql}, _stack_lat, _stack_lon"
        with_cutoff = children.selectExpr(
            "*",
            f"min(if({has_k_points}, _node, NULL)) OVER ({position_window}) AS _full",
        )
        return with_cutoff.filter(
            "_stack_lat + _stack_lon IS NULL OR _full IS NULL OR _node <= _full"
        )
