"""Greedy nearest-first matching of seekers to capacity-constrained places.

The result is equivalent to sorting all pairs in a group by distance, seeker and place, then
accepting each pair if the seeker is unmatched and the place has capacity. The cross join is never
built: a pair is *stable* once each side is the other's best remaining choice, and accepting stable
pairs in any order yields the same matching. Each pass picks a strategy based on the group's
remaining rows:

* large on both sides: two distributed nearest-neighbor joins resolve most matches;
* few positions on one side: those rows and their nearest candidates go to one task, which handles
  the contended places and co-located addresses that would take many passes of joins;
* small: the whole group is matched in one task.

All three use the same rounded distance and tie-breaking, so the strategy never affects the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgrid.functions.sphere import (
    coarse_distance_m,
    coarse_distances_m,
    unit_vector,
    valid_position,
)
from doorgrid.operators.nearest import DISTANCE_EPSILON, PointIndex
from doorgrid.operators.ranking import top_k_per_group
from doorgrid.sources.scratch import materialize

# Approximate maximum number of rows per group processed in one task.
TASK_ROWS = 30_000
# Minimum and maximum number of candidates per position on the smaller side in one pass.
# For up to 1,000 rows, Spark applies the rank limit before the shuffle, so no task receives all
# the rows at one position.
SHORTLIST_LENGTHS = (8, 1000)
# Maximum seekers matched to a place in one pass of joins. The rest are deferred to the next pass.
INTAKE_PER_PASS = 8


def match_nearest_first(
    seekers: DataFrame,
    places: DataFrame,
    group_cols: Sequence[str],
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Match seekers to places in the same group, nearest pairs first.

    Args:
        seekers: Rows with ``group_cols``, ``seeker``, ``lat`` and ``lon``.
        places: Rows with ``group_cols``, ``place``, ``room`` (capacity), ``lat`` and ``lon``. A
            place may have a few rows with different positions and the same ``room``; distance is
            measured to the nearest one.
        group_cols: The grouping columns. At least one is required.
        task_rows: The maximum row count for a group to be matched entirely in one task.

    Returns:
        ``group_cols``, ``seeker``, ``place`` and ``distance_m`` for every matched seeker.
    """
    group_cols = list(group_cols)
    participants = seekers.unionByName(
        places.filter("room > 0"), allowMissingColumns=True
    )
    participants = materialize(
        participants.filter(valid_position()).dropna(subset=group_cols)
    )
    matches = participants.limit(0).selectExpr(
        *group_cols, "seeker", "place", "0D AS distance_m"
    )
    while True:
        groups = materialize(_active_groups(participants, group_cols, task_rows))
        shortlist_sizes = dict(
            groups.groupBy("shape").agg(F.min("shortlist")).collect()
        )
        pair_dfs = [
            _find_stable_pairs(
                participants.join(
                    groups.filter(F.col("shape") == shape), group_cols, "left_semi"
                ),
                group_cols,
                shape,
                shortlist_size,
            )
            for shape, shortlist_size in shortlist_sizes.items()
        ]
        stable_pairs = materialize(
            reduce(DataFrame.unionByName, pair_dfs, matches.limit(0))
        )
        matches = matches.unionByName(stable_pairs)
        if shortlist_sizes.keys() <= {"small"}:
            return matches
        pending = participants.join(
            groups.filter("shape != 'small'"), group_cols, "left_semi"
        )
        participants = materialize(_remove_matched(pending, stable_pairs, group_cols))


def _active_groups(
    participants: DataFrame, group_cols: list[str], task_rows: int
) -> DataFrame:
    """Return the ``shape`` and shortlist size of each group that still has seekers and places."""
    min_shortlist, max_shortlist = SHORTLIST_LENGTHS
    positions = participants.groupBy(
        *group_cols, "lat", "lon", F.expr("isnull(place) AS seeking")
    ).count()
    counts = positions.groupBy(*group_cols).agg(
        F.expr("sum(count) AS parties"),
        F.expr("count_if(seeking) AS seekers"),
        F.expr("count_if(NOT seeking) AS places"),
    )
    return counts.filter("seekers > 0 AND places > 0").selectExpr(
        *group_cols,
        f"least({task_rows} DIV least(seekers, places), {max_shortlist}) AS shortlist",
        f"""CASE WHEN parties <= {task_rows} THEN 'small'
                 WHEN shortlist < {min_shortlist} THEN 'large'
                 WHEN seekers <= places THEN 'few_seekers'
                 ELSE 'few_places' END AS shape""",
    )


def _find_stable_pairs(
    participants: DataFrame, group_cols: list[str], shape: str, shortlist_size: int
) -> DataFrame:
    seekers = participants.filter("seeker IS NOT NULL").select(
        *group_cols, "seeker", "lat", "lon"
    )
    points = participants.filter("place IS NOT NULL").select(
        *group_cols, "place", "room", "lat", "lon"
    )
    if shape == "large":
        return _pair_by_joins(seekers, points, group_cols)
    if shape == "few_seekers":
        participants = _shortlist(
            seekers, "seeker", points, "place", group_cols, shortlist_size
        )
    elif shape == "few_places":
        participants = _shortlist(
            points, "place", seekers, "seeker", group_cols, shortlist_size
        )
    return _pair_in_tasks(participants, group_cols)


def _pair_by_joins(
    seekers: DataFrame, points: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Match seekers whose nearest place has capacity for them and for all closer seekers."""
    place_keys = ["place", *group_cols]
    index = PointIndex(points, group_cols, ["place"], coarse=True)
    nearest_places = index.nearest(seekers, ["seeker", *group_cols])
    nearest_places = materialize(
        nearest_places.select(*place_keys, "seeker", "distance_m")
    )
    nearest_seekers = (
        PointIndex(seekers, group_cols, ["seeker"], INTAKE_PER_PASS, coarse=True)
        .nearest(
            points.join(nearest_places, place_keys, "left_semi"),
            ["lat", "lon", *place_keys],
        )
        .groupBy(*place_keys, "room", "seeker")
        .agg(F.expr("min(distance_m) AS distance_m"))
    )
    ranked = top_k_per_group(
        nearest_seekers, place_keys, ["distance_m", "seeker"], INTAKE_PER_PASS
    )
    return nearest_places.join(
        ranked.filter("rank <= room"), [*place_keys, "seeker"], "left_semi"
    )


def _shortlist(
    small_df: DataFrame,
    small_key: str,
    large_df: DataFrame,
    large_key: str,
    group_cols: list[str],
    k: int,
) -> DataFrame:
    """Keep the first ``k`` ids at each ``small_df`` position and their ``k`` nearest candidates.

    ``last_<large_key>`` is a position's last candidate. While it is still available, no row outside
    the shortlist can be the best match. The k-th id at a position is flagged with ``waits``: it is
    deferred and acts as a placeholder for the truncated rows.
    """
    position_keys = ["lat", "lon", *group_cols]
    index_points = large_df.selectExpr(*position_keys, f"{large_key} AS listed")
    index = PointIndex(index_points, group_cols, ["listed"], k, coarse=True)
    neighbors = materialize(
        index.nearest(small_df.select(*position_keys).distinct(), position_keys)
    )
    last_candidates = neighbors.filter(f"rank = {k}").selectExpr(
        *position_keys, f"listed AS last_{large_key}"
    )
    candidates = large_df.join(
        neighbors.withColumnRenamed("listed", large_key),
        [*group_cols, large_key],
        "left_semi",
    )

    top_k = top_k_per_group(small_df, position_keys, [small_key], k)
    placeholders = top_k.filter(f"rank = {k}").selectExpr(
        *position_keys, f"{small_key} AS stand_in"
    )
    selected = (
        small_df.join(top_k, [*group_cols, small_key], "left_semi")
        .join(last_candidates, position_keys, "left")
        .join(placeholders, position_keys, "left")
        .withColumn("waits", F.expr(f"{small_key} >= stand_in"))
    )
    return selected.unionByName(candidates, allowMissingColumns=True)


def _remove_matched(
    participants: DataFrame, matches: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Return the unmatched seekers and the places with remaining capacity."""
    match_counts = matches.groupBy(*group_cols, "place").agg(
        F.expr("count(*) AS taken")
    )
    seekers = participants.filter("seeker IS NOT NULL").join(
        matches, [*group_cols, "seeker"], "left_anti"
    )
    places = participants.filter("place IS NOT NULL").join(
        match_counts, [*group_cols, "place"], "left"
    )
    places = places.withColumn("room", F.expr("room - coalesce(taken, 0)")).drop(
        "taken"
    )
    return seekers.unionByName(places.filter("room > 0"))


def _pair_in_tasks(participants: DataFrame, group_cols: list[str]) -> DataFrame:
    seeker_cols = [*group_cols, "seeker", "lat", "lon"]
    schema = participants.selectExpr(
        *seeker_cols, "place", "lat AS place_lat", "lon AS place_lon"
    ).schema

    def match_group(group: pa.Table) -> pa.Table:
        seekers = group.filter(group["seeker"].is_valid()).sort_by("seeker")
        points = group.filter(group["place"].is_valid()).sort_by("place")
        seeker_indices, point_indices = zip(
            *_match_by_nearest_neighbor_chain(seekers, points)
        )
        matched_seekers = seekers.select(seeker_cols).take(list(seeker_indices))
        matched_points = points.select(["place", "lat", "lon"]).take(
            list(point_indices)
        )
        return pa.table(
            [*matched_seekers.columns, *matched_points.columns], schema.names
        )

    pairs = (
        participants.withColumns(unit_vector())
        .groupBy(*group_cols)
        .applyInArrow(match_group, schema)
    )
    distance = coarse_distance_m("lat", "lon", "place_lat", "place_lon")
    return pairs.select(*group_cols, "seeker", "place", distance.alias("distance_m"))


class _MatchingSide:
    """In-memory positions for one side of a matching. Exhausted rows get infinite vectors."""

    def __init__(self, rows: pa.Table, other_rows: pa.Table, other_key: str) -> None:
        self.vectors = np.array([rows[axis] for axis in "xyz"])
        self.degrees = np.array([rows["lat"], rows["lon"]])
        self.waits = np.zeros(len(rows), dtype=bool)
        if "waits" in rows.column_names:
            self.waits = np.array(rows["waits"].fill_null(False))
        self._list_ends = np.full(len(rows), -1)
        if f"last_{other_key}" in rows.column_names:
            last_indices = pc.index_in(
                rows[f"last_{other_key}"], other_rows[other_key].combine_chunks()
            )
            self._list_ends = np.array(last_indices.fill_null(-1))

    def nearest_to(self, other: _MatchingSide, origins: slice) -> int:
        """Return the index of the available row nearest to any of ``other``'s ``origins`` rows.

        Chord distance is a cheap prefilter. Candidates are ranked by rounded distance, then index.
        """
        x, y, z = self.vectors
        per_origin = (
            (x - a) ** 2 + (y - b) ** 2 + (z - c) ** 2
            for a, b, c in other.vectors.T[origins]
        )
        sq_chords = reduce(np.minimum, per_origin)
        candidates = np.flatnonzero(
            sq_chords <= (np.sqrt(sq_chords.min()) + float(DISTANCE_EPSILON)) ** 2
        )
        distances_m = coarse_distances_m(
            other.degrees[:, origins, None], self.degrees[:, None, candidates]
        )
        return int(candidates[distances_m.min(axis=0).argmin()])

    def use_up(self, rows: slice) -> None:
        """Exclude rows from further searches, except placeholders for truncated rows."""
        self.vectors[:, rows] = np.where(
            self.waits[rows], self.vectors[:, rows], np.inf
        )

    def sees_its_best(self, rows: slice, other: _MatchingSide) -> bool:
        """Return whether the best match for these rows is guaranteed to be present in ``other``."""
        last_indices = self._list_ends[rows]
        return bool(
            np.isfinite(other.vectors[0, last_indices[last_indices >= 0]]).all()
        )


def _match_by_nearest_neighbor_chain(
    seeker_table: pa.Table, point_table: pa.Table
) -> list[tuple[int, int]]:
    """Return row indices of stable pairs using the nearest-neighbor chain algorithm.

    Both tables must be sorted by id. From any seeker, step to its nearest place, then to that
    place's nearest seeker, and so on. Distances never increase, so the chain ends at mutual nearest
    neighbors. If either has exhausted its shortlist, or the chain reaches a placeholder row, the
    chain is deferred to the next pass.
    """
    seekers = _MatchingSide(seeker_table, point_table, "place")
    points = _MatchingSide(point_table, seeker_table, "seeker")
    _, offsets, point_to_place = np.unique(
        point_table["place"], return_index=True, return_inverse=True
    )
    place_slices = [
        slice(*bounds) for bounds in zip(offsets, [*offsets[1:], len(point_to_place)])
    ]
    capacity = np.array(point_table["room"])[offsets]
    eligible = ~seekers.waits
    chain, pairs = [], []
    while capacity.any() and eligible.any():
        chain = chain or [int(eligible.argmax())]
        seeker_slice = slice(chain[-1], chain[-1] + 1)
        point_idx = points.nearest_to(seekers, seeker_slice)
        place_slice = place_slices[point_to_place[point_idx]]
        nearest_seeker = (
            None if points.waits[point_idx] else seekers.nearest_to(points, place_slice)
        )
        if nearest_seeker not in (None, chain[-1]) and eligible[nearest_seeker]:
            chain.append(nearest_seeker)
        elif (
            nearest_seeker == chain[-1]
            and seekers.sees_its_best(seeker_slice, points)
            and points.sees_its_best(place_slice, seekers)
        ):
            pairs.append((chain.pop(), point_idx))
            eligible[seeker_slice] = False
            seekers.use_up(seeker_slice)
            capacity[point_to_place[point_idx]] -= 1
            if not capacity[point_to_place[point_idx]]:
                points.use_up(place_slice)
        else:
            eligible[chain], chain = False, []
    return pairs
