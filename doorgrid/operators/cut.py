"""End-to-end turf-cutting pipeline, from a target universe to numbered lists."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgrid.columns import FINAL_TURF, INITIAL_TURF, INITIAL_COUNT, LAT, LON
from doorgrid.operators.density import assign_turfs
from doorgrid.operators.lists import turf_members, turf_register, with_lists
from doorgrid.operators.reassign import choose_moves, final_turf, reassign_small_turfs
from doorgrid.rules import DEFAULT_RULES, TurfRules
from doorgrid.sources.scratch import materialize


class Cut:
    """The DataFrames of one turf cut, each built on first access and then reused.

    Args:
        universe: One row per ``id`` with ``geo``, coordinates and a ``quadkey`` at maximum zoom.
            Additional columns are passed through, so select only those that are needed.
        rules: The turf-cutting configuration.
    """

    def __init__(self, universe: DataFrame, rules: TurfRules = DEFAULT_RULES) -> None:
        self._universe = universe
        self.rules = rules

    @cached_property
    def assigned(self) -> DataFrame:
        """Every target with its zoom, its initial turf and that turf's size."""
        return materialize(assign_turfs(materialize(self._universe), self.rules))

    @cached_property
    def reassigned(self) -> DataFrame:
        """Every target with both its initial and final turf."""
        return reassign_small_turfs(self.assigned, self.rules)

    @cached_property
    def members(self) -> DataFrame:
        """The targets assigned to a final turf, with the turf key in ``turf``."""
        return turf_members(self.reassigned, FINAL_TURF, self.rules)

    @cached_property
    def turfs(self) -> DataFrame:
        """One row per final ``turf``, with its size ``n``, ``rank`` and ``list_label``."""
        return turf_register(self.reassigned, FINAL_TURF, self.rules)

    @cached_property
    def lists(self) -> DataFrame:
        """Every target with its final turf and that turf's size and label."""
        return with_lists(self.reassigned, self.turfs, FINAL_TURF, self.rules)


def assign_final_turfs(
    assigned: DataFrame, rules: TurfRules = DEFAULT_RULES
) -> DataFrame:
    """Run stage two: add the initial list and final turf to the materialized stage one output.

    The search reads only ids, coordinates and turfs. Each small turf's few moves are attached to
    its label row as a map, so the full rows are joined once and written only as the final result.
    """
    turfs = turf_register(assigned, INITIAL_TURF, rules)
    turf_key = [*rules.cut_by, "geo", "turf"]
    search_cols = ["id", *rules.scope, *rules.barriers, LAT, LON, INITIAL_TURF]
    if rules.candidate_filter:
        search_cols.append(f"({rules.candidate_filter}) AS _followable")
        rules = replace(rules, candidate_filter="_followable")
    points = with_lists(assigned.selectExpr(*search_cols), turfs, INITIAL_TURF, rules)
    points = materialize(points.filter(f"{rules.is_small()} OR {rules.is_workable()}"))
    moves = (
        choose_moves(points, rules)
        .withColumnRenamed(INITIAL_TURF, "turf")
        .groupBy(*turf_key)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(id, secondary_quadkey))) AS _moves"
            )
        )
    )
    turfs = materialize(turfs.join(moves, turf_key, "left"))
    reassigned = (
        with_lists(assigned, turfs, INITIAL_TURF, rules, carry=["_moves"])
        .withColumn(FINAL_TURF, final_turf("try_element_at(_moves, id)", rules))
        .drop(INITIAL_COUNT, "_moves")
    )
    return reassigned.withColumnRenamed("quadkey", "max_zoom_level_quadkey")


def assign_final_lists(
    reassigned: DataFrame, rules: TurfRules = DEFAULT_RULES
) -> DataFrame:
    """Run stage three: add the final turf's size and label to the materialized stage two output."""
    return with_lists(
        reassigned, turf_register(reassigned, FINAL_TURF, rules), FINAL_TURF, rules
    )
