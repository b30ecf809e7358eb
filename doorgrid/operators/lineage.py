"""Track changes to targets, turfs and labels between runs.

The comparisons take rows of two runs in one table: ``run`` is 0 before a re-turf and 1 after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgrid.columns import FINAL_TURF, FINAL_LIST
from doorgrid.operators.lists import list_label
from doorgrid.operators.ranking import rank_turfs
from doorgrid.rules import DEFAULT_RULES
from doorgrid.sources.scratch import materialize

REGISTER_COLUMNS = (
    "geo",
    "turf",
    "n",
    "rank",
    "list_label",
    "inherited_from",
    "retired",
)


def _pivot_old_and_new(df: DataFrame, fields: str) -> DataFrame:
    """Return one row per id, with each run's fields in the ``old`` and ``new`` structs."""
    old = df.filter("run = 0").selectExpr("id", f"struct({fields}) AS old")
    new = df.filter("run = 1").selectExpr("id", f"struct({fields}) AS new")
    return old.join(new, "id", "full")


def list_differences(lists: DataFrame) -> DataFrame:
    """Return the targets that were added, removed, moved to another turf, or only relabeled."""
    case = """CASE WHEN old IS NULL THEN 'added'
                   WHEN new IS NULL THEN 'removed'
                   WHEN NOT (old.geo <=> new.geo AND old.turf <=> new.turf) THEN 'moved'
                   WHEN NOT old.list <=> new.list THEN 'relabeled' END"""
    diff_cols = [
        f"{s}.{f} AS {s}_{f}" for f in ("geo", "turf", "list") for s in ("old", "new")
    ]
    paired = _pivot_old_and_new(
        lists, f"geo, {FINAL_TURF} AS turf, {FINAL_LIST} AS list"
    )
    classified = paired.selectExpr("id", f"{case} AS change_kind", *diff_cols)
    return classified.filter("change_kind IS NOT NULL")


def turf_overlaps(members: DataFrame) -> DataFrame:
    """Count ``shared`` ids per old and new turf pair in a geo, materialized for later joins."""
    paired = _pivot_old_and_new(members, "geo, turf").filter("old.geo = new.geo")
    turf_pairs = paired.selectExpr(
        "old.geo AS geo", "old.turf AS old_turf", "new.turf AS new_turf"
    )
    return materialize(
        turf_pairs.groupBy(*turf_pairs.columns).agg(F.expr("count(*) AS shared"))
    )


def turf_lineage(overlaps: DataFrame, sizes: DataFrame) -> DataFrame:
    """Classify each overlap as kept, split, merged or mixed. ``sizes`` must cover both runs."""
    joined = overlaps
    for run, side in enumerate(("old", "new")):
        join_keys = ["geo", f"{side}_turf"]
        overlap_flags = overlaps.groupBy(*join_keys).agg(
            F.expr(f"count(*) > 1 AS {side}_has_more")
        )
        counts = (
            sizes.filter(f"run = {run}")
            .select("geo", "turf", "n")
            .toDF(*join_keys, f"{side}_count")
        )
        joined = joined.join(
            materialize(overlap_flags.join(counts, join_keys)), join_keys
        )
    lineage = """CASE WHEN old_has_more AND new_has_more THEN 'mixed'
                      WHEN old_has_more THEN 'split'
                      WHEN new_has_more THEN 'merged'
                      ELSE 'kept' END"""
    return joined.selectExpr(
        *overlaps.columns, "old_count", "new_count", f"{lineage} AS lineage"
    )


def init_register(turfs: DataFrame) -> DataFrame:
    """Create a label register with all of the given numbered turfs marked active."""
    defaults = {"inherited_from": F.lit(None).cast("string"), "retired": F.lit(False)}
    return turfs.withColumns(defaults).select(*REGISTER_COLUMNS)


def _largest_overlaps(overlaps: DataFrame, group_col: str, match_col: str) -> DataFrame:
    best_match = F.expr(f"min(struct(-shared, {match_col})).{match_col} AS {match_col}")
    return overlaps.groupBy("geo", group_col).agg(best_match)


def inherit_labels(
    register: DataFrame,
    new_turfs: DataFrame,
    overlaps: DataFrame,
    max_zoom: int = DEFAULT_RULES.max_zoom,
) -> DataFrame:
    """Return the updated label register after a re-turf.

    A new turf inherits the label of an old one if each is the other's largest overlap. Other new
    turfs get numbers never used in their geo, and labels that are not inherited are retired.
    """
    mutual_matches = _largest_overlaps(overlaps, "old_turf", "new_turf").join(
        _largest_overlaps(overlaps, "new_turf", "old_turf"),
        ["geo", "old_turf", "new_turf"],
    )
    active = register.filter("NOT retired").selectExpr(
        "geo", "turf AS old_turf", "rank"
    )
    successors = mutual_matches.join(active, ["geo", "old_turf"]).selectExpr(
        "geo", "new_turf AS turf", "old_turf AS inherited_from", "rank"
    )
    turfs = materialize(
        new_turfs.select("geo", "turf", "n").join(successors, ["geo", "turf"], "left")
    )
    inherited = turfs.filter("rank IS NOT NULL")

    max_ranks = register.groupBy("geo").agg(F.expr("max(rank) AS highest"))
    newly_ranked = (
        rank_turfs(turfs.filter("rank IS NULL").drop("rank"), ["geo"], "n", max_zoom)
        .join(max_ranks, "geo", "left")
        .withColumn("rank", F.expr("rank + coalesce(highest, 0)"))
        .drop("highest")
    )
    current = inherited.unionByName(newly_ranked).withColumns(
        {"list_label": list_label(), "retired": F.lit(False)}
    )
    unmatched = register.join(inherited, ["geo", "rank"], "left_anti")
    retired = unmatched.withColumn("retired", F.lit(True))
    return current.unionByName(retired).select(*REGISTER_COLUMNS)


def extend_history(
    history: DataFrame | None, assignments: DataFrame, first_run: int, last_run: int
) -> DataFrame:
    """Merge assignments from consecutive runs into a history of turf intervals (SCD Type 2).

    An assignment is valid from its ``run`` through its ``to_run``.
    History from ``first_run`` onward is overwritten, so reruns are idempotent.
    An interval that reaches ``last_run`` is open: its ``to_run`` is null.
    """
    intervals = _assignments_to_intervals(assignments)
    if history is None:
        return _merge_intervals(intervals, last_run)
    prior = history.filter(f"from_run < {first_run}")
    prior = prior.withColumn("to_run", F.expr(f"least(to_run, {first_run - 1})"))
    still_open = prior.filter(f"to_run = {first_run - 1}")
    closed = prior.filter(f"to_run < {first_run - 1}")
    return closed.unionByName(
        _merge_intervals(intervals.unionByName(still_open), last_run)
    )


def _assignments_to_intervals(assignments: DataFrame) -> DataFrame:
    """Convert assignments to ``[from_run, to_run]`` intervals within blocks of 32 runs.

    The runs for each id and turf are encoded as a bitmask. Map-side aggregation combines the masks,
    so a target that never changes turf is shuffled once per block instead of once per run.
    """
    low_bit = "greatest(run - _base, 0)"
    high_bit = "least(to_run - _base, 31)"
    blocks = (
        assignments.withColumn(
            "_block", F.expr("explode(sequence(run DIV 32, to_run DIV 32))")
        )
        .withColumn("_base", F.expr("int(_block * 32)"))
        .groupBy("id", "geo", FINAL_TURF, "_base")
        .agg(
            F.expr(
                f"bit_or(shiftleft(2L, {high_bit}) - shiftleft(1L, {low_bit})) AS _runs"
            )
        )
    )
    # Count trailing set bits: adding 1 flips all of them plus the next zero bit.
    length = "bit_count(shiftright(_runs, _bit) ^ (shiftright(_runs, _bit) + 1)) - 1"
    return (
        blocks.withColumn("_bit", F.expr("explode(sequence(0, 31))"))
        .filter("getbit(_runs & ~shiftleft(_runs, 1), _bit) = 1")
        .withColumn("from_run", F.expr("_base + _bit"))
        .selectExpr(
            "id", "from_run", f"from_run + ({length}) - 1 AS to_run", "geo", FINAL_TURF
        )
    )


def _merge_intervals(intervals: DataFrame, last_run: int) -> DataFrame:
    """Merge adjacent intervals per id and turf by grouping on cumulative gap (gaps and islands)."""
    covered_runs = f"sum(to_run - from_run + 1) OVER (PARTITION BY id, geo, {FINAL_TURF} ORDER BY from_run)"
    return (
        intervals.withColumn("_missing", F.expr(f"to_run - {covered_runs}"))
        .groupBy("id", "geo", FINAL_TURF, "_missing")
        .agg(
            F.expr("min(from_run) AS from_run"),
            F.expr(f"nullif(max(to_run), {last_run}) AS to_run"),
        )
        .select(*intervals.columns)
    )
