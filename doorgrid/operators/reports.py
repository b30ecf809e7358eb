"""Quality reports on turf sizes and target coverage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgrid.columns import FINAL_TURF, INITIAL_TURF, LAT, LON
from doorgrid.functions.sphere import valid_position
from doorgrid.operators.density import choose_turfs, leaf_levels
from doorgrid.operators.ranking import top_k_per_group
from doorgrid.rules import DEFAULT_RULES, TurfRules


def group_sizes(targets: DataFrame, schemes: Mapping[str, str]) -> DataFrame:
    """Count targets per scheme, geo and ``group_key``; ``schemes`` maps names to string columns."""
    stack_args = ", ".join(
        f"'{scheme}', {column}" for scheme, column in schemes.items()
    )
    unpivoted = targets.selectExpr(
        "geo", f"stack({len(schemes)}, {stack_args}) AS (scheme, group_key)"
    )
    return (
        unpivoted.dropna()
        .groupBy("scheme", "geo", "group_key")
        .agg(F.expr("count(*) AS n"))
    )


def audit_sizes(sizes: DataFrame, min_size: int, max_size: int) -> DataFrame:
    """Add a ``status`` column marking each group as too small, within the size range or too big."""
    status = f"if(n < {min_size}, 'too_small', if(n > {max_size}, 'too_big', 'within'))"
    return sizes.withColumn("status", F.expr(status))


def compare_schemes(sizes: DataFrame, min_size: int, max_size: int) -> DataFrame:
    """Summarize each scheme's group sizes and count the targets in groups within the size range.

    Exact quantiles are computed from a histogram, which stays small: N targets produce fewer than
    sqrt(2N) distinct sizes.
    """
    histogram = sizes.groupBy("scheme", "n").agg(F.expr("count(*) AS groups"))
    histogram = histogram.selectExpr(
        "*",
        "sum(groups) OVER (PARTITION BY scheme ORDER BY n) AS so_far",
        "sum(groups) OVER (PARTITION BY scheme) AS total",
    )
    return histogram.groupBy("scheme").agg(
        F.expr("sum(groups) AS group_count"),
        F.expr("min(n) AS min_size"),
        F.expr("min(if(2 * so_far >= total, n, NULL)) AS median_size"),
        F.expr("min(if(10 * so_far >= 9 * total, n, NULL)) AS p90_size"),
        F.expr("max(n) AS max_size"),
        F.expr("sum(n * groups) AS grouped_targets"),
        F.expr(
            f"sum(if(n BETWEEN {min_size} AND {max_size}, n * groups, 0)) AS workable_targets"
        ),
    )


def sweep_thresholds(
    universe: DataFrame, thresholds: Sequence[int], rules: TurfRules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate the initial turfs per geo and ``split_at`` threshold, counting tiles only once."""
    trials = leaf_levels(universe, rules).withColumn(
        "split_at", F.explode(F.lit(list(thresholds)))
    )
    sweep_rules = replace(
        rules, split_at=min(thresholds), per_row=(*rules.per_row, "split_at")
    )
    turfs = (
        choose_turfs(trials, sweep_rules)
        .groupBy(*sweep_rules.scope, "turf")
        .agg(F.expr("sum(n) AS n"))
    )
    metrics = turfs.groupBy(*sweep_rules.scope).agg(
        F.expr("count(*) AS turfs"),
        F.expr(f"count_if({rules.is_small('n')}) AS small_turfs"),
        F.expr(f"count_if(n > {rules.setting('target_max')}) AS large_turfs"),
        F.expr(f"sum(if({rules.is_workable('n')}, n, 0)) AS workable_targets"),
    )
    partition_keys = ", ".join(rules.scope)
    window_spec = (
        f"PARTITION BY {partition_keys} ORDER BY workable_targets DESC, split_at DESC"
    )
    return metrics.withColumn("best", F.expr(f"row_number() OVER ({window_spec}) = 1"))


def find_unassigned_targets(reassigned: DataFrame) -> DataFrame:
    """Return the targets not assigned to any list, with a ``reason`` column."""
    reason = (
        F.when(F.isnull("geo"), "no_geo")
        .when(F.isnull(INITIAL_TURF), "no_key")
        .when(~valid_position(LAT, LON), "no_position")
        .otherwise("no_receiver")
    )
    unassigned = reassigned.filter(f"geo IS NULL OR {FINAL_TURF} IS NULL")
    return unassigned.select("id", "geo", INITIAL_TURF, reason.alias("reason"))


def sample_members(members: DataFrame, sample_size: int, seed: int = 0) -> DataFrame:
    """Sample members from each turf, ordering by a seeded hash of the id for reproducibility."""
    hash_order = [F.xxhash64("id", F.lit(seed)), "id"]
    sampled = top_k_per_group(
        members.select("geo", "turf", "id"), ["turf", "geo"], hash_order, sample_size
    )
    sizes = members.groupBy("turf", "geo").agg(F.expr("count(*) AS n"))
    sampled_with_sizes = sampled.join(sizes, ["turf", "geo"])
    return sampled_with_sizes.selectExpr("geo", "turf", "int(rank) AS draw", "n", "id")
