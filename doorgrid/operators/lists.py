"""Count turf members and label turfs as numbered lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorgrid.columns import (
    FINAL_TURF,
    FINAL_COUNT,
    FINAL_LIST,
    INITIAL_TURF,
    INITIAL_COUNT,
    INITIAL_LIST,
)
from doorgrid.operators.lookup import skew_aware_join
from doorgrid.operators.ranking import rank_turfs
from doorgrid.rules import DEFAULT_RULES, TurfRules
from doorgrid.sources.scratch import materialize


def list_label(rank_col: str = "rank") -> Column:
    """Format a list label, such as ``Velm - 07`` or ``Velm - 112``."""
    return F.expr(
        f"concat(geo, ' - ', if({rank_col} < 10, '0', ''), string({rank_col}))"
    )


def turf_members(
    targets: DataFrame, turf_col: str = FINAL_TURF, rules: TurfRules = DEFAULT_RULES
) -> DataFrame:
    """Return targets with a non-null scope and turf, renaming ``turf_col`` to ``turf``."""
    keys_not_null = " AND ".join(
        f"{column} IS NOT NULL" for column in (*rules.scope, turf_col)
    )
    return targets.filter(keys_not_null).withColumnRenamed(turf_col, "turf")


def turf_sizes(
    targets: DataFrame, turf_col: str = INITIAL_TURF, rules: TurfRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per ``turf`` in ``turf_col`` with its member count ``n``."""
    members = turf_members(targets, turf_col, rules)
    return members.groupBy(*rules.scope, "turf").agg(F.expr("count(*) AS n"))


def number_turfs(sizes: DataFrame, rules: TurfRules = DEFAULT_RULES) -> DataFrame:
    """Add each turf's ``rank`` in its geo, largest first, and its ``list_label``."""
    ranked = rank_turfs(sizes, rules.scope, "n", rules.max_zoom)
    return ranked.withColumn("list_label", list_label())


def turf_register(
    targets: DataFrame, turf_col: str = FINAL_TURF, rules: TurfRules = DEFAULT_RULES
) -> DataFrame:
    """Return each turf's size, rank and label, materialized for joining back to the targets."""
    return materialize(number_turfs(turf_sizes(targets, turf_col, rules), rules))


def with_lists(
    targets: DataFrame,
    register: DataFrame,
    turf_col: str = FINAL_TURF,
    rules: TurfRules = DEFAULT_RULES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add the size and label of each target's initial or final turf, or null if it has none.

    ``carry`` lists additional register columns to include. Materialize both inputs first.
    """
    count_col, label_col = (
        (FINAL_COUNT, FINAL_LIST)
        if turf_col == FINAL_TURF
        else (INITIAL_COUNT, INITIAL_LIST)
    )
    lookup = register.selectExpr(
        *rules.scope,
        f"turf AS {turf_col}",
        f"n AS {count_col}",
        f"list_label AS {label_col}",
        *carry,
    )
    joined = skew_aware_join(targets, lookup, [*rules.scope, turf_col], count_col)
    return joined.select(*targets.columns, count_col, label_col, *carry)
