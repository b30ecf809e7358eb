"""Join tile or turf attributes to targets with minimal shuffling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of lookup entries to broadcast, about 80 MB in memory.
BROADCAST_ENTRIES = 500_000


def skew_aware_join(
    targets: DataFrame, table: DataFrame, key: Sequence[str], count_col: str
) -> DataFrame:
    """Left join to a lookup table whose ``count_col`` holds the number of targets per join key.

    Targets are skewed toward a small share of tiles. The hottest keys are broadcast, up to a fixed
    limit, so their targets avoid a shuffle. The rest use a shuffle hash join, which avoids a sort.
    Both inputs are read more than once, so materialize them first.
    """
    key = list(key)
    cutoff = _broadcast_cutoff(table, count_col)
    if cutoff is None:
        return targets.join(F.broadcast(table), key, "left")
    hot_lookup = F.broadcast(table.filter(f"{count_col} > {cutoff}"))
    cold_lookup = table.filter(f"({count_col} > {cutoff}) IS NOT TRUE").hint(
        "shuffle_hash"
    )
    cold_joined = targets.join(hot_lookup, key, "left_anti").join(
        cold_lookup, key, "left"
    )
    return targets.join(hot_lookup, key).unionByName(cold_joined)


def _broadcast_cutoff(table: DataFrame, count_col: str) -> int | None:
    """Return the largest count excluded from the broadcast, or ``None`` if all rows fit.

    Map entries also count toward the limit. The collected histogram is small, since n targets
    produce at most about sqrt(2 n) distinct counts.
    """
    map_cols = [name for name, dtype in table.dtypes if dtype.startswith("map")]
    entries_sql = " + ".join(
        ["1", *(f"greatest(size({name}), 0) / 2" for name in map_cols)]
    )
    histogram = table.groupBy(F.coalesce(count_col, F.lit(0))).agg(
        F.expr(f"sum({entries_sql})")
    )
    remaining_capacity = BROADCAST_ENTRIES
    for target_count, num_entries in sorted(histogram.collect(), reverse=True):
        remaining_capacity -= num_entries
        if remaining_capacity < 0:
            return target_count
    return None
