"""Ranking within groups without sorting an entire skewed group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorgrid.sources.scratch import materialize

# monotonically_increasing_id stores the row number in this many low bits, the partition id above.
ROW_BITS = 33


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_rows = df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")
    return top_rows.withColumn(rank_col, F.expr(f"bigint({rank_col})"))


def with_sorted_row_ids(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Sort globally and add ``_slot``, a row id that increases with the sort order.

    Ids are consecutive within a partition. Materialize the result before reading it twice, because
    each evaluation samples its own range partition boundaries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("_slot", F.monotonically_increasing_id())


def rank_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add a 1-based ``rank`` and ``group_size`` to each row, dropping rows with a null group key.

    Range partitioning spreads a group of any size over as many tasks as it needs. Only one summary
    row per group and partition is then shuffled to compute the rank offsets.
    """
    with_ids = materialize(with_sorted_row_ids(df, [*group_cols, *order_by]))
    with_ids = with_ids.withColumn("_part", F.expr(f"shiftright(_slot, {ROW_BITS})"))
    group_window = f"PARTITION BY {', '.join(group_cols)}"
    offsets = (
        with_ids.groupBy(*group_cols, "_part")
        .agg(F.expr("count(*) AS _rows"), F.expr("max(_slot) AS _last"))
        .selectExpr(
            *group_cols,
            "_part",
            f"sum(_rows) OVER ({group_window} ORDER BY _part) - _last AS _shift",
            f"sum(_rows) OVER ({group_window}) AS group_size",
        )
    )
    ranked = with_ids.join(offsets, [*group_cols, "_part"]).withColumn(
        "rank", F.expr("_slot + _shift")
    )
    return ranked.select(*df.columns, "rank", "group_size")


def rank_turfs(
    turfs: DataFrame, scope: Sequence[str], score_col: str, max_zoom: int
) -> DataFrame:
    """Add a 1-based ``rank`` within each geo by descending score, breaking ties by ``turf``.

    Turfs with the same score and the same first half of the quadkey are adjacent in that order.
    Each such bucket, at most ``2 ** max_zoom`` tiles per zoom, is ranked independently and offset
    by the number of turfs in the preceding buckets.
    """
    bucket_cols = [*scope, score_col, "_block"]
    # A non-nullable _block gives both uses of the turfs the same plan, so it runs only once.
    bucketed = turfs.selectExpr(
        "*", f"coalesce(left(turf, {(max_zoom + 1) // 2}), '') AS _block"
    )
    offset_window = f"PARTITION BY {', '.join(scope)} ORDER BY {score_col} DESC, _block"
    offsets = (
        bucketed.groupBy(*bucket_cols)
        .agg(F.expr("count(*) AS _turfs"))
        .selectExpr(
            *bucket_cols, f"sum(_turfs) OVER ({offset_window}) - _turfs AS _shift"
        )
    )
    rank_in_bucket = (
        f"row_number() OVER (PARTITION BY {', '.join(bucket_cols)} ORDER BY turf)"
    )
    ranked = bucketed.withColumn("_place", F.expr(rank_in_bucket)).join(
        offsets, bucket_cols
    )
    return ranked.selectExpr(*turfs.columns, "_shift + _place AS rank")
