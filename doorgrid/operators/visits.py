"""Sessionize door knocks into visits per volunteer and turf, split by an inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgrid.functions.calendar import MICROS_PER_MINUTE, period_number

VISIT_KEY_COLUMNS = ("volunteer_id", "geo", "turf")
SESSION_GAP_MINUTES = 30


def as_visits(knocks: DataFrame) -> DataFrame:
    """Convert each knock, with its turf and turf size ``n``, into a single-knock visit."""
    return knocks.selectExpr(
        *VISIT_KEY_COLUMNS,
        "n",
        "knocked_at AS started_at",
        "knocked_at AS ended_at",
        "1L AS knocks",
    )


def merge_visits(
    visits: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge a volunteer's visits to a turf that overlap or are less than ``gap_minutes`` apart.

    Visits that start in the same gap-length time bucket always belong to one session. They are
    pre-aggregated, so the window processes at most one row per bucket regardless of knock volume.
    """
    gap_micros = gap_minutes * MICROS_PER_MINUTE
    aggregations = [
        F.expr("min(started_at) AS started_at"),
        F.expr("max(ended_at) AS ended_at"),
        F.expr("sum(knocks) AS knocks"),
    ]
    window_spec = f"PARTITION BY {', '.join(VISIT_KEY_COLUMNS)} ORDER BY started_at"
    max_prior_end = f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        visits.groupBy(*VISIT_KEY_COLUMNS, "n", period_number("started_at", gap_micros))
        .agg(*aggregations)
        .withColumn(
            "_rest", F.expr(f"unix_micros(started_at) - unix_micros({max_prior_end})")
        )
        .withColumn(
            "_visit", F.expr(f"count_if(_rest >= {gap_micros}) OVER ({window_spec})")
        )
        .groupBy(*VISIT_KEY_COLUMNS, "n", "_visit")
        .agg(*aggregations)
        .drop("_visit")
    )
