"""UTC date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def period_number(timestamp: str, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, from the Unix epoch."""
    epoch_micros = f"unix_micros({timestamp})"
    return F.expr(
        f"({epoch_micros} - pmod({epoch_micros}, {period_micros})) DIV {period_micros}"
    )


def utc_hour(timestamp: str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(period_number(timestamp, MICROS_PER_HOUR), F.lit(24))


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, MICROS_PER_DAY).cast("int"))


def utc_week(timestamp: str) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    return F.trunc(utc_day(timestamp), "week")
