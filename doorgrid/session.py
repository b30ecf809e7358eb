"""SparkSession configuration for this library's jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins from targets to tiles or turfs rely on AQE to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Skip both sorts with a shuffled hash join when each build-side partition fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Tile tables are small but expensive per row, so keep enough partitions to use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Spark renders the plan as text after every AQE step; simple mode is much cheaper.
    "spark.sql.ui.explainMode": "simple",
    # One cut generates more classes than the default codegen cache holds, and streams rerun it.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression slows planning noticeably.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("doorgrid").config(
        map={**SETTINGS, **(overrides or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def using_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark SQL config, unless it is already set on the session."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
