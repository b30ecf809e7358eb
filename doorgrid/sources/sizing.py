"""Estimate partition counts from input size statistics, without scanning the data."""

from __future__ import annotations

from pyspark.sql import DataFrame

# The size Spark reports for a source with no statistics.
_UNKNOWN_BYTES = 2**63 - 1


def estimate_partition_count(df: DataFrame, partition_bytes: int) -> int:
    """Estimate one partition per ``partition_bytes`` of source data, with at least one per core.

    Falls back to ``spark.sql.shuffle.partitions`` if the size of any source table is unknown.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(_source_bytes(leaves.apply(i)) for i in range(leaves.size()))
    if total_bytes >= _UNKNOWN_BYTES:
        total_bytes = partition_bytes * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
    return max(total_bytes // partition_bytes, spark.sparkContext.defaultParallelism)


def _source_bytes(plan_node) -> int:
    if plan_node.nodeName() in ("LogicalRelation", "LocalRelation", "Range"):
        return int(plan_node.stats().sizeInBytes())
    return _UNKNOWN_BYTES
