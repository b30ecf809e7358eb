"""Static lookup tables that each micro-batch can query without a full scan."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from doorgrid.operators.nearest import PointIndex
from doorgrid.sources.store import TableStore


def build_table_lookup(
    df: DataFrame, key_cols: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Bucket ``df`` by ``key_cols`` and return a function that reads the buckets a batch needs."""
    temp_store = TableStore(df.sparkSession)
    temp_store.replace("lookup", df, bucket_by=key_cols)
    return partial(temp_store.read, "lookup")


def build_index_lookup(index: PointIndex) -> Callable[[DataFrame], PointIndex]:
    """Bucket an index and return a function that prunes it to the buckets for a batch's groups."""
    lookup_points, lookup_nodes = (
        build_table_lookup(table, index.within) for table in index.tables
    )
    return lambda batch_df: index.over(lookup_points(batch_df), lookup_nodes(batch_df))
