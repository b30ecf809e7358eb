"""Intermediate tables in the cluster's shared checkpoint directory.

A result that is read more than once is written as Parquet under ``spark.checkpoint.dir``. This
truncates its lineage, survives executor loss, preserves column pruning and gives the optimizer
accurate size statistics, so Spark broadcasts it only if it is small and handles join skew if not.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache

from pyspark.sql import DataFrame, Row, SparkSession

from doorgrid.sources.files import Folder

# Keys, labels and addresses use few distinct characters, which Snappy cannot take advantage of.
COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

_scoped_tables: ContextVar[list[tuple[Folder, str]] | None] = ContextVar(
    "tables", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


@lru_cache(maxsize=8)
def _create_app_subfolder(spark: SparkSession, shared: str) -> Folder:
    return Folder(spark, Folder(spark, shared).temporary_child("doorgrid"))


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory that is cleaned up on application exit."""
    folder = _create_app_subfolder(spark, shared_folder(spark))
    return folder.child(folder.new_name(prefix))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized inside the block on exit.

    Use this when the results are persisted elsewhere by then, such as in a streaming micro-batch.
    """
    tables: list[tuple[Folder, str]] = []
    token = _scoped_tables.set(tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for folder, name in tables:
            folder.discard(name)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch Parquet and read it back in ``spark``, by default its own session."""
    spark = spark or df.sparkSession
    folder = _create_app_subfolder(spark, shared_folder(spark))
    name = folder.new_name("table")
    if (tables := _scoped_tables.get()) is not None:
        tables.append((folder, name))
    # Ids and coordinates have high cardinality, so dictionary encoding would only add overhead.
    writer = df.write.options(**COMPRESSION).option("parquet.enable.dictionary", False)
    writer.parquet(folder.child(name))
    return spark.read.schema(df.schema).parquet(folder.child(name))


def materialize_with_metrics(df: DataFrame, **aggregates: str) -> tuple[DataFrame, Row]:
    """Like :func:`materialize`, also returning one row of named SQL aggregates over the result."""
    materialized_df = materialize(df)
    metric_exprs = [f"{expr} AS {name}" for name, expr in aggregates.items()]
    return materialized_df, materialized_df.selectExpr(*metric_exprs).first()
