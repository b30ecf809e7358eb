"""Helpers for reading a table as a stream and processing its micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from doorgrid.session import using_setting
from doorgrid.sources.scratch import materialize, scratch_scope
from doorgrid.sources.store import TableStore
from doorgrid.sources.tables import SCHEMAS, files_signature, list_files, read_path

BATCHES = 3
MAX_FILES_PER_BATCH = 2000

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_feed(
    store: TableStore, path: str, name: str, num_batches: int = BATCHES
) -> DataFrame:
    """Stream the input table ``name`` with its declared schema.

    A directory, which may be empty, is read in place, a subset of its files per trigger, and new
    files are picked up as they arrive. A single file cannot be monitored or split into batches, so
    it is replayed: its rows are range-partitioned by arrival time into files, once per store.
    """
    num_files, sample_path = (
        list_files(store.spark, [path]).selectExpr("count(*)", "max(path)").first()
    )
    if num_files:
        df = read_path(store.spark, path, name)
        if (num_files, basename(sample_path)) == (1, basename(path)):
            path = _stage_replay_files(
                store, f"{name}_deliveries", df, path, num_batches
            )
            num_files = list_files(store.spark, [path]).count()
    max_files = (
        min(max(1, num_files // num_batches), MAX_FILES_PER_BATCH)
        if num_files
        else MAX_FILES_PER_BATCH
    )
    reader = store.spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files
    )
    return reader.parquet(path)


def _stage_replay_files(
    store: TableStore, name: str, df: DataFrame, path: str, num_batches: int
) -> str:
    signature = files_signature(store.spark, [path])
    if not store.exists(name):
        num_files = num_batches * max(
            1, store.spark.sparkContext.defaultParallelism // num_batches
        )
        partitioned_df = df.repartitionByRange(num_files, "received_at", df.columns[0])
        store.replace(name, partitioned_df, signature)
    if store.stamp(name) != signature:
        raise ValueError(
            f"{path} changed since it was replayed; a growing feed needs a folder"
        )
    return store.data_folder(name)


def for_each_batch(
    stream_df: DataFrame,
    store: TableStore,
    job: str,
    handler: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that materializes each micro-batch and passes it and its id to ``handler``.

    On restart, Spark replays the uncommitted batch with the same rows and id, so ``handler``
    must either be idempotent or stamp its writes with the batch id.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(materialize(batch_df, store.spark), batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", store.path(f"{job}_checkpoint"))


def empty_batch(stream_df: DataFrame) -> DataFrame:
    """Return an empty batch with the stream's schema, to initialize tables before data arrives."""
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet()


def append_exactly_once(
    stream_df: DataFrame,
    store: TableStore,
    table: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Return a writer that appends each transformed micro-batch to a table exactly once."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.stamp(table) != batch_id:
            store.append(table, transform(batch_df), stamp=batch_id)

    if not store.exists(table):
        store.replace(table, transform(empty_batch(stream_df)))
    return for_each_batch(stream_df, store, table, append_batch)


def start(writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query with the RocksDB state store, unless the session configures another.

    Late data is never dropped, so deduplication state never expires and must be kept off-heap.
    """
    with using_setting(writer._spark, _STATE_STORE, _ROCKS_DB):
        return writer.start()


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    start(writer.trigger(availableNow=True)).awaitTermination()
