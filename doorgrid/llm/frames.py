"""Helpers for running Arrow UDFs over text and materializing intermediate DataFrames."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorgrid.llm.arrays import balanced_slices
from doorgrid.session import using_setting
from doorgrid.sources.scratch import materialize

# Bytes of text a task processes at a time. A single larger text is processed whole.
CHUNK_BYTES = 4 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Worker = Callable[..., Sequence]


def text_bytes(name: str = "text") -> Column:
    """Encode a text column as UTF-8. Nulls become empty, and invalid bytes become U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).cast(
        "binary"
    )


def corpus_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to choose a partition count."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of roughly equal byte size, even when text lengths are skewed."""
    return balanced_slices(pc.binary_length(texts).to_numpy(), chunk_bytes)


def annotate(
    docs: DataFrame,
    output_ddl: str,
    worker_factory: Callable[[], Worker],
    *inputs: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns declared in ``output_ddl``, replacing existing columns of the same name.

    Each task calls ``worker_factory`` once. The worker receives a chunk of texts as a list of
    bytes, plus one list per column in ``inputs``, and returns one array or list per output column.
    All other columns stay in the JVM.

    Objects captured by ``worker_factory`` are serialized with the job, and Spark broadcasts them if
    they are large. Unlike an explicit broadcast, this does not require the library to be installed
    on the executors.
    """
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(schema))

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker = worker_factory()
        for batch in batches:
            for chunk in text_chunks(batch.field(0), chunk_bytes):
                results = worker(
                    *(column.to_pylist() for column in batch[chunk].flatten())
                )
                arrays = [
                    pa.array(result, field.type)
                    for result, field in zip(results, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for downstream filters.
    annotate_udf = F.arrow_udf(annotate_batches, schema).asNondeterministic()
    result_col = temp_column_name()
    annotated_df = docs.withColumn(
        result_col, annotate_udf(F.struct(text_bytes(), *inputs))
    )
    return annotated_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes shuffle files as each write completes."""
    return using_setting(spark, _SHUFFLE_CLEANUP, "true")


def materialize_and_free_shuffles(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared scratch storage and clean up the upstream shuffle files."""
    with shuffle_cleanup(rows.sparkSession):
        return materialize(rows.select("*"))
