"""Read and write a corpus as Simple-8b token files.

A file is a sequence of frames, each holding a few megabytes of complete documents. A frame consists
of the 8-byte ``MAGIC``, the lengths of seven arrays, and the arrays themselves, as little-endian
64-bit integers. The arrays are the document ids, the indices of documents with a null id, the
document lengths, and the four fields of :class:`doorgrid.llm.simple8b.PackedBlocks`.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorgrid.llm import simple8b
from doorgrid.llm.arrays import to_binary_array, sizes_to_offsets
from doorgrid.llm.frames import (
    corpus_bytes,
    materialize_and_free_shuffles,
    text_bytes,
    text_chunks,
)
from doorgrid.llm.task_files import (
    create_file,
    repartition_by_file,
    open_stream,
    publish_manifest,
    qualify_path,
    read_manifest,
)
from doorgrid.llm.tokenizing import encoder_factory

MAGIC = b"S8BTOK01"

_ARRAYS_PER_FRAME = 7


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = 128 << 20,
) -> None:
    """Tokenize each text, append ``end_id``, and write the tokens in ascending ``doc_id`` order.

    Range partitioning gives each task about ``shard_bytes`` of text to write to one file. The
    manifest lists each file with its starting token offset, and replaces the previous manifest only
    after all files are complete.

    Null or empty text is written as just ``end_id``, and long texts are not truncated. Rows with a
    null ``doc_id`` sort first. Rows with the same ``doc_id`` are all written, ordered by text.
    Empty input gives an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    make_encoder = encoder_factory(tokenizer_file)
    output_uri = qualify_path(spark, folder)

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk] for batch in batches for chunk in text_chunks(batch["text"])
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        encoder, n_documents, n_ids = make_encoder(), 0, 0
        name, file = create_file(output_uri, ".s8b")
        with file:
            for chunk in chain([first_chunk], chunks):
                ids, lengths = encoder.encode(chunk["text"].to_pylist(), end_id)
                _write_frame(file, chunk["doc_id"], lengths, ids)
                n_documents, n_ids = n_documents + len(chunk), n_ids + len(ids)
        shard_id = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "shard": shard_id,
                    "name": name,
                    "n_documents": n_documents,
                    "n_ids": n_ids,
                }
            ]
        )

    n_shards = max(
        math.ceil(corpus_bytes(docs) / shard_bytes),
        spark.sparkContext.defaultParallelism,
    )
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    # Spark collects a sample of the range keys to the driver, so use only a prefix of the text.
    partitioned_df = texts.repartitionByRange(
        n_shards, "doc_id", F.substring("text", 1, 16)
    )
    files_df = partitioned_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_shard, "shard long, name string, n_documents long, n_ids long"
    )
    start_offset = F.expr("sum(n_ids) OVER (ORDER BY shard) - n_ids")
    publish_manifest(
        materialize_and_free_shuffles(files_df).withColumn("start", start_offset),
        folder,
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` holds the token ids, including
    the end id, as little-endian unsigned 32-bit integers.
    """
    files_df = repartition_by_file(read_manifest(spark, folder).select("path", "start"))
    return files_df.mapInArrow(
        _read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_frame(
    file: pa.NativeFile, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray
) -> None:
    null_idx = np.flatnonzero(doc_ids.is_null())
    arrays = [doc_ids.fill_null(0).to_numpy(), null_idx, lengths, *simple8b.encode(ids)]
    file.write(MAGIC)
    for array in ([len(array) for array in arrays], *arrays):
        file.write(np.asarray(array, "<i8").tobytes())


def _read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        start_offset = shard["start"]
        with open_stream(shard["path"]) as file:
            while magic := file.read(len(MAGIC)):
                if magic != MAGIC:
                    raise ValueError(f"{shard['path']} is not a token file")
                sizes = _read_integers(file, _ARRAYS_PER_FRAME)
                doc_ids, null_idx, lengths, *packed = (
                    _read_integers(file, n) for n in sizes
                )
                ids, offsets = simple8b.decode(
                    simple8b.PackedBlocks(*packed)
                ), sizes_to_offsets(lengths)
                columns = {
                    "doc_id": pa.array(
                        doc_ids, mask=np.isin(np.arange(len(doc_ids)), null_idx)
                    ),
                    "start": start_offset + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": to_binary_array(ids.astype("<u4"), 4 * offsets).cast(
                        pa.binary()
                    ),
                }
                yield pa.record_batch(columns)
                start_offset += len(ids)


def _read_integers(file: pa.NativeFile, count: int) -> np.ndarray:
    return np.frombuffer(file.read(8 * count), "<i8", count)
