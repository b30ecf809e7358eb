"""Pack small per-word records by bucket to minimize the number of Spark rows shuffled.

Records are the columns of an int64 matrix whose first row is a hash. For each chunk of documents,
all records in the same bucket are serialized into one binary value. A larger corpus has more
buckets and fewer records per value, so the code is vectorized and never loops over the values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doorgrid.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    is_run_start,
    concat_ranges,
)

PACKED_SCHEMA = "bucket long, records binary"


def pack(records: np.ndarray, hashes: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Partition records by their unsigned ``hashes`` into rows of :data:`PACKED_SCHEMA`."""
    bucket_ids = (hashes % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    records = records.take(order, axis=1)
    offsets = np.flatnonzero(np.append(is_run_start(bucket_ids), True))
    packed = np.empty(records.nbytes, np.uint8)
    for plane, positions in _iter_byte_planes(records, offsets):
        packed[positions] = plane
    values = to_binary_array(packed, 8 * len(records) * offsets).cast(pa.binary())
    return pa.record_batch(
        {"bucket": pa.array(bucket_ids[offsets[:-1]], pa.int64()), "records": values}
    )


def unpack(bucket: pa.Table, n_fields: int) -> np.ndarray:
    """Deserialize all of a bucket's packed values into one record matrix."""
    values = pa.concat_arrays(bucket["records"].chunks)
    offsets = sizes_to_offsets(pc.binary_length(values).to_numpy()) // (8 * n_fields)
    packed = np.frombuffer(values.buffers()[-1], np.uint8)
    records = np.empty((n_fields, offsets[-1]), np.int64)
    for plane, positions in _iter_byte_planes(records, offsets):
        plane[:] = packed[positions]
    return records


def _iter_byte_planes(
    records: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a view of each byte plane of each field, with its positions in the packed buffer.

    A value stores the records between two consecutive ``offsets``: all their first bytes, then all
    their second bytes, and so on. This layout makes zeros and repeated bytes compress well.
    """
    sizes = np.diff(offsets)
    positions = concat_ranges(8 * len(records) * offsets[:-1], sizes)
    strides = np.repeat(sizes, sizes)
    for field in records:
        for byte in range(8):
            yield field.view(np.uint8)[byte::8], positions
            positions += strides
