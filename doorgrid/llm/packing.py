"""Pack tokenized documents into training sequences by bounded-space online best-fit bin packing."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgrid.llm.arrays import to_binary_array, sizes_to_offsets, concat_ranges
from doorgrid.llm.frames import text_bytes, text_chunks
from doorgrid.llm.tokenizing import encoder_factory

# A sequence id is the shard id followed by this many bits for the index within the shard.
_SEQUENCE_BITS = 36


class OpenBins:
    """Online best-fit bin packer that evicts the fullest bin to stay within ``max_open_bins``.

    Bit ``r`` of a bitset is set when an open bin has exactly ``r`` free slots. The best fit for an
    item is the lowest set bit at or above its length; the fullest bin is the lowest set bit.
    """

    def __init__(self, capacity: int, max_open_bins: int) -> None:
        self._capacity = capacity
        self._limit = max_open_bins
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]
        self._rooms = self._open = self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Permanently assign an item to a bin and return the bin id and the item's offset."""
        if fit_mask := self._rooms >> length:
            room = length + _lowest_bit(fit_mask)
            bin_id = self._take(room)
        else:
            if self._open == self._limit and length < self._capacity:
                self._take(_lowest_bit(self._rooms))
            room, bin_id = self._capacity, self._started
            self._started += 1
        if remaining := room - length:
            self._with_room[remaining].append(bin_id)
            self._rooms |= 1 << remaining
            self._open += 1
        return bin_id, self._capacity - room

    def _take(self, room: int) -> int:
        bin_id = self._with_room[room].pop()
        self._open -= 1
        if not self._with_room[room]:
            self._rooms ^= 1 << room
        return bin_id


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, eos_token_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append the EOS token, and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Only a document's first piece can be below ``capacity``.

    A null or empty text yields one piece containing the EOS token. Rows with a null or duplicate
    ``doc_id`` are split independently. Empty input gives empty output. Other columns are ignored.
    """
    create_encoder = encoder_factory(tokenizer_file)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = create_encoder()
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_chunks(batch["text"])
        ):
            token_ids, token_counts = encoder.encode(
                chunk["text"].to_pylist(), eos_token_id
            )
            piece_counts = -(-token_counts // capacity)
            doc_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            ends = token_counts[doc_idx] - capacity * (
                piece_counts[doc_idx] - 1 - piece_idx
            )
            lengths = np.minimum(ends, capacity)
            columns = {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": to_binary_array(
                    token_ids.astype("<u4"), 4 * sizes_to_offsets(lengths)
                ).cast(pa.binary()),
            }
            yield pa.record_batch(columns)

    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, n_documents: int, capacity: int, open_bins: int = 4096
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece of 1 to ``capacity`` tokens.

    Pieces are contiguous within a sequence, starting at offset 0.

    Pieces are hash-partitioned into shards of about two documents per open bin. :class:`OpenBins`
    packs each shard in one pass, longest piece first, so about half of the short pieces open a bin
    and the rest fill those bins before eviction. A task keeps only the open bins in memory. Hashing
    the whole row avoids skew when many texts have the same id or a null id.

    Length ties are broken by ``doc_id`` and ``piece``, so the result is independent of partitioning
    and retries. Null ids and duplicate rows are packed normally, and empty input gives empty
    output. Other columns are preserved unless they share a name with an output column.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard_id, bins = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for shard_id, length in zip(
                batch["sequence_id"].tolist(), batch["length"].tolist()
            ):
                if not 0 < length <= capacity:
                    raise ValueError(f"a piece of {length} ids cannot be placed")
                if shard_id != current_shard_id:
                    current_shard_id = shard_id
                    bins = OpenBins(capacity, open_bins)
                bin_id, offset = bins.place(length)
                sequence_ids.append((shard_id << _SEQUENCE_BITS) + bin_id)
                offsets.append(offset)
            output_arrays = [
                pa.array(column, pa.int64()) for column in (sequence_ids, offsets)
            ]
            yield pa.record_batch(
                [*batch.columns[:-2], *output_arrays], schema=batch.schema
            )

    n_shards = max(math.ceil(n_documents / (2 * open_bins)), 1)
    pieces = pieces.drop("sequence_id", "offset")
    hashable_cols = (
        name.replace("`", "``") for name, dtype in pieces.dtypes if "map<" not in dtype
    )
    row_hash = F.xxhash64(*(f"`{name}`" for name in hashable_cols))
    # The two output columns temporarily hold the shard id and a final tie-breaker.
    sharded_df = pieces.withColumns(
        {"sequence_id": F.pmod(row_hash, F.lit(n_shards)), "offset": row_hash}
    )
    sorted_df = sharded_df.repartition("sequence_id").sortWithinPartitions(
        "sequence_id", F.desc("length"), "doc_id", "piece", "offset"
    )
    # Wrap the caller's columns in a struct, since ``mapInArrow`` cannot resolve some column names.
    payload = F.struct("*").dropFields("sequence_id", "offset").alias("own")
    wrapped_df = sorted_df.select(payload, "length", "sequence_id", "offset")
    return wrapped_df.mapInArrow(pack_partition, wrapped_df.schema).select(
        "own.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id, ids, doc_ids, offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
