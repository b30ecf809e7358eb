"""Read and write web archives (WARC 1.0 and 1.1) as streams of records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorgrid.llm.frames import CHUNK_BYTES
from doorgrid.llm.task_files import create_file, repartition_by_file, open_stream

# Maps the output columns of :func:`read_records` to WARC header names.
HEADER_COLUMNS = {
    "warc_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "concurrent_to": "warc-concurrent-to",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "block_digest": "warc-block-digest",
}

_MAX_LINE_BYTES = 1 << 20


class Record(NamedTuple):
    """A WARC record: its header fields, as written and in order, and its content block.

    ``problem`` holds the error message if the record could not be fully read.
    """

    headers: list[tuple[str, str]]
    block: bytes
    problem: str | None = None

    def to_bytes(self) -> bytes:
        """Serialize the record in uncompressed WARC format."""
        escaped = (
            (n, v.replace("\r", "%0D").replace("\n", "%0A")) for n, v in self.headers
        )
        header_text = "".join([f"{name}: {value}\r\n" for name, value in escaped])
        return b"".join(
            [b"WARC/1.1\r\n", header_text.encode(), b"\r\n", self.block, b"\r\n\r\n"]
        )


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record_id(*key_parts: str) -> str:
    """Derive a deterministic record id from ``key_parts`` so it is stable across task retries."""
    key_hash = hashlib.sha1("\n".join(key_parts).encode()).digest()
    return f"<urn:uuid:{uuid.UUID(bytes=key_hash[:16], version=5)}>"


def new_record(
    warc_type: str, fields: Mapping[str, str | None], block: bytes
) -> Record:
    """Build a record from the non-null fields, adding the block digest and content length."""
    computed_fields = {
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    headers = {"WARC-Type": warc_type, **fields, **computed_fields}
    return Record(
        [(name, value) for name, value in headers.items() if value is not None], block
    )


def parse_fields(lines: Iterable[bytes]) -> list[tuple[str, str]]:
    """Parse WARC or HTTP header lines into name-value pairs, unfolding continuation lines."""
    fields: list[tuple[str, str]] = []
    for raw in lines:
        line = raw.decode(errors="replace")
        if line.startswith((" ", "\t")) and fields:
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            fields.append((name, value.strip()))
    return fields


def fields_to_dict(fields: list[tuple[str, str]]) -> dict[str, str]:
    """Map each lowercased field name to its first value."""
    return {name.lower(): value for name, value in reversed(fields)}


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream, holding one in memory at a time.

    Corrupt data is reported as a record with ``problem`` set. Parsing resumes at the next record,
    unless the rest of the stream is unreadable.
    """
    read_line = partial(stream.readline, _MAX_LINE_BYTES)
    in_sync = True
    try:
        while line := read_line():
            if not line.startswith(b"WARC/"):
                if in_sync and line.strip():
                    in_sync = False
                    yield Record([], b"", "stray bytes between records")
                continue
            lines = []
            while (line := read_line()).rstrip(b"\r\n"):
                lines.append(line)
            headers = parse_fields(lines)
            length = fields_to_dict(headers).get("content-length", "")
            if in_sync := length.isdecimal():
                block = _read_up_to(stream, int(length))
                yield Record(
                    headers, block, "cut off" if len(block) < int(length) else None
                )
            else:
                yield Record(headers, b"", "no valid Content-Length")
    except (EOFError, gzip.BadGzipFile, zlib.error, zstandard.ZstdError):
        yield Record([], b"", "damaged compression")


def _read_up_to(stream: BinaryIO, size: int) -> bytes:
    """Read up to ``size`` bytes in chunks, so an invalid length cannot over-allocate memory."""
    chunks = []
    while size and (chunk := stream.read(min(size, CHUNK_BYTES))):
        chunks.append(chunk)
        size -= len(chunk)
    return b"".join(chunks)


def file_records(path: str) -> Iterator[Record]:
    """Yield records from a ``.warc``, ``.warc.gz`` or ``.warc.zst`` file."""
    with open_stream(path) as file:
        if path.endswith(".gz"):
            yield from parse_records(gzip.GzipFile(fileobj=file, mode="rb"))
        elif path.endswith(".zst"):
            reader = zstandard.ZstdDecompressor().stream_reader(
                file, read_across_frames=True
            )
            yield from parse_records(io.BufferedReader(reader))
        else:
            yield from parse_records(io.BufferedReader(file))


class RecordWriter:
    """Writes a new archive from a task, with per-record compression selected by the file suffix."""

    def __init__(self, output_dir: str, suffix: str) -> None:
        compressors: dict[str, Callable[[bytes], bytes]] = {
            "gz": partial(zlib.compress, level=1, wbits=31),
            "zst": zstandard.ZstdCompressor(level=1).compress,
        }
        self._compress = compressors.get(suffix.rpartition(".")[2], bytes)
        self.name, self._file = create_file(output_dir, suffix)

    def __enter__(self) -> RecordWriter:
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def write(self, record: Record) -> None:
        """Append a record."""
        self._file.write(self._compress(record.to_bytes()))


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` of every file in a directory or matching a glob pattern."""
    files_df = spark.read.format("binaryFile").load(pattern)
    return files_df.select("path")


def read_records(files_df: DataFrame) -> DataFrame:
    """Read the files listed in ``path`` as one row per record, streaming each file in one task.

    Returns ``path``, the record's ``number`` in its file, the :data:`HEADER_COLUMNS`, the
    ``block`` and any ``problem``. Null paths are dropped, and duplicate paths are read once.
    """
    header_ddl = "".join(f"{name} string, " for name in HEADER_COLUMNS)
    schema = StructType.fromDDL(
        f"path string, number long, {header_ddl} block binary, problem string"
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for record_idx, record in enumerate(file_records(path)):
                fields = map(
                    fields_to_dict(record.headers).get, HEADER_COLUMNS.values()
                )
                rows.append((path, record_idx, *fields, record.block, record.problem))
                if (
                    batch_bytes := batch_bytes + len(record.block) + len(path)
                ) >= CHUNK_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    paths_df = files_df.select("path").dropna().distinct()
    return repartition_by_file(paths_df).mapInArrow(read_partition, schema)
