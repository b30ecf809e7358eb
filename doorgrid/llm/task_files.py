"""Streaming file I/O for Spark tasks, on any filesystem that PyArrow supports.

Each task attempt writes to a unique file name and returns that name as a row. Spark commits those
rows as the *manifest* table, and only the files it lists are part of the output. A failed or
speculative attempt can therefore leave an orphan file, but never an incorrect or partial result.
"""

from __future__ import annotations

import posixpath
import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorgrid.sources.files import Folder
from doorgrid.sources.store import TableStore

_MANIFEST = "manifest"


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the folder as a fully qualified URI that resolves identically on every executor."""
    return Folder(spark, folder).absolute(str(folder))


def create_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file for the current task and return its name and output stream."""
    name = f"shard-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
    filesystem, path = _resolve_filesystem(f"{folder}/{name}")
    filesystem.create_dir(posixpath.dirname(path))
    return name, filesystem.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    )


def open_stream(uri: str) -> pa.NativeFile:
    """Open a file for reading raw bytes, without decompression."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_stream(path, compression=None, buffer_size=1 << 20)


def publish_manifest(files_df: DataFrame, folder: str) -> None:
    """Atomically replace the folder's manifest with ``files_df``, which lists files by ``name``."""
    TableStore(files_df.sparkSession, folder).replace(_MANIFEST, files_df)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's latest manifest and add each file's full ``path``."""
    files_df = TableStore(spark, folder).read(_MANIFEST)
    return files_df.withColumn(
        "path", F.concat(F.lit(f"{qualify_path(spark, folder)}/"), "name")
    )


def repartition_by_file(files_df: DataFrame) -> DataFrame:
    """Repartition a file listing so that each file is read by a separate task."""
    return files_df.repartitionByRange(max(files_df.count(), 1), "path")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
