"""Versioned Parquet tables and exports with atomic commits.

Every write goes to a new directory, then commits a small versioned manifest listing the table's
directories. Readers use the latest manifest, so an interrupted job leaves the previous version
readable, and a table can be rebuilt from its own rows. Assumes a single writer per table.

An incrementally updated table is hash-partitioned into *buckets* on a set of columns.
Each batch then reads and writes only the buckets that its rows hash to.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doorgrid.sources.files import Folder
from doorgrid.sources.scratch import COMPRESSION, scratch_path
from doorgrid.sources.sizing import estimate_partition_count

# Target bucket size for a new table, which gets at least one bucket per core.
BUCKET_BYTES = 128 << 20

_BUCKET = "store_bucket"
_WRITTEN = "store_version"


@dataclass
class _Manifest:
    """Metadata for one table version. ``rows`` and ``keys`` map directories to their buckets.

    A stored key acts as a tombstone for rows with that key written by earlier versions.
    """

    version: int = 0
    schema: dict | None = None
    key: list[str] = field(default_factory=list)
    bucket_by: list[str] = field(default_factory=list)
    buckets: int = 1
    rows: dict[str, int] = field(default_factory=dict)
    keys: dict[str, int] = field(default_factory=dict)
    superseded: list[str] = field(default_factory=list)
    stamp: Any = None

    def folders(self) -> set[str]:
        """Return the data directories, one per write, that this version references."""
        return {path.partition(f"/{_BUCKET}=")[0] for path in (*self.rows, *self.keys)}

    def bucket(self) -> Column:
        """Return the column expression that computes a row's bucket."""
        schema = StructType.fromJson(self.schema)
        bucket_cols = [
            F.col(name).cast(schema[name].dataType) for name in self.bucket_by
        ]
        return F.pmod(F.xxhash64(*bucket_cols), F.lit(self.buckets))


class TableStore:
    """Reads and writes the versioned tables under one output location.

    Each write can include a *stamp*: any JSON value recording the lineage of the new version.
    Jobs read it back to decide whether a step has already completed.

    Args:
        spark: Session used to read the tables.
        location: Root directory. Defaults to a new scratch directory for this application.
        max_layers: A bucket is compacted once it has more tombstone layers than this.
    """

    def __init__(
        self, spark: SparkSession, location: str | None = None, max_layers: int = 12
    ) -> None:
        self.spark = spark
        self._max_layers = max_layers
        self._folder = Folder(spark, location or scratch_path(spark, "output"))
        self.location = self._folder.path

    def path(self, name: str) -> str:
        """Return a path under the store's root, for streaming checkpoints."""
        return self._folder.child(name)

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return self.version(name) > 0

    def version(self, name: str) -> int:
        """Return the table's current version, which is its number of committed writes."""
        return self._manifest(name).version

    def stamp(self, name: str) -> Any:
        """Return the stamp of the current version, or ``None`` if there is none."""
        return self._manifest(name).stamp

    def read(self, name: str, lookup_df: DataFrame | None = None) -> DataFrame:
        """Read the current version, optionally pruned to the buckets ``lookup_df`` hashes to."""
        manifest = self._manifest(name)
        if not manifest.version:
            raise FileNotFoundError(f"no table {name} under {self._folder.path}")
        if lookup_df is None or not manifest.bucket_by:
            return self._rows(manifest, range(manifest.buckets))
        bucket_rows = lookup_df.select(manifest.bucket()).distinct().collect()
        return self._rows(manifest, {bucket for (bucket,) in bucket_rows})

    def data_folder(self, name: str) -> str:
        """Return the single data directory of an export, or an unbucketed table with no updates."""
        manifest = self._manifest(name)
        if len(manifest.rows) != 1 or manifest.bucket_by:
            raise ValueError(f"{name} is not stored as a single folder")
        return self._folder.child(*manifest.rows)

    def unused_folders(self, name: str) -> list[str]:
        """List unreferenced data directories. Those from earlier runs need manual cleanup."""
        data_dirs = {
            f"{name}/{n}" for n in self._folder.names(name) if n.startswith("data-")
        }
        return sorted(
            map(self._folder.child, data_dirs - self._manifest(name).folders())
        )

    def expose(self, name: str, view: str) -> None:
        """Create or replace a catalog view over the current version so SQL users can query it."""
        escaped_path = self._folder.absolute(self.data_folder(name)).replace("`", "``")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{escaped_path}`"
        )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        stamp: Any = None,
        bucket_by: Sequence[str] = (),
        buckets: int | None = None,
    ) -> DataFrame:
        """Overwrite the table and return the new version.

        The ``bucket_by`` columns must be part of the key of any later update. If ``buckets`` is
        omitted, the bucket count is estimated from the input size.
        """
        manifest = _Manifest(
            self.version(name) + 1, rows.schema.jsonValue(), stamp=stamp
        )
        if bucket_by:
            manifest.bucket_by = list(bucket_by)
            manifest.buckets = buckets or estimate_partition_count(rows, BUCKET_BYTES)
        manifest.rows = self._write(name, rows, manifest)
        self._publish(name, manifest)
        return self.read(name)

    def export(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Run ``write_fn`` on a new path, commit it as the current export and return the path."""
        data_dir = self._folder.new_name(f"{name}/data")
        write_fn(self._folder.child(data_dir))
        self._publish(name, _Manifest(self.version(name) + 1, rows={data_dir: 0}))
        return self._folder.child(data_dir)

    def append(self, name: str, rows: DataFrame, stamp: Any = None) -> None:
        """Append rows to the table without rewriting existing data."""
        self._update(name, rows, [], stamp)

    def upsert(
        self, name: str, rows: DataFrame, key: Sequence[str], stamp: Any = None
    ) -> None:
        """Insert rows, replacing any existing rows with the same key."""
        self._update(name, rows, list(key), stamp)

    def replace_keys(
        self, name: str, keys_df: DataFrame, rows: DataFrame, stamp: Any = None
    ) -> None:
        """Delete existing rows that match ``keys_df`` and insert ``rows``.

        Key matching is null-safe. Files containing the other rows are not rewritten.
        """
        self._update(name, rows, keys_df.columns, stamp, keys_df)

    def _update(
        self,
        name: str,
        rows: DataFrame,
        key: list[str],
        stamp: Any,
        keys_df: DataFrame | None = None,
    ) -> None:
        manifest = self._manifest(name)
        manifest.schema = manifest.schema or rows.schema.jsonValue()
        manifest.key = manifest.key or key
        schema = StructType.fromJson(manifest.schema)
        expected_types = {
            column.name: column.dataType.simpleString() for column in schema
        }
        is_valid_key = (
            not key or key == manifest.key and set(manifest.bucket_by) <= set(key)
        )
        if dict(rows.dtypes) != expected_types or not is_valid_key:
            raise ValueError(f"an update of {name} must keep its columns and its key")
        manifest.version, manifest.stamp = manifest.version + 1, stamp

        def write_layer(df: DataFrame) -> dict[str, int]:
            return self._write(
                name, df.withColumn(_WRITTEN, F.lit(manifest.version)), manifest
            )

        new_partitions = write_layer(rows)
        manifest.rows |= new_partitions
        if key:
            manifest.keys |= new_partitions if keys_df is None else write_layer(keys_df)
        layer_counts = Counter(manifest.keys.values())
        if to_compact := {
            bucket for bucket, n in layer_counts.items() if n > self._max_layers
        }:
            compacted = write_layer(self._rows(manifest, to_compact))
            manifest.rows = {
                p: b for p, b in manifest.rows.items() if b not in to_compact
            } | compacted
            manifest.keys = {
                p: b for p, b in manifest.keys.items() if b not in to_compact
            }
        self._publish(name, manifest)

    def _write(self, name: str, rows: DataFrame, manifest: _Manifest) -> dict[str, int]:
        data_dir = self._folder.new_name(f"{name}/data")
        if not manifest.bucket_by:
            rows.write.options(**COMPRESSION).parquet(self._folder.child(data_dir))
            return {data_dir: 0}
        # Rebalancing limits the files per bucket while still splitting skewed buckets across tasks.
        bucketed_df = rows.withColumn(_BUCKET, manifest.bucket()).hint(
            "rebalance", _BUCKET
        )
        bucketed_df.write.options(**COMPRESSION).partitionBy(_BUCKET).parquet(
            self._folder.child(data_dir)
        )
        partitions = [
            p for p in self._folder.names(data_dir) if p.startswith(f"{_BUCKET}=")
        ]
        return {f"{data_dir}/{p}": int(p.partition("=")[2]) for p in partitions}

    def _rows(self, manifest: _Manifest, buckets: Collection[int]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)

        def read_partitions(
            partitions: dict[str, int], columns: Sequence[str]
        ) -> DataFrame:
            read_schema = StructType([schema[c] for c in columns]).add(
                _WRITTEN, "integer"
            )
            paths = [
                self._folder.child(p) for p in partitions if partitions[p] in buckets
            ]
            return self.spark.read.schema(read_schema).parquet(*paths)

        df = read_partitions(manifest.rows, schema.names)
        if any(bucket in buckets for bucket in manifest.keys.values()):
            tombstones_df = read_partitions(manifest.keys, manifest.key)
            key_conditions = [df[c].eqNullSafe(tombstones_df[c]) for c in manifest.key]
            is_older = F.coalesce(df[_WRITTEN], F.lit(0)) < tombstones_df[_WRITTEN]
            df = df.join(tombstones_df, [*key_conditions, is_older], "left_anti")
        return df.drop(_WRITTEN)

    def _manifest(self, name: str) -> _Manifest:
        file_names = [
            n for n in self._folder.names(f"{name}/_versions") if n.endswith(".json")
        ]
        if not file_names:
            return _Manifest()
        return _Manifest(
            **json.loads(self._folder.read_text(f"{name}/_versions/{file_names[-1]}"))
        )

    def _publish(self, name: str, manifest: _Manifest) -> None:
        previous_manifest = self._manifest(name)
        manifest.superseded = sorted(previous_manifest.folders() - manifest.folders())
        file_name = f"{name}/_versions/{manifest.version:010d}.json"
        self._folder.publish_text(file_name, json.dumps(asdict(manifest)))
        # The previous version may still have readers, so delete only the directories it superseded.
        for data_dir in previous_manifest.superseded:
            self._folder.discard(data_dir)
