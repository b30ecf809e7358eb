"""Exports for consumers outside Spark: CSV walk lists and a GeoJSON map.

Each export is written to a new directory, which replaces the previous one only once it is complete.
``TableStore.data_folder`` returns the path of the current export.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorgrid.columns import FINAL_TURF, FINAL_COUNT, FINAL_LIST, LAT, LON
from doorgrid.sources.store import TableStore

WALK_LISTS = "walk_lists"
TURF_MAP = "turf_map"

WALK_LIST_SCHEMA = {
    "id": "bigint",
    "geo": "string",
    FINAL_LIST: "string",
    FINAL_TURF: "string",
    "name": "string",
    "address": "string",
    "city": "string",
    "zip": "string",
    LAT: "double",
    LON: "double",
}
ROWS_PER_FILE = 20_000

# RFC 4180 quoting, no whitespace trimming. Nulls are written as empty fields, empty strings as "".
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _geo_folder() -> Column:
    """Build a readable directory name per geo, with a hash suffix to avoid path collisions."""
    slug_expr = "left(regexp_replace(geo, '[^A-Za-z0-9]+', '_'), 60)"
    return F.expr(f"concat({slug_expr}, '-', left(sha2(geo, 256), 16))")


def write_walk_lists(
    lists_df: DataFrame, store: TableStore, rows_per_file: int = ROWS_PER_FILE
) -> str:
    """Replace the walk list export with CSV files partitioned by geo and return its path.

    A list is never split across files. Consecutively numbered lists of similar size share a file,
    as many as are guaranteed to fit in ``rows_per_file``. A list with more than half that many
    rows gets its own repartition key.
    """
    rank_expr = f"bigint(substring_index({FINAL_LIST}, ' ', -1))"
    size_bound_expr = f"shiftleft(1L, int(ceil(log2({FINAL_COUNT}))))"
    file_group_expr = (
        f"({rank_expr} - 1) DIV greatest({rows_per_file} DIV {size_bound_expr}, 1)"
    )
    writer = (
        lists_df.filter(f"{FINAL_LIST} IS NOT NULL")
        .repartition("geo", F.expr(size_bound_expr), F.expr(file_group_expr))
        .select(*WALK_LIST_SCHEMA, _geo_folder().alias("geo_folder"))
        .sortWithinPartitions("geo_folder", F.expr(rank_expr), "address", "id")
        .write.options(**_CSV_DIALECT, maxRecordsPerFile=0)
        .partitionBy("geo_folder")
    )
    return store.export(WALK_LISTS, writer.csv)


def read_walk_lists(store: TableStore) -> DataFrame:
    """Read the current walk list export, preserving every value as written."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in WALK_LIST_SCHEMA.items()
    )
    # With the default nullValue, "", quoted empty strings would also be read as null.
    null_sentinel = uuid.uuid4().hex
    reader = store.spark.read.schema(schema).options(
        **_CSV_DIALECT, recursiveFileLookup=True
    )
    return reader.csv(
        store.data_folder(WALK_LISTS), multiLine=True, nullValue=null_sentinel
    )


def write_features(outlines_df: DataFrame, store: TableStore) -> str:
    """Replace the map export with newline-delimited GeoJSON from the ``feature`` column."""
    return store.export(TURF_MAP, outlines_df.select("feature").write.text)
