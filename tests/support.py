"""Test helpers for building small tables, computing reference geometry, and comparing results."""

from __future__ import annotations

import math
import shutil
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import lru_cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorgrid.columns import LAT, LON
from doorgrid.sources.tables import SCHEMAS, table_path

POINT_SCHEMA = f"id long, geo string, {LAT} double, {LON} double, quadkey string"


def arrow_table(schema: str, records: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_dataframe(
    spark: SparkSession, schema: str, records: Iterable[Sequence | dict]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, records))


def points(spark: SparkSession, records: Iterable[tuple], zoom: int = 14) -> DataFrame:
    """Build a DataFrame of targets from ``(id, geo, lat, lon)`` tuples, adding a quadkey column."""
    return create_dataframe(
        spark, POINT_SCHEMA, [(*point, encode(*point[2:], zoom)) for point in records]
    )


def write_table(
    data_dir: Path | str, name: str, records: Sequence, files: int = 1
) -> None:
    """Append records to an input table as new Parquet part files."""
    path = Path(table_path(data_dir, name))
    path.mkdir(parents=True, exist_ok=True)
    num_existing = len(list(path.iterdir()))
    for part in range(files):
        table = arrow_table(SCHEMAS[name], records[part::files])
        pq.write_table(table, path / f"part-{num_existing + part}.parquet")


def copy_tables(source_dir: Path | str, dest_dir: Path | str, without: str) -> None:
    """Copy all input tables except ``without``. Permissions are not copied, as the source may be read-only."""
    for name in SCHEMAS.keys() - {without}:
        source_path = Path(table_path(source_dir, name))
        for source_file in (
            source_path.iterdir() if source_path.is_dir() else [source_path]
        ):
            dest_file = Path(dest_dir) / source_file.relative_to(source_dir)
            dest_file.parent.mkdir(parents=True, exist_ok=True)
            shutil.copyfile(source_file, dest_file)


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, column: str) -> dict:
    return {row["id"]: row[column] for row in rows(df.select("id", column))}


def group_records(records: Iterable[dict], *columns: str) -> dict:
    """Group records by the given columns. Keys are scalars for one column and tuples for several."""
    groups = defaultdict(list)
    for record in records:
        values = tuple(record[column] for column in columns)
        groups[values if len(columns) > 1 else values[0]].append(record)
    return groups


@lru_cache(maxsize=8)
def sql_rows(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the input tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).to_view(name)
        return connection.sql(sql).to_arrow_table().to_pylist()


def _sort_key(record: dict) -> list:
    """Build a sort key with non-float values first, so rounding differences cannot reorder rows."""
    values = [record[name] for name in sorted(record)]
    exact_values = [repr(value) for value in values if not isinstance(value, float)]
    return [
        exact_values,
        [f"{value + 0.0:.5f}" for value in values if isinstance(value, float)],
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that the rows are equal as multisets, comparing floats within a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        matches = got.keys() == wanted.keys() and all(
            _values_match(got[c], wanted[c]) for c in got
        )
        assert matches, f"got {got}\nnot {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def is_valid(lat: float | None, lon: float | None) -> bool:
    return (
        lat is not None and lon is not None and -90 <= lat <= 90 and -180 <= lon <= 180
    )


def distance_metres(a: dict, b: dict) -> float:
    """Return the great-circle distance between two records with ``lat`` and ``lon``."""
    lat_term = math.sin(math.radians(b["lat"] - a["lat"]) / 2) ** 2
    lon_term = math.sin(math.radians(b["lon"] - a["lon"]) / 2) ** 2
    haversine = (
        lat_term
        + math.cos(math.radians(a["lat"])) * math.cos(math.radians(b["lat"])) * lon_term
    )
    return 2 * 6371008.8 * math.asin(math.sqrt(min(1.0, haversine)))


def tile_to_quadkey(x: int, y: int, zoom: int) -> str:
    return "".join(
        str((x >> bit & 1) + 2 * (y >> bit & 1)) for bit in reversed(range(zoom))
    )


def quadkey_to_tile(quadkey: str) -> tuple[int, int]:
    x = y = 0
    for digit in map(int, quadkey):
        x, y = 2 * x + digit % 2, 2 * y + digit // 2
    return x, y


def encode(lat: float | None, lon: float | None, zoom: int) -> str | None:
    if not is_valid(lat, lon):
        return None
    sin_lat = math.sin(math.radians(max(-85.05112878, min(85.05112878, lat))))
    normalized_xy = (lon + 180) / 360, 0.5 - math.log((1 + sin_lat) / (1 - sin_lat)) / (
        4 * math.pi
    )
    return tile_to_quadkey(
        *(max(0, min(2**zoom - 1, math.floor(c * 2**zoom))) for c in normalized_xy),
        zoom,
    )


def tile_centre(quadkey: str) -> dict:
    """Return a tile's centre as a dict with ``lat`` and ``lon``."""
    norm_x, norm_y = (
        (index + 0.5) / 2 ** len(quadkey) for index in quadkey_to_tile(quadkey)
    )
    lat = math.degrees(math.atan(math.sinh(math.pi * (1 - 2 * norm_y))))
    return {"lat": lat, "lon": norm_x * 360 - 180}


def are_adjacent(key_a: str, key_b: str) -> bool:
    """Return whether two tiles at any zoom levels share an edge, including across the antimeridian."""
    zoom = max(len(key_a), len(key_b))
    (ax, ay), (bx, by) = (
        quadkey_to_tile(key.ljust(zoom, "0")) for key in (key_a, key_b)
    )
    size_a, size_b = (2 ** (zoom - len(key)) for key in (key_a, key_b))
    overlap_y = min(ay + size_a, by + size_b) - max(ay, by)
    overlap_x = max(
        min(ax + size_a, x + size_b) - max(ax, x)
        for x in (bx - 2**zoom, bx, bx + 2**zoom)
    )
    return min(overlap_y, overlap_x) == 0 < max(overlap_y, overlap_x)
