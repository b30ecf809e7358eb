"""Schemas and readers for an outreach program's input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CATALOG_PREFIX = "table:"

_PERSON = """
    first_name string, last_name string, state string, city string, county string, zip string,
    address string, address_latitude double, address_longitude double, house_district string,
    precinct string, birth_year int, registration_status string, support_score double,
    vote_history array<int>"""

SCHEMAS = {
    "targets": f"id bigint, {_PERSON}",
    "person_quadkeys": "id bigint, quadkey string",
    "target_changes": f"""
        change_id bigint, id bigint, change_type string, changed_at timestamp,
        received_at timestamp, new_row struct<{_PERSON}, quadkey string>""",
    "door_knocks": """
        knock_id bigint, id bigint, volunteer_id bigint, knocked_at timestamp,
        received_at timestamp, outcome string, survey_answer int, latitude double,
        longitude double, note string""",
    "list_requests": """
        request_id bigint, volunteer_id bigint, requested_at timestamp, received_at timestamp,
        county string, latitude double, longitude double""",
    "volunteers": """
        volunteer_id bigint, volunteer_name string, county string, home_latitude double,
        home_longitude double, max_turfs int""",
    "ballot_updates": """
        update_id bigint, id bigint, ballot_status string, status_at timestamp,
        received_at timestamp""",
    "inspections": """
        business_id bigint, business_name string, county string, zip string, address string,
        inspected_on date, grade string, finding string, latitude double, longitude double""",
    "form_lines": "line_id bigint, file_name string, line_text string",
    "counties": """
        county string, state string, south double, north double, west double, east double,
        max_zoom int, split_at int""",
    "programs": """
        program_name string, geo_column string, min_score int, min_zoom int, max_zoom int,
        split_at int, small_below int, target_min int, target_max int""",
}


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_name: str
) -> None:
    """Raise ``ValueError`` if any required column is missing."""
    existing_cols = set(df.columns)
    missing_cols = [column for column in required_cols if column not in existing_cols]
    if missing_cols:
        raise ValueError(f"{table_name} lacks columns: {', '.join(missing_cols)}")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files with the declared schema of the input table ``name``.

    The files' columns are also validated, as an explicit schema would read missing ones as null.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    require_columns(spark.read.parquet(path), df.columns, name)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a data directory."""
    return read_path(spark, table_path(data_dir, name), name)


def read_source(
    spark: SparkSession,
    source: str,
    required_cols: Iterable[str],
    name: str | None = None,
) -> DataFrame:
    """Read a user-supplied table from a Parquet path or ``table:<catalog name>``.

    The table must contain ``required_cols``; extra columns are allowed. If ``name`` is given for
    a Parquet source, columns in that input table's schema are read with their declared types.
    """
    if source.startswith(CATALOG_PREFIX):
        df = spark.table(source.removeprefix(CATALOG_PREFIX))
    elif name is None:
        df = spark.read.parquet(source)
    else:
        declared = {field.name: field for field in StructType.fromDDL(SCHEMAS[name])}
        fields = [
            declared.get(field.name, field)
            for field in spark.read.parquet(source).schema
        ]
        df = spark.read.schema(StructType(fields)).parquet(source)
    require_columns(df, required_cols, name or source)
    return df


def list_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Return ``path``, ``length`` and ``modificationTime`` for each data file under ``paths``."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files_df.drop("content")


def files_signature(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a fingerprint that changes if a file under ``paths`` is added, removed or modified."""
    hash_expr = "bit_xor(xxhash64(path, length, modificationTime))"
    return "{}:{}".format(
        *list_files(spark, paths).selectExpr("count(*)", hash_expr).first()
    )
