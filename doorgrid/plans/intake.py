"""Ingestion jobs that validate, audit and repair records and assign quadkeys before a cut."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorgrid.functions.tiles import quadkey
from doorgrid.operators import quality, universe
from doorgrid.operators.forms import FORM_SCHEMA
from doorgrid.plans.inputs import read_clean_targets
from doorgrid.plans.loading import load_forms, quarantine_conflicts
from doorgrid.sources.scratch import materialize
from doorgrid.sources.store import TableStore
from doorgrid.sources.tables import read_table

KEY_TABLE = "person_quadkeys"


def build_universe(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select eligible targets with their name and quadkey; quarantine conflicting ids."""
    targets = read_table(spark, data_dir, "targets")
    deduplicated = universe.deduplicate_targets(targets, universe.DEFAULT_FILTER)
    keyed_targets = universe.with_supplied_keys(
        deduplicated, read_table(spark, data_dir, KEY_TABLE)
    )
    universe_df = universe.as_universe(keyed_targets, carry=["conflicting"])
    return quarantine_conflicts(TableStore(spark, output), targets, universe_df)


def with_quadkey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum-zoom quadkey for each distinct inspection location of a business."""
    inspections = read_table(spark, data_dir, "inspections")
    positions = inspections.select("business_id", "latitude", "longitude").distinct()
    return positions.withColumn("quadkey", quadkey("latitude", "longitude"))


def ingest_form_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load CSV lines into a typed table, quarantine invalid ones, and return each line's status."""
    raw_lines = read_table(spark, data_dir, "form_lines")
    accepted, rejected = load_forms(TableStore(spark, output), raw_lines)
    lines = accepted.unionByName(rejected, allowMissingColumns=True)
    return lines.select("line_id", "file_name", "verdict", *FORM_SCHEMA)


def refresh_person_quadkeys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh a stored copy of the quadkey table from coordinates and report the action per id.

    Only ids whose stored rows are incorrect, duplicated, missing or orphaned are rewritten.
    """
    store = TableStore(spark, output)
    if not store.exists(KEY_TABLE):
        store.replace(KEY_TABLE, read_table(spark, data_dir, KEY_TABLE))
    stored_keys = store.read(KEY_TABLE)
    report = materialize(
        quality.refresh_keys(read_clean_targets(spark, data_dir), stored_keys)
    )
    expected_keys = report.select("id", "quadkey").dropna()
    stale_ids = materialize(quality.find_mismatched_ids(stored_keys, expected_keys))
    store.replace_keys(
        KEY_TABLE, stale_ids, expected_keys.join(stale_ids, "id", "left_semi")
    )
    return report


def supplied_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, malformed, short, conflicting and orphaned rows in the supplied key table."""
    targets = read_table(spark, data_dir, "targets")
    return quality.audit_keys(targets, read_table(spark, data_dir, KEY_TABLE))


def geocode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find targets whose coordinates are missing, invalid, swapped or outside their county."""
    counties = read_table(spark, data_dir, "counties")
    return quality.audit_geocodes(read_clean_targets(spark, data_dir), counties)


def infer_missing_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or misspelled counties by plurality vote of the five nearest neighbors."""
    counties = read_table(spark, data_dir, "counties")
    return quality.infer_counties(read_clean_targets(spark, data_dir), counties)
