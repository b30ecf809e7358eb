"""Shared job inputs, read from a data directory with the default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorgrid.columns import POINT_COLUMNS
from doorgrid.operators.cut import Cut
from doorgrid.operators.density import initial_turfs
from doorgrid.operators.universe import (
    DEFAULT_FILTER,
    build_universe,
    clean_targets,
    with_supplied_keys,
)
from doorgrid.sources.tables import read_table


def read_clean_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all clean targets without applying the eligibility filter."""
    return clean_targets(read_table(spark, data_dir, "targets"))


def read_keyed_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all clean targets joined to their supplied quadkeys."""
    quadkeys = read_table(spark, data_dir, "person_quadkeys")
    return with_supplied_keys(read_clean_targets(spark, data_dir), quadkeys)


def read_unkeyed_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read eligible targets with county as ``geo``, for jobs that need no supplied quadkeys."""
    eligible_targets = clean_targets(
        read_table(spark, data_dir, "targets"), DEFAULT_FILTER
    )
    return eligible_targets.selectExpr("*", "county AS geo")


def read_points(
    spark: SparkSession, data_dir: str, *extra_cols: str, geo: str = "county"
) -> DataFrame:
    """Read the universe, selecting only the columns required for a cut plus ``extra_cols``."""
    targets = read_table(spark, data_dir, "targets")
    quadkeys = read_table(spark, data_dir, "person_quadkeys")
    return build_universe(targets, quadkeys, geo, carry=extra_cols).select(
        *POINT_COLUMNS, *extra_cols
    )


def read_initial_turfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial turfs and their sizes, for jobs that do not need the members."""
    return initial_turfs(read_points(spark, data_dir))


def standard_cut(spark: SparkSession, data_dir: str, *extra_cols: str) -> Cut:
    """Cut the universe by county using the default rules."""
    return Cut(read_points(spark, data_dir, *extra_cols))
