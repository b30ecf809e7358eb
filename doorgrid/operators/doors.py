"""Turfs sized by doors (households) rather than by people."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorgrid.columns import FINAL_TURF, FINAL_COUNT, FINAL_LIST, POINT_COLUMNS
from doorgrid.operators.cut import Cut
from doorgrid.rules import DEFAULT_RULES, TurfRules
from doorgrid.sources.scratch import materialize


def normalized_address(address_col: str = "address") -> Column:
    """Lowercase the address's ASCII letters, collapse repeated spaces and trim it."""
    lowercased = F.translate(
        address_col, string.ascii_uppercase, string.ascii_lowercase
    )
    return F.trim(F.regexp_replace(lowercased, " +", " "))


def cut_by_doors(universe: DataFrame, rules: TurfRules = DEFAULT_RULES) -> DataFrame:
    """Cut turfs counting each household once, and assign every target to its door's list.

    Targets share a door if geo, zip and normalized address match and none is missing. A door uses
    the location of its lowest-id resident with a non-null quadkey.
    """
    incomplete = "geo IS NULL OR zip IS NULL OR coalesce(address, '') = ''"
    residents = materialize(
        universe.withColumn("address", normalized_address()).selectExpr(
            *POINT_COLUMNS,
            f"struct(geo, zip, address, if({incomplete}, id, NULL) AS only_id) AS door",
        )
    )
    representative = F.expr(
        f"min(struct(isnull(quadkey), {', '.join(POINT_COLUMNS)})) AS speaker"
    )
    doors = residents.groupBy("door").agg(
        representative, F.expr("count(*) AS door_size")
    )
    doors = doors.select(
        "door", "door_size", *(f"speaker.{column}" for column in POINT_COLUMNS)
    )
    door_lists = Cut(doors, rules).lists.selectExpr(
        "door",
        "id AS door_id",
        "door_size",
        FINAL_TURF,
        f"{FINAL_COUNT} AS turf_doors",
        FINAL_LIST,
    )
    return residents.select("id", "geo", "door").join(door_lists, "door").drop("door")
