"""Build target universes for specific outreach programs, as input to a :class:`~doorgrid.Cut`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgrid.columns import LAT, LON, POINT_COLUMNS
from doorgrid.functions.sphere import geocoded
from doorgrid.functions.tiles import DEEPEST_ZOOM, quadkey
from doorgrid.operators.contacts import current_ballots, latest_answers
from doorgrid.operators.universe import ACTIVE, key_at_zoom, with_key_ranges
from doorgrid.rules import DEFAULT_RULES, NUMERIC_SETTINGS, TurfRules

# The target columns that a program may use as its geography.
GEO_COLUMNS = ("state", "county", "city", "zip", "house_district")

# Businesses cluster along streets, so their turfs are a few blocks with 10 to 20 stops.
BUSINESS_RULES = TurfRules(
    min_zoom=15, max_zoom=18, split_at=10, small_below=10, target_min=10, target_max=20
)


def validate_programs(programs: DataFrame) -> DataFrame:
    """Validate manually entered settings, adding ``refusal``: the first error, or null if valid."""
    has_null_setting = " OR ".join(
        f"{c} IS NULL" for c in ("geo_column", "min_score", *NUMERIC_SETTINGS)
    )
    zooms_in_order = (
        f"1 <= min_zoom AND min_zoom <= max_zoom AND max_zoom <= {DEEPEST_ZOOM}"
    )
    validation_error = (
        F.when(F.expr(has_null_setting), "a setting is blank")
        .when(
            ~F.col("geo_column").isin(*GEO_COLUMNS),
            "geo_column is not a known geography",
        )
        .when(
            ~F.expr(zooms_in_order),
            f"zooms are not in order between 1 and {DEEPEST_ZOOM}",
        )
        .when(F.expr("split_at < 1"), "split_at is not positive")
        .when(F.expr("target_min > target_max"), "target_min exceeds target_max")
    )
    return programs.withColumn("refusal", validation_error)


def program_universes(
    clean_targets: DataFrame, keys: DataFrame, programs: DataFrame
) -> DataFrame:
    """Build the universes of the given valid programs, with the program's settings on each row."""
    stack_args = ", ".join(f"'{column}', {column}" for column in GEO_COLUMNS)
    # Sort spatially once, before the unpivot and join multiply the rows. Each tile is then counted
    # in few tasks, and the targets compress far better in every downstream table and shuffle.
    active = with_key_ranges(clean_targets.filter(ACTIVE), keys)
    active = active.withColumn("_key", F.array_min("key_ranges"))
    sorted_targets = active.repartitionByRange("_key", "id").sortWithinPartitions(
        "_key", "id"
    )
    unpivoted = sorted_targets.selectExpr(
        "*", f"stack({len(GEO_COLUMNS)}, {stack_args}) AS (geo_column, geo)"
    )
    eligible = unpivoted.join(programs, "geo_column").filter(
        "support_score BETWEEN min_score AND 100"
    )
    with_quadkey = eligible.withColumn("quadkey", key_at_zoom("max_zoom"))
    return with_quadkey.select("program_name", *POINT_COLUMNS, *NUMERIC_SETTINGS)


def local_settings(
    counties: DataFrame, defaults: TurfRules = DEFAULT_RULES
) -> DataFrame:
    """Return the organizer's ``max_zoom`` and ``split_at`` per ``geo``, nulling invalid values."""
    return counties.selectExpr(
        "county AS geo",
        f"if(max_zoom BETWEEN {defaults.min_zoom} AND {DEEPEST_ZOOM}, max_zoom, NULL) AS max_zoom",
        "if(split_at >= 1, split_at, NULL) AS split_at",
    )


def universe_with_local_settings(
    targets: DataFrame,
    keys: DataFrame,
    settings: DataFrame,
    defaults: TurfRules = DEFAULT_RULES,
) -> DataFrame:
    """Add each target's county settings, or the defaults, and its quadkey at that ``max_zoom``."""
    with_geo = with_key_ranges(targets, keys).withColumnRenamed("county", "geo")
    with_settings = with_geo.join(settings, "geo", "left")
    with_settings = with_settings.fillna(
        {"max_zoom": defaults.max_zoom, "split_at": defaults.split_at}
    )
    with_quadkey = with_settings.withColumn("quadkey", key_at_zoom("max_zoom"))
    return with_quadkey.select(*POINT_COLUMNS, "max_zoom", "split_at")


def locate_businesses(inspections: DataFrame, zoom: int) -> DataFrame:
    """Return each business's location from its latest usable inspection, or nulls if none."""
    has_location = geocoded("latitude", "longitude") & F.isnotnull("county")
    location_by_recency = F.expr(
        "struct(isnull(inspected_on), -unix_date(inspected_on), latitude, longitude, county)"
    )
    latest = inspections.groupBy("business_id").agg(
        F.min(F.when(has_location, location_by_recency)).alias("seen")
    )
    locations = latest.select(
        "business_id", "seen.county", "seen.latitude", "seen.longitude"
    )
    return locations.toDF("id", "geo", LAT, LON).withColumn(
        "quadkey", quadkey(LAT, LON, zoom)
    )


def likely_supporters(
    clean_targets: DataFrame,
    knocks: DataFrame,
    elections: Sequence[int] = (2020, 2022, 2024),
    min_elections: int = 2,
    min_score: float = 70,
) -> DataFrame:
    """Return active, regular voters with a supportive latest answer or, if none, a high score."""
    elections_voted = F.array_size(
        F.array_intersect("vote_history", F.lit(list(elections)))
    )
    is_supporter = (
        f"if(answer IS NULL, support_score BETWEEN {min_score} AND 100, answer >= 4)"
    )
    regular_voters = clean_targets.filter(ACTIVE).filter(
        elections_voted >= min_elections
    )
    return regular_voters.join(latest_answers(knocks), "id", "left").filter(
        is_supporter
    )


def ballot_efforts(universe: DataFrame, updates: DataFrame) -> DataFrame:
    """Return targets whose ballot is outstanding (``effort`` 'chase') or was rejected ('cure')."""
    effort = (
        "CASE ballot_status WHEN 'mailed' THEN 'chase' WHEN 'rejected' THEN 'cure' END"
    )
    ballots = current_ballots(updates).selectExpr(
        "id", f"{effort} AS effort", "status_at"
    )
    return universe.join(ballots.filter("effort IS NOT NULL"), "id")
