"""DuckDB reference queries for the jobs in :mod:`doorgrid.plans.intake`."""

from doorgrid.plans.common_sql import (
    ADDRESS_COLUMNS,
    CLEAN,
    FORMS,
    KEYED,
    UNIVERSE,
    encode,
    distance_metres,
    query,
    select_universe,
    usable,
    is_valid_position,
)

BUILD_UNIVERSE = query(UNIVERSE, f"SELECT {ADDRESS_COLUMNS}, quadkey FROM universe")

WITH_QUADKEY = f"""
    SELECT *, {encode("latitude", "longitude", 23)} AS quadkey
    FROM (SELECT DISTINCT business_id, latitude, longitude FROM inspections)"""

INGEST_FORM_FILES = query(FORMS, "FROM forms")

REFRESH_PERSON_QUADKEYS = query(
    KEYED,
    f"""compared AS (
    SELECT id, quadkey AS old, coalesce(
        CASE WHEN NOT (lat = 0 AND lon = 0) THEN {encode("lat", "lon", 14)} END, quadkey) AS new
    FROM ({select_universe("keyed", "true")}))""",
    """SELECT id, old AS old_quadkey, new AS quadkey,
           CASE WHEN new IS NULL THEN 'missing' WHEN old IS NULL THEN 'inserted'
                WHEN old = new THEN 'kept' ELSE 'replaced' END AS action
    FROM compared""",
)

SUPPLIED_KEY_AUDIT = query(
    f"""judged AS (
    SELECT id, CASE
        WHEN id NOT IN (SELECT id FROM targets) THEN 'unknown_id'
        WHEN quadkey IS NULL THEN 'null_key'
        WHEN NOT regexp_full_match(quadkey, '[0-3]*') THEN 'malformed'
        WHEN length(quadkey) < 14 THEN 'short'
        WHEN count(DISTINCT {usable("quadkey")}) OVER (PARTITION BY id) > 1 THEN 'conflict'
        END AS fault
    FROM person_quadkeys)""",
    """SELECT id, fault, count(*) AS row_count FROM judged WHERE fault IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT DISTINCT id, 'absent', 0 FROM targets ANTI JOIN person_quadkeys USING (id)""",
)


def _within_bounds(lat: str, lon: str) -> str:
    return f"""{lat} BETWEEN south AND north AND CASE WHEN west <= east
        THEN {lon} BETWEEN west AND east ELSE {lon} >= west OR {lon} <= east END"""


GEOCODE_AUDIT = query(
    CLEAN,
    f"""SELECT id, t.county, CASE
        WHEN lat IS NULL OR lon IS NULL THEN 'missing'
        WHEN NOT {is_valid_position()} THEN 'invalid'
        WHEN lat = 0 AND lon = 0 THEN 'zero'
        WHEN c.county IS NULL THEN 'unknown_county'
        WHEN {_within_bounds("lat", "lon")} THEN NULL
        WHEN {_within_bounds("lon", "lat")} THEN 'swapped'
        ELSE 'outside' END AS fault
    FROM ({select_universe("clean", "true")}) t LEFT JOIN counties c ON t.county = c.county
    WHERE fault IS NOT NULL""",
)

INFER_MISSING_COUNTY = query(
    CLEAN,
    f"""placed AS (
    SELECT id, county, lat, lon, coalesce(county IN (SELECT county FROM counties), false) AS known
    FROM ({select_universe("clean", "true")}) WHERE {is_valid_position()} AND NOT (lat = 0 AND lon = 0))""",
    f"""voters AS (
    SELECT a.id, b.county AS inferred_county, {distance_metres("a", "b")} AS d,
           row_number() OVER (PARTITION BY a.id ORDER BY d, b.id) AS place
    FROM (FROM placed WHERE NOT known) a, (FROM placed WHERE known) b QUALIFY place <= 5)""",
    """winners AS (
    SELECT id, inferred_county, count(*) AS votes, min(d) AS distance_m
    FROM voters GROUP BY id, inferred_county
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, min(place)) = 1)""",
    """SELECT id, county, inferred_county, coalesce(votes, 0) AS votes, distance_m
    FROM placed LEFT JOIN winners USING (id) WHERE NOT known""",
)
