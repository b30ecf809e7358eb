"""DuckDB reference queries for the jobs in :mod:`doorgrid.plans.cutting`."""

from doorgrid.plans.common_sql import (
    ADDRESS_COLUMNS,
    CLEAN,
    CUT_COLUMNS,
    KEYED,
    STANDARD_CUT,
    UNIVERSE,
    cut,
    encode,
    query,
    select_universe,
)

_SECOND_STAGE = f"""{ADDRESS_COLUMNS}, quadkey AS max_zoom_level_quadkey, size,
    quadkey_size_flexibility, list_number, alternative_quadkey"""

ASSIGN_TURFS = query(
    STANDARD_CUT,
    f"SELECT {ADDRESS_COLUMNS}, quadkey, size, turf AS quadkey_size_flexibility FROM assigned",
)

TURF_ALTERNATIVES = query(STANDARD_CUT, f"SELECT {_SECOND_STAGE} FROM lists")

CUT_TURFS = query(
    STANDARD_CUT,
    f"SELECT {_SECOND_STAGE}, turf_count_update, alternative_list_number FROM lists",
)

SHIP_LISTS = CUT_TURFS

CUT_GEOCODED_TABLE = query(
    CLEAN,
    f"""universe AS (
    SELECT *, if(lat = 0 AND lon = 0, NULL, {encode("lat", "lon", 14)}) AS quadkey
    FROM (SELECT 'targets', id, county, address_latitude, address_longitude FROM clean UNION ALL
          SELECT 'volunteers', volunteer_id, county, home_latitude, home_longitude FROM volunteers
         ) t(part, id, geo, lat, lon))""",
    cut(),
    f"SELECT part AS source, id, geo, quadkey, list_number, {CUT_COLUMNS} FROM lists",
)

_CENTROID_PER_COUNTY = """
    SELECT DISTINCT part, geo, county, turf, turf AS id,
           avg(lat) FILTER (located) OVER own AS lat, avg(lon) FILTER (located) OVER own AS lon
    FROM sized WHERE receives WINDOW own AS (PARTITION BY geo, turf)"""

CUT_TURFS_BY_CENTROID = query(
    KEYED,
    f"universe AS ({select_universe('keyed', geo='house_district')})",
    cut(
        candidates=_CENTROID_PER_COUNTY,
        may_follow="a.county = b.county AND b.lat IS NOT NULL",
    ),
    f"SELECT id, geo, county, list_number, {CUT_COLUMNS} FROM lists",
)

_ZOOM_THRESHOLD_CUT = cut(split_at="[80, 50, 30, 20, 10][zoom - 9]")

CUT_TURFS_ZOOM_THRESHOLDS = query(
    UNIVERSE,
    _ZOOM_THRESHOLD_CUT,
    f"SELECT id, geo, list_number, {CUT_COLUMNS} FROM lists",
)

CUT_TURFS_RESUME = query(STANDARD_CUT, f"SELECT id, geo, {CUT_COLUMNS} FROM lists")

TILE_CHILD_COUNTS = query(
    STANDARD_CUT, "SELECT geo, zoom, parent AS big, tile AS small, ct FROM children"
)

MAX_CHILD_DENSITY = query(
    STANDARD_CUT,
    """SELECT id, zoom, fullest AS max_ct
    FROM (SELECT id, unnest([10, 11, 12, 13, 14]) AS zoom FROM universe)
    LEFT JOIN density USING (id, zoom)""",
)

SELECT_ZOOM = query(
    UNIVERSE, _ZOOM_THRESHOLD_CUT, "SELECT id, geo, size, turf FROM assigned"
)

TURF_SIZES = query(STANDARD_CUT, "SELECT geo, turf, n AS turf_count_one FROM initial")

TURF_POINTS = query(
    STANDARD_CUT,
    """SELECT id, address_latitude, address_longitude, geo, turf, n AS turf_count_one
    FROM sized""",
)

NUMBER_TURFS = query(
    STANDARD_CUT, "SELECT geo, turf, n AS turf_count_one, list_number FROM initial"
)

RENUMBER_TURFS = query(
    STANDARD_CUT,
    """SELECT geo, turf AS alternative_quadkey, final.n AS turf_count_update,
           list_label AS alternative_list_number, initial.n AS turf_count_one, list_number
    FROM final JOIN initial USING (geo, turf)""",
)
