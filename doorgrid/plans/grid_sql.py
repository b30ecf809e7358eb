"""DuckDB reference queries for the jobs in :mod:`doorgrid.plans.grid`."""

from doorgrid.plans.common_sql import (
    BUSINESSES,
    STANDARD_CUT,
    UNIVERSE,
    cut,
    encode,
    query,
    tile_lat,
    tile_lon,
    tile_x,
    tile_y,
    usable,
    is_valid_position,
)

_OCCUPIED = f"""occupied AS (
    SELECT DISTINCT left(leaf, zoom) AS tile, zoom::INT AS zoom
    FROM (SELECT DISTINCT {usable("quadkey")} AS leaf FROM person_quadkeys), range(1, 15) z(zoom)
    WHERE leaf IS NOT NULL)"""

TILE_HIERARCHY = query(
    _OCCUPIED,
    """SELECT tile AS quadkey, zoom, left(tile, zoom - 1) AS parent, tile || digit AS child,
           tile || digit IN (SELECT tile FROM occupied) AS child_occupied
    FROM occupied, range(4) d(digit) WHERE zoom < 14""",
)

TILE_GEOMETRY = query(
    _OCCUPIED,
    f"""SELECT tile AS quadkey, zoom, {tile_x("tile")} AS tile_x, {tile_y("tile")} AS tile_y,
           {tile_lon("tile", 0)} AS west, {tile_lon("tile", 1)} AS east,
           {tile_lat("tile", 0)} AS north, {tile_lat("tile", 1)} AS south,
           {tile_lat("tile")} AS center_latitude, {tile_lon("tile")} AS center_longitude
    FROM occupied WHERE zoom >= 9""",
)

ZOOM_PROFILE = query(
    BUSINESSES,
    """counted AS (
    SELECT geo, zoom::INT AS zoom, left(quadkey, zoom) AS tile, count(*) AS n
    FROM businesses, range(8, 19) z(zoom) GROUP BY ALL)""",
    """SELECT geo, zoom, count(*) AS tiles, min(n) AS min_count, max(n) AS max_count,
           count(*) FILTER (n < 10) AS tiles_below,
           count(*) FILTER (n BETWEEN 10 AND 20) AS tiles_within,
           count(*) FILTER (n > 20) AS tiles_above
    FROM counted GROUP BY ALL""",
)

COVERING_TILES = query(
    UNIVERSE,
    """counted AS (
    SELECT geo, zoom, left(quadkey, zoom) AS tile, count(*) AS held
    FROM universe, range(0, 15) z(zoom) WHERE geo IS NOT NULL AND quadkey IS NOT NULL
    GROUP BY ALL)""",
    """SELECT geo, n, arg_max(tile, zoom) FILTER (held = n) AS covering_tile,
           arg_max(tile, zoom) FILTER (10 * held >= 9 * n) AS main_tile,
           arg_max(held, zoom) FILTER (10 * held >= 9 * n) AS main_count
    FROM counted JOIN (SELECT geo, held AS n FROM counted WHERE zoom = 0) USING (geo)
    GROUP BY geo, n""",
)

SPLIT_THRESHOLD_SWEEP = query(
    UNIVERSE,
    """trials AS (
    SELECT * REPLACE (unnest([5, 10, 15, 20, 30, 40, 60, 80]) AS part) FROM universe)""",
    cut("trials", split_at="part"),
    """outcomes AS (
    SELECT geo, part AS split_at, count(*) AS turfs, count(*) FILTER (n < 5) AS small_turfs,
           count(*) FILTER (n > 40) AS large_turfs,
           coalesce(sum(n) FILTER (n BETWEEN 5 AND 40), 0)::BIGINT AS workable_targets
    FROM initial GROUP BY geo, part)""",
    """SELECT *, row_number() OVER (
        PARTITION BY geo ORDER BY workable_targets DESC, split_at DESC) = 1 AS best
    FROM outcomes""",
)

CAPPED_TURFS = query(
    UNIVERSE,
    f"""points AS MATERIALIZED (
    SELECT id, geo, {encode("lat", "lon", 23)} AS spot FROM universe
    WHERE geo IS NOT NULL AND {is_valid_position()})""",
    """options AS (
    SELECT id, geo, left(spot, zoom) AS turf, zoom::INT AS zoom,
           count(*) OVER (PARTITION BY geo, left(spot, zoom)) AS n
    FROM points, range(9, 24) z(zoom))""",
    """SELECT *, n > 6 AS over_cap FROM options WHERE n <= 6 OR zoom = 23
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY zoom) = 1""",
)

TURF_ADJACENCY = query(
    STANDARD_CUT,
    f"""squares AS MATERIALIZED (
    SELECT geo, turf, n, 1 << (14 - length(turf)) AS width,
           {tile_x("turf")} * width AS x, {tile_y("turf")} * width AS y
    FROM initial)""",
    """SELECT a.geo, a.turf AS turf_a, b.turf AS turf_b,
           CASE WHEN a.x < b.x + b.width AND b.x < a.x + a.width THEN
                    CASE WHEN b.y + b.width = a.y THEN 'north'
                         WHEN a.y + a.width = b.y THEN 'south' END
                WHEN a.y < b.y + b.width AND b.y < a.y + a.width THEN
                    CASE WHEN (a.x + a.width) % 16384 = b.x THEN 'east'
                         WHEN (b.x + b.width) % 16384 = a.x THEN 'west' END
           END AS side, a.n + b.n AS combined_count
    FROM squares a JOIN squares b ON a.geo = b.geo AND a.turf < b.turf WHERE side IS NOT NULL""",
)

DENSE_AREAS = query(
    UNIVERSE,
    f"""dense AS MATERIALIZED (
    SELECT tile, n, {tile_x("tile")} AS x, {tile_y("tile")} AS y
    FROM (SELECT quadkey AS tile, count(*) AS n FROM universe GROUP BY ALL)
    WHERE tile IS NOT NULL AND n >= 20)""",
    """touching AS MATERIALIZED (
    SELECT a.tile, b.tile AS other FROM dense a, dense b
    WHERE abs(a.y - b.y) <= 1 AND abs(a.x - b.x) IN (0, 1, 16383))""",
    """reached(tile, origin) AS (
    SELECT tile, tile FROM dense
    UNION SELECT other, origin FROM reached JOIN touching USING (tile) WHERE origin < other)""",
    """SELECT tile, n, area, count(*) OVER (PARTITION BY area) AS area_tiles,
           (sum(n) OVER (PARTITION BY area))::BIGINT AS area_targets
    FROM dense JOIN (SELECT tile, min(origin) AS area FROM reached GROUP BY ALL) USING (tile)""",
)
