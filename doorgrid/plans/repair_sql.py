"""SQL equivalents of the jobs in :mod:`doorgrid.plans.repair`."""

from doorgrid.plans.common_sql import (
    CUT_COLUMNS,
    KEYED,
    STANDARD_CUT,
    UNIVERSE,
    cut,
    encode,
    distance_metres,
    query,
    tile_lat,
    tile_lon,
    select_universe,
)

_CENTROIDS = """centroids AS (
    SELECT geo, turf, n, count(*) FILTER (s.located) AS located,
           avg(lat) FILTER (s.located) AS lat, avg(lon) FILTER (s.located) AS lon
    FROM sized s WHERE n IS NOT NULL GROUP BY geo, turf, n)"""

NEAREST_ELIGIBLE_NEIGHBOR = query(
    STANDARD_CUT,
    f"""SELECT a.id, a.geo, b.id AS neighbor_id, b.turf AS secondary_quadkey,
           {distance_metres("a", "b")} AS distance_m
    FROM (FROM sized WHERE located) a
    JOIN (FROM sized WHERE located AND receives) b ON a.geo = b.geo AND a.id != b.id
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY distance_m, b.id) = 1""",
)

REASSIGN_SMALL_TURFS = query(
    STANDARD_CUT,
    "SELECT id, geo, quadkey_size_flexibility, alternative_quadkey FROM lists",
)

KEEP_STRANDED_TARGETS = query(
    UNIVERSE, cut(stranded="s.turf"), f"SELECT id, geo, {CUT_COLUMNS} FROM lists"
)

_GEOCODED = "located AND NOT (address_latitude = 0 AND address_longitude = 0)"

RESCUE_UNASSIGNED_TARGETS = query(
    STANDARD_CUT,
    f"""left_out AS MATERIALIZED (
    SELECT id, geo,
           CASE WHEN {_GEOCODED} THEN 'position' WHEN quadkey IS NOT NULL THEN 'key' END
               AS located_by,
           if(located_by = 'position', address_latitude, {tile_lat("quadkey")}) AS lat,
           if(located_by = 'position', address_longitude, {tile_lon("quadkey")}) AS lon
    FROM lists WHERE list_label IS NULL)""",
    f"""found AS (
    SELECT a.id, b.id AS neighbor_id, b.geo AS proposed_geo, turf, {distance_metres("a", "b")} AS distance_m
    FROM left_out a JOIN members b ON b.geo = coalesce(a.geo, b.geo)
    WHERE located_by IS NOT NULL AND {_GEOCODED}
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY {distance_metres("a", "b")}, b.id) = 1)""",
    "SELECT * EXCLUDE (lat, lon) FROM left_out LEFT JOIN found USING (id)",
)

TURF_CENTROIDS = query(STANDARD_CUT, _CENTROIDS, "FROM centroids")

REASSIGN_BY_CENTROID = query(
    STANDARD_CUT,
    _CENTROIDS,
    f"""closest AS (
    SELECT a.id, b.turf AS to_turf
    FROM (FROM sized WHERE small AND located) a
    JOIN (FROM centroids WHERE n BETWEEN 5 AND 40 AND located > 0) b USING (geo)
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY {distance_metres("a", "b")}, b.turf) = 1)""",
    """SELECT id, geo, CASE WHEN small THEN to_turf ELSE turf END AS alternative_quadkey
    FROM sized LEFT JOIN closest USING (id)""",
)

REASSIGN_WITH_CONSTRAINTS = query(
    KEYED,
    f"universe AS ({select_universe('keyed', geo='house_district')})",
    cut(may_follow=f"a.county = b.county AND {distance_metres('a', 'b')} <= 10000"),
    "SELECT id, geo, county, quadkey_size_flexibility, alternative_quadkey, neighbor_id FROM lists",
)

REASSIGN_WHOLE_TURFS = query(
    STANDARD_CUT,
    """SELECT geo, turf, n, moves.id AS member_id, neighbor_id, distance_m,
           to_turf AS alternative_quadkey
    FROM sized LEFT JOIN moves ON sized.id = moves.id WHERE small
    QUALIFY row_number() OVER (
        PARTITION BY geo, turf ORDER BY distance_m NULLS LAST, neighbor_id, sized.id) = 1""",
)

REASSIGN_ACROSS_GEOS = query(
    STANDARD_CUT,
    f"""anywhere AS (
    SELECT a.id, b.id AS neighbor_id, b.geo AS neighbor_geo, b.turf AS neighbor_turf,
           {distance_metres("a", "b")} AS distance_m
    FROM (FROM sized WHERE small AND located) a, (FROM sized WHERE receives AND located) b
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY distance_m, b.id) = 1)""",
    """SELECT id, geo, anywhere.* EXCLUDE (id), moves.distance_m AS own_geo_distance_m
    FROM sized LEFT JOIN anywhere USING (id) LEFT JOIN moves USING (id) WHERE small AND located""",
)

REASSIGNMENT_FLOWS = query(
    STANDARD_CUT,
    """SELECT geo, quadkey_size_flexibility AS from_turf, turf AS to_turf, count(*) AS movers,
           avg(distance_m) AS mean_distance_m, max(distance_m) AS max_distance_m,
           initial.n AS size_before, members.n AS size_after, members.n > 40 AS overfilled
    FROM members JOIN initial USING (geo, turf) WHERE small GROUP BY ALL""",
)

POOL_SMALL_TURFS = query(
    STANDARD_CUT,
    "pools_14 AS (SELECT geo, turf, n, turf AS pool, n AS pool_count FROM initial)",
    *(f"""pools_{zoom - 1} AS (
        SELECT *, (sum(n) OVER (PARTITION BY geo, pool))::BIGINT AS pool_count FROM (
            SELECT geo, turf, n, CASE WHEN length(pool) = {zoom} AND pool_count < 5
                                      THEN left(pool, {zoom - 1}) ELSE pool END AS pool
            FROM pools_{zoom}))""" for zoom in range(14, 9, -1)),
    "FROM pools_9",
)

SPLIT_OVERSIZED_TURFS = query(
    STANDARD_CUT,
    f"""packed AS (
    SELECT id, geo, turf, ceil(n / 40)::BIGINT AS packets,
           (row_number() OVER (
               PARTITION BY geo, turf ORDER BY {encode("lat", "lon", 23)} NULLS LAST, id
           ) - 1) * packets // n + 1 AS packet
    FROM members)""",
    "SELECT *, count(*) OVER (PARTITION BY geo, turf, packet) AS packet_size FROM packed",
)
