"""Reference SQL for the jobs in :mod:`doorgrid.plans.canvass`."""

from doorgrid.plans.common_sql import (
    STANDARD_CUT,
    UNIVERSE,
    distance_metres,
    nearest_doors,
    query,
    tile_lat,
    tile_lon,
    is_valid_position,
)

_SITES = f"""{STANDARD_CUT},
sites AS MATERIALIZED (
    SELECT geo, turf, n, n * pow(4, length(turf) - 9)::BIGINT AS density,
           row_number() OVER (PARTITION BY geo ORDER BY density DESC, turf) AS site_rank,
           {tile_lat("turf")} AS lat, {tile_lon("turf")} AS lon
    FROM initial),
doors AS MATERIALIZED (SELECT id, geo, lat, lon FROM universe WHERE {is_valid_position()})"""


def _launch_lists_sql(site_filter: str, door_filter: str = "true") -> str:
    return f"""
    SELECT geo, turf, site_rank, id,
           row_number() OVER (PARTITION BY geo, turf ORDER BY {distance_metres("a", "b")}, id) AS door_rank,
           {distance_metres("a", "b")} AS distance_m
    FROM (FROM sites WHERE {site_filter}) a JOIN (FROM doors WHERE {door_filter}) b USING (geo)
    QUALIFY door_rank <= 40"""


RANK_LAUNCH_SITES = query(
    _SITES,
    """SELECT geo, turf, n, density, site_rank AS rank,
           lat AS center_latitude, lon AS center_longitude
    FROM sites WHERE site_rank <= 10""",
)

LAUNCH_LISTS = query(_SITES, _launch_lists_sql("site_rank <= 10"))

DISJOINT_LAUNCH_LISTS = query(
    _SITES,
    f"taken_1 AS MATERIALIZED ({_launch_lists_sql('site_rank = 1')})",
    *(
        f"""taken_{rank} AS MATERIALIZED (FROM taken_{rank - 1} UNION ALL
        {_launch_lists_sql(f"site_rank = {rank}", f"id NOT IN (SELECT id FROM taken_{rank - 1})")})"""
        for rank in range(2, 11)
    ),
    "SELECT id, geo, turf, site_rank, door_rank, distance_m FROM taken_10",
)

LAUNCH_LIST_COVERAGE = query(
    _SITES,
    f"""listed AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS times FROM ({_launch_lists_sql("site_rank <= 10")}))""",
    """SELECT geo, n, count(DISTINCT turf) AS sites, count(id) AS list_rows,
           count(DISTINCT id) AS covered, count(DISTINCT id) FILTER (times > 1) AS covered_twice,
           n - count(DISTINCT id) AS missed, max(distance_m) AS longest_reach_m
    FROM (SELECT geo, count(*) AS n FROM universe WHERE geo IS NOT NULL GROUP BY geo)
    LEFT JOIN listed USING (geo) GROUP BY geo, n""",
)

LAUNCH_SITE_REACH = query(
    _SITES,
    f"""pairs AS (
    SELECT geo, turf, {distance_metres("a", "b")} AS d FROM sites a JOIN doors b USING (geo)
    WHERE d <= 5000)""",
    """SELECT geo, turf, n, count(*) FILTER (d <= 500) AS within_500_m,
           count(*) FILTER (d <= 1500) AS within_1500_m, count(d) AS within_5000_m
    FROM sites LEFT JOIN pairs USING (geo, turf) GROUP BY geo, turf, n""",
)

VOLUNTEER_LAUNCH_SITES = query(
    _SITES,
    "homes AS (SELECT volunteer_id, home_latitude AS lat, home_longitude AS lon FROM volunteers)",
    f"""SELECT volunteer_id, (row_number() OVER (
               PARTITION BY volunteer_id ORDER BY {distance_metres("a", "b")}, geo, turf))::INT AS choice,
           geo, turf, {distance_metres("a", "b")} AS distance_m
    FROM (FROM homes WHERE {is_valid_position()}) a, (FROM sites WHERE site_rank <= 10) b
    QUALIFY choice <= 3""",
)

_ANSWERS = "SELECT request_id, id, rank, distance_m FROM door_lists"

NEAREST_DOORS = query(UNIVERSE, nearest_doors(), _ANSWERS)

NEAREST_UNKNOCKED_DOORS = query(
    UNIVERSE,
    nearest_doors(
        """coalesce((SELECT min(k.received_at) FROM door_knocks k WHERE k.id = b.id)
                    >= a.requested_at, true)"""
    ),
    _ANSWERS,
)
