"""DuckDB reference queries for :mod:`doorgrid.plans.live` results after all input is processed."""

from doorgrid.plans.common_sql import (
    BALLOTS,
    MERGED,
    STANDARD_CUT,
    UNIVERSE,
    distance_metres,
    nearest_doors,
    query,
    select_universe,
    usable,
    is_valid_position,
)
from doorgrid.plans.maintenance_sql import RETURF

STREAM_RETURF = RETURF

STREAM_TILE_COUNTS = query(
    UNIVERSE,
    MERGED,
    f"both_times AS (FROM universe UNION ALL BY NAME {select_universe('merged', part='1')})",
    """SELECT geo, left(quadkey, zoom) AS tile, zoom::INT AS zoom,
           count(*) FILTER (part = 0) AS start_count, count(*) FILTER (part = 1) AS current_count
    FROM both_times, range(9, 15) z(zoom) WHERE geo IS NOT NULL AND quadkey IS NOT NULL
    GROUP BY 1, 2, 3""",
)

_ADDED = """(SELECT change_id, id, unnest(new_row)
    FROM (SELECT DISTINCT * FROM target_changes WHERE change_type = 'add'))"""

STREAM_PLACE_ADDITIONS = query(
    STANDARD_CUT,
    f"additions AS ({select_universe(_ADDED)})",
    f"""by_tile AS (
    SELECT change_id, turf AS tile FROM additions JOIN final USING (geo)
    WHERE starts_with({usable("quadkey")}, turf))""",
    f"""by_neighbor AS (
    SELECT change_id, b.turf AS nearby
    FROM (FROM additions WHERE {is_valid_position()}) a
    JOIN (FROM sized WHERE receives AND located) b ON a.geo = b.geo AND a.id != b.id
    QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY {distance_metres("a", "b")}, b.id) = 1)""",
    """placed AS (
    SELECT change_id, id, geo, coalesce(tile, nearby) AS turf,
           CASE WHEN tile IS NOT NULL THEN 'tile' WHEN nearby IS NOT NULL THEN 'neighbor'
                ELSE 'none' END AS placed_by
    FROM additions LEFT JOIN by_tile USING (change_id) LEFT JOIN by_neighbor USING (change_id))""",
    "SELECT placed.*, list_label FROM placed LEFT JOIN final USING (geo, turf)",
)

STREAM_NEAREST_DOORS = query(
    UNIVERSE,
    nearest_doors(),
    """answers AS (
    SELECT request_id, list(id ORDER BY rank) AS ids, max(distance_m) AS farthest_m
    FROM door_lists GROUP BY request_id)""",
    f"""SELECT request_id, volunteer_id,
           CASE WHEN NOT {is_valid_position("latitude", "longitude")} THEN 'bad_position'
                WHEN ids IS NULL THEN 'no_doors' ELSE 'served' END AS status,
           coalesce(ids, []) AS door_ids, farthest_m
    FROM list_requests LEFT JOIN answers USING (request_id)""",
)

_PLACED_KNOCKS = """placed AS (
    SELECT k.*, geo, turf, n FROM (SELECT DISTINCT * FROM door_knocks) k JOIN members USING (id))"""

STREAM_TURF_PROGRESS = query(
    STANDARD_CUT,
    _PLACED_KNOCKS,
    """SELECT geo, turf, make_timestamp(epoch_us(knocked_at))::DATE AS knock_day,
           count(*) AS knocks, count(DISTINCT id) AS people,
           count(*) FILTER (outcome = 'talked') AS conversations
    FROM placed GROUP BY 1, 2, 3""",
)

STREAM_BALLOT_CHASE = query(
    STANDARD_CUT,
    BALLOTS,
    """SELECT geo, turf, count(*) FILTER (ballot_status = 'requested') AS requested,
           count(*) FILTER (ballot_status = 'mailed') AS to_chase,
           count(*) FILTER (ballot_status = 'rejected') AS to_cure,
           count(*) FILTER (ballot_status IN ('returned', 'cured')) AS done
    FROM members JOIN ballots USING (id) GROUP BY geo, turf""",
)

STREAM_TURF_VISITS = query(
    STANDARD_CUT,
    _PLACED_KNOCKS,
    """paused AS (
    SELECT *, epoch_us(knocked_at) - lag(epoch_us(knocked_at)) OVER (
        PARTITION BY volunteer_id, geo, turf ORDER BY knocked_at) >= 30 * 60 * 1000000 AS pause
    FROM placed)""",
    """visits AS (
    SELECT *, count(*) FILTER (pause) OVER (
        PARTITION BY volunteer_id, geo, turf ORDER BY knocked_at) AS visit
    FROM paused)""",
    """SELECT volunteer_id, geo, turf, n, min(knocked_at) AS started_at,
           max(knocked_at) AS ended_at, count(*) AS knocks
    FROM visits GROUP BY volunteer_id, geo, turf, n, visit""",
)
