"""SQL equivalents of the jobs in :mod:`doorgrid.plans.outreach`."""

from doorgrid.plans.common_sql import (
    ANSWERS,
    BALLOTS,
    BUSINESSES,
    CLEAN,
    CUT_COLUMNS,
    FORMS,
    KEYED,
    UNIVERSE,
    TARGET_FILTER,
    cut,
    encode,
    query,
    select_universe,
    usable,
)

# Join quadkeys onto ``unkeyed``, using each row's own ``max_zoom``.
_OWN_ZOOM_UNIVERSE = f"""universe AS (
    SELECT unkeyed.*, k.quadkey FROM unkeyed LEFT JOIN (
        SELECT part, id, min({usable("p.quadkey", "max_zoom")}) AS quadkey
        FROM unkeyed JOIN person_quadkeys p USING (id) GROUP BY part, id
        HAVING count(DISTINCT {usable("p.quadkey", "max_zoom")}) = 1) k USING (part, id))"""

CUT_TURFS_PER_PROGRAM = query(
    CLEAN,
    """valid_programs AS (
    FROM (FROM programs WHERE COLUMNS(*) IS NOT NULL)
    WHERE geo_column IN ('state', 'county', 'city', 'zip', 'house_district')
      AND min_zoom BETWEEN 1 AND max_zoom AND max_zoom <= 23
      AND split_at > 0 AND target_min <= target_max)""",
    """unkeyed AS (
    SELECT p.*, program_name AS part, id, address_latitude AS lat, address_longitude AS lon,
           CASE geo_column WHEN 'state' THEN state WHEN 'county' THEN county WHEN 'city' THEN city
                           WHEN 'zip' THEN zip ELSE house_district END AS geo
    FROM clean, valid_programs p
    WHERE registration_status = 'active' AND support_score BETWEEN min_score AND 100)""",
    _OWN_ZOOM_UNIVERSE,
    cut("universe", "min_zoom", "split_at", "small_below", "target_min", "target_max"),
    f"SELECT program_name, id, geo, {CUT_COLUMNS} FROM lists",
)

CUT_TURFS_LOCAL_RULES = query(
    CLEAN,
    f"""unkeyed AS (
    SELECT 0 AS part, id, county AS geo, address_latitude AS lat, address_longitude AS lon,
           CASE WHEN c.max_zoom BETWEEN 9 AND 23 THEN c.max_zoom ELSE 14 END AS max_zoom,
           CASE WHEN c.split_at >= 1 THEN c.split_at ELSE 20 END AS split_at
    FROM clean LEFT JOIN counties c USING (county) WHERE {TARGET_FILTER})""",
    _OWN_ZOOM_UNIVERSE,
    cut(split_at="split_at"),
    f"SELECT id, geo, max_zoom, split_at, {CUT_COLUMNS} FROM lists",
)

BUSINESS_TURFS = query(
    BUSINESSES,
    cut(
        "businesses",
        min_zoom=15,
        split_at=10,
        small_below=10,
        target_min=10,
        target_max=20,
    ),
    f"""SELECT id AS business_id, geo, lat AS latitude, lon AS longitude, quadkey, {CUT_COLUMNS}
    FROM lists""",
)

DOOR_TURFS = query(
    UNIVERSE,
    """normalized AS (
    SELECT *, trim(regexp_replace(
        translate(address, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        ' +', ' ', 'g'), ' ') AS street,
        CASE WHEN geo IS NOT NULL AND zip IS NOT NULL AND street != ''
             THEN NULL ELSE id END AS alone
    FROM universe)""",
    """residents AS (
    SELECT *, first(id) OVER (door ORDER BY quadkey IS NULL, id) AS door_id,
           count(*) OVER door AS door_size
    FROM normalized WINDOW door AS (PARTITION BY geo, zip, street, alone))""",
    "doors AS (FROM residents WHERE id = door_id)",
    cut("doors"),
    """SELECT r.id, r.geo, door_id, r.door_size, alternative_quadkey,
           turf_count_update AS turf_doors, alternative_list_number
    FROM residents r JOIN lists USING (door_id)""",
)

_SUPPORTER = """registration_status = 'active'
    AND len([y FOR y IN [2020, 2022, 2024] IF list_contains(vote_history, y)]) >= 2
    AND (answer >= 4 OR answer IS NULL AND support_score BETWEEN 70 AND 100)"""

SURVEY_UNIVERSE_TURFS = query(
    KEYED,
    ANSWERS,
    f"universe AS ({select_universe('keyed LEFT JOIN answers USING (id)', _SUPPORTER)})",
    cut(),
    f"SELECT id, geo, answer, {CUT_COLUMNS} FROM lists",
)

BALLOT_CHASE_TURFS = query(
    UNIVERSE,
    BALLOTS,
    """efforts AS (
    SELECT * REPLACE (CASE ballot_status WHEN 'mailed' THEN 'chase' ELSE 'cure' END AS part)
    FROM universe JOIN ballots USING (id) WHERE ballot_status IN ('mailed', 'rejected'))""",
    cut("efforts"),
    f"SELECT id, part AS effort, status_at, geo, {CUT_COLUMNS} FROM lists",
)

FORM_FOLLOW_UP_TURFS = query(
    FORMS,
    f"""universe AS (
    SELECT 0 AS part, form_ref, line_id AS id, county AS geo, latitude AS lat, longitude AS lon,
           coalesce({usable("forms.quadkey")}, CASE WHEN NOT (latitude = 0 AND longitude = 0)
                    THEN {encode("latitude", "longitude", 14)} END) AS quadkey
    FROM forms WHERE verdict = 'ok' QUALIFY line_id = max(line_id) OVER (PARTITION BY form_ref))""",
    cut(),
    f"SELECT form_ref, id AS line_id, geo, quadkey, {CUT_COLUMNS} FROM lists",
)

RETURF_AFTER_CONTACTS = query(
    UNIVERSE,
    """remaining AS (
    SELECT *, (SELECT count(DISTINCT knock_id) FROM door_knocks k WHERE k.id = u.id) AS attempts
    FROM universe u
    WHERE id NOT IN (
        SELECT id FROM door_knocks WHERE outcome IN ('talked', 'refused', 'moved')))""",
    cut("remaining"),
    f"SELECT id, geo, attempts, {CUT_COLUMNS} FROM lists",
)
