"""Shared SQL fragments for the DuckDB reference implementations of the jobs.

The SQL follows the definitions literally, uses brute-force nearest-neighbor search, and shares no
logic with the Spark operators. It is only suitable for small datasets.
"""

from __future__ import annotations

TARGET_FILTER = "registration_status = 'active' AND support_score BETWEEN 30 AND 100"
CUT_COLUMNS = """size, quadkey_size_flexibility, alternative_quadkey, turf_count_update,
    alternative_list_number"""
ADDRESS_COLUMNS = """id, name, geo, state, city, county, zip, address,
    lat AS address_latitude, lon AS address_longitude"""


def query(*parts: str) -> str:
    """Combine common table expressions (CTEs) and a final ``SELECT`` into one statement."""
    *ctes, select = parts
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + select


def is_valid_position(lat: str = "lat", lon: str = "lon") -> str:
    """Return a predicate that checks that both coordinates are non-null and in range."""
    return f"coalesce({lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180, false)"


def distance_metres(a: str, b: str) -> str:
    """Return SQL for the haversine distance between the ``lat``/``lon`` of two table aliases."""
    return f"""2 * 6371008.8e0 * asin(sqrt(least(1e0,
        pow(sin(radians({b}.lat - {a}.lat) / 2), 2) + cos(radians({a}.lat)) * cos(radians({b}.lat))
        * pow(sin(radians({b}.lon - {a}.lon) / 2), 2))))"""


def encode(lat: str, lon: str, zoom: int) -> str:
    """Return SQL that encodes coordinates as a quadkey at ``zoom``, or null if they are invalid."""
    grid_size = 2**zoom
    sin_lat = f"sin(radians(least(85.05112878e0, greatest(-85.05112878e0, {lat}))))"
    x = f"floor(({lon} + 180) / 360 * {grid_size})"
    y = f"floor((0.5e0 - ln((1 + {sin_lat}) / (1 - {sin_lat})) / (4 * pi())) * {grid_size})"
    x, y = (f"least({grid_size - 1}, greatest(0, {value}))::BIGINT" for value in (x, y))
    digits = (
        f"[(({x} >> b) & 1) + 2 * (({y} >> b) & 1) FOR b IN range({zoom - 1}, -1, -1)]"
    )
    return f"CASE WHEN {is_valid_position(lat, lon)} THEN array_to_string({digits}, '') END"


def _decode_tile_axis(key: str, set_digits: str) -> str:
    bit_value = f"CASE WHEN {key}[i] IN {set_digits} THEN 1::BIGINT << (length({key}) - i) ELSE 0 END"
    return f"list_sum([{bit_value} FOR i IN range(1, length({key}) + 1)])::BIGINT"


def tile_x(key: str) -> str:
    """Return SQL for the tile x coordinate of a quadkey."""
    return _decode_tile_axis(key, "('1', '3')")


def tile_y(key: str) -> str:
    """Return SQL for the tile y coordinate of a quadkey."""
    return _decode_tile_axis(key, "('2', '3')")


def tile_lon(key: str, fraction: float = 0.5) -> str:
    """Return SQL for the longitude at ``fraction`` of a tile's width from its west edge."""
    return f"({tile_x(key)} + {fraction}e0) / pow(2, length({key})) * 360 - 180"


def tile_lat(key: str, fraction: float = 0.5) -> str:
    """Return SQL for the latitude at ``fraction`` of a tile's height from its north edge."""
    normalized_y = f"({tile_y(key)} + {fraction}e0) / pow(2, length({key}))"
    return f"degrees(atan(sinh(pi() * (1 - 2 * {normalized_y}))))"


def usable(key: str, zoom: int | str = 14) -> str:
    """Return SQL that truncates a quadkey to ``zoom``, or null if it is malformed or too short."""
    condition = f"regexp_full_match({key}, '[0-3]*') AND length({key}) >= {zoom}"
    return f"CASE WHEN {condition} THEN left({key}, {zoom}) END"


def label(rank: str) -> str:
    """Return SQL that formats a list label from the geo and the zero-padded rank."""
    return f"geo || ' - ' || printf('%02d', {rank})"


CLEAN = """clean AS (
    SELECT * FROM (SELECT DISTINCT * FROM targets) QUALIFY count(*) OVER (PARTITION BY id) = 1)"""

KEYED = f"""{CLEAN},
keyed AS (
    SELECT clean.*, k.quadkey
    FROM clean LEFT JOIN (
        SELECT id, min({usable("quadkey")}) AS quadkey FROM person_quadkeys p
        GROUP BY id HAVING count(DISTINCT {usable("p.quadkey")}) = 1) k USING (id))"""


def select_universe(
    source: str, where: str = TARGET_FILTER, geo: str = "county", part: str = "0"
) -> str:
    """Build the universe ``SELECT`` from targets with quadkeys. ``part`` identifies the cut."""
    return f"""
    SELECT *, first_name || ' ' || last_name AS name, {geo} AS geo, {part} AS part,
           address_latitude AS lat, address_longitude AS lon
    FROM {source} WHERE {where}"""


UNIVERSE = f"{KEYED},\nuniverse AS ({select_universe('keyed')})"


def cut(
    source: str = "universe",
    min_zoom: int | str = 9,
    split_at: int | str = 20,
    small_below: int | str = 5,
    target_min: int | str = 5,
    target_max: int | str = 40,
    may_follow: str = "true",
    stranded: str = "NULL",
    candidates: str = "FROM sized WHERE receives AND located",
) -> str:
    """Build a cut's CTEs: ``assigned``, ``initial``, ``sized``, ``moves``, ``final``, ``lists``.

    ``source`` must have the columns ``part, id, geo, lat, lon, quadkey``. The zoom and thresholds
    can be numbers or column expressions.
    """
    size_rank = (
        "row_number() OVER (PARTITION BY part, geo ORDER BY count(*) DESC, turf)"
    )
    return f"""
levels AS (
    SELECT *, left(quadkey, zoom - 1) AS parent, left(quadkey, zoom) AS tile
    FROM (SELECT *, unnest(range({min_zoom} + 1, length(quadkey) + 1))::INT AS zoom
          FROM {source} WHERE geo IS NOT NULL)),
children AS (SELECT part, geo, zoom, parent, tile, count(*) AS ct FROM levels GROUP BY ALL),
density AS (
    SELECT levels.*, fullest FROM levels
    JOIN (SELECT part, geo, parent, max(ct) AS fullest FROM children GROUP BY ALL)
    USING (part, geo, parent)),
assigned AS (
    SELECT s.*, printf('%02d', coalesce(deepest, {min_zoom})) AS size,
           left(quadkey, coalesce(deepest, {min_zoom})) AS turf
    FROM {source} s LEFT JOIN (
        SELECT part, id, max(zoom) AS deepest FROM density WHERE fullest >= {split_at} GROUP BY ALL
    ) USING (part, id)),
initial AS (
    SELECT part, geo, turf, count(*) AS n, {label(size_rank)} AS list_number
    FROM assigned WHERE geo IS NOT NULL AND turf IS NOT NULL GROUP BY part, geo, turf),
sized AS (
    SELECT a.*, n, list_number, coalesce(n < {small_below}, false) AS small,
           coalesce(n BETWEEN {target_min} AND {target_max}, false) AS receives,
           {is_valid_position()} AS located
    FROM assigned a LEFT JOIN initial USING (part, geo, turf)),
moves AS (
    SELECT a.part, a.id, b.id AS neighbor_id, b.turf AS to_turf, {distance_metres("a", "b")} AS distance_m
    FROM (FROM sized WHERE small AND located) a
    JOIN ({candidates}) b
      ON a.part = b.part AND a.geo = b.geo AND a.id::TEXT != b.id::TEXT
    WHERE {may_follow}
    QUALIFY row_number() OVER (PARTITION BY a.part, a.id ORDER BY distance_m, b.id) = 1),
moved AS (
    SELECT s.* EXCLUDE (turf, n), neighbor_id, distance_m, s.turf AS quadkey_size_flexibility,
           CASE WHEN small THEN coalesce(to_turf, {stranded}) ELSE s.turf END AS turf
    FROM sized s LEFT JOIN moves USING (part, id)),
final AS (
    SELECT part, geo, turf, count(*) AS n, {size_rank} AS rank, {label(size_rank)} AS list_label
    FROM moved WHERE geo IS NOT NULL AND turf IS NOT NULL GROUP BY part, geo, turf),
lists AS (
    SELECT m.*, m.turf AS alternative_quadkey, n, n AS turf_count_update, list_label,
           list_label AS alternative_list_number
    FROM moved m LEFT JOIN final USING (part, geo, turf)),
members AS (FROM lists WHERE list_label IS NOT NULL)"""


STANDARD_CUT = f"{UNIVERSE},{cut()}"

BUSINESSES = f"""businesses AS (
    SELECT 0 AS part, business_id AS id, county AS geo, latitude AS lat, longitude AS lon,
           {encode("latitude", "longitude", 18)} AS quadkey
    FROM inspections
    WHERE county IS NOT NULL AND {is_valid_position("latitude", "longitude")}
      AND NOT (latitude = 0 AND longitude = 0)
    QUALIFY row_number() OVER (
        PARTITION BY business_id
        ORDER BY inspected_on DESC NULLS LAST, latitude, longitude, county) = 1)"""

VALID_CHANGE_FILTER = (
    "(change_type = 'remove' OR change_type = 'add' AND new_row IS NOT NULL)"
)

MERGED = f"""applied AS (
    FROM target_changes WHERE {VALID_CHANGE_FILTER}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1),
merged AS (
    SELECT *, NULL::BIGINT AS last_change_id FROM keyed WHERE id NOT IN (SELECT id FROM applied)
    UNION ALL BY NAME
    SELECT * REPLACE ({usable("quadkey")} AS quadkey) FROM (
        SELECT id, unnest(new_row), change_id AS last_change_id
        FROM applied WHERE change_type = 'add'))"""

RETURF_CUT = (
    f"{UNIVERSE},\n{MERGED},\nchanged AS ({select_universe('merged')}),{cut('changed')}"
)

BALLOTS = """ballots AS (
    SELECT id, ballot_status, status_at, list_position(
        ['requested', 'mailed', 'returned', 'rejected', 'cured'], ballot_status) AS step
    FROM ballot_updates WHERE step > 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY status_at DESC, step DESC) = 1)"""

ANSWERS = """answers AS (
    SELECT id, survey_answer AS answer, knocked_at FROM door_knocks
    WHERE survey_answer BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY knocked_at DESC, knock_id DESC) = 1)"""

_FIELD = '("(?:[^"]|"")*"|[^",][^,]*|)'
_NUMBER = r"'-?[0-9]+(\.[0-9]+)?'"

FORMS = f"""split_lines AS (
    SELECT line_id, file_name, regexp_full_match(line_text, '{",".join([_FIELD] * 8)}') AS shaped,
           [nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(line_text || ',', '{_FIELD},', 1)] AS f
    FROM form_lines
    WHERE line_text != 'form_ref,name,county,zip,address,latitude,longitude,quadkey'),
judged AS (
    SELECT line_id, file_name,
           CASE WHEN NOT shaped THEN 'bad_shape'
                WHEN f[1] IS NULL THEN 'no_ref'
                WHEN NOT regexp_full_match(f[6], {_NUMBER})
                  OR NOT regexp_full_match(f[7], {_NUMBER}) THEN 'bad_number'
                ELSE 'ok' END AS verdict,
           CASE WHEN verdict = 'ok' THEN f END AS good
    FROM split_lines),
forms AS (
    SELECT line_id, file_name, verdict, good[1] AS form_ref, good[2] AS name, good[3] AS county,
           good[4] AS zip, good[5] AS address, good[6]::DOUBLE AS latitude,
           good[7]::DOUBLE AS longitude, good[8] AS quadkey
    FROM judged)"""


def nearest_doors(condition: str = "true") -> str:
    """Build ``door_lists``: the 40 nearest doors ``b`` per request ``a`` matching ``condition``."""
    return f"""door_lists AS (
    SELECT request_id, b.id, {distance_metres("a", "b")} AS distance_m,
           row_number() OVER (PARTITION BY request_id ORDER BY distance_m, b.id) AS rank
    FROM (SELECT *, latitude AS lat, longitude AS lon FROM list_requests WHERE {is_valid_position()}) a
    JOIN (FROM universe WHERE {is_valid_position()}) b ON a.county = b.geo
    WHERE {condition}
    QUALIFY rank <= 40)"""
