"""SQL equivalents of the jobs in :mod:`doorgrid.plans.maintenance`."""

from doorgrid.plans.common_sql import (
    VALID_CHANGE_FILTER,
    CUT_COLUMNS,
    KEYED,
    MERGED,
    RETURF_CUT,
    cut,
    label,
    query,
    select_universe,
    usable,
)

MERGE_TARGET_CHANGES = query(
    KEYED,
    MERGED,
    """SELECT id, first_name, last_name, county, zip, address, address_latitude, address_longitude,
           registration_status, support_score, quadkey, last_change_id
    FROM merged""",
)

RETURF = query(RETURF_CUT, f"SELECT id, geo, {CUT_COLUMNS} FROM lists")

RETURF_CHANGED_GEOS = query(
    RETURF_CUT,
    """touched AS (
    SELECT geo FROM universe SEMI JOIN applied USING (id)
    UNION SELECT geo FROM changed SEMI JOIN applied USING (id))""",
    """SELECT id, geo, alternative_quadkey, turf_count_update, alternative_list_number,
           EXISTS (FROM touched WHERE touched.geo IS NOT DISTINCT FROM lists.geo) AS rewritten
    FROM lists""",
)

_BOTH_CUTS = f"""{KEYED}, {MERGED},
universe AS (
    {select_universe("keyed", part="'old'")} UNION ALL BY NAME {select_universe("merged", part="'new'")}),
{cut()}"""

_LINKS = """links AS (
    SELECT geo, a.turf AS old_turf, b.turf AS new_turf, count(*) AS shared,
           a.n AS old_count, b.n AS new_count
    FROM (FROM members WHERE part = 'old') a JOIN (FROM members WHERE part = 'new') b
    USING (id, geo) GROUP BY ALL)"""

RETURF_DIFF = query(
    _BOTH_CUTS,
    """SELECT coalesce(a.id, b.id) AS id,
           CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed'
                WHEN a.geo IS DISTINCT FROM b.geo OR a.turf IS DISTINCT FROM b.turf THEN 'moved'
                WHEN a.list_label IS DISTINCT FROM b.list_label THEN 'relabeled' END AS change_kind,
           a.geo AS old_geo, b.geo AS new_geo, a.turf AS old_turf, b.turf AS new_turf,
           a.list_label AS old_list, b.list_label AS new_list
    FROM (FROM lists WHERE part = 'old') a FULL JOIN (FROM lists WHERE part = 'new') b
      ON a.id = b.id
    WHERE change_kind IS NOT NULL""",
)

TURF_LINEAGE = query(
    _BOTH_CUTS,
    _LINKS,
    """SELECT *, ['kept', 'split', 'merged', 'mixed'][
        1 + (count(*) OVER (PARTITION BY geo, old_turf) > 1)::INT
        + 2 * (count(*) OVER (PARTITION BY geo, new_turf) > 1)::INT] AS lineage
    FROM links""",
)

_NEXT_NUMBER = """coalesce(highest, 0) + row_number() OVER (
    PARTITION BY geo, old_turf IS NULL ORDER BY n DESC, turf)"""

STABLE_LIST_NUMBERS = query(
    _BOTH_CUTS,
    _LINKS,
    """heirs AS (
    SELECT links.geo, new_turf AS turf, old_turf, list_label AS old_label
    FROM links JOIN final ON part = 'old' AND final.geo = links.geo AND final.turf = old_turf
    QUALIFY row_number() OVER (PARTITION BY links.geo, old_turf ORDER BY shared DESC, new_turf) = 1
        AND row_number() OVER (PARTITION BY links.geo, new_turf ORDER BY shared DESC, old_turf) = 1
    )""",
    "used AS (SELECT geo, max(rank) AS highest FROM final WHERE part = 'old' GROUP BY geo)",
    f"""SELECT geo, turf, n, coalesce(old_label, {label(_NEXT_NUMBER)}) AS list_label,
           old_turf AS inherited_from
    FROM final LEFT JOIN heirs USING (geo, turf) LEFT JOIN used USING (geo) WHERE part = 'new'""",
)

_WEEK = "date_trunc('week', make_timestamp(epoch_us(received_at)))"

TURF_ASSIGNMENT_HISTORY = query(
    KEYED,
    f"""runs AS (
    SELECT week, row_number() OVER (ORDER BY week) AS run
    FROM (SELECT DISTINCT {_WEEK} AS week FROM target_changes) UNION ALL SELECT NULL, 0)""",
    f"""applied AS (
    SELECT run, c.* FROM runs JOIN target_changes c ON {_WEEK} <= week WHERE {VALID_CHANGE_FILTER}
    QUALIFY row_number() OVER (
        PARTITION BY run, id ORDER BY changed_at DESC, change_id DESC) = 1)""",
    f"""known AS (
    FROM (SELECT run, keyed.* FROM runs, keyed) ANTI JOIN applied USING (run, id)
    UNION ALL BY NAME
    SELECT * REPLACE ({usable("quadkey")} AS quadkey)
    FROM (SELECT run, id, unnest(new_row) FROM applied WHERE change_type = 'add'))""",
    f"universe AS ({select_universe('known', part='run')})",
    cut(),
    """stretches AS (
    SELECT id, geo, turf, run,
           run - row_number() OVER (PARTITION BY id, geo, turf ORDER BY run) AS stretch
    FROM moved)""",
    """SELECT id, min(run)::INT AS from_run,
           nullif(max(run), (SELECT max(run) FROM runs))::INT AS to_run,
           geo, turf AS alternative_quadkey
    FROM stretches GROUP BY id, geo, turf, stretch""",
)
