"""SQL equivalents of the jobs in :mod:`doorgrid.plans.reporting`."""

from doorgrid.plans.common_sql import STANDARD_CUT, distance_metres, query


def _group_sizes_cte(*geo_columns: str) -> str:
    schemes = {
        "initial": "quadkey_size_flexibility",
        "final": "turf",
        **{c: c for c in geo_columns},
    }
    selects = (
        f"""SELECT '{scheme}' AS scheme, geo, {column} AS group_key, count(*) AS n FROM lists
        WHERE geo IS NOT NULL AND {column} IS NOT NULL GROUP BY geo, {column}"""
        for scheme, column in schemes.items()
    )
    return f"sizes AS ({' UNION ALL '.join(selects)})"


UNASSIGNED_TARGETS = query(
    STANDARD_CUT,
    """SELECT id, geo, quadkey_size_flexibility,
           CASE WHEN geo IS NULL THEN 'no_geo' WHEN quadkey IS NULL THEN 'no_key'
                WHEN NOT located THEN 'no_position' ELSE 'no_receiver' END AS reason
    FROM lists WHERE list_label IS NULL""",
)

TURF_SIZE_AUDIT = query(
    STANDARD_CUT,
    _group_sizes_cte("zip"),
    """SELECT *, CASE WHEN n < 5 THEN 'too_small' WHEN n <= 40 THEN 'within' ELSE 'too_big' END
              AS status
    FROM sizes""",
)

FIXED_GEOGRAPHY_COMPARISON = query(
    STANDARD_CUT,
    _group_sizes_cte("zip", "precinct", "house_district"),
    """SELECT scheme, count(*) AS group_count, min(n) AS min_size,
           list(n ORDER BY n)[(count(*) + 1) // 2] AS median_size,
           list(n ORDER BY n)[(9 * count(*) + 9) // 10] AS p90_size, max(n) AS max_size,
           sum(n)::BIGINT AS grouped_targets,
           coalesce(sum(n) FILTER (n BETWEEN 5 AND 40), 0)::BIGINT AS workable_targets
    FROM sizes GROUP BY scheme""",
)

TURF_PROGRESS = query(
    STANDARD_CUT,
    """SELECT geo, turf, list_label, n, count(DISTINCT knock_id) AS knocks,
           count(DISTINCT k.id) AS attempted,
           count(DISTINCT k.id) FILTER (outcome = 'talked') AS talked,
           n - count(DISTINCT k.id) FILTER (outcome IN ('talked', 'refused', 'moved')) AS remaining,
           max(knocked_at) AS last_knocked_at
    FROM members LEFT JOIN door_knocks k ON members.id = k.id GROUP BY geo, turf, list_label, n""",
)

TURF_COMPACTNESS = query(
    STANDARD_CUT,
    f"""spans AS (
    SELECT a.geo, a.turf, a.id, max({distance_metres("a", "b")}) AS farthest,
           coalesce(min({distance_metres("a", "b")}) FILTER (a.id != b.id), 0) AS nearest
    FROM (FROM members WHERE located) a JOIN (FROM members WHERE located) b USING (geo, turf)
    GROUP BY a.geo, a.turf, a.id)""",
    """SELECT geo, turf, n, count(id) AS located, max(farthest) AS diameter_m,
           max(nearest) AS max_gap_m
    FROM final LEFT JOIN spans USING (geo, turf) GROUP BY geo, turf, n""",
)

EXPORT_WALK_LISTS = query(
    STANDARD_CUT,
    """SELECT id, geo, alternative_list_number, alternative_quadkey, name, address, city, zip,
           address_latitude, address_longitude
    FROM members""",
)
