"""Test nearest-neighbor and radius joins for brute-force equivalence and pruning efficiency."""

import random

import pytest

from doorgrid.operators.nearest import ExpiringPointIndex, PointIndex
from doorgrid.operators.radius import pairs_within
from tests.support import (
    assert_same_rows,
    create_dataframe,
    group_records,
    is_valid,
    distance_metres,
    rows,
)

CANDIDATE_SCHEMA = "geo string, point long, lat double, lon double, open_until long"
QUERY_SCHEMA = "geo string, query long, lat double, lon double, asked_at long"
DUPLICATE_LOCATION = (40.7, -73.95)


def generate_points(id_column, count, seed):
    """Generate clustered, duplicate, antimeridian, polar, worldwide and invalid coordinates."""
    rng = random.Random(seed)
    records = []
    for point_id in rng.sample(range(count), count):
        lat, lon = rng.choice(
            [
                *[
                    DUPLICATE_LOCATION,
                    DUPLICATE_LOCATION,
                    (rng.gauss(40.7, 0.01), rng.gauss(-73.95, 0.01)),
                ],
                (rng.gauss(52, 0.05), rng.gauss(0, 0.05) % 360 - 180),
                (rng.uniform(89.9, 90), rng.uniform(-180, 180)),
                (
                    rng.uniform(-100, 100),
                    rng.choice([rng.uniform(-180, 180), float("nan"), None]),
                ),
            ]
        )
        geo = rng.choices(
            ["hot", "warm", "rare", id_column, None], [80, 15, 0.3, 2, 2]
        )[0]
        timestamp = rng.randrange(100)
        position = {"geo": geo, "lat": lat, "lon": lon}
        records.append(
            {
                id_column: point_id,
                **position,
                "open_until": timestamp,
                "asked_at": timestamp,
            }
        )
    return records


CANDIDATE_POINTS = generate_points("point", 2500, seed=1)
QUERY_POINTS = generate_points("query", 200, seed=2)
QUERY_POINTS.append({"geo": "rare", "query": -1, "lat": 0.0, "lon": 0.0, "asked_at": 0})


def rank_all_pairs(predicate=lambda query, point, distance: True):
    """Yield matching query-candidate pairs within each geo, ranked by distance, then candidate ID."""
    candidates_by_geo = group_records(
        (p for p in CANDIDATE_POINTS if p["geo"] and is_valid(p["lat"], p["lon"])),
        "geo",
    )
    for query in (q for q in QUERY_POINTS if is_valid(q["lat"], q["lon"])):
        pairs = [
            (distance_metres(query, point), point)
            for point in candidates_by_geo[query["geo"]]
        ]
        pairs = sorted(
            (d, point["point"]) for d, point in pairs if predicate(query, point, d)
        )
        for rank, (distance, point) in enumerate(pairs, 1):
            yield {
                "query": query["query"],
                "point": point,
                "distance_m": distance,
                "rank": rank,
            }


def build_deep_index(session, index_class, k):
    """Build an index with tiny nodes to simulate the tree depth of millions of candidates."""

    class DeepIndex(index_class):
        leaf_bits, fan_out_bits, top_fan_out_bits, broadcast_nodes = 2, 3, 2, 40

    return DeepIndex(
        create_dataframe(session, CANDIDATE_SCHEMA, CANDIDATE_POINTS),
        ["geo"],
        ["point"],
        k,
    )


def search(session, index_class=PointIndex, k=1, **options):
    index = build_deep_index(session, index_class, k)
    neighbors_df = index.nearest(
        create_dataframe(session, QUERY_SCHEMA, QUERY_POINTS), ["query"], **options
    )
    return rows(neighbors_df.select("query", "point", "distance_m", "rank"))


@pytest.mark.parametrize("k", [1, 3, 40])
def test_nearest_equals_brute_force(cluster_like, k):
    expected = [pair for pair in rank_all_pairs() if pair["rank"] <= k]
    assert_same_rows(search(cluster_like, k=k), expected)


def test_max_distance_excludes_farther_candidates(spark):
    expected = [
        pair
        for pair in rank_all_pairs()
        if pair["rank"] <= 2 and pair["distance_m"] <= 300
    ]
    assert_same_rows(search(spark, k=2, max_distance_m=300), expected)


@pytest.mark.parametrize("k", [1, 7])
def test_nearest_skips_expired_points(cluster_like, k):
    unexpired_pairs = rank_all_pairs(
        lambda query, point, _: point["open_until"] >= query["asked_at"]
    )
    expected = [pair for pair in unexpired_pairs if pair["rank"] <= k]
    assert_same_rows(search(cluster_like, ExpiringPointIndex, k), expected)


def test_approximate_nearest_matches_every_query_within_tolerance(spark):
    exact_distances = {
        pair["query"]: pair["distance_m"]
        for pair in rank_all_pairs()
        if pair["rank"] == 1
    }
    approx_distances = {
        row["query"]: row["distance_m"] for row in search(spark, tolerance=1.0)
    }
    assert approx_distances.keys() == exact_distances.keys()
    assert all(
        approx_distances[query] <= 2 * exact_distances[query] + 1e-3
        for query in exact_distances
    )


def test_farthest_equals_brute_force(cluster_like):
    index = build_deep_index(cluster_like, PointIndex, k=2)
    actual = rows(
        index.farthest(
            create_dataframe(cluster_like, QUERY_SCHEMA, QUERY_POINTS), ["query"]
        )
    )
    expected = {pair["query"]: pair["distance_m"] for pair in rank_all_pairs()}
    assert {row["query"]: row["distance_m"] for row in actual} == pytest.approx(
        expected
    )


@pytest.mark.parametrize("radius_m", [0, 800, 3_000_000])
def test_radius_join_equals_brute_force(spark, radius_m):
    centres = create_dataframe(spark, QUERY_SCHEMA, QUERY_POINTS)
    candidates = create_dataframe(spark, CANDIDATE_SCHEMA, CANDIDATE_POINTS)
    pairs = pairs_within(centres, candidates, ["geo"], radius_m)
    expected = rank_all_pairs(lambda query, point, distance: distance <= radius_m)
    actual = rows(pairs.select("query", "point"))
    assert_same_rows(
        actual, [{"query": pair["query"], "point": pair["point"]} for pair in expected]
    )


@pytest.mark.parametrize("kind", [PointIndex, ExpiringPointIndex])
def test_comparisons_per_query_are_bounded_under_skew(spark, kind):
    """A third of the points share one location; queries are at it, nearby or a continent away."""
    max_comparisons = []

    class InstrumentedIndex(kind):
        def _open_leaves(self, leaves, *args):
            max_leaves = (
                leaves.groupBy("query").count().agg({"count": "max"}).first()[0]
            )
            max_comparisons.append(max_leaves << self.leaf_bits)
            return super()._open_leaves(leaves, *args)

    def generate_skewed_points(id_column, count):
        offset_template = "if(id % 3 = 0, 0, pmod(xxhash64(id, '{}'), 1e6) / 1e6 - 0.5)"
        coordinate_exprs = [
            f"40D + {offset_template.format(id_column)} AS lat",
            f"-74D + {offset_template.format(id_column * 2)} AS lon",
        ]
        return spark.range(count).selectExpr(
            "'hot' AS geo", f"id AS {id_column}", *coordinate_exprs
        )

    candidates = generate_skewed_points("point", 150_000).selectExpr(
        "*", "point % 100 AS open_until"
    )
    queries = generate_skewed_points("query", 300).selectExpr(
        "geo",
        "query",
        "lat",
        "if(query % 5 = 0, -lon, lon) AS lon",
        "query % 90 AS asked_at",
    )
    assert (
        InstrumentedIndex(candidates, ["geo"], ["point"])
        .nearest(queries, ["query"])
        .count()
        == 300
    )
    assert max_comparisons[0] < 3000
