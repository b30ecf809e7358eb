"""Tests for the iterative operators, configured to exercise code paths that normally need large inputs."""

import random
from itertools import chain

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from doorgrid.operators.components import connected_components
from doorgrid.operators.matching import match_nearest_first
from doorgrid.operators.ranking import rank_rows
from doorgrid.operators.shapes import convex_hulls, turf_hulls
from doorgrid.operators.spacing import select_spaced_sites
from doorgrid.operators.tiles import dense_areas
from tests import brute_force
from tests.support import (
    assert_same_rows,
    tile_centre,
    create_dataframe,
    group_records,
    tile_to_quadkey,
    points,
    rows,
)


def test_connected_components_across_multiple_batches(cluster_like):
    rng = random.Random(3)
    node_ids = [f"{number:03d}" for number in rng.sample(range(600), 600)]
    graphs = {
        "chain": list(zip(node_ids, node_ids[1:])),
        "star": [(node_ids[0], node_id) for node_id in node_ids[1:300]],
        "sparse": [tuple(rng.sample(node_ids, 2)) for _ in range(250)]
        + [(node_ids[0], node_ids[0])],
    }
    edge_records = [(geo, *edge) for geo, pairs in graphs.items() for edge in pairs]
    edges_df = create_dataframe(
        cluster_like, "geo string, a string, b string", edge_records
    )
    expected = [
        {"geo": geo, "node": node, "component": component_id}
        for geo, pairs in graphs.items()
        for node, component_id in brute_force.components(
            set(chain(*pairs)), pairs
        ).items()
    ]
    assert_same_rows(
        rows(connected_components(edges_df, ["geo"], batch_edges=64)), expected
    )


def test_dense_areas_wrap_around_the_antimeridian_but_not_over_the_poles(spark):
    max_index = 2**14 - 1
    antimeridian_tiles = [(0, 9), (max_index, 10), (max_index - 1, 10)]
    areas = [
        antimeridian_tiles,
        [(5, 0)],
        [(5, max_index)],
        [(7, 7), (8, 6)],
        [(10, 6)],
    ]
    keys = [[tile_to_quadkey(x, y, 14) for x, y in area] for area in areas]
    universe_df = create_dataframe(
        spark, "quadkey string", [(key,) for area in keys for key in area]
    )
    actual = {
        row["tile"]: row["area"] for row in rows(dense_areas(universe_df, dense_at=1))
    }
    assert actual == {key: min(area) for area in keys for key in area}


@pytest.mark.parametrize("task_rows", [200, 10_000])
def test_matching_equals_brute_force_regardless_of_group_size_and_skew(
    spark, task_rows
):
    rng = random.Random(4)

    def generate_record(geo, **fields):
        side = "seekers" if "seeker" in fields else "places"
        is_colocated = rng.random() < (0.98 if geo == f"stacked {side}" else 0.15)
        lat = 50.0 if is_colocated else rng.gauss(50, 0.1)
        lon = 179.99 if is_colocated else rng.gauss(0, 0.1) % 360 - 180
        return {"geo": geo, "lat": lat, "lon": lon, **fields}

    group_sizes = {
        "large": (150, 40),
        "few seekers": (24, 200),
        "few places": (400, 12),
        "stacked seekers": (260, 150),
        "stacked places": (250, 300),
        "small": (9, 3),
    }
    seekers = [
        generate_record(geo, seeker=n)
        for geo, (count, _) in group_sizes.items()
        for n in range(count)
    ]
    places = [
        generate_record(
            geo, place=f"p{n}", room=[0, 1, 2, 1, 12 if count < 99 else 1][n % 5]
        )
        for geo, (_, count) in group_sizes.items()
        for n in range(count)
        for _ in range(1 + n % 3)
    ]
    places_by_geo = group_records(places, "geo")
    place_schema = "geo string, place string, room int, lat double, lon double"
    matches_df = match_nearest_first(
        create_dataframe(
            spark, "geo string, seeker long, lat double, lon double", seekers
        ),
        create_dataframe(spark, place_schema, places).distinct(),
        ["geo"],
        task_rows,
    )
    expected = [
        {"geo": geo, "seeker": seeker, "place": place, "distance_m": distance}
        for geo, geo_seekers in group_records(seekers, "geo").items()
        for seeker, (place, distance) in brute_force.greedy_matching(
            geo_seekers, places_by_geo[geo]
        ).items()
    ]
    assert_same_rows(rows(matches_df), expected)


def test_matching_breaks_distance_ties_by_lowest_id_regardless_of_group_size(spark):
    """Each triplet has two points from one side equidistant east and west of a point from the other."""
    rng = random.Random(9)
    seekers, places, expected = [], [], set()
    for i in range(40):
        lat = 10.0 + i
        lon = float(rng.randrange(-170, 170))
        lon_offset = rng.choice([-1, 1]) / 64
        tied_pair = [
            ("A", 2 * i, lat, lon + lon_offset),
            ("A", 2 * i + 1, lat, lon - lon_offset),
        ]
        sides = rng.sample([tied_pair, [("A", 2 * i, lat, lon)]], 2)
        seekers, places = seekers + sides[0], places + sides[1]
        expected.add((2 * i, 2 * i))
    seekers = create_dataframe(
        spark, "geo string, seeker long, lat double, lon double", seekers
    )
    places = create_dataframe(
        spark, "geo string, place long, lat double, lon double", places
    )
    places = places.withColumn("room", F.lit(1))
    single_task_matches, join_matches = (
        group_records(
            rows(match_nearest_first(seekers, places, ["geo"], task_rows)),
            "seeker",
            "place",
        )
        for task_rows in (10_000, 50)
    )
    assert (
        single_task_matches == join_matches and expected <= single_task_matches.keys()
    )


def test_site_spacing_is_enforced_across_block_boundaries(spark):
    rng = random.Random(5)
    keys = [
        tile_to_quadkey(x % 2**14, y, 14)
        for x in range(-12, 12)
        for y in range(5000, 5012)
    ]
    sites = [
        {"geo": "A", "turf": key, "density": rng.randrange(6), **tile_centre(key)}
        for key in keys
    ]
    sites_df = create_dataframe(
        spark, "geo string, turf string, density long, lat double, lon double", sites
    )
    assert_same_rows(
        rows(select_spaced_sites(sites_df, 3000, block_bits=3)),
        brute_force.spaced(sites, 3000),
    )


def test_ranks_are_consecutive_across_partitions(cluster_like):
    records = [("hot" if n % 4 else f"cold{n % 3}", n) for n in range(900)]
    ranked = rows(
        rank_rows(
            create_dataframe(cluster_like, "g string, v long", records),
            ["g"],
            [F.desc("v")],
        )
    )
    assert len(ranked) == len(records)
    for group in group_records(ranked, "g").values():
        sorted_rows = sorted(group, key=lambda row: -row["v"])
        assert [row["rank"] for row in sorted_rows] == list(range(1, len(group) + 1))
        assert {row["group_size"] for row in group} == {len(group)}


def test_chunked_hull_of_large_turf_equals_brute_force(spark):
    rng = random.Random(6)
    targets = [(n, "A", rng.gauss(40, 1), rng.gauss(-74, 1)) for n in range(600)]
    members_df = points(spark, targets).withColumn("turf", F.lit("032010110"))
    turfs_df = members_df.groupBy("geo", "turf").agg(F.count("*").alias("n"))
    (turf,) = rows(turf_hulls(members_df, turfs_df, chunk=4))
    expected = brute_force.convex_hull((lon, lat) for _, _, lat, lon in targets)
    assert [tuple(vertex) for vertex in turf["hull"]] == expected


def compute_hulls(*point_sets):
    hulls = convex_hulls(pa.array(point_sets, pa.list_(pa.list_(pa.float64()))))
    return [list(map(tuple, hull)) for hull in hulls.to_pylist()]


def test_degenerate_hulls():
    point = [(1, 1), (1, 1)]
    line = [(0, 0), (2, 2), (1, 1)]
    triangle = [(0, 0), (1, 0), (2, 0), (0, 2), (0.5, 0.5)]
    assert compute_hulls(point, line, triangle) == [
        [(1, 1)],
        [(0, 0), (2, 2)],
        [(0, 0), (2, 0), (0, 2)],
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.tuples(st.integers(-4, 4), st.integers(-4, 4)))))
def test_batched_hulls_equal_brute_force(point_sets):
    assert compute_hulls(*point_sets) == list(map(brute_force.convex_hull, point_sets))
