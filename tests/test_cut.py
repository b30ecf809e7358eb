"""Tests for the turf cutting rules, using cases small enough to verify by hand."""

import random
from collections import Counter
from dataclasses import replace
from itertools import permutations

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from doorgrid import Cut, TurfRules
from doorgrid.columns import (
    FINAL_TURF,
    FINAL_COUNT,
    FINAL_LIST,
    INITIAL_TURF,
    INITIAL_COUNT,
    INITIAL_LIST,
    LAT,
    LON,
)
from doorgrid.functions.tiles import quadkey
from doorgrid.operators import density, reassign
from doorgrid.operators.changes import add_and_remove
from doorgrid.operators.cut import assign_final_lists, assign_final_turfs
from doorgrid.operators.lists import number_turfs
from tests.support import (
    POINT_SCHEMA,
    assert_same_rows,
    collect_by_id,
    create_dataframe,
    group_records,
    tile_to_quadkey,
    points,
    rows,
)

ROOT_QUADKEY = "032010110"
SMALL_RULES = TurfRules(
    max_zoom=11, split_at=3, small_below=2, target_min=2, target_max=3
)

# Input: id, geo, latitude, longitude. Expected: size, initial turf and list, final turf, count and list.
# Turf quadkeys omit the ROOT_QUADKEY prefix.
WORKED_EXAMPLE = [
    (1, "A", 40.90, -74.40, "11", "00", "A - 01", "00", 4, "A - 01"),
    (2, "A", 40.91, -74.41, "11", "00", "A - 01", "00", 4, "A - 01"),
    (3, "A", 40.92, -74.42, "11", "00", "A - 01", "00", 4, "A - 01"),
    (4, "A", 40.93, -74.43, "11", "00", "A - 01", "00", 4, "A - 01"),
    (5, "A", 40.90, -74.34, "11", "01", "A - 04", "02", 3, "A - 03"),
    (6, "A", 40.80, -74.37, "11", "02", "A - 03", "02", 3, "A - 03"),
    (7, "A", 40.72, -74.52, "11", "02", "A - 03", "02", 3, "A - 03"),
    (8, "A", 40.90, -74.15, "10", "1", "A - 02", "1", 4, "A - 02"),
    (9, "A", 40.91, -74.14, "10", "1", "A - 02", "1", 4, "A - 02"),
    (10, "A", 40.84, -74.15, "10", "1", "A - 02", "1", 4, "A - 02"),
    (11, "A", 40.60, -74.00, "10", "3", "A - 05", "1", 4, "A - 02"),
    (12, "B", 40.90, -74.34, "09", "", "B - 01", None, None, None),
    (13, "A", None, None, "09", None, None, None, None, None),
    (14, None, 40.90, -74.40, "09", "", None, "", None, None),
]


@pytest.fixture(scope="module")
def example(spark):
    return Cut(points(spark, [row[:4] for row in WORKED_EXAMPLE], zoom=11), SMALL_RULES)


def after_root(value):
    return value.removeprefix(ROOT_QUADKEY) if isinstance(value, str) else value


def get_final_turfs(reassigned_df, *ids):
    turf_by_id = collect_by_id(reassigned_df, FINAL_TURF)
    return [after_root(turf_by_id[target_id]) for target_id in ids]


def compute_initial_turfs(spark, counts_by_suffix, rules):
    """Return the size of each initial turf, given target counts per quadkey suffix under ROOT_QUADKEY."""
    suffixes = Counter(counts_by_suffix).elements()
    records = [
        (i, "A", None, None, ROOT_QUADKEY + suffix) for i, suffix in enumerate(suffixes)
    ]
    universe_df = create_dataframe(spark, POINT_SCHEMA, records)
    assigned = rows(density.assign_turfs(universe_df, rules))
    sizes = Counter(row[INITIAL_TURF] for row in assigned)
    assert all(row[INITIAL_COUNT] == sizes[row[INITIAL_TURF]] for row in assigned)
    return {after_root(turf): size for turf, size in sizes.items()}


def test_staged_and_end_to_end_cuts_match_worked_example(example):
    staged_df = assign_final_lists(
        assign_final_turfs(example.assigned.drop(INITIAL_COUNT), SMALL_RULES)
    )
    columns = [
        "id",
        "size",
        INITIAL_TURF,
        INITIAL_LIST,
        FINAL_TURF,
        FINAL_COUNT,
        FINAL_LIST,
    ]
    actual = sorted(
        tuple(map(after_root, row.values())) for row in rows(staged_df.select(*columns))
    )
    assert actual == [(row[0], *row[4:]) for row in WORKED_EXAMPLE]
    columns.remove(INITIAL_LIST)
    assert_same_rows(
        rows(example.lists.select(*columns)), rows(staged_df.select(*columns))
    )


def test_reassignment_by_centroid_can_select_different_turf(example):
    reassigned_df = reassign.reassign_by_centroid(example.assigned, SMALL_RULES)
    assert get_final_turfs(reassigned_df, 5, 11, 12) == ["1", "1", None]


@pytest.mark.parametrize(
    ("changed", "turfs"),
    [
        ({"on_no_neighbor": "keep"}, ["02", "1", ""]),
        ({"max_move_m": 11_403}, ["02", None, None]),
        ({"max_move_m": 11_402}, [None, None, None]),
        ({"candidate_filter": "id NOT IN (6, 7)"}, ["1", "1", None]),
    ],
)
def test_reassignment_respects_rule_overrides(example, changed, turfs):
    reassigned_df = reassign.reassign_small_turfs(
        example.assigned, replace(SMALL_RULES, **changed)
    )
    assert get_final_turfs(reassigned_df, 5, 11, 12) == turfs


def test_tile_splits_when_densest_child_reaches_threshold(spark):
    rules = TurfRules(max_zoom=10, split_at=3)
    assert compute_initial_turfs(spark, {"0": 2, "1": 2, "2": 2, "3": 2}, rules) == {
        "": 8
    }
    assert compute_initial_turfs(spark, {"0": 3, "1": 1}, rules) == {"0": 3, "1": 1}
    assert compute_initial_turfs(spark, {"2": 1000}, rules) == {"2": 1000}


def test_per_zoom_thresholds_allow_nested_turfs(spark):
    rules = TurfRules(max_zoom=11, split_at={10: 99, 11: 2})
    assert compute_initial_turfs(
        spark, {"00": 2, "01": 1, "30": 1, "20": 1}, rules
    ) == {"00": 2, "01": 1, "": 2}


def test_equal_min_and_max_zoom_produce_fixed_grid(spark):
    rules = TurfRules(min_zoom=10, max_zoom=10)
    assert compute_initial_turfs(spark, {"0": 50, "1": 1}, rules) == {"0": 50, "1": 1}


def test_small_turf_members_are_reassigned_independently(spark):
    west = [(target_id, "A", 40.9, -74.37) for target_id in (1, 2, 3)]
    east = [(target_id, "A", 40.9, -74.17) for target_id in (4, 5, 6)]
    middle = [(7, "A", 40.9, -74.34), (8, "A", 40.9, -74.19)]
    rules = replace(SMALL_RULES, small_below=3, target_min=3)
    cut = Cut(points(spark, west + east + middle, 11), rules)
    assert get_final_turfs(cut.reassigned, 7, 8) == ["00", "10"]


def test_small_turfs_swap_members_when_both_are_eligible_destinations(spark):
    rules = replace(SMALL_RULES, min_zoom=11, target_min=1)
    cut = Cut(points(spark, [(1, "A", 40.9, -74.4), (2, "A", 40.9, -74.3)], 11), rules)
    assert get_final_turfs(cut.reassigned, 1, 2) == ["01", "00"]


def test_labels_are_ordered_by_size_then_quadkey_and_not_truncated(cluster_like):
    rng = random.Random(1)
    leaf_keys = (
        tile_to_quadkey(rng.randrange(400), rng.randrange(400), 14) for _ in range(300)
    )
    keys = {leaf[: rng.randint(9, 14)] for leaf in leaf_keys}
    turfs = sorted(
        ((key, rng.randint(1, 4)) for key in sorted(keys)), key=lambda t: (-t[1], t[0])
    )
    reversed_records = [("A", *turf) for turf in reversed(turfs)]
    sizes_df = create_dataframe(
        cluster_like, "geo string, turf string, n long", reversed_records
    )
    labels = {row["turf"]: row["list_label"] for row in rows(number_turfs(sizes_df))}
    assert labels == {key: f"A - {rank:02d}" for rank, (key, _) in enumerate(turfs, 1)}


def test_cut_is_independent_of_row_order_partitioning_and_other_geos(
    spark, cluster_like
):
    rng = random.Random(2)
    targets = [
        (i, "AB"[i % 2], rng.gauss(40, 0.2), rng.gauss(-74, 0.2)) for i in range(3000)
    ]
    single_geo_df = Cut(points(spark, targets[::2])).lists
    all_geos_df = Cut(
        points(cluster_like, rng.sample(targets, len(targets))).repartition(7)
    ).lists
    assert_same_rows(rows(all_geos_df.filter("geo = 'A'")), rows(single_geo_df))


_TARGET_STRATEGY = st.tuples(
    st.sampled_from(["A", "A", "B", None]),
    st.none() | st.floats(40.5, 40.9),
    st.floats(-74.5, -73.9),
)


@settings(max_examples=4, deadline=None, database=None, phases=[Phase.generate])
@given(st.lists(_TARGET_STRATEGY, min_size=80, max_size=150), st.integers(2, 6))
def test_cut_invariants(spark, targets, split_at):
    rules = TurfRules(split_at=split_at, small_below=2, target_min=2, target_max=8)
    cut = Cut(points(spark, [(i, *target) for i, target in enumerate(targets)]), rules)
    result = rows(cut.reassigned)
    assert sorted(row["id"] for row in result) == list(range(len(targets)))
    for members in group_records(
        (r for r in result if r["geo"] and r["quadkey"]), "geo"
    ).values():
        sizes = Counter(member[INITIAL_TURF] for member in members)
        assert not any(a.startswith(b) for a, b in permutations(sizes, 2))
        assert all(
            n <= 4 * (split_at - 1) for turf, n in sizes.items() if len(turf) < 14
        )
        eligible_turfs = {turf for turf, n in sizes.items() if 2 <= n <= 8} or {None}
        for member in members:
            assert member["quadkey"].startswith(member[INITIAL_TURF])
            keeps_turf = sizes[member[INITIAL_TURF]] >= 2
            assert member[FINAL_TURF] in (
                {member[INITIAL_TURF]} if keeps_turf else eligible_turfs
            )


def test_turfs_reflect_additions_and_removals(spark):
    original_df = points(spark, [row[:4] for row in WORKED_EXAMPLE], zoom=11)
    additions_df = points(
        spark, [(10, "A", 40.9, -74.16), (15, "A", 40.84, -74.15)], zoom=11
    )
    updated_df = add_and_remove(
        original_df,
        additions_df,
        create_dataframe(spark, "id long", [(1,), (2,), (10,), (99,)]),
    )
    zooms = collect_by_id(
        density.assign_turfs(updated_df.filter("geo = 'A'"), SMALL_RULES), "size"
    )
    sparse_zooms = dict.fromkeys([3, 4, 5, 6, 7, 11], "10")
    dense_zooms = dict.fromkeys([8, 9, 10, 15], "11")
    assert zooms == {**sparse_zooms, **dense_zooms, 13: "09"}


def test_cut_of_sample_orders_matches_known_totals(spark, folders):
    """Each order gets synthetic coordinates within nested squares, hashed from its key."""
    tables = {
        name: spark.read.parquet(f"{folders['sample']}/{name}.parquet")
        for name in ("orders", "customer", "nation", "region")
    }
    order_points_df = spark.sql(
        """SELECT o_orderkey AS id, if(id < 3, 'REMOTE', r_name) AS geo,
                  (id * 48271 + 1000003) % 2147483647 AS h0,
                  (h0 * h0 + 12345) % 2147483647 AS h1, (h1 * h1 + 12345) % 2147483647 AS h2,
                  20000 * shiftleft(1, int(id % 7)) AS spread,
                  (40700000 + h1 % (2 * spread + 1) - spread) / 1e6 AS address_latitude,
                  (-73950000 + h2 % (2 * spread + 1) - spread) / 1e6 AS address_longitude
           FROM {orders} JOIN {customer} ON o_custkey = c_custkey
           JOIN {nation} ON c_nationkey = n_nationkey JOIN {region} ON n_regionkey = r_regionkey""",
        **tables,
    )
    cut = Cut(
        order_points_df.select(
            "id", "geo", LAT, LON, quadkey(LAT, LON, 14).alias("quadkey")
        )
    )
    targets = rows(cut.reassigned)
    counts_by_zoom = Counter(int(target["size"]) for target in targets)
    assert counts_by_zoom == {9: 1480, 10: 1735, 11: 2150, 12: 1884, 13: 2492, 14: 5259}
    assert len({(target["geo"], target[INITIAL_TURF]) for target in targets}) == 641
    destination_turfs = [
        target[FINAL_TURF] for target in targets if target[INITIAL_COUNT] < 5
    ]
    assert (
        len(destination_turfs),
        destination_turfs.count(None),
        cut.turfs.count(),
    ) == (54, 3, 625)


@pytest.mark.parametrize(
    "faulty",
    [
        {"min_zoom": 0},
        {"min_zoom": 15},
        {"max_zoom": 24},
        {"split_at": 0},
        {"split_at": None},
        {"split_at": {10: 5}},
        {"target_min": 41},
        {"max_move_m": -1},
        {"on_no_neighbor": "drop"},
        {"per_row": ("geo",)},
    ],
)
def test_rejects_invalid_rules(faulty):
    with pytest.raises(ValueError):
        TurfRules(**faulty)
