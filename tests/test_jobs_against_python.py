"""Validate jobs with no SQL equivalent using brute force, error bounds or held-out accuracy."""

import json
import math
from collections import Counter
from itertools import combinations, product
from statistics import fmean

import pytest

from doorgrid.plans import reporting_sql
from doorgrid.plans.common_sql import ANSWERS, CLEAN, STANDARD_CUT, query
from tests import brute_force
from tests.support import (
    assert_same_rows,
    tile_centre,
    encode,
    group_records,
    is_valid,
    distance_metres,
    are_adjacent,
    sql_rows,
)


def query_standard_cut(data_dir, select_sql):
    return sql_rows(data_dir, query(STANDARD_CUT, select_sql))


def get_initial_members(data_dir):
    columns = "id, geo, turf, n, lat, lon, located, small, receives"
    return query_standard_cut(
        data_dir, f"SELECT {columns} FROM sized WHERE n IS NOT NULL"
    )


def get_final_members(data_dir):
    return query_standard_cut(
        data_dir, "SELECT id, geo, turf, n, list_label, lat, lon, located FROM members"
    )


@pytest.mark.job("reassign_with_capacity")
def test_capacity_reassignment_equals_greedy_matching(data_dir, result):
    expected = []
    for geo, members in group_records(get_initial_members(data_dir), "geo").items():
        located = [member for member in members if member["located"]]
        matches = brute_force.greedy_matching(
            [{**m, "seeker": m["id"]} for m in located if m["small"]],
            [
                {**m, "place": m["turf"], "room": 40 - m["n"]}
                for m in located
                if m["receives"]
            ],
        )
        for member_id in (member["id"] for member in members if member["small"]):
            turf, distance = matches.get(member_id, (None, None))
            assignment = {"alternative_quadkey": turf, "distance_m": distance}
            expected.append({"id": member_id, "geo": geo, **assignment})
    assert_same_rows(result, expected)


@pytest.mark.job("distribute_turfs")
def test_volunteer_assignment_equals_greedy_matching(data_dir, result):
    volunteers_sql = """SELECT county, volunteer_id AS place, coalesce(max_turfs, 1) AS room,
                      home_latitude AS lat, home_longitude AS lon FROM volunteers"""
    located = (
        row
        for row in sql_rows(data_dir, volunteers_sql)
        if is_valid(row["lat"], row["lon"])
    )
    volunteers = group_records(located, "county")
    expected = []
    for geo, turfs in group_records(
        query_standard_cut(data_dir, "SELECT geo, turf FROM final"), "geo"
    ).items():
        turf_centres = [
            {"seeker": turf["turf"], **tile_centre(turf["turf"])} for turf in turfs
        ]
        matches = brute_force.greedy_matching(turf_centres, volunteers[geo])
        for turf in turfs:
            volunteer_id, distance = matches.get(turf["turf"], (None, None))
            expected.append(
                {**turf, "volunteer_id": volunteer_id, "distance_m": distance}
            )
    assert_same_rows(result, expected)


@pytest.mark.job("merge_small_turfs")
def test_merge_small_turfs_matches_brute_force(data_dir, result):
    expected = []
    for geo, members in group_records(get_initial_members(data_dir), "geo").items():
        sizes = {member["turf"]: member["n"] for member in members}
        group_by_turf = brute_force.merge_small_groups(members, small_below=5)
        for turf in sizes:
            group_turfs = [
                other for other in sizes if group_by_turf[other] == group_by_turf[turf]
            ]
            merged_turf = min(group_turfs, key=lambda other: (-sizes[other], other))
            count = sum(sizes[other] for other in group_turfs)
            expected.append(
                {
                    "geo": geo,
                    "turf": turf,
                    "merged_turf": merged_turf,
                    "merged_count": count,
                }
            )
    assert_same_rows(result, expected)


@pytest.mark.job("spaced_launch_sites")
def test_launch_sites_are_selected_by_descending_density(data_dir, result):
    sites = [
        {
            **turf,
            **tile_centre(turf["turf"]),
            "density": turf["n"] * 4 ** (len(turf["turf"]) - 9),
        }
        for turf in query_standard_cut(data_dir, "SELECT geo, turf, n FROM initial")
    ]
    accepted = (
        brute_force.spaced(geo_sites, 3000)
        for geo_sites in group_records(sites, "geo").values()
    )
    assert_same_rows(result, [site for geo_sites in accepted for site in geo_sites])


@pytest.mark.job("approx_reassign_small_turfs")
def test_approximate_neighbors_are_valid_and_within_distance_tolerance(
    data_dir, result
):
    members_by_id = {m["id"]: m for m in get_initial_members(data_dir)}
    exact_distances = {
        move["id"]: move["distance_m"]
        for move in query_standard_cut(data_dir, "FROM moves")
    }
    assert sorted(row["id"] for row in result) == sorted(exact_distances)
    for row in result:
        member = members_by_id[row["id"]]
        neighbor = members_by_id[row["neighbor_id"]]
        assert neighbor["receives"] and neighbor["geo"] == member["geo"] == row["geo"]
        assert neighbor["turf"] == row["alternative_quadkey"]
        assert row["distance_m"] == pytest.approx(distance_metres(member, neighbor))
        assert row["distance_m"] <= 1.25 * exact_distances[row["id"]] + 1e-3


@pytest.mark.job("approx_tile_count_quantiles")
def test_tile_count_quantiles_are_within_one_percent_rank_error(data_dir, result):
    located_sql = (
        "SELECT state, lat, lon FROM sized WHERE located AND state IS NOT NULL"
    )
    universe = query_standard_cut(data_dir, located_sql)
    quadkeys_by_state = {
        state: [encode(target["lat"], target["lon"], 18) for target in targets]
        for state, targets in group_records(universe, "state").items()
    }
    actual_keys = sorted((row["state"], row["zoom"]) for row in result)
    assert actual_keys == sorted(product(quadkeys_by_state, range(9, 19)))
    for row in result:
        counts = sorted(
            Counter(
                key[: row["zoom"]] for key in quadkeys_by_state[row["state"]]
            ).values()
        )
        assert (row["tiles"], row["max_count"]) == (len(counts), counts[-1])
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            ranks = [
                rank for rank, count in enumerate(counts, 1) if count == row[column]
            ]
            rank_error = min(abs(rank - quantile * len(counts)) for rank in ranks)
            assert rank_error <= len(counts) / 100 + 1


@pytest.mark.job("approx_tile_reach")
def test_reach_estimates_are_close_to_exact_counts(data_dir, result):
    tile_knocks = query_standard_cut(
        data_dir,
        """SELECT id, left(quadkey, zoom) AS tile,
                  date_trunc('week', make_timestamp(epoch_us(knocked_at)))::DATE AS week_start
           FROM door_knocks JOIN universe USING (id), range(9, 15) z(zoom)
           WHERE tile IS NOT NULL""",
    )
    actual_keys = sorted((row["tile"], row["week_start"]) for row in result)
    assert actual_keys == sorted(group_records(tile_knocks, "tile", "week_start"))
    knocks_by_tile = group_records(tile_knocks, "tile")
    outlier_counts = Counter()
    for row in result:
        assert row["zoom"] == len(row["tile"])
        knocks_to_date = [
            k
            for k in knocks_by_tile[row["tile"]]
            if k["week_start"] <= row["week_start"]
        ]
        knocks_in_week = [
            k for k in knocks_to_date if k["week_start"] == row["week_start"]
        ]
        for column, knocks in {
            "people_in_week": knocks_in_week,
            "people_to_date": knocks_to_date,
        }.items():
            exact_count = len({knock["id"] for knock in knocks})
            assert abs(row[column] - exact_count) <= max(3, 0.15 * exact_count)
            outlier_counts[column] += abs(row[column] - exact_count) > max(
                2, 0.05 * exact_count
            )
    assert all(count <= len(result) / 100 for count in outlier_counts.values())


@pytest.mark.job("turf_audit_sample")
def test_audit_sample_draws_three_members_per_turf_uniformly(data_dir, result):
    turfs = group_records(get_final_members(data_dir), "geo", "turf")
    samples = group_records(result, "geo", "turf")
    assert samples.keys() == turfs.keys()
    relative_ranks = []
    for turf, sample in samples.items():
        ids = sorted(member["id"] for member in turfs[turf])
        assert sorted(row["draw"] for row in sample) == [1, 2, 3]
        assert len({row["id"] for row in sample}) == 3 and {
            row["n"] for row in sample
        } == {len(ids)}
        relative_ranks += [(ids.index(row["id"]) + 0.5) / len(ids) for row in sample]
    assert not relative_ranks or abs(fmean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(relative_ranks)
    )


def _cross_product(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


@pytest.mark.job("export_turf_map")
def test_turf_geometries_are_convex_hulls(data_dir, result):
    turfs = group_records(get_final_members(data_dir), "geo", "turf")
    assert sorted((row["geo"], row["turf"]) for row in result) == sorted(turfs)
    for row in result:
        members, centre_lon = (
            turfs[row["geo"], row["turf"]],
            tile_centre(row["turf"])["lon"],
        )
        points = {
            (
                m["lon"]
                - 360 * (m["lon"] - centre_lon > 180)
                + 360 * (centre_lon - m["lon"] > 180),
                m["lat"],
            )
            for m in members
            if m["located"]
        }
        feature = json.loads(row["feature"])
        properties = {
            name: members[0][name] for name in ("geo", "turf", "list_label", "n")
        }
        assert feature["properties"] == properties
        if not points:
            assert (
                feature["geometry"] is None
                and row["west"] is None
                and row["hull_area"] is None
            )
            continue
        xs, ys = zip(*points)
        assert (row["west"], row["east"]) == (min(xs), max(xs))
        assert (row["south"], row["north"]) == (min(ys), max(ys))
        geometry_type = feature["geometry"]["type"]
        coordinates = feature["geometry"]["coordinates"]
        if geometry_type != "Polygon":
            assert row["hull_area"] == 0 and (geometry_type == "Point") == (
                len(points) == 1
            )
            assert all(
                abs(_cross_product(min(points), max(points), point)) < 1e-12
                for point in points
            )
            continue
        (ring,) = coordinates
        edges = list(zip(ring, ring[1:]))
        assert ring[0] == ring[-1] and {tuple(vertex) for vertex in ring} <= points
        assert all(
            _cross_product(a, b, point) >= -1e-12 for a, b in edges for point in points
        )
        assert row["hull_area"] == pytest.approx(
            sum(_cross_product(ring[0], a, b) for a, b in edges) / 2
        )


@pytest.mark.job("clustered_turfs")
def test_clusters_have_lower_cost_than_tile_turfs(data_dir, result):
    located = [member for member in get_initial_members(data_dir) if member["located"]]
    rows_by_id = {row["id"]: row for row in result}
    assert len(result) == len(rows_by_id) and rows_by_id.keys() == {
        member["id"] for member in located
    }
    cost_ratios = []
    for members in group_records(located, "geo").values():
        assignments = [rows_by_id[member["id"]] for member in members]
        centres = {
            row["cluster"]: {
                "lat": row["center_latitude"],
                "lon": row["center_longitude"],
            }
            for row in assignments
        }
        turfs = group_records(members, "turf").values()
        assert len(centres) <= len(turfs) and all(
            is_valid(**c) for c in centres.values()
        )
        for member, row in zip(members, assignments):
            expected_distance = distance_metres(member, centres[row["cluster"]])
            assert row["distance_m"] == pytest.approx(expected_distance, abs=1e-6)
            assert (
                row["distance_m"]
                <= min(distance_metres(member, c) for c in centres.values()) + 1e-6
            )
        baseline_cost = 0.0
        for turf in turfs:
            centroid = {
                axis: fmean(member[axis] for member in turf) for axis in ("lat", "lon")
            }
            baseline_cost += sum(
                distance_metres(member, centroid) ** 2 for member in turf
            )
        cost = sum(row["distance_m"] ** 2 for row in assignments)
        assert cost <= baseline_cost * (1 + 1e-9) + 1e-6
        if len(members) >= 100:
            cost_ratios.append(cost / baseline_cost)
    assert (
        len(cost_ratios) < 10 or fmean(ratio <= 0.65 for ratio in cost_ratios) >= 0.75
    )


@pytest.mark.job("balance_contiguous_turfs")
def test_balanced_turfs_are_contiguous_and_within_size_limits_unless_isolated(
    data_dir, result
):
    initial_rows = query_standard_cut(
        data_dir, "SELECT id, geo, turf AS tile_turf FROM assigned"
    )
    assert_same_rows(
        [{c: row[c] for c in ("id", "geo", "tile_turf")} for row in result],
        initial_rows,
    )
    for row in (row for row in result if None in (row["geo"], row["tile_turf"])):
        reason = "no_geo" if row["geo"] is None else "no_key"
        assert (row["turf"], row["in_band"], row["problem"]) == (None, False, reason)
    assigned_rows = [
        row for row in result if None not in (row["geo"], row["tile_turf"])
    ]
    for members in group_records(assigned_rows, "geo").values():
        occupied_tiles = set(group_records(members, "tile_turf"))
        for turf in group_records(members, "turf").values():
            tiles, in_band = set(group_records(turf, "tile_turf")), 5 <= len(turf) <= 40
            expected = (len(turf), in_band, None if in_band else "island")
            assert {(m["n"], m["in_band"], m["problem"]) for m in turf} == {expected}
            edges = [pair for pair in combinations(tiles, 2) if are_adjacent(*pair)]
            assert len(set(brute_force.components(tiles, edges).values())) == 1
            assert len(tiles) <= 10
            if not in_band:
                assert not any(
                    are_adjacent(*pair)
                    for pair in product(tiles, occupied_tiles - tiles)
                )


@pytest.mark.job("rescue_unassigned_targets")
def test_rescue_returns_one_row_per_unassigned_target(data_dir, result):
    unassigned = sql_rows(data_dir, reporting_sql.UNASSIGNED_TARGETS)
    assert sorted(row["id"] for row in result) == sorted(
        row["id"] for row in unassigned
    )
    assert all(
        row["turf"] for row in result if row["geo"] is None and row["located_by"]
    )


@pytest.mark.job("contact_chance_model")
def test_contact_model_predicts_held_out_knocks(data_dir, result):
    held_out_sql = """SELECT DISTINCT knock_id, id, outcome IN ('talked', 'refused') AS answered
        FROM door_knocks SEMI JOIN clean USING (id)
        WHERE outcome IN ('talked', 'refused', 'not_home', 'moved', 'no_access')
          AND knocked_at >= TIMESTAMPTZ '2025-10-13 00:00:00+00'"""
    examples = [{c: row[c] for c in ("knock_id", "id", "answered")} for row in result]
    assert_same_rows(examples, sql_rows(data_dir, query(CLEAN, held_out_sql)))
    assert all(0 <= row["chance"] <= 1 for row in result)
    if len(result) >= 1000:
        held_out = [(row["chance"], row["answered"]) for row in result]
        assert brute_force.area_under_roc(held_out) >= 0.7
        assert abs(fmean(row["chance"] - row["answered"] for row in result)) <= 0.04


@pytest.mark.job("support_score_model")
def test_support_model_predicts_held_out_answers(data_dir, result):
    labels_sql = """SELECT id, answer >= 4 AS supporter,
        CASE WHEN answer IS NULL THEN 'unlabeled'
             WHEN knocked_at < TIMESTAMPTZ '2025-10-13 00:00:00+00' THEN 'train'
             ELSE 'test' END AS subset
        FROM clean LEFT JOIN answers USING (id)"""
    examples = [{c: row[c] for c in ("id", "subset", "supporter")} for row in result]
    assert_same_rows(examples, sql_rows(data_dir, query(CLEAN, ANSWERS, labels_sql)))
    assert all(0 <= row["score"] <= 100 for row in result)
    held_out = [
        (row["score"], row["supporter"]) for row in result if row["subset"] == "test"
    ]
    if len(held_out) >= 300:
        assert brute_force.area_under_roc(held_out) >= 0.7
