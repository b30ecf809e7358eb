"""Tests for turf balancing on small tile grids."""

import random
from itertools import combinations

from doorgrid import Cut, TurfRules
from doorgrid.operators.balance import balance_turfs
from tests.support import (
    assert_same_rows,
    tile_centre,
    group_records,
    tile_to_quadkey,
    points,
    rows,
    quadkey_to_tile,
)

MAX_ZOOM_RULES = TurfRules(min_zoom=14)


def generate_targets(counts_by_tile):
    """Generate targets jittered around tile centres, given a count per ``(column, row offset)``."""
    rng = random.Random(7)
    centres = [
        tile_centre(tile_to_quadkey(x, 6000 + y, 14))
        for (x, y), n in counts_by_tile.items()
        for _ in range(n)
    ]
    return [
        (
            n,
            "A",
            centre["lat"] + rng.uniform(-0.007, 0.007),
            centre["lon"] + rng.uniform(-0.01, 0.01),
        )
        for n, centre in enumerate(centres)
    ]


def collect_balanced_turfs(spark, targets):
    return rows(
        balance_turfs(
            Cut(points(spark, targets), MAX_ZOOM_RULES).assigned, MAX_ZOOM_RULES
        )
    )


def test_moves_border_target_to_undersized_turf_and_flags_isolated_turf(spark):
    targets = generate_targets(
        {(0, 0): 29, (1, 0): 4, (0, 1): 25, (1, 1): 25, (2, 2): 2}
    )
    donor_centre = tile_centre(tile_to_quadkey(0, 6000, 14))
    targets.append((999, "A", donor_centre["lat"], donor_centre["lon"] + 0.0109))
    result = collect_balanced_turfs(spark, targets)
    assert sorted(map(len, group_records(result, "turf").values())) == [
        2,
        5,
        25,
        25,
        29,
    ]
    assert [(row["id"], row["n"]) for row in result if row["traded"]] == [(999, 5)]
    assert [row["n"] for row in result if row["problem"] == "island"] == [2, 2]


def test_merges_sparse_tiles_and_splits_dense_tile_regardless_of_partitioning(
    spark, cluster_like
):
    sparse_tiles = {(x % 2**14, 0): 1 for x in range(-15, 15)}
    targets = generate_targets({(50, 9): 403, **sparse_tiles})
    targets += [(1000 + n, "A", *targets[0][2:]) for n in range(200)]
    result = collect_balanced_turfs(spark, targets)
    assert_same_rows(collect_balanced_turfs(cluster_like, targets[::-1]), result)
    assert len(result) == len(targets) and all(row["in_band"] for row in result)

    coords_by_id = {point[0]: point[2:] for point in targets}
    bounding_boxes = []
    for members in group_records(result, "turf").values():
        tile_xs = sorted(
            {(quadkey_to_tile(row["tile_turf"])[0] + 15) % 2**14 for row in members}
        )
        assert (
            5 <= len(members) <= 40
            and tile_xs[-1] - tile_xs[0] + 1 == len(tile_xs) <= 12
        )
        if len(tile_xs) == 1:
            bounding_boxes.append(
                [
                    (min(a), max(a))
                    for a in zip(*(coords_by_id[row["id"]] for row in members))
                ]
            )
    assert len(bounding_boxes) == 16
    for box_a, box_b in combinations(bounding_boxes, 2):
        assert any(a[1] <= b[0] or b[1] <= a[0] for a, b in zip(box_a, box_b))
