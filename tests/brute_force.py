"""Simple, sequential reference implementations of the iterative operators."""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable, Iterable

from tests.support import distance_metres


def greedy_matching(seekers: list[dict], places: list[dict]) -> dict:
    """Return ``seeker -> (place, distance)``, matching greedily by distance, then seeker, then place.

    Distances are rounded to a tenth of a micrometre.
    """
    capacity = {place["place"]: place["room"] for place in places}
    matches = {}
    for distance, seeker, place in sorted(
        (round(distance_metres(s, p), 7), s["seeker"], p["place"])
        for s in seekers
        for p in places
    ):
        if seeker not in matches and capacity[place] > 0:
            matches[seeker] = place, distance
            capacity[place] -= 1
    return matches


def spaced(sites: list[dict], spacing_m: float) -> list[dict]:
    """Greedily select sites at least ``spacing_m`` apart in one geo, densest first."""
    selected = []
    for site in sorted(sites, key=lambda s: (-s["density"], s["turf"])):
        if all(distance_metres(site, other) >= spacing_m for other in selected):
            selected.append(site)
    return [
        {
            "geo": site["geo"],
            "turf": site["turf"],
            "density": site["density"],
            "pick": rank,
        }
        for rank, site in enumerate(selected, 1)
    ]


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def merge_small_groups(members: list[dict], small_below: int) -> dict:
    """Return ``turf -> group`` for one geo, merging small groups with their nearest until convergence."""
    turf_to_group = {member["turf"]: member["turf"] for member in members}
    located = [member for member in members if member["located"]]
    while True:
        sizes = Counter(turf_to_group[member["turf"]] for member in members)
        edges = []
        for group in (group for group, size in sizes.items() if size < small_below):
            inside = [m for m in located if turf_to_group[m["turf"]] == group]
            outside = [m for m in located if turf_to_group[m["turf"]] != group]
            candidates = [
                (distance_metres(a, b), b["id"], turf_to_group[b["turf"]])
                for a in inside
                for b in outside
            ]
            if candidates:
                edges.append((group, min(candidates)[2]))
        if not edges:
            return turf_to_group
        merged = components(sizes, edges)
        turf_to_group = {turf: merged[group] for turf, group in turf_to_group.items()}


def convex_hull(points: Iterable[tuple]) -> list[tuple]:
    """Return hull vertices counterclockwise from the smallest point (monotone chain algorithm)."""

    def build_half_hull(sorted_points: list[tuple]) -> list[tuple]:
        vertices: list[tuple] = []
        for x, y in sorted_points:
            while len(vertices) > 1:
                (x0, y0), (x1, y1) = vertices[-2:]
                if (x1 - x0) * (y - y0) > (y1 - y0) * (x - x0):
                    break
                vertices.pop()
            vertices.append((x, y))
        return vertices[:-1]

    distinct = sorted(set(points))
    return (
        distinct
        if len(distinct) < 3
        else build_half_hull(distinct) + build_half_hull(distinct[::-1])
    )


def area_under_roc(scores_and_labels: list[tuple[float, bool]]) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    positives = [score for score, label in scores_and_labels if label]
    negatives = [score for score, label in scores_and_labels if not label]
    concordant_pairs = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return concordant_pairs / len(positives) / len(negatives)
