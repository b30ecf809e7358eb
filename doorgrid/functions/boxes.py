"""In-memory search for nearest or farthest neighbor candidates within a single task."""

from __future__ import annotations

from itertools import pairwise

import numpy as np


class BoxTree:
    """One k-d tree per group of points, split at the median of each bounding box's widest axis.

    Args:
        points: Coordinates, one row per axis.
        group_ids: Group id of each point. Ids must be consecutive and start at 0.
        k: Number of neighbors to find per query.
        farthest: Find the farthest points instead, by negating distances.
    """

    def __init__(
        self, points: np.ndarray, group_ids: np.ndarray, k: int, farthest: bool
    ) -> None:
        self._k = k
        self._farthest = farthest
        self._levels = []
        order = np.argsort(group_ids, kind="stable")
        leaf_size = max(6, 2 * k)
        starts = np.flatnonzero(np.diff(group_ids[order], prepend=-1))
        while True:
            sorted_points, sizes = points.take(order, 1), np.diff(
                starts, append=len(order)
            )
            low, high = (
                op.reduceat(sorted_points, starts, 1) for op in (np.minimum, np.maximum)
            )
            is_split = sizes > leaf_size
            first_child = np.arange(len(starts)) + is_split.cumsum() - is_split
            self._levels.append(((low, high), is_split, first_child))
            if not is_split.any():
                break
            node = np.repeat(np.arange(len(starts)), sizes)
            split_coords = sorted_points[
                (high - low).argmax(0)[node], np.arange(len(order))
            ]
            order = order[np.lexsort((split_coords, node))]
            starts = np.sort(np.r_[starts, (starts + sizes // 2)[is_split]])
        slots = np.arange(leaf_size)
        self._members = order.take(starts[:, None] + slots, mode="clip")
        self._leaves = np.where(
            slots < sizes[:, None], points[:, self._members], np.nan
        )

    def shortlist(
        self, queries: np.ndarray, group_ids: np.ndarray, margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each query's top ``k`` points, plus any within ``margin`` of the ``k``-th distance.

        Returns the offsets delimiting each query's candidates, and the flattened point indices.
        """
        node = group_ids
        for (_, is_split, first_child), (boxes, *_) in pairwise(self._levels):
            left = first_child[node]
            right = first_child[node] + is_split[node]
            go_right = self._at_best(queries, boxes, right) < self._at_best(
                queries, boxes, left
            )
            node = np.where(go_right, right, left)
        kth_dist = np.sort(self._to_members(queries, node))[:, self._k - 1]
        bound = np.where(np.isnan(kth_dist), np.inf, kth_dist + margin)

        query, node = np.arange(len(group_ids)), group_ids
        for (_, is_split, first_child), (boxes, *_) in pairwise(self._levels):
            has_right = is_split[node]
            left = first_child[node]
            query = np.r_[query, query[has_right]]
            node = np.r_[left, left[has_right] + 1]
            within_bound = (
                self._at_best(queries.take(query, 1), boxes, node) <= bound[query]
            )
            query = query[within_bound]
            node = node[within_bound]

        distances = self._to_members(queries.take(query, 1), node)
        pair, slot = np.nonzero(distances <= bound[query, None])
        query = query[pair]
        point = self._members[node[pair], slot]
        dist = distances[pair, slot]
        order = np.lexsort((dist, query))
        query = query[order]
        point = point[order]
        dist = dist[order]
        query_range = np.arange(len(group_ids) + 1)
        offsets = query.searchsorted(query_range)
        kth_idx = np.minimum(offsets[:-1] + self._k, offsets[1:]) - 1
        is_candidate = dist <= dist[kth_idx][query] + margin
        return query[is_candidate].searchsorted(query_range), point[is_candidate]

    def _at_best(
        self, queries: np.ndarray, boxes: tuple, node: np.ndarray
    ) -> np.ndarray:
        low_gap = boxes[0].take(node, 1) - queries
        high_gap = queries - boxes[1].take(node, 1)
        if self._farthest:
            return self._length(np.minimum(low_gap, high_gap))
        return self._length(np.maximum(np.maximum(low_gap, high_gap), 0))

    def _to_members(self, queries: np.ndarray, leaf: np.ndarray) -> np.ndarray:
        """Return one row of point distances per (query, leaf) pair, with NaN for unused slots."""
        return self._length(self._leaves.take(leaf, 1) - queries[:, :, None])

    def _length(self, vectors: np.ndarray) -> np.ndarray:
        norm = np.sqrt(np.einsum("a...,a...->...", vectors, vectors))
        return -norm if self._farthest else norm
