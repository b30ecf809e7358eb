"""Exact nearest-neighbor joins for jobs in which a large fraction of the rows are queries.

:class:`~doorgrid.PointIndex` shuffles a query once for every node it visits. Here each query is
shuffled only once, to a bucket that also receives its group's candidates. Groups with many queries
are salted across buckets. Groups with too many candidates for one bucket fall back to
:class:`~doorgrid.PointIndex`, so skew does not increase the number of rows a task holds.

Each bucket only produces shortlists. Spark does the final ranking by great-circle distance.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from doorgrid.functions import boxes
from doorgrid.functions.boxes import BoxTree
from doorgrid.functions.sphere import distance_sql, valid_position
from doorgrid.operators.nearest import DISTANCE_EPSILON, PointIndex
from doorgrid.sources.scratch import materialize_with_metrics

# Queries per tree traversal, sized so that their arrays stay in the CPU cache.
QUERIES_PER_BATCH = 4096

# Pickle by value so executors can run the search without the library installed.
cloudpickle.register_pickle_by_value(boxes)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class BulkIndex:
    """Spatial index for large query sets, with the same arguments and results as ``PointIndex``.

    Points and queries are read more than once, so pass materialized DataFrames.
    """

    # Target rows per bucket, and the most candidates a group can have before using PointIndex.
    piece_rows = 200_000
    most_points = 500_000

    def __init__(
        self,
        points: DataFrame,
        within: Sequence[str],
        tie_break: Sequence[str],
        k: int = 1,
    ) -> None:
        if k < 1 or not within:
            raise ValueError("k must be positive, and within must name a column")
        self.within = list(within)
        self.tie_break = list(tie_break)
        self.k = k
        self._payload = [c for c in points.columns if c not in (*within, "lat", "lon")]
        self._points = self._located(points)

    def nearest(
        self,
        queries: DataFrame,
        key: Sequence[str],
        max_distance_m: float | None = None,
        itself: tuple[str, str] | None = None,
    ) -> DataFrame:
        """Join each query to its ``k`` nearest candidates, with ``distance_m`` and ``rank``.

        ``itself`` is a (candidate column, query column) pair whose equality identifies a query's
        single self-match. That match is excluded, leaving ``k - 1`` neighbors.
        """
        self_match = " = ".join(itself) if itself else None
        shortlists, fallbacks = self._shortlists(queries, farthest=False)
        candidates = (
            f"filter(_listed, point -> NOT (point.{self_match}))"
            if self_match
            else "_listed"
        )
        matches = self._ranked(shortlists, candidates, "+", self.k - bool(self_match))
        if max_distance_m is not None:
            matches = matches.filter(F.col("distance_m") <= max_distance_m)
        for index, hot_queries in fallbacks:
            matches = matches.unionByName(
                index.nearest(hot_queries, key, max_distance_m, itself=self_match)
            )
        return matches

    def farthest(self, queries: DataFrame, key: Sequence[str]) -> DataFrame:
        """Join each query to its single farthest candidate."""
        shortlists, fallbacks = self._shortlists(queries, farthest=True)
        matches = self._ranked(shortlists, "_listed", "-", 1).drop("rank")
        for index, hot_queries in fallbacks:
            matches = matches.unionByName(index.farthest(hot_queries, key))
        return matches

    def _located(self, df: DataFrame) -> DataFrame:
        return df.filter(valid_position()).dropna(subset=self.within)

    def _shortlists(
        self, queries: DataFrame, farthest: bool
    ) -> tuple[DataFrame, list[tuple[PointIndex, DataFrame]]]:
        """Return queries with ``_listed`` candidates, and (index, queries) hot-key fallbacks."""
        points, queries, fallbacks = self._points, self._located(queries), []
        combined = points.selectExpr(*self.within, "false AS _asks").union(
            queries.selectExpr(*self.within, "true")
        )
        groups, metrics = materialize_with_metrics(
            combined.groupBy(*self.within).agg(
                F.expr("count(*) AS _rows"),
                F.expr(f"count_if(NOT _asks) > {self.most_points} AS _crowded"),
                F.expr(f"count_if(_asks) DIV {self.piece_rows} + 1 AS _shares"),
            ),
            size="coalesce(sum(_rows), 0)",
            crowded="bool_or(_crowded)",
            shared="bool_or(_shares > 1)",
        )
        if metrics.crowded:
            hot_keys = F.broadcast(groups.filter("_crowded").select(*self.within))
            hot_points, hot_queries = (
                df.join(hot_keys, self.within, "left_semi") for df in (points, queries)
            )
            fallbacks.append(
                (
                    PointIndex(hot_points, self.within, self.tie_break, self.k),
                    hot_queries,
                )
            )
            points, queries = (
                df.join(hot_keys, self.within, "left_anti").select(*df.columns)
                for df in (points, queries)
            )

        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        num_buckets = max(metrics.size // self.piece_rows + 1, 2 * parallelism)
        salt_counts = F.broadcast(
            groups.filter("_shares > 1").select(*self.within, "_shares")
        )

        def group_by_bucket(df: DataFrame, salt: Column) -> GroupedData:
            # Alias the columns to avoid ambiguous references when both sides share a source.
            columns = [F.col(name).alias(name) for name in df.columns]
            bucket = F.pmod(F.xxhash64(*self.within), F.lit(num_buckets))
            if metrics.shared:
                # A group's salts map to consecutive buckets, so no bucket gets a candidate twice.
                df = df.join(salt_counts, self.within, "left").fillna({"_shares": 1})
                df = df.withColumn("_share", salt)
                bucket = (bucket + F.col("_share")) % num_buckets
            return df.select(*columns, bucket.alias("_piece")).groupBy("_piece")

        hot_queries = group_by_bucket(
            queries, F.pmod(F.xxhash64(*queries.columns), "_shares")
        )
        hot_points = group_by_bucket(
            points, F.expr("explode(sequence(0, _shares - 1))")
        )
        point_schema = points.select(*self._payload, "lat", "lon").schema
        schema = (
            StructType(list(queries.schema))
            .add("_listed", ArrayType(point_schema))
            .toNullable()
        )
        k = 1 if farthest else self.k
        search = _make_partition_search(
            self.within, self.tie_break, point_schema.names, k, farthest
        )
        return hot_queries.cogroup(hot_points).applyInArrow(search, schema), fallbacks

    def _ranked(
        self, shortlists: DataFrame, candidates: str, sign: str, k: int
    ) -> DataFrame:
        """Rank each shortlist by distance and explode its top ``k`` candidates into rows."""
        distance = distance_sql("lat", "lon", "point.lat", "point.lon")
        sort_keys = [
            f"{sign}({distance}) AS _metres",
            *(f"point.{c}" for c in self.tie_break),
        ]
        scored = f"transform({candidates}, point -> struct({', '.join(sort_keys)}, point AS _point))"
        columns = shortlists.columns[:-1]
        return shortlists.selectExpr(
            *columns,
            f"posexplode(slice(sort_array({scored}), 1, {k})) AS (_place, _found)",
        ).selectExpr(
            *columns,
            *(f"_found._point.{c} AS {c}" for c in self._payload),
            "abs(_found._metres) AS distance_m",
            "_place + 1L AS rank",
        )


def _make_partition_search(
    within: list[str],
    tie_break: list[str],
    point_cols: list[str],
    k: int,
    farthest: bool,
) -> Callable:
    """Build the function that adds shortlisted points' ``point_cols`` to a bucket's queries."""

    def search(queries: pa.Table, points: pa.Table) -> pa.Table:
        queries = queries.drop_columns("_piece")
        if not (len(queries) and len(points)):
            empty_shortlists = pa.array(
                [], pa.list_(pa.struct(points.select(point_cols).schema))
            )
            return queries[:0].append_column("_listed", empty_shortlists)
        point_groups, query_groups = _encode_groups(
            points.select(within), queries.select(within)
        )
        queries = queries.filter(query_groups >= 0)
        query_groups = query_groups[query_groups >= 0]
        candidate_indices = _first_k_per_position(points, point_groups, tie_break, k)
        points = points.take(candidate_indices)
        query_vectors = _unit_vectors(queries)
        tree = BoxTree(
            _unit_vectors(points), point_groups[candidate_indices], k, farthest
        )
        candidates = points.select(point_cols).to_struct_array().combine_chunks()
        shortlists = []
        for start in range(0, len(query_groups), QUERIES_PER_BATCH):
            batch = slice(start, start + QUERIES_PER_BATCH)
            offsets, indices = tree.shortlist(
                query_vectors[:, batch], query_groups[batch], float(DISTANCE_EPSILON)
            )
            shortlists.append(
                pa.ListArray.from_arrays(offsets, candidates.take(indices))
            )
        return queries.append_column(
            "_listed", pa.chunked_array(shortlists, pa.list_(candidates.type))
        )

    return search


def _encode_groups(
    points: pa.Table, queries: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Encode group keys as integers. Queries whose group has no points get -1."""
    codes = np.zeros(len(points) + len(queries), np.int64)
    for point_col, query_col in zip(points.columns, queries.columns):
        encoded = pa.concat_arrays(
            [*point_col.chunks, *query_col.cast(point_col.type).chunks]
        ).dictionary_encode()
        composite_codes = pa.array(
            codes * len(encoded.dictionary) + encoded.indices.to_numpy()
        )
        codes = composite_codes.dictionary_encode().indices.to_numpy().astype(np.int64)
    point_groups, query_groups = np.split(codes, [len(points)])
    return point_groups, np.where(query_groups <= point_groups.max(), query_groups, -1)


def _first_k_per_position(
    points: pa.Table, group_ids: np.ndarray, tie_break: list[str], k: int
) -> np.ndarray:
    """Return indices of the first ``k`` points per group and position; the rest can never match."""
    sort_keys = [
        (column, "ascending") for column in ("_group", "lat", "lon", *tie_break)
    ]
    with_groups = points.append_column("_group", pa.array(group_ids))
    order = pc.sort_indices(
        with_groups, sort_keys, null_placement="at_start"
    ).to_numpy()
    positions = np.c_[group_ids, points["lat"].to_numpy(), points["lon"].to_numpy()][
        order
    ]
    return np.r_[order[:k], order[k:][(positions[k:] != positions[:-k]).any(axis=1)]]


def _unit_vectors(table: pa.Table) -> np.ndarray:
    lat, lon = (
        np.radians(table[column].to_numpy().astype(float)) for column in ("lat", "lon")
    )
    return np.array([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
