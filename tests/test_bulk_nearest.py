"""Tests that the bulk search matches brute force regardless of how groups are partitioned."""

import pytest

from doorgrid.operators.bulk_nearest import BulkIndex
from tests.support import assert_same_rows, create_dataframe, rows
from tests.test_spatial_joins import (
    QUERY_POINTS,
    CANDIDATE_POINTS,
    CANDIDATE_SCHEMA,
    QUERY_SCHEMA,
    rank_all_pairs,
)


class SmallPartitionConfig(BulkIndex):
    """Index that splits the skewed geo's queries across several partitions."""

    piece_rows = 25


class CandidateOverflowConfig(SmallPartitionConfig):
    """Index whose per-partition candidate limit is exceeded by the skewed geo."""

    most_points = 1000


@pytest.mark.parametrize(
    "kind, k",
    [(BulkIndex, 1), (SmallPartitionConfig, 40), (CandidateOverflowConfig, 3)],
)
def test_nearest_equals_brute_force(cluster_like, kind, k):
    index = kind(
        create_dataframe(cluster_like, CANDIDATE_SCHEMA, CANDIDATE_POINTS),
        ["geo"],
        ["point"],
        k,
    )
    nearest_df = index.nearest(
        create_dataframe(cluster_like, QUERY_SCHEMA, QUERY_POINTS), ["query"]
    )
    expected = [pair for pair in rank_all_pairs() if pair["rank"] <= k]
    assert_same_rows(
        rows(nearest_df.select("query", "point", "distance_m", "rank")), expected
    )


def test_nearest_excludes_self_matches_and_candidates_beyond_max_distance(spark):
    index = BulkIndex(
        create_dataframe(spark, CANDIDATE_SCHEMA, CANDIDATE_POINTS),
        ["geo"],
        ["point"],
        3,
    )
    nearest_df = index.nearest(
        create_dataframe(spark, QUERY_SCHEMA, QUERY_POINTS),
        ["query"],
        300,
        ("point", "query"),
    )
    eligible_pairs = rank_all_pairs(
        lambda q, p, distance: p["point"] != q["query"] and distance <= 300
    )
    expected = [pair for pair in eligible_pairs if pair["rank"] <= 2]
    assert_same_rows(
        rows(nearest_df.select("query", "point", "distance_m", "rank")), expected
    )


@pytest.mark.parametrize("kind", [BulkIndex, CandidateOverflowConfig])
def test_farthest_equals_brute_force(spark, kind):
    index = kind(
        create_dataframe(spark, CANDIDATE_SCHEMA, CANDIDATE_POINTS),
        ["geo"],
        ["point"],
        2,
    )
    actual = rows(
        index.farthest(create_dataframe(spark, QUERY_SCHEMA, QUERY_POINTS), ["query"])
    )
    expected = {pair["query"]: pair["distance_m"] for pair in rank_all_pairs()}
    assert len(actual) == len(expected)
    assert {row["query"]: row["distance_m"] for row in actual} == pytest.approx(
        expected
    )
