"""Tests for the shuffle volume of near-duplicate detection with auto-broadcast joins disabled.

All texts are synthetic.
"""

import random
import uuid
from collections import Counter

import pytest

from doorgrid.llm import near_duplicates, sparse_joins
from doorgrid.llm.frames import corpus_bytes, text_bytes
from doorgrid.llm.near_duplicates import NearDuplicateRules, group_near_duplicates
from doorgrid.llm.sparse_joins import sparse_anti_join, sparse_join
from tests.llm.support import corpus, prose, shingle_counts
from tests.support import assert_same_rows, create_dataframe, rows


def rows_and_shuffled_bytes(spark, job):
    """Return a job's rows and the shuffle bytes written while building and collecting its DataFrame."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result_rows = rows(job())
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        s
        for j in tracker.getJobIdsForGroup(job_group)
        for s in tracker.getJobInfo(j).stageIds
    }
    tracked_stages = [stage for stage in stage_ids if tracker.getStageInfo(stage)]
    assert tracked_stages
    return result_rows, sum(
        status_store.lastStageAttempt(stage).shuffleWriteBytes()
        for stage in tracked_stages
    )


def test_texts_without_near_duplicates_are_not_shuffled(cluster_like):
    rng = random.Random(11)
    texts = [prose(rng, 1500) for _ in range(400)]
    texts += [texts[0], texts[1][:-5], texts[2][5:]]
    docs = corpus(cluster_like, enumerate(map(" ".join, texts)))
    actual, shuffle_bytes = rows_and_shuffled_bytes(
        cluster_like, lambda: group_near_duplicates(docs).drop("text")
    )
    assert_same_rows(actual, [{"doc_id": n, "class_id": n % 400} for n in range(403)])
    assert shuffle_bytes < 0.2 * corpus_bytes(docs)


def test_shared_weights_give_tight_upper_bound_with_small_shuffle(
    cluster_like, monkeypatch
):
    rng = random.Random(12)
    shared_prefix = prose(rng, 100)
    texts = [
        " ".join(shared_prefix + prose(rng, rng.randint(300, 900))) for _ in range(200)
    ]
    docs = corpus(cluster_like, enumerate(texts)).withColumn("text", text_bytes())
    monkeypatch.setattr(near_duplicates, "_COUNTED_BYTES", 100_000)
    actual, shuffle_bytes = rows_and_shuffled_bytes(
        cluster_like,
        lambda: near_duplicates._shared_weights(docs, NearDuplicateRules(threshold=0)),
    )

    doc_shingles = [shingle_counts(text, 5) for text in texts]
    doc_freq = Counter(shingle for shingles in doc_shingles for shingle in shingles)
    assert sorted(row["doc_id"] for row in actual) == list(range(len(texts)))
    for row in actual:
        shingles = doc_shingles[row["doc_id"]]
        exact = (
            sum(count for shingle, count in shingles.items() if doc_freq[shingle] > 1)
            / shingles.total()
        )
        assert exact - 1e-12 <= row["shared"] < exact + 1e-3
    assert shuffle_bytes < 14 * len(doc_freq)


@pytest.mark.parametrize("filter_words", [1, 20, sparse_joins.FILTER_WORDS])
def test_sparse_joins_match_regular_joins_at_any_filter_saturation(
    cluster_like, monkeypatch, filter_words
):
    monkeypatch.setattr(sparse_joins, "FILTER_WORDS", filter_words)
    keys = [
        (None, "a"),
        (1, None),
        (-(2**63), ""),
        *((n // 2, "ab"[n % 2]) for n in range(2000)),
    ]
    sampled_keys = keys[:3] + keys[::9]
    large_df = create_dataframe(cluster_like, "id long, kind string", keys + keys[:50])
    small_df = create_dataframe(
        cluster_like, "id long, kind string", sampled_keys * 2
    ).selectExpr("*", "7 AS extra")
    for right_df in small_df, small_df.limit(0):
        for join, how in (sparse_join, "inner"), (sparse_anti_join, "left_anti"):
            expected = rows(large_df.join(right_df, ["id", "kind"], how))
            assert_same_rows(rows(join(large_df, right_df, "id", "kind")), expected)


@pytest.mark.parametrize(
    ("join", "count"), [(sparse_join, 200), (sparse_anti_join, 19_800)]
)
def test_sparse_joins_avoid_shuffling_most_unmatched_rows(cluster_like, join, count):
    large_df = cluster_like.range(20_000).selectExpr(
        "id", "sha2(string(id), 512) AS text"
    )
    small_df = cluster_like.range(0, 20_000, 100)
    actual, shuffle_bytes = rows_and_shuffled_bytes(
        cluster_like, lambda: join(large_df, small_df, "id")
    )
    assert len(actual) == count
    assert shuffle_bytes < 0.05 * corpus_bytes(large_df)


def test_sparse_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        sparse_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), "id")
