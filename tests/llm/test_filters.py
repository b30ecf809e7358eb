"""Test the quality and toxicity classifiers and the quality rules on synthetic junk and insults."""

import random

import numpy as np
import pytest

from doorgrid.llm import string_kernel
from doorgrid.llm.quality_classifier import QualityClassifier
from doorgrid.llm.quality_rules import QualityRules, apply_quality_rules, select_trusted
from doorgrid.llm.string_kernel import LandmarkKernel
from doorgrid.llm.svm import SampleLimits, fit_linear_svm, labelled_sample
from doorgrid.llm.toxicity import ToxicityClassifier
from tests.llm.support import (
    compute_base_metrics,
    corpus,
    insulting,
    make_edge_case_records,
    prose,
)
from tests.support import create_dataframe, group_records, rows

JUNK_GENERATORS = (
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:12] for _ in range(6)),
)


def labels(spark, records):
    return create_dataframe(spark, "doc_id long, label int", records)


def score_texts(spark, model, texts):
    scored_df = model.score(corpus(spark, enumerate(texts)))
    return [
        row["score"] for row in sorted(rows(scored_df), key=lambda row: row["doc_id"])
    ]


def test_dual_coordinate_descent_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(0)
    points = np.c_[rng.normal(size=(200, 3)), np.ones(200)]
    signs = np.sign(points @ [2, -1, 0, 0.5] + rng.normal(size=200))
    examples = [(slice(None), point[:3]) for point in points]
    fitted_weights = np.append(
        *fit_linear_svm(examples, signs > 0, 3, cost=0.5, tolerance=1e-6)
    )

    def objective(weights):
        return (
            weights @ weights / 2
            + 0.5 * np.maximum(1 - signs * (points @ weights), 0).sum()
        )

    perturbed_weights = fitted_weights + rng.normal(scale=0.02, size=(500, 4))
    assert objective(fitted_weights) <= min(map(objective, perturbed_weights))


def test_sample_respects_limits_and_ignores_invalid_labels(spark):
    docs = corpus(
        spark, [(n, f"text {n:05d}") for n in range(100)] * 2 + [(None, "no id")]
    )
    invalid_labels = [(0, None), (1, 0), (1, 1), (2, 7), (None, 1), (500, 1)]
    labels_df = labels(
        spark, invalid_labels + [(3, 1), (3, 1)] + [(n, 0) for n in range(4, 100)]
    )
    for limits, num_negatives in (
        (SampleLimits(rows=20), 20),
        (SampleLimits(text_bytes=75), 7),
    ):
        texts, is_positive = labelled_sample(docs, labels_df, limits)
        assert (texts[0], is_positive.tolist()) == (
            b"text 00003",
            [True] + [False] * num_negatives,
        )


def test_quality_classifier_generalizes_to_unseen_documents(spark):
    rng = random.Random(5)
    is_good = [i % 4 > 0 for i in range(500)]
    texts = [
        (" ".join if g else rng.choice(JUNK_GENERATORS))(
            prose(rng, rng.randint(20, 200))
        )
        for g in is_good
    ]
    labels_df = labels(spark, enumerate(map(int, is_good[:250])))
    model = QualityClassifier.fit(corpus(spark, enumerate(texts)), labels_df)
    assert [
        score >= 0.5 for score in score_texts(spark, model, texts[250:])
    ] == is_good[250:]


def test_kernel_sums_over_shared_gapped_subsequences():
    def extract_subsequences(word):
        padded = f"^{word}$"
        return [
            (padded[i] + padded[j] + padded[k], string_kernel.DECAY ** (k - i - 2))
            for i in range(len(padded))
            for k in range(i + 2, min(i + 3 + string_kernel.MAX_SKIPPED, len(padded)))
            for j in range(i + 1, k)
        ]

    def raw_kernel(left, right):
        return sum(
            a * b
            for s, a in extract_subsequences(left)
            for t, b in extract_subsequences(right)
            if s == t
        )

    landmarks = ["nitwit", "banana", "a", "twit"]
    words = ["nixtwit", "ananas", "a", "über", "nitwit"]
    cosines = [
        [
            raw_kernel(w, m) / (raw_kernel(w, w) * raw_kernel(m, m)) ** 0.5
            for m in landmarks
        ]
        for w in words
    ]
    kernel = LandmarkKernel(landmarks)
    assert kernel.values(words) == pytest.approx(
        np.array(cosines) ** string_kernel.DEGREE
    )
    word_features, landmark_features = (
        kernel.values(terms) @ kernel.whitening for terms in (words, landmarks)
    )
    assert word_features @ landmark_features.T == pytest.approx(kernel.values(words))


@pytest.mark.parametrize("words_per_text", [6, 150])
def test_toxicity_classifier_detects_obfuscated_insults_in_long_texts(
    spark, words_per_text
):
    rng = random.Random(6)
    is_toxic = [i % 5 == 0 for i in range(400)]
    texts = [
        " ".join((insulting if t else prose)(rng, words_per_text)) for t in is_toxic
    ]
    labels_df = labels(spark, enumerate(map(int, is_toxic[:300])))
    model = ToxicityClassifier.fit(corpus(spark, enumerate(texts)), labels_df)
    assert [
        score >= 0.5 for score in score_texts(spark, model, texts[300:])
    ] == is_toxic[300:]

    long_text = " ".join(prose(rng, 30_000))
    obfuscated = [
        "NITWIT!",
        "n.i.t.w.i.t",
        "n i t w i t",
        "blocxkhead",
        "scouundrel",
        "dim-witted",
    ]
    clean_score, *toxic_scores = score_texts(
        spark, model, [long_text, *(f"{long_text} {word} bade" for word in obfuscated)]
    )
    assert clean_score < 0.5 <= min(toxic_scores)


@pytest.mark.parametrize("kind", [QualityClassifier, ToxicityClassifier])
@pytest.mark.parametrize(
    "known", [[], [(3, 1)], [(3, 0)], [(0, 1), (1, 0)], [(21, 1), (22, 0)]]
)
def test_classifiers_score_edge_cases_with_few_or_no_labels(spark, kind, known):
    docs = corpus(spark, make_edge_case_records())
    scored = rows(kind.fit(docs, labels(spark, known)).score(docs))
    assert len(scored) == len(make_edge_case_records()) and all(
        0 <= row["score"] <= 1 for row in scored
    )
    assert len(group_records(scored, "text", "score")) == len(
        group_records(scored, "text")
    )
    if kind is ToxicityClassifier:
        assert {row["score"] for row in scored if not row["text"]} == {0}
    elif not known:
        assert {row["score"] for row in scored} == {0.5}


def test_base_metrics_match_reference_without_udfs_shuffles_or_joins(spark):
    rng = random.Random(7)
    fragments = ["a ", "b ", "é#", "\n", "\n", " ", "\r\n", "<|>", "a b c\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    docs = corpus(spark, [*make_edge_case_records(), *enumerate(texts, 100)])
    result_df = apply_quality_rules(docs, docs.limit(0))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Exchange", "Join"))
    actual = rows(result_df)
    assert len(actual) == len(texts) + len(make_edge_case_records())
    for row in actual:
        expected = compute_base_metrics(row["text"])
        assert {name: row[name] for name in expected} == expected
        assert (row["log_ratio"], row["kept"]) == (0, not row["base_failed"])


def test_rejects_text_dissimilar_to_trusted_corpus(spark):
    rng = random.Random(8)
    is_good = [i % 4 > 0 for i in range(400)]
    texts = [
        (" ".join if g else rng.choice(JUNK_GENERATORS[:2]))(prose(rng, 300))
        for g in is_good
    ]
    docs = corpus(spark, enumerate(texts))
    trusted_ids_df = create_dataframe(
        spark, "doc_id long", [(n,) for n in range(200) if is_good[n]] + [(None,), (1,)]
    )
    result_df = apply_quality_rules(docs, select_trusted(docs, trusted_ids_df)).orderBy(
        "doc_id"
    )
    assert [row["kept"] for row in rows(result_df)] == is_good


def test_log_ratio_matches_hand_computed_values(spark):
    docs = corpus(spark, [(1, "a b"), (2, "c b")])
    rules = QualityRules(min_words=1, smoothing=1, min_log_ratio=0)
    first, second = rows(
        apply_quality_rules(docs, docs.limit(1), rules).orderBy("doc_id")
    )
    # Half of each text's n-grams are unique to it; the rest are equally frequent in both texts.
    assert (
        first["log_ratio"] == pytest.approx(np.log(2 / 1.5) / 2, abs=1e-6)
        and first["kept"]
    )
    assert second["log_ratio"] == pytest.approx(np.log(1 / 1.5) / 2, abs=1e-6)
    assert not second["kept"]
    assert all(row["kept"] for row in rows(apply_quality_rules(docs, docs, rules)))
