"""A quality classifier: a linear SVM over Naive Bayes features (Wang and Manning, 2012)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from doorgrid.llm.arrays import GOLDEN_GAMMA, balanced_slices, is_run_start, mix64
from doorgrid.llm.frames import annotate
from doorgrid.llm.svm import (
    SampleLimits,
    fit_linear_svm,
    labelled_sample,
    margins_to_scores,
)
from doorgrid.llm.words import Words

# Word n-grams hash to the lower half of the feature space, and shape n-grams to the upper half.
_HALF_BITS = 19
FEATURES = 2 << _HALF_BITS

_CHUNK_BYTES = 1 << 20

# Lowercase (and non-ASCII), uppercase and digit bytes form three classes; others map to themselves.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = ord("a")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class QualityClassifier:
    """A linear SVM trained on binary n-gram features scaled by log-count ``ratios``.

    Features are word unigrams and bigrams, plus n-grams of one to three word *shapes*. Shapes let
    the model detect all-caps text, navigation menus and repetition in out-of-vocabulary words.
    """

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_limits: SampleLimits = SampleLimits(),
        cost: float = 1.0,
        smoothing: float = 1.0,
    ) -> QualityClassifier:
        """Train on ``labels`` (``doc_id``, ``label``), using a sample capped by ``sample_limits``.

        Null, conflicting and unmatched labels are ignored, and duplicate rows count once. With only
        one class, every score is biased toward that class; with no labels, every score is 0.5.
        """
        texts, is_positive = labelled_sample(docs, labels, sample_limits)
        text_features = list(_features_by_text(texts))
        counts = np.full((2, FEATURES), smoothing)
        for features, label in zip(text_features, is_positive):
            counts[int(label), features] += 1
        likelihoods = counts / counts.sum(axis=1, keepdims=True)
        ratios = np.log(likelihoods[1] / likelihoods[0]).astype(np.float32)
        examples = [
            (indices, _scale_features(ratios, np.zeros_like(indices), indices))
            for indices in text_features
        ]
        weights, bias = fit_linear_svm(examples, is_positive, FEATURES, cost)
        return cls(ratios, weights.astype(np.float32), bias)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 for each full text, in a single pass with no shuffle.

        A null or empty text has no features and is scored on the bias alone. Identical texts get
        the same score regardless of id, and empty input gives empty output. Other columns are
        preserved, including nulls, but an existing ``score`` is overwritten.
        """
        scorer = partial(_score_texts, self.ratios, self.weights, self.bias)
        return annotate(docs, "score double", lambda: scorer, chunk_bytes=_CHUNK_BYTES)


def _score_texts(
    ratios: np.ndarray, weights: np.ndarray, bias: float, texts: list[bytes]
) -> Sequence:
    text_indices, features = _extract_indicators(texts)
    contributions = _scale_features(ratios, text_indices, features) * weights[features]
    return [
        margins_to_scores(np.bincount(text_indices, contributions, len(texts)) + bias)
    ]


def _hash_word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Hash the shape of each word.

    A shape encodes the character classes of the first, second and last bytes, whether the word is
    short, and whether it repeats the previous word.
    """
    raw_bytes = np.frombuffer(words.data, np.uint8)
    shapes = (words.ends - words.starts < 4) + 2 * is_run_start(hashes, words.text_of)
    shapes = shapes.astype(np.uint64)
    for offsets in (
        words.starts,
        np.minimum(words.starts + 1, words.ends - 1),
        words.ends - 1,
    ):
        shapes = shapes << 8 | _BYTE_CLASSES[raw_bytes[offsets]]
    return shapes * GOLDEN_GAMMA


def _extract_indicators(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs as two parallel arrays."""
    words, pairs = Words(texts), []
    hashes = words.hashes()
    for feature_group, (tokens, max_n) in enumerate(
        [(hashes, 2), (mix64(_hash_word_shapes(words, hashes)), 3)]
    ):
        key_prefixes = (2 * words.text_of + feature_group) << _HALF_BITS
        for n in range(1, max_n + 1):
            starts, ngram_hashes = words.windows(tokens, n)
            pairs.append(
                key_prefixes[starts]
                | (ngram_hashes >> (64 - _HALF_BITS)).view(np.int64)
            )
    sorted_pairs = np.sort(np.concatenate(pairs))
    distinct_pairs = sorted_pairs[is_run_start(sorted_pairs)]
    return distinct_pairs >> (_HALF_BITS + 1), distinct_pairs & (FEATURES - 1)


def _features_by_text(texts: Sequence[bytes]) -> Iterator[np.ndarray]:
    for chunk in balanced_slices(np.array([len(text) for text in texts]), _CHUNK_BYTES):
        text_indices, features = _extract_indicators(texts[chunk])
        yield from np.split(
            features, np.searchsorted(text_indices, range(1, len(texts[chunk])))
        )


def _scale_features(
    ratios: np.ndarray, text_indices: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Scale by ``ratios``, then L2-normalize each text's word and shape features separately."""
    values = ratios[features]
    group_ids = 2 * text_indices + (features >> _HALF_BITS)
    return values / np.sqrt(np.bincount(group_ids, values * values) + 1e-12)[group_ids]
