"""A toxicity classifier: a string-kernel SVM over sentences, with Nyström landmarks.

The kernel between two sentences is the sum of the subsequence kernel over their word pairs. A
sentence's margin is therefore a sum of per-word contributions, which each task computes only once
per distinct word.

A text is scored by its most toxic sentence. A small fraction of borderline sentences is tolerated
only if the labels show that clean texts contain them too. Highly toxic sentences always count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from doorgrid.llm.arrays import (
    GOLDEN_GAMMA,
    MemoizedArrayFunction,
    sizes_to_offsets,
    is_run_start,
    concat_ranges,
)
from doorgrid.llm.frames import Worker, annotate
from doorgrid.llm.string_kernel import LandmarkKernel
from doorgrid.llm.svm import (
    SampleLimits,
    fit_linear_svm,
    labelled_sample,
    margins_to_scores,
)
from doorgrid.llm.words import Words

# Longer sentences are scored in chunks so that surrounding words cannot dilute an insult.
SENTENCE_WORDS = 12

# Character n-grams of this length act as stems, so inflected forms share their evidence.
_STEM_LENGTH = 5
# Probability that an insult occurs in a clean text, relative to that of a neutral word.
_BENIGN_USAGE_THRESHOLD = 0.1
_CANDIDATES_PER_TEXT = 3
# Maximum number of sentences per class added to the training set in each iteration.
_SENTENCES_PER_STEP = 1000
# Smaller kernel values are ignored during hard example mining.
_NEGLIGIBLE_THRESHOLD = 0.002
# Candidate fractions of a text's sentences to tolerate, and the margin above which none is.
_ALLOWANCES = (0.0, 0.005, 0.01, 0.02, 0.03, 0.05)
_HIGH_TOXICITY_THRESHOLD = 2.5


class _Sentences:
    """Tokens and sentence boundaries for a batch of texts.

    Runs of single letters are merged into one token, and consecutive duplicate tokens are dropped.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        words = Words(texts)
        raw = np.frombuffer(words.data, np.uint8)
        sizes = words.ends - words.starts
        ends_sentence = (raw[words.ends] == ord("\n")) | np.isin(
            raw[words.ends - 1], list(b".!?")
        )
        starts_sentence = np.roll(ends_sentence, 1) | is_run_start(words.text_of)
        is_single_char = (sizes <= 2) & (raw[words.starts + 1] < ord("0"))
        starts_token = starts_sentence | ~(is_single_char & np.roll(is_single_char, 1))
        tokens = words.strings(starts_token)
        is_first_token = starts_sentence[starts_token]
        keep_mask = is_first_token.copy()
        keep_mask[1:] |= np.asarray(pc.not_equal(tokens[1:], tokens[:-1]))
        lengths = np.diff(np.flatnonzero(np.append(is_first_token[keep_mask], True)))
        starts = np.flatnonzero(concat_ranges(0, lengths) % SENTENCE_WORDS == 0)

        self._n_texts = len(texts)
        self.tokens = tokens.filter(keep_mask)
        self.text_of_token = words.text_of[starts_token][keep_mask]
        self.bounds = np.append(starts, len(self.tokens))
        self.text_of = self.text_of_token[starts]

    def sums(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token values within each sentence."""
        return np.add.reduceat(token_values, self.bounds[:-1])

    def text_margins(self, margins: np.ndarray, allowance: float) -> np.ndarray:
        """Return each text's highest sentence margin after applying the allowance."""
        counts = np.bincount(self.text_of, minlength=self._n_texts)
        offsets = sizes_to_offsets(counts)[:-1]
        has_sentences = counts > 0
        margins_desc = np.append(margins[np.lexsort((-margins, self.text_of))], 0)
        trimmed_max = margins_desc[offsets + (allowance * counts).astype(int)]
        return np.where(
            has_sentences,
            np.maximum(trimmed_max, margins_desc[offsets] - _HIGH_TOXICITY_THRESHOLD),
            -np.inf,
        )


def _normalize_tokens(tokens: pa.Array) -> pa.Array:
    """Lowercase tokens and remove all punctuation and symbols."""
    lowered = pc.utf8_lower(tokens.cast(pa.large_string()))
    return pc.replace_substring_regex(lowered, r"[^\pL\pM\pN]+", "")


@dataclass(frozen=True)
class ToxicityClassifier:
    """Scores a sentence as ``bias`` plus its words' ``kernel`` values weighted by ``coefficients``.

    ``allowance`` is the fraction of borderline sentences a text may contain without being flagged.
    """

    kernel: LandmarkKernel
    coefficients: np.ndarray
    bias: float
    allowance: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        max_landmarks: int = 512,
        cost: float = 10.0,
    ) -> ToxicityClassifier:
        """Train on ``labels`` (``doc_id``, ``label``), using a sample capped by ``limits``.

        The labelled texts may be single sentences or whole documents. All sentences of a clean text
        are labelled clean. In a toxic text, sentences are labelled toxic if they contain a
        *candidate*, a word that is predictive of the toxic class; the rest are excluded. The
        landmarks are the most frequent candidates and the clean words most similar to them.

        Null, conflicting and unmatched labels are ignored, and duplicate rows count once. If there
        are no candidates, for example when a class is missing, every text is classified as clean.
        """
        sample = _TrainingSample(*labelled_sample(docs, labels, limits))
        candidates, is_confirmed = sample.suspects()
        if not len(candidates):
            return cls(LandmarkKernel([]), np.zeros(0), -1.0)
        insults = sample.vocabulary[candidates[: max_landmarks // 2]]
        kernel = LandmarkKernel(
            [*insults, *sample.look_alikes(insults, max_landmarks - len(insults))]
        )
        obfuscated = _obfuscate_insults(insults[is_confirmed[: len(insults)]])
        model, margins = _fit_sentences(
            kernel, sample, sample.signs(candidates), obfuscated, cost
        )
        return replace(model, allowance=sample.best_allowance(margins))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a document-level ``score`` between 0 and 1, in a single pass without a shuffle.

        Null or empty texts have no sentences and score 0. Identical texts get identical scores
        regardless of id, and empty input gives empty output. Other columns pass through unchanged,
        including nulls, but an existing ``score`` column is replaced.
        """
        make_worker = partial(
            _make_scorer, self.kernel, self.coefficients, self.bias, self.allowance
        )
        return annotate(docs, "score double", make_worker)


def _make_scorer(
    kernel: LandmarkKernel, coefficients: np.ndarray, bias: float, allowance: float
) -> Worker:
    """Build a per-task scoring function that caches each word's contribution to the margin."""

    def compute_contributions(words: pa.Array) -> pa.Array:
        contributions = (
            (values * coefficients).sum(axis=1)
            for values in kernel.slabs(np.asarray(words))
        )
        return pa.array(np.concatenate([np.empty(0), *contributions]))

    score_words = MemoizedArrayFunction(compute_contributions)
    score_tokens = MemoizedArrayFunction(
        lambda tokens: score_words(_normalize_tokens(tokens))
    )

    def score_texts(texts: list[bytes]) -> Sequence:
        sentences = _Sentences(texts)
        margins = sentences.sums(np.asarray(score_tokens(sentences.tokens))) + bias
        return [margins_to_scores(sentences.text_margins(margins, allowance))]

    return score_texts


class _TrainingSample:
    """Labelled texts as sentences of word ids, with per-class document frequencies."""

    def __init__(self, texts: Sequence[bytes], is_toxic: np.ndarray) -> None:
        self.sentences = _Sentences(texts)
        self._toxic = is_toxic
        encoded = MemoizedArrayFunction(_normalize_tokens)(
            self.sentences.tokens
        ).dictionary_encode()
        self.vocabulary = np.asarray(encoded.dictionary)
        self.word_of = np.asarray(encoded.indices)
        pair_keys = np.sort(self.sentences.text_of_token << 32 | self.word_of)
        text_ids, word_ids = np.divmod(pair_keys[is_run_start(pair_keys)], 1 << 32)
        self._toxic_pairs = text_ids[is_toxic[text_ids]], word_ids[is_toxic[text_ids]]
        self._toxic_uses = np.bincount(
            word_ids[is_toxic[text_ids]], minlength=len(self.vocabulary)
        )
        self._clean_uses = np.bincount(
            word_ids[~is_toxic[text_ids]], minlength=len(self.vocabulary)
        )

    def suspects(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of the words that best explain the toxic labels, most frequent first.

        Each toxic text contributes only its top few words, so a text with many near-duplicates
        cannot turn its whole vocabulary into candidates. Also returns a mask of the candidates
        confirmed by their own occurrences rather than only by a shared stem.
        """
        if not (self._toxic_uses.any() and self._clean_uses.any()):
            return np.empty(0, int), np.empty(0, bool)
        # Log-likelihood ratio of each word being an insult versus a neutral word.
        base_rate = self._toxic_uses.sum() / (self._toxic_uses + self._clean_uses).sum()
        word_llr = self._toxic_uses * np.log(
            (1 - _BENIGN_USAGE_THRESHOLD * (1 - base_rate)) / base_rate
        )
        word_llr += self._clean_uses * np.log(_BENIGN_USAGE_THRESHOLD)
        evidence = np.where(
            word_llr > 0, _best_stem_sums(self.vocabulary, word_llr), word_llr
        )
        # Some word reaches log(vocabulary size) by chance; in a small sample, none may exceed it.
        threshold = max(min(np.log(len(self.vocabulary)), evidence.max() / 2), 0)

        text_ids, word_ids = self._toxic_pairs
        pair_idx = np.flatnonzero(evidence[word_ids] > threshold)
        pair_idx = pair_idx[
            np.lexsort((-evidence[word_ids[pair_idx]], text_ids[pair_idx]))
        ]
        ranks = concat_ranges(0, np.bincount(text_ids[pair_idx]))
        candidates = np.unique(word_ids[pair_idx[ranks < _CANDIDATES_PER_TEXT]])
        candidates = candidates[
            np.argsort(-self._toxic_uses[candidates], kind="stable")
        ]
        return candidates, (word_llr[candidates] > threshold) & (
            self._clean_uses[candidates] == 0
        )

    def signs(self, candidates: np.ndarray) -> np.ndarray:
        """Return sentence labels: 1 for toxic, -1 for clean, and 0 for unknown."""
        has_candidate = (
            self.sentences.sums(np.isin(self.word_of, candidates).astype(np.int32)) > 0
        )
        return np.where(self._toxic[self.sentences.text_of], has_candidate, -1)

    def look_alikes(self, insults: np.ndarray, count: int) -> np.ndarray:
        """Return the top ``count`` clean words by frequency-weighted similarity to an insult."""
        clean_ids = np.flatnonzero(self._clean_uses)
        batches = LandmarkKernel(insults).slabs(self.vocabulary[clean_ids])
        similarity = np.concatenate([values.max(axis=1) for values in batches])
        order = np.argsort(
            -similarity * np.log1p(self._clean_uses[clean_ids]), kind="stable"
        )
        return self.vocabulary[clean_ids[order[:count]]]

    def features(self, kernel: LandmarkKernel, sentence_ids: np.ndarray) -> np.ndarray:
        """Compute Nyström features for the given sentences."""
        starts = self.sentences.bounds[sentence_ids]
        ends = self.sentences.bounds[sentence_ids + 1]
        values = kernel.values(
            self.vocabulary[self.word_of[concat_ranges(starts, ends - starts)]]
        )
        return (
            np.add.reduceat(values, sizes_to_offsets(ends - starts)[:-1])
            @ kernel.whitening
        )

    def best_allowance(self, margins: np.ndarray) -> float:
        """Return the smallest allowance whose error rate is within 0.001 of the minimum."""
        predictions = (
            self.sentences.text_margins(margins, allowance) >= 0
            for allowance in _ALLOWANCES
        )
        error_rates = np.array(
            [np.mean(predicted != self._toxic) for predicted in predictions]
        )
        return _ALLOWANCES[np.argmax(error_rates <= error_rates.min() + 0.001)]


def _best_stem_sums(vocabulary: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum word values by stem and return the maximum sum among each word's stems."""
    padded = [f"^{word}$".ljust(_STEM_LENGTH) for word in vocabulary]
    sizes = np.fromiter(map(len, padded), int)
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    counts = sizes - _STEM_LENGTH + 1
    stem_starts = concat_ranges(sizes_to_offsets(sizes)[:-1], counts)
    hashes = np.zeros(len(stem_starts), np.uint64)
    for offset in range(_STEM_LENGTH):
        hashes = hashes * GOLDEN_GAMMA + code_points[offset:][stem_starts]
    stem_ids, _ = pd.factorize(hashes)
    stem_sums = np.bincount(stem_ids, np.repeat(values, counts))
    return np.maximum.reduceat(stem_sums[stem_ids], sizes_to_offsets(counts)[:-1])


def _obfuscate_insults(insults: np.ndarray) -> list[str]:
    """Generate variants of each insult by inserting ``*`` at each interior position below 40."""
    return [
        f"{word[:pos]}*{word[pos:]}"
        for word in insults
        for pos in range(1, min(len(word), 40))
    ]


def _fit_sentences(
    kernel: LandmarkKernel,
    sample: _TrainingSample,
    labels: np.ndarray,
    obfuscated: list[str],
    cost: float,
) -> tuple[ToxicityClassifier, np.ndarray]:
    """Fit the SVM on labelled sentences and ``obfuscated`` insults; return it with all margins.

    Uses hard example mining: start from a random subset of sentences and repeatedly add those with
    the largest slack, until no remaining sentence is far inside the margin.
    """
    word_ids, landmark_ids, kernel_values = kernel.large_values(
        sample.vocabulary, _NEGLIGIBLE_THRESHOLD
    )
    features = list(kernel.values(obfuscated) @ kernel.whitening)
    is_positive = [True] * len(features)
    is_pending = labels != 0
    slack = np.random.default_rng(0).random(len(labels)) + 1
    while (violators := np.flatnonzero(is_pending & (slack > 0.5))).size:
        violators = violators[np.argsort(-slack[violators], kind="stable")]
        for label in (1, -1):
            selected = violators[labels[violators] == label][:_SENTENCES_PER_STEP]
            is_pending[selected] = False
            features.extend(sample.features(kernel, selected))
            is_positive += [label > 0] * len(selected)
        examples = [(slice(None), row) for row in features]
        weights, bias = fit_linear_svm(
            examples, np.array(is_positive), kernel.whitening.shape[1], cost
        )
        coefficients = kernel.whitening @ weights
        contributions = np.bincount(
            word_ids, kernel_values * coefficients[landmark_ids], len(sample.vocabulary)
        )
        margins = sample.sentences.sums(contributions[sample.word_of]) + bias
        slack = 1 - labels * margins
    return ToxicityClassifier(kernel, coefficients, bias), margins
