"""Shared classifier utilities: bounded sampling of labelled texts and a linear SVM solver."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgrid.llm.frames import materialize_and_free_shuffles, text_bytes

# Feature indices (``slice(None)`` for a dense example) and feature values.
Example = tuple[np.ndarray | slice, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Maximum rows and bytes of text per class in a binary classifier's training sample."""

    rows: int = 3000
    text_bytes: int = 4 << 20


def labelled_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[list[bytes], np.ndarray]:
    """Return distinct, untruncated texts within ``limits`` and a mask of those with ``label`` 1.

    Documents are sampled in ``doc_id`` hash order. Labels other than 0 and 1, conflicting labels
    and labels with no matching document are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    sizes = texts.groupBy("doc_id").agg(F.max(F.length("text")).alias("size"))
    valid_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    eligible_df = materialize_and_free_shuffles(
        valid_labels.join(sizes.filter(F.col("size") <= limits.text_bytes), "doc_id")
    )

    labels_by_id = {}
    for label in (0, 1):
        # The limit makes each task return only its top rows, however many rows are labelled.
        candidates_df = (
            eligible_df.filter(f"label = {label}")
            .orderBy(F.xxhash64("doc_id"))
            .limit(limits.rows)
        )
        remaining_bytes = limits.text_bytes
        for row in candidates_df.collect():
            if row["size"] <= remaining_bytes:
                remaining_bytes, labels_by_id[row["doc_id"]] = (
                    remaining_bytes - row["size"],
                    label,
                )
    sampled_df = texts.filter(
        f"doc_id IN ({', '.join(map(str, labels_by_id)) or 'NULL'})"
    )
    sampled_rows = sampled_df.groupBy("doc_id").agg(F.max("text")).collect()
    sample = sorted(
        {(bytes(text), labels_by_id[doc_id]) for doc_id, text in sampled_rows}
    )
    return [text for text, _ in sample], np.array([label for _, label in sample], bool)


def fit_linear_svm(
    examples: Sequence[Example],
    is_positive: np.ndarray,
    n_features: int,
    cost: float,
    tolerance: float = 0.1,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by dual coordinate descent (Hsieh et al., 2008); return weights and bias.

    Minimizes half the squared norm of weights and bias plus ``cost`` times the summed hinge loss.
    Uses shrinking: examples whose multiplier stays at a bound are skipped until the active set
    converges. Stops when a full pass finds no projected gradient above ``tolerance``.
    """
    weights, bias = np.zeros(n_features), 0.0
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    hessian_diag = [float(values @ values) + 1 for _, values in examples]
    multipliers = [0.0] * len(examples)
    shuffle = np.random.default_rng(0).permutation
    active_idx = all_idx = list(range(len(examples)))
    while True:
        max_gradient, updated_idx = 0.0, []
        for i in shuffle(active_idx).tolist():
            feature_idx, values = examples[i]
            gradient = signs[i] * (float(weights[feature_idx] @ values) + bias) - 1
            multiplier = min(
                max(multipliers[i] - gradient / hessian_diag[i], 0.0), cost
            )
            if step := (multiplier - multipliers[i]) * signs[i]:
                weights[feature_idx] += step * values
                bias += step
                multipliers[i], max_gradient = multiplier, max(
                    max_gradient, abs(gradient)
                )
                updated_idx.append(i)
        if max_gradient <= tolerance and active_idx is all_idx:
            return weights, bias
        active_idx = updated_idx if max_gradient > tolerance else all_idx


def margins_to_scores(margins: np.ndarray) -> np.ndarray:
    """Map margins to scores in [0, 1]: 0 gives 0.5, and -1 and +1 give about 0.05 and 0.95."""
    return (1 + np.tanh(1.5 * margins)) / 2
