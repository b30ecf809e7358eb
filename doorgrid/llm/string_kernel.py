"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between words and fixed landmarks.

Two words are similar if they share three-character subsequences, including word boundary markers.
Each skipped character multiplies an occurrence's weight by ``DECAY``, so an inserted character
weakens a match without breaking it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd

from doorgrid.llm.arrays import (
    balanced_slices,
    sizes_to_offsets,
    is_run_start,
    concat_ranges,
)

DECAY = 0.7
MAX_SKIPPED = 2
# Exponent of the normalized kernel, to downweight weak matches such as a single shared syllable.
DEGREE = 4

# Sort key layout, from high to low bits: word index, 16 bits per character, skip count.
_SKIPPED_BITS, _CODE_BITS = 2, 48
_CHARS_PER_BATCH = 8192


class LandmarkKernel:
    """String kernel evaluated against ``landmarks``, with its Nystroem feature map.

    The inner product of two words' kernel rows, each multiplied by ``whitening``, approximates
    the kernel between the words. It is exact if either word is a landmark.
    """

    def __init__(self, landmarks: Sequence[str]) -> None:
        self.landmarks = list(landmarks)
        landmark_idx, codes, weights = _subsequences(self.landmarks)
        order = np.argsort(codes, kind="stable")
        self._landmark = landmark_idx[order]
        self._weight = weights[order]
        unique_codes, self._sharers = np.unique(codes, return_counts=True)
        self._codes, self._first = pd.Index(unique_codes), sizes_to_offsets(
            self._sharers
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.values(self.landmarks).astype(float)
        )
        is_stable = eigenvalues > 1e-4
        self.whitening = eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])

    def values(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        return np.vstack(
            [np.empty((0, len(self.landmarks)), np.float32), *self.slabs(words)]
        )

    def large_values(
        self, words: Sequence[str], threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the word indices, landmark indices and values of entries above ``threshold``."""
        flat_indices, selected_values, offset = [], [], 0
        for values in self.slabs(words):
            selected_idx = np.flatnonzero(values > threshold)
            flat_indices.append(offset + selected_idx)
            selected_values.append(values.ravel()[selected_idx])
            offset += values.size
        return *np.divmod(
            np.concatenate(flat_indices), len(self.landmarks)
        ), np.concatenate(selected_values)

    def slabs(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the rows of :meth:`values` in batches of bounded size."""
        for batch_slice in balanced_slices(
            np.fromiter(map(len, words), int) + 2, _CHARS_PER_BATCH
        ):
            word_idx, codes, weights = _subsequences(words[batch_slice])
            code_idx = self._codes.get_indexer(codes)
            match_idx = np.flatnonzero(code_idx >= 0)
            landmark_counts = self._sharers[code_idx[match_idx]]
            posting_idx = concat_ranges(
                self._first[code_idx[match_idx]], landmark_counts
            )
            shape = (batch_slice.stop - batch_slice.start, len(self.landmarks))
            flat_indices = (
                np.repeat(word_idx[match_idx] * shape[1], landmark_counts)
                + self._landmark[posting_idx]
            )
            products = (
                np.repeat(weights[match_idx], landmark_counts)
                * self._weight[posting_idx]
            )
            cosines = np.bincount(flat_indices, products, shape[0] * shape[1]).astype(
                np.float32
            )
            yield reduce(np.multiply, [cosines] * DEGREE).reshape(shape)


def _subsequences(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct subsequence's word index, code and weight (L2-normalized per word)."""
    delimited_text = "".join(f"^{word}$" for word in words)
    characters = (
        np.frombuffer(delimited_text.encode("utf-32-le"), "<u4") & 0xFFFF
    ).astype(np.int64)
    char_to_word = np.repeat(
        np.arange(len(words)), np.fromiter(map(len, words), int) + 2
    )
    key_prefixes = (char_to_word << 16 | characters) << 32
    keys = []
    for n_skipped in range(MAX_SKIPPED + 1):
        last_offset = n_skipped + 2
        starts = np.flatnonzero(
            char_to_word[:-last_offset] == char_to_word[last_offset:]
        )
        partial_keys = key_prefixes[starts] | characters[last_offset:][starts]
        for middle_offset in range(1, last_offset):
            keys.append(
                (partial_keys | characters[middle_offset:][starts] << 16)
                << _SKIPPED_BITS
                | n_skipped
            )
    sorted_keys = np.sort(np.concatenate(keys))
    decay_weights = (DECAY ** np.arange(MAX_SKIPPED + 1))[
        sorted_keys & ((1 << _SKIPPED_BITS) - 1)
    ]
    sorted_keys >>= _SKIPPED_BITS
    is_new_key = is_run_start(sorted_keys)
    unique_keys = sorted_keys[is_new_key]
    weights = np.bincount(np.cumsum(is_new_key) - 1, decay_weights)
    word_idx = unique_keys >> _CODE_BITS
    weights = weights / np.sqrt(np.bincount(word_idx, weights * weights))[word_idx]
    return word_idx, unique_keys & ((1 << _CODE_BITS) - 1), weights
