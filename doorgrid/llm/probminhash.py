"""Weighted word shingles, their ProbMinHash signatures (Ertl, 2020) and exact similarities.

The *probability Jaccard similarity* of weight vectors x and y is the sum, over shared shingles i,
of ``1 / sum_j max(x[j] / x[i], y[j] / y[i])``. With uniform weights it reduces to set Jaccard
similarity. It is exactly the probability that two signatures match in a given register.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

from doorgrid.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, is_run_start, mix64
from doorgrid.llm.words import Words

_COLUMNS_PER_PRODUCT = 2048


class Shingles:
    """Sorted hashes of the ``size``-word shingles of each text in a batch, weighted by frequency.

    Matching is ASCII case-insensitive. A text with fewer than ``size`` words, including an empty
    text, produces a single shingle.
    """

    def __init__(self, texts: Sequence[bytes], size: int) -> None:
        words = Words([text.lower() for text in texts])
        word_hashes = words.hashes()
        starts, hashes = words.windows(word_hashes, size)
        bags = np.split(hashes, np.searchsorted(starts, words.first[1:-1]))
        for i in np.flatnonzero(words.counts < size):
            text_word_hashes = word_hashes[words.first[i] : words.first[i + 1]]
            bags[i] = np.array([xxhash.xxh3_64_intdigest(text_word_hashes)], np.uint64)
        hashes = np.concatenate([np.sort(bag) for bag in bags])
        text_indices = np.repeat(np.arange(len(texts)), [len(bag) for bag in bags])
        run_starts = np.flatnonzero(is_run_start(hashes, text_indices))

        self.hashes = hashes[run_starts]
        self.text_of = text_indices[run_starts]
        self.weights = np.diff(run_starts, append=len(hashes)).astype(float)
        self.counts = np.bincount(self.text_of)
        self._first = sizes_to_offsets(self.counts).tolist()

    def __len__(self) -> int:
        return len(self.counts)

    def of(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and weights of the text at ``text_idx``."""
        text_slice = slice(self._first[text_idx], self._first[text_idx + 1])
        return self.hashes[text_slice], self.weights[text_slice]

    def shares(self) -> np.ndarray:
        """Return the shingle weights, normalized to sum to 1 within each text."""
        return self.weights / np.bincount(self.text_of, self.weights)[self.text_of]

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per text. Equal digests indicate identical weighted shingles."""
        return [xxhash.xxh3_128_digest(b"".join(self.of(i))) for i in range(len(self))]

    def signatures(self, n_registers: int) -> np.ndarray:
        """Compute each text's signature: the shingle hash with the earliest arrival per register.

        Each shingle defines a Poisson process, seeded by its hash and with its weight as the rate,
        whose arrivals are assigned to random registers. Sampling stops once the arrival time passes
        the text's maximum register time, since no register can be updated after that. Most shingles
        in a long text need only one draw.
        """
        min_times = np.full(len(self) * n_registers, np.inf)
        signatures = np.zeros(len(min_times), np.uint64)
        hashes = self.hashes
        weights = self.weights
        text_indices = self.text_of
        prev_elapsed, n_draws = np.zeros(len(hashes)), 0
        while len(hashes):
            # Grow the batch of draws, since texts with few shingles need many arrivals per shingle.
            draw_indices = np.arange(
                n_draws, n_draws := n_draws + 1 + n_draws // 3, dtype=np.uint64
            )
            random_bits = mix64(hashes + (draw_indices * GOLDEN_GAMMA)[:, None])
            intervals = -np.log(((random_bits >> 24).view(np.int64) + 0.5) * 2.0**-40)
            intervals[0] += prev_elapsed
            elapsed = (
                np.cumsum(intervals, axis=0) if len(draw_indices) > 1 else intervals
            )
            register_idx = (random_bits.view(np.int64) & 0xFFFFFF) * n_registers >> 24
            flat_idx = (text_indices * n_registers + register_idx).ravel()
            arrival_times = (elapsed / weights).ravel()
            np.minimum.at(min_times, flat_idx, arrival_times)
            min_idx = np.flatnonzero(min_times[flat_idx] == arrival_times)
            signatures[flat_idx[min_idx]] = hashes[min_idx % len(hashes)]

            stop_times = min_times.reshape(-1, n_registers).max(axis=1)
            active_idx = np.flatnonzero(
                arrival_times[-len(hashes) :] < stop_times[text_indices]
            )
            hashes = hashes[active_idx]
            weights = weights[active_idx]
            text_indices = text_indices[active_idx]
            prev_elapsed = elapsed[-1, active_idx]
        return signatures.reshape(-1, n_registers)

    def similarity(self, idx_x: int, idx_y: int) -> float:
        """Compute the exact probability Jaccard similarity of two texts.

        After sorting by x / y, each inner sum uses y for the shingles before i and x for the rest.
        """
        (hashes_x, weights_x), (hashes_y, weights_y) = self.of(idx_x), self.of(idx_y)
        match_idx = np.minimum(hashes_y.searchsorted(hashes_x), len(hashes_y) - 1)
        is_shared = hashes_y[match_idx] == hashes_x
        x = weights_x[is_shared]
        y = weights_y[match_idx[is_shared]]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_suffix_sums = weights_x.sum() - x.cumsum() + x
        y_prefix_sums = weights_y.sum() - y.sum() + y.cumsum() - y
        return float((1 / (x_suffix_sums / x + y_prefix_sums / y)).sum())

    def similarity_bounds(self) -> np.ndarray:
        """Return a matrix of pairwise similarity upper bounds, tight for uniform weights."""
        _, col_idx, doc_freqs = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        shared_idx = np.flatnonzero(doc_freqs[col_idx] > 1)
        col_idx = (np.cumsum(doc_freqs > 1) - 1)[col_idx[shared_idx]]
        text_indices = self.text_of[shared_idx]
        normalized_weights = self.shares()[shared_idx]
        block_ids, col_idx = np.divmod(col_idx, _COLUMNS_PER_PRODUCT)

        # overlap[i, j] is the fraction of text i's weight on shingles that also occur in text j.
        overlap = np.full((len(self), len(self)), 1e-9)
        for block_id in range(block_ids.max(initial=-1) + 1):
            entry_idx = np.flatnonzero(block_ids == block_id)
            matrix = np.zeros((len(self), col_idx[entry_idx].max() + 1), np.float32)
            matrix[text_indices[entry_idx], col_idx[entry_idx]] = normalized_weights[
                entry_idx
            ]
            overlap += matrix @ (matrix > 0).astype(np.float32).T
        rounding_margin = 1.001
        return rounding_margin / (1 / overlap + 1 / overlap.T - 1)
