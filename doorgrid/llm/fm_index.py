"""An FM-index over integer symbols (Ferragina and Manzini, 2000), with vectorized queries."""

from __future__ import annotations

import numpy as np

from doorgrid.llm.arrays import sizes_to_offsets, is_run_start, is_singleton_run

# Suffix array sampling interval. Other positions are recovered by LF-mapping back to a sample.
SAMPLE_RATE = 16


class RankedBits:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        low_mask = (1 << (positions & 63).view(np.uint64)) - 1
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )


class WaveletTree:
    """A wavelet tree stored as one bit vector per level, partitioning zeros left and ones right."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels: list[tuple[int, RankedBits]] = []
        for bit in reversed(range(int(symbols.max()).bit_length())):
            is_one = symbols & (1 << bit) != 0
            self._levels.append((1 << bit, RankedBits(is_one)))
            symbols = np.concatenate(
                [symbols.compress(~is_one), symbols.compress(is_one)]
            )
        leaf_starts = np.flatnonzero(is_run_start(symbols))
        self._leaf_start = np.zeros(symbols.max() + 1, np.int64)
        self._leaf_start[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must exist in the tree."""
        for mask, bits in self._levels:
            n_ones = bits.rank(positions)
            positions = np.where(
                symbols & mask, bits.zeros + n_ones, positions - n_ones
            )
        return positions - self._leaf_start[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros_like(positions)
        for mask, bits in self._levels:
            is_one = bits.at(positions)
            n_ones = bits.rank(positions)
            symbols += is_one * mask
            positions = np.where(is_one, bits.zeros + n_ones, positions - n_ones)
        return symbols, positions - self._leaf_start[symbols]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The text must end in a unique symbol.

    Each pass sorts only the suffixes that are still tied, so only repeats require extra passes.
    """
    rank = symbols.astype(np.int64)
    last = len(symbols) - 1
    order = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    prefix_len = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] << 32 | rank[np.minimum(suffixes + prefix_len, last)]
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        start_mask = is_run_start(keys[key_order])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * start_mask)
        tied = tied.compress(~is_singleton_run(start_mask))
        prefix_len = 2 * prefix_len
    return order


class FMIndex:
    """Counts and locates phrases in a text of positive symbols, without storing the text."""

    def __init__(self, symbols: np.ndarray) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        self._size = len(text)
        self._preceding = WaveletTree(text[suffixes - 1])
        self._first_row = sizes_to_offsets(np.bincount(text))
        is_sampled = suffixes % SAMPLE_RATE == 0
        self._sampled = RankedBits(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each phrase ``symbols[start : start + length]``.

        Returns each phrase's first matching row in the suffix array and its match count. Symbols
        that do not occur in the text must be passed as 0.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        active, n_matched = np.arange(len(starts)), 0
        while len(
            active := active[
                (lengths[active] > n_matched) & (low[active] < high[active])
            ]
        ):
            n_matched += 1
            symbol = symbols[starts[active] + lengths[active] - n_matched]
            high[active[symbol == 0]] = 0
            active = active[symbol > 0]
            symbol = symbol[symbol > 0]
            for bound in (low, high):
                bound[active] = self._first_row[symbol] + self._preceding.rank(
                    symbol, bound[active]
                )
        return low, np.maximum(high - low, 0)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position in the text for each suffix array row."""
        positions = np.empty_like(rows)
        active = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled = self._sampled.at(rows)
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
            active = active[~is_sampled]
        return positions
