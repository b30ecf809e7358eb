"""NumPy and Arrow helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# 2 ** 64 divided by the golden ratio: an odd constant whose multiples are evenly distributed.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    start_mask = np.zeros(len(columns[0]), bool)
    start_mask[:1] = True
    for column in columns:
        start_mask[1:] |= column[1:] != column[:-1]
    return start_mask


def is_singleton_run(start_mask: np.ndarray) -> np.ndarray:
    """Flag rows that form a run of length one, given the mask from :func:`is_run_start`."""
    return start_mask & np.roll(start_mask, -1)


def balanced_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized item gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data``, split at the given byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class MemoizedArrayFunction:
    """Memoize an expensive Arrow array function per distinct value, across calls.

    At most ``capacity`` values are cached between calls. The first values seen are retained,
    because they tend to include the most frequent ones.
    """

    CAPACITY = 1 << 19

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = CAPACITY
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self._keys: list[pa.Array] = []
        self._results: list[pa.Array] = []

    def __call__(self, keys: pa.Array) -> pa.Array:
        n_cached = sum(map(len, self._keys))
        encoded = pa.concat_arrays([*self._keys, keys]).dictionary_encode()
        results = pa.concat_arrays(
            [*self._results, self._compute(encoded.dictionary[n_cached:])]
        )
        self._keys = [encoded.dictionary[: self._capacity]]
        self._results = [results[: self._capacity]]
        return results.take(encoded.indices[n_cached:])
