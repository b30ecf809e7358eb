"""Simple-8b encoding of integer ids (Anh and Moffat, 2010), with escapes and block offsets.

The top 4 bits of each 64-bit word select the count and bit width of the ids in its 60-bit payload.
Words never span two blocks of ``BLOCK_IDS`` ids, so blocks can be decoded independently. An id that
does not fit in 60 bits, such as a negative one, is written as an all-ones word and stored in a
separate escape array.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from doorgrid.llm.arrays import sizes_to_offsets

BLOCK_IDS = 1024

# Ids per word and bits per id, indexed by selector (0 to 15).
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_PAYLOAD_BITS = 60
_ESCAPE = (1 << _PAYLOAD_BITS) - 1


class PackedBlocks(NamedTuple):
    """Encoded ids. Each offset array holds the start of every block, then the end of the last."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def encode(ids: np.ndarray) -> PackedBlocks:
    """Encode signed 64-bit ids, greedily packing as many as fit into each word."""
    values = ids.astype(np.int64).view(np.uint64)
    escape_idx = np.flatnonzero(values >= _ESCAPE)
    escapes = values[escape_idx]
    values[escape_idx] = _ESCAPE
    block_offsets = np.append(np.arange(0, len(values), BLOCK_IDS), len(values))
    best_selectors = _densest_selectors(values)
    starts = _word_starts(best_selectors, block_offsets)
    selectors = best_selectors[starts]

    words = np.empty(len(starts), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_idx = np.flatnonzero(selectors == selector)
        width = WIDTHS[selector]
        positions = starts[word_idx]
        packed_words = np.full(len(word_idx), selector << _PAYLOAD_BITS, np.uint64)
        for slot in range(COUNTS[selector] if width else 0):
            packed_words |= values[slot:][positions] << (slot * width)
        words[word_idx] = packed_words
    offsets = np.searchsorted(starts, block_offsets), np.searchsorted(
        escape_idx, block_offsets
    )
    return PackedBlocks(words.view(np.int64), escapes.view(np.int64), *offsets)


def decode(
    packed: PackedBlocks, first_block: int = 0, end_block: int = -1
) -> np.ndarray:
    """Decode the ids from ``first_block`` to ``end_block`` (exclusive), by default all blocks."""
    words = packed.words[
        packed.word_offsets[first_block] : packed.word_offsets[end_block]
    ]
    selectors = (words.view(np.uint64) >> _PAYLOAD_BITS).astype(np.uint8)
    starts = sizes_to_offsets(COUNTS[selectors])
    ids = np.zeros(starts[-1], np.int64)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_idx = np.flatnonzero(selectors == selector)
        width = WIDTHS[selector]
        positions = starts[word_idx]
        packed_words = words[word_idx]
        for slot in range(COUNTS[selector] if width else 0):
            ids[slot:][positions] = (packed_words >> (slot * width)) & (
                (1 << width) - 1
            )
    escape_slice = slice(
        packed.escape_offsets[first_block], packed.escape_offsets[end_block]
    )
    ids[starts[:-1][words == -1]] = packed.escapes[escape_slice]
    return ids


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most ids within the block."""
    padding = -len(values) % BLOCK_IDS
    blocks = np.pad(values, (0, padding), constant_values=_ESCAPE).reshape(
        -1, BLOCK_IDS
    )
    best_selectors = np.full(blocks.shape, len(WIDTHS) - 1, np.uint8)
    for selector in reversed(range(len(WIDTHS) - 1)):
        fits = blocks < (1 << WIDTHS[selector])
        n_checked = 1
        while n_checked < COUNTS[selector]:
            step = min(n_checked, COUNTS[selector] - n_checked)
            fits = fits[:, :-step] & fits[:, step:]
            n_checked = n_checked + step
        if not fits.any():
            break
        # If a selector fits, so does every selector with fewer, wider slots.
        best_selectors[:, : fits.shape[1]] -= fits
    return best_selectors.ravel()


def _word_starts(best_selectors: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Return the index of each word's first id, advancing all blocks by one word per iteration."""
    is_word_start = np.zeros(len(best_selectors), bool)
    positions = block_offsets[:-1]
    ends = block_offsets[1:]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + COUNTS[best_selectors[positions]]
        is_active = positions < ends
        positions = positions[is_active]
        ends = ends[is_active]
    return np.flatnonzero(is_word_start)
