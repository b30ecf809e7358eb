"""Split a batch of texts into words, stored as flat arrays."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from doorgrid.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    sizes_to_offsets,
    is_run_start,
    concat_ranges,
    mix64,
)

WHITE_SPACE = b" \t\n\v\f\r"

# Zero-based word ranges, with ``start`` inclusive and ``end`` exclusive.
SPANS = "array<struct<start: long, end: long>>"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """Words delimited by ``separators``, which must include the line feed.

    Attributes:
        data: All texts, joined by line feeds.
        starts, ends: The byte offsets of each word in ``data``.
        first: The index of each text's first word, followed by the total word count.
        counts: The number of words in each text.
        text_of: The index of the text that each word belongs to.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITE_SPACE) -> None:
        self._separators = separators
        self._text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        # The padding lets the last word be read eight bytes at a time.
        self.data = b"\n".join([b"", *texts, b"\n" * 8])
        in_word = self.data.translate(
            bytes(byte not in separators for byte in range(256))
        )
        boundaries = np.flatnonzero(np.diff(np.frombuffer(in_word, bool)))
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.first = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.first)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self, starts_token: np.ndarray | None = None) -> pa.Array:
        """Return words as bytes, appending any not set in ``starts_token`` to the previous word."""
        offsets = sizes_to_offsets(self.ends - self.starts)
        if starts_token is not None:
            offsets = offsets[np.append(starts_token, True)]
        return to_binary_array(self.data.translate(None, self._separators), offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            blocks = uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(blocks + remaining.view(np.uint64) * GOLDEN_GAMMA)

        sizes = self.ends - self.starts
        hashes = hash_blocks(self.starts, sizes)
        long_words = np.flatnonzero(sizes > 8)
        extra_blocks = (sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_blocks)
        block_offsets = 8 * concat_ranges(1, extra_blocks)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(
                self.starts[word_idx] + block_offsets, sizes[word_idx] - block_offsets
            ),
        )
        return hashes

    def windows(
        self, hashes: np.ndarray, ngram_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every word n-gram that lies within a single text."""
        count = max(len(self) - ngram_size + 1, 0)
        ngram_hashes = hashes[:count].copy()
        for offset in range(1, ngram_size):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes += hashes[offset : offset + count]
        valid_starts = np.flatnonzero(
            self.text_of[:count] == self.text_of[ngram_size - 1 :]
        )
        return valid_starts, mix64(ngram_hashes[valid_starts])

    def merge(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort word spans and merge overlapping or adjacent spans within each text."""
        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_new_span = is_run_start(self.text_of[starts]) | (
            starts > np.roll(max_ends, 1)
        )
        return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]

    def remove(
        self, texts: Sequence[bytes], starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, pa.Array, list[bytes]]:
        """Remove word spans from ``texts``, which must have the same byte offsets as the originals.

        Returns, per text, the number of words removed, the merged spans and the remaining text.
        Texts without spans are unchanged; the others keep their layout around the removed spans.
        """
        starts, ends = self.merge(starts, ends)
        text_ids = self.text_of[starts]
        span_offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        text_starts = self._text_starts[text_ids]
        byte_starts = self.starts[starts] - text_starts
        byte_ends = self.ends[ends - 1] - text_starts
        cleaned_texts = list(texts)
        for text_id in np.unique(text_ids):
            span_slice = slice(span_offsets[text_id], span_offsets[text_id + 1])
            keep_ranges = zip(
                [0, *byte_ends[span_slice].tolist()],
                [*byte_starts[span_slice].tolist(), None],
            )
            cleaned_texts[text_id] = b"".join(
                texts[text_id][start:end].lstrip(b" ") for start, end in keep_ranges
            ).strip()
        relative_bounds = [bounds - self.first[text_ids] for bounds in (starts, ends)]
        spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
        removed_counts = np.diff(sizes_to_offsets(ends - starts)[span_offsets])
        return (
            removed_counts,
            pa.ListArray.from_arrays(span_offsets, spans),
            cleaned_texts,
        )
