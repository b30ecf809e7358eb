"""Tokenizers that match the underlying library's token ids but cache results per fragment.

Texts are split at *safe boundaries*: offsets that no token can span and where neither side affects
how the other is encoded. Most fragments are words, and most words are cache hits. If a tokenizer
has no known safe boundaries, its texts are encoded without splitting.
"""

from __future__ import annotations

import os
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from doorgrid.llm.arrays import MemoizedArrayFunction, to_binary_array, sizes_to_offsets
from doorgrid.llm.frames import text_chunks

# The tokenizer libraries allocate an object per token, so limit the input size per call.
LIBRARY_BATCH_BYTES = 8 << 10

_SPACE, _LINE_FEED = b" \n"
_ID_LISTS = pa.list_(pa.int32())


class Encoder(ABC):
    """Encodes chunks of UTF-8 texts without special tokens, truncation or padding."""

    def __init__(self, can_split: bool) -> None:
        self._can_cut = can_split
        capacity = MemoizedArrayFunction.CAPACITY if can_split else 0
        self._ids, self._lengths = MemoizedArrayFunction(
            self._new_ids, capacity
        ), MemoizedArrayFunction(self._new_lengths, capacity)

    def count(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the token count of each text without retaining the token ids."""
        fragments, text_offsets = self._fragments(texts)
        lengths = [self._lengths(fragments[chunk]) for chunk in text_chunks(fragments)]
        return np.diff(
            sizes_to_offsets(pa.chunked_array(lengths, pa.int32()).to_numpy())[
                text_offsets
            ]
        )

    def encode(
        self, texts: Sequence[bytes], eos_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text lengths, appending ``eos_id`` to each text."""
        fragments, text_offsets = self._fragments(texts)
        ids = self._ids(fragments)
        token_offsets = ids.offsets.to_numpy()[text_offsets].astype(np.int64)
        return (
            np.insert(ids.values.to_numpy(), token_offsets[1:], eos_id),
            np.diff(token_offsets) + 1,
        )

    def _fragments(self, texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split the texts and return all fragments and the index of each text's first fragment."""
        data = b"".join(texts)
        offsets = sizes_to_offsets([len(text) for text in texts])
        is_boundary = (
            self._safe_cuts(data, offsets)
            if self._can_cut
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _batches(self, fragments: pa.Array) -> Iterator[pa.Array]:
        for chunk in text_chunks(fragments, LIBRARY_BATCH_BYTES):
            yield self._encode_batch(
                fragments[chunk].to_numpy(zero_copy_only=False).tolist()
            )

    def _new_ids(self, fragments: pa.Array) -> pa.Array:
        return pa.chunked_array(self._batches(fragments), _ID_LISTS).combine_chunks()

    def _new_lengths(self, fragments: pa.Array) -> pa.Array:
        lengths = (ids.value_lengths() for ids in self._batches(fragments))
        return pa.chunked_array(lengths, pa.int32()).combine_chunks()

    @abstractmethod
    def _safe_cuts(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of safe boundaries in ``data``, where ``offsets`` delimit the texts."""

    @abstractmethod
    def _encode_batch(self, fragments: list[bytes]) -> pa.Array:
        """Encode each fragment to a list of token ids with the underlying library."""


class _JsonEncoder(Encoder):
    """Wraps a ``tokenizers`` file. Byte-level input is split at known pre-tokenizer boundaries."""

    def __init__(self, content: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._added = [
            re.compile(re.escape(token.content.encode()))
            for token in added_tokens.values()
        ]
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added_tokens)] = [
            len(token.content.encode()) for token in added_tokens.values()
        ]
        super().__init__(
            isinstance(tokenizer.pre_tokenizer, ByteLevel)
            and tokenizer.pre_tokenizer.use_regex
            and not tokenizer.pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(symbol in vocabulary for symbol in ByteLevel.alphabet())
            and not any(
                t.lstrip or t.rstrip or t.single_word for t in added_tokens.values()
            )
        )

    def _safe_cuts(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        raw = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_letter = (raw | 0x20) - ord("a") < 26
        is_digit_or_punct = (raw > _SPACE) & (raw < ord("A"))
        is_line_feed = raw == _LINE_FEED
        # Non-ASCII whitespace starts with the UTF-8 lead byte C2, E1, E2 or E3.
        ends_non_space = raw > _SPACE
        ends_non_space[1:] &= raw[:-1] != 0xC2
        ends_non_space[2:] &= raw[:-2] - 0xE1 > 2
        is_boundary[1:-1] = ends_non_space[:-1] & (
            (raw[1:] == _SPACE) | is_line_feed[1:]
        )
        is_boundary[1:-1] |= is_letter[:-1] & is_digit_or_punct[1:]
        is_boundary[2:-1] |= ends_non_space[:-2] & is_line_feed[1:-1] & is_letter[2:]
        for pattern in self._added:
            start = -1
            while match := pattern.search(data, start + 1):
                start = match.start()
                is_boundary[start + 1 : match.end()] = False
        return is_boundary

    def _encode_batch(self, fragments: list[bytes]) -> pa.Array:
        if not self._can_cut:
            return pa.array(self._library_ids(fragments), _ID_LISTS)
        # One call per word would be twice as slow, so concatenate fragments where it is safe.
        data = b"".join(fragments)
        offsets = sizes_to_offsets(list(map(len, fragments)))
        split_offsets = offsets[~self._safe_cuts(data, offsets)[offsets]].tolist()
        id_lists = self._library_ids(
            [data[start:end] for start, end in pairwise(split_offsets)]
        )
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.ListArray.from_arrays(token_offsets, ids)

    def _library_ids(self, texts: list[bytes]) -> list[list[int]]:
        strings = [text.decode() for text in texts]
        return [
            e.ids
            for e in self._library.encode_batch_fast(strings, add_special_tokens=False)
        ]


class _SentencePieceEncoder(Encoder):
    """Wraps a ``sentencepiece`` model. Splits before runs of spaces if no piece spans the split.

    These models prepend a space (the dummy prefix) to every input. To compensate, a space is
    prepended to each text before splitting and stripped from each fragment before encoding.
    """

    def __init__(self, content: bytes) -> None:
        self._library = tokenizer = sentencepiece.SentencePieceProcessor(
            model_proto=content
        )
        pieces = "\n".join(tokenizer.id_to_piece(list(range(len(tokenizer)))))
        only_escapes_spaces = tokenizer.normalize(" ﬁ  A\t") == "▁▁ﬁ▁▁A\t"
        super().__init__(only_escapes_spaces and not re.search("[^▁\n]▁", pieces))
        self._prefix = b" " if self._can_cut else b""

    def _fragments(self, texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
        return super()._fragments([text and self._prefix + text for text in texts])

    def _safe_cuts(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        raw = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (raw[1:] == _SPACE) & (raw[:-1] != _SPACE) & (raw[:-1] != "▁".encode()[-1])
        )
        # A trailing space would become an empty fragment, which gets no dummy prefix to restore it.
        is_boundary[offsets - 1] = False
        return is_boundary

    def _encode_batch(self, fragments: list[bytes]) -> pa.Array:
        strings = [
            fragment.removeprefix(self._prefix).decode() for fragment in fragments
        ]
        return pa.array(self._library.encode(strings, num_threads=1), _ID_LISTS)


def encoder_factory(tokenizer_file: str) -> Callable[[], Encoder]:
    """Eagerly read a ``.json`` or ``.model`` file and return an encoder factory for use in tasks.

    The file contents are serialized with the job, so executors do not need a local copy.
    """
    path = Path(tokenizer_file)
    encoder_classes = {".json": _JsonEncoder, ".model": _SentencePieceEncoder}
    if path.suffix not in encoder_classes:
        raise ValueError(f"{tokenizer_file} is neither a .json nor a .model tokenizer")
    return partial(encoder_classes[path.suffix], path.read_bytes())
