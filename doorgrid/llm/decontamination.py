"""Detect and remove passages of a corpus that match evaluation benchmarks."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgrid.llm.arrays import concat_ranges
from doorgrid.llm.fm_index import FMIndex
from doorgrid.llm.frames import (
    annotate,
    corpus_bytes,
    materialize_and_free_shuffles,
    text_bytes,
)
from doorgrid.llm.words import SPANS, Words

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_RESULT_SCHEMA = (
    f"n_words long, n_hit long, spans {SPANS}, kept_text string, item_ids array<string>"
)

# In a shard's index, symbol 0 terminates the shard, 1 terminates a document, and words start at 2.
_END_OF_DOCUMENT, _FIRST_WORD = 1, 2


class _Phrases(NamedTuple):
    """Benchmark n-grams, stored as slices of ``word_of``, which indexes into ``vocabulary``."""

    vocabulary: pa.Array
    word_of: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    item_of: np.ndarray
    item_ids: list[str | None]


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Flag every word in an n-gram of ``window`` words that also appears in a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An
    item (``item_id``, ``text``) shorter than ``window`` is a single n-gram. Each task builds an
    FM-index per ``shard_bytes`` of documents and searches it for all n-grams, so the corpus is
    never shuffled. The benchmark is sized, then broadcast in blocks of about ``block_bytes``, one
    per pass.

    Adds ``n_words``, ``n_hit``, the merged ``spans`` of matched words, ``kept_text`` with those
    spans removed, and the matching ``item_ids`` as sorted strings.

    A null text has no words and an empty ``kept_text``; a very long text gets its own shard. Items
    with no words match nothing. Items with a null id flag words but are omitted from ``item_ids``,
    and duplicate ids are listed once. Rows of ``docs`` are processed independently, and either
    table may be empty. Other columns pass through unless a result column of the same name
    overwrites them.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    result_df = docs.withColumns(
        {"spans": F.array().cast(SPANS), "item_ids": F.array().cast("array<string>")}
    )
    for block_idx, phrases in enumerate(
        _iter_phrase_blocks(benchmark, window, block_bytes)
    ):
        previous_df = (
            materialize_and_free_shuffles(result_df.drop("kept_text"))
            if block_idx
            else result_df
        )
        result_df = _search_block(previous_df, phrases, shard_bytes)
    return result_df


def _iter_phrase_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[_Phrases]:
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    )
    items = items.where(F.length("text") > 0)
    n_blocks = max(math.ceil(corpus_bytes(items) / block_bytes), 1)
    for block_idx in range(n_blocks):
        rows = (
            items.where(F.pmod(F.xxhash64("*"), F.lit(n_blocks)) == block_idx)
            .distinct()
            .collect()
        )
        words = Words([bytes(text).lower() for _, text in rows], SEPARATORS)
        encoded = words.strings().dictionary_encode()
        lengths = np.minimum(words.counts, window)
        n_windows = np.where(lengths, words.counts - lengths + 1, 0)
        item_idx = np.repeat(np.arange(len(rows)), n_windows)
        starts = concat_ranges(words.first[:-1], n_windows)
        item_ids = [item_id for item_id, _ in rows]
        word_ids = np.asarray(encoded.indices)
        yield _Phrases(
            encoded.dictionary, word_ids, starts, lengths[item_idx], item_idx, item_ids
        )


def _search_block(docs: DataFrame, phrases: _Phrases, shard_bytes: int) -> DataFrame:
    search_fn = partial(_search_shard, phrases)
    prior_cols = F.col("spans"), F.col("item_ids")
    return annotate(
        docs, _RESULT_SCHEMA, lambda: search_fn, *prior_cols, chunk_bytes=shard_bytes
    )


def _search_shard(
    phrases: _Phrases,
    texts: list[bytes],
    spans: list[list[dict]],
    item_ids: list[list[str]],
) -> Sequence:
    """Find phrase matches and merge them with the ``spans`` and ``item_ids`` of earlier blocks."""
    words = Words([text.lower() for text in texts], SEPARATORS)
    encoded = words.strings().dictionary_encode()
    symbols = np.insert(
        np.asarray(encoded.indices) + _FIRST_WORD, words.first[1:], _END_OF_DOCUMENT
    )
    index = FMIndex(symbols)

    vocab_symbols = pc.add(
        pc.index_in(phrases.vocabulary, encoded.dictionary), _FIRST_WORD
    )
    queries = np.asarray(vocab_symbols.fill_null(0))[phrases.word_of]
    first_row, n_rows = index.search(queries, phrases.starts, phrases.lengths)
    columns = {
        "row": first_row,
        "rows": n_rows,
        "length": phrases.lengths,
        "item": phrases.item_of,
    }
    matches = pd.DataFrame(
        {name: column[n_rows > 0] for name, column in columns.items()}
    )

    # Deduplicate phrases shared by multiple items so each is located only once.
    distinct = matches.drop_duplicates(["row", "length"])
    first_row, n_rows, length = (
        distinct[name].to_numpy() for name in ("row", "rows", "length")
    )
    positions = index.locate(concat_ranges(first_row, n_rows))
    text_idx = np.searchsorted(words.first[1:] + np.arange(len(texts)), positions)
    starts = positions - text_idx
    lengths = np.repeat(length, n_rows)
    hits = pd.DataFrame(
        {"row": np.repeat(first_row, n_rows), "length": lengths, "text": text_idx}
    )

    matched_ids = [set(ids) for ids in item_ids]
    pairs = hits.drop_duplicates().merge(matches.drop_duplicates())[["text", "item"]]
    for text, item in pairs.drop_duplicates().to_numpy().tolist():
        matched_ids[text].add(phrases.item_ids[item])
    prior_spans = [
        (offset + s["start"], offset + s["end"])
        for offset, doc_spans in zip(words.first, spans)
        for s in doc_spans
    ]
    bounds = np.hstack(
        [[starts, starts + lengths], np.array(prior_spans, np.int64).reshape(-1, 2).T]
    )
    return (
        words.counts,
        *words.remove(texts, *bounds),
        [sorted(ids - {None}) for ids in matched_ids],
    )
