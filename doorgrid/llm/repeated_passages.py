"""Deduplicate passages across documents using fingerprints and Aho-Corasick matching.

1. Fingerprint every sliding window of words and bucket by fingerprint. Each repeated window is
   paired with a *source* (the ``witness_*`` columns): an occurrence in a document with a lower id.
2. Reduce each run of repeated windows to enough windows to cover the passage. Extract their phrases
   from the source documents, which guarantees that the words occur in an earlier document.
3. For each shard of documents, compile its candidate phrases into an Aho-Corasick automaton and
   scan all of the shard's documents with it. Only the automaton's matches are removed.

Automaton size does not grow with the corpus, and a fingerprint match alone never removes a word.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgrid.llm.arrays import sizes_to_offsets, is_run_start, mix64, is_singleton_run
from doorgrid.llm.frames import (
    annotate,
    corpus_bytes,
    materialize_and_free_shuffles,
    text_bytes,
    text_chunks,
    temp_column_name,
)
from doorgrid.llm.records import PACKED_SCHEMA, pack, unpack
from doorgrid.llm.words import SPANS, Words

# Each record is a matrix column of three integers. The place field is twice the window's position
# in the document, plus one if the window occurs more than once in that document.
_FINGERPRINT, _DOC, _PLACE = _FIELDS = range(3)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    bucket_bytes: int = 8 << 20,
    shard_bytes: int = 256 << 10,
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs under a lower ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Uses one fingerprint bucket per
    ``bucket_bytes`` of text and one automaton per ``shard_bytes``.

    Adds ``n_words``, ``n_removed``, ``spans`` (the removed word ranges) and ``kept_text``.

    Null text has no words and an empty ``kept_text``; long texts are searched in full. Repeats
    within a document, or between rows with the same ``doc_id``, are retained. Rows with a null id
    are not matched against other rows. Empty input gives empty output. Other columns pass through,
    but any that share a name with an output column are overwritten.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    texts = texts.filter("doc_id IS NOT NULL")
    covering_windows = _select_covering_windows(
        _find_repeated_windows(texts, window, bucket_bytes), texts, window
    )
    phrases = _fetch_source_phrases(
        materialize_and_free_shuffles(covering_windows), texts, window
    )

    phrases_col = temp_column_name()
    docs_with_phrases = docs.join(
        phrases.withColumnRenamed("phrases", phrases_col), "doc_id", "left"
    )
    return annotate(
        docs_with_phrases,
        f"n_words long, n_removed long, spans {SPANS}, kept_text string",
        lambda: partial(_search_shard, window),
        F.col("doc_id"),
        F.col(phrases_col),
        chunk_bytes=shard_bytes,
    ).drop(phrases_col)


def _find_repeated_windows(
    texts: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    """Return ``doc_id, place, witness_id, witness_start`` for each distinct window seen earlier."""
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(math.ceil(corpus_bytes(texts) / bucket_bytes), n_partitions)
    # Sort so that a retried task builds the same chunks regardless of input row order.
    sorted_df = texts.sortWithinPartitions("doc_id", "text")
    bucketed_df = sorted_df.mapInArrow(
        partial(_partition_fingerprints, window, n_buckets), PACKED_SCHEMA
    )
    return bucketed_df.groupBy("bucket").applyInArrow(
        _find_previous_occurrences,
        "doc_id long, place long, witness_id long, witness_start long",
    )


def _partition_fingerprints(
    window: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fingerprint documents one chunk at a time and pack the records by bucket.

    Only the chunk's earliest document with a given fingerprint goes to that fingerprint's primary
    bucket. The others go, with a copy of that record, to a bucket salted per chunk. This avoids
    skew even when a passage appears in a third of the corpus.
    """
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in text_chunks(batch["text"])
    ):
        words = Words(chunk["text"].to_pylist())
        doc_ids = chunk["doc_id"].to_numpy()
        starts, hashes = words.windows(words.hashes(), window)
        text_idx = words.text_of[starts]
        encoded_positions = 2 * (starts - words.first[text_idx])
        records = np.stack(
            [hashes.view(np.int64), doc_ids[text_idx], encoded_positions]
        )

        match_idx = _find_fingerprint_matches(records)
        is_first_in_doc = is_run_start(
            records[_FINGERPRINT, match_idx], records[_DOC, match_idx]
        )
        records[_PLACE, match_idx] += ~is_singleton_run(is_first_in_doc)
        is_primary = np.ones(len(hashes), bool)
        is_primary[match_idx] = is_run_start(hashes[match_idx])
        primary_idx = np.flatnonzero(is_primary)
        salted_idx = match_idx[is_first_in_doc]
        salted_idx = salted_idx[~is_singleton_run(is_run_start(hashes[salted_idx]))]
        salted_hashes = mix64(hashes[salted_idx] + doc_ids[:1].view(np.uint64))
        output_records = records.take(np.append(primary_idx, salted_idx), axis=1)
        yield pack(
            output_records, np.append(hashes[primary_idx], salted_hashes), buckets
        )


def _find_fingerprint_matches(records: np.ndarray) -> np.ndarray:
    """Return indices of records with duplicate fingerprints, sorted by fingerprint, doc, place."""
    order = np.argsort(records[_FINGERPRINT])
    match_idx = order[~is_singleton_run(is_run_start(records[_FINGERPRINT, order]))]
    return match_idx[np.lexsort(records[::-1, match_idx])]


def _find_previous_occurrences(bucket: pa.Table) -> pa.Table:
    """Pair each repeat with the nearest earlier document, not the first, to avoid hot join keys."""
    records = unpack(bucket, len(_FIELDS))
    matches = records[:, _find_fingerprint_matches(records)]
    repeats = np.flatnonzero(~is_run_start(matches[_FINGERPRINT]))
    is_first_in_doc = is_run_start(matches[_FINGERPRINT], matches[_DOC])
    sources = (
        np.maximum.accumulate(np.arange(len(is_first_in_doc)) * is_first_in_doc)[
            repeats
        ]
        - 1
    )
    has_source = (sources >= 0) & (
        matches[_FINGERPRINT, sources] == matches[_FINGERPRINT, repeats]
    )
    repeats = matches[:, repeats[has_source]]
    sources = matches[:, sources[has_source]]
    columns = [repeats[_DOC], repeats[_PLACE], sources[_DOC], sources[_PLACE] // 2]
    return pa.table(columns, names=["doc_id", "place", "witness_id", "witness_start"])


def _select_covering_windows(
    repeated_windows: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Keep the first, last and every ``window``-th repeated window of each run, grouped by source.

    Windows that repeat within a document are always kept, since their other positions are unknown
    here. So are windows with a duplicate ``doc_id``, whose positions may refer to different texts.
    """
    duplicate_ids = texts.groupBy("doc_id").count().filter("count > 1")
    over_clause = "OVER (PARTITION BY doc_id ORDER BY place)"
    neighbor_distance = (
        f"(lead(place) {over_clause}) DIV 2 - (lag(place) {over_clause}) DIV 2"
    )
    return (
        repeated_windows.withColumn("inside_run", F.expr(f"{neighbor_distance} <=> 2"))
        .join(duplicate_ids, "doc_id", "left")
        .filter(
            f"NOT inside_run OR place % {2 * window} = 0 OR place % 2 = 1 OR count > 1"
        )
        .groupBy("doc_id", "witness_id")
        .agg(F.collect_set("witness_start").alias("starts"))
    )


def _fetch_source_phrases(
    covering_windows: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Return newline-delimited candidate ``phrases`` and their source ids for each ``doc_id``.

    Each source document is read once for all its requests, which number at most two per window.
    """

    def extract_phrases(
        text: bytes, requests: list[dict]
    ) -> Iterator[tuple[int, bytes]]:
        words = text.split()
        for request in requests:
            starts = (
                start for start in request["starts"] if start + window <= len(words)
            )
            yield request["doc_id"], b"\n".join(
                b" ".join(words[start : start + window]) for start in starts
            )

    def extract_batch(
        source_texts: list[bytes], requests: list[list[dict]]
    ) -> Sequence:
        return [[list(extract_phrases(*args)) for args in zip(source_texts, requests)]]

    requests = F.collect_list(F.struct("doc_id", "starts")).alias("requests")
    requests_df = covering_windows.groupBy("witness_id").agg(requests)
    requests_df = requests_df.join(
        texts.withColumnRenamed("doc_id", "witness_id"), "witness_id"
    )
    output_schema = "answers array<struct<doc_id: long, lines: binary>>"
    extracted_df = annotate(
        requests_df, output_schema, lambda: extract_batch, F.col("requests")
    )
    extracted_df = extracted_df.select("witness_id", F.inline("answers"))
    phrases = F.collect_set(F.struct("witness_id", "lines")).alias("phrases")
    return extracted_df.groupBy("doc_id").agg(phrases)


def _search_shard(
    window: int,
    texts: list[bytes],
    doc_ids: list[int | None],
    sent: list[list[dict] | None],
) -> Sequence:
    """Search for the candidate phrases in ``sent`` and remove matches with an earlier source."""
    automaton = ahocorasick.Automaton()
    candidates = [
        candidate
        for doc_candidates in sent
        if doc_candidates
        for candidate in doc_candidates
    ]
    for candidate in sorted(candidates, key=lambda candidate: -candidate["witness_id"]):
        for phrase in filter(None, candidate["lines"].decode("latin-1").split("\n")):
            automaton.add_word(f" {phrase} ", candidate["witness_id"])
    automaton.make_automaton()

    words, match_ends = Words(texts), []
    # Offset of each word's leading space when every word is prefixed with a single space.
    space_offsets = sizes_to_offsets(words.ends - words.starts + 1)
    for text, doc_id, doc_offset in zip(
        texts, doc_ids, space_offsets[words.first].tolist()
    ):
        if len(automaton) and doc_id is not None:
            matches = automaton.iter(
                b" ".join([b"", *text.split(), b""]).decode("latin-1")
            )
            match_ends += [
                doc_offset + end for end, source_id in matches if source_id < doc_id
            ]
    span_ends = np.searchsorted(space_offsets, match_ends)
    return words.counts, *words.remove(texts, span_ends - window, span_ends)
