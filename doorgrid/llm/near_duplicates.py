"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Documents whose signatures match on an entire band share a *bucket*. The resulting clusters are the
same as if every pair in every bucket were verified, but those pairs are never enumerated:

1. Exact duplicates are linked to their lowest id and excluded from the remaining steps.
2. A text's similarity to any other is bounded by its *shared weight*: the fraction of its weight on
   shingles that also occur in another text. Texts below the threshold are pruned, which empties
   the buckets where otherwise different documents collide on common boilerplate.
3. Each bucket member is verified against the *pivot*, the member with the highest shared weight.
   This resolves a bucket of near duplicates of any size in linear time.
4. Buckets that still contain several clusters are split into blocks. One task searches each block
   pair exactly, skipping pairs within the bucket's largest cluster.

Most texts have no bucket collisions, so only their digest and band keys need a single shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorgrid.llm.arrays import GOLDEN_GAMMA, is_run_start, mix64, is_singleton_run
from doorgrid.llm.frames import (
    annotate,
    corpus_bytes,
    materialize_and_free_shuffles,
    text_bytes,
    text_chunks,
    temp_column_name,
)
from doorgrid.llm.probminhash import Shingles
from doorgrid.llm.records import PACKED_SCHEMA, pack, unpack
from doorgrid.llm.sparse_joins import bloom_prefilter, sparse_anti_join, sparse_join
from doorgrid.operators.components import connected_components

_CHUNK_BYTES = 256 << 10
# Bytes of input text per shingle-counting task.
_COUNTED_BYTES = 8 << 20
# For that shuffle, this many low bits of a shingle hash hold the top bits of its normalized weight.
_SHARE_BITS = 24
# Minimum shingle count per document when sizing blocks, which bounds the rows per block.
_LEAST_LOAD = 256


@dataclass(frozen=True)
class NearDuplicateRules:
    """Similarity threshold and search parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum probability Jaccard similarity for two texts to be linked.
        bands, band_registers: Number of LSH bands and registers per band. With the defaults, the
            false negative rate is 1 in 17,000 at the threshold and 1 in 30 billion at 0.9.
        block_shingles: Approximate number of shingles per block. Does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_registers: int = 6
    block_shingles: int = 1 << 17

    def links(
        self, similarity: float | np.ndarray | Column
    ) -> bool | np.ndarray | Column:
        """Return whether the similarity meets the threshold, within floating-point tolerance."""
        return similarity >= self.threshold - 1e-9


def group_near_duplicates(
    docs: DataFrame, rules: NearDuplicateRules = NearDuplicateRules()
) -> DataFrame:
    """Add ``class_id``, the lowest ``doc_id`` in each connected component of near duplicates.

    Null texts and texts with no words are duplicates of each other. A text shorter than a shingle
    only matches texts with the same words, and long texts are not truncated. Rows with the same
    ``doc_id`` get the same ``class_id``, which is null for a null id. Empty input gives empty
    output. Other columns are preserved, but an existing ``class_id`` is overwritten.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    texts = texts.filter("doc_id IS NOT NULL")
    annotated_df = annotate(
        texts,
        "digest binary, load long, buckets array<long>",
        lambda: partial(_compute_sketches, rules),
        chunk_bytes=_CHUNK_BYTES,
    )
    sketches = materialize_and_free_shuffles(annotated_df.drop("text"))
    exact_duplicates = _find_exact_duplicates(sketches)

    collisions = _find_bucket_collisions(
        sparse_anti_join(sketches, exact_duplicates, "digest", "doc_id")
    )
    candidates = sparse_join(
        texts,
        materialize_and_free_shuffles(collisions.select("doc_id").distinct()),
        "doc_id",
    )
    candidates = materialize_and_free_shuffles(candidates.distinct())
    members = _with_pivots(
        collisions.join(_shared_weights(candidates, rules), "doc_id")
    )
    pivot_links = materialize_and_free_shuffles(
        _links_to_pivots(members, candidates, rules)
    )
    block_links = materialize_and_free_shuffles(
        _links_in_blocks(_with_class_id(members, pivot_links), candidates, rules)
    )
    exact_links = exact_duplicates.selectExpr("original AS a", "doc_id AS b")
    return _with_class_id(docs, exact_links.union(pivot_links).union(block_links))


def drop_near_duplicates(
    docs: DataFrame, rules: NearDuplicateRules = NearDuplicateRules()
) -> DataFrame:
    """Deduplicate by keeping the lowest ``doc_id`` in each :func:`group_near_duplicates` cluster.

    Ties on that id keep the row whose text sorts first. All columns and all rows with a null id
    are preserved.
    """
    clusters = group_near_duplicates(docs.select("doc_id", "text"), rules)
    canonical_df = docs.join(
        clusters.filter("doc_id != class_id").select("doc_id"), "doc_id", "left_anti"
    )
    rank_col = temp_column_name()
    window = Window.partitionBy("doc_id").orderBy("text")
    ranked_df = canonical_df.filter("doc_id IS NOT NULL").withColumn(
        rank_col, F.row_number().over(window)
    )
    return (
        ranked_df.filter(F.col(rank_col) == 1)
        .drop(rank_col)
        .unionByName(docs.filter("doc_id IS NULL"))
    )


def _with_class_id(rows: DataFrame, links: DataFrame) -> DataFrame:
    clusters = connected_components(links).selectExpr(
        "node AS doc_id", "component AS class_id"
    )
    joined_df = rows.drop("class_id").join(clusters, "doc_id", "left")
    return joined_df.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _compute_sketches(rules: NearDuplicateRules, texts: list[bytes]) -> Sequence:
    shingles = Shingles(texts, rules.shingle_words)
    n_registers = rules.bands * rules.band_registers
    salted_signatures = (
        shingles.signatures(n_registers)
        + np.arange(n_registers, dtype=np.uint64) * GOLDEN_GAMMA
    )
    band_keys = (
        mix64(salted_signatures)
        .reshape(-1, rules.band_registers)
        .sum(axis=1)
        .view(np.int64)
    )
    buckets = pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * rules.bands, band_keys
    )
    loads = np.minimum(np.maximum(shingles.counts, _LEAST_LOAD), rules.block_shingles)
    return shingles.digests(), loads, buckets


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return each duplicate's ``digest``, ``doc_id`` and ``original`` (the digest's lowest id)."""
    digests = sketches.select("digest", "doc_id")
    id_bounds = F.min("doc_id").alias("original"), F.max("doc_id").alias("highest")
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(*id_bounds)
        .filter("original != highest")
        .drop("highest")
    )
    return materialize_and_free_shuffles(
        sparse_join(
            digests, materialize_and_free_shuffles(duplicate_digests), "digest"
        ).filter("doc_id != original")
    )


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return ``bucket, doc_id, load`` for buckets containing more than one document."""
    entries = sketches.select("doc_id", "load", F.explode("buckets").alias("bucket"))
    # Here and below, materialize the small join side first so Spark can split skewed buckets.
    shared_buckets = materialize_and_free_shuffles(
        entries.groupBy("bucket").count().filter("count > 1").drop("count")
    )
    return materialize_and_free_shuffles(sparse_join(entries, shared_buckets, "bucket"))


def _shared_weights(texts: DataFrame, rules: NearDuplicateRules) -> DataFrame:
    """Return ``doc_id, shared`` for texts with enough shared weight to have a near duplicate.

    Hashes and weights are truncated for the shuffle. Both truncations can only increase ``shared``,
    so it remains an upper bound.
    """
    n_buckets = corpus_bytes(texts) // _COUNTED_BYTES + 1

    def partition_shingles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_chunks(batch["text"])
        ):
            shingles = Shingles(chunk["text"].to_pylist(), rules.shingle_words)
            # Emit each shingle once per chunk, with zero weight if it is shared within the chunk.
            hashes, first_idx, doc_freqs = np.unique(
                shingles.hashes, return_index=True, return_counts=True
            )
            normalized_weights = shingles.shares()[first_idx] * (doc_freqs == 1)
            doc_ids = chunk["doc_id"].to_numpy()[shingles.text_of[first_idx]]
            packed_shingles = hashes >> _SHARE_BITS << _SHARE_BITS
            packed_shingles |= normalized_weights.view(np.uint64) >> (64 - _SHARE_BITS)
            yield pack(
                np.stack([packed_shingles.view(np.int64), doc_ids]), hashes, n_buckets
            )

    def compute_deductions(bucket_table: pa.Table) -> pa.Table:
        packed_shingles, doc_ids = unpack(bucket_table, 2)
        order = np.argsort(packed_shingles)
        unshared_idx = order[
            is_singleton_run(is_run_start(packed_shingles[order] >> _SHARE_BITS))
        ]
        unshared_weights = (packed_shingles[unshared_idx] << (64 - _SHARE_BITS)).view(
            float
        )
        deltas = pa.table(
            {"doc_id": doc_ids[unshared_idx], "change": -unshared_weights}
        )
        return deltas.group_by("doc_id", use_threads=False).aggregate(
            [("change", "sum")]
        )

    deductions = texts.mapInArrow(partition_shingles, PACKED_SCHEMA).groupBy("bucket")
    deductions = deductions.applyInArrow(
        compute_deductions, "doc_id long, change_sum double"
    )
    weights = deductions.union(texts.selectExpr("doc_id", "1D")).groupBy("doc_id")
    return weights.agg(F.sum("change_sum").alias("shared")).filter(
        rules.links(F.col("shared"))
    )


def _with_pivots(members: DataFrame) -> DataFrame:
    """Add the bucket's ``pivot`` to each member and filter out the pivot rows."""
    members = materialize_and_free_shuffles(members)
    pivot_expr = F.expr("min_by(doc_id, struct(-round(shared, 6), doc_id)) AS pivot")
    joined_df = members.join(
        materialize_and_free_shuffles(members.groupBy("bucket").agg(pivot_expr)),
        "bucket",
    )
    return joined_df.filter("doc_id != pivot").drop("shared")


def _links_to_pivots(
    members: DataFrame, texts: DataFrame, rules: NearDuplicateRules
) -> DataFrame:
    def verify_pairs(member_texts: list[bytes], pivot_texts: list[bytes]) -> Sequence:
        text_to_idx = {
            text: idx for idx, text in enumerate({*member_texts, *pivot_texts})
        }
        shingles = Shingles(list(text_to_idx), rules.shingle_words)
        pairs = zip(
            map(text_to_idx.get, member_texts), map(text_to_idx.get, pivot_texts)
        )
        return [[rules.links(shingles.similarity(*pair)) for pair in pairs]]

    pairs = materialize_and_free_shuffles(members.select("doc_id", "pivot").distinct())
    pivots = texts.selectExpr("doc_id AS pivot", "text AS pivot_text")
    pivots = bloom_prefilter(pivots, pairs, "pivot")
    text_pairs = sparse_join(texts, pairs, "doc_id").join(pivots, "pivot")
    verified_df = annotate(
        text_pairs,
        "linked boolean",
        lambda: verify_pairs,
        F.col("pivot_text"),
        chunk_bytes=_CHUNK_BYTES,
    )
    return verified_df.filter("linked").selectExpr("pivot AS a", "doc_id AS b")


def _links_in_blocks(
    members: DataFrame, texts: DataFrame, rules: NearDuplicateRules
) -> DataFrame:
    """Find links between the clusters that remain in each bucket after pivot verification."""
    members = materialize_and_free_shuffles(members)
    fingerprint_sql = "xxhash64(sum(hash(doc_id)), bit_xor(xxhash64(doc_id))) AS roster"
    unresolved_buckets = (
        members.groupBy("bucket", "class_id")
        .agg(F.expr("sum(load) AS load"), F.expr(fingerprint_sql))
        .groupBy("bucket")
        .agg(
            F.expr("max_by(class_id, struct(load, class_id)) AS main_class"),
            F.expr(f"ceil(max(load) / {rules.block_shingles}) AS main_blocks"),
            F.expr(
                f"ceil((sum(load) - max(load)) / {rules.block_shingles}) AS other_blocks"
            ),
            F.expr("bit_xor(roster) AS roster"),
        )
        .filter("other_blocks > 0")
    )
    # Deduplicate buckets by membership, since several bands often group the same documents.
    unresolved_buckets = materialize_and_free_shuffles(
        unresolved_buckets.dropDuplicates(["roster"])
    )
    block_assignments = members.join(unresolved_buckets, "bucket").selectExpr(
        "bucket",
        "doc_id",
        "class_id",
        """if(class_id = main_class, other_blocks + pmod(xxhash64(doc_id), main_blocks),
              pmod(xxhash64(doc_id), other_blocks)) AS block""",
        "other_blocks + if(class_id = main_class, 0, main_blocks) AS partners",
    )
    block_pair_docs = (
        sparse_join(texts, materialize_and_free_shuffles(block_assignments), "doc_id")
        .withColumn("partner", F.expr("explode(sequence(0, partners - 1))"))
        .filter("partner != block")
        .selectExpr(
            "bucket",
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
            "doc_id",
            "class_id",
            "text",
        )
    )
    by_block_pair = block_pair_docs.groupBy("bucket", "low_block", "high_block")
    links = by_block_pair.applyInArrow(
        lambda rows: _build_spanning_links(rules, rows), "a long, b long"
    )
    return links.distinct()


def _build_spanning_links(rules: NearDuplicateRules, rows: pa.Table) -> pa.Table:
    """Return a spanning forest of the clusters connected by near-duplicate pairs in ``rows``."""
    shingles = Shingles(rows["text"].to_pylist(), rules.shingle_words)
    is_candidate = rules.links(shingles.similarity_bounds())
    class_ids = rows["class_id"].to_numpy().copy()
    links = []
    for i in range(len(class_ids)):
        for j in np.flatnonzero(is_candidate[i, :i] & (class_ids[:i] != class_ids[i])):
            if class_ids[i] != class_ids[j] and rules.links(shingles.similarity(i, j)):
                low_id, high_id = sorted((class_ids[i], class_ids[j]))
                links.append({"a": low_id, "b": high_id})
                class_ids[class_ids == high_id] = low_id
    return pa.Table.from_pylist(links, pa.schema({"a": pa.int64(), "b": pa.int64()}))
