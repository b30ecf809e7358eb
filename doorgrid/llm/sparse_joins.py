"""Bloom filter joins that reduce shuffling when most rows have no match.

When the smaller side (``few``) is too large to broadcast, a regular join shuffles all of the larger
side (``rows``). These joins broadcast a Bloom filter of the join keys instead, and only rows that
pass it reach the exact join. The filter size is capped, so with very many keys more rows are
shuffled, but the result is the same.

The smaller side is scanned several times, so it should be materialized.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorgrid.llm.frames import temp_column_name

# Maximum filter size in 64-bit words. Below this cap, the false positive rate is about 1 in 200.
FILTER_WORDS = 1 << 19
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def sparse_join(rows: DataFrame, few: DataFrame, *keys: str) -> DataFrame:
    """Inner join ``rows`` and ``few`` on ``keys``, prefiltering ``rows`` with a Bloom filter."""
    return bloom_prefilter(rows, few, *keys).join(few, list(keys))


def sparse_anti_join(rows: DataFrame, few: DataFrame, *keys: str) -> DataFrame:
    """Return the ``rows`` whose ``keys`` have no match in ``few``."""
    probed_df, might_match = _probe_bloom_filter(rows, few, keys)
    # Use an outer join because Spark would push an anti join down below the Bloom filter.
    matched_col = temp_column_name()
    keys_df = few.select(*keys, F.lit(True).alias(matched_col)).distinct()
    false_positives = (
        probed_df.filter(might_match)
        .join(keys_df, list(keys), "left")
        .filter(F.isnull(matched_col))
    )
    return (
        probed_df.filter(~might_match)
        .select(rows.columns)
        .union(false_positives.select(rows.columns))
    )


def bloom_prefilter(rows: DataFrame, few: DataFrame, *keys: str) -> DataFrame:
    """Keep ``rows`` whose ``keys`` are in ``few``, plus false positives, without shuffling them."""
    probed_df, might_match = _probe_bloom_filter(rows, few, keys)
    return probed_df.filter(might_match).select(rows.columns)


def _probe_bloom_filter(
    rows: DataFrame, few: DataFrame, keys: tuple[str, ...]
) -> tuple[DataFrame, Column]:
    """Return ``rows`` joined to their Bloom filter words, and the membership predicate."""
    if rows.select(*keys).dtypes != few.select(*keys).dtypes:
        raise TypeError(
            "keys hash alike only if they have the same types on both sides"
        )
    key_hash = F.xxhash64(*keys)
    word_col = temp_column_name()
    bits_col = temp_column_name()
    n_words = min(few.count() // _KEYS_PER_WORD + 1, FILTER_WORDS)
    word_idx = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_words
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    one = F.lit(1).cast("long")
    key_mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )

    bloom_df = few.groupBy(word_idx.alias(word_col)).agg(
        F.bit_or(key_mask).alias(bits_col)
    )
    probed_df = rows.withColumn(word_col, word_idx).join(
        F.broadcast(bloom_df), word_col, "left"
    )
    return probed_df, F.col(bits_col).bitwiseAND(key_mask).eqNullSafe(key_mask)
