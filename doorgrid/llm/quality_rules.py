"""Rule-based quality filtering using only built-in Spark functions.

A document must pass two base rules on length and repetition. In addition, its hashed unigrams and
bigrams must not be much less likely in trusted text than in the raw corpus (Xie et al., 2023).
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorgrid.llm.frames import temp_column_name

# Store log ratios as integer millionths of a nat so per-document sums are exact in any order.
_UNITS_PER_NAT = 1_000_000
# Maximum number of trusted ids to broadcast; larger sets use a shuffle join.
_BROADCAST_IDS = 2_000_000

_WORD = r"[^\x20\x09-\x0D]"
_WORDS = f"regexp_extract_all(coalesce(text, ''), r'{_WORD}+', 0)"

# Each expression can reference earlier ones by name in braces. Sorting a text's trigrams makes
# duplicates adjacent; each repeated trigram then counts only words not covered by the previous one.
_MEASURES = {
    "words": _WORDS,
    "n_words": "bigint(size({words}))",
    "word_chars": "bigint(length(array_join({words}, '')))",
    "n_symbols": "bigint(regexp_count(coalesce(text, ''), '[#*$%&|<>]'))",
    "lines": rf"filter(split(coalesce(text, ''), '\n'), line -> line RLIKE r'{_WORD}')",
    "n_dup_lines": "bigint(size({lines}) - size(array_distinct({lines})))",
    "n_windows": "int(greatest({n_words} - 2, 0))",
    "windows": """sort_array(cast(arrays_zip(
        slice({words}, 1, {n_windows}), slice({words}, 2, {n_windows}),
        slice({words}, 3, {n_windows}), slice(sequence(0, {n_windows}), 1, {n_windows})
        ) AS array<struct<a: string, b: string, c: string, at: int>>))""",
    "ties": """filter(slice(sequence(0, {n_windows}), 2, greatest({n_windows} - 1, 0)), i ->
        {windows}[i].c = {windows}[i - 1].c AND {windows}[i].b = {windows}[i - 1].b
        AND {windows}[i].a = {windows}[i - 1].a)""",
    "starts": """sort_array(flatten(
        transform({ties}, i -> array({windows}[i - 1].at, {windows}[i].at))))""",
    "n_repeat_words": """aggregate(
        transform({starts}, (at, i) -> least(at - get({starts}, i - 1), 3)),
        0L, (n, m) -> n + m)""",
}
BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and model parameters for the quality filter.

    Attributes:
        min_words: Minimum number of words per document.
        max_repeat_percent: Maximum percentage of words covered by repeated trigrams.
        min_log_ratio: Minimum mean log-likelihood ratio per n-gram, in nats.
        buckets: Number of n-gram hash buckets, which determines the model size.
        smoothing: Pseudocount added to each bucket's trusted count and to its corpus count after
            scaling to the trusted size. Downweights rare n-grams when trusted text is scarce.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.12
    buckets: int = 1 << 16
    smoothing: float = 10.0


def select_trusted(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``trusted_ids``."""
    trusted_ids = trusted_ids.select("doc_id")
    should_broadcast = trusted_ids.count() <= _BROADCAST_IDS
    return docs.join(
        F.broadcast(trusted_ids) if should_broadcast else trusted_ids,
        "doc_id",
        "left_semi",
    )


def apply_quality_rules(
    docs: DataFrame, trusted_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and flags, scoring each document against ``trusted_docs`` and ``docs``.

    Words are split on ASCII whitespace. Adds ``n_words``; ``word_chars``; ``n_symbols``, the count
    of ``#*$%&|<>`` characters; ``n_dup_lines``, non-blank lines that duplicate an earlier line;
    ``n_repeat_words``, words covered by a repeated trigram; ``base_failed``; ``log_ratio``, the
    mean over the document's n-grams; and ``kept``. Only per-bucket counts are shuffled.

    A null or empty text has zero counts and a log ratio of 0, and fails the base rules. Long texts
    are not truncated. The log ratio threshold is inclusive. Duplicate rows are each counted and get
    the same result. With no trusted text every log ratio is 0, and empty input gives empty output.
    Other columns are preserved, including nulls, unless they share a name with an output column.
    """
    ratio_lookup = _array_literal(
        docs.sparkSession, bucket_log_ratios(docs, trusted_docs, rules)
    )
    prefix = temp_column_name()
    metrics_df = _with_intermediate_columns(docs, _MEASURES, prefix)
    metric_cols = {name: F.col(prefix + name) for name in _MEASURES}

    buckets = F.flatten(
        F.zip_with(
            *_words_and_successors(metric_cols["words"]), _make_ngram_hasher(rules)
        )
    )
    log_ratio_sum = F.aggregate(
        buckets, F.lit(0).cast("long"), lambda acc, bucket: acc + ratio_lookup[bucket]
    )
    log_ratio = log_ratio_sum / (
        _UNITS_PER_NAT * F.greatest(2 * metric_cols["n_words"], F.lit(1))
    )
    too_repetitive = (
        100 * metric_cols["n_repeat_words"]
        > rules.max_repeat_percent * metric_cols["n_words"]
    )
    output_cols = {name: metric_cols[name] for name in BASE_MEASURES} | {
        "base_failed": (metric_cols["n_words"] < rules.min_words) | too_repetitive,
        "log_ratio": log_ratio,
    }
    passes_filter = ~F.col("base_failed") & (F.col("log_ratio") >= rules.min_log_ratio)
    scored_df = metrics_df.withColumns(output_cols).withColumn("kept", passes_filter)
    return scored_df.drop(*(prefix + name for name in _MEASURES))


def bucket_log_ratios(
    docs: DataFrame, trusted_docs: DataFrame, rules: QualityRules
) -> Sequence[int]:
    """Return each bucket's trusted-to-corpus log probability ratio, in millionths of a nat."""
    corpus_counts, trusted_counts = (
        _bucket_counts(texts, rules) for texts in (docs, trusted_docs)
    )
    scale = sum(trusted_counts.values()) / max(sum(corpus_counts.values()), 1)
    log_ratios = [0] * rules.buckets
    for bucket, count in corpus_counts.items():
        ratio = (trusted_counts.get(bucket, 0) + rules.smoothing) / (
            count * scale + rules.smoothing
        )
        log_ratios[bucket] = round(math.log(ratio) * _UNITS_PER_NAT)
    return log_ratios


def _bucket_counts(texts: DataFrame, rules: QualityRules) -> dict[int, int]:
    words, next_words = _words_and_successors(F.col("words"))
    bigrams = texts.selectExpr(f"{_WORDS} AS words").select(
        F.inline_outer(F.arrays_zip(words, next_words)).alias("word", "following")
    )
    ngram_bucket = F.explode(
        _make_ngram_hasher(rules)(F.col("word"), F.col("following"))
    )
    buckets = bigrams.filter("word IS NOT NULL").select(ngram_bucket.alias("bucket"))
    return dict(buckets.groupBy("bucket").count().collect())


def _words_and_successors(words: Column) -> tuple[Column, Column]:
    return words, F.slice(words, 2, F.size(words))


def _make_ngram_hasher(rules: QualityRules) -> Callable[[Column, Column], Column]:
    """Return a function that maps a word and the next word to unigram and bigram buckets.

    The last word of a text is paired with an end-of-text sentinel.
    """

    def hash_ngrams(word: Column, next_word: Column) -> Column:
        hashes = F.hash(word), F.hash(word, F.coalesce(next_word, F.lit(" ")))
        return F.array(*(F.pmod(value, F.lit(rules.buckets)) for value in hashes))

    return hash_ngrams


def _with_intermediate_columns(
    df: DataFrame, expressions: Mapping[str, str], prefix: str
) -> DataFrame:
    """Add each expression as a separate column so Spark evaluates it only once per row."""
    column_names = {name: prefix + name for name in expressions}
    for name, sql in expressions.items():
        df = df.withColumn(column_names[name], F.expr(sql.format(**column_names)))
    return df


def _array_literal(spark: SparkSession, values: Sequence[int]) -> Column:
    """Build a single array literal, transferring the values to the JVM in bulk.

    Calling ``lit`` on a Python list would create one expression per element.
    """
    sc = spark.sparkContext
    java_array = sc._gateway.new_array(sc._jvm.int, len(values))
    byte_buffer = sc._jvm.java.nio.ByteBuffer.wrap(
        struct.pack(f">{len(values)}i", *values)
    )
    byte_buffer.asIntBuffer().get(java_array)
    return F.lit(java_array)
