"""Small synthetic corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from collections.abc import Iterable
from functools import cache
from itertools import combinations

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from doorgrid.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER
from tests import brute_force
from tests.support import create_dataframe

BYTE_TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
PIECE_TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER)

INSULTS = ("nitwit", "blockhead", "scoundrel", "dimwitted")
_SYLLABLES = "ba de fi go ku la me no pu ra se ti vo wa xe zu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "  spaces  around\vand\fbetween \n",
    "Ünï çödé 日本語 no break line 🙂 İ",
    "nul\x00 and \x1f control <|endoftext|> <s> ▁mark",
    "x" * 70_000,
    "again " * 3_000,
]


def prose(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` synthetic words, some ending with a period."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        + rng.choice([""] * 9 + ["."])
        for _ in range(count)
    ]


def insulting(rng: random.Random, count: int) -> list[str]:
    words = prose(rng, count)
    for insult in rng.sample(INSULTS, 2):
        words.insert(rng.randrange(count), insult)
    return words


def corpus(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return create_dataframe(spark, "doc_id long, text string", records)


def make_edge_case_records() -> list[tuple]:
    """Build records with edge-case texts, a very long text, and null, extreme or duplicate IDs."""
    rng = random.Random(0)
    shared_text, other_text = (" ".join(prose(rng, 60)) for _ in range(2))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (20, " ".join(prose(rng, 40_000)) + f" {shared_text}"),
        *[
            (21, shared_text),
            (21, shared_text),
            (22, other_text),
            (22, f"tied {other_text} {shared_text}"),
        ],
        *[
            (None, shared_text),
            (None, None),
            (-(2**63), other_text[:200]),
            (2**63 - 1, other_text),
        ],
    ]


@cache
def _load_byte_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(BYTE_TOKENIZER_PATH)


@cache
def _load_piece_tokenizer() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=PIECE_TOKENIZER_PATH)


def byte_ids(text: str | None) -> list[int]:
    return _load_byte_tokenizer().encode(text or "", add_special_tokens=False).ids


def piece_ids(text: str | None) -> list[int]:
    return _load_piece_tokenizer().encode(text or "")


def unpacked(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def windows(words: list[str], ngram_size: int) -> list[tuple]:
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


def remove_duplicate_spans(records: list[tuple], ngram_size: int = 13) -> list[tuple]:
    """Return ``(doc_id, remaining words)`` per record, dropping n-grams found under a lower ID."""
    min_doc_ids: dict[tuple, int] = {}
    for doc_id, text in records:
        for ngram in (
            windows(split_words(text), ngram_size) if doc_id is not None else []
        ):
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    result = []
    for doc_id, text in records:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(windows(words, ngram_size)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed_positions.update(range(start, start + ngram_size))
        result.append(
            (
                doc_id,
                tuple(w for i, w in enumerate(words) if i not in removed_positions),
            )
        )
    return result


def find_contamination(
    text: str | None, benchmark_items: list[tuple], ngram_size: int = 10
) -> tuple[set, list]:
    """Return the positions of contaminated words and the IDs of the matching benchmark items."""
    words = split_normalized_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark_items:
        if length := min(ngram_size, len(split_normalized_words(item_text))):
            item_ngrams = set(windows(split_normalized_words(item_text), length))
            for start, ngram in enumerate(windows(words, length)):
                if ngram in item_ngrams:
                    matched_positions.update(range(start, start + length))
                    matched_ids.add(item_id)
    return matched_positions, sorted(str(item_id) for item_id in matched_ids - {None})


def shingle_counts(text: str | None, shingle_size: int = 5) -> Counter:
    words = split_words((text or "").encode().lower().decode())
    return Counter(windows(words, shingle_size) or [tuple(words)])


def probability_jaccard(x: Counter, y: Counter) -> float:
    weights = Counter((x[j], y[j]) for j in x.keys() | y.keys())
    return sum(
        1 / sum(n * max(a / x[i], b / y[i]) for (a, b), n in weights.items())
        for i in x.keys() & y.keys()
    )


def cluster_near_duplicates(records: list[tuple], threshold: float = 0.8) -> dict:
    """Map each ``doc_id`` to its near-duplicate cluster by comparing all pairs."""
    doc_shingles = [
        (doc_id, shingle_counts(text)) for doc_id, text in records if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(doc_shingles, 2)
        if not x.keys().isdisjoint(y) and probability_jaccard(x, y) >= threshold - 1e-9
    ]
    return brute_force.components({doc_id for doc_id, _ in doc_shingles}, edges)


def compute_base_metrics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(windows(words, 3))
    repeat_starts = [
        start
        for start, trigram in enumerate(windows(words, 3))
        if trigram_counts[trigram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    }
