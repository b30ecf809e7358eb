"""Test near-duplicate detection, passage deduplication and decontamination against brute force."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorgrid.llm import near_duplicates, repeated_passages
from doorgrid.llm.arrays import concat_ranges
from doorgrid.llm.decontamination import decontaminate
from doorgrid.llm.fm_index import FMIndex, suffix_array
from doorgrid.llm.near_duplicates import (
    NearDuplicateRules,
    drop_near_duplicates,
    group_near_duplicates,
)
from doorgrid.llm.probminhash import Shingles
from doorgrid.llm.records import pack, unpack
from doorgrid.llm.repeated_passages import remove_repeated_passages
from doorgrid.llm.words import Words
from tests.llm import support
from tests.llm.support import (
    corpus,
    make_edge_case_records,
    split_normalized_words,
    prose,
    split_words,
)
from tests.support import create_dataframe, rows

SMALL_VOCAB_TEXTS = st.lists(st.sampled_from(["a", "B", "b", "c"]), max_size=30).map(
    " ".join
)
LONGS = st.integers(-(2**63), 2**63 - 1)


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.randrange(10**6)}"
    return words


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\0 \n", max_size=40) | st.text("ab", min_size=15, max_size=26))
)
def test_word_hashes_match_only_for_equal_words(texts):
    words = Words([text.encode() for text in texts])
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert words.strings().to_pylist() == expected
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(LONGS, LONGS, LONGS)), st.sampled_from([1, 5, 10**7]))
def test_pack_unpack_round_trips_records_by_bucket(records, num_buckets):
    matrix = np.array(records, np.int64).reshape(-1, 3).T
    chunks = np.array_split(matrix, 2, axis=1)
    packed = pa.Table.from_batches(
        pack(chunk, chunk[0].view(np.uint64), num_buckets) for chunk in chunks
    )
    by_bucket = {}
    for i, bucket in enumerate(packed["bucket"].to_pylist()):
        by_bucket.setdefault(bucket, []).append(packed.slice(i, 1))
    actual = [
        (bucket, tuple(record))
        for bucket, slices in by_bucket.items()
        for record in unpack(pa.concat_tables(slices), 3).T.tolist()
    ]
    assert sorted(actual) == sorted(
        (record[0] % 2**64 % num_buckets, record) for record in records
    )


@settings(deadline=None, database=None)
@given(SMALL_VOCAB_TEXTS, SMALL_VOCAB_TEXTS)
def test_similarity_matches_probability_jaccard_and_respects_upper_bound(left, right):
    shingles = Shingles([left.encode(), right.encode()], 2)
    expected = support.probability_jaccard(
        *(support.shingle_counts(t, 2) for t in (left, right))
    )
    assert shingles.similarity(0, 1) == pytest.approx(expected)
    assert shingles.similarity_bounds()[0, 1] >= expected


@pytest.mark.parametrize(
    "texts",
    [
        [b"a " * 30 + b"b c d", b"a b c " + b"d " * 30],
        [b"a " * 30 + b"b c d", b"a " * 30 + b"e f g"],
        [b"a b c", b"a a b b c c"],
        [" ".join(map(str, range(start, start + 900))).encode() for start in (0, 100)],
    ],
)
def test_signature_match_rate_approximates_weighted_similarity(texts):
    shingles = Shingles(texts, 1)
    left, right = shingles.signatures(4096)
    assert np.mean(left == right) == pytest.approx(shingles.similarity(0, 1), abs=0.025)
    assert Shingles(texts[:1], 1).signatures(4096)[0].tolist() == left.tolist()


@pytest.mark.parametrize("block_shingles", [4_000, 1 << 17])
def test_near_duplicate_clusters_match_brute_force(cluster_like, block_shingles):
    rng = random.Random(2)
    passage, common_doc, edited_doc = (prose(rng, 100) for _ in range(3))
    # Fill the LSH buckets with similar texts that mostly fall below the similarity threshold.
    texts = [passage + prose(rng, rng.randint(10, 30)) for _ in range(50)]
    texts += [text[:-1] for text in texts[20:30]]
    texts += [common_doc] * 40 + [
        apply_random_edits(rng, common_doc, rng.randint(1, 3)) for _ in range(40)
    ]
    texts += [edited_doc := apply_random_edits(rng, edited_doc, 2) for _ in range(15)]
    texts += [prose(rng, 50) for _ in range(20)]
    ids = rng.sample(range(100, 1000), len(texts))
    records = [*make_edge_case_records(), *zip(ids, map(" ".join, texts))]

    rules = NearDuplicateRules(block_shingles=block_shingles)
    actual = rows(group_near_duplicates(corpus(cluster_like, records), rules))
    assert len(actual) == len(records)
    expected = support.cluster_near_duplicates(records) | {None: None}
    assert {row["doc_id"]: row["class_id"] for row in actual} == expected


def test_shared_passage_and_large_cluster_resolve_without_block_search(
    spark, monkeypatch
):
    rng = random.Random(10)
    passage = prose(rng, 100)
    original = prose(rng, 100)
    texts = [passage + prose(rng, 30) for _ in range(100)]
    texts += [apply_random_edits(rng, original, 2) for _ in range(100)] + [original]

    def stub_block_search(members_df, *_):
        assert {row["class_id"] for row in rows(members_df)} == {100}
        return create_dataframe(spark, "a long, b long", [])

    monkeypatch.setattr(near_duplicates, "_links_in_blocks", stub_block_search)
    actual = rows(group_near_duplicates(corpus(spark, enumerate(map(" ".join, texts)))))
    assert all(row["class_id"] == min(row["doc_id"], 100) for row in actual)


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(14)]
    at_threshold = " ".join(words[:12])
    below_threshold = " ".join(words[3:])
    records = [
        (1, " ".join(words)),
        (2, at_threshold.upper()),
        (3, below_threshold),
        (3, below_threshold),
        (4, "b"),
    ]
    records += [
        (4, "a"),
        (5, None),
        (6, " "),
        (None, below_threshold),
        (None, below_threshold),
    ]
    actual = Counter(
        tuple(r.values()) for r in rows(drop_near_duplicates(corpus(spark, records)))
    )
    assert actual == Counter(
        [records[0], (3, below_threshold), (4, "a"), (5, None), *records[-2:]]
    )


@pytest.mark.parametrize(("window", "vocabulary"), [(13, None), (4, "abcdef")])
def test_repeated_passage_removal_matches_brute_force(cluster_like, window, vocabulary):
    rng = random.Random(3)

    def make_words(count):
        return rng.choices(vocabulary, k=count) if vocabulary else prose(rng, count)

    passages = [make_words(count) for count in (12, 13, 14, 27, 90)]

    def make_document():
        words = make_words(rng.randrange(20))
        for passage in rng.choices(passages, k=rng.randrange(4)):
            start = rng.choice([0, rng.randrange(len(passage))])
            words += passage[start:] + make_words(rng.randrange(3))
        return "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)

    records = make_edge_case_records() + [
        (n, make_document()) for n in rng.sample(range(30, 900), 300)
    ]
    cleaned_df = remove_repeated_passages(
        corpus(cluster_like, records), window, 20_000, 5_000
    )
    actual = rows(cleaned_df)
    doc_counts = Counter(
        (row["doc_id"], tuple(split_words(row["kept_text"]))) for row in actual
    )
    assert doc_counts == Counter(support.remove_duplicate_spans(records, window))
    for row in actual:
        assert row["n_words"] - row["n_removed"] == len(split_words(row["kept_text"]))
        assert row["n_removed"] == sum(
            span["end"] - span["start"] for span in row["spans"]
        )
        assert row["n_removed"] or row["kept_text"] == (row["text"] or "")


def test_passage_removal_preserves_surrounding_newlines(spark):
    docs = corpus(spark, [(1, "b c d"), (2, "a\nb c d\ne b c d f")])
    second_doc = rows(remove_repeated_passages(docs, window=3).filter("doc_id = 2"))[0]
    assert second_doc["kept_text"] == "a\n\ne f"
    assert second_doc["spans"] == [{"start": 1, "end": 4}, {"start": 5, "end": 8}]


def test_passage_in_every_document_does_not_skew_buckets():
    chunks = [
        pa.record_batch({"doc_id": range(start, start + 50), "text": [b"a b c"] * 50})
        for start in range(0, 2000, 50)
    ]
    bucket_sizes = Counter()
    for batch in repeated_passages._partition_fingerprints(3, 1000, chunks):
        bucket_sizes.update(
            {row["bucket"]: len(row["records"]) for row in batch.to_pylist()}
        )
    assert max(bucket_sizes.values()) < bucket_sizes.total() / 10


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=150), st.lists(st.integers(1, 4), min_size=1)
)
def test_fm_index_locates_all_occurrences(text, phrase):
    terminated = [*text, 0]
    expected_order = sorted(range(len(terminated)), key=lambda pos: terminated[pos:])
    assert suffix_array(np.array(terminated)).tolist() == expected_order
    index = FMIndex(np.array(text, int))
    query = np.array([symbol * (symbol in text) for symbol in phrase])
    actual = index.locate(
        concat_ranges(*index.search(query, np.array([0]), np.array([len(phrase)])))
    )
    assert sorted(actual) == [
        pos for pos in range(len(text)) if text[pos:][: len(phrase)] == phrase
    ]


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_decontamination_matches_brute_force(cluster_like, block_bytes):
    rng = random.Random(4)
    long_item = prose(rng, 30)
    short_item = prose(rng, 10)
    items = [
        (10, " ".join(long_item)),
        (9, " ".join(long_item[5:20])),
        (2, " ".join(short_item)),
        (3, "Ünï ÇÖDÉ"),
    ]
    items += [(4, "AGAIN, again"), (4, "ONE"), (5, None), (6, "?!")]
    items += [(None, "tied"), (7, "Ünï çödé")]
    records = make_edge_case_records() + [
        (30, " ".join(short_item[:5])),
        (31, " ".join(short_item[5:])),
    ]
    for doc_id in range(40, 120):
        leaked_words = long_item[rng.randrange(20) :][
            : rng.randint(8, 14)
        ] + short_item * rng.randrange(3)
        text = rng.choice([" ", "-", ",\n"]).join(prose(rng, doc_id % 3) + leaked_words)
        records.append((doc_id, rng.choice([text, text.upper()])))

    benchmark_df = create_dataframe(
        cluster_like, "item_id long, text string", items * 2
    )
    docs = corpus(cluster_like, records)
    actual = rows(
        decontaminate(docs, benchmark_df, shard_bytes=3000, block_bytes=block_bytes)
    )
    assert len(actual) == len(records)
    for row in actual:
        hit_positions, item_ids = support.find_contamination(row["text"], items)
        words = split_normalized_words(row["text"])
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(words),
            len(hit_positions),
            item_ids,
        )
        assert [span["start"] for span in row["spans"]] == sorted(
            hit_positions - {pos + 1 for pos in hit_positions}
        )
        assert split_normalized_words(row["kept_text"]) == [
            w for pos, w in enumerate(words) if pos not in hit_positions
        ]


def test_empty_benchmark_yields_no_contamination(spark):
    benchmark_df = create_dataframe(spark, "item_id long, text string", [])
    (row,) = rows(decontaminate(corpus(spark, [(1, "two words")]), benchmark_df))
    assert (row["n_words"], row["n_hit"], row["kept_text"]) == (2, 0, "two words")
