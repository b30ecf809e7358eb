"""Test token counts, token files and packing using reference tokenizers and round trips."""

import os
import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from doorgrid.llm import packing, simple8b
from doorgrid.llm.arrays import MemoizedArrayFunction
from doorgrid.llm.packing import (
    OpenBins,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from doorgrid.llm.token_counts import count_tokens
from doorgrid.llm.token_files import read_token_files, write_token_files
from doorgrid.llm.tokenizing import encoder_factory
from tests.llm.support import (
    BYTE_TOKENIZER_PATH,
    PIECE_TOKENIZER_PATH,
    byte_ids,
    corpus,
    make_edge_case_records,
    piece_ids,
    prose,
    unpacked,
)
from tests.support import assert_same_rows, group_records, rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r'.,!_09aZé日▁ \u0085 　\x1c",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=25
    ).map("".join)
)

BYTE_ENCODER = encoder_factory(BYTE_TOKENIZER_PATH)()
PIECE_ENCODER = encoder_factory(PIECE_TOKENIZER_PATH)()


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS)
def test_splitting_at_safe_boundaries_preserves_token_ids(texts):
    encoded = [text.encode() for text in texts]
    for encoder, reference_encode in (
        (BYTE_ENCODER, byte_ids),
        (PIECE_ENCODER, piece_ids),
    ):
        ids, lengths = encoder.encode(encoded, 7)
        assert ids.tolist() == [
            token_id for text in texts for token_id in [*reference_encode(text), 7]
        ]
        assert encoder.count(encoded).tolist() == (lengths - 1).tolist()
        assert (lengths - 1).tolist() == [len(reference_encode(text)) for text in texts]


def test_tokenizer_without_known_boundaries_encodes_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Don't  split,\nthis", "", " "]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    counts = encoder_factory(path)().count([text.encode() for text in texts])
    assert counts.tolist() == [len(encoding) for encoding in expected]
    with pytest.raises(ValueError, match="neither"):
        encoder_factory("vocabulary.txt")


def test_memoized_function_caches_results_up_to_capacity():
    cache_misses = []
    memoized = MemoizedArrayFunction(
        lambda keys: cache_misses.extend(keys.to_pylist()) or keys.cast(pa.string()),
        capacity=2,
    )
    for keys in ([1, 2, 1, 3], [3, 2, 1]):
        assert memoized(pa.array(keys)).to_pylist() == list(map(str, keys))
    assert cache_misses == [1, 2, 3, 3]


@pytest.mark.parametrize(
    ("file", "library"),
    [(BYTE_TOKENIZER_PATH, byte_ids), (PIECE_TOKENIZER_PATH, piece_ids)],
)
def test_token_counts_match_reference_tokenizer_on_edge_cases(spark, file, library):
    actual = rows(
        count_tokens(corpus(spark, make_edge_case_records()), file, batch_bytes=1000)
    )
    assert len(actual) == len(make_edge_case_records())
    for row in actual:
        assert row["n_tokens"] == len(library(row["text"]))
        assert row["n_bytes"] == len((row["text"] or "").encode())


RUNS = st.tuples(st.integers(0, 64), st.integers(1, 700))


@settings(deadline=None, database=None)
@given(st.lists(RUNS, max_size=8), st.integers(0, 99))
def test_simple8b_round_trips_full_array_and_individual_blocks(runs, seed):
    rng = random.Random(seed)
    values = [rng.getrandbits(bits) for bits, count in runs for _ in range(count)]
    ids = np.array(values, np.uint64).view(np.int64)
    packed = simple8b.encode(ids)
    block_size = simple8b.BLOCK_IDS
    assert simple8b.decode(packed).tolist() == ids.tolist()
    for block in range(len(packed.word_offsets) - 1):
        expected = ids[block * block_size : (block + 1) * block_size]
        assert simple8b.decode(packed, block, block + 1).tolist() == expected.tolist()


def test_simple8b_packs_greedily_and_escapes_out_of_range_values():
    ids = (
        [0] * 360 + [1] * 60 + [4095] * 5 + [50_256] * 3 + [2**60 - 2, 2**60 - 1, -100]
    )
    packed = simple8b.encode(np.array(ids))
    assert (packed.words.view(np.uint64) >> 60).tolist() == [
        0,
        1,
        2,
        11,
        13,
        15,
        15,
        15,
    ]
    assert packed.escapes.tolist() == [2**60 - 1, -100]
    assert simple8b.decode(packed).tolist() == ids


def test_token_files_round_trip_edge_cases_in_sorted_order(cluster_like, tmp_path):
    output_dir = str(tmp_path / "token files")
    records = make_edge_case_records()
    write_token_files(
        corpus(cluster_like, records[::-1]),
        output_dir,
        BYTE_TOKENIZER_PATH,
        0,
        shard_bytes=80_000,
    )
    assert len(list(Path(output_dir).glob("*.s8b"))) > 2
    # Simulate a partial shard left by a failed task, using dummy content.
    Path(output_dir, "shard-000000-stray.s8b").write_bytes(b"half a file")

    records.sort(key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode()))
    expected = [[*byte_ids(text), 0] for _, text in records]
    actual = rows(read_token_files(cluster_like, output_dir).orderBy("start"))
    assert [row["doc_id"] for row in actual] == [doc_id for doc_id, _ in records]
    assert [unpacked(row["ids"]) for row in actual] == expected
    end_offsets = [row["start"] + row["n_tokens"] for row in actual]
    assert end_offsets == list(accumulate(map(len, expected)))


def test_corrupt_token_files_raise_on_read_and_can_be_overwritten(spark, tmp_path):
    write_token_files(
        corpus(spark, [(1, "first")]), str(tmp_path), BYTE_TOKENIZER_PATH, 0
    )
    (shard_path,) = tmp_path.glob("*.s8b")
    shard_path.write_bytes(shard_path.read_bytes()[:-3])
    with pytest.raises(PySparkException):
        rows(read_token_files(spark, str(tmp_path)))
    write_token_files(corpus(spark, []), str(tmp_path), BYTE_TOKENIZER_PATH, 0)
    assert rows(read_token_files(spark, str(tmp_path))) == []


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_open_bins_use_best_fit_and_evict_fullest_bin(lengths, max_open_bins):
    bins, free_capacities, used_by_bin = OpenBins(20, max_open_bins), [], Counter()
    for length in lengths:
        free = min(
            (capacity for capacity in free_capacities if capacity >= length), default=20
        )
        if free < 20:
            free_capacities.remove(free)
        elif len(free_capacities) == max_open_bins and length < 20:
            free_capacities.remove(min(free_capacities))
        free_capacities += [free - length] * (free > length)
        bin_id, offset = bins.place(length)
        assert offset == 20 - free == used_by_bin[bin_id]
        used_by_bin[bin_id] += length


def test_packed_sequences_round_trip_all_documents(spark, cluster_like):
    rng = random.Random(1)
    records = make_edge_case_records() + [
        (n, " ".join(prose(rng, rng.randrange(40)))) for n in range(30, 600)
    ]

    def pack_corpus(session):
        pieces_df = split_into_pieces(
            corpus(session, records), BYTE_TOKENIZER_PATH, 2, 64
        )
        return pack_pieces(pieces_df, len(records), 64, open_bins=100)

    packed_pieces = rows(pack_corpus(spark))
    sequences = group_records(
        rows(assemble_sequences(pack_corpus(cluster_like))), "sequence_id"
    )
    for sequence_id, pieces in group_records(packed_pieces, "sequence_id").items():
        ids = unpacked(sequences[sequence_id][0]["ids"])
        assert sum(piece["length"] for piece in pieces) == len(ids) <= 64
        for piece in pieces:
            assert ids[piece["offset"] :][: piece["length"]] == unpacked(piece["ids"])

    expected = Counter()
    for doc_id, text in records:
        ids = (*byte_ids(text), 2)
        for piece, end in enumerate(range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)):
            expected[doc_id, piece, max(end - 64, 0), ids[max(end - 64, 0) : end]] += 1
    actual = [
        (p["doc_id"], p["piece"], p["start"], tuple(unpacked(p["ids"])))
        for p in packed_pieces
    ]
    assert Counter(actual) == expected
    short_pieces = [piece for piece in packed_pieces if piece["length"] < 64]
    assert (
        len(group_records(short_pieces, "sequence_id"))
        <= 1.08 * sum(p["length"] for p in short_pieces) / 64
    )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_duplicate_doc_ids_do_not_skew_packing_streams(spark, doc_id):
    pieces_df = spark.range(1000).select(
        F.lit(doc_id).cast("long").alias("doc_id"),
        F.lit(0).alias("piece"),
        F.lit(8).alias("length"),
        F.encode(F.hex("id"), "utf-8").alias("ids"),
    )
    packed_pieces = rows(pack_pieces(pieces_df, 1000, 8, open_bins=50))
    stream_sizes = Counter(
        piece["sequence_id"] >> packing._SEQUENCE_BITS for piece in packed_pieces
    )
    assert stream_sizes.total() == 1000 and max(stream_sizes.values()) < 150


def test_pack_pieces_is_idempotent(spark):
    pieces_df = split_into_pieces(
        corpus(spark, [(1, "a b c d e"), (2, "f")]), BYTE_TOKENIZER_PATH, 2, 4
    )
    packed_df = pack_pieces(pieces_df.withColumn("odd`name", F.lit("mine")), 2, 4)
    assert_same_rows(rows(pack_pieces(packed_df, 2, 4)), rows(packed_df))
