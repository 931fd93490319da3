"""Test sequence packing against the tokenizer, the capacity and a lower bound on sequence count."""

import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from math import ceil

import pytest
from hypothesis import given
from hypothesis import strategies as st

from runledger.llm import queries
from runledger.llm.packing import pack_best_fit, pack_documents, pack_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_tuples


def iter_expected_pieces(doc_id, token_ids, capacity):
    bounds = sorted({0, *range(len(token_ids), 0, -capacity)})
    for piece_index, (start, end) in enumerate(pairwise(bounds)):
        checksum = zlib.crc32(struct.pack(f"<{end - start}I", *token_ids[start:end]))
        yield doc_id, piece_index, start, end - start, checksum


def validate_and_count_sequences(packed_pieces, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    end_offsets = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def assert_valid_packing(packed_pieces, rows, encode, capacity):
    expected = [
        p
        for doc_id, text in rows
        for p in iter_expected_pieces(doc_id, encode(text) + [0], capacity)
    ]
    assert Counter(tuple(piece)[:5] for piece in packed_pieces) == Counter(expected)
    min_sequences = ceil(sum(piece.length for piece in packed_pieces) / capacity)
    assert (
        validate_and_count_sequences(packed_pieces, capacity)
        <= 1.01 * min_sequences + 1
    )


def test_sample_corpus_packing_is_near_optimal(spark, corpus_dir, corpus, encode):
    rows = [(row["doc_id"], row["text"]) for row in corpus]
    assert_valid_packing(
        queries.packed_sequences(spark, corpus_dir).collect(), rows, encode, 2048
    )


def test_packs_edge_case_duplicate_and_exact_fit_documents(
    spark, tokenizer_file, encode
):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 20_000),
        *(" a" * size for size in (14, 15, 16, 31, 32)),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(3, "one")] * 40]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_valid_packing(
        pack_documents(docs, tokenizer_file, 16).collect(), rows, encode, 16
    )
    assert pack_documents(docs.limit(0), tokenizer_file).count() == 0


def test_later_rounds_merge_underfilled_bins_from_small_partitions(spark):
    rng = random.Random(5)
    lengths = [rng.randint(1, 9) for _ in range(320)]
    pieces = make_df(spark, "item long, length long", list(enumerate(lengths)))
    packed_df, repartitioned_df = (
        pack_pieces(df, 100, items_per_partition=5, fan_in=4)
        for df in (pieces, pieces.repartition(3))
    )
    assert collect_tuples(packed_df) == collect_tuples(
        repartitioned_df
    ) and collect_tuples(packed_df, "item", "length") == collect_tuples(pieces)
    # The first round alone produces 64 bins; a perfect packing would use 16.
    assert validate_and_count_sequences(packed_df.collect(), 100) <= 22


def test_terminates_on_unmergeable_bins_and_rejects_oversized_pieces(spark):
    pieces = make_df(spark, "length long", [(6,)] * 50)
    assert (
        validate_and_count_sequences(
            pack_pieces(pieces, 10, items_per_partition=5).collect(), 10
        )
        == 50
    )
    with pytest.raises(ValueError, match="between 1 and 5"):
        pack_pieces(pieces, 5)


@given(st.lists(st.integers(1, 20)))
def test_best_fit_selects_fullest_bin_with_room(lengths):
    bin_loads = {}
    for length, bin_id, offset in zip(lengths, *pack_best_fit(lengths, 20)):
        best_load = max(
            (load for load in bin_loads.values() if load + length <= 20), default=0
        )
        assert offset == bin_loads.get(bin_id, 0) == best_load
        bin_loads[bin_id] = offset + length
