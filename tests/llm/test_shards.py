"""Test token shard round trips and the permutation that shuffles their sequences."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runledger.llm import queries
from runledger.llm.permutation import FeistelPermutation
from runledger.llm.shards import ShardLayout, read_shards, read_slots, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_tuples

END_OF_TEXT = queries.END_OF_TEXT


@settings(deadline=None)
@given(st.integers(1, 3000), st.integers())
def test_permutation_is_bijective_and_round_trips(size, key):
    permutation = FeistelPermutation(size, key)
    indices = list(range(size))
    slots = permutation.forward(indices)
    assert sorted(slots) == indices == permutation.backward(slots).tolist()


def test_permutation_is_uncorrelated_with_input_order_and_other_keys():
    indices = np.arange(20_000)
    slots_a, slots_b = (
        FeistelPermutation(len(indices), key).forward(indices) for key in (0, 1)
    )
    correlations = np.corrcoef(
        [indices, slots_a, np.roll(slots_a, 1), slots_b]
    ) - np.eye(4)
    assert np.abs(correlations).max() < 0.03
    large_permutation = FeistelPermutation(10**15, 0)
    assert (
        large_permutation.backward(large_permutation.forward(indices)).tolist()
        == indices.tolist()
    )
    with pytest.raises(ValueError):
        large_permutation.forward([-1])


def test_sample_corpus_is_stored_one_sequence_per_slot(
    spark, corpus_dir, corpus, encode
):
    stream = [token for row in corpus for token in (*encode(row["text"]), END_OF_TEXT)]
    sequences = np.array(stream + [END_OF_TEXT] * (-len(stream) % 2048), "<u2").reshape(
        -1, 2048
    )
    stored_rows = sorted(queries.training_shards(spark, corpus_dir).collect())
    assert [row.slot for row in stored_rows] == sorted(
        row.sequence for row in stored_rows
    )
    assert [row.byte_offset for row in stored_rows] == list(
        range(0, sequences.nbytes, 4096)
    )
    assert all(
        row.ids_crc32 == zlib.crc32(sequences[row.sequence]) for row in stored_rows
    )
    assert sum(row.n_tokens for row in stored_rows) == len(stream)


def test_shards_round_trip_and_are_independent_of_partitioning(
    spark, tmp_path, tokenizer_file, encode, configure
):
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 400)]),
        *[(10**12, "twice")] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows[::-1]))
    output_dir = str(tmp_path / "one")
    options = {"sequence_length": 16, "sequences_per_shard": 11, "key": 7}
    layout = write_shards(docs, output_dir, tokenizer_file, END_OF_TEXT, **options)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 2,
        }
    )
    repartitioned_dir = str(tmp_path / "two")
    write_shards(
        docs.repartition(3),
        repartitioned_dir,
        tokenizer_file,
        END_OF_TEXT,
        passes=1,
        **options,
    )

    paths_per_run = (sorted(tmp_path.glob(f"{name}/*.bin")) for name in ("one", "two"))
    shards, repartitioned_shards = (
        [path.read_bytes() for path in paths] for paths in paths_per_run
    )
    assert (
        shards == repartitioned_shards
        and len(shards) == layout.shards > 3
        and ShardLayout.of(output_dir) == layout
    )
    assert {len(shard) for shard in shards[:-1]} == {11 * 16 * 2}

    slots = np.frombuffer(b"".join(shards), "<u2").reshape(-1, 16)
    stream = slots[layout.order.forward(range(len(slots)))].ravel().tolist()
    index = collect_tuples(
        spark.read.parquet(f"{output_dir}/documents"), "start", "length", "doc_id"
    )
    assert [
        (doc_id, stream[start : start + length]) for start, length, doc_id in index
    ] == [(doc_id, [*encode(text), END_OF_TEXT]) for doc_id, text in rows]
    assert set(stream[layout.tokens :]) == {END_OF_TEXT}

    assert np.array_equal(np.concatenate(list(read_slots(output_dir, 17))), slots[17:])
    resumed_rows = collect_tuples(read_shards(spark, output_dir, 17), "slot", "ids")
    assert resumed_rows == [
        (slot, slots[slot].tobytes()) for slot in range(17, len(slots))
    ]


def test_large_token_ids_use_four_bytes_and_full_sequence_is_not_padded(
    spark, tmp_path, tokenizer_file
):
    write_shards(documents(spark, [(1, "a")]), str(tmp_path), tokenizer_file, 70_000, 2)
    assert [ids.tolist() for ids in read_slots(str(tmp_path))] == [[[64, 70_000]]]


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(
    spark, tmp_path, tokenizer_file
):
    args = (documents(spark, []), str(tmp_path), tokenizer_file, END_OF_TEXT)
    assert write_shards(*args).shards == read_shards(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_shards(*args)
