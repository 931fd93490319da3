"""Test tree aggregation of hash frequencies against a local in-memory count."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from runledger.llm import frequencies
from runledger.llm.arrays import mix64
from runledger.llm.frequencies import AggregationLevel
from runledger.llm.runtime import workspace


def make_chunks_with_common_hash(num_chunks):
    """Build chunks with sparse IDs, each containing the hash of 1 plus some rarer hashes."""
    rng = np.random.default_rng(2)
    chunk_values = (
        np.append(rng.integers(2, 40 * num_chunks, 50), 1) for _ in range(num_chunks)
    )
    return {
        i << 33: mix64(values.astype(np.uint64))
        for i, values in enumerate(chunk_values)
    }


def build_chunk_requests(chunks, level):
    return pa.Table.from_batches(
        [level.chunk_requests(*chunk) for chunk in chunks.items()]
    )


@pytest.mark.parametrize("fan_in", [4, 64])
def test_each_chunk_receives_exact_totals_at_any_tree_depth(spark, monkeypatch, fan_in):
    monkeypatch.setattr(frequencies, "FAN_IN", fan_in)
    chunks = make_chunks_with_common_hash(50)
    level = AggregationLevel.of_chunks(50)
    expected = Counter(np.concatenate(list(chunks.values())))
    requests_df = spark.createDataFrame(build_chunk_requests(chunks, level))
    with workspace(spark) as work:
        responses = frequencies.count_repeated_hashes(
            requests_df, level, work
        ).toArrow()
    for chunk_id, hashes in chunks.items():
        distinct_hashes, chunk_responses = np.unique(hashes), responses.filter(
            pc.field("sender") == chunk_id
        )
        assert list(frequencies.totals(distinct_hashes, chunk_responses)) == [
            expected[h] for h in distinct_hashes
        ]


def test_hot_hash_is_spread_across_reducers(monkeypatch):
    monkeypatch.setattr(frequencies, "FAN_IN", 32)
    requests = build_chunk_requests(
        make_chunks_with_common_hash(2000), AggregationLevel.of_chunks(2000)
    )
    assert np.bincount(requests["owner"]).max() <= 2 * 32


def test_100_tb_input_needs_three_levels_with_one_reducer_per_chunk():
    levels = [AggregationLevel.of_chunks(25_000_000)]
    while levels[-1].regions > 1:
        levels.append(levels[-1].above())
    reducer_counts = [level.regions * level.ranges for level in levels]
    assert reducer_counts == pytest.approx([25_000_000] * 3, rel=0.01)
