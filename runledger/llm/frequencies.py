"""Compute exact corpus-wide frequencies for the hashes in each chunk.

Hashes are shuffled as packed arrays. Each chunk sends its local counts to the reducers ("owners")
for their hash ranges, which sum them and return the totals. Large corpora use tree aggregation:
each reducer receives requests from a single region and forwards them to the parent level, which has
wider regions and narrower hash ranges. Regardless of corpus size or hash skew, a reducer therefore
receives at most about ``FAN_IN`` rows, which together hold about as many hashes as one chunk.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from runledger.llm.arrays import from_binary_array, lengths_to_offsets, to_binary_array
from runledger.llm.runtime import Workspace

FAN_IN = 2048

_RESPONSE_SCHEMA = "sender long, hashes binary, counts binary"
REQUEST_SCHEMA = f"owner long, {_RESPONSE_SCHEMA}"


@dataclass(frozen=True)
class AggregationLevel:
    """One level of the aggregation tree, with a reducer for each (region, hash range) pair."""

    regions: int
    ranges: int

    @classmethod
    def of_chunks(cls, num_chunks: int) -> AggregationLevel:
        """Return the lowest aggregation level for approximately ``num_chunks`` chunks."""
        return cls(num_chunks, 1).above()

    def above(self) -> AggregationLevel:
        num_regions = ceil(self.regions / FAN_IN)
        return AggregationLevel(
            num_regions, self.ranges * ceil(self.regions / num_regions)
        )

    def chunk_requests(self, chunk_id: int, hashes: np.ndarray) -> pa.RecordBatch:
        """Build ``REQUEST_SCHEMA`` rows from every hash occurrence in a full or partial chunk."""
        region = xxhash.xxh3_64_intdigest(chunk_id.to_bytes(8))
        return self.requests(chunk_id, region, *np.unique(hashes, return_counts=True))

    def requests(
        self, sender: int, region: int, hashes: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Partition a sender's sorted ``hashes`` by reducer, given its child-level ``region``."""
        range_ids, sizes = np.unique(
            (hashes >> 32) * self.ranges >> 32, return_counts=True
        )
        return pa.record_batch(
            {
                "owner": region % self.regions * self.ranges
                + range_ids.astype(np.int64),
                "sender": np.full(len(range_ids), sender),
                "hashes": to_binary_array(hashes, lengths_to_offsets(sizes)),
                "counts": to_binary_array(
                    counts.astype(np.int64), lengths_to_offsets(sizes)
                ),
            }
        )


def count_repeated_hashes(
    requests: DataFrame, level: AggregationLevel, ws: Workspace
) -> DataFrame:
    """Return each ``sender``'s ``hashes`` that repeat in the corpus, with their ``counts``."""
    if level.regions == 1:
        return ws.table(
            requests.groupBy("owner").applyInArrow(_sum_counts, _RESPONSE_SCHEMA)
        )
    parent_level = level.above()

    def build_parent_requests(asked: pa.Table) -> pa.Table:
        hashes, inverse = np.unique(_decode_hashes(asked), return_inverse=True)
        owner = asked["owner"][0].as_py()
        counts = np.bincount(inverse, _decode_counts(asked))
        return pa.table(
            parent_level.requests(owner, owner // level.ranges, hashes, counts)
        )

    by_owner = ws.table(requests).groupBy("owner")
    parent_responses = count_repeated_hashes(
        by_owner.applyInArrow(build_parent_requests, REQUEST_SCHEMA), parent_level, ws
    )
    responses = by_owner.cogroup(parent_responses.groupBy("sender")).applyInArrow(
        _propagate_totals, _RESPONSE_SCHEMA
    )
    return ws.table(responses)


def totals(hashes: np.ndarray, answers: pa.Table) -> np.ndarray:
    """Look up a sender's sorted, distinct ``hashes`` in ``answers``; missing hashes count as 1."""
    counts = np.ones(len(hashes), np.int64)
    counts[np.searchsorted(hashes, _decode_hashes(answers))] = _decode_counts(answers)
    return counts


def _sum_counts(asked: pa.Table) -> pa.Table:
    codes, _ = pd.factorize(_decode_hashes(asked))
    return _build_responses(asked, np.bincount(codes, _decode_counts(asked))[codes])


def _propagate_totals(asked: pa.Table, answers: pa.Table) -> pa.Table:
    hashes, inverse = np.unique(_decode_hashes(asked), return_inverse=True)
    return _build_responses(asked, totals(hashes, answers)[inverse])


def _build_responses(asked: pa.Table, counts: np.ndarray) -> pa.Table:
    """Build responses for the repeated hashes in ``asked``, given each hash's total count."""
    hashes, offsets = from_binary_array(asked["hashes"], np.uint64)
    repeated_idx = np.flatnonzero(counts > 1)
    offsets = np.searchsorted(repeated_idx, offsets)
    responses = {
        "sender": asked["sender"],
        "hashes": to_binary_array(hashes[repeated_idx], offsets),
        "counts": to_binary_array(counts[repeated_idx].astype(np.int64), offsets),
    }
    return pa.table(responses).filter(np.diff(offsets) > 0)


def _decode_hashes(rows: pa.Table) -> np.ndarray:
    return from_binary_array(rows["hashes"], np.uint64)[0]


def _decode_counts(rows: pa.Table) -> np.ndarray:
    return from_binary_array(rows["counts"], np.int64)[0]
