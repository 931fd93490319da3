"""Bin-pack documents into training sequences, splitting only those that exceed the capacity.

Packing is hierarchical. Each partition packs its pieces with best-fit decreasing and emits the bins
that are nearly full. The underfull bins become the items of the next round, which merges
partitions. Only lengths move between rounds; texts and token ids are never shuffled.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.basics import alias_all, coalesce_zero
from runledger.llm.arrays import lengths_to_offsets, segment_indices, slice_text_batches
from runledger.llm.runtime import Workspace, distribute_library, workspace
from runledger.llm.tokens import encode_documents, broadcast_tokenizer
from runledger.operators.ordered import with_global_row_number
from runledger.session import materialize

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACEMENT_SCHEMA = "item long, bin long, offset long, fill long"


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Split documents with :func:`chunk_documents` and pack the result with :func:`pack_pieces`."""
    return pack_pieces(chunk_documents(docs, tokenizer, capacity, eos_id), capacity)


def chunk_documents(
    docs: DataFrame, tokenizer: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` and split each into the fewest pieces that fit ``capacity``.

    ``eos_id`` is appended to each document's token ids, so a null or empty text yields one
    single-token piece. Every piece except a document's first is full. Duplicate rows yield
    duplicate pieces, and ``doc_id`` is passed through even if null.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids_crc32``, the checksum of the piece's token ids as little-endian 32-bit integers.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            token_ids, offsets = encode_documents(
                tokenizer_broadcast.value, batch["text"], eos_id
            )
            token_ids, doc_lengths = token_ids.astype("<u4", copy=False), np.diff(
                offsets
            )
            row_idx, piece_idx = segment_indices((doc_lengths - 1) // capacity + 1)
            lengths = np.where(
                piece_idx == 0, (doc_lengths[row_idx] - 1) % capacity + 1, capacity
            )
            bounds = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": bounds[:-1] - offsets[row_idx],
                    "length": lengths,
                    "ids_crc32": [
                        zlib.crc32(token_ids[start:end])
                        for start, end in pairwise(bounds.tolist())
                    ],
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        chunk_batches, _PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    fill_threshold: float = 0.99,
    items_per_partition: int = 50_000,
    fan_in: int = 8,
) -> DataFrame:
    """Bin-pack pieces by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    Lengths must be between 1 and ``capacity``. Bins whose fill ratio reaches ``fill_threshold`` are
    excluded from later rounds. Each round merges up to ``fan_in`` partitions into one, as long as
    it holds no more than about ``items_per_partition`` items. Ties are broken by the other columns,
    so the result doesn't depend on input partitioning. Empty input returns an empty DataFrame.
    """
    spark = pieces.sparkSession
    length = F.col("length")
    distribute_library(spark)
    with workspace(spark) as ws:
        input_df = pieces.drop("sequence_id", "offset").select(
            *alias_all(
                length=length, row=F.struct("*"), repeat=F.monotonically_increasing_id()
            )
        )
        valid_count = F.count_if(length.between(1, capacity))
        input_df, counts = ws.measured(
            input_df, pieces=F.count("*"), fitting=valid_count
        )
        if counts["fitting"] != counts["pieces"]:
            raise ValueError(f"Every length must lie between 1 and {capacity}.")
        # Number items by length so round-robin gives each partition the same length distribution.
        items = with_global_row_number(input_df, ["length", "row", "repeat"], "item")

        rounds, pending_df, num_pending = (
            [],
            items.select("item", "length"),
            counts["pieces"],
        )
        num_partitions = max(1, ceil(num_pending / items_per_partition))
        while True:
            is_first_in_bin = F.col("item") == F.col("bin")
            is_underfull = is_first_in_bin & (F.col("fill") < fill_threshold * capacity)
            placements, counts = ws.measured(
                _run_best_fit_round(pending_df, num_partitions, capacity),
                bins=F.count_if(is_first_in_bin),
                underfull=F.count_if(is_underfull),
            )
            rounds.append(placements.drop("fill"))
            if (
                num_partitions == 1
                or counts["bins"] == num_pending
                or not counts["underfull"]
            ):
                break
            pending_df = placements.where(is_underfull).select(
                "item", F.col("fill").alias("length")
            )
            num_pending = counts["underfull"]
            num_partitions = max(
                ceil(num_partitions / fan_in), ceil(num_pending / items_per_partition)
            )

        packed_df = items.join(_resolve_placements(rounds, ws), "item")
        return materialize(
            packed_df.select("row.*", F.col("bin").alias("sequence_id"), "offset")
        )


def _run_best_fit_round(
    items: DataFrame, num_partitions: int, capacity: int
) -> DataFrame:
    """Return each item's ``bin`` (the id of its first item), ``offset`` and the bin's ``fill``."""

    def pack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("item", "ascending")])
        item_ids = table["item"].to_numpy()
        lengths = table["length"].to_numpy()
        bins, offsets = pack_best_fit(lengths.tolist(), capacity)
        fills = np.bincount(bins, lengths).astype(np.int64)
        return pa.table(
            {
                "item": item_ids,
                "bin": item_ids[bins],
                "offset": offsets,
                "fill": fills[bins],
            }
        )

    partitioned_df = items.withColumn("partition", F.col("item") % num_partitions)
    return partitioned_df.groupBy("partition").applyInArrow(
        pack_partition, _PLACEMENT_SCHEMA
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Place each item, in input order, into the fullest bin with enough free space.

    Returns each item's bin, identified by the index of its first item, and its offset in that bin.
    """
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    bins, offsets = [], []
    for item_idx, length in enumerate(lengths):
        bin_id, free_size = item_idx, capacity
        if (best_fit_idx := bisect_left(free_sizes, length)) < len(free_sizes):
            free_size = free_sizes[best_fit_idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_fit_idx]
        bins.append(bin_id)
        offsets.append(capacity - free_size)
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
    return bins, offsets


def _resolve_placements(rounds: list[DataFrame], ws: Workspace) -> DataFrame:
    """Resolve each first-round item to its final bin, summing its offsets across rounds."""
    placements = rounds[-1]
    for round_df in reversed(rounds[:-1]):
        joined_df = round_df.join(
            placements.toDF("bin", "outer_bin", "outer_offset"), "bin", "left"
        )
        offset = F.col("offset") + coalesce_zero("outer_offset")
        placements = ws.table(
            joined_df.select(
                "item", *alias_all(bin=F.coalesce("outer_bin", "bin"), offset=offset)
            )
        )
    return placements
