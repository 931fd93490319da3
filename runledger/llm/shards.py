"""Write a corpus as binary token shards, pre-shuffled into training order.

Documents are concatenated in id order into one token stream, which is split into fixed-length
sequences. A keyed permutation assigns each sequence a slot, and each shard stores a range of slots
at a fixed stride. A trainer reads the shards sequentially and can resume from any slot index.

A shard folder contains:

- ``shard-NNNNNNNN.bin``: little-endian unsigned token ids, without a header;
- ``documents``: a Parquet table of each document's ``start`` and ``length`` in the stream;
- ``layout.json``: the :class:`ShardLayout`. It is written last, so a folder without it is
  incomplete.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.folders import Folder
from runledger.functions.basics import floor_div
from runledger.llm.arrays import (
    from_binary_array,
    iter_label_runs,
    segment_indices,
    slice_text_batches,
    to_binary_array,
)
from runledger.llm.permutation import FeistelPermutation
from runledger.llm.runtime import (
    Workspace,
    create_output_folder,
    resolve_file_system,
    distribute_library,
    workspace,
)
from runledger.llm.tokens import encode_documents, max_token_id, broadcast_tokenizer
from runledger.operators.rows import create_small_df
from runledger.schemas import LONG, columns

_SEQUENCE_SCHEMA = (
    "slot long, shard long, byte_offset long, sequence long, n_tokens long, ids binary"
)
_READ_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate any sequence in a shard folder."""

    tokens: int
    sequence_length: int
    sequences_per_shard: int
    id_type: str
    end_id: int
    key: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.id_type).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """The permutation whose ``forward`` maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.sequences, self.key)

    @classmethod
    def of(cls, folder: str) -> ShardLayout:
        filesystem, path = resolve_file_system(folder)
        with filesystem.open_input_file(f"{path}/layout.json") as file:
            return cls(**json.loads(file.read()))


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_token_id: int,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    key: int = 0,
    passes: int = 3,
) -> ShardLayout:
    """Write ``docs(doc_id, text)`` as shards to a new ``folder`` accessible to all executors.

    Each text is followed by ``eos_token_id``, which also pads the last sequence of the stream; a
    null or empty text produces only that token. Null ids sort first, ties on id are broken by a
    hash of the text, and duplicate rows are preserved. Empty input produces no shards. The output
    is deterministic: it depends only on the rows and arguments, not on partitioning or retries.

    The shards are written in several ``passes``, so only one pass's share of the tokens is held in
    shuffle files at a time, or has to be reshuffled after an executor is lost.
    """
    spark = docs.sparkSession
    folder = create_output_folder(spark, folder)
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)
    id_dtype = (
        "<u2"
        if max(max_token_id(tokenizer_bc.value), eos_token_id) < 1 << 16
        else "<u4"
    )
    with workspace(spark) as ws:
        stream_df, num_tokens = _build_token_stream(
            docs, tokenizer_bc, eos_token_id, id_dtype, ws
        )
        layout = ShardLayout(
            num_tokens,
            sequence_length,
            sequences_per_shard,
            id_dtype,
            eos_token_id,
            key,
        )
        stream_df.drop("ids").write.parquet(f"{folder}/documents")
        pass_boundaries = sorted(
            {layout.shards * i // passes for i in range(passes + 1)}
        )
        for start, stop in pairwise(pass_boundaries):
            _write_shard_range(
                _split_into_fragments(stream_df, layout, range(start, stop)),
                layout,
                folder,
            )
    filesystem, path = resolve_file_system(folder)
    with filesystem.open_output_stream(f"{path}/layout.json") as file:
        file.write(json.dumps(asdict(layout), indent=2).encode())
    return layout


def _build_token_stream(
    docs: DataFrame,
    tokenizer_bc: Broadcast[bytes],
    eos_token_id: int,
    id_dtype: str,
    ws: Workspace,
) -> tuple[DataFrame, int]:
    """Return each document's token ``ids`` and global ``start`` offset, and the total token count."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = 0
        for batch in slice_text_batches(batches):
            ids, offsets = encode_documents(
                tokenizer_bc.value, batch["text"], eos_token_id
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start": position + offsets[:-1],
                    "length": np.diff(offsets),
                    "ids": to_binary_array(ids.astype(id_dtype), offsets),
                }
            )
            position += len(ids)

    tokenized_df = ws.table(
        docs.select(
            F.col("doc_id").cast("long"), F.xxhash64("text").alias("tie"), "text"
        )
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .mapInArrow(tokenize, "doc_id long, start long, length long, ids binary")
        .withColumn("part", F.spark_partition_id())
    )
    # Safe to collect: there is only one row per shuffle partition.
    partition_sizes = dict(sorted(tokenized_df.groupBy("part").sum("length").collect()))
    base_offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    base_offsets = F.broadcast(
        create_small_df(docs.sparkSession, base_offsets, columns(part=LONG, base=LONG))
    )
    stream_df = tokenized_df.join(base_offsets, "part").withColumn(
        "start", F.col("base") + F.col("start")
    )
    return stream_df.drop("part", "base"), sum(partition_sizes.values())


def _split_into_fragments(
    stream_df: DataFrame, layout: ShardLayout, shard_range: range
) -> DataFrame:
    """Split documents at sequence boundaries, with one sorted partition per shard in the range."""
    seq_len = layout.sequence_length

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = from_binary_array(batch["ids"], layout.id_type)
            starts = batch["start"].to_numpy()
            row_idx, fragment_idx = segment_indices(
                (starts + np.diff(offsets) - 1) // seq_len - starts // seq_len + 1
            )
            sequence_idx = starts[row_idx] // seq_len + fragment_idx
            fragment_starts = np.maximum(starts[row_idx], sequence_idx * seq_len)
            fragment_offsets = np.append(
                offsets[row_idx] + fragment_starts - starts[row_idx], len(ids)
            )
            slots = layout.order.forward(sequence_idx)
            shard_ids = slots // layout.sequences_per_shard
            fragments = pa.record_batch(
                {
                    "slot": slots,
                    "start": fragment_starts,
                    "ids": to_binary_array(ids, fragment_offsets),
                }
            )
            yield fragments.filter(
                (shard_range.start <= shard_ids) & (shard_ids < shard_range.stop)
            )

    # Slots are dense, so partition ids can be computed directly, avoiding the sampling pass that
    # range partitioning would need.
    partition_id = (
        floor_div(F.col("slot"), layout.sequences_per_shard) - shard_range.start
    )
    return (
        stream_df.select("start", "ids")
        .mapInArrow(split_documents, "slot long, start long, ids binary")
        .repartitionById(len(shard_range), partition_id.cast("int"))
        .sortWithinPartitions("slot", "start")
    )


def _write_shard_range(
    fragments_df: DataFrame, layout: ShardLayout, folder: str
) -> None:
    """Stream each shard to a unique temporary file and rename it once it is complete."""

    def iter_shard_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        padding = [layout.end_id] * (-layout.tokens % layout.sequence_length)
        for batch in batches:
            shard_ids = batch["slot"].to_numpy() // layout.sequences_per_shard
            for start, stop in iter_label_runs(shard_ids):
                ids, offsets = from_binary_array(
                    batch["ids"][start:stop], layout.id_type
                )
                fragment_ends = batch["start"][start:stop].to_numpy() + np.diff(offsets)
                for stream_end in offsets[1:][fragment_ends == layout.tokens]:
                    ids = np.insert(ids, stream_end, padding)
                yield shard_ids[start], ids

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_file_system(folder)
        for shard_id, chunks in groupby(iter_shard_chunks(batches), itemgetter(0)):
            temp_path = f"{path}/_attempt-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path) as file:
                for _, ids in chunks:
                    file.write(ids)
            filesystem.move(temp_path, _shard_path(path, shard_id))
            yield pa.record_batch({"shard": [shard_id]})

    fragments_df.mapInArrow(write_partition, "shard long").write.format("noop").mode(
        "append"
    ).save()


def _shard_path(folder: str, shard_id: int) -> str:
    return f"{folder}/shard-{shard_id:08d}.bin"


def read_slots(
    folder: str, start: int = 0, stop: int | None = None
) -> Iterator[np.ndarray]:
    """Yield the sequences in slots ``[start, stop)`` in order, as arrays with one sequence per row.

    This is the entry point for trainers. It does not require Spark, and resuming costs one seek.
    """
    layout = ShardLayout.of(folder)
    filesystem, path = resolve_file_system(folder)
    stop = layout.sequences if stop is None else min(stop, layout.sequences)
    while start < stop:
        shard_id, slot_in_shard = divmod(start, layout.sequences_per_shard)
        shard_stop = min(stop, (shard_id + 1) * layout.sequences_per_shard)
        with filesystem.open_input_file(_shard_path(path, shard_id)) as file:
            file.seek(slot_in_shard * layout.stride)
            while start < shard_stop:
                num_sequences = min(
                    shard_stop - start, _READ_CHUNK_BYTES // layout.stride + 1
                )
                ids = np.frombuffer(
                    file.read(num_sequences * layout.stride), layout.id_type
                )
                yield ids.reshape(num_sequences, layout.sequence_length)
                start += num_sequences


def read_shards(spark: SparkSession, folder: str, start: int = 0) -> DataFrame:
    """Read the shards on the executors, producing one row per slot from ``start`` onwards.

    Returns ``slot``, ``shard``, ``byte_offset`` within the shard, ``sequence`` (its index in the
    stream), ``n_tokens`` (excluding padding) and ``ids`` (the stored bytes).
    """
    distribute_library(spark)
    folder = Folder(spark, folder).uri
    layout = ShardLayout.of(folder)
    slots_per_shard = layout.sequences_per_shard
    seq_len = layout.sequence_length

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            next_slot = max(start, shard_id * slots_per_shard)
            for ids in read_slots(folder, next_slot, (shard_id + 1) * slots_per_shard):
                slots = next_slot + np.arange(len(ids))
                sequence_idx = layout.order.backward(slots)
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "shard": slots // slots_per_shard,
                        "byte_offset": slots % slots_per_shard * layout.stride,
                        "sequence": sequence_idx,
                        "n_tokens": np.minimum(
                            seq_len, layout.tokens - sequence_idx * seq_len
                        ),
                        "ids": to_binary_array(
                            ids.ravel(), np.arange(len(ids) + 1) * seq_len
                        ),
                    }
                )
                next_slot += len(ids)

    return spark.range(start // slots_per_shard, layout.shards).mapInArrow(
        read_partition, _SEQUENCE_SCHEMA
    )
