"""Arrow and NumPy helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are worked on in slices of about this size, which bounds a task's temporary arrays.
SLICE_BYTES = 4 << 20


def iter_label_runs(labels: np.ndarray) -> Iterator[tuple[int, int]]:
    """The start and end of each run of equal labels."""
    changes = np.flatnonzero(labels[1:] != labels[:-1]) + 1
    return pairwise([0, *changes.tolist(), len(labels)] if len(labels) else [])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive segments starts, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive segments, its segment and its place in that."""
    segment = np.repeat(np.arange(len(lengths)), lengths)
    return segment, np.arange(len(segment)) - lengths_to_offsets(lengths)[segment]


def slice_bounds(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold ``size`` bytes of text and at most one text more. No text is cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return iter_label_runs(lengths_to_offsets(sizes)[:-1] // size)


def slice_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, in slices by the size of their ``text``."""
    for batch in batches:
        for start, end in slice_bounds(batch["text"]):
            yield batch[start:end]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each segment of ``values``, without a copy."""
    bounds = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds, pa.py_buffer(values)]
    )


def from_binary_array(
    blobs: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of binary or text values. Null is an empty segment."""
    blobs = blobs.cast(pa.large_binary()).fill_null(b"")
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    _, bounds, content = blobs.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        blobs.offset : blobs.offset + len(blobs) + 1
    ]
    values = np.frombuffer(content[bounds[0] : bounds[-1]], dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit integers that looks random: the finaliser of SplitMix64."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


class DictionaryEncodedWords(NamedTuple):
    """The words of several texts, arranged so that work is done once for each distinct word.

    Text ``i`` consists of ``distinct[index[offsets[i]:offsets[i + 1]]]``.
    """

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.Array) -> DictionaryEncodedWords:
        coded = lists.flatten().dictionary_encode()
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            coded.dictionary, coded.indices.to_numpy(), lengths_to_offsets(lengths)
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> DictionaryEncodedWords:
        """Split at ASCII white space. A null text has no words."""
        parts = cls.from_lists(pc.ascii_split_whitespace(texts))
        return parts.where(pc.not_equal(parts.distinct, ""))

    def where(self, wanted: pa.BooleanArray) -> DictionaryEncodedWords:
        """Only the words whose entry in ``distinct`` is wanted."""
        mask = wanted.to_numpy(zero_copy_only=False)
        stays = mask[self.index]
        offsets = self.offsets - np.searchsorted(np.flatnonzero(~stays), self.offsets)
        renumbered = np.cumsum(mask, dtype=np.int32) - 1
        return DictionaryEncodedWords(
            self.distinct.filter(wanted), renumbered[self.index[stays]], offsets
        )

    def totals(self, per_word: np.ndarray) -> np.ndarray:
        """For each text, the sum of a number that is given for each distinct word."""
        filled = np.flatnonzero(np.diff(self.offsets))
        sums = np.zeros(len(self.offsets) - 1, per_word.dtype)
        sums[filled] = np.add.reduceat(per_word[self.index], self.offsets[filled])
        return sums
