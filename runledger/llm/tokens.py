"""Encode texts as token ids using a tokenizer file in the ``tokenizers`` library format."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from runledger.llm.arrays import from_binary_array, lengths_to_offsets, to_binary_array
from runledger.llm.runtime import resolve_file_system, distribute_library

# In scripts without spaces, a "word" can be a whole paragraph. Caching those would exhaust memory.
MAX_CACHED_WORD_LENGTH = 48

_SPACE_BYTE = 0x20

# Lookup table: whether each byte value can be the first byte of a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(_SPACE_BYTE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return f"{folder}/{name}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a tokenizer file (a few megabytes) so that executors don't need a local copy."""
    distribute_library(spark)
    fs, fs_path = resolve_file_system(path)
    with fs.open_input_file(fs_path) as file:
        return spark.sparkContext.broadcast(file.read())


class Encoder:
    """Encodes with any tokenizer. Special-token strings in the input are treated as plain text."""

    def __init__(self, definition: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        encodings = self._tokenizer.encode_batch_fast(
            texts.fill_null("").to_pylist(), add_special_tokens=False
        )
        ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)


class ByteLevelEncoder:
    """A much faster equivalent of :class:`Encoder` for plain byte-level BPE.

    These tokenizers always start a token at a space that is not followed by more whitespace. Texts
    are split into words at those boundaries, and BPE merges run only on words not already cached.
    """

    def __init__(self, definition: bytes, remembered_words: int = 300_000):
        self._definition = definition
        vocabulary = json.loads(definition)["model"]["vocab"]
        # In the vocabulary, printable bytes map to themselves and the rest map to U+0100 onwards.
        printable = [
            byte for byte in range(_SPACE_BYTE + 1, 256) if chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in vocabulary.items()
        }
        # The split pattern of the byte-level pre-tokenizer.
        pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        self._merger = tiktoken.Encoding(
            "byte-level", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        self._capacity = remembered_words
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int64)

    @staticmethod
    def suits(definition: dict) -> bool:
        """Return whether the tokenizer is plain byte-level BPE with ids in merge order."""
        model = definition["model"]
        pre_tokenizer = definition["pre_tokenizer"] or {}
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        if (
            model.get("type") != "BPE"
            or definition["normalizer"]
            or any(map(model.get, unsupported_options))
        ):
            return False
        merge_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and merge_ids == list(range(256, len(model["vocab"])))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        content, text_offsets = from_binary_array(texts, np.uint8)
        is_boundary = np.zeros(len(content) + 1, bool)
        spaces = np.flatnonzero(content[:-1] == _SPACE_BYTE)
        is_boundary[spaces] = ~_IS_WHITESPACE_LEAD_BYTE[content[spaces + 1]]
        # Don't split at a trailing space: the byte after it belongs to the next text.
        is_boundary[np.maximum(text_offsets - 1, 0)] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, to_binary_array(content, word_offsets)]
        ).dictionary_encode()
        word_indices = dict_encoded.indices[num_cached:]
        ids_by_word = pa.concat_arrays(
            [self._ids, self._merge(dict_encoded.dictionary[num_cached:])]
        )
        self._remember(dict_encoded.dictionary, ids_by_word, word_indices.to_numpy())
        ids = ids_by_word.take(word_indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        return ids.values.to_numpy(), offsets.astype(np.int64)

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, batching words that start at a space boundary."""
        content, offsets = from_binary_array(words, np.uint8)
        starts = offsets[:-1]
        second_bytes = content[np.minimum(starts + 1, offsets[1:] - 1)]
        segment_starts = starts[
            (content[starts] != _SPACE_BYTE) | _IS_WHITESPACE_LEAD_BYTE[second_bytes]
        ]
        segments = (
            content[start:end].tobytes()
            for start, end in pairwise([0, *segment_starts, len(content)])
        )
        ids = np.concatenate(
            [self._encode_stretch(segment.decode()) for segment in segments]
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.ListArray.from_arrays(pa.array(token_offsets, pa.int32()), ids)

    def _encode_stretch(self, text: str) -> np.ndarray:
        try:
            return self._merger.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex engine fails on a run of about a million characters of one class.
            return Encoder(self._definition).encode(pa.array([text]))[0]

    def _remember(
        self, words: pa.Array, ids: pa.ListArray, word_indices: np.ndarray
    ) -> None:
        use_counts = np.bincount(word_indices, minlength=len(words))
        use_counts[: len(self._uses)] += self._uses
        keep_idx = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= MAX_CACHED_WORD_LENGTH
        )
        if len(keep_idx) > self._capacity:
            keep_idx = np.sort(
                keep_idx[
                    np.argpartition(-use_counts[keep_idx], self._capacity)[
                        : self._capacity
                    ]
                ]
            )
        self._words, self._ids, self._uses = (
            words.take(keep_idx),
            ids.take(keep_idx),
            use_counts[keep_idx],
        )


@lru_cache(maxsize=1)
def encoder_for(definition: bytes) -> Encoder | ByteLevelEncoder:
    """Return the encoder for a serialized tokenizer, cached on each worker across tasks."""
    is_byte_level = ByteLevelEncoder.suits(json.loads(definition))
    return ByteLevelEncoder(definition) if is_byte_level else Encoder(definition)


def encode_documents(
    definition: bytes, texts: pa.Array, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids and offsets of the texts, appending ``eos_id`` to each text."""
    ids, offsets = encoder_for(definition).encode(texts)
    return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))


def max_token_id(definition: bytes) -> int:
    return max(tokenizers.Tokenizer.from_buffer(definition).get_vocab().values())
