"""Word shingling, weighted MinHash signatures and LSH banding."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from runledger.llm.arrays import (
    DictionaryEncodedWords,
    hash_strings,
    mix64,
    segment_indices,
)

# Shingles sampled per batch, chosen so that their random numbers fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 192


class Shingles(NamedTuple):
    """Parallel arrays with one entry per distinct (text, shingle) pair, sorted by hash."""

    hashes: np.ndarray
    text: np.ndarray
    occurrences: np.ndarray


def extract_shingles(texts: pa.Array, ngram_size: int) -> Shingles:
    """Extract hashed, lowercased word n-grams.

    A non-empty text with fewer than ``ngram_size`` words produces a single shingle.
    """
    words = DictionaryEncodedWords.between_spaces(texts)
    word_counts = np.diff(words.offsets)
    hashes = hash_strings(pc.utf8_lower(words.distinct))[words.index]
    # Zero-pad each text so that short texts fill a window and no window spans two texts.
    padded = np.insert(hashes, np.repeat(words.offsets[1:], ngram_size), 0)
    window_hashes = np.zeros(max(len(padded) - ngram_size, 0), np.uint64)
    for offset in range(ngram_size):
        window_hashes = mix64(
            window_hashes + padded[offset : offset + len(window_hashes)]
        )

    text_idx, shingle_idx = segment_indices(
        np.maximum(word_counts - ngram_size + 1, word_counts > 0)
    )
    hashes = window_hashes[
        words.offsets[text_idx] + text_idx * ngram_size + shingle_idx
    ]
    order = np.argsort(hashes, kind="stable")
    hashes, text_idx = hashes[order], text_idx[order]
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_idx[1:] != text_idx[:-1])
    return Shingles(
        hashes[is_first],
        text_idx[is_first],
        np.diff(np.flatnonzero(is_first), append=len(is_first)),
    )


def weighted_minhash(
    hashes: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute a weighted set's signature by improved consistent weighted sampling (Ioffe, 2010).

    Two signatures match at a given position with probability equal to the weighted Jaccard
    similarity of their sets. The names ``r``, ``c``, ``beta`` and ``t`` follow the paper.
    """
    sample_idx = np.arange(num_samples)
    seeds = mix64(np.arange(1, (5 * num_samples + 1) // 2 + 1, dtype=np.uint64))
    min_log_a = np.full(num_samples, np.inf, np.float32)
    signature = np.zeros(num_samples, np.uint64)
    log_weights = np.log(weights, dtype=np.float32)[:, None]
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        random_bits = mix64(hashes[batch, None] ^ seeds).view(np.uint32)[
            :, : 5 * num_samples
        ]
        uniform = ((random_bits >> 8).view(np.int32) | 1).astype(
            np.float32
        ) * np.float32(2**-24)
        u1, u2, u3, u4, beta = np.hsplit(uniform, 5)
        r, c = -np.log(u1 * u2), -np.log(u3 * u4)
        t = np.floor(log_weights[batch] / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)

        min_idx = log_a.argmin(axis=0)
        is_new_min = log_a[min_idx, sample_idx] < min_log_a
        min_log_a[is_new_min] = log_a[min_idx, sample_idx][is_new_min]
        selected_t = t[min_idx, sample_idx].astype(np.int64).view(np.uint64)
        signature[is_new_min] = (hashes[batch][min_idx] + selected_t)[is_new_min]
    return signature


def lsh_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band for each row of ``signatures``.

    Samples are salted by position, so equal values in different bands produce different keys.
    """
    position_salts = mix64(np.arange(1, signatures.shape[1] + 1, dtype=np.uint64))
    banded = mix64(signatures ^ position_salts).reshape(
        len(signatures), num_bands, signatures.shape[1] // num_bands
    )
    return banded.sum(axis=2).view(np.int64)
