"""A keyed pseudorandom permutation of ``range(size)``, computed without a lookup table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

from runledger.llm.arrays import mix64

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A Feistel network with cycle-walking (Black and Rogaway, 2002).

    The network permutes integers of an even bit width. It is reapplied to any result of ``size`` or
    more until the result is in range, which takes fewer than four passes on average.
    """

    size: int
    key: int

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys())

    def backward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys()[::-1])

    def _round_keys(self) -> list[np.uint64]:
        labels = (
            f"{self.key}/{round_idx}".encode() for round_idx in range(_FEISTEL_ROUNDS)
        )
        return [np.uint64(xxhash.xxh64_intdigest(label)) for label in labels]

    def _walk(self, indices: np.ndarray, round_keys: Sequence[np.uint64]) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"Only the numbers from 0 to {self.size - 1} are permuted."
            )
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = np.uint64((1 << half_bits) - 1)
        pending_idx = np.arange(len(values))
        while len(pending_idx):
            left = values[pending_idx] >> half_bits
            right = values[pending_idx] & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right ^ round_key) & mask)
            values[pending_idx] = (right << half_bits) | left
            pending_idx = pending_idx[values[pending_idx] >= self.size]
        return values.astype(np.int64)
