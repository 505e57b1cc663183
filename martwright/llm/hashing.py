"""Vectorized hashing and permutation of integer arrays."""

from __future__ import annotations

import numpy as np

_FEISTEL_ROUNDS = 6


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers, using the SplitMix64 constants."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def permute(indexes: np.ndarray, size: int, seed: tuple[int, ...]) -> np.ndarray:
    """Map indexes through a pseudorandom permutation of ``range(size)`` without materializing it.

    A Feistel network permutes the range up to the next even power of two. It is reapplied to any
    value outside ``range(size)`` (cycle walking).
    """
    half_bits = np.uint64(((size - 1).bit_length() + 1) // 2)
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = np.random.SeedSequence(seed).generate_state(_FEISTEL_ROUNDS, np.uint64)
    values = indexes.astype(np.uint64)
    pending = np.ones(values.size, bool)
    while pending.any():
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for key in round_keys:
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        values[pending] = (left << half_bits) | right
        pending = values >= size
    return values.astype(np.int64)
