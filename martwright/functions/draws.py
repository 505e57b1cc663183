"""Deterministic pseudorandom values derived from a row's key.

``rand(seed)`` depends on partitioning, and therefore on cluster size. Hashing the key produces
the same value across runs, clusters and task retries.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    floor,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

_DOUBLE_BITS = 53


def unit_draw(key: Column | str, seed: int, purpose: str) -> Column:
    """Hash ``key`` to a uniform value in [0, 1), salted by ``purpose`` for independent draws."""
    key_hash = xxhash64(lit(seed), lit(purpose), key)
    return shiftrightunsigned(key_hash, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)


def uniform_real(draw: Column, low: float, high: float) -> Column:
    """Scale a uniform [0, 1) draw to [low, high)."""
    return low + draw * (high - low)


def uniform_integer(draw: Column, low: int, high: int) -> Column:
    """Map a uniform [0, 1) draw to an integer from ``low`` to ``high``, inclusive."""
    return low + floor(draw * (high - low + 1))


def uniform_day(draw: Column, start: date, end: date) -> Column:
    """Map a uniform [0, 1) draw to a date from ``start`` to ``end``, inclusive."""
    return date_add(
        lit(start), uniform_integer(draw, 0, (end - start).days).cast("int")
    )


def weighted_choice(draw: Column, weights: Mapping[str | float, float]) -> Column:
    """Map a uniform [0, 1) draw to a ``weights`` key, with probability proportional to weight."""
    *leading_values, last_value = weights
    scaled_draw = draw * sum(weights.values())
    bounds = accumulate(weights.values())
    cases = [
        when(scaled_draw < bound, value) for value, bound in zip(leading_values, bounds)
    ]
    return coalesce(*cases, lit(last_value))
