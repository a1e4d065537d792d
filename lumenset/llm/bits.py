"""Filters of bounded size that tell tasks which keys matter, one bit for each 64-bit key.

A key that shares its bit with another passes too, so what passes is to be joined with the exact keys
where that matters. No key that is in the filter is ever missed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A filter has two to this power bits at most.
MOST_POWER = 28


def power_for(bits: int) -> int:
    """The size of a filter of about so many bits, as a power of two."""
    return min(max(int(bits).bit_length(), 16), MOST_POWER)


def filter_of(keys: DataFrame, power: int) -> np.ndarray:
    """The filter of column ``key``, whose values must be spread over all 64-bit numbers."""
    at = keys.select(F.shiftrightunsigned("key", 64 - power).alias("at"))
    words = at.selectExpr("shiftright(at, 6) AS word", "shiftleft(1L, CAST(at & 63 AS INT)) AS bit")
    table = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(1 << (power - 6), np.uint64)
    bits[table.column("word").to_numpy()] = table.column("bits").to_numpy().view(np.uint64)
    return bits


def has(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the filter has a bit for each key."""
    at = keys >> np.uint64(59 - len(bits).bit_length())
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
