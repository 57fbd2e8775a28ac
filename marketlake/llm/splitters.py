"""Looking up sorted boundaries inside Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_array(values: list[int]) -> Column:
    """A constant array of longs, as one literal however long it is."""
    if not values:
        return F.array().cast("array<long>")
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def bucket_of(keys: list[Column], boundaries: list[tuple[int, ...]]) -> Column:
    """How many of the sorted ``boundaries`` are at or below the tuple of long ``keys``, by binary search."""
    columns = [long_array([b[k] for b in boundaries]) for k in range(len(keys))]
    steps = [1 << k for k in reversed(range(len(boundaries).bit_length()))]

    def step(at: Column, size: Column) -> Column:
        below = F.lit(True)
        for key, values in reversed(list(zip(keys, columns))):
            boundary = F.get(values, at + size - 1)
            below = (boundary < key) | ((boundary == key) & below)
        return F.when(below, at + size).otherwise(at)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), step) if steps else F.lit(0)
