"""Reproducible global shuffle into shards, computed from row numbers alone.

Rows are numbered in key order; a Feistel permutation then gives each number its place
in the shuffled table, and the place gives shard and slot. A reader can compute where any
row went, or which row fills a slot, without an index, and no row data is moved for it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.order import row_numbers

_ROUNDS = 3
_WALK = 64


def permuted(number: Column, rows: int, seed: int = 0) -> Column:
    """A pseudo-random permutation of 0 .. ``rows`` - 1, applied to ``number``.

    The Feistel network permutes a grid of ``side`` x ``side`` or slightly fewer cells, the
    smallest that holds all rows. Results past the last row are permuted again until they
    fall inside (cycle walking). Fewer than ``side`` cells lie outside, so a walk of
    more than a few steps is all but impossible; one past the bound raises an error.
    """
    if rows >= 1 << 53:
        raise ValueError("too many rows for exact division")
    side = max(1, math.isqrt(max(rows, 1) - 1) + 1)
    other = max(1, -(-rows // side))
    outside = side * other - rows

    def step(x: Column) -> Column:
        left, right = F.floor(x / other).cast("long"), x % other
        for r in range(_ROUNDS):
            left = F.pmod(left + F.pmod(F.xxhash64(F.lit(seed), F.lit(2 * r), right), F.lit(side)), F.lit(side))
            right = F.pmod(right + F.pmod(F.xxhash64(F.lit(seed), F.lit(2 * r + 1), left), F.lit(other)), F.lit(other))
        return left * other + right

    first = step(number)
    if not outside:
        return first
    walk = F.aggregate(
        F.sequence(F.lit(1), F.lit(min(outside + 1, _WALK))), first, lambda at, _: F.when(at < rows, at).otherwise(step(at))
    )
    inside = F.when(walk < rows, walk).otherwise(F.raise_error(F.lit("cycle walk too long; choose another seed")))
    return F.when(first < rows, first).otherwise(inside)


def shuffled(rows: DataFrame, keys: list[str], shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with their ``shard`` and ``slot`` in a global shuffle.

    Shard sizes differ by one row at most, and slots run from 0 without gaps. The result
    depends on the rows' order by ``keys``, ``shards`` and ``seed`` only, not on partitions
    or reruns. Nulls sort first; rows with equal keys are told apart by the other columns,
    and wholly equal rows are interchangeable. An empty table gives an empty result.
    Pass narrow rows: they are sorted and stored once. Existing columns named ``shard`` or
    ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    rest = [c for c in rows.columns if c not in keys]
    numbered = row_numbers(rows, [*keys, *rest], "__row")
    place = permuted(F.col("__row"), numbered.count(), seed)
    placed = numbered.withColumn("__place", place)
    return placed.withColumns(
        {"shard": (F.col("__place") % shards).cast("int"), "slot": F.floor(F.col("__place") / shards).cast("long")}
    ).drop("__row", "__place")
