"""Splitting a table into blocks that follow one another in the order of a key."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 2_000
MOST_BLOCKS = 1 << 14


def borders(df: DataFrame, key: str, rows: int = ROWS_PER_BLOCK) -> list[int]:
    """First keys of the blocks, ascending; at most ``MOST_BLOCKS``, so that larger tables have larger blocks."""
    n = df.agg(F.count(key)).first()[0]
    blocks = min(MOST_BLOCKS, ceil(n / rows))
    if not blocks:
        return []
    shares = [i / blocks for i in range(blocks)]
    found, least = df.agg(F.percentile_approx(F.col(key), shares, 4 * MOST_BLOCKS), F.min(key)).first()
    return sorted({least, *found})


def block_of(key: Column, firsts: list[int]) -> Column:
    """Number of the block that holds ``key``, from 0; NULL keys are in the first."""
    if not firsts:
        return F.lit(0)
    known = F.lit(firsts).cast("array<bigint>")
    steps = F.lit([MOST_BLOCKS >> i for i in range(MOST_BLOCKS.bit_length())])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(known, at + step) <= key, at + step).otherwise(at))
