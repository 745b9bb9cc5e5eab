"""Seeded, partition-independent pseudo-random numbers for splits and shuffles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def seeded_hash(seed: int | Column, value: Column) -> Column:
    """Uniform number in [0, 1) from a seed and a value.

    The first eight hex digits of ``md5(seed || ':' || value)`` read as an
    unsigned integer and divided by 2^32. It depends only on the value, never
    on partitioning or row order, so a split or shuffle is the same on every
    run and on every cluster size. ``seed=4, value='img_7'`` gives
    1162642626 / 2^32.
    """
    seed_col = seed.cast("string") if isinstance(seed, Column) else F.lit(str(seed))
    hexed = F.substring(F.md5(F.concat(seed_col, F.lit(":"), value.cast("string"))), 1, 8)
    return F.conv(hexed, 16, 10).cast("bigint").cast("double") / F.lit(_TWO_POW_32)
