"""Seeded, partition-independent uniform draws.

``rand(seed)`` and ``DataFrame.sample`` depend on how rows are split into
partitions, so a sample would change with the cluster layout. Instead each row
is hashed: the draw is the first 8 hex digits of ``md5("seed:key1:key2...")``
read as an unsigned 32-bit integer, which any engine with MD5 reproduces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def hash32(seed: int, *keys: Column) -> Column:
    """Unsigned 32-bit draw from the MD5 of ``seed:key...`` in decimal text."""
    text = F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def hash64(seed: int, *keys: Column) -> Column:
    """Signed 64-bit draw from the first 16 hex digits of the same MD5."""
    text = F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 16), 16, -10).cast("long")


def keep_with_probability(p: float, seed: int, *keys: Column) -> Column:
    """True for a row kept by a Bernoulli(p) draw on its keys."""
    if not 0 < p <= 1:
        raise ValueError(f"sampling probability must be in (0, 1], got {p}")
    return hash32(seed, *keys) < F.lit(p * TWO_POW_32)
