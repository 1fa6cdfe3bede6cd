"""Seeded, partition-independent random draws.

Each draw hashes (seed, tag, keys) with xxhash64, so a row's values depend only on its own
keys and the seed: the same rows come out however the work is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform(seed: int, tag: str, *keys: Column) -> Column:
    """Uniform double in [0, 1) keyed by seed, a tag naming the quantity, and row keys."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *keys)
    return h.bitwiseAND(F.lit((1 << _MANTISSA_BITS) - 1)).cast("double") / float(1 << _MANTISSA_BITS)


def uniform_between(lo: float, hi: float, seed: int, tag: str, *keys: Column) -> Column:
    return F.lit(float(lo)) + F.lit(float(hi - lo)) * uniform(seed, tag, *keys)


def integer_between(lo: Column | int, hi: Column | int, seed: int, tag: str, *keys: Column) -> Column:
    """Integer drawn uniformly from lo..hi inclusive."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    span = (hi_c - lo_c + 1).cast("double")
    return (lo_c + F.floor(uniform(seed, tag, *keys) * span)).cast("int")
