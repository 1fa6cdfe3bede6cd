"""Ratios, shares, rounding and exact sums.

Measures arrive as doubles with 3 or 4 decimals. Summing doubles gives results that change
in their last bits with the order of addition (and so with partitioning), which flips
half-way cases when a total is later rounded. Sums are therefore exact to the micro-unit:
each value is split into its whole part and its fraction in millionths, both summed as
64-bit integers (fast, mergeable, independent of order), and the two sums are combined once
per group. What this split can't hold (magnitudes from 10^12 up, NaN, infinities, digits after
the sixth) is added as an ordinary sum of doubles.
Spark's round is half away from zero, as the reports require.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_TYPE = "decimal(38,6)"
_LIMIT = 1e12
_MICROS = 1_000_000


def _whole(c: Column) -> Column:
    return F.when(F.abs(c) < _LIMIT, F.floor(c))


def _millionths(c: Column) -> Column:
    # c - floor(c) is exact in floating point, and for values with at most 6 decimals the
    # scaled fraction lies within 1e-9 of an integer, so rint recovers it exactly.
    return F.when(F.abs(c) < _LIMIT, F.rint((c - F.floor(c)) * float(_MICROS)).cast("long"))


def _rest(c: Column) -> Column:
    """What the whole part and the millionths leave out.

    From a million up, digits after the sixth are lost in the precision of a double anyway.
    """
    scaled = (c - F.floor(c)) * float(_MICROS)
    beyond = scaled - F.rint(scaled)
    return F.when(~(F.abs(c) < _LIMIT), c).when((F.abs(c) < _MICROS) & (F.abs(beyond) > 1e-3), beyond / float(_MICROS))


def exact_sum(c: Column) -> Column:
    """Sum of a measure as a double; independent of order for values of at most 6 decimals."""
    whole = F.sum(_whole(c)).cast(SUM_TYPE)
    fraction = (F.sum(_millionths(c)).cast(SUM_TYPE) / F.lit(_MICROS)).cast(SUM_TYPE)
    exact = F.coalesce((whole + fraction).cast("double"), F.lit(0.0))
    return F.when(F.count(c) > 0, exact + F.coalesce(F.sum(_rest(c)), F.lit(0.0)))


def as_double(c: Column) -> Column:
    return c.cast("double")


def round_half_up(c: Column, digits: int) -> Column:
    return F.round(c, digits)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when the denominator is zero or null."""
    return F.try_divide(numerator, denominator)


def share_pct(part: Column, total: Column, digits: int = 2) -> Column:
    """Percentage of part in total, rounded; null when the total is zero or null."""
    return F.when(total != 0, F.round(F.try_divide(F.lit(100.0) * part, total), digits))
