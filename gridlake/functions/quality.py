"""Validity rules of a reading: energy present and not negative, availability within [0, 1]."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rejection reasons, in the order they are tested.
ENERGY_MISSING = "geracao_nula"
ENERGY_NEGATIVE = "geracao_negativa"
AVAILABILITY_MISSING = "disponibilidade_nula"
AVAILABILITY_OUT_OF_RANGE = "disponibilidade_fora_da_faixa"
REJECTION_REASONS = (ENERGY_MISSING, ENERGY_NEGATIVE, AVAILABILITY_MISSING, AVAILABILITY_OUT_OF_RANGE)


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def energy_ok(energy: Column | None = None) -> Column:
    g = F.col("geracao_mwh") if energy is None else energy
    # Spark orders NaN above every number, so NaN must be excluded explicitly.
    return g.isNotNull() & ~F.isnan(g) & (g >= 0)


def availability_ok(availability: Column | None = None) -> Column:
    d = F.col("disponibilidade") if availability is None else availability
    return d.isNotNull() & ~F.isnan(d) & (d >= 0) & (d <= 1)


def valid_reading() -> Column:
    """True for readings the silver layer keeps. Written as plain comparisons so that the
    range part reaches the Parquet scan as pushed filters."""
    return energy_ok() & availability_ok()


def rejection_reason() -> Column:
    """First reason a reading fails the silver rules, or null when it passes."""
    g, d = F.col("geracao_mwh"), F.col("disponibilidade")
    return (
        F.when(_missing(g), F.lit(ENERGY_MISSING))
        .when(g < 0, F.lit(ENERGY_NEGATIVE))
        .when(_missing(d), F.lit(AVAILABILITY_MISSING))
        .when((d < 0) | (d > 1), F.lit(AVAILABILITY_OUT_OF_RANGE))
    )
