"""Small helpers for writing the DuckDB reference SQL kept beside each operator."""

from __future__ import annotations


def rounded(expr: str, digits: int) -> str:
    """DuckDB rounding half away from zero on the decimal value, returned as DOUBLE."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 10)), {digits}) AS DOUBLE)"


def share(part: str, total: str, digits: int = 2) -> str:
    return f"CASE WHEN {total} <> 0 THEN {rounded(f'100 * {part} / {total}', digits)} END"


def dec_sum(expr: str) -> str:
    """Exact DuckDB sum of a short-decimal measure, as DECIMAL."""
    return f"sum(CAST({expr} AS DECIMAL(18, 6)))"


def dsum(expr: str) -> str:
    return f"CAST({dec_sum(expr)} AS DOUBLE)"


def davg(expr: str) -> str:
    return f"CAST({dec_sum(expr)} AS DOUBLE) / count({expr})"
