"""Run DuckDB reference SQL over the Parquet tables of a folder and compare result sets."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = [
    "fato_geracao",
    "dim_usinas",
    "dim_unidades_geradoras",
    "enriquecimento_municipios",
    "enriquecimento_fabricantes",
]


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in map(_norm, row))


def values_match(a, b, rel=1e-9, abs_tol=0.0) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, datetime.datetime) and isinstance(b, datetime.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (ra, rb) in enumerate(zip(actual, expected)):
        assert len(ra) == len(rb), f"row {i}: width {len(ra)} != {len(rb)}"
        for j, (x, y) in enumerate(zip(ra, rb)):
            assert values_match(x, y), f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{rb}"
