"""Order-insensitive comparison of query results with a tolerance for floats."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from loanlens.sources.tables import SCHEMAS


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the input tables of ``root`` registered as views."""
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool) or v is None or isinstance(v, (str, dt.date)):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = round(v, 4)
        out.append((v is None, str(v)))
    return tuple(out)


def diff_rows(expected: list[tuple], got: list[tuple], limit: int = 5) -> list[str]:
    """Human-readable differences between two result multisets (empty when equal)."""
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    problems = []
    if len(e) != len(g):
        problems.append(f"row count: expected {len(e)}, got {len(g)}")
    for a, b in zip(e, g):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"expected {a}\n     got {b}")
            if len(problems) >= limit:
                break
    return problems
