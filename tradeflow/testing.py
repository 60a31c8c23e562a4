"""Helpers for checking a report against reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

from tradeflow.sources.tables import TABLES


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in an in-process DuckDB with every trading table registered as a view."""
    import duckdb

    con = duckdb.connect()
    try:
        for name in TABLES:
            path = os.path.join(tables_dir, f"{name}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def canonical(rows) -> list[tuple]:
    """Rows as comparable tuples, sorted, with decimals, floats and dates in one spelling."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
