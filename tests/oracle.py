"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["order_rows", "line_feed", "report_slices"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (decimal.Decimal, int)):
        return decimal.Decimal(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _sort_key(row):
    # floats sort by a coarse rounding so near-equal values from the two engines line up
    return tuple(
        (0, "") if v is None else (1, round(float(v), 2)) if isinstance(v, (float, decimal.Decimal)) else (2, str(v)) for v in row
    )


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):  # integers and decimals must be equal
        if not all(isinstance(v, (float, decimal.Decimal)) for v in (a, b)):
            return a == b
        a, b = float(a), float(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def compare(spark_df, con, sql: str, columns: list[str] | None = None, rel: float = 1e-6):
    """Return (ok, message). Rows compare as multisets over ``columns``; floats within ``rel``."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = [dict(zip(names, r)) for r in cur.fetchall()]
    got = [r.asDict() for r in spark_df.collect()]
    cols = columns or names
    missing = [c for c in cols if c not in spark_df.columns]
    if missing:
        return False, f"columns missing from Spark result: {missing}"
    exp = sorted((tuple(_norm(r[c]) for c in cols) for r in expected), key=_sort_key)
    act = sorted((tuple(_norm(r[c]) for c in cols) for r in got), key=_sort_key)
    if len(exp) != len(act):
        ce, ca = Counter(exp), Counter(act)
        return False, (
            f"expected {len(exp)} rows, got {len(act)}; only expected: {list((ce - ca).elements())[:5]}; "
            f"only got: {list((ca - ce).elements())[:5]}"
        )
    for e, a in zip(exp, act):
        if not all(_close(x, y, rel) for x, y in zip(e, a)):
            return False, f"first difference: expected {e}, got {a}"
    return True, f"{len(act)} rows match"
