"""Compare a Spark job's rows with the rows of its DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duck_connection(location: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with every ``<table>.parquet`` at ``location`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(location)):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{location}/{name}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=_key)


def _close(a, b, tol) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        return abs(a - b) <= tol
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def differences(got: list[tuple], want: list[tuple], tol: float = 1e-6, limit: int = 5) -> list[str]:
    """Human-readable differences between two sorted row lists (empty when they agree)."""
    out = []
    if len(got) != len(want):
        out.append(f"row count {len(got)} != {len(want)}")
    i = j = 0
    while i < len(got) and j < len(want) and len(out) < limit:
        if _close(got[i], want[j], tol):
            i += 1
            j += 1
            continue
        if _key(got[i]) < _key(want[j]):
            out.append(f"extra    {got[i]}")
            i += 1
        else:
            out.append(f"missing  {want[j]}")
            j += 1
    while i < len(got) and len(out) < limit:
        out.append(f"extra    {got[i]}")
        i += 1
    while j < len(want) and len(out) < limit:
        out.append(f"missing  {want[j]}")
        j += 1
    return out
