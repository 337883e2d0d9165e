"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from brasa.sources.tables import SCHEMAS


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(sql: str, data_dir: str, tables=None) -> Counter:
    con = duckdb.connect()
    for name in tables or SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rows = con.execute(sql).fetchall()
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def _shape(row):
    """Row with floats blanked, and the floats in order."""
    key, floats = [], []
    for v in row:
        if isinstance(v, float):
            key.append("~")
            floats.append(v)
        else:
            key.append(v)
    return tuple(key), tuple(floats)


def _close(a, b) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6) for x, y in zip(a, b))


def assert_same(df, sql: str, data_dir: str) -> None:
    got, want = spark_rows(df), duck_rows(sql, data_dir)
    missing, extra = want - got, got - want
    if missing or extra:
        # Rows differing only in float rounding are paired up and accepted.
        left: dict = {}
        for row, n in missing.items():
            k, f = _shape(row)
            left.setdefault(k, []).extend([f] * n)
        unmatched = []
        for row, n in extra.items():
            k, f = _shape(row)
            for _ in range(n):
                cands = left.get(k, [])
                hit = next((i for i, g in enumerate(cands) if _close(f, g)), None)
                if hit is None:
                    unmatched.append(row)
                else:
                    cands.pop(hit)
        rest = [k for k, v in left.items() for _ in v]
        assert not unmatched and not rest, (
            f"{len(rest)} missing, {len(unmatched)} extra; e.g. missing {rest[:3]} extra {unmatched[:3]}")
