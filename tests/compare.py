"""Comparing a Spark result with a DuckDB result as multisets of rows, and checking order."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("daily_cases", "daily_vaccinations", "vaccination_reports", "rollup_members", "matches", "deliveries", "side_renames")


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table registered as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in rows]


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), norm_rows(rel.fetchall())


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), norm_rows(df.collect())


def assert_same_multiset(got: list[tuple], want: list[tuple]) -> None:
    g, w = Counter(got), Counter(want)
    if g != w:
        missing = list((w - g).elements())[:5]
        extra = list((g - w).elements())[:5]
        raise AssertionError(
            f"rows differ: {len(got)} got vs {len(want)} wanted; missing {missing}; unexpected {extra}"
        )


def assert_ordered(rows: list[tuple], columns: list[str], keys: list[tuple[str, bool]]) -> None:
    """``rows`` are sorted by ``keys`` (column, descending); NULLs first ascending, last descending."""
    idx = [(columns.index(c), desc) for c, desc in keys]

    def key(r):
        out = []
        for i, desc in idx:
            v = r[i]
            if desc:
                out.append((0, _neg(v)) if v is not None else (1, 0))
            else:
                out.append((0, 0) if v is None else (1, v))
        return tuple(out)

    ks = [key(r) for r in rows]
    for a, b in zip(ks, ks[1:]):
        assert a <= b, f"rows out of order around {a} / {b}"


class _Rev:
    def __init__(self, v):
        self.v = v

    def __lt__(self, other):
        return other.v < self.v

    def __le__(self, other):
        return other.v <= self.v

    def __eq__(self, other):
        return self.v == other.v


def _neg(v):
    return -v if isinstance(v, (int, float)) and not isinstance(v, bool) else _Rev(v)
