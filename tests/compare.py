"""Comparing a Spark result with a DuckDB reference query, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("pricing_requests", "open_quotes", "option_chain", "shock_steps", "contract_specs",
          "result_lines")


def duckdb_rows(data_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(f"SELECT {', '.join(_q(c) for c in columns)} FROM ({sql}) AS q")
    rows = cur.fetchall()
    con.close()
    return rows


def _q(c: str) -> str:
    return '"' + c + '"'


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        return ("n", f)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    return ("s", str(v))


def _sort_key(row):
    out = []
    for v in row:
        if v[0] == "n":
            out.append(("n", round(v[1], 6)))
        else:
            out.append(v)
    return tuple(repr(x) for x in out)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a[0] == "n" and b[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, rel=1e-9, abs_=1e-9):
    columns = spark_df.columns
    left = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duckdb_rows(data_dir, sql, columns)),
                   key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        if not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            raise AssertionError(f"row {i} differs:\n spark  {a}\n duckdb {b}")
