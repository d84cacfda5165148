"""Comparison of query results with reference SQL results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("obs_landed", "obs_files", "catalog_lines", "codelist_docs", "rate_series", "daily_rates",
          "tariff_monthly", "currency_master", "currency_history")


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v)) if abs(v) > 10 ** 15 else ("d", v.normalize())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", decimal.Decimal(v))
    if isinstance(v, dt.datetime):
        return ("t", v)
    if isinstance(v, dt.date):
        return ("t", dt.datetime(v.year, v.month, v.day))
    return ("s", v)


def _order(row: tuple) -> tuple:
    """Exact values first, so that the last digits of doubles rarely decide."""
    return tuple((x is None, str(x)) for x in row if x[0] != "f"), tuple(f"{x[1]:.6g}" for x in row if x[0] == "f" and x[1] != "nan")


def _same(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(
        x == y or (x[0] == y[0] == "f" and "nan" not in (x[1], y[1]) and math.isclose(x[1], y[1], rel_tol=1e-9)) for x, y in zip(a, b))


def normalise(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_order)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = normalise(spark_rows), normalise(sql_rows)
    if len(a) == len(b) and all(map(_same, a, b)):
        return ""
    only_a = [r for r in a if r not in b][:limit]
    only_b = [r for r in b if r not in a][:limit]
    return f"rows {len(a)} vs {len(b)}\nonly in query: {only_a}\nonly in SQL: {only_b}"
