"""Order-insensitive comparison of query results, with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["stock_feed", "feed_batches", "feed_lines", "purchase_orders", "goods_receipts"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connection(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("v", v)


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0,))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, decimal.Decimal):
            out.append((1, float(v)))
        elif isinstance(v, bool):
            out.append((2, int(v)))
        elif isinstance(v, (int,)):
            out.append((1, float(v)))
        else:
            out.append((3, str(v)))
    return tuple(out)


def _same(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, decimal.Decimal)) or isinstance(b, (float, decimal.Decimal)):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def bag_difference(left: list[tuple], right: list[tuple], limit: int = 5) -> list[str]:
    """Human-readable differences between two bags of rows (empty when equal)."""
    if len(left) != len(right):
        return [f"row counts differ: {len(left)} vs {len(right)}"]
    ls, rs = sorted(left, key=_key), sorted(right, key=_key)
    problems = []
    for a, b in zip(ls, rs):
        if len(a) != len(b) or not all(_same(x, y) for x, y in zip(a, b)):
            problems.append(f"{a}\n  vs {b}")
            if len(problems) >= limit:
                break
    return problems
