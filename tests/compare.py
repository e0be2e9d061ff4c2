"""Comparison of a Spark result with DuckDB rows, order-free and float-tolerant."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["tx_raw", "holdout_scores", "model_runs", "tx_messages", "score_requests"]


def _connection(folder: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    return [tuple(r) for r in _connection(folder).sql(sql).fetchall()]


def duckdb_columns(folder: str, sql: str) -> list[str]:
    return list(_connection(folder).sql(sql).columns)


def _norm(v, digits: int = 17):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x, digits) for x in v))
    if hasattr(v, "asDict"):
        return ("l", tuple(_norm(x, digits) for x in v))
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return ("v", v)
    if isinstance(v, (int, float)) or hasattr(v, "__float__"):
        f = float(v)
        if math.isnan(f):
            return ("nan", 0)
        return ("n", float(f"{f:.{digits}g}"))
    return ("v", v)


def normalized(rows) -> list:
    """Rows as comparable tuples, ordered by their values to nine digits, then to all."""
    found = [(repr(tuple(_norm(v, digits=9) for v in r)), tuple(_norm(v) for v in r)) for r in rows]
    return [exact for _, exact in sorted(found, key=lambda pair: (pair[0], repr(pair[1])))]


def _same(u, v, rel: float) -> bool:
    if u[0] == v[0] == "n":
        return math.isclose(u[1], v[1], rel_tol=rel, abs_tol=1e-12)
    if u[0] == v[0] == "l":
        return len(u[1]) == len(v[1]) and all(_same(x, y, rel) for x, y in zip(u[1], v[1]))
    return u == v


def assert_same_rows(spark_rows, duck_rows, rel: float = 1e-9) -> None:
    a, b = normalized(spark_rows), normalized(duck_rows)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_same(u, v, rel) for u, v in zip(x, y)), (x, y)
