"""Compare a Spark DataFrame with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("aois", "field_features", "scene_catalog", "scene_pixels", "task_results")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return ("v", v)


def _key(row):
    # Floats are rounded for sorting only; equality is checked with tolerance.
    def k(x):
        if x[0] == "f":
            return ("f", round(x[1], 6))
        if x[0] == "l":
            return ("l", tuple(k(y) for y in x[1]))
        return x
    return tuple(repr(k(x)) for x in row)


def _close(a, b, tol):
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=tol, abs_tol=tol)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, tol) for x, y in zip(a[1], b[1]))
    if {a[0], b[0]} == {"f", "v"}:
        return math.isclose(float(a[1]), float(b[1]), rel_tol=tol, abs_tol=tol)
    return a == b


def diff_rows(spark_rows, duck_rows, tol=1e-9, limit=5):
    """Return a list of mismatch descriptions (empty when equal)."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs duckdb {len(right)}")
        lk = {_key(r) for r in left}
        rk = {_key(r) for r in right}
        problems += [f"only spark: {r}" for r in sorted(lk - rk)[:limit]]
        problems += [f"only duckdb: {r}" for r in sorted(rk - lk)[:limit]]
        return problems
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y, tol) for x, y in zip(a, b)):
            problems.append(f"spark {a} != duckdb {b}")
            if len(problems) >= limit:
                break
    return problems
