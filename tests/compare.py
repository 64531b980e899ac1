"""Row-set comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("game_rows", "crawl_pages", "market_lines", "week_overrides", "saved_models",
          "labeled_matrix")


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(x, y, tol):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=tol, abs_tol=tol)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, tol) for a, b in zip(x, y))
    return x == y


def same_rows(spark_rows, duck_rows, digits: int = 6, tol: float = 1e-9):
    """(ok, message): equal multisets, floats equal within ``tol``.

    Rows are paired after sorting on values rounded to ``digits`` places,
    then compared exactly (floats within ``tol``).
    """
    def prep(rows):
        full = [tuple(_norm(v, 15) for v in r) for r in rows]
        return sorted(full, key=lambda r: _key(tuple(_norm(v, digits) for v in r)))
    a, b = prep(spark_rows), prep(duck_rows)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y, tol):
            return False, f"first difference:\n spark {x}\n ref   {y}"
    return True, "ok"
