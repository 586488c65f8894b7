"""Helpers comparing a Spark result with a DuckDB reference statement over the same raw tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

from gridwright.config import RAW_TABLES


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if pd.isna(v) if not isinstance(v, (list, dict, tuple)) else False:
        return None
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def _decimals(x: float) -> int | None:
    for d in range(0, 5):
        if abs(round(x, d) - x) < 1e-12 * max(1.0, abs(x)):
            return d
    return None


def _rounding_neighbours(a: float, b: float) -> bool:
    """Both values rounded to d decimals and one unit apart in the last one.

    A mean or interpolated quartile that lies on a half is computed one ulp apart by
    engines that sum in different orders, which moves the rounded value by one unit.
    """
    da, db = _decimals(a), _decimals(b)
    if da is None or db is None:
        return False
    d = max(da, db)
    return d >= 2 and abs(a - b) <= 10.0 ** -d * (1 + 1e-9)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_) or _rounding_neighbours(fa, fb)
    return str(a) == str(b)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when they agree)."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(want.columns)}")
        want = want[[c for c in got.columns if c in want.columns]]
        got = got[[c for c in want.columns]]
    g, w = sorted(_rows(got), key=_key), sorted(_rows(want), key=_key)
    if len(g) != len(w):
        problems.append(f"row count {len(g)} vs {len(w)}")
    bad = 0
    for a, b in zip(g, w):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: {a} vs {b}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
