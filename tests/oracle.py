"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "airport_lines",
    "house_lines",
    "prose_lines",
    "insurance_policies",
    "bank_contacts",
    "cars",
    "events",
    "orders",
    "lineitem",
    "part",
]


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, datetime.datetime):
        return pd.Timestamp(v).tz_localize(None) if v.tzinfo else pd.Timestamp(v)
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    return v


def _cell(x):
    if x is None or x is pd.NaT:
        return None
    if isinstance(x, (list, tuple)) or type(x).__name__ == "ndarray":
        return _norm(x)
    if pd.isna(x):
        return None
    return _norm(x)


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_cell(x) for x in rec))
    return out


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, (list, tuple)) else (False, "list", str(x)) for x in row)


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same columns and the same multiset of rows, doubles within tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a = sorted(rows(got), key=_sort_key)
    b = sorted(rows(expected), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, tuple) and isinstance(y, tuple):
                assert len(x) == len(y), (ra, rb)
                for u, w in zip(x, y):
                    assert math.isclose(float(u), float(w), rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            elif isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (ra, rb)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            else:
                assert x == y, (ra, rb)
