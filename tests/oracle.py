"""Comparison of a Spark job's result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table under ``root`` as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if s.dtype == object and s.map(lambda v: isinstance(v, decimal.Decimal)).any():
            s = s.map(lambda v: None if v is None else float(v)).astype("float64")
        if s.dtype == object and s.map(lambda v: isinstance(v, datetime.date)).any():
            s = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
        if pd.api.types.is_bool_dtype(s):
            s = s.astype("int64")
        if pd.api.types.is_numeric_dtype(s) and not pd.api.types.is_float_dtype(s):
            s = s.astype("float64")
        if s.dtype == object:
            s = s.map(lambda v: v.isoformat() if hasattr(v, "isoformat") else v)
        out[c] = s
    return out


def _sort_key(df: pd.DataFrame) -> pd.DataFrame:
    keyed = pd.DataFrame(index=df.index)
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_float_dtype(s):
            keyed[c] = s.round(6).fillna(-1e300)
        else:
            keyed[c] = s.map(lambda v: "\0" if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
    return keyed


def frames_differ(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9) -> list[str]:
    """Order-insensitive comparison of two results; returns readable differences."""
    problems = []
    if list(got.columns) != list(want.columns):
        return [f"columns differ: {list(got.columns)} vs {list(want.columns)}"]
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} vs {len(want)}")
    g, w = _normalise(got), _normalise(want)
    g = g.iloc[_sort_key(g).sort_values(list(g.columns)).index].reset_index(drop=True)
    w = w.iloc[_sort_key(w).sort_values(list(w.columns)).index].reset_index(drop=True)
    n = min(len(g), len(w))
    for c in g.columns:
        a, b = g[c].iloc[:n], w[c].iloc[:n]
        if pd.api.types.is_float_dtype(a) and pd.api.types.is_float_dtype(b):
            same = np.isclose(a.to_numpy(), b.to_numpy(), rtol=rtol, atol=atol, equal_nan=True)
        else:
            same = np.array([(x == y) or (pd.isna(x) and pd.isna(y)) if not isinstance(x, float) or not isinstance(y, float)
                             else np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True)
                             for x, y in zip(a, b)])
        if not same.all():
            i = int(np.argmin(same))
            problems.append(f"column {c}: {int((~same).sum())} values differ, first at row {i}: "
                            f"{a.iloc[i]!r} vs {b.iloc[i]!r}")
    return problems


def compare(spark_df, sql: str, root: str, **tol) -> list[str]:
    got = spark_df.toPandas()
    want = duck(root).sql(sql).df()
    return frames_differ(got, want, **tol)
