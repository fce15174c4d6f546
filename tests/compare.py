"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

TABLES = ("bronze_bars", "universe", "fetch_runs", "daily_responses", "range_responses")


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame, ignore) -> pd.DataFrame:
    out = df.drop(columns=[c for c in ignore if c in df.columns]).copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.notna().any():
            first = s.dropna().iloc[0]
            if isinstance(first, (list, np.ndarray)):
                out[c] = s.map(lambda v: None if v is None else tuple(v))
            elif isinstance(first, (dt.date, dt.datetime)):
                out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def assert_same(spark_df: pd.DataFrame, ref_df: pd.DataFrame, keys=None, ignore=(),
                rel: float = 1e-9, abs_tol: float = 1e-7) -> None:
    """Multiset equality with a numeric tolerance; rows are matched by sorting."""
    a, b = _normalise(spark_df, ignore), _normalise(ref_df, ignore)
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    assert len(a) == len(b), f"row counts differ: spark {len(a)} reference {len(b)}"
    order = list(keys) if keys else list(a.columns)
    a = a.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    b = b.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv, yv = x.astype("float64").to_numpy(), y.astype("float64").to_numpy()
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rel, atol=abs_tol) | both_nan
            bad = np.where(~close)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} rows differ, e.g.\n{a.iloc[bad[:5]]}\n{b.iloc[bad[:5]]}"
        else:
            xs = x.astype(object).where(x.notna(), None)
            ys = y.astype(object).where(y.notna(), None)
            bad = [i for i, (u, v) in enumerate(zip(xs, ys)) if not (u == v or (u is None and v is None))]
            assert not bad, f"column {c}: {len(bad)} rows differ, e.g.\n{a.iloc[bad[:5]]}\n{b.iloc[bad[:5]]}"
