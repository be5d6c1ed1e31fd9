"""Shared helpers: DuckDB over a data folder and order-free frame comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import deque

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

TABLES = ["tracked_assets", "snapshot_payloads", "history_payloads", "live_quotes", "history_quotes"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def add_layers(con: duckdb.DuckDBPyConnection) -> duckdb.DuckDBPyConnection:
    """Load the layers ``silver`` and ``metrics``, computed row by row in plain Python."""
    best = {}
    live = con.execute("SELECT coin_id, price, market_cap, timestamp FROM live_quotes").fetchall()
    history = con.execute("SELECT coin_id, price_usd, market_cap, timestamp FROM history_quotes").fetchall()
    rows = [(c, p, m, None if t is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=t), "live") for c, p, m, t in live]
    for coin, price, cap, at, source in rows + [(*row, "historical") for row in history]:
        rank = (source == "live", *(x for value in (price, cap) for x in (value is not None, value or 0.0)))
        if (coin, at) not in best or rank > best[coin, at][0]:
            best[coin, at] = (rank, (coin, price, cap, at, source))
    silver = [row for _, row in best.values()]
    metrics, recent = [], {}
    for coin, price, cap, at, _ in sorted(silver, key=lambda row: (row[0] or "", row[3] or dt.datetime.min)):
        window = recent.setdefault(coin, deque(maxlen=25))
        window.append(price)
        known = [value for value in window if value is not None]
        mean = math.fsum(known) / len(known) if known else None
        change = (price - mean) / mean * 100 if mean and price is not None else None
        metrics.append((coin, price, cap, at and at + dt.timedelta(hours=1), mean, change))
    for name, columns, content in (("silver", ["coin_id", "price", "market_cap", "observed_at", "data_source"], silver),
                                   ("metrics", ["coin_id", "price", "market_cap", "observed_at", "moving_avg_24h", "pct_change_24h"], metrics)):
        kinds = {"observed_at": pa.timestamp("us"), "coin_id": pa.string(), "data_source": pa.string()}
        table = pa.table([pa.array(values, kinds.get(column, pa.float64())) for column, values in zip(columns, zip(*content))], columns)
        con.register(f"{name}_rows", table)
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM {name}_rows")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        values = df[c].dropna()
        is_date = df[c].dtype == object and len(values) and isinstance(values.iloc[0], dt.date)
        if pd.api.types.is_datetime64_any_dtype(df[c]) or is_date:
            df[c] = pd.to_datetime(df[c]).astype("datetime64[us]")
        elif df[c].dtype == object:
            df[c] = df[c].astype(object).where(df[c].notna(), None)
    return df.sort_values(list(df.columns), na_position="first", key=_sort_key).reset_index(drop=True)


def _sort_key(s: pd.Series) -> pd.Series:
    if s.dtype == object:
        return s.map(lambda v: (v is None, str(v)))
    return s


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-9) -> None:
    """Same columns, same multiset of rows; doubles compared with a relative tolerance."""
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    a, b = _norm(got), _norm(want)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(float)
            same = np.isclose(xv, yv, rtol=rtol, atol=1e-12, equal_nan=True)
        else:
            same = np.array([(p is None and q is None) or (p == q) or (pd.isna(p) and pd.isna(q))
                             for p, q in zip(x.tolist(), y.tolist())])
        assert same.all(), f"column {c}: {int((~same).sum())} rows differ"
