"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

from transferlens.sources.tables import SCHEMAS


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SCHEMAS:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def spark_rows(df, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c].asDict(recursive=True) if hasattr(r[c], "asDict") else r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str, cols: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(rec[i]) for i in idx) for rec in rel.fetchall()]


def assert_same(spark_df, con, sql: str, key: list[str], cols: list[str] | None = None, ordered: bool = False):
    cols = cols or list(spark_df.columns)
    g = spark_rows(spark_df, cols)
    w = duck_rows(con, sql, cols)
    if not ordered:
        idx = [cols.index(k) for k in key]
        keyf = lambda r: tuple((x is None, str(type(x)), x) for x in (r[i] for i in idx))
        g.sort(key=keyf)
        w.sort(key=keyf)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs oracle {len(w)}"
    diffs = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, first: spark={diffs[0][0]} oracle={diffs[0][1]}"
