"""Helpers that compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["sensor_sites", "station_readings", "station_history", "weather_days", "weather_blocks",
          "feed_payloads", "stored_forecasts", "model_registry", "place_names"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame.from_records(cur.fetchall(), columns=names)


def _norm(v):
    if isinstance(v, np.ndarray) and v.ndim == 0:
        v = v.item()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (list, dict)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, 0, "") if v is None else (1, v, "") if isinstance(v, (int, float)) and not isinstance(v, bool)
                 else (2, 0, str(v)) for v in row)


def same(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rel, abs_tol) for x, y in zip(a, b))
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str] | None = None):
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert cols == list(expected.columns), (cols, list(expected.columns))
    g, e = rows(got, cols), rows(expected, cols)
    for i in range(len(cols)):
        kinds = {type(r[i]) for r in g if r[i] is not None}
        if kinds == {dt.date}:
            e = [r[:i] + ((r[i].date() if isinstance(r[i], dt.datetime) else r[i]),) + r[i + 1:] for r in e]
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    order = [cols.index(k) for k in (key or cols)]
    g.sort(key=lambda r: _key([r[i] for i in order]))
    e.sort(key=lambda r: _key([r[i] for i in order]))
    for x, y in zip(g, e):
        assert all(same(a, b) for a, b in zip(x, y)), f"{x} != {y}"
