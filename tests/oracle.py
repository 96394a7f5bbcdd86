"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def connect(base_dir):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows(pdf):
    return sorted((tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False)), key=_key)


def close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, str) and isinstance(b, str) and len(a) >= 10 and len(b) >= 10 and a[4] == "-" and b[4] == "-":
        return a.replace("T00:00:00", "") == b.replace("T00:00:00", "")
    return a == b


def assert_matches(df, sql, base_dir):
    got = df.toPandas()
    want = connect(base_dir).execute(sql).df()
    assert list(got.columns) == list(want.columns)
    g, w = rows(got), rows(want)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    bad = [(x, y) for x, y in zip(g, w) if not close(x, y)]
    assert not bad, f"{len(bad)} rows differ, first {bad[0]}"
