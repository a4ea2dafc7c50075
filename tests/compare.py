"""Run reference SQL in DuckDB over the stored tables and compare with a
Spark result as a multiset of rows (floats compared with a tolerance)."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, np.generic):
        return _norm_value(v.item())
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int,)) and isinstance(b, (int,)):
        return a == b
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9,
                     ignore=(), round_for_sort: int = 6):
    got = spark_df.toPandas()
    cols = [c for c in expected.columns if c not in ignore]
    assert list(got.columns[: len(got.columns)]) == list(spark_df.columns)
    missing = [c for c in cols if c not in got.columns]
    assert not missing, f"columns missing from Spark result: {missing}"
    g = _rows(got, cols)
    e = _rows(expected, cols)
    assert len(g) == len(e), f"row count {len(g)} != expected {len(e)}"

    def key(row):
        return tuple((v is None, str(round(v, round_for_sort)) if isinstance(v, float) else str(v))
                     for v in row)

    g.sort(key=key)
    e.sort(key=key)
    for i, (a, b) in enumerate(zip(g, e)):
        for c, x, y in zip(cols, a, b):
            assert _close(x, y, rel), f"row {i} column {c}: {x!r} != {y!r}\n got {a}\n exp {b}"
