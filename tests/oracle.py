"""Compare a Spark job with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(table_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(table_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, (np.floating,)):
        return _norm_value(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as dt

        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return round(float(v), 6) + 0.0
    except Exception:
        pass
    if isinstance(v, bool):
        return int(v)
    return v


def _rows(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm_value(r[c]) for c in columns))
    return out


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df):
    cols = df.columns
    return cols, _rows([r.asDict(recursive=True) for r in df.collect()], cols)


def duck_rows(table_dir: str, sql: str):
    con = duck(table_dir)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    recs = [dict(zip(cols, r)) for r in res.fetchall()]
    return cols, _rows(recs, cols)


def assert_same(df, sql: str, table_dir: str, tol: float = 2e-6):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(table_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} vs duckdb {len(d_rows)}"
    s_sorted = sorted(s_rows, key=_sort_key)
    d_sorted = sorted(d_rows, key=_sort_key)
    for a, b in zip(s_sorted, d_sorted):
        for c, x, y in zip(s_cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, f"{c}: {x} vs {y}\n{a}\n{b}"
                if x is not None:
                    assert abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y))), f"{c}: {x} vs {y}\n{a}\n{b}"
            else:
                assert x == y, f"{c}: {x!r} vs {y!r}\n{a}\n{b}"
