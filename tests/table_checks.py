"""Helpers shared by the tests: input tables and comparison of results."""

import math
import os


def tables_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 tables."""
    return os.environ["TEST_DATA_DIR"]


def _norm_value(v):
    import datetime

    import numpy as np
    import pandas as pd
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, np.floating)):
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def normalized_rows(rows, columns):
    out = [tuple(_norm_value(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def duckdb_rows(sql, tables_dir, names):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{tables_dir}/{n}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()], cols


def assert_same_rows(actual, expected, columns, tol=1e-6):
    a = normalized_rows(actual, columns)
    e = normalized_rows(expected, columns)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for x, y in zip(a, e):
        for c, u, v in zip(columns, x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= tol, (c, x, y)
            else:
                assert u == v, (c, x, y)
