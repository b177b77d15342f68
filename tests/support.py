"""Helpers for comparing Spark results with independent DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ["txn_log", "dlq_log", "txn_landed", "events"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (np.floating, float)):
        return "NaN" if math.isnan(v) else float(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, x if not isinstance(x, float) else round(x, 4)) for x in row)


def assert_same_rows(spark_rows, duck_rows, rel=1e-9):
    """Multisets of rows are equal; floats compare with a relative tolerance."""
    s = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=lambda r: repr(_key(r)))
    d = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=lambda r: repr(_key(r)))
    assert len(s) == len(d), f"row counts differ: spark {len(s)}, duckdb {len(d)}"
    exact_s = Counter(tuple(x for x in r if not isinstance(x, float)) for r in s)
    exact_d = Counter(tuple(x for x in r if not isinstance(x, float)) for r in d)
    assert exact_s == exact_d, f"non-float values differ: {list((exact_s - exact_d).elements())[:3]}"
    for rs, rd in zip(s, d):
        for a, b in zip(rs, rd):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), f"{a} != {b} in {rs} / {rd}"
            else:
                assert a == b, f"{a!r} != {b!r} in {rs} / {rd}"


def compare(spark_df, con, sql):
    drel = con.sql(sql)
    assert spark_df.columns == drel.columns, f"columns differ: {spark_df.columns} vs {drel.columns}"
    assert_same_rows(spark_df.collect(), drel.fetchall())
