"""Row-set comparison of a Spark DataFrame with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

SOURCE_TABLES = ("offices", "departments", "positions", "employees", "absences", "reviews", "courses", "enrollments", "terminations")


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float, np.floating)):
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row: tuple):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def normalised(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: repr(r))


def compare(df, base_dir: str, sql: str, ignore: tuple[str, ...] = ()) -> list[str]:
    """Differences between ``df`` and the SQL result (empty when equal as multisets)."""
    cols, drows = duck_rows(base_dir, sql)
    keep = [c for c in cols if c not in ignore]
    problems = []
    if sorted(df.columns) != sorted(cols):
        problems.append(f"columns differ: spark={df.columns} sql={cols}")
        return problems
    srows = [tuple(r[c] for c in keep) for r in df.select(keep).collect()]
    idx = [cols.index(c) for c in keep]
    drows = [tuple(r[i] for i in idx) for r in drows]
    a, b = normalised(srows), normalised(drows)
    if a != b:
        sa, sb = set(a), set(b)
        only_s = [r for r in a if r not in sb][:5]
        only_d = [r for r in b if r not in sa][:5]
        problems.append(f"rows differ: spark={len(a)} sql={len(b)} only_spark={only_s} only_sql={only_d}")
    return problems
