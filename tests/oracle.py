"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("listings", "price_requests", "valuations", "tree_predictions", "sale_valuations", "orders")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else round(v / 10 ** int(math.log10(abs(v)) - 8), digits)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 3)) for x in row)


def compare(spark_df, data_dir: str, sql: str, digits: int = 6):
    """Return None when equal as multisets (rounded), else a short description."""
    cols = spark_df.columns
    s_rows = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    missing = [c for c in cols if c not in d_cols]
    if missing:
        return f"oracle lacks columns {missing}"
    idx = [d_cols.index(c) for c in cols]
    d_rows = [tuple(r[i] for i in idx) for r in d_rows]
    if len(s_rows) != len(d_rows):
        return f"row counts differ: spark {len(s_rows)} vs oracle {len(d_rows)}"
    a = sorted((tuple(_norm(v, digits) for v in r) for r in s_rows), key=_key)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in d_rows), key=_key)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    if bad:
        return f"{len(bad)} rows differ, first: spark {bad[0][0]} vs oracle {bad[0][1]}"
    return None


def _close(x, y):
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif u != v:
            return False
    return True
