"""Compare a query result with DuckDB SQL over the same tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "tweets topic_messages archive_lines raw_statuses measurements revenue_entries ticks "
    "index_docs stop_words"
).split()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def duck_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def compare(df, sql: str, tables_dir: str) -> str | None:
    """None when equal, else a short description of the first difference."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, tables_dir)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns {s_cols} != {d_cols}"
    s_sorted = sorted(s_rows, key=_key)
    d_sorted = sorted(d_rows, key=_key)
    if len(s_sorted) != len(d_sorted):
        return f"rows {len(s_sorted)} != {len(d_sorted)}"
    for a, b in zip(s_sorted, d_sorted):
        if a != b:
            return f"first difference {a} != {b}"
    return None
