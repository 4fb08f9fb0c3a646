"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("visit_hours", "store_master", "member_roster", "kv_puts", "landing_objects", "job_runs", "mapping_rules")


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def diff(spark_df, tables_dir: str, sql: str, limit: int = 5):
    """Return a short description of differences, or '' when equal as multisets."""
    cols, drows = duck(tables_dir, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark {spark_df.columns} duckdb {cols}"
    a = Counter(rows_of(spark_df))
    b = Counter(tuple(_norm(v) for v in r) for r in drows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows; only spark: {only_a}; only duckdb: {only_b}"
