"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["review_drops", "partner_drops", "silver_snapshots", "job_runs", "stage_reports", "run_log_docs"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    from pyspark.sql import Row

    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        if all(isinstance(k, str) for k in v) and not isinstance(v, Counter):
            return ("map-or-struct", tuple(sorted((k, repr(norm(x))) for k, x in v.items())))
        return tuple(sorted((repr(norm(k)), repr(norm(x))) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    names = df.columns
    rows = []
    for r in df.collect():
        rows.append(tuple(_spark_value(r[i], df.schema[i].dataType) for i in range(len(names))))
    return names, rows


def _spark_value(v, t):
    from pyspark.sql import types as T

    if v is None:
        return None
    if isinstance(t, T.StructType):
        return norm({f.name: _spark_value(v[i], f.dataType) for i, f in enumerate(t.fields)})
    if isinstance(t, T.ArrayType):
        return tuple(_spark_value(x, t.elementType) for x in v)
    if isinstance(t, T.MapType):
        return norm({k: _spark_value(x, t.valueType) for k, x in v.items()})
    return norm(v)


def duck_rows(con, sql):
    rel = con.sql(sql)
    names = rel.columns
    rows = [tuple(_duck_value(x) for x in r) for r in rel.fetchall()]
    return names, rows


def _duck_value(v):
    if isinstance(v, dict):
        return norm({k: _duck_value(x) for k, x in v.items()})
    if isinstance(v, list):
        return tuple(_duck_value(x) for x in v)
    return norm(v)


def diff(spark_df, con, sql, limit: int = 5):
    """None when equal as bags; otherwise a short description of the difference."""
    sn, sr = spark_rows(spark_df)
    dn, dr = duck_rows(con, sql)
    if list(sn) != list(dn):
        return f"columns differ: spark={sn} duckdb={dn}"
    a, b = Counter(map(repr, sr)), Counter(map(repr, dr))
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return f"rows spark={len(sr)} duckdb={len(dr)}\n only spark: {only_s}\n only duckdb: {only_d}"
