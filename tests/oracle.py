"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from fleetwatch.sources.schemas import SCHEMAS

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", (v - _EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(v, Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    """Rows with timestamps as epoch microseconds, so the Python time zone plays no part."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = df.select(*cols).collect()
    ts = {f.name for f in df.schema.fields
          if isinstance(f.dataType, (TimestampType, TimestampNTZType))}
    out = []
    for r in rows:
        out.append(tuple(("ts", r[c]) if c in ts and r[c] is not None else _norm(r[c])
                         for c in df.columns))
    return list(df.columns), out


def compare(df: DataFrame, root: str, sql: str) -> None:
    """Assert the Spark result and the SQL result are the same bag of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(root, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    cs, cd = Counter(s_rows), Counter(d_rows)
    if cs != cd:
        only_s = list((cs - cd).elements())[:5]
        only_d = list((cd - cs).elements())[:5]
        raise AssertionError(f"{len(s_rows)} spark rows vs {len(d_rows)} sql rows; "
                             f"only in spark: {only_s}; only in sql: {only_d}")
