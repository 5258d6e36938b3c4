"""Compare a Spark result with SQL stating the expected answer, run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from casebook.tables import ALL_TABLES, table_path


def _norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in ALL_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, folder: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    sb, db = bag(s_rows), bag(d_rows)
    if sb != db:
        extra = list((sb - db).items())[:5]
        missing = list((db - sb).items())[:5]
        raise AssertionError(f"rows differ: spark-only {extra} duckdb-only {missing}; "
                             f"{len(s_rows)} vs {len(d_rows)} rows")
