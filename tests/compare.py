"""Result comparison between Spark jobs and their reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from storeledger.sources.tables import TABLES, table_path


def canon(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(canon(x) for x in v)
    return v


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(canon(x) for x in row) for row in cur.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(canon(x) for x in row) for row in df.collect()]


def diff(expected, actual, ordered: bool):
    if not ordered:
        expected, actual = sorted(expected, key=repr), sorted(actual, key=repr)
    missing = [r for r in expected if r not in actual]
    extra = [r for r in actual if r not in expected]
    same = expected == actual
    return same, missing[:5], extra[:5]
