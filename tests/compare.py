"""Helpers to compare a Spark result with a DuckDB reference query."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("branches", "ledger_files", "sheet_rows", "finance_lines", "receipt_lines", "runs",
          "divergences", "workbook_files")


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def canonical(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(canonical(x) for x in v)
    return v


def sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, sql: str, tables_dir: str, ordered: bool = False):
    names, expected = duckdb_rows(sql, tables_dir)
    assert sorted(spark_df.columns) == sorted(names), (spark_df.columns, names)
    actual = [tuple(canonical(r[n]) for n in names) for r in spark_df.collect()]
    expected = [tuple(canonical(x) for x in r) for r in expected]
    if not ordered:
        actual = sorted(actual, key=sort_key)
        expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert a == e, f"\nspark : {a}\nduckdb: {e}"
