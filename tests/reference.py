"""Run reference SQL in DuckDB over a folder of tables and compare with a Spark result as multisets."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

import duckdb


def duckdb_rows(sql: str, source_dir: str):
    con = duckdb.connect()
    for f in os.listdir(source_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(source_dir, f)}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def canon(v, places: int | None = None):
    if v is None:
        return None
    if isinstance(v, (float, decimal.Decimal)):
        v = float(v)
        if math.isnan(v):
            return "nan"
        return repr(round(v, places) if places is not None else v)
    if isinstance(v, (bool, int, str)):
        return str(v)
    if isinstance(v, (_dt.datetime, _dt.date)):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return str(sorted((k, canon(x, places)) for k, x in v.asDict().items()))
    return str(v)


def rows_as_multiset(rows, places: int | None = None):
    def key(row):
        return tuple(("0", "") if x is None else ("1", x) for x in row)

    return sorted((tuple(canon(x, places) for x in r) for r in rows), key=key)


def assert_same(spark_df, sql: str, source_dir: str, places: int | None = None):
    cols, expected = duckdb_rows(sql, source_dir)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols]
    got = rows_as_multiset(spark_df.collect(), places)
    want = rows_as_multiset(expected, places)
    assert len(got) == len(want)
    assert got == want
