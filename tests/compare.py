"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["payments", "refunds", "members", "member_updates", "member_import", "shops",
          "report_scripts", "template_files", "run_log", "kiosk_sales"]


def data_dir(scale: str) -> str:
    """Folder of one scale ('sf0.01', ...) or of the odd-rows copy ('odd')."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalise(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, con: duckdb.DuckDBPyConnection, sql: str, places: int = 6, columns=None):
    """Rows of ``df`` equal the rows of ``sql`` as multisets (numbers rounded to ``places``)."""
    cols = columns or df.columns
    got = normalise(spark_rows(df.select(*cols)), places)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_rows = res.fetchall()
    assert names == list(cols), f"columns differ: {names} vs {cols}"
    want = normalise(want_rows, places)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{sum((got - want).values())} rows only in Spark, e.g. {extra}; "
                             f"{sum((want - got).values())} only in DuckDB, e.g. {missing}")
