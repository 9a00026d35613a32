"""Running a reference SQL statement with DuckDB over the raw tables and comparing results."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ("lab_tests", "risk_factors", "vaccinations")


def run_sql(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df, sql: str, data_dir: str):
    cols, ref = run_sql(sql, data_dir)
    got = df.collect()
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    a, b = normalise(got), normalise(ref)
    extra, missing = a - b, b - a
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])
