"""Small input tables built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from testtrail.sources import tables

BASE = dt.datetime(2020, 3, 1, 8, 0, 0)

VALID_SCHEMA = T.StructType([
    T.StructField("src_order", T.LongType()),
    T.StructField("PERSON_ID", T.LongType()),
    T.StructField("ENCNTR_ID", T.LongType()),
    T.StructField("DATE_COLLECTED", T.TimestampType()),
    T.StructField("RESULT_num", T.IntegerType()),
    T.StructField("ASSAY_num", T.IntegerType()),
    T.StructField("part", T.StringType()),
])


def valid_rows(spark, histories: dict[int | None, list[int]], step_hours: float = 24.0):
    """One valid test per step for each person's result list, in src_order."""
    rows = []
    order = 0
    for pid, results in histories.items():
        for i, r in enumerate(results):
            order += 1
            t = BASE + dt.timedelta(hours=step_hours * i)
            rows.append((order, pid, (pid or 0) * 10, t, r, 1, "1"))
    return spark.createDataFrame(rows, VALID_SCHEMA)


def raw_lab_rows(spark, rows):
    """Raw lab_tests rows: (src_order, file_name, PERSON_ID, ENCNTR_ID, DATE_COLLECTED, RESULT, ASSAY)."""
    received = dt.datetime(2021, 1, 1)
    full = [(s, f, p, e, d, d, d, r, a, received) for (s, f, p, e, d, r, a) in rows]
    return spark.createDataFrame(full, tables.LAB_TESTS_SCHEMA)
