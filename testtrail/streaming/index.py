"""Keeping the re-positivity index table current as tests arrive.

The index table (one row per qualifying person: first positive with
``flag_seq``, ``patterns1``, ``patterns2``) is stored as Parquet partitioned by a
hash bucket of ``PERSON_ID``. A merge step takes the people touched by newly
arrived tests, recomputes their rows from all of their tests received so far,
and rewrites only the buckets those people fall in. Typed tests are stored by the
same buckets, so a merge reads those buckets alone. Untouched people's rows are
copied unchanged, touched people get their new row or lose it when they no
longer qualify. Because it recomputes from the stored tests, a late test that
moves a first positive or changes a label is handled like any other, and
merging the same tests twice gives the same table.

Two drivers use it: :func:`merge_through_day` for a daily scheduled run on
``received_at`` days (with the last merged day recorded next to the table), and
:func:`index_batch_hook` for the ``foreachBatch`` of the streaming ingest.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from testtrail.operators import cleaning
from testtrail.operators import history as H
from testtrail.plans import repositivity as R
from testtrail.session import materialize, path_exists
from testtrail.sources import tables
from testtrail.streaming import ingest
from testtrail.streaming.ingest import BUCKET, N_BUCKETS, person_bucket

INDEX_COLUMNS = ["PERSON_ID", "src_order", "DATE_COLLECTED", "flag_seq", "patterns1", "patterns2"]
INDEX_SCHEMA = T.StructType([
    T.StructField("PERSON_ID", T.LongType()),
    T.StructField("src_order", T.LongType()),
    T.StructField("DATE_COLLECTED", T.TimestampType()),
    T.StructField("flag_seq", T.StringType()),
    T.StructField("patterns1", T.StringType()),
    T.StructField("patterns2", T.StringType()),
    T.StructField(BUCKET, T.IntegerType()),
])


def touched_buckets(people: DataFrame, n_buckets: int = N_BUCKETS) -> list[int]:
    """The buckets of the given people: at most ``n_buckets`` numbers."""
    return sorted(r[0] for r in people.select(person_bucket(n_buckets)).distinct().collect())


def index_rows(typed: DataFrame) -> DataFrame:
    """Index rows from typed tests: part files, valid, de-duplicated, anchored, 3+ tests."""
    valid = cleaning.valid_tests(tables.part_files_only(typed)).select("PERSON_ID", "src_order", "DATE_COLLECTED", "RESULT_num")
    return R.long_table_from(H.first_positives(valid)).select(*INDEX_COLUMNS)


def _read_index(spark: SparkSession, table_dir: str) -> DataFrame:
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], INDEX_SCHEMA)
    return spark.read.schema(INDEX_SCHEMA).parquet(table_dir).filter(F.col("src_order").isNotNull())


def merge_people(
    spark: SparkSession, table_dir: str, all_typed: DataFrame, touched_ids: DataFrame,
    n_buckets: int = N_BUCKETS,
) -> None:
    """Recompute the rows of ``touched_ids`` from ``all_typed`` and rewrite their buckets.

    The new content of the touched buckets is written to the shared checkpoint
    folder before the overwrite, so the write never reads the files it replaces.
    Each rewritten bucket also gets a row without ``src_order``, hidden from readers:
    a dynamic overwrite leaves buckets without rows as they were, and so would keep
    the last person of a bucket after they stop qualifying.
    """
    ids = touched_ids.select("PERSON_ID").distinct()
    their_tests = all_typed.join(ids, all_typed["PERSON_ID"].eqNullSafe(ids["PERSON_ID"]), "left_semi")
    fresh = index_rows(their_tests).withColumn(BUCKET, person_bucket(n_buckets))
    buckets = ids.select(person_bucket(n_buckets).alias(BUCKET)).distinct()
    current = _read_index(spark, table_dir)
    kept = (
        current.join(buckets, BUCKET, "left_semi")
        .join(ids, current["PERSON_ID"].eqNullSafe(ids["PERSON_ID"]), "left_anti")
    )
    markers = buckets.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in INDEX_SCHEMA if f.name != BUCKET], BUCKET)
    new_content = materialize(kept.unionByName(fresh.select(*INDEX_SCHEMA.fieldNames())).unionByName(markers))
    (
        new_content.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET).parquet(table_dir)
    )


def read_index(spark: SparkSession, table_dir: str) -> DataFrame:
    return _read_index(spark, table_dir).select(*INDEX_COLUMNS)


# ---------------------------------------------------------------- daily merge

def _state_path(table_dir: str) -> str:
    return os.path.join(table_dir + "_state")


def last_merged_day(spark: SparkSession, table_dir: str):
    path = _state_path(table_dir)
    if not path_exists(spark, os.path.join(path, "_SUCCESS")):
        return None
    row = spark.read.parquet(path).agg(F.max("day").alias("d")).first()
    return row["d"] if row else None


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(), dt.timezone.utc)


def merge_through_day(
    spark: SparkSession, raw: DataFrame, table_dir: str, day, n_buckets: int = N_BUCKETS,
) -> bool:
    """Merge the tests received on UTC ``day`` (and any earlier day not yet merged).

    Sees only tests received up to the end of ``day``. Returns ``False`` and
    changes nothing when ``day`` is already merged. Only the new tests are read
    from ``raw``; earlier ones come from ``<table_dir>_tests``, where each run adds its own.
    """
    last = last_merged_day(spark, table_dir)
    if last is not None and day <= last:
        return False
    # Bounds on the column itself, so that files without new tests are skipped.
    new = raw.filter(F.col("received_at") < F.lit(_midnight(day + dt.timedelta(days=1))))
    if last is not None:
        new = new.filter(F.col("received_at") >= F.lit(_midnight(last + dt.timedelta(days=1))))
    people = materialize(new.select("PERSON_ID").distinct())
    tests = table_dir + "_tests"
    ingest.write_tests(tables.type_lab_tests(new), tests, (day - dt.date(1970, 1, 1)).days, n_buckets)
    if not people.isEmpty():
        merge_people(spark, table_dir, ingest.read_tests(spark, tests, touched_buckets(people, n_buckets)), people, n_buckets)
    spark.createDataFrame([(day,)], "day date").write.mode("append").parquet(_state_path(table_dir))
    return True


# ---------------------------------------------------------------- streaming hook

def index_batch_hook(spark: SparkSession, ingest_out_dir: str, table_dir: str):
    """A ``foreachBatch`` companion: after a batch is ingested, merge the people it touched."""

    def hook(batch: DataFrame, batch_id: int) -> None:
        people = materialize(batch.select("PERSON_ID").distinct())
        merge_people(spark, table_dir, ingest.read_typed(spark, ingest_out_dir, touched_buckets(people)), people)

    return hook
