"""Ordered work on each entity's rows, whatever the size of an entity.

Windows over a person's tests in time order would put all rows of one entity in
one task, and a placeholder person may hold a tenth of all rows. So rows are
grouped by entity and *slice*, a fixed span of time (an hour unless told
otherwise):

* windows run inside a slice, so a task never needs more than one entity's rows
  of one hour;
* each slice is summed up in one row, and windows over these rows carry counts,
  last values and maxima across slices. An entity has at most as many of them as
  there are hours in the data, not as many as it has tests.

The plan is the same for every entity and every input size. A stray date from
another century is a slice of its own and does not change the others. Rows without
a time come last, in slices of :data:`LINES_PER_SLICE` consecutive source lines.

Entity keys may be null and null is one entity. Each key becomes a pair of non-null
columns ``(_kn, _kv)`` (is-null, and the value with nulls replaced), so that joins on
them are plain equi-joins on the partitioning that the windows already have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from testtrail import config

KN, KV, SLICE = "_kn", "_kv", "_slice"
ENTITY = [KN, KV]
PARTS = [KN, KV, SLICE]
LINES_PER_SLICE = 100_000
#: Slice numbers of rows without a time start here, after every hour of any calendar.
_TIMELESS = 1 << 50


def with_entity(df: DataFrame, key: str) -> DataFrame:
    """Add the null-safe key pair ``(_kn, _kv)`` for a text or number column ``key``."""
    dtype = df.schema[key].dataType
    missing = F.lit("") if isinstance(dtype, T.StringType) else F.lit(0).cast(dtype)
    return df.withColumns({KN: F.col(key).isNull(), KV: F.coalesce(F.col(key), missing)})


def key_column(key: str) -> Column:
    """The entity key under its own name again, null included."""
    return F.when(~F.col(KN), F.col(KV)).alias(key)


def sliced(df: DataFrame, key: str, time: str, tie: str, slice_seconds: int = config.SLICE_SECONDS) -> DataFrame:
    """Add ``(_kn, _kv)`` and ``_slice``; slices of an entity follow each other in order of (time, tie)."""
    hour = F.floor(F.unix_seconds(F.col(time)) / F.lit(slice_seconds))
    timeless = F.lit(_TIMELESS) + F.floor(F.coalesce(F.col(tie), F.lit(0)) / F.lit(LINES_PER_SLICE))
    return with_entity(df, key).withColumn(SLICE, F.coalesce(hour, timeless).cast("long"))


def in_slice(time: str, tie: str):
    """Window over an entity's rows of one slice, in order."""
    return Window.partitionBy(*PARTS).orderBy(F.col(time).asc_nulls_last(), F.col(tie).asc())


def up_to_here(window):
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window):
    return window.rowsBetween(Window.unboundedPreceding, -1)


def slices_in_order():
    """Window over one row per slice: an entity's slices in order."""
    return Window.partitionBy(*ENTITY).orderBy(SLICE)


def all_slices():
    return Window.partitionBy(*ENTITY)


def distinct_lines(rows: DataFrame, time: str, tie: str) -> DataFrame:
    """Sliced rows with whole-row repeats of a source line (equal ``tie``) counted once."""
    repeat = F.coalesce(F.lag(tie).over(in_slice(time, tie)) == F.col(tie), F.lit(False))
    return rows.withColumn("_repeat", repeat).filter(~F.col("_repeat")).drop("_repeat")
