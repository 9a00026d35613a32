"""Validity rules, de-duplication and first-record selection.

Every operator is a projection, a filter or a partial aggregate on a key with
many values, so each one distributes well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from testtrail import config
from testtrail.functions import recode, text


def valid_tests(typed: DataFrame, assay: int = config.MAIN_ASSAY) -> DataFrame:
    """Tests that count for the study: main assay, a coded result, a parsed collection time."""
    return typed.filter(
        (F.col("ASSAY_num") == assay) & F.col("RESULT_num").isNotNull() & F.col("DATE_COLLECTED").isNotNull()
    )


def rejection_reason(assay: int = config.MAIN_ASSAY):
    """First failed validity rule: ``assay``, then ``result``, then ``time``; null if valid."""
    return (
        F.when(F.coalesce(F.col("ASSAY_num") != assay, F.lit(True)), "assay")
        .when(F.col("RESULT_num").isNull(), "result")
        .when(F.col("DATE_COLLECTED").isNull(), "time")
    )


def rejected_tests(typed_with_raw: DataFrame, assay: int = config.MAIN_ASSAY) -> DataFrame:
    """Quarantine rows: typed rows that fail the validity rule, with the first reason."""
    return (
        typed_with_raw.withColumn("reason", rejection_reason(assay))
        .filter(F.col("reason").isNotNull())
    )


def dedup_by_day(valid: DataFrame, key: str = "PERSON_ID", first_year: int = config.PANEL_FIRST_YEAR) -> DataFrame:
    """Earliest valid test per entity and UTC calendar day, ties to the smallest ``src_order``.

    Collections before ``first_year`` are left out. A partial aggregate on
    (entity, day): a large entity spreads over its days.
    """
    day = recode.utc_day("DATE_COLLECTED")
    cols = [c for c in valid.columns]
    rows = valid.withColumn("collected_day", day).filter(F.year("collected_day") >= first_year)
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(F.col("DATE_COLLECTED"), F.col("src_order")))
    return (
        rows.groupBy(key, "collected_day")
        .agg(best.alias("_r"))
        .select(*[F.col(f"_r.{c}").alias(c) for c in cols], "collected_day")
    )


def first_row_per_entity(df: DataFrame, key: str, order: str = "src_order") -> DataFrame:
    """The row with the smallest ``order`` per ``key`` (null is one key), all columns unchanged."""
    cols = df.columns
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order))
    return df.groupBy(key).agg(best.alias("_r")).select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def adults(first_rows: DataFrame, min_age: float = 18, unit: str = "Years") -> DataFrame:
    """Split ``AGE`` into ``age_num`` and ``age_mea``; keep rows in ``unit`` with age at least ``min_age``.

    The number is kept as ``age_num``: Spark matches column names without regard
    to case, so a column ``age`` would replace ``AGE``. Outputs rename it.
    """
    age, age_mea = text.split_at_last_space("AGE")
    return (
        first_rows.withColumns({"age_num": age, "age_mea": age_mea})
        .filter((F.col("age_mea") == unit) & (F.col("age_num") >= min_age))
    )


def missing_keys(left: DataFrame, lkey: str, right: DataFrame, rkey: str) -> DataFrame:
    """Distinct ``lkey`` values with no equal ``rkey`` value; null equals null (EXCEPT DISTINCT)."""
    return left.select(lkey).subtract(right.select(F.col(rkey).alias(lkey)))
