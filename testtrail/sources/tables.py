"""Readers for the three raw tables and the typed test table.

Raw tables are read from Parquet with their declared schema; the typed test
table is a projection of the raw one (no shuffle). Whole-row repeats of an
extract share ``src_order``; operators that need one row per source line remove
them where the data is already partitioned for other work, and
:func:`distinct_source_lines` does it on its own where nothing else shuffles.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from testtrail.functions import recode

LAB_TESTS_SCHEMA = T.StructType([
    T.StructField("src_order", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("PERSON_ID", T.LongType()),
    T.StructField("ENCNTR_ID", T.LongType()),
    T.StructField("DATE_COLLECTED", T.StringType()),
    T.StructField("RESULT_PERFORMED_DT", T.StringType()),
    T.StructField("RESULT_VERIFY_DATE", T.StringType()),
    T.StructField("RESULT", T.StringType()),
    T.StructField("ASSAY", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

RISK_FACTORS_SCHEMA = T.StructType([
    T.StructField("src_order", T.LongType()),
    T.StructField("PERS_ID", T.LongType()),
    T.StructField("AGE", T.StringType()),
    T.StructField("GENDER", T.StringType()),
    T.StructField("BMI", T.DoubleType()),
    T.StructField("HEIGHT", T.StringType()),
    T.StructField("WEIGHT", T.StringType()),
    T.StructField("DM", T.StringType()),
    T.StructField("CAD", T.StringType()),
    T.StructField("HTN", T.StringType()),
    T.StructField("CKD", T.StringType()),
    T.StructField("ISCHEMIC", T.StringType()),
    T.StructField("ESRD", T.StringType()),
    T.StructField("ASTHMA", T.StringType()),
    T.StructField("COPD", T.StringType()),
])

VACCINATIONS_SCHEMA = T.StructType([
    T.StructField("src_order", T.LongType()),
    T.StructField("PERSON_ID", T.LongType()),
    T.StructField("DOSE_NUMBER", T.IntegerType()),
    T.StructField("DOSE_DATE", T.DateType()),
    T.StructField("VACCINE", T.StringType()),
])

TYPED_COLUMNS = [
    "src_order", "file_name", "part", "PERSON_ID", "ENCNTR_ID",
    "DATE_COLLECTED", "RESULT_PERFORMED_DT", "RESULT_VERIFY_DATE",
    "RESULT", "ASSAY", "RESULT_num", "ASSAY_num",
]


def _table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with a declared schema (no inference)."""
    return spark.read.schema(schema).parquet(_table_path(data_dir, name))


def read_lab_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lab_tests", LAB_TESTS_SCHEMA)


def read_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risk_factors", RISK_FACTORS_SCHEMA)


def read_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vaccinations", VACCINATIONS_SCHEMA)


TIME_COLUMNS = ("DATE_COLLECTED", "RESULT_PERFORMED_DT", "RESULT_VERIFY_DATE")


def type_lab_tests(raw: DataFrame, keep_raw_time: bool = False) -> DataFrame:
    """Typed test rows: trimmed text, three parsed UTC times, strict result and assay codes.

    ``part`` holds the digits of the file name. Ids pass through unchanged. This
    is a projection only; whole-row repeats are still present.
    ``keep_raw_time`` keeps the untrimmed collection time as ``DATE_COLLECTED_raw``.
    """
    result = recode.clean_text("RESULT")
    assay = recode.clean_text("ASSAY")
    return raw.select(
        F.col("src_order"),
        recode.clean_text("file_name", missing=()).alias("file_name"),
        recode.digits_only("file_name").alias("part"),
        F.col("PERSON_ID"),
        F.col("ENCNTR_ID"),
        *[recode.parse_collection_time(c).alias(c) for c in TIME_COLUMNS],
        result.alias("RESULT"),
        assay.alias("ASSAY"),
        recode.recode_result_strict(result).alias("RESULT_num"),
        recode.recode_assay(assay).alias("ASSAY_num"),
        *([F.col("DATE_COLLECTED").alias("DATE_COLLECTED_raw")] if keep_raw_time else []),
    )


def distinct_source_lines(df: DataFrame) -> DataFrame:
    """One row per source line: whole-row repeats share ``src_order`` and collapse to one.

    Copies of a source line are equal in every column, and every column here is
    derived from the line alone, so a distinct over all columns keeps exactly
    one row per ``src_order``. It plans as a hash aggregate (copies dropped
    map-side, no sort), where keeping one row per ``src_order`` with the other
    columns as values would fall back to a sort-based aggregate.
    """
    return df.distinct()


def typed_lab_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed test table, one row per distinct source line."""
    return distinct_source_lines(type_lab_tests(read_lab_tests(spark, data_dir)))


def part_files_only(typed: DataFrame, pattern: str | None = None) -> DataFrame:
    """Rows from part files: the file name ends in an underscore, one digit and ``.csv``."""
    if pattern is None:
        return typed.filter(recode.is_part_file("file_name"))
    return typed.filter(recode.is_part_file("file_name", pattern))
