"""Exploration job: how often each result sequence occurs per encounter.

Encounters are followed over all their raw test records (any file, any
validity, no de-duplication by time). Each encounter's records, ordered by
collection time (missing times last) then ``src_order``, give a collapsed result
sequence and a collapsed assay sequence. The job publishes, for the strict and
the inclusive result coding, the table of sequences (``PCR_All``) and the table
of sequences within assay sequences (``PCR_By_ASSAY``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from testtrail.functions import recode
from testtrail.operators import patterns as P
from testtrail.plans import sql_fragments as Q
from testtrail.session import materialize
from testtrail.sources import tables

MIN_TESTS = 3
CODINGS = ("inclusive", "strict")


def _encounter_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.read_lab_tests(spark, data_dir)
    typed = tables.type_lab_tests(raw).withColumn(
        "RESULT_num_inclusive", recode.recode_result_inclusive("RESULT"),
    )
    return P.entity_sequences(
        typed, "ENCNTR_ID",
        {"PCR_seq": "RESULT_num", "PCR_seq_inclusive": "RESULT_num_inclusive", "ASSAY_seq": "ASSAY_num"},
    )


def _coded(seqs: DataFrame, coding: str) -> DataFrame:
    """Sequences table with ``PCR_seq`` taken from the chosen coding."""
    col = "PCR_seq" if coding == "strict" else "PCR_seq_inclusive"
    return seqs.select("ENCNTR_ID", F.col(col).alias("PCR_seq"), "ASSAY_seq", "n_tests")


def encounter_result_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every encounter's collapsed strict result sequence and assay sequence."""
    return _encounter_sequences(spark, data_dir).select("ENCNTR_ID", "PCR_seq", "ASSAY_seq", "n_tests")


def sequence_frequency_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters (3+ records) per strict result sequence, with share of all."""
    return P.sequence_frequency(_coded(_encounter_sequences(spark, data_dir), "strict"), [], min_tests=MIN_TESTS)


def sequence_frequency_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters (3+ records) per inclusive result sequence, with share of all."""
    return P.sequence_frequency(_coded(_encounter_sequences(spark, data_dir), "inclusive"), [], min_tests=MIN_TESTS)


def sequence_frequency_by_assay_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters per (assay sequence, strict result sequence), share within the assay sequence."""
    seqs = _coded(_encounter_sequences(spark, data_dir), "strict")
    return P.sequence_frequency(seqs, ["ASSAY_seq"], min_tests=MIN_TESTS)


def sequence_frequency_by_assay_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters per (assay sequence, inclusive result sequence), share within the assay sequence."""
    seqs = _coded(_encounter_sequences(spark, data_dir), "inclusive")
    return P.sequence_frequency(seqs, ["ASSAY_seq"], min_tests=MIN_TESTS)


def sequence_tables(seqs: DataFrame) -> dict[str, DataFrame]:
    """The four published tables, keyed ``<coding>/<table_name>``."""
    out = {}
    for coding in CODINGS:
        coded = _coded(seqs, coding)
        out[f"{coding}/PCR_All"] = P.sequence_frequency(coded, [], min_tests=MIN_TESTS)
        out[f"{coding}/PCR_By_ASSAY"] = P.sequence_frequency(coded, ["ASSAY_seq"], min_tests=MIN_TESTS)
    return out


def sequence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four tables in one, told apart by ``coding`` and ``table_name``.

    The per-encounter sequences (one row per encounter) are written once and
    the four tables read that copy.
    """
    seqs = materialize(_encounter_sequences(spark, data_dir))
    parts = []
    for name, df in sequence_tables(seqs).items():
        coding, table_name = name.split("/")
        if "ASSAY_seq" not in df.columns:
            df = df.withColumn("ASSAY_seq", F.lit(None).cast("string"))
        parts.append(df.select(
            F.lit(coding).alias("coding"), F.lit(table_name).alias("table_name"),
            "ASSAY_seq", "PCR_seq", "n", "pct",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB, over the raw tables)

_SEQ = f"""
typed AS ({Q.TYPED}),
coded AS (
  SELECT *, CASE WHEN RESULT IN ('2019-nCoV NOT DETECTED', 'NEG', 'Not Detected') THEN 0
                 WHEN RESULT IN ('2019-nCoV DETECTED', 'Presumptive Positive', 'Presumptive POSITIVE') THEN 1 END AS RESULT_inc,
    lag(RESULT_num) OVER w AS p_res, lag(ASSAY_num) OVER w AS p_as, row_number() OVER w AS rn
  FROM typed WINDOW w AS (PARTITION BY ENCNTR_ID ORDER BY DATE_COLLECTED NULLS LAST, src_order)
),
coded2 AS (
  SELECT *, lag(RESULT_inc) OVER (PARTITION BY ENCNTR_ID ORDER BY DATE_COLLECTED NULLS LAST, src_order) AS p_inc
  FROM coded
),
seqs AS (
  SELECT ENCNTR_ID,
    string_agg(CASE WHEN rn = 1 OR RESULT_num IS NULL OR p_res IS NULL OR RESULT_num <> p_res
                    THEN coalesce(CAST(RESULT_num AS VARCHAR), 'NA') END, '' ORDER BY DATE_COLLECTED NULLS LAST, src_order) AS PCR_seq,
    string_agg(CASE WHEN rn = 1 OR RESULT_inc IS NULL OR p_inc IS NULL OR RESULT_inc <> p_inc
                    THEN coalesce(CAST(RESULT_inc AS VARCHAR), 'NA') END, '' ORDER BY DATE_COLLECTED NULLS LAST, src_order) AS PCR_seq_inc,
    string_agg(CASE WHEN rn = 1 OR ASSAY_num IS NULL OR p_as IS NULL OR ASSAY_num <> p_as
                    THEN coalesce(CAST(ASSAY_num AS VARCHAR), 'NA') END, '' ORDER BY DATE_COLLECTED NULLS LAST, src_order) AS ASSAY_seq,
    CAST(count(*) AS BIGINT) AS n_tests
  FROM coded2 GROUP BY ENCNTR_ID
)"""


def _freq_sql(seq_col: str, by_assay: bool) -> str:
    keys = "ASSAY_seq, " if by_assay else ""
    part = "PARTITION BY ASSAY_seq" if by_assay else ""
    return f"""
WITH {_SEQ},
counted AS (
  SELECT {keys}{seq_col} AS PCR_seq, CAST(count(*) AS BIGINT) AS n FROM seqs WHERE n_tests >= 3 GROUP BY ALL
),
totals AS (SELECT *, CAST(sum(n) OVER ({part}) AS BIGINT) AS total FROM counted)
SELECT {keys}PCR_seq, n, {Q.half_even_percent('n', 'total')} AS pct FROM totals
"""


ENCOUNTER_RESULT_SIGNATURE_SQL = f"WITH {_SEQ} SELECT ENCNTR_ID, PCR_seq, ASSAY_seq, n_tests FROM seqs"
SEQUENCE_FREQUENCY_STRICT_SQL = _freq_sql("PCR_seq", False)
SEQUENCE_FREQUENCY_INCLUSIVE_SQL = _freq_sql("PCR_seq_inc", False)
SEQUENCE_FREQUENCY_BY_ASSAY_STRICT_SQL = _freq_sql("PCR_seq", True)
SEQUENCE_FREQUENCY_BY_ASSAY_INCLUSIVE_SQL = _freq_sql("PCR_seq_inc", True)
