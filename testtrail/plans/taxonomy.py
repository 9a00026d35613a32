"""Pattern job: the shapes of the cohort's anchored result histories.

The cohort's part-file tests are selected first (a semi join on the cohort
ids), then cleaned, de-duplicated and anchored exactly as for the long table.
Each history is described by its runs and the people are counted per pattern;
the published summary writes each count as ``N (P%)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from testtrail import config
from testtrail.operators import cleaning
from testtrail.operators import entity as E
from testtrail.operators import history as H
from testtrail.operators import patterns as P
from testtrail.plans import repositivity as R
from testtrail.plans import sql_fragments as Q
from testtrail.session import materialize
from testtrail.sources import tables


def cohort_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled histories of cohort people, from their part-file tests only."""
    typed = tables.part_files_only(tables.type_lab_tests(tables.read_lab_tests(spark, data_dir)))
    ids = materialize(R.cohort_table(spark, data_dir).select(F.col("PERSON_ID").alias("_id")))
    restricted = typed.join(ids, typed["PERSON_ID"].eqNullSafe(ids["_id"]), "left_semi")
    return H.histories(cleaning.valid_tests(restricted))


def patterns_from_histories(hist: DataFrame, min_tests: int = config.MIN_ANCHORED_TESTS) -> DataFrame:
    kept = hist.filter(F.col("n_anchored") >= min_tests)
    pats = P.run_patterns(H.runs(kept), E.ENTITY)
    return pats.select(E.key_column("PERSON_ID"), "M1", "M2", "M3", "M4")


def person_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort person's history shape: M1 first;last result, M2 run shape, M3/M4 notation."""
    return patterns_from_histories(cohort_histories(spark, data_dir))


def pattern_detail_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort people per detailed pattern (M1, M2, M3), with its abbreviated form M4."""
    return P.detail_counts(person_patterns(spark, data_dir))


def pattern_hierarchy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort people per abbreviated pattern with first-last and run-shape subtotals."""
    return P.hierarchy_counts(person_patterns(spark, data_dir))


def summary_table(pats: DataFrame, total: int | None = None) -> DataFrame:
    """Hierarchy counts written ``N (P%)``; ``total`` defaults to the number of people."""
    counts = P.hierarchy_counts(pats)
    if total is not None:
        return P.format_hierarchy(counts, F.lit(total))
    # The small table of counts adds up to the number of people.
    everyone = F.sum("n_M4").over(Window.partitionBy())
    return P.format_hierarchy(counts.withColumn("_total", everyone), F.col("_total"))


def pattern_taxonomy(spark: SparkSession, data_dir: str, total: int | None = None) -> DataFrame:
    """Published pattern summary: counts and shares per abbreviated pattern."""
    return summary_table(person_patterns(spark, data_dir), total)


def pattern_tables(spark: SparkSession, data_dir: str, total: int | None = None) -> dict[str, DataFrame]:
    """The two published tables: ``Summary`` and ``All`` (detail counts)."""
    pats = materialize(person_patterns(spark, data_dir))
    return {"Summary": summary_table(pats, total), "All": P.detail_counts(pats)}




# ---------------------------------------------------------------- reference SQL (DuckDB, over the raw tables)

_PATTERNS = f"""
{R._LONG},
runs AS (
  SELECT PERSON_ID, run_no, min(RESULT_num) AS v, count(*) AS len FROM (
    SELECT *, sum(CASE WHEN p IS DISTINCT FROM RESULT_num THEN 1 ELSE 0 END)
                OVER (PARTITION BY PERSON_ID ORDER BY DATE_COLLECTED, src_order ROWS UNBOUNDED PRECEDING) AS run_no
    FROM (
      SELECT l.*, lag(RESULT_num) OVER (PARTITION BY PERSON_ID ORDER BY DATE_COLLECTED, src_order) AS p
      FROM long l WHERE EXISTS (SELECT 1 FROM cohort c WHERE c.PERSON_ID IS NOT DISTINCT FROM l.PERSON_ID)
    )
  ) GROUP BY PERSON_ID, run_no
),
tokens AS (SELECT *, '{{' || v || ':' || CASE WHEN len = 1 THEN '1' ELSE '≥2' END || '}}' AS tok FROM runs),
shape AS (
  SELECT PERSON_ID, count(*) AS nr, arg_min(v, run_no) AS fv, arg_max(v, run_no) AS lv,
         arg_min(tok, run_no) AS ft, arg_max(tok, run_no) AS lt, string_agg(tok, ' ' ORDER BY run_no) AS M3
  FROM tokens GROUP BY PERSON_ID
),
pats AS (
  SELECT PERSON_ID,
    CASE WHEN fv = 1 THEN '1;' || lv ELSE 'Not Defined' END AS M1,
    CASE WHEN fv <> 1 THEN 'Not Defined' WHEN nr = 1 THEN '1,1' WHEN nr = 2 THEN '1,0' ELSE '1,x,' || lv END AS M2,
    M3,
    CASE WHEN nr >= 3 AND fv = 1 THEN ft || ' x ' || lt ELSE M3 END AS M4
  FROM shape
),
hier AS (
  SELECT M1, M2, M4, CAST(count(*) AS BIGINT) AS n_M4 FROM pats GROUP BY M1, M2, M4
),
hier2 AS (
  SELECT M1, M2, M4, CAST(sum(n_M4) OVER (PARTITION BY M1) AS BIGINT) AS n_M1,
         CAST(sum(n_M4) OVER (PARTITION BY M2) AS BIGINT) AS n_M2, n_M4 FROM hier
)"""

PERSON_PATTERNS_SQL = f"WITH {_PATTERNS} SELECT PERSON_ID, M1, M2, M3, M4 FROM pats"
PATTERN_DETAIL_COUNTS_SQL = f"""WITH {_PATTERNS}
SELECT M1, M2, min(M4) AS M4, M3, CAST(count(*) AS BIGINT) AS n_M3 FROM pats GROUP BY M1, M2, M3"""
PATTERN_HIERARCHY_COUNTS_SQL = f"WITH {_PATTERNS} SELECT M1, M2, M4, n_M1, n_M2, n_M4 FROM hier2"


def _count_pct(c: str) -> str:
    return (
        f"format('{{:,}}', {c}) || ' (' || "
        + Q.half_even_percent(c, "(SELECT count(*) FROM pats)", 0).replace("|| '%'", "")
        + " || '%)'"
    )


PATTERN_TAXONOMY_SQL = f"""WITH {_PATTERNS}
SELECT M1, M2, M4, {_count_pct('n_M1')} AS n_M1, {_count_pct('n_M2')} AS n_M2, {_count_pct('n_M4')} AS n_M4 FROM hier2"""
