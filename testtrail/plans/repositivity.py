"""Re-positivity jobs: from raw test records to labelled histories and the adult cohort.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds the
Parquet tables ``lab_tests``, ``risk_factors`` and ``vaccinations``, and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from testtrail import config
from testtrail.functions import recode
from testtrail.operators import cleaning, history as H
from testtrail.operators import entity as E
from testtrail.plans import sql_fragments as Q
from testtrail.session import case_sensitive
from testtrail.sources import tables


# ---------------------------------------------------------------- typed tests

def typed_lab_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per source line: parsed UTC times, result and assay codes, file part."""
    return tables.typed_lab_tests(spark, data_dir).select(*tables.TYPED_COLUMNS)


def part_file_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows from part files only (``..._<digit>.csv``), as the cohort jobs read them."""
    typed = tables.type_lab_tests(tables.read_lab_tests(spark, data_dir))
    return tables.distinct_source_lines(tables.part_files_only(typed)).select(
        "src_order", "file_name", "part", "PERSON_ID", "ENCNTR_ID", "DATE_COLLECTED",
        "RESULT", "ASSAY", "RESULT_num", "ASSAY_num",
    )


def result_recode_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inclusive result code (presumptive positives count) beside the strict one."""
    raw = tables.read_lab_tests(spark, data_dir)
    result = recode.clean_text("RESULT")
    return tables.distinct_source_lines(raw.select(
        "src_order",
        result.alias("RESULT"),
        recode.recode_result_inclusive(result).alias("RESULT_num_inclusive"),
        recode.recode_result_strict(result).alias("RESULT_num_strict"),
    ))


def _valid(spark: SparkSession, data_dir: str, part_files: bool = False) -> DataFrame:
    typed = tables.type_lab_tests(tables.read_lab_tests(spark, data_dir))
    if part_files:
        typed = tables.part_files_only(typed)
    return cleaning.valid_tests(typed)


def valid_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tests that count: main PCR assay, coded result, parsed collection time (all files)."""
    return tables.distinct_source_lines(_valid(spark, data_dir)).select(
        "src_order", "PERSON_ID", "ENCNTR_ID", "DATE_COLLECTED", "RESULT_num", "ASSAY_num", "part",
    )


def rejected_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of test records the validity rule drops, with the first reason each fails."""
    raw_typed = tables.type_lab_tests(tables.read_lab_tests(spark, data_dir), keep_raw_time=True)
    return tables.distinct_source_lines(cleaning.rejected_tests(raw_typed)).select(
        "src_order", "PERSON_ID", "reason", "RESULT", "ASSAY", "DATE_COLLECTED_raw",
    )


# ---------------------------------------------------------------- histories

def person_histories(spark: SparkSession, data_dir: str, key: str = "PERSON_ID", part_files: bool = False) -> DataFrame:
    """Labelled, de-duplicated valid history rows per ``key`` (internal columns kept)."""
    return H.histories(_valid(spark, data_dir, part_files), key=key)


def first_positives(
    spark: SparkSession, data_dir: str, key: str = "PERSON_ID", part_files: bool = False, more: tuple[str, ...] = (),
) -> DataFrame:
    """One row per ever-positive ``key``: the first positive test, with ``more`` of its columns, and the labels of the whole history."""
    tests = _valid(spark, data_dir, part_files).select(key, "src_order", "DATE_COLLECTED", "RESULT_num", *more)
    return H.first_positives(tests, key=key)


def dedup_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """First valid test, by ``src_order``, per person and collection time."""
    return H.first_per_time(_valid(spark, data_dir)).select(
        "src_order", "PERSON_ID", "ENCNTR_ID", "DATE_COLLECTED", "RESULT_num",
    )


def running_positive_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positives so far at each de-duplicated valid test, this one included."""
    return person_histories(spark, data_dir).select("src_order", "PERSON_ID", "DATE_COLLECTED", "RESULT_num", "flag")


def anchored_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated valid histories cut to start at each person's first positive."""
    hist = person_histories(spark, data_dir)
    return H.anchored(hist).select(
        "src_order", "PERSON_ID", "ENCNTR_ID", "DATE_COLLECTED", "RESULT_num", F.col("flag").cast("long"),
    )


def person_result_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapsed result sequence from the first positive on, with the anchored test count."""
    return first_positives(spark, data_dir).select("PERSON_ID", "flag_seq", F.col("n_anchored").alias("n_tests"))


def classify_liberal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abnormal if any negative of the anchored history is later followed by a positive."""
    return first_positives(spark, data_dir).select("PERSON_ID", "flag_seq", "patterns")


def classify_conservative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abnormal only if at least two consecutive negatives are followed by a positive."""
    return first_positives(spark, data_dir).select("PERSON_ID", "flag_seq", "patterns2")


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each anchored test's change from the previous one: -1, 1 or 0."""
    hist = person_histories(spark, data_dir)
    return H.anchored(hist).select(
        "src_order", "PERSON_ID", "DATE_COLLECTED", "RESULT_num", H.transitions(hist).alias("step"),
    )


def run_length_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of equal results in each anchored history, with lengths and times."""
    hist = person_histories(spark, data_dir)
    return H.runs(hist).select(
        E.key_column("PERSON_ID"),
        F.col("run_no").cast("int"), F.col("value").cast("int"), F.col("length").cast("long"),
        "first_time", "last_time",
    )


def negative_spell_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each closed negative spell's first negative to the positive ending it."""
    hist = person_histories(spark, data_dir)
    return H.spells(hist).select("PERSON_ID", "spell_no", "spell_start", "spell_end", "gap_days")


def gap_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest and shortest negative-spell gap per person; null without a closed spell."""
    return first_positives(spark, data_dir).select("PERSON_ID", "flag_seq", "diff_max", "diff_min")


# ---------------------------------------------------------------- main cohort job

LONG_COLUMNS = [
    "src_order", "PERSON_ID", "ENCNTR_ID", "part", "DATE_COLLECTED", "RESULT_num", "ASSAY_num",
    "flag", "flag_seq", "patterns1", "patterns2",
]


def long_table_from(anchored: DataFrame, min_tests: int = config.MIN_ANCHORED_TESTS) -> DataFrame:
    """Anchored rows of entities with at least ``min_tests`` anchored tests, labels on every row."""
    return (
        anchored.filter(F.col("n_anchored") >= min_tests)
        .withColumnRenamed("patterns", "patterns1")
        .withColumn("flag", F.col("flag").cast("long"))
    )


def repositive_long_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept test of people with three or more tests from their first positive on."""
    hist = person_histories(spark, data_dir, part_files=True)
    return long_table_from(H.anchored(hist)).select(*LONG_COLUMNS)


def index_from_long(long: DataFrame) -> DataFrame:
    """Each person's first row of the long table: the first positive, ``flag`` 1."""
    return long.filter((F.col("flag") == 1) & (F.col("RESULT_num") == 1))


def repositive_index_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept person's first positive test with both classifications."""
    first = first_positives(spark, data_dir, part_files=True, more=("ENCNTR_ID", "part", "ASSAY_num"))
    return long_table_from(first).select(*LONG_COLUMNS)


def risk_factors_first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's first registry record (smallest ``src_order``), later records ignored."""
    rf = tables.read_risk_factors(spark, data_dir)
    return cleaning.first_row_per_entity(rf, "PERS_ID").select(
        "PERS_ID", "src_order", "AGE", "GENDER", "BMI", "HEIGHT", "WEIGHT",
        "DM", "CAD", "HTN", "CKD", "ISCHEMIC", "ESRD",
    )


def _adults(spark: SparkSession, data_dir: str) -> DataFrame:
    rf = tables.read_risk_factors(spark, data_dir)
    return cleaning.adults(cleaning.first_row_per_entity(rf, "PERS_ID"))


def adult_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adults by their first registry record, with the age text split into number and unit."""
    return _adults(case_sensitive(spark), data_dir).select(
        "PERS_ID", "src_order", "AGE", F.col("age_num").alias("age"), "age_mea", "GENDER", "BMI",
    )


def adults_without_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit: adults of the registry with no test record at all (any file, any validity)."""
    lab = tables.read_lab_tests(spark, data_dir).select("PERSON_ID")
    return cleaning.missing_keys(_adults(spark, data_dir), "PERS_ID", lab, "PERSON_ID")


COHORT_RISK_COLUMNS = [
    "AGE", "age_num", "age_mea", "GENDER", "BMI", "HEIGHT", "WEIGHT",
    "DM", "CAD", "HTN", "CKD", "ISCHEMIC", "ESRD",
]


def cohort_from(index: DataFrame, adults: DataFrame) -> DataFrame:
    """Index rows joined one to one with adult risk factors; null id matches null id.

    The parsed age stays ``age_num`` here (see :func:`cohort_columns`).
    """
    joined = index.join(adults, index["PERSON_ID"].eqNullSafe(adults["PERS_ID"]), "inner")
    return joined.select(*[index[c] for c in LONG_COLUMNS], *[adults[c] for c in COHORT_RISK_COLUMNS])


def cohort_columns(cohort: DataFrame) -> DataFrame:
    """The published cohort columns, with the parsed age named ``age``."""
    return cohort.select(
        *LONG_COLUMNS, *[F.col(c).alias("age") if c == "age_num" else F.col(c) for c in COHORT_RISK_COLUMNS],
    )


def cohort_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort with the parsed age as ``age_num``, for jobs that derive more columns."""
    index = repositive_index_table(spark, data_dir)
    return cohort_from(index, _adults(spark, data_dir))


def repositive_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: the adult cohort of ever-positive people with both labels and their risk factors."""
    return cohort_columns(cohort_table(case_sensitive(spark), data_dir))


def cohort_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part-file test rows of cohort people, valid or not (null id only if the cohort has one)."""
    typed = tables.part_files_only(tables.type_lab_tests(tables.read_lab_tests(spark, data_dir)))
    ids = cohort_table(spark, data_dir).select(F.col("PERSON_ID").alias("_id"))
    kept = typed.join(ids, typed["PERSON_ID"].eqNullSafe(ids["_id"]), "left_semi")
    return tables.distinct_source_lines(kept).select(
        "src_order", "PERSON_ID", "DATE_COLLECTED", "RESULT_num", "ASSAY_num",
    )


# ---------------------------------------------------------------- gap jobs (abnormal index tables)

def gaps_index_table(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    """The first positive test of abnormal entities with their labels and gap extremes."""
    other = "ENCNTR_ID" if key == "PERSON_ID" else "PERSON_ID"
    return first_positives(spark, data_dir, key=key, more=(other, "ASSAY_num")).filter(F.col("patterns") == "Abnormal")


def gaps_long_table(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    """Every anchored row of abnormal entities with their labels and gap extremes."""
    return H.anchored(person_histories(spark, data_dir, key=key)).filter(F.col("patterns") == "Abnormal")


GAP_COLUMNS = [
    "src_order", "DATE_COLLECTED", "RESULT_num", "ASSAY_num",
    "flag", "flag_seq", "patterns", "diff_max", "diff_min",
]


def repositive_gaps_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abnormal encounters: first anchored row with signature, label and spell-gap extremes."""
    return gaps_index_table(spark, data_dir, "ENCNTR_ID").select(
        "ENCNTR_ID", "PERSON_ID", *GAP_COLUMNS,
    ).withColumn("flag", F.col("flag").cast("long"))


def repositive_gaps_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abnormal people: first anchored row with signature, label and spell-gap extremes."""
    return gaps_index_table(spark, data_dir, "PERSON_ID").select(
        "PERSON_ID", "ENCNTR_ID", *GAP_COLUMNS,
    ).withColumn("flag", F.col("flag").cast("long"))


def repositive_gaps_long_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abnormal encounters: every anchored test with signature, label and spell-gap extremes."""
    return gaps_long_table(spark, data_dir, "ENCNTR_ID").select(
        "ENCNTR_ID", "PERSON_ID", *GAP_COLUMNS,
    ).withColumn("flag", F.col("flag").cast("long"))


def repositive_gaps_long_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abnormal people: every anchored test with signature, label and spell-gap extremes."""
    return gaps_long_table(spark, data_dir, "PERSON_ID").select(
        "PERSON_ID", "ENCNTR_ID", *GAP_COLUMNS,
    ).withColumn("flag", F.col("flag").cast("long"))


# ---------------------------------------------------------------- reference SQL (DuckDB, over the raw tables)

TYPED_LAB_TESTS_SQL = f"""
WITH typed AS ({Q.TYPED})
SELECT src_order, file_name, part, PERSON_ID, ENCNTR_ID, DATE_COLLECTED, RESULT_PERFORMED_DT,
       RESULT_VERIFY_DATE, RESULT, ASSAY, RESULT_num, ASSAY_num FROM typed
"""

PART_FILE_TESTS_SQL = f"""
WITH typed AS ({Q.TYPED})
SELECT src_order, file_name, part, PERSON_ID, ENCNTR_ID, DATE_COLLECTED, RESULT, ASSAY, RESULT_num, ASSAY_num
FROM typed WHERE {Q.PART_FILE}
"""

RESULT_RECODE_INCLUSIVE_SQL = f"""
WITH typed AS ({Q.TYPED})
SELECT src_order, RESULT,
  CASE WHEN RESULT IN ('2019-nCoV NOT DETECTED', 'NEG', 'Not Detected') THEN 0
       WHEN RESULT IN ('2019-nCoV DETECTED', 'Presumptive Positive', 'Presumptive POSITIVE') THEN 1 END
    AS RESULT_num_inclusive,
  RESULT_num AS RESULT_num_strict
FROM typed
"""

VALID_TESTS_SQL = f"""
WITH typed AS ({Q.TYPED})
SELECT src_order, PERSON_ID, ENCNTR_ID, DATE_COLLECTED, RESULT_num, ASSAY_num, part
FROM typed WHERE {Q.VALID_WHERE}
"""

REJECTED_TESTS_SQL = f"""
WITH typed AS ({Q.TYPED})
SELECT src_order, PERSON_ID,
  CASE WHEN ASSAY_num IS DISTINCT FROM 1 THEN 'assay' WHEN RESULT_num IS NULL THEN 'result' ELSE 'time' END AS reason,
  RESULT, ASSAY, DATE_COLLECTED_raw
FROM typed WHERE NOT coalesce({Q.VALID_WHERE}, false)
"""

DEDUP_BY_TIMESTAMP_SQL = f"""
WITH {Q.histories()}
SELECT src_order, PERSON_ID, ENCNTR_ID, DATE_COLLECTED, RESULT_num FROM dedup
"""

RUNNING_POSITIVE_COUNT_SQL = f"""
WITH {Q.histories()}
SELECT src_order, PERSON_ID, DATE_COLLECTED, RESULT_num, CAST(flag AS BIGINT) AS flag FROM flagged
"""

ANCHORED_HISTORIES_SQL = f"""
WITH {Q.histories()}
SELECT src_order, PERSON_ID, ENCNTR_ID, DATE_COLLECTED, RESULT_num, CAST(flag AS BIGINT) AS flag FROM anchored
"""

PERSON_RESULT_SIGNATURE_SQL = f"""
WITH {Q.histories()}
SELECT PERSON_ID, flag_seq, n_tests FROM labels
"""

CLASSIFY_LIBERAL_SQL = f"""
WITH {Q.histories()}
SELECT PERSON_ID, flag_seq, patterns FROM classes
"""

CLASSIFY_CONSERVATIVE_SQL = f"""
WITH {Q.histories()}
SELECT PERSON_ID, flag_seq, patterns2 FROM classes
"""

STATE_TRANSITIONS_SQL = f"""
WITH {Q.histories()}
SELECT src_order, PERSON_ID, DATE_COLLECTED, RESULT_num, CAST(step AS INTEGER) AS step FROM steps
"""

RUN_LENGTH_ENCODING_SQL = f"""
WITH {Q.histories()},
numbered AS (
  SELECT *, sum(CASE WHEN prev_result IS DISTINCT FROM RESULT_num THEN 1 ELSE 0 END)
              OVER (PARTITION BY PERSON_ID ORDER BY DATE_COLLECTED, src_order ROWS UNBOUNDED PRECEDING) AS run_no
  FROM anchored
)
SELECT PERSON_ID, CAST(run_no AS INTEGER) AS run_no, CAST(min(RESULT_num) AS INTEGER) AS value,
       CAST(count(*) AS BIGINT) AS length, min(DATE_COLLECTED) AS first_time, max(DATE_COLLECTED) AS last_time
FROM numbered GROUP BY PERSON_ID, run_no
"""

NEGATIVE_SPELL_GAPS_SQL = f"""
WITH {Q.histories()}
SELECT PERSON_ID, spell_no, spell_start, spell_end, gap_days FROM spells
"""

GAP_EXTREMES_SQL = f"""
WITH {Q.histories()}
SELECT l.PERSON_ID, l.flag_seq, max(s.gap_days) AS diff_max, min(s.gap_days) AS diff_min
FROM labels l LEFT JOIN spells s ON l.PERSON_ID IS NOT DISTINCT FROM s.PERSON_ID
GROUP BY l.PERSON_ID, l.flag_seq
"""


def _gap_job_sql(key: str, other: str, index: bool = True) -> str:
    """Abnormal entities' anchored rows with gap extremes: the first positive only, or all (the long table)."""
    first = "a.flag = 1 AND a.RESULT_num = 1 AND " if index else ""
    return f"""
WITH {Q.histories(key)}
SELECT a.{key}, a.{other}, a.src_order, a.DATE_COLLECTED, a.RESULT_num, a.ASSAY_num, CAST(a.flag AS BIGINT) AS flag,
       c.flag_seq, c.patterns, g.diff_max, g.diff_min
FROM anchored a
JOIN classes c ON a.{key} IS NOT DISTINCT FROM c.{key}
LEFT JOIN (SELECT {key}, max(gap_days) AS diff_max, min(gap_days) AS diff_min FROM spells GROUP BY {key}) g
  ON a.{key} IS NOT DISTINCT FROM g.{key}
WHERE {first}c.patterns = 'Abnormal'
"""


REPOSITIVE_GAPS_ENCOUNTER_SQL = _gap_job_sql("ENCNTR_ID", "PERSON_ID")
REPOSITIVE_GAPS_PERSON_SQL = _gap_job_sql("PERSON_ID", "ENCNTR_ID")
REPOSITIVE_GAPS_LONG_ENCOUNTER_SQL = _gap_job_sql("ENCNTR_ID", "PERSON_ID", index=False)
REPOSITIVE_GAPS_LONG_PERSON_SQL = _gap_job_sql("PERSON_ID", "ENCNTR_ID", index=False)

_LONG = f"""
{Q.histories(part_files=True)},
long AS (
  SELECT a.src_order, a.PERSON_ID, a.ENCNTR_ID, a.part, a.DATE_COLLECTED, a.RESULT_num, a.ASSAY_num,
         CAST(a.flag AS BIGINT) AS flag, c.flag_seq, c.patterns AS patterns1, c.patterns2
  FROM anchored a JOIN classes c ON a.PERSON_ID IS NOT DISTINCT FROM c.PERSON_ID
  WHERE c.n_tests >= 3
),
idx AS (SELECT * FROM long WHERE flag = 1 AND RESULT_num = 1),
{Q.ADULTS},
cohort AS (
  SELECT i.*, a.AGE, a.age_num, a.age_mea, a.GENDER, a.BMI, a.HEIGHT, a.WEIGHT,
         a.DM, a.CAD, a.HTN, a.CKD, a.ISCHEMIC, a.ESRD
  FROM idx i JOIN adults a ON i.PERSON_ID IS NOT DISTINCT FROM a.PERS_ID
)"""

REPOSITIVE_LONG_TABLE_SQL = f"WITH {_LONG} SELECT * FROM long"
REPOSITIVE_INDEX_TABLE_SQL = f"WITH {_LONG} SELECT * FROM idx"
REPOSITIVE_COHORT_SQL = f"""WITH {_LONG}
SELECT src_order, PERSON_ID, ENCNTR_ID, part, DATE_COLLECTED, RESULT_num, ASSAY_num, flag, flag_seq,
       patterns1, patterns2, AGE, age_num AS age, age_mea, GENDER, BMI, HEIGHT, WEIGHT,
       DM, CAD, HTN, CKD, ISCHEMIC, ESRD
FROM cohort"""

COHORT_TESTS_SQL = f"""
WITH {_LONG}
SELECT src_order, PERSON_ID, DATE_COLLECTED, RESULT_num, ASSAY_num FROM typed t
WHERE {Q.PART_FILE} AND EXISTS (SELECT 1 FROM cohort c WHERE c.PERSON_ID IS NOT DISTINCT FROM t.PERSON_ID)
"""

RISK_FACTORS_FIRST_ROW_SQL = f"""
WITH {Q.ADULTS}
SELECT PERS_ID, src_order, AGE, GENDER, BMI, HEIGHT, WEIGHT, DM, CAD, HTN, CKD, ISCHEMIC, ESRD FROM first_rf
"""

ADULT_RISK_FACTORS_SQL = f"""
WITH {Q.ADULTS}
SELECT PERS_ID, src_order, AGE, age_num AS age, age_mea, GENDER, BMI FROM adults
"""

ADULTS_WITHOUT_TESTS_SQL = f"""
WITH {Q.ADULTS}
SELECT PERS_ID FROM adults EXCEPT SELECT PERSON_ID FROM lab_tests
"""
