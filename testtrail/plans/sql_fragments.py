"""DuckDB SQL fragments shared by the reference queries of the job modules.

Each job module keeps, next to a job, a constant ``<JOB>_SQL`` that states the
same result in SQL over the raw tables (views ``lab_tests``, ``risk_factors``,
``vaccinations``). The tests compare the jobs with them. They are written
differently from the jobs on purpose: per-person windows over whole histories,
uncollapsed result strings, string aggregation.
"""

from __future__ import annotations


def _time(c: str) -> str:
    t = f"trim({c})"
    return (
        rf"CASE WHEN regexp_full_match({t}, '\d{{1,2}}/\d{{1,2}}/\d{{4}} \d{{1,2}}:\d{{2}}(:\d{{2}})?') "
        f"THEN coalesce(try_strptime({t}, '%m/%d/%Y %H:%M:%S'), try_strptime({t}, '%m/%d/%Y %H:%M')) END"
    )


def _text(c: str) -> str:
    return f"nullif(nullif(trim({c}), ''), 'NA')"


TYPED = f"""
SELECT DISTINCT ON (src_order)
  src_order, file_name, regexp_replace(file_name, '[^0-9]', '', 'g') AS part, PERSON_ID, ENCNTR_ID,
  {_time('DATE_COLLECTED')} AS DATE_COLLECTED,
  {_time('RESULT_PERFORMED_DT')} AS RESULT_PERFORMED_DT,
  {_time('RESULT_VERIFY_DATE')} AS RESULT_VERIFY_DATE,
  {_text('RESULT')} AS RESULT, {_text('ASSAY')} AS ASSAY,
  CASE WHEN {_text('RESULT')} IN ('2019-nCoV NOT DETECTED', 'NEG', 'Not Detected') THEN 0
       WHEN {_text('RESULT')} = '2019-nCoV DETECTED' THEN 1 END AS RESULT_num,
  CASE {_text('ASSAY')} WHEN 'CoViD19 RT-PCR' THEN 1 WHEN 'CoVID-19 Rapid PCR' THEN 2
       WHEN 'MDx MERS Coronavirus RT-PCR' THEN 3 END AS ASSAY_num,
  DATE_COLLECTED AS DATE_COLLECTED_raw,
  received_at
FROM lab_tests
"""

PART_FILE = r"regexp_matches(trim(file_name), '_[0-9]\.csv$')"

VALID_WHERE = "ASSAY_num = 1 AND RESULT_num IS NOT NULL AND DATE_COLLECTED IS NOT NULL"


def histories(key: str = "PERSON_ID", part_files: bool = False) -> str:
    """CTEs ``typed``, ``valid``, ``dedup``, ``flagged``, ``anchored`` and ``labels`` for ``key``."""
    part = f" AND {PART_FILE}" if part_files else ""
    return f"""
typed AS ({TYPED}),
valid AS (SELECT * FROM typed WHERE {VALID_WHERE}{part}),
dedup AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY {key}, DATE_COLLECTED ORDER BY src_order) = 1
),
flagged AS (
  SELECT *, sum(CASE WHEN RESULT_num = 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY {key} ORDER BY DATE_COLLECTED, src_order ROWS UNBOUNDED PRECEDING) AS flag
  FROM dedup
),
anchored AS (
  SELECT *, lag(RESULT_num) OVER (PARTITION BY {key} ORDER BY DATE_COLLECTED, src_order) AS prev_result
  FROM flagged WHERE flag >= 1
),
labels AS (
  SELECT {key},
    string_agg(CASE WHEN prev_result IS DISTINCT FROM RESULT_num THEN CAST(RESULT_num AS VARCHAR) END, ''
               ORDER BY DATE_COLLECTED, src_order) AS flag_seq,
    string_agg(CAST(RESULT_num AS VARCHAR), '' ORDER BY DATE_COLLECTED, src_order) AS raw_seq,
    CAST(count(*) AS BIGINT) AS n_tests
  FROM anchored GROUP BY {key}
),
classes AS (
  SELECT *, CASE WHEN raw_seq LIKE '%01%' THEN 'Abnormal' ELSE 'Normal' END AS patterns,
            CASE WHEN raw_seq LIKE '%001%' THEN 'Abnormal' ELSE 'Normal' END AS patterns2
  FROM labels
),
steps AS (
  SELECT *, coalesce(RESULT_num - prev_result, 0) AS step,
         row_number() OVER (PARTITION BY {key}, coalesce(RESULT_num - prev_result, 0)
                            ORDER BY DATE_COLLECTED, src_order) AS k
  FROM anchored
),
spells AS (
  SELECT s.{key}, CAST(s.k AS INTEGER) AS spell_no, s.DATE_COLLECTED AS spell_start, e.DATE_COLLECTED AS spell_end,
         (epoch_us(e.DATE_COLLECTED) - epoch_us(s.DATE_COLLECTED)) / 86400000000.0 AS gap_days
  FROM steps s JOIN steps e ON s.{key} IS NOT DISTINCT FROM e.{key} AND s.k = e.k
  WHERE s.step = -1 AND e.step = 1
)"""


def half_even_percent(n: str, total: str, decimals: int = 2) -> str:
    """``100 * n / total`` rounded half to even, written with ``decimals`` places and ``%``."""
    scale = 10 ** decimals
    num = f"(CAST({n} AS HUGEINT) * {100 * scale})"
    q = f"({num} // {total})"
    r = f"({num} % {total})"
    units = f"({q} + CASE WHEN 2 * {r} > {total} OR (2 * {r} = {total} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    if decimals == 0:
        return f"CAST({units} AS VARCHAR) || '%'"
    return (
        f"CAST({units} // {scale} AS VARCHAR) || '.' || lpad(CAST({units} % {scale} AS VARCHAR), {decimals}, '0') || '%'"
    )


ADULTS = r"""
first_rf AS (
  SELECT * FROM risk_factors QUALIFY row_number() OVER (PARTITION BY PERS_ID ORDER BY src_order) = 1
),
aged AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(AGE), '(.*)\s(\S*)')
         THEN TRY_CAST(trim(regexp_extract(trim(AGE), '^(.*)\s(\S*)$', 1)) AS DOUBLE) END AS age_num,
    CASE WHEN regexp_full_match(trim(AGE), '(.*)\s(\S*)')
         THEN regexp_extract(trim(AGE), '^(.*)\s(\S*)$', 2) END AS age_mea
  FROM first_rf
),
adults AS (SELECT * FROM aged WHERE age_mea = 'Years' AND age_num >= 18)"""
