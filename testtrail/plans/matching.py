"""Matching job: from raw tests and entry dates to matched treated-control pairs.

Entry dates come from the dose registry (first dose). Without a registry, stand-in
entry dates are drawn: a reproducible half of the tested people, each entering
on the median day of their tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from testtrail.operators import cleaning
from testtrail.operators import matching as M
from testtrail.plans import sql_fragments as Q
from testtrail.session import materialize
from testtrail.sources import tables

COVARIATES = ["RESULT_num"]
DEFAULT_SEED = 2020


def _checkpoint(df: DataFrame) -> DataFrame:
    """Materialise into the session's shared checkpoint folder and cut the lineage."""
    return materialize(df)


def vaccination_entry_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vaccinated person's entry date: the earliest recorded first dose."""
    return M.first_dose_dates(tables.read_vaccinations(spark, data_dir))


def treatment_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tested people flagged treated (1) when they have an entry date, else control (0)."""
    lab = tables.read_lab_tests(spark, data_dir)
    return M.treatment_arms(lab, vaccination_entry_dates(spark, data_dir))


def cohort_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Distinct tested people split in two: exactly half (rounded down) treated, fixed by the seed."""
    return M.split_half(tables.read_lab_tests(spark, data_dir), "PERSON_ID", seed)


def median_collection_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of each person's median collection time over all raw records; null if any time is missing."""
    typed = tables.type_lab_tests(tables.read_lab_tests(spark, data_dir))
    return M.median_collection_day(typed)


def approx_median_collection_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median collection day per person from mergeable sketches, with the exact count."""
    typed = tables.typed_lab_tests(spark, data_dir)
    return M.approx_median_collection_day(typed)


def _mock_arm(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    """The seeded treated half with the median day of their tests, null where a time is missing.

    People without a date stay treated; the panel then drops their rows.
    """
    split = cohort_split(spark, data_dir, seed).filter((F.col("treat") == 1) & F.col("PERSON_ID").isNotNull())
    med = median_collection_date(spark, data_dir)
    return split.join(med, "PERSON_ID", "left").select("PERSON_ID", F.col("median_date").alias("dose1_date"))


def mock_entry_dates(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Stand-in entry dates: the seeded treated half, each at the median day of their tests."""
    return _mock_arm(spark, data_dir, seed).filter(F.col("dose1_date").isNotNull())


def _daily_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = tables.type_lab_tests(tables.read_lab_tests(spark, data_dir))
    # Only the columns the panel uses ride through the per-day aggregate.
    valid = cleaning.valid_tests(typed).select("src_order", "PERSON_ID", "DATE_COLLECTED", "RESULT_num")
    return cleaning.dedup_by_day(valid).select(
        "src_order", "PERSON_ID", "DATE_COLLECTED", "collected_day", "RESULT_num",
    )


def dedup_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest valid test per person and UTC day (collections from 2020 on)."""
    return _daily_tests(spark, data_dir)


def _panel_rows(spark: SparkSession, data_dir: str, entry: DataFrame | None = None) -> DataFrame:
    if entry is None:
        entry = vaccination_entry_dates(spark, data_dir)
    # The daily table feeds the study origin and every part of the risk set; it is
    # computed from the raw tests once and written to the shared checkpoint folder.
    return M.panel_rows(_checkpoint(_daily_tests(spark, data_dir)), entry)


def study_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study's day zero: earliest first-dose day among treated people with tests."""
    return M.study_origin(_panel_rows(spark, data_dir))


PANEL_COLUMNS = ["src_order", "PERSON_ID", "collected_day", "RESULT_num", "treat", "dose1_date", "time0", "entry_time"]


def person_day_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's daily test with arm, study period and entry period."""
    return M.keep_panel_rows(_panel_rows(spark, data_dir)).select(*PANEL_COLUMNS)


def panel_period_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit: panel rows whose (person, period) repeats, before the final filter."""
    return M.duplicate_periods(_panel_rows(spark, data_dir)).select(*PANEL_COLUMNS)


def rolling_risk_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treated rows the day before entry and control rows in the same periods."""
    panel = M.keep_panel_rows(_panel_rows(spark, data_dir))
    return M.risk_set(panel).select("src_order", "PERSON_ID", "RESULT_num", "treat", "time0", "entry_time")


def _scored(spark: SparkSession, data_dir: str, entry: DataFrame | None = None) -> DataFrame:
    panel = M.keep_panel_rows(_panel_rows(spark, data_dir, entry))
    # The model fit passes over the risk set once per iteration: it is written once
    # to the shared checkpoint folder instead of being recomputed from the raw tests.
    risk = _checkpoint(M.risk_set(panel))
    return M.propensity_scores(risk, COVARIATES)


def propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logit of the fitted treatment probability for each risk-set row."""
    return _scored(spark, data_dir).select("src_order", "PERSON_ID", "treat", "time0", "RESULT_num", "score")


def rolling_match(spark: SparkSession, data_dir: str, entry: DataFrame | None = None) -> DataFrame:
    """At most one control per treated person, same period, within the caliper, no control reused."""
    scored = _checkpoint(_scored(spark, data_dir, entry))
    pairs = M.rolling_match(scored, M.caliper(scored), _checkpoint)
    return pairs.select("time0", "treat_id", "control_id", "difference")


def rolling_match_sets(spark: SparkSession, data_dir: str, num_matches: int = 3) -> DataFrame:
    """Up to ``num_matches`` controls per treated person, once with and once without using controls again.

    ``weight`` shares a treated person's weight of one among the controls of that matching.
    """
    scored = _checkpoint(_scored(spark, data_dir))
    cal = _checkpoint(M.caliper(scored))
    again = M.match_with_replacement(scored, cal, num_matches).withColumn("replacement", F.lit(True))
    once = M.rolling_match(scored, cal, _checkpoint, num_matches=num_matches).withColumn("replacement", F.lit(False))
    shared = F.count(F.lit(1)).over(Window.partitionBy("replacement", "treat_id"))
    return again.unionByName(once).select("replacement", "time0", "treat_id", "control_id", "difference", (1 / shared).alias("weight"))


def matched_pairs_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matched pairs with the test each side was matched on, for checking balance by hand."""
    scored = _checkpoint(_scored(spark, data_dir))
    pairs = M.rolling_match(scored, M.caliper(scored), _checkpoint).select("time0", "treat_id", "control_id")
    test = ["src_order", F.col("DATE_COLLECTED").alias("time"), F.col("RESULT_num").alias("result")]
    t = scored.filter("treat = 1").select("time0", F.col("PERSON_ID").alias("treat_id"), "dose1_date", F.struct(*test).alias("t"))
    c = scored.filter("treat = 0").select(F.col("time0").alias("_time0"), F.col("PERSON_ID").alias("_id"), F.struct(*test).alias("c"))
    same = (F.col("time0") == F.col("_time0")) & F.col("control_id").eqNullSafe(F.col("_id"))
    return pairs.join(t, ["time0", "treat_id"]).join(c, same).select(
        "time0", "treat_id", "control_id", "dose1_date",
        *[F.col(f"{side[0]}.{name}").alias(f"{side}_{name}") for side in ("treat", "control") for name in ("src_order", "time", "result")],
    )


def match_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched and unmatched counts and covariate balance per arm, before and after matching."""
    scored = _checkpoint(_scored(spark, data_dir))
    pairs = M.rolling_match(scored, M.caliper(scored), _checkpoint)
    return M.balance(scored, pairs, COVARIATES + ["score"])


def matched_cohort(spark: SparkSession, data_dir: str, entry: DataFrame | None = None) -> DataFrame:
    """Whole matching job: matched pairs with each side's period, result and score."""
    scored = _checkpoint(_scored(spark, data_dir, entry))
    pairs = M.rolling_match(scored, M.caliper(scored), _checkpoint)
    t = scored.select("time0", F.col("PERSON_ID").alias("treat_id"), F.col("RESULT_num").alias("result_t"),
                      F.col("src_order").alias("src_order_t"))
    c = scored.select("time0", F.col("PERSON_ID").alias("control_id"), F.col("RESULT_num").alias("result_c"),
                      F.col("src_order").alias("src_order_c"))
    # A control may be the person without an id.
    c = c.toDF("_time0", "_control_id", *c.columns[2:])
    same = (F.col("time0") == F.col("_time0")) & F.col("control_id").eqNullSafe(F.col("_control_id"))
    return pairs.join(t, ["time0", "treat_id"]).join(c, same).select(
        "time0", "treat_id", "control_id", "src_order_t", "src_order_c",
        "result_t", "result_c", "score_t", "score_c", "difference",
    )


def matched_cohort_mock_entry(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The matching job with stand-in entry dates instead of the dose registry."""
    # The panel reads the dates for the study origin, the periods and both arms; they take three passes over the tests.
    return matched_cohort(spark, data_dir, _checkpoint(_mock_arm(spark, data_dir, seed)))




# ---------------------------------------------------------------- reference SQL (DuckDB, over the raw tables)

VACCINATION_ENTRY_DATES_SQL = """
SELECT PERSON_ID, min(CASE WHEN DOSE_NUMBER = 1 THEN DOSE_DATE END) AS dose1_date FROM vaccinations GROUP BY PERSON_ID
"""

TREATMENT_ARMS_SQL = """
SELECT l.PERSON_ID, CAST(CASE WHEN v.PERSON_ID IS NULL THEN 0 ELSE 1 END AS INTEGER) AS treat
FROM (SELECT DISTINCT PERSON_ID FROM lab_tests) l
LEFT JOIN (SELECT DISTINCT PERSON_ID FROM vaccinations) v ON l.PERSON_ID = v.PERSON_ID
"""

MEDIAN_COLLECTION_DATE_SQL = f"""
WITH typed AS ({Q.TYPED})
SELECT PERSON_ID,
  CASE WHEN count(*) = count(DATE_COLLECTED)
       THEN CAST(make_timestamp(CAST(floor(median(epoch_us(DATE_COLLECTED))) AS BIGINT)) AS DATE) END AS median_date
FROM typed GROUP BY PERSON_ID
"""

_PANEL = f"""
typed AS ({Q.TYPED}),
daily AS (
  SELECT src_order, PERSON_ID, DATE_COLLECTED, CAST(DATE_COLLECTED AS DATE) AS collected_day, RESULT_num
  FROM typed WHERE {Q.VALID_WHERE} AND year(DATE_COLLECTED) >= 2020
  QUALIFY row_number() OVER (PARTITION BY PERSON_ID, CAST(DATE_COLLECTED AS DATE)
                             ORDER BY DATE_COLLECTED, src_order) = 1
),
entry AS (
  SELECT PERSON_ID, min(CASE WHEN DOSE_NUMBER = 1 THEN DOSE_DATE END) AS d FROM vaccinations GROUP BY PERSON_ID
),
armed AS (
  SELECT t.*, CAST(CASE WHEN e.PERSON_ID IS NULL THEN 0 ELSE 1 END AS INTEGER) AS treat,
         CASE WHEN e.d > DATE '2020-01-01' THEN e.d END AS dose1_date
  FROM daily t LEFT JOIN entry e ON t.PERSON_ID = e.PERSON_ID
),
origin AS (SELECT min(dose1_date) AS origin FROM armed WHERE treat = 1),
rows AS (
  SELECT a.*, CAST(datediff('day', o.origin, a.collected_day) + 1 AS INTEGER) AS time0,
         CAST(CASE WHEN a.treat = 1 THEN datediff('day', o.origin, a.dose1_date) + 1
                   ELSE datediff('day', o.origin, a.collected_day) + 2 END AS INTEGER) AS entry_time
  FROM armed a, origin o
),
panel AS (SELECT * FROM rows WHERE time0 > 0 AND entry_time IS NOT NULL AND entry_time > 0),
treated_day AS (SELECT * FROM panel WHERE treat = 1 AND time0 = entry_time - 1)"""

DEDUP_BY_DAY_SQL = f"WITH {_PANEL} SELECT src_order, PERSON_ID, DATE_COLLECTED, collected_day, RESULT_num FROM daily"
STUDY_ORIGIN_SQL = f"WITH {_PANEL} SELECT origin FROM origin"
PERSON_DAY_PANEL_SQL = f"""WITH {_PANEL}
SELECT src_order, PERSON_ID, collected_day, RESULT_num, treat, dose1_date, time0, entry_time FROM panel"""
ROLLING_RISK_SET_SQL = f"""WITH {_PANEL}
SELECT src_order, PERSON_ID, RESULT_num, treat, time0, entry_time FROM treated_day
UNION ALL
SELECT src_order, PERSON_ID, RESULT_num, treat, time0, entry_time FROM panel
WHERE treat = 0 AND time0 IN (SELECT time0 FROM treated_day)"""
PROPENSITY_SCORES_SQL = f"""WITH {_PANEL},
risk AS (
  SELECT src_order, PERSON_ID, RESULT_num, treat, time0 FROM treated_day
  UNION ALL
  SELECT src_order, PERSON_ID, RESULT_num, treat, time0 FROM panel WHERE treat = 0 AND time0 IN (SELECT time0 FROM treated_day)
)
SELECT src_order, PERSON_ID, treat, time0, RESULT_num,
  ln(sum(treat) OVER (PARTITION BY RESULT_num) / sum(1 - treat) OVER (PARTITION BY RESULT_num)) AS score
FROM risk"""
