"""Report job: covariates, prevalences and group comparisons for the cohort.

The cohort is read as the report reads it (``N/A``, empty text and ``NA`` are
missing). Two comparisons are made:

* ``liberal``: every cohort person, grouped by the liberal label ``patterns1``;
* ``conservative``: the concordant cohort (people abnormal only under the
  liberal rule are left out), grouped by ``patterns2``.

Each comparison summarises age (n, mean, SD, Welch's t-test) and nine
categorical covariates (counts, column percentages, chi-square test).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from testtrail import config
from testtrail.functions import covariates as C
from testtrail.operators import stats as S
from testtrail.plans import repositivity as R
from testtrail.session import case_sensitive, materialize

COMPARISONS = ("liberal", "conservative")
GROUP_OF = {"liberal": "patterns1", "conservative": "patterns2"}


def covariates_from(cohort: DataFrame) -> DataFrame:
    """One row per cohort person with cleaned demographics, comorbidities and outcome indicators.

    Takes the cohort with ``age_num``; the cleaned BMI is ``bmi_val`` beside the
    raw ``BMI`` (Spark matches names without regard to case).
    """
    df = (
        C.null_tokens(cohort).drop("AGE")
        .withColumnsRenamed({"age_num": "age", "GENDER": "gender_raw", "ISCHEMIC": "Ischemic"})
    )
    flags = {name: C.yes_no("Ischemic" if col == "ISCHEMIC" else col) for col, name in config.COMORBIDITIES}
    df = df.withColumns({
        "age_cat": C.age_band("age"),
        "gender": C.gender_clean("gender_raw"),
        "bmi_val": C.bmi_clean("BMI", "HEIGHT", "WEIGHT"),
        **flags,
    })
    flag_cols = [F.col(n) for n in flags]
    df = df.withColumns({
        "gender_num": C.gender_code("gender"),
        "bmi_cat": C.bmi_band2("bmi_val"),
        "bmi_cat3": C.bmi_band4("bmi_val"),
        "comorbid_num": C.any_flag(flag_cols),
        "number_comorbid_num": C.flag_count(flag_cols),
        "patterns1_num": C.outcome_indicator("patterns1"),
        "patterns2_num": C.outcome_indicator("patterns2"),
    })
    return df.withColumn("number_comorbid_cat3", C.count_band("number_comorbid_num"))


def _covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covariates of the cohort, written once: every report table reads this copy."""
    return materialize(covariates_from(R.cohort_table(spark, data_dir)))


def _index_and_cohort(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The index table (written once) and the cohort joined from it."""
    index = materialize(R.repositive_index_table(spark, data_dir))
    return index, R.cohort_from(index, R._adults(spark, data_dir))


def bmi_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, derived and banded body-mass index per cohort person."""
    return _covariates(case_sensitive(spark), data_dir).select(
        "PERSON_ID", "BMI", "HEIGHT", "WEIGHT", F.col("bmi_val").alias("bmi"), "bmi_cat", "bmi_cat3",
    )


def comorbidity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six comorbidity indicators per cohort person, with any, count and count band."""
    names = [n for _, n in config.COMORBIDITIES]
    return _covariates(spark, data_dir).select(
        "PERSON_ID", *names, "comorbid_num", "number_comorbid_num", "number_comorbid_cat3",
    )


def cohort_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's covariate table, one row per cohort person."""
    return _covariates(spark, data_dir).select(
        "PERSON_ID", "age", "age_cat", "gender", "gender_num", "Ischemic", F.col("bmi_val").alias("bmi"),
        "number_comorbid_num", "number_comorbid_cat3",
        "patterns1", "patterns2", "patterns1_num", "patterns2_num",
    )


def concordant(df: DataFrame) -> DataFrame:
    """People conservatively abnormal, or normal under both labels."""
    return df.filter(
        (F.col("patterns2") == "Abnormal") | ((F.col("patterns2") == "Normal") & (F.col("patterns1") == "Normal"))
    )


def concordant_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort without people who are abnormal only under the liberal rule."""
    return concordant(R.cohort_table(spark, data_dir)).select("PERSON_ID", "patterns1", "patterns2")


def comparison_frames(cov: DataFrame) -> dict[str, DataFrame]:
    """Each comparison's people with their outcome group in ``grp_label``."""
    return {
        "liberal": cov.withColumn("grp_label", F.col("patterns1")),
        "conservative": concordant(cov).withColumn("grp_label", F.col("patterns2")),
    }


def _per_comparison(cov: DataFrame, fn) -> DataFrame:
    parts = [fn(df).withColumn("comparison", F.lit(name)) for name, df in comparison_frames(cov).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def continuous_summary_from(cov: DataFrame) -> DataFrame:
    return _per_comparison(
        cov, lambda d: S.continuous_summary(d, list(config.CONTINUOUS_VARIABLES), "grp_label"),
    ).select("comparison", "variable", "grp", "n", "mean", "sd")


def categorical_summary_from(cov: DataFrame) -> DataFrame:
    return _per_comparison(
        cov, lambda d: S.categorical_counts(d, list(config.CATEGORICAL_VARIABLES), "grp_label"),
    ).select("comparison", "variable", "level", "grp", "n", "pct")


def t_test_from(cov: DataFrame) -> DataFrame:
    return _per_comparison(
        cov, lambda d: S.welch_t_test(d, list(config.CONTINUOUS_VARIABLES), "grp_label"),
    ).select("comparison", "variable", "t", "df", "p_value")


def chi_square_from(cov: DataFrame) -> DataFrame:
    variables = list(config.CATEGORICAL_VARIABLES)
    return _per_comparison(
        cov, lambda d: S.for_each_variable(
            S.chi_square_test(S.categorical_counts(d, variables, "grp_label")), variables,
        ),
    ).select("comparison", "variable", "statistic", "dof", "p_value")


def continuous_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age per outcome group for each comparison: n, mean, sample SD."""
    return continuous_summary_from(_covariates(spark, data_dir))


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per level of each categorical covariate and outcome group, with column percentages."""
    return categorical_summary_from(_covariates(spark, data_dir))


def t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's t-test of mean age, Abnormal against Normal, per comparison."""
    return t_test_from(_covariates(spark, data_dir))


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of each categorical covariate against the outcome group, per comparison."""
    return chi_square_from(_covariates(spark, data_dir))


def categorical_levels_from(cov: DataFrame) -> DataFrame:
    """Levels of each categorical covariate with their display rank (given order for the count band)."""
    vars_ = list(config.CATEGORICAL_VARIABLES)
    levels = cov.select(F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).cast("string").alias("level")) for v in vars_
    ])).alias("_v")).select("_v.*").filter(F.col("level").isNotNull()).distinct()
    return _ranked(levels)


def _ranked(levels: DataFrame) -> DataFrame:
    """Distinct levels with their display rank."""
    given = F.array_position(F.array(*[F.lit(x) for x in config.COMORBID_BAND_LEVELS]), F.col("level"))
    sorted_rank = F.dense_rank().over(Window.partitionBy("variable").orderBy("level"))
    return levels.select(
        "variable", "level",
        F.when(F.col("variable") == "number_comorbid_cat3", given.cast("int")).otherwise(sorted_rank).cast("int").alias("level_rank"),
    )


def categorical_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each categorical covariate's levels and display order."""
    return categorical_levels_from(_covariates(spark, data_dir))


def prevalence_from(index: DataFrame, cohort: DataFrame, confidence: float = 0.95) -> DataFrame:
    bases = [
        ("liberal", "index", index, "patterns1"),
        ("liberal", "cohort", cohort, "patterns1"),
        ("conservative", "index", index, "patterns2"),
        ("conservative", "cohort", concordant(cohort), "patterns2"),
    ]
    parts = [
        S.prevalence(df, label, confidence=confidence).select(F.lit(d).alias("definition"), F.lit(b).alias("base"), "*")
        for d, b, df, label in bases
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cohort_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share labelled Abnormal with a 95% Wilson interval, both labels, on index table and cohort."""
    index, cohort = _index_and_cohort(spark, data_dir)
    return prevalence_from(index, cohort)


def subgroup_prevalence_from(
    cov: DataFrame, confidences: tuple[float, ...] = (0.95, 0.99), display: dict[str, str] = config.SUBGROUP_LABELS,
) -> DataFrame:
    """Share labelled Abnormal per definition, variable and level, with a Wilson interval for each confidence."""
    groups = F.array(*[F.struct(F.lit(v).alias("variable"), F.lit(d).alias("label"), F.col(v).cast("string").alias("level")) for v, d in display.items()])
    people = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("definition"), F.col(GROUP_OF[name]).alias("_group"), F.inline(groups)) for name, df in comparison_frames(cov).items()
    ])
    counts = people.filter("level is not null").groupBy("definition", "variable", "label", "level").agg(
        F.count("_group").alias("n"), F.count_if(F.col("_group") == "Abnormal").alias("n_abnormal"),
    ).withColumn("prevalence", F.col("n_abnormal") / F.col("n"))
    intervals = []
    for confidence in confidences:
        lower, upper = S.wilson_interval(F.col("n_abnormal"), F.col("n"), S.NormalDist().inv_cdf((1 + confidence) / 2))
        # rounding must not put a share of 0 or 1 outside its interval
        intervals.append(F.struct(
            F.lit(confidence).alias("confidence"), F.least(lower, "prevalence").alias("lower"), F.greatest(upper, "prevalence").alias("upper"),
        ))
    return counts.select("*", F.inline(F.array(*intervals))).select(
        "definition", "variable", "label", "level", "confidence", "n", "n_abnormal", "prevalence", "lower", "upper",
    )


def subgroup_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share labelled Abnormal in each demographic and comorbidity group, at 95% and 99% confidence."""
    return subgroup_prevalence_from(_covariates(spark, data_dir))


def comparison_table_from(cov: DataFrame, display: dict[str, str] = config.VARIABLE_LABELS) -> DataFrame:
    """Labelled comparison table per comparison.

    One row per variable and level (continuous variables have level ``mean (SD)``),
    with the Abnormal and Normal cells written ``n (pct%)`` or ``mean (sd)``, the
    test used and its p-value on the variable's rows; ordered by ``var_order``
    and ``level_rank``. ``display`` gives the variables' names in the table. The people are
    counted once for each comparison; tests and levels follow from these small summaries.
    """
    means, counts = materialize(continuous_summary_from(cov)), materialize(categorical_summary_from(cov))
    order = {v: i for i, v in enumerate(config.CONTINUOUS_VARIABLES + config.CATEGORICAL_VARIABLES, 1)}
    var_order = F.element_at(
        F.create_map(*[x for k, i in order.items() for x in (F.lit(k), F.lit(i))]), F.col("variable"),
    )
    cont = means.select(
        "comparison", "variable", "grp", F.lit("mean (SD)").alias("level"),
        F.concat(F.coalesce(F.format_number("mean", 2), F.lit("NA")), F.lit(" ("), F.coalesce(F.format_number("sd", 2), F.lit("NA")), F.lit(")")).alias("cell"),
    )
    cat = counts.select(
        "comparison", "variable", "grp", "level",
        F.concat(F.col("n").cast("string"), F.lit(" ("), F.coalesce(F.format_number("pct", 1), F.lit("NA")), F.lit("%)")).alias("cell"),
    )
    cells = cont.unionByName(cat)
    wide = cells.groupBy("comparison", "variable", "level").agg(
        *[F.max(F.when(F.col("grp") == g, F.col("cell"))).alias(g) for g in S.GROUPS]
    )
    tests = [
        test.select(F.lit(name).alias("comparison"), "variable", F.lit(kind).alias("test"), "p_value") for name in COMPARISONS for kind, test in (
            ("Welch t-test", S.welch_from_summary(means.filter(F.col("comparison") == name), list(config.CONTINUOUS_VARIABLES))),
            ("chi-square", S.chi_square_test(counts.filter(F.col("comparison") == name))),
        )
    ]
    tests = reduce(DataFrame.unionByName, tests)
    levels = _ranked(counts.select("variable", "level").distinct())
    out = wide.join(tests, ["comparison", "variable"], "left").join(levels, ["variable", "level"], "left")
    names = F.create_map(*[F.lit(x) for pair in display.items() for x in pair]) if display else F.create_map().cast("map<string,string>")
    shown = F.coalesce(F.element_at(names, F.col("variable")), F.col("variable"))
    return out.select(
        "comparison", var_order.alias("var_order"), shown.alias("variable"), "level",
        F.coalesce("level_rank", F.lit(0)).alias("level_rank"), *S.GROUPS, "test", "p_value",
    )


def comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per comparison, the labelled covariate table by outcome group with a p-value per variable."""
    return comparison_table_from(_covariates(spark, data_dir))


def report_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Every table of the report, keyed by name."""
    index, cohort = _index_and_cohort(spark, data_dir)
    cohort = materialize(cohort)
    cov = materialize(covariates_from(cohort))
    return {
        "covariates": cov,
        "prevalence": prevalence_from(index, cohort),
        "comparison": comparison_table_from(cov),
    }


def cohort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole report in one long table: prevalence rows, then both comparison tables.

    ``section`` is ``prevalence`` or ``comparison``; prevalence rows put the
    definition in ``comparison``, the base in ``variable`` and
    ``n_abnormal/n (prevalence, lower-upper)`` in ``Abnormal``.
    """
    t = report_tables(spark, data_dir)
    prev = t["prevalence"].select(
        F.lit("prevalence").alias("section"),
        F.col("definition").alias("comparison"), F.lit(0).alias("var_order"),
        F.col("base").alias("variable"), F.lit(None).cast("string").alias("level"), F.lit(0).alias("level_rank"),
        F.format_string("%d/%d (%.4f, %.4f-%.4f)", "n_abnormal", "n", "prevalence", "lower", "upper").alias("Abnormal"),
        F.lit(None).cast("string").alias("Normal"), F.lit(None).cast("string").alias("test"),
        F.lit(None).cast("double").alias("p_value"),
    )
    comp = t["comparison"].select(F.lit("comparison").alias("section"), "*")
    return prev.unionByName(comp)


# ---------------------------------------------------------------- reference SQL (DuckDB, over the raw tables)

def _nt(c: str) -> str:
    return f"CASE WHEN {c} NOT IN ('N/A', '', 'NA') THEN {c} END"


def _yn(c: str) -> str:
    return f"CAST(CASE {_nt(c)} WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INTEGER)"


_FLAGS = {"DM": "diabetes_num", "CAD": "cad_num", "HTN": "htn_num", "CKD": "ckd_num",
          "ISCHEMIC": "ischemic_num", "ESRD": "esrd_num"}

_COV = f"""
{R._LONG},
cov0 AS (
  SELECT PERSON_ID, patterns1, patterns2, age_num AS age, BMI, {_nt('HEIGHT')} AS HEIGHT, {_nt('WEIGHT')} AS WEIGHT,
    {_nt('GENDER')} AS gender_raw,
    {", ".join(f"{_nt(c)} AS {'Ischemic' if c == 'ISCHEMIC' else c}" for c in _FLAGS)},
    {", ".join(f"{_yn(c)} AS {n}" for c, n in _FLAGS.items())},
    TRY_CAST(nullif(regexp_extract({_nt('HEIGHT')}, '\\d+\\.*\\d+', 0), '') AS DOUBLE) AS h,
    TRY_CAST(nullif(regexp_extract({_nt('WEIGHT')}, '\\d+\\.*\\d+', 0), '') AS DOUBLE) AS w
  FROM cohort
),
cov AS (
  SELECT *,
    CASE WHEN age < 50 THEN '< 50 years' WHEN age >= 50 THEN '>= 50 years' END AS age_cat,
    CASE WHEN gender_raw IN ('Female', 'Male') THEN gender_raw END AS gender,
    CAST(CASE gender_raw WHEN 'Female' THEN 1 WHEN 'Male' THEN 0 END AS INTEGER) AS gender_num,
    CASE WHEN BMI IN (-10000, 0) OR BMI > 1000 THEN NULL
         WHEN BMI IS NULL THEN CASE WHEN h <> 0 THEN w / ((h / 100) * (h / 100)) END
         ELSE BMI END AS bmi_v,
    CAST(CASE WHEN {' OR '.join(f'{n} = 1' for n in _FLAGS.values())} THEN 1
              WHEN {' AND '.join(f'{n} = 0' for n in _FLAGS.values())} THEN 0 END AS INTEGER) AS comorbid_num,
    CAST({' + '.join(_FLAGS.values())} AS INTEGER) AS number_comorbid_num,
    CAST(CASE WHEN patterns1 IS NULL THEN NULL WHEN patterns1 = 'Abnormal' THEN 1 ELSE 0 END AS INTEGER) AS patterns1_num,
    CAST(CASE WHEN patterns2 IS NULL THEN NULL WHEN patterns2 = 'Abnormal' THEN 1 ELSE 0 END AS INTEGER) AS patterns2_num
  FROM cov0
),
cov2 AS (
  SELECT *,
    CASE WHEN number_comorbid_num = 0 THEN '0' WHEN number_comorbid_num = 1 THEN '1'
         WHEN number_comorbid_num >= 2 THEN '>= 2' END AS number_comorbid_cat3,
    CASE WHEN bmi_v < 30 THEN '< 30' WHEN bmi_v >= 30 THEN '>= 30' END AS bmi_cat,
    CASE WHEN bmi_v < 20 THEN 'Underweight' WHEN bmi_v BETWEEN 20 AND 25 THEN 'Normal'
         WHEN bmi_v BETWEEN 25.01 AND 29.999 THEN 'Overweight' WHEN bmi_v >= 30 THEN 'Obeise' END AS bmi_cat3
  FROM cov
),
comparisons AS (
  SELECT 'liberal' AS comparison, patterns1 AS grp, * FROM cov2 WHERE patterns1 IN ('Abnormal', 'Normal')
  UNION ALL
  SELECT 'conservative', patterns2, * FROM cov2
  WHERE patterns2 IN ('Abnormal', 'Normal') AND (patterns2 = 'Abnormal' OR patterns1 = 'Normal')
)"""

CONCORDANT_COHORT_SQL = f"""WITH {R._LONG}
SELECT PERSON_ID, patterns1, patterns2 FROM cohort
WHERE patterns2 = 'Abnormal' OR (patterns2 = 'Normal' AND patterns1 = 'Normal')"""

BMI_CLEAN_SQL = f"""WITH {_COV}
SELECT PERSON_ID, BMI, HEIGHT, WEIGHT, bmi_v AS bmi, bmi_cat, bmi_cat3 FROM cov2"""

COMORBIDITY_FLAGS_SQL = f"""WITH {_COV}
SELECT PERSON_ID, {", ".join(_FLAGS.values())}, comorbid_num, number_comorbid_num, number_comorbid_cat3 FROM cov2"""

COHORT_COVARIATES_SQL = f"""WITH {_COV}
SELECT PERSON_ID, age, age_cat, gender, gender_num, Ischemic, bmi_v AS bmi, number_comorbid_num,
       number_comorbid_cat3, patterns1, patterns2, patterns1_num, patterns2_num FROM cov2"""

CONTINUOUS_SUMMARY_SQL = f"""WITH {_COV}
SELECT comparison, 'age' AS variable, grp, CAST(count(age) AS BIGINT) AS n, avg(age) AS mean,
       CASE WHEN count(age) >= 2 THEN stddev_samp(age) END AS sd
FROM (
  SELECT comparison, grp, age FROM comparisons
  UNION ALL SELECT c, g, NULL FROM (VALUES ('liberal'), ('conservative')) a(c), (VALUES ('Abnormal'), ('Normal')) b(g)
) GROUP BY comparison, grp"""

_CATS = ["gender", "DM", "HTN", "CAD", "CKD", "ESRD", "Ischemic", "number_comorbid_num", "number_comorbid_cat3"]

CATEGORICAL_SUMMARY_SQL = f"""WITH {_COV},
longf AS (
  {" UNION ALL ".join(f"SELECT comparison, grp, '{v}' AS variable, CAST({v} AS VARCHAR) AS level FROM comparisons WHERE {v} IS NOT NULL" for v in _CATS)}
),
levels AS (SELECT DISTINCT comparison, variable, level FROM longf),
cells AS (SELECT l.*, g.grp FROM levels l, (SELECT 'Abnormal' AS grp UNION ALL SELECT 'Normal') g),
counts AS (SELECT comparison, variable, level, grp, count(*) AS n FROM longf GROUP BY ALL),
full_ AS (
  SELECT c.comparison, c.variable, c.level, c.grp, CAST(coalesce(k.n, 0) AS BIGINT) AS n
  FROM cells c LEFT JOIN counts k USING (comparison, variable, level, grp)
)
SELECT comparison, variable, level, grp, n,
  CASE WHEN sum(n) OVER (PARTITION BY comparison, variable, grp) > 0
       THEN n * 100.0 / sum(n) OVER (PARTITION BY comparison, variable, grp) END AS pct
FROM full_"""

COHORT_PREVALENCE_SQL = f"""WITH {_COV},
bases AS (
  SELECT 'liberal' AS definition, 'index' AS base, patterns1 AS p FROM idx
  UNION ALL SELECT 'liberal', 'cohort', patterns1 FROM cohort
  UNION ALL SELECT 'conservative', 'index', patterns2 FROM idx
  UNION ALL SELECT 'conservative', 'cohort', patterns2 FROM cohort
    WHERE patterns2 = 'Abnormal' OR (patterns2 = 'Normal' AND patterns1 = 'Normal')
),
agg AS (
  SELECT definition, base, CAST(count(p) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE p = 'Abnormal') AS BIGINT) AS n_abnormal
  FROM bases GROUP BY definition, base
),
z AS (SELECT *, 1.959963984540054 AS z, n_abnormal * 1.0 / n AS ph FROM agg)
SELECT definition, base, n, n_abnormal, ph AS prevalence,
  greatest(0.0, (ph + z * z / (2 * n)) / (1 + z * z / n) - (z / (1 + z * z / n)) * sqrt(ph * (1 - ph) / n + z * z / (4.0 * n * n))) AS lower,
  least(1.0, (ph + z * z / (2 * n)) / (1 + z * z / n) + (z / (1 + z * z / n)) * sqrt(ph * (1 - ph) / n + z * z / (4.0 * n * n))) AS upper
FROM z"""
