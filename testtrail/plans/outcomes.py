"""What becomes of people after a positive test or a first dose: curves over time, and a model of who turns positive again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from testtrail import config
from testtrail.operators import entity as E
from testtrail.operators import history as H
from testtrail.operators import logistic
from testtrail.operators import matching as M
from testtrail.operators import survival as S
from testtrail.plans import matching, report, repositivity
from testtrail.plans import sql_fragments as Q
from testtrail.session import materialize

CURVE_GROUPS = ["gender", "age_cat", "number_comorbid_cat3"]


def run_times(histories: DataFrame) -> DataFrame:
    """When each person's first three runs of an anchored history began, and the time of the last test.

    A history alternates, so these are the first positive, the first negative after it and the
    next positive; the later ones are null where the history ends before.
    """
    begin = [F.min(F.when(F.col("run_no") == i, F.col(H.TIME))).alias(name) for i, name in ((1, "positive"), (2, "negative"), (3, "again"))]
    return histories.groupBy(*E.ENTITY).agg(*begin, F.max(H.TIME).alias("last"))


def follow_up(times: DataFrame) -> DataFrame:
    """A row per person and outcome: ``clearance`` from the first positive, ``relapse`` from the first negative after it."""
    def until(outcome: str, start: str, end: str):
        day = S.whole_days(F.col(start), F.coalesce(F.col(end), F.col("last")))
        return F.struct(F.lit(outcome).alias("outcome"), day.alias("day"), F.col(end).isNotNull().alias("event"))

    outcomes = F.array(until("clearance", "positive", "negative"), until("relapse", "negative", "again"))
    return times.withColumn("_o", F.explode(outcomes)).select(*[c for c in times.columns], "_o.*").filter(F.col("day").isNotNull())


def repositivity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curves of time until the first negative, and from there until positive again, overall and by group."""
    kept = repositivity.long_table_from(H.anchored(repositivity.person_histories(spark, data_dir, part_files=True)))
    people = E.with_entity(report._covariates(spark, data_dir).select("PERSON_ID", *CURVE_GROUPS), "PERSON_ID")
    rows = follow_up(run_times(kept)).join(people, E.ENTITY)
    groups = F.array(*[F.struct(F.lit(v).alias("variable"), c.alias("level")) for v, c in [("all", F.lit("all")), *[(g, F.col(g)) for g in CURVE_GROUPS]]])
    curves = rows.withColumn("_g", F.explode(groups)).select("outcome", "_g.*", "day", "event").filter(F.col("level").isNotNull())
    return S.product_limit(curves, ["outcome", "variable", "level"])


def vaccination_outcome_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curves of staying free of a positive test after entry, for vaccinated people and controls weighted to match them.

    Within each period and result, controls together weigh as much as the vaccinated people.
    Periods and results without both arms are left out.
    """
    risk = materialize(M.risk_set(M.keep_panel_rows(matching._panel_rows(spark, data_dir))))
    stratum = ["time0", "RESULT_num"]
    arms = risk.groupBy(*stratum).agg(F.count_if(F.col("treat") == 1).alias("_t"), F.count_if(F.col("treat") == 0).alias("_c")).filter("_t > 0 and _c > 0")
    weighted = risk.join(arms, stratum).withColumn("_w", F.when(F.col("treat") == 1, F.lit(1.0)).otherwise(F.col("_t") / F.col("_c")))
    later = S.first_later_positive(repositivity._valid(spark, data_dir))
    rows = E.with_entity(weighted, "PERSON_ID").join(later, [*E.ENTITY, "collected_day"]).select(
        "treat", "_w", F.datediff(F.coalesce("next_positive", "last_day"), "collected_day").alias("day"), F.col("next_positive").isNotNull().alias("event"),
    )
    return S.product_limit(rows, ["treat"], F.col("_w")).select("treat", "day", "at_risk", "events", F.round("survival", 6).alias("survival"))


def repositivity_risk_model(spark: SparkSession, data_dir: str, confidence: float = 0.95) -> DataFrame:
    """Adjusted odds ratios of turning positive again for age, gender and six comorbidities, under both labels."""
    covariates = report._covariates(spark, data_dir)
    people = [df.withColumn("comparison", F.lit(name)).withColumn("_y", F.col(outcome)) for (name, df), outcome in
              zip(report.comparison_frames(covariates).items(), ("patterns1_num", "patterns2_num"))]
    terms = [t for t, _ in config.RISK_TERMS]
    models = logistic.fit(materialize(logistic.grouped(people[0].unionByName(people[1]), "_y", terms, "comparison")), terms, "comparison")
    empty = (0, [logistic.Term(float("nan"), float("nan"))] * len(terms))
    rows = [
        (name, term, label, n, *logistic.odds_ratio(found, confidence))
        for name in report.COMPARISONS for n, fitted in [models.get(name, empty)] for (term, label), found in zip(config.RISK_TERMS, fitted)
    ]
    return spark.createDataFrame(
        rows, "comparison string, term string, label string, n long, odds_ratio double, std_error double, lower double, upper double, p_value double",
    ).coalesce(1)


# ---------------------------------------------------------------- reference SQL (DuckDB, over the raw tables)

REPOSITIVITY_CURVES_SQL = f"""WITH {report._COV},
people AS (SELECT PERSON_ID, gender, age_cat, number_comorbid_cat3 FROM cov2),
times AS (
  SELECT l.PERSON_ID, min(l.DATE_COLLECTED) AS p, max(l.DATE_COLLECTED) AS last,
         min(CASE WHEN l.RESULT_num = 0 THEN l.DATE_COLLECTED END) AS neg
  FROM long l GROUP BY l.PERSON_ID
),
again AS (
  SELECT t.*, (SELECT min(l.DATE_COLLECTED) FROM long l
               WHERE l.PERSON_ID IS NOT DISTINCT FROM t.PERSON_ID AND l.RESULT_num = 1 AND l.DATE_COLLECTED > t.neg) AS pos
  FROM times t
),
follow AS (
  SELECT PERSON_ID, 'clearance' AS outcome, neg IS NOT NULL AS event, epoch_us(coalesce(neg, last)) - epoch_us(p) AS us FROM again
  UNION ALL
  SELECT PERSON_ID, 'relapse', pos IS NOT NULL, epoch_us(coalesce(pos, last)) - epoch_us(neg) FROM again WHERE neg IS NOT NULL
),
grouped AS (
  SELECT f.outcome, v.variable, v.level, CAST(f.us // 86400000000 AS INTEGER) AS day, f.event
  FROM follow f JOIN people c ON f.PERSON_ID IS NOT DISTINCT FROM c.PERSON_ID,
  LATERAL (VALUES ('all', 'all'), ('gender', c.gender), ('age_cat', c.age_cat), ('number_comorbid_cat3', c.number_comorbid_cat3)) v(variable, level)
  WHERE v.level IS NOT NULL
),
days AS (SELECT DISTINCT outcome, variable, level, day FROM grouped WHERE event),
risk AS (
  SELECT d.*, count(*) AS at_risk, count(*) FILTER (WHERE g.event AND g.day = d.day) AS events
  FROM days d JOIN grouped g ON g.outcome = d.outcome AND g.variable = d.variable AND g.level = d.level AND g.day >= d.day
  GROUP BY ALL
),
curve AS (
  SELECT *, product(1 - events / at_risk) OVER w AS survival,
         sum(CASE WHEN at_risk > events THEN events / (at_risk * (at_risk - events)) END) OVER w AS spread
  FROM risk WINDOW w AS (PARTITION BY outcome, variable, level ORDER BY day)
)
SELECT outcome, variable, level, day, at_risk, events, survival, CASE WHEN survival > 0 THEN survival * sqrt(spread) END AS std_error FROM curve
"""

VACCINATION_OUTCOME_CURVES_SQL = f"""WITH {matching._PANEL},
risk AS (
  SELECT PERSON_ID, collected_day, RESULT_num, treat, time0 FROM treated_day
  UNION ALL
  SELECT PERSON_ID, collected_day, RESULT_num, treat, time0 FROM panel WHERE treat = 0 AND time0 IN (SELECT time0 FROM treated_day)
),
strata AS (SELECT *, sum(treat) OVER s AS nt, sum(1 - treat) OVER s AS nc FROM risk WINDOW s AS (PARTITION BY time0, RESULT_num)),
tests AS (SELECT PERSON_ID, CAST(DATE_COLLECTED AS DATE) AS d, RESULT_num FROM typed WHERE {Q.VALID_WHERE}),
followed AS (
  SELECT a.treat, CASE WHEN a.treat = 1 THEN 1.0::DOUBLE ELSE a.nt / a.nc END AS w, a.collected_day AS start,
         (SELECT min(d) FROM tests t WHERE t.PERSON_ID IS NOT DISTINCT FROM a.PERSON_ID AND t.RESULT_num = 1 AND t.d > a.collected_day) AS pos,
         (SELECT max(d) FROM tests t WHERE t.PERSON_ID IS NOT DISTINCT FROM a.PERSON_ID) AS last
  FROM strata a WHERE nt > 0 AND nc > 0
),
ends AS (SELECT treat, w, pos IS NOT NULL AS event, CAST(datediff('day', start, coalesce(pos, last)) AS INTEGER) AS day FROM followed),
counted AS (
  SELECT d.treat, d.day, sum(e.w) AS at_risk, sum(e.w) FILTER (WHERE e.event AND e.day = d.day) AS events
  FROM (SELECT DISTINCT treat, day FROM ends WHERE event) d JOIN ends e ON e.treat = d.treat AND e.day >= d.day GROUP BY ALL
)
SELECT treat, day, at_risk, events,
  round(product(greatest(0, 1 - events / at_risk)) OVER (PARTITION BY treat ORDER BY day), 6) AS survival FROM counted
"""
