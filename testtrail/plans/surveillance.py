"""Overviews of all testing: counts per week, labels by coding, infection episodes, the cohort's flow chart and turnaround times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from testtrail import config
from testtrail.functions import recode
from testtrail.operators import cleaning, entity as E
from testtrail.operators import history as H
from testtrail.plans import repositivity
from testtrail.plans import sql_fragments as Q
from testtrail.session import materialize
from testtrail.sources import tables


def weekly_counts(histories: DataFrame) -> DataFrame:
    """Tests, people, positives, first positives and renewed positives per calendar week (from Monday, UTC).

    Counted per person and week first, so no week gathers its people in one place.
    """
    positive = F.col(H.RESULT) == 1
    again = F.col("_anch") & F.col("_start") & positive & (F.col("run_no") > 1)
    week = recode.utc_day(F.date_trunc("week", F.col(H.TIME))).alias("week_start")
    per_person = histories.groupBy(week, *E.ENTITY).agg(
        F.count(F.lit(1)).alias("n_tests"), F.count_if(positive).alias("n_positive"),
        F.count_if(positive & (F.col("flag") == 1)).alias("first_positive"), F.count_if(again).alias("positive_again"),
    )
    sums = {c: F.sum(c).alias(c) for c in ("n_tests", "n_positive", "first_positive", "positive_again")}
    return per_person.groupBy("week_start").agg(
        sums["n_tests"], F.count(F.lit(1)).alias("n_people"), sums["n_positive"],
        (F.sum("n_positive") / F.sum("n_tests")).alias("positivity"), sums["first_positive"], sums["positive_again"],
    )


def weekly_surveillance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly tests, people tested, share positive, people newly positive and people positive again."""
    return weekly_counts(repositivity.person_histories(spark, data_dir))


def labels_by_coding(typed: DataFrame) -> DataFrame:
    """People by their labels under the strict and the inclusive result coding.

    Each test stands once for each coding that gives it a result, and each person has a history
    for each coding, so the tests are read and shuffled once.
    """
    codes = F.array(
        F.struct(F.lit("strict").alias("coding"), F.col("RESULT_num").alias("r")),
        F.struct(F.lit("inclusive").alias("coding"), recode.recode_result_inclusive("RESULT").alias("r")),
    )
    coded = typed.select("src_order", "PERSON_ID", H.TIME, "ASSAY_num", F.explode(codes).alias("_c")).select(
        "src_order", "PERSON_ID", H.TIME, F.col("_c.r").alias(H.RESULT), "_c.coding",
        F.concat("_c.coding", F.coalesce(F.col("PERSON_ID").cast("string"), F.lit(""))).alias("_person"),
    ).filter((F.col("ASSAY_num") == config.MAIN_ASSAY) & F.col(H.RESULT).isNotNull() & F.col(H.TIME).isNotNull())
    labelled = H.first_positives(coded, key="_person").filter(F.col("n_anchored") >= config.MIN_ANCHORED_TESTS)
    names = [(f"{new}_{coding}", old, coding) for coding in ("strict", "inclusive") for new, old in (("patterns1", "patterns"), ("patterns2", "patterns2"))]
    per_person = labelled.groupBy("PERSON_ID").agg(*[F.max(F.when(F.col("coding") == coding, F.col(old))).alias(new) for new, old, coding in names])
    return per_person.groupBy(*[n for n, *_ in names]).agg(F.count(F.lit(1)).alias("n"))


def coding_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the re-positivity labels depend on whether presumptive positives count."""
    return labels_by_coding(tables.part_files_only(tables.type_lab_tests(tables.read_lab_tests(spark, data_dir))))


def episodes(valid: DataFrame, days: int = config.EPISODE_DAYS) -> DataFrame:
    """Infection episodes per person: a positive ``days`` or more after the previous one starts a new episode.

    An episode can only start at the first positive of a slice (an hour), so slices are summed
    up first; what is ordered per person is one row per hour with tests.
    """
    if days * 86_400 < config.SLICE_SECONDS:
        raise ValueError("episodes must be farther apart than a slice is long")
    positive = F.col(H.RESULT) == 1
    rows = H.first_per_time(valid).withColumn("_n", F.row_number().over(E.in_slice(H.TIME, H.ORDER_TIE)))
    slices = rows.groupBy(*E.PARTS).agg(
        F.count_if(positive).alias("_positives"), F.count_if(~positive).alias("_negatives"),
        F.min(F.when(positive, F.col(H.TIME))).alias("_first"), F.max(F.when(positive, F.col(H.TIME))).alias("_last"),
        F.min(F.when(positive, F.col("_n"))).alias("_n_first"), F.max(F.when(positive, F.col("_n"))).alias("_n_last"),
    )
    in_order = E.slices_in_order()
    earlier = F.coalesce(F.sum("_negatives").over(E.before(in_order)), F.lit(0))
    # negatives before the slice's first and before its last positive
    slices = slices.withColumns({"_neg_first": earlier + F.col("_n_first") - 1, "_neg_last": earlier + F.col("_n_last") - F.col("_positives")})
    slices = slices.filter("_positives > 0").withColumns({"_since": F.lag("_last").over(in_order), "_neg_since": F.lag("_neg_last").over(in_order)})
    gap = H.days_between(F.col("_since"), F.col("_first"))
    slices = slices.withColumn("_opens", F.col("_since").isNull() | (gap >= days))
    slices = slices.withColumn("episode", F.count_if("_opens").over(E.up_to_here(in_order)).cast("int"))
    return slices.groupBy(*E.ENTITY, "episode").agg(
        F.min("_first").alias("first_positive"), F.max("_last").alias("last_positive"), F.sum("_positives").alias("n_positive"),
        F.max(F.when(F.col("_opens"), gap)).alias("days_since"),
        F.max(F.when(F.col("_opens"), F.col("_neg_first") - F.col("_neg_since"))).alias("negatives_between"),
    )


def reinfection_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's infection episodes, telling new infections from long shedding."""
    return episodes(repositivity._valid(spark, data_dir)).select(
        E.key_column("PERSON_ID"), "episode", "first_positive", "last_positive", "n_positive", "days_since", "negatives_between",
    )


FLOW_STEPS = (
    "records", "part_files", "assay", "result", "time", "distinct_times", "ever_positive", "three_tests", "registered", "adults", "concordant",
)


def flow_from(typed: DataFrame, risk_factors: DataFrame) -> DataFrame:
    """Tests and people left after each of :data:`FLOW_STEPS`, and how many each step took away.

    Everything is counted per person first; the steps are sums over people.
    """
    in_part, main = recode.is_part_file("file_name"), F.col("ASSAY_num") == config.MAIN_ASSAY
    passed = [F.lit(True), in_part, main, F.col(H.RESULT).isNotNull(), F.col(H.TIME).isNotNull()]
    reached = F.lit(0)
    for condition in reversed(passed):
        reached = F.when(F.coalesce(condition, F.lit(False)), reached + 1).otherwise(0)
    lines = E.with_entity(tables.distinct_source_lines(typed.select("src_order", "PERSON_ID", reached.alias("reached"))), "PERSON_ID")
    people = lines.groupBy(*E.ENTITY).agg(*[F.count_if(F.col("reached") >= i).alias(f"_{i}") for i in range(1, 6)])
    found = H.histories(cleaning.valid_tests(tables.part_files_only(typed))).groupBy(*E.ENTITY).agg(
        F.count(F.lit(1)).alias("_6"), F.count_if("_anch").alias("_7"),
        F.max("patterns").alias("patterns1"), F.max("patterns2").alias("patterns2"),
    )
    first = cleaning.first_row_per_entity(risk_factors, "PERS_ID")
    registered = E.with_entity(first.select("PERS_ID"), "PERS_ID").select(*E.ENTITY, F.lit(True).alias("registered"))
    adults = E.with_entity(cleaning.adults(first).select("PERS_ID"), "PERS_ID").select(*E.ENTITY, F.lit(True).alias("adult"))
    agrees = (F.col("patterns1") == F.col("patterns2")) | (F.col("patterns2") == "Abnormal")
    people = people.join(found, E.ENTITY, "left").join(registered, E.ENTITY, "left").join(adults, E.ENTITY, "left")
    for step, condition in ((8, F.col("_7") >= config.MIN_ANCHORED_TESTS), (9, F.col("registered")), (10, F.col("adult")), (11, agrees)):
        people = people.withColumn(f"_{step}", F.when(condition, F.col(f"_{step - 1}")))
    steps = range(1, len(FLOW_STEPS) + 1)
    total = people.agg(
        *[F.coalesce(F.sum(f"_{i}"), F.lit(0)).alias(f"t{i}") for i in steps], *[F.count_if(F.col(f"_{i}") > 0).alias(f"p{i}") for i in steps],
    )
    lost = lambda c, i: (F.col(f"{c}{i - 1}") - F.col(f"{c}{i}") if i > 1 else F.lit(None)).cast("long")
    return total.select(F.inline(F.array(*[
        F.struct(
            F.lit(i).alias("step"), F.lit(FLOW_STEPS[i - 1]).alias("name"), F.col(f"t{i}").alias("n_tests"), F.col(f"p{i}").alias("n_people"),
            lost("t", i).alias("tests_lost"), lost("p", i).alias("people_lost"),
        ) for i in steps
    ])))


def cohort_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tests and people left after each step that forms the study cohort."""
    return flow_from(tables.type_lab_tests(tables.read_lab_tests(spark, data_dir)), tables.read_risk_factors(spark, data_dir))


def turnaround_from(raw: DataFrame) -> DataFrame:
    """Hours from collection to assay, sign-off and delivery, per month, assay and stage.

    Equal durations are counted together. The quantiles are exact: the hour that holds one is
    found from counts per hour, and only the durations within an hour are put in order.
    """
    times = [*(recode.parse_collection_time(c) for c in tables.TIME_COLUMNS), F.col("received_at")]
    took = [(F.unix_micros(b) - F.unix_micros(a)).alias(f"_{i}") for i, (a, b) in enumerate(zip(times, times[1:]))]
    month = recode.utc_day(F.date_trunc("month", times[0])).alias("month")
    assay = F.coalesce(recode.recode_assay(recode.clean_text("ASSAY")), F.lit(0)).alias("assay")
    tests = tables.distinct_source_lines(raw.select("src_order", month, assay, *took)).filter("month is not null")
    stages = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(f"_{i}").alias("took")) for i, s in enumerate(("perform", "verify", "deliver"))])
    group = ["month", "assay", "stage"]
    counts = materialize(tests.select("month", "assay", F.inline(stages)).groupBy(*group, "took").agg(F.count(F.lit(1)).alias("n")))
    hour = F.floor(F.col("took") / F.lit(3_600_000_000)).alias("hour")
    timed = counts.filter("took >= 0").select("*", hour)
    of_group = Window.partitionBy(*group)
    hours = timed.groupBy(*group, "hour").agg(F.sum("n").alias("in_hour")).select(
        *group, "hour", F.sum("in_hour").over(of_group).alias("total"),
        F.coalesce(F.sum("in_hour").over(E.before(of_group.orderBy("hour"))), F.lit(0)).alias("before"),
    )
    so_far = F.col("before") + F.sum("n").over(E.up_to_here(Window.partitionBy(*group, "hour").orderBy("took")))
    ranked = timed.join(hours, [*group, "hour"]).withColumn("so_far", so_far)
    in_hours = lambda enough: F.min(F.when(enough, F.col("took"))) / F.lit(3_600_000_000.0)
    quantiles = ranked.groupBy(*group).agg(
        in_hours(F.col("so_far") * 2 >= F.col("total")).alias("median_hours"), in_hours(F.col("so_far") * 10 >= F.col("total") * 9).alias("p90_hours"),
    )
    sums = counts.groupBy(*group).agg(
        F.sum("n").alias("n_tests"), F.coalesce(F.sum(F.when(F.col("took").isNotNull(), F.col("n"))), F.lit(0)).alias("n_timed"),
        F.coalesce(F.sum(F.when(F.col("took") < 0, F.col("n"))), F.lit(0)).alias("n_backwards"),
    )
    return sums.join(quantiles, group, "left").select(
        "month", F.nullif("assay", F.lit(0)).alias("ASSAY_num"), "stage", "n_tests", "n_timed", "n_backwards", "median_hours", "p90_hours",
    )


def lab_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly hours from collection to assay, sign-off and delivery, per assay."""
    return turnaround_from(tables.read_lab_tests(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB, over the raw tables)

WEEKLY_SURVEILLANCE_SQL = f"""
WITH {Q.histories()},
weeks AS (
  SELECT CAST(date_trunc('week', DATE_COLLECTED) AS DATE) AS week_start, count(*) AS n_tests,
         count(DISTINCT coalesce(PERSON_ID, -1)) AS n_people, count(*) FILTER (WHERE RESULT_num = 1) AS n_positive,
         count(*) FILTER (WHERE RESULT_num = 1 AND flag = 1) AS first_positive
  FROM flagged GROUP BY 1
),
renewed AS (SELECT CAST(date_trunc('week', spell_end) AS DATE) AS week_start, count(*) AS n FROM spells GROUP BY 1)
SELECT w.week_start, n_tests, n_people, n_positive, n_positive / n_tests AS positivity, first_positive, coalesce(r.n, 0) AS positive_again
FROM weeks w LEFT JOIN renewed r ON w.week_start = r.week_start
"""


def _index_by_person(coding: str) -> str:
    """The index table's labels under one coding, as a subquery."""
    result = "RESULT_num" if coding == "strict" else (
        "CASE WHEN RESULT IN ('2019-nCoV DETECTED', 'Presumptive Positive', 'Presumptive POSITIVE') THEN 1 ELSE RESULT_num END")
    return f"""
SELECT PERSON_ID, CASE WHEN s LIKE '%01%' THEN 'Abnormal' ELSE 'Normal' END AS p1, CASE WHEN s LIKE '%001%' THEN 'Abnormal' ELSE 'Normal' END AS p2
FROM (
  SELECT PERSON_ID, ltrim(string_agg(CAST(r AS VARCHAR), '' ORDER BY DATE_COLLECTED, src_order), '0') AS s FROM (
    SELECT PERSON_ID, DATE_COLLECTED, src_order, {result} AS r FROM typed
    WHERE ASSAY_num = 1 AND {Q.PART_FILE} AND DATE_COLLECTED IS NOT NULL AND {result} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY PERSON_ID, DATE_COLLECTED ORDER BY src_order) = 1
  ) GROUP BY PERSON_ID
) WHERE length(s) >= 3"""


CODING_SENSITIVITY_SQL = f"""
WITH typed AS ({Q.TYPED}), strict AS ({_index_by_person("strict")}), inclusive AS ({_index_by_person("inclusive")})
SELECT s.p1 AS patterns1_strict, s.p2 AS patterns2_strict, i.p1 AS patterns1_inclusive, i.p2 AS patterns2_inclusive, count(*) AS n
FROM inclusive i FULL JOIN strict s ON s.PERSON_ID IS NOT DISTINCT FROM i.PERSON_ID GROUP BY ALL
"""

REINFECTION_EPISODES_SQL = f"""
WITH {Q.histories()},
positives AS (SELECT PERSON_ID, DATE_COLLECTED AS t, lag(DATE_COLLECTED) OVER (PARTITION BY PERSON_ID ORDER BY DATE_COLLECTED) AS prev FROM dedup WHERE RESULT_num = 1),
numbered AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR t - prev >= INTERVAL 90 DAY THEN 1 ELSE 0 END) OVER (PARTITION BY PERSON_ID ORDER BY t) AS episode FROM positives
),
grouped AS (SELECT PERSON_ID, episode, min(t) AS first_positive, max(t) AS last_positive, count(*) AS n_positive FROM numbered GROUP BY 1, 2),
since AS (SELECT *, lag(last_positive) OVER (PARTITION BY PERSON_ID ORDER BY episode) AS before FROM grouped),
negatives AS (
  SELECT s.PERSON_ID, s.episode, count(*) AS n FROM since s JOIN dedup d
  ON d.PERSON_ID IS NOT DISTINCT FROM s.PERSON_ID AND d.RESULT_num = 0 AND d.DATE_COLLECTED > s.before AND d.DATE_COLLECTED < s.first_positive GROUP BY 1, 2
)
SELECT s.PERSON_ID, CAST(s.episode AS INTEGER) AS episode, first_positive, last_positive, n_positive,
       (epoch_us(first_positive) - epoch_us(before)) / 86400000000.0 AS days_since,
       CASE WHEN before IS NOT NULL THEN coalesce(n.n, 0) END AS negatives_between
FROM since s LEFT JOIN negatives n ON n.PERSON_ID IS NOT DISTINCT FROM s.PERSON_ID AND n.episode = s.episode
"""

LAB_TURNAROUND_SQL = f"""
WITH typed AS ({Q.TYPED}),
stages AS (
  SELECT DATE_COLLECTED, ASSAY_num, unnest(['perform', 'verify', 'deliver']) AS stage, unnest([
    epoch_us(RESULT_PERFORMED_DT) - epoch_us(DATE_COLLECTED), epoch_us(RESULT_VERIFY_DATE) - epoch_us(RESULT_PERFORMED_DT),
    epoch_us(received_at) - epoch_us(RESULT_VERIFY_DATE)]) / 3600000000.0 AS hours
  FROM typed WHERE DATE_COLLECTED IS NOT NULL
)
SELECT CAST(date_trunc('month', DATE_COLLECTED) AS DATE) AS month, ASSAY_num, stage, count(*) AS n_tests, count(hours) AS n_timed,
       count(*) FILTER (WHERE hours < 0) AS n_backwards,
       quantile_disc(hours, 0.5) FILTER (WHERE hours >= 0) AS median_hours, quantile_disc(hours, 0.9) FILTER (WHERE hours >= 0) AS p90_hours
FROM stages GROUP BY 1, 2, 3
"""
