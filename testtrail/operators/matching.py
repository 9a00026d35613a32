"""Rolling-entry matching: entry dates, the person-day panel, propensity scores and matches.

Treated people enter the study on a day of their own (their first dose).
Each treated person is compared, on the day before entry, with untreated
people tested on that same study day. The steps:

* entry dates from the dose registry, or stand-ins from a reproducible split of
  the tested people and the median day of their tests;
* the person-day panel: each person's earliest valid test per UTC day, its
  study period ``time0`` (days since the study origin, plus one) and entry
  period ``entry_time``;
* the risk set: treated rows one day before entry, and control rows in those
  periods;
* a logistic propensity model of treatment on the covariates, scored on the
  logit scale;
* matching without replacement: each treated row gets at most one control of
  the same period within the caliper, nearest first, and no control is used
  twice across periods.

Matching never lists all treated-control pairs. Rows are grouped into buckets of
equal ``(period, score)``; each treated bucket finds its nearest control buckets
among scores sorted in narrow ranges, members are paired by rank, and a control paired
in several periods keeps its closest pair. Rounds repeat on what is left until a
round adds no pair, so the matching is maximal. Treated people may get several
controls, and controls may be used again.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from testtrail import config
from testtrail.functions import recode
from testtrail.operators import entity as E
from testtrail.operators import history as H

#: Cells of scores to a caliper, each sorted by itself.
CELLS = 4


# ---------------------------------------------------------------- entry dates and arms

def first_dose_dates(vacc: DataFrame) -> DataFrame:
    """Earliest recorded first-dose day per person (null if none); dates are not cleaned."""
    first = F.when((F.col("DOSE_NUMBER") == 1) & F.col("DOSE_DATE").isNotNull(), F.col("DOSE_DATE"))
    return vacc.groupBy("PERSON_ID").agg(F.min(first).alias("dose1_date"))


def treatment_arms(tested_ids: DataFrame, entry: DataFrame) -> DataFrame:
    """``treat`` 1 for tested people present in the entry-date set, else 0 (null ids are 0)."""
    marks = entry.select(F.col("PERSON_ID").alias("_id")).distinct().withColumn("_m", F.lit(1))
    ids = tested_ids.select("PERSON_ID").distinct()
    j = ids.join(marks, ids["PERSON_ID"] == marks["_id"], "left")
    return j.select("PERSON_ID", F.coalesce(F.col("_m"), F.lit(0)).cast("int").alias("treat"))


def _bucket_bits(rows: DataFrame) -> int:
    """Leading hash bits that deal rows to a few buckets for each shuffle partition."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1


def with_rank(rows: DataFrame, group: list[str], lead: list[str], digest: Column, key: str) -> DataFrame:
    """Add ``_r``, the rank in ``group`` by (``lead``, ``digest``, ``key``), also for groups beyond one task.

    Rows are numbered inside buckets of equal ``lead`` and leading bits of the 64-bit
    ``digest``; the counts of the buckets before give the offset. The number of
    buckets does not change the ranks.
    """
    cell = [*group, *lead, "_b"]
    dealt = rows.withColumns({"_h": digest, "_b": F.shiftright(digest, 64 - _bucket_bits(rows))})
    earlier = Window.partitionBy(*group).orderBy(*lead, "_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(*cell).agg(F.count(F.lit(1)).alias("_c")).select(
        *cell, F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_offset"),
    )
    place = F.row_number().over(Window.partitionBy(*cell).orderBy("_h", key))
    ranked = dealt.withColumn("_place", place).join(offsets, cell)
    return ranked.select(*rows.columns, (F.col("_offset") + F.col("_place")).alias("_r"))


def split_half(ids: DataFrame, key: str, seed: int, fraction: float = 0.5) -> DataFrame:
    """Mark exactly ``floor(n * fraction)`` distinct ids as treated, reproducibly for ``seed``.

    Ids are ranked by ``xxhash64(seed, id)`` (then id). The rank is global
    without a global window: ids fall into buckets by the top bits of the hash, a
    few for each shuffle partition, so buckets are ordered like the hashes; bucket
    counts give each bucket's offset (a table of one row per bucket, broadcast) and a
    window inside each bucket gives the rest.
    """
    distinct = ids.select(key).distinct()
    h = F.xxhash64(F.lit(seed), F.col(key))
    hashed = distinct.withColumns({"_h": h, "_b": F.shiftright(h, 64 - _bucket_bits(ids))})
    counts = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    wb = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_b",
        F.coalesce(F.sum("_c").over(wb), F.lit(0)).alias("_off"),
        F.sum("_c").over(Window.partitionBy()).alias("_n"),
    )
    ranked = hashed.join(F.broadcast(offsets), "_b").withColumn(
        "_rank", F.col("_off") + F.row_number().over(Window.partitionBy("_b").orderBy("_h", key)),
    )
    k = F.floor(F.col("_n") * fraction)
    return ranked.select(key, (F.col("_rank") <= k).cast("int").alias("treat"))


def median_collection_day(
    typed: DataFrame, key: str = "PERSON_ID", slice_seconds: int = config.SLICE_SECONDS,
) -> DataFrame:
    """UTC day of each entity's exact median collection time; null if any of its times is null.

    Whole-row repeats count once. Counts per time slice tell which slices hold the one
    or two middle tests; only those slices are looked at again.
    """
    time, tie = H.TIME, H.ORDER_TIE
    rows = E.distinct_lines(E.sliced(typed, key, time, tie, slice_seconds), time, tie)
    slices = rows.groupBy(*E.PARTS).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col(time).isNull()).alias("_timeless"),
    )
    slices = slices.withColumns({
        "_before": F.coalesce(F.sum("_rows").over(E.before(E.slices_in_order())), F.lit(0)),
        "_total": F.sum("_rows").over(E.all_slices()),
        "_timeless": F.sum("_timeless").over(E.all_slices()),
    })
    low, high = F.floor((F.col("_total") + 1) / 2), F.ceil((F.col("_total") + 1) / 2)
    middle = slices.filter((F.col("_before") < high) & (F.col("_before") + F.col("_rows") >= low))
    numbered = rows.withColumn("_n", F.row_number().over(E.in_slice(time, tie))).select(*E.PARTS, "_n", time)
    found = numbered.join(middle, E.PARTS).filter((F.col("_before") + F.col("_n")).between(low, high))
    mean = F.floor(F.avg(F.unix_micros(time))).cast("long")
    day = F.when(F.max("_timeless") == 0, recode.utc_day(F.timestamp_micros(mean)))
    return found.groupBy(*E.ENTITY).agg(day.alias("median_date")).select(E.key_column(key), "median_date")


def approx_median_collection_day(typed_distinct: DataFrame, key: str = "PERSON_ID", accuracy: int = 10_000) -> DataFrame:
    """Approximate median collection day per entity with at least one time; nulls ignored.

    ``percentile_approx`` keeps a bounded sketch per entity and merges partial
    sketches, so no entity's times are gathered in one place. Its rank error is
    at most ``n / accuracy``.
    """
    micros = F.unix_micros(F.col("DATE_COLLECTED"))
    per = typed_distinct.groupBy(key).agg(
        F.percentile_approx(micros, 0.5, accuracy).alias("_m"),
        F.count(micros).alias("n_times"),
    ).filter(F.col("n_times") > 0)
    return per.select(key, recode.utc_day(F.timestamp_micros("_m")).alias("median_date"), F.col("n_times").cast("long"))


# ---------------------------------------------------------------- panel

def panel_rows(
    daily: DataFrame, entry: DataFrame, entry_after: str = config.ENTRY_AFTER,
) -> DataFrame:
    """Daily tests with arm, entry date, study period and entry period, before the final filter.

    ``daily`` has one row per person and UTC day (``collected_day``). The study
    origin is the earliest entry date among treated test rows: one date,
    computed first and carried as a constant. ``daily`` is read twice, so
    callers pass a materialised table.
    """
    marks = entry.select(F.col("PERSON_ID").alias("_id"), F.col("dose1_date").alias("_d"))
    j = daily.join(marks, daily["PERSON_ID"] == marks["_id"], "left")
    treat = F.col("_id").isNotNull().cast("int")
    rows = j.select(
        *[F.col(c) for c in daily.columns],
        treat.alias("treat"),
        F.when(treat == 1, F.when(F.col("_d") > F.lit(entry_after).cast("date"), F.col("_d"))).alias("dose1_date"),
    )
    first = rows.filter(F.col("treat") == 1).agg(F.min("dose1_date")).first()
    origin = F.lit(first[0] if first else None).cast("date")
    time0 = (F.datediff("collected_day", origin) + 1).cast("int")
    entry_time = F.when(
        F.col("treat") == 1, (F.datediff("dose1_date", origin) + 1).cast("int"),
    ).otherwise(time0 + 1)
    return rows.withColumns({"time0": time0, "entry_time": entry_time})


def study_origin(rows_before_filter: DataFrame) -> DataFrame:
    """The study's day zero: earliest entry date over treated test rows (one row, null if none)."""
    return rows_before_filter.filter(F.col("treat") == 1).agg(F.min("dose1_date").alias("origin"))


def duplicate_periods(rows: DataFrame) -> DataFrame:
    """Audit: rows whose (PERSON_ID, time0) occurs more than once."""
    c = F.count(F.lit(1)).over(Window.partitionBy("PERSON_ID", "time0"))
    return rows.withColumn("_c", c).filter(F.col("_c") > 1).drop("_c")


def keep_panel_rows(rows: DataFrame) -> DataFrame:
    return rows.filter((F.col("time0") > 0) & F.col("entry_time").isNotNull() & (F.col("entry_time") > 0))


def risk_set(panel: DataFrame, lookback: int = 1) -> DataFrame:
    """Treated rows ``lookback`` days before entry, plus control rows in those periods."""
    treated = panel.filter((F.col("treat") == 1) & (F.col("time0") == F.col("entry_time") - lookback))
    periods = treated.select(F.col("time0").alias("_p")).distinct()
    controls = panel.filter(F.col("treat") == 0)
    controls = controls.join(periods, controls["time0"] == periods["_p"], "left_semi")
    return treated.unionByName(controls)


# ---------------------------------------------------------------- scores and matching

def propensity_scores(rows: DataFrame, covariates: list[str], label: str = "treat") -> DataFrame:
    """Maximum-likelihood logistic regression of ``label`` on the covariates; ``score`` is the logit.

    Fitted with MLlib's iteratively reweighted least squares, a distributed
    aggregate per iteration.
    """
    assembler = VectorAssembler(inputCols=covariates, outputCol="_x", handleInvalid="skip")
    data = assembler.transform(rows.withColumn("_y", F.col(label).cast("double")))
    arms = data.groupBy("_y").count().collect()
    if len(arms) < 2:
        # No model can be fitted without both arms; every score is undefined.
        return data.drop("_x", "_y").withColumn("score", F.lit(None).cast("double"))
    glm = GeneralizedLinearRegression(
        family="binomial", link="logit", featuresCol="_x", labelCol="_y",
        linkPredictionCol="score", maxIter=50, tol=1e-10, regParam=0.0,
    )
    model = glm.fit(data)
    return model.transform(data).drop("_x", "_y", "prediction")


def caliper(scored: DataFrame, width: float = 0.2) -> DataFrame:
    """One row: ``width * sqrt((var_t + var_c) / 2)`` from the sample variances of the score per arm."""
    return scored.agg(
        F.var_samp(F.when(F.col("treat") == 1, F.col("score"))).alias("_vt"),
        F.var_samp(F.when(F.col("treat") == 0, F.col("score"))).alias("_vc"),
    ).select((F.lit(width) * F.sqrt((F.col("_vt") + F.col("_vc")) / 2)).alias("caliper"))


def near_control_scores(treated: DataFrame, controls: DataFrame, cal: float | None, k: int = 1) -> DataFrame:
    """The ``k`` nearest control scores of the same period for each treated ``(time0, score)``, within the caliper.

    ``near`` lists them as (difference, score, n): nearest first, the lower of two equally near
    ones first, with the number of control rows. Scores without any are left out; a null
    caliper admits no pair.

    Scores of a period are cut into cells, :data:`CELLS` to a caliper, and sorted inside cells
    only. The ``k`` outermost control scores of a cell are carried to all cells within the caliper.
    """
    width = cal / CELLS if cal else 1.0
    cell = F.floor(F.col("score") / F.lit(width)).cast("long")
    in_order = Window.partitionBy("time0", "_cell").orderBy("score")
    counted = controls.groupBy("time0", "score").agg(F.count(F.lit(1)).alias("n")).withColumn("_cell", cell)
    own = F.struct("score", "n")
    counted = counted.withColumns({
        "_down": F.array_compact(F.array(own, *[F.lag(own, i).over(in_order) for i in range(1, k)])),
        "_up": F.array_compact(F.array(own, *[F.lead(own, i).over(in_order) for i in range(1, k)])),
        "_first": F.lag("score").over(in_order).isNull(), "_last": F.lead("score").over(in_order).isNull(),
    })
    reach = CELLS + 1  # one more, as the caliper and the cells are rounded
    here = F.col("_cell")
    carried = counted.filter("_last").select("time0", F.explode(F.sequence(here + 1, here + reach)).alias("_cell"), F.col("_down").alias("_c")).unionByName(
        counted.filter("_first").select("time0", F.explode(F.sequence(here - reach, here - 1)).alias("_cell"), F.col("_up").alias("_c")),
    ).groupBy("time0", "_cell").agg(F.flatten(F.collect_list("_c")).alias("_carried"))
    wanted = treated.select("time0", "score").distinct().withColumn("_cell", cell).withColumn("_t", F.lit(1))
    both = wanted.unionByName(counted.select("time0", "score", "_cell", "_down", "_up").withColumn("_t", F.lit(0)), allowMissingColumns=True)
    # A control with the very score comes before the treated one, and so counts once, as one below.
    mixed = Window.partitionBy("time0", "_cell").orderBy("score", "_t")
    found = both.withColumns({
        "_below": F.last("_down", ignorenulls=True).over(mixed.rowsBetween(Window.unboundedPreceding, 0)),
        "_above": F.first("_up", ignorenulls=True).over(mixed.rowsBetween(0, Window.unboundedFollowing)),
    }).filter("_t = 1").join(carried, ["time0", "_cell"], "left")
    none = F.array().cast("array<struct<score:double,n:bigint>>")
    every = F.concat(*[F.coalesce(c, none) for c in ("_below", "_above", "_carried")])
    near = F.transform(every, lambda c: F.struct(F.abs(F.col("score") - c["score"]).alias("difference"), c["score"].alias("score"), c["n"].alias("n")))
    near = F.slice(F.array_sort(F.filter(near, lambda c: c["difference"] <= F.lit(cal).cast("double"))), 1, k)
    return found.select("time0", "score", near.alias("near")).filter(F.size("near") > 0)


def match_round(treated: DataFrame, controls: DataFrame, cal: float | None, seed: int = 0) -> DataFrame:
    """One round of pairing; returns pairs ``time0, treat_id, control_id, score_t, score_c, difference``.

    ``treated`` has one row per control that a person may still get, numbered by ``slot``.
    Within a period, the treated rows linked to a control score are ranked by slot,
    distance, then a hash, its controls by a hash, and equal ranks are paired. A control
    paired in several periods keeps one pair: that of the lowest slot, then the closest.
    """
    links = near_control_scores(treated, controls, cal).select("time0", "score", F.get("near", F.lit(0)).alias("_near"))
    t = treated.join(links, ["time0", "score"]).select(
        "time0", F.col("PERSON_ID").alias("treat_id"), "slot", F.col("score").alias("score_t"),
        F.col("_near.score").alias("score_c"), F.col("_near.difference").alias("difference"),
    )
    bucket = ["time0", "score_c"]
    t = with_rank(t, bucket, ["slot", "difference", "score_t"], F.xxhash64(F.lit(seed), "treat_id"), "treat_id")
    c = controls.select("time0", F.col("PERSON_ID").alias("control_id"), F.col("score").alias("score_c"))
    c = with_rank(c, bucket, [], F.xxhash64(F.lit(seed), "time0", "control_id"), "control_id")
    pairs = t.join(c, [*bucket, "_r"])
    best = F.min_by(
        F.struct("time0", "treat_id", "score_t", "score_c", "difference"),
        F.struct("slot", "difference", "time0", "treat_id"),
    )
    return pairs.groupBy("control_id").agg(best.alias("_p")).select(
        "_p.time0", "_p.treat_id", "control_id", "_p.score_t", "_p.score_c", "_p.difference",
    )


def caliper_value(cal: DataFrame) -> float | None:
    """The caliper as a number, from the one-row table :func:`caliper` returns."""
    row = cal.first()
    return None if row is None else row[0]


def rolling_match(scored: DataFrame, cal: DataFrame, checkpoint, seed: int = 0, num_matches: int = 1) -> DataFrame:
    """Match treated rows to up to ``num_matches`` controls each, none used twice, until no eligible pair is left.

    Everyone's first control goes before anyone's second, where both look for the same ones.
    ``scored`` should already be materialised (it is read once per round).
    ``cal`` is the one-row caliper table. ``checkpoint`` materialises a
    DataFrame and returns it (e.g. ``df.checkpoint()`` into the cluster's
    shared checkpoint folder). Each round's pairs are written once; the rows
    still open are the inputs minus the pairs so far, a union of written
    tables, so the lineage of a round never grows and a lost executor
    recomputes one round.
    """
    width = caliper_value(cal)
    treated0 = scored.filter(F.col("treat") == 1).select("time0", "PERSON_ID", "score")
    controls0 = scored.filter(F.col("treat") == 0).select("time0", "PERSON_ID", "score")
    rounds: list[DataFrame] = []
    treated, controls = treated0.withColumn("slot", F.explode(F.sequence(F.lit(1), F.lit(num_matches)))), controls0
    while True:
        pairs = checkpoint(match_round(treated, controls, width, seed + len(rounds)))
        if pairs.isEmpty():
            break
        rounds.append(pairs)
        matched = _union_all(rounds)
        treated = _open_slots(treated0, matched, num_matches)
        controls = _without(controls0, matched, "control_id")
    if not rounds:
        return scored.sparkSession.createDataFrame(
            [], "time0 int, treat_id bigint, control_id bigint, score_t double, score_c double, difference double",
        )
    return _union_all(rounds)


def _open_slots(treated: DataFrame, matched: DataFrame, num_matches: int) -> DataFrame:
    """A row for each control that a treated person may still get."""
    got = matched.groupBy(F.col("treat_id").alias("_id")).agg(F.count(F.lit(1)).cast("int").alias("_got"))
    so_far = F.coalesce(F.col("_got"), F.lit(0))
    left = treated.join(got, treated["PERSON_ID"] == got["_id"], "left").filter(so_far < num_matches)
    return left.select(*treated.columns, F.explode(F.sequence(so_far + 1, F.lit(num_matches))).alias("slot"))


def match_with_replacement(scored: DataFrame, cal: DataFrame, num_matches: int = 1, seed: int = 0) -> DataFrame:
    """The ``num_matches`` nearest controls of each treated row within the caliper, or all if there are fewer.

    A control may serve any number of people. Where a score has more controls than needed, each
    person starts at another one by a hash, so that all are used about equally often. Columns
    as those of :func:`rolling_match`.
    """
    treated = scored.filter(F.col("treat") == 1).select("time0", "PERSON_ID", "score")
    controls = scored.filter(F.col("treat") == 0).select("time0", "PERSON_ID", "score")
    near = near_control_scores(treated, controls, caliper_value(cal), num_matches)
    t = treated.join(near, ["time0", "score"]).select(
        "time0", F.col("PERSON_ID").alias("treat_id"), F.col("score").alias("score_t"), "near", F.posexplode("near").alias("_i", "_near"),
    )
    nearer = F.aggregate(F.slice("near", F.lit(1), F.col("_i")), F.lit(0).cast("long"), lambda total, x: total + x["n"])
    take = F.least(F.col("_near.n"), F.lit(num_matches) - nearer).cast("int")
    t = t.withColumn("_take", take).filter("_take > 0").withColumn("_j", F.explode(F.sequence(F.lit(1), F.col("_take"))))
    place = F.pmod(F.xxhash64(F.lit(seed), "treat_id") % F.col("_near.n") + F.col("_j"), F.col("_near.n")) + 1
    t = t.select(
        "time0", "treat_id", "score_t", F.col("_near.score").alias("score_c"), F.col("_near.difference").alias("difference"), place.alias("_r"),
    )
    c = controls.select("time0", F.col("PERSON_ID").alias("control_id"), F.col("score").alias("score_c"))
    c = with_rank(c, ["time0", "score_c"], [], F.xxhash64(F.lit(seed), "time0", "control_id"), "control_id")
    return t.join(c, ["time0", "score_c", "_r"]).select("time0", "treat_id", "control_id", "score_t", "score_c", "difference")


def _without(rows: DataFrame, matched: DataFrame, key: str) -> DataFrame:
    """Rows of people not yet matched; the null id is one person like any other."""
    used = matched.select(F.col(key).alias("_used"))
    return rows.join(used, rows["PERSON_ID"].eqNullSafe(used["_used"]), "left_anti")


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def balance(scored: DataFrame, pairs: DataFrame, covariates: list[str]) -> DataFrame:
    """Counts and covariate mean and SD per arm, before matching and among matched rows.

    Rows: ``stage`` (``before``/``after``), ``treat``, ``n``, ``n_matched``,
    ``n_unmatched`` and ``<cov>_mean``/``<cov>_sd`` for each covariate.
    """
    t_ids = pairs.select("time0", F.col("treat_id").alias("PERSON_ID"))
    c_ids = pairs.select("time0", F.col("control_id").alias("PERSON_ID"))
    both = t_ids.unionByName(c_ids).select(F.col("time0").alias("_t"), F.col("PERSON_ID").alias("_p"), F.lit(1).alias("_m"))
    flagged = scored.join(both, (F.col("time0") == F.col("_t")) & F.col("PERSON_ID").eqNullSafe(F.col("_p")), "left").drop("_t", "_p")
    matched = flagged.filter(F.col("_m") == 1)
    stats = []
    for cov in covariates:
        stats += [F.avg(cov).alias(f"{cov}_mean"), F.stddev_samp(cov).alias(f"{cov}_sd")]
    before = flagged.groupBy("treat").agg(
        F.count(F.lit(1)).alias("n"), F.count("_m").alias("n_matched"), *stats,
    )
    after = matched.groupBy("treat").agg(F.count(F.lit(1)).alias("n"), F.count(F.lit(1)).alias("n_matched"), *stats)
    cols = ["treat", "n", "n_matched", *[c for cov in covariates for c in (f"{cov}_mean", f"{cov}_sd")]]
    out = before.select(F.lit("before").alias("stage"), *cols).unionByName(after.select(F.lit("after").alias("stage"), *cols))
    return out.withColumn("n_unmatched", F.col("n") - F.col("n_matched"))

