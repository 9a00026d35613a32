import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from testtrail.operators import matching as M
from testtrail.plans import matching as plans
from tests.helpers import raw_lab_rows


def _ckpt(df):
    return df.checkpoint(eager=True)


def test_split_half_exact_and_reproducible(spark):
    ids = spark.range(0, 1001).withColumnRenamed("id", "PERSON_ID").union(spark.createDataFrame([(None,)], "PERSON_ID long"))
    a = M.split_half(ids, "PERSON_ID", seed=7)
    b = M.split_half(ids, "PERSON_ID", seed=7)
    c = M.split_half(ids, "PERSON_ID", seed=8)
    assert a.count() == 1002
    assert a.filter("treat = 1").count() == 501
    def rows(d):
        return sorted((r[0] if r[0] is not None else -1, r[1]) for r in d.collect())
    assert rows(a) == rows(b)
    assert rows(a) != rows(c)


def test_exact_median_day(spark):
    schema = "src_order long, PERSON_ID long, DATE_COLLECTED timestamp"
    rows = [
        (1, 1, dt.datetime(2021, 1, 1)), (2, 1, dt.datetime(2021, 1, 4)),
        (3, 2, dt.datetime(2021, 1, 1)), (4, 2, dt.datetime(2021, 1, 4)), (5, 2, None),
        (6, 3, dt.datetime(2021, 2, 1)), (7, 3, dt.datetime(2021, 2, 9)), (8, 3, dt.datetime(2021, 2, 3)),
        (8, 3, dt.datetime(2021, 2, 3)),
    ]
    df = spark.createDataFrame(rows, schema)
    for seconds in (10**11, 3_600):
        got = {r[0]: r[1] for r in M.median_collection_day(df, slice_seconds=seconds).collect()}
        assert got == {1: dt.date(2021, 1, 2), 2: None, 3: dt.date(2021, 2, 3)}, seconds


def test_treated_people_without_a_date_are_no_controls(spark):
    day = dt.date(2021, 1, 10)
    daily = spark.createDataFrame(
        [(1, 1, day, 0), (2, 2, day, 1), (3, 3, day, 0)], "src_order long, PERSON_ID long, collected_day date, RESULT_num int",
    )
    entry = spark.createDataFrame([(1, dt.date(2021, 1, 10)), (2, None)], "PERSON_ID long, dose1_date date")
    kept = M.keep_panel_rows(M.panel_rows(daily, entry)).select("PERSON_ID", "treat", "time0", "entry_time")
    assert sorted(tuple(r) for r in kept.collect()) == [(1, 1, 1, 1), (3, 0, 1, 2)]


def test_rank_over_buckets_equals_one_window(spark):
    rows = spark.range(3_000).select(
        (F.col("id") % 3).alias("g"), (F.col("id") % 2 / 10).alias("d"), F.when(F.col("id") > 0, F.col("id")).alias("pid"),
    )
    digest = F.xxhash64(F.lit(5), "pid")
    plain = rows.withColumn("_r", F.row_number().over(Window.partitionBy("g").orderBy("d", digest, "pid")))
    ranked = M.with_rank(rows, ["g"], ["d"], digest, "pid")
    assert ranked.count() == 3_000
    assert ranked.select(plain.columns).exceptAll(plain.select(plain.columns)).isEmpty()


def _scored(spark, rows):
    return spark.createDataFrame(rows, "time0 int, PERSON_ID long, score double, treat int")


def _check_invariants(scored, pairs, caliper):
    p = pairs.collect()
    assert len({r["treat_id"] for r in p}) == len(p)
    assert len({r["control_id"] for r in p}) == len(p)
    rows = scored.collect()
    t_rows = {(r["time0"], r["PERSON_ID"]): r["score"] for r in rows if r["treat"] == 1}
    c_rows = {(r["time0"], r["PERSON_ID"]): r["score"] for r in rows if r["treat"] == 0}
    for r in p:
        st, sc = t_rows[(r["time0"], r["treat_id"])], c_rows[(r["time0"], r["control_id"])]
        assert abs(st - sc) <= caliper + 1e-12
    used_t = {r["treat_id"] for r in p}
    used_c = {r["control_id"] for r in p}
    for (tp, tid), st in t_rows.items():
        if tid in used_t:
            continue
        for (cp, cid), sc in c_rows.items():
            assert not (cp == tp and cid not in used_c and abs(st - sc) <= caliper), "matching is not maximal"


def test_one_control_shared_by_two_periods(spark):
    scored = _scored(spark, [(1, 10, 0.5, 1), (2, 11, 0.5, 1), (1, 99, 0.5, 0), (2, 99, 0.5, 0)])
    cal = spark.createDataFrame([(0.1,)], "caliper double")
    pairs = M.rolling_match(scored, cal, _ckpt)
    assert pairs.count() == 1


def test_rolling_match_invariants(spark):
    rows = []
    pid = 0
    for period in range(1, 6):
        for k in range(7):
            pid += 1
            rows.append((period, pid, float(k % 3) * 0.3, 1))
    for c in range(1000, 1012):
        for period in range(1, 6):
            if (c + period) % 2 == 0:
                rows.append((period, c, float(c % 4) * 0.3, 0))
    scored = _scored(spark, rows)
    cal = spark.createDataFrame([(0.35,)], "caliper double")
    pairs = M.rolling_match(scored, cal, _ckpt)
    _check_invariants(scored, pairs, 0.35)
    assert pairs.count() > 0


def test_propensity_scores_match_group_log_odds(spark):
    rows = [(1, i, 1, 1) for i in range(3)] + [(1, 10 + i, 1, 0) for i in range(5)] \
        + [(1, 20 + i, 0, 1) for i in range(2)] + [(1, 30 + i, 0, 0) for i in range(10)]
    df = spark.createDataFrame(rows, "time0 int, PERSON_ID long, RESULT_num int, treat int")
    got = {r[0]: r[1] for r in M.propensity_scores(df, ["RESULT_num"]).select("RESULT_num", "score").distinct().collect()}
    assert abs(got[1] - (-0.510826)) < 1e-5
    assert abs(got[0] - (-1.609438)) < 1e-5


def test_risk_set(spark):
    panel = spark.createDataFrame(
        [(1, 1, 1, 5, 6), (2, 1, 1, 3, 6), (3, 2, 0, 5, 6), (4, 3, 0, 4, 5), (5, 4, 1, 7, 9)],
        "src_order long, PERSON_ID long, treat int, time0 int, entry_time int",
    )
    assert sorted(r[0] for r in M.risk_set(panel).select("src_order").collect()) == [1, 3]


def _random_scores(seed, treated, controls, periods, scores):
    """Treated people in one period each, controls in several, the person without an id among them."""
    rng = random.Random(seed)
    value = (lambda: rng.choice([0.1, 0.4, 0.45])) if scores == "few" else (lambda: rng.gauss(0, 1))
    rows = [(rng.randint(1, periods), i, value(), 1) for i in range(treated)]
    for c in range(controls):
        rows += [(p, None if c == 0 else 1000 + c, value(), 0) for p in range(1, periods + 1) if rng.random() < 0.6]
    return rows


@pytest.mark.parametrize("scores", ["few", "many"])
@pytest.mark.parametrize("k", [1, 3])
def test_near_control_scores_are_those_of_a_plain_search(spark, scores, k):
    rows = _random_scores(k, 80, 60, 3, scores)
    frame = _scored(spark, rows)
    for cal in (0.0, 0.05, 0.7):
        want = {}
        for period, _, score, treat in rows:
            if treat:
                n = Counter(s for p, _, s, t in rows if not t and p == period and abs(s - score) <= cal)
                near = sorted((abs(s - score), s, c) for s, c in n.items())[:k]
                if near:
                    want[period, score] = near
        found = M.near_control_scores(frame.filter("treat = 1"), frame.filter("treat = 0"), cal, k).collect()
        assert {(r.time0, r.score): [tuple(x) for x in r.near] for r in found} == want
    assert M.near_control_scores(frame.filter("treat = 1"), frame.filter("treat = 0"), None).count() == 0


@pytest.mark.parametrize("scores", ["few", "many"])
def test_match_sets_keep_their_laws(spark, scores):
    cal = 0.3
    for seed in range(1):
        rows = _random_scores(seed, 40, 50, 4, scores)
        frame, width = _scored(spark, rows), spark.createDataFrame([(cal,)], "caliper double")
        candidates = {t: {} for _, t, _, treat in rows if treat}
        for period, t, score, treat in rows:
            if treat:
                candidates[t] = {c: abs(s - score) for p, c, s, other in rows if not other and p == period and abs(s - score) <= cal}
        again, once = {t: {} for t in candidates}, {t: {} for t in candidates}
        for found, pairs in ((again, M.match_with_replacement(frame, width, 3)), (once, M.rolling_match(frame, width, _ckpt, num_matches=3))):
            for r in pairs.collect():
                assert r.control_id not in found[r.treat_id]
                assert candidates[r.treat_id][r.control_id] == pytest.approx(r.difference)
                found[r.treat_id][r.control_id] = r.difference
        for t, near in candidates.items():
            assert len(again[t]) == min(3, len(near))
            assert sorted(again[t].values()) == pytest.approx(sorted(near.values())[:3])
        used = [c for found in once.values() for c in found]
        assert len(used) == len(set(used))
        assert all(len(once[t]) == 3 or not set(near) - set(used) for t, near in candidates.items())


def test_no_sort_covers_a_whole_period(spark):
    frame = _scored(spark, _random_scores(1, 5, 5, 2, "many"))
    plan = M.near_control_scores(frame.filter("treat = 1"), frame.filter("treat = 0"), 0.3)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if " Window " in f" {line}"]
    assert windows and all("_cell" in line.rsplit("], [", 2)[-2] for line in windows)


def test_stand_in_entry_dates_are_computed_once(spark, scratch, monkeypatch):
    pcr = "CoViD19 RT-PCR"
    raw_lab_rows(spark, [(i, "a_1.csv", i % 4, i, f"3/{i}/2020 8:00:00", "NEG", pcr) for i in range(1, 13)]).write.parquet(f"{scratch}/lab_tests.parquet")
    monkeypatch.setattr(plans, "matched_cohort", lambda spark, data_dir, entry: entry)
    entry = plans.matched_cohort_mock_entry(spark, scratch)
    assert entry.count() == 2
    assert not any("lab_tests" in f for f in entry.inputFiles())
