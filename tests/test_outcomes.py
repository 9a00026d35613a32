"""Curves and the risk model against plain versions, on people made up for the test."""

import datetime as dt
import math

import numpy as np
import pytest

from testtrail.operators import entity as E
from testtrail.operators import history as H
from testtrail.operators import logistic
from testtrail.operators import survival as S
from testtrail.plans import outcomes
from tests.helpers import BASE, valid_rows


def plain_curve(rows):
    """(day, at risk, events, survival, standard error) of (day, event, weight) rows."""
    out, survival, spread = [], 1.0, 0.0
    for day in sorted({d for d, event, _ in rows if event}):
        n = sum(w for d, _, w in rows if d >= day)
        events = sum(w for d, event, w in rows if event and d == day)
        survival *= 1 - events / n
        spread += events / (n * (n - events)) if n > events else 0
        out.append((day, n, events, survival, survival * math.sqrt(spread) if survival > 0 else None))
    return out


@pytest.mark.parametrize("weighted", [False, True])
def test_product_limit(spark, weighted):
    rng = np.random.default_rng(3)
    rows = [(g, int(rng.integers(0, 12)), bool(rng.random() < 0.6), float(rng.integers(1, 5)) if weighted else 1.0) for g in "ab" for _ in range(50)]
    rows += [("c", 4, False, 1.0), ("d", 3, True, 1.0), ("d", None, True, 1.0)]
    frame = spark.createDataFrame(rows, "g string, day int, event boolean, w double")
    found = S.product_limit(frame, ["g"], frame["w"] if weighted else None).orderBy("g", "day").collect()
    for g in "abcd":
        want = plain_curve([(d, e, w) for k, d, e, w in rows if k == g and d is not None])
        got = [(r.day, r.at_risk, r.events, r.survival, r.std_error) for r in found if r.g == g]
        assert len(got) == len(want)
        for a, b in zip(got, want):
            assert a == pytest.approx(b), g


def test_follow_up_by_hand(spark):
    """One test a day: cleared after two days and positive again three later; never cleared; cleared and followed for one day."""
    histories = {1: [0, 1, 1, 0, 0, 0, 1], 2: [1, 1, 1], None: [1, 0, 0]}
    kept = H.anchored(H.histories(valid_rows(spark, histories)))
    found = outcomes.follow_up(outcomes.run_times(kept)).select(E.key_column("PERSON_ID"), "outcome", "day", "event").collect()
    assert {tuple(r) for r in found} == {
        (1, "clearance", 2, True), (1, "relapse", 3, True), (2, "clearance", 2, False), (None, "clearance", 1, True), (None, "relapse", 1, False),
    }


def test_first_later_positive_by_hand(spark):
    tests = valid_rows(spark, {1: [1, 0, 0, 1, 0], 2: [1], None: [0, 0, 1]}, step_hours=12)
    found = {(r["_kv"] if not r["_kn"] else None, (r.collected_day - BASE.date()).days): (r.next_positive, r.last_day) for r in S.first_later_positive(tests).collect()}
    day = lambda n: BASE.date() + dt.timedelta(days=n)
    assert found == {
        (1, 0): (day(1), day(2)), (1, 1): (None, day(2)), (1, 2): (None, day(2)),
        (2, 0): (None, day(0)), (None, 0): (day(1), day(1)), (None, 1): (None, day(1)),
    }


def _people(n=4000):
    """Age and four flags: ``b`` regular, ``never`` 0 for all, ``sure`` without any event, ``twin`` equal to ``other``."""
    rng = np.random.default_rng(4)
    age, b, sure, other = rng.integers(20, 90, n), rng.random(n) < 0.4, rng.random(n) < 0.05, rng.random(n) < 0.3
    chance = 1 / (1 + np.exp(-(-2 + 0.02 * age + 0.7 * b - 0.4 * other)))
    y = (rng.random(n) < chance) & ~sure
    return [(int(o), float(a), int(x), 0, int(s), int(t), int(t)) for o, a, x, s, t in zip(y, age, b, sure, other)]


def _newton(x, y):
    x, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        info = x.T @ (x * (p * (1 - p))[:, None])
        beta = beta + np.linalg.solve(info, x.T @ (y - p))
    return beta[1:], np.sqrt(np.diag(np.linalg.inv(info)))[1:]


def test_terms_without_finite_coefficients_leave_the_others_right(spark):
    rows, terms = _people(), ["age", "b", "never", "sure", "other", "twin"]
    frame = spark.createDataFrame([("m", *r) for r in rows] + [("m", None, 1.0, 0, 0, 0, 0, 0), ("m", 1, None, 0, 0, 0, 0, 0)], f"model string, y int, age double, {', '.join(t + ' int' for t in terms[1:])}")
    n, alone = logistic.fit(logistic.grouped(frame, "y", ["age", "b", "never", "sure", "other"], "model").cache(), ["age", "b", "never", "sure", "other"], "model")["m"]
    data = np.array([r for r in rows if not r[4]], dtype=float)  # those that ``sure`` decides tell nothing about the rest
    beta, error = _newton(data[:, [1, 2, 5]], data[:, 0])
    assert n == len(rows) and all(math.isnan(alone[i].coefficient) for i in (2, 3))
    assert [alone[i].coefficient for i in (0, 1, 4)] == pytest.approx(beta, rel=1e-6)
    assert [alone[i].std_error for i in (0, 1, 4)] == pytest.approx(error, rel=1e-6)
    _, both = logistic.fit(logistic.grouped(frame, "y", terms, "model").cache(), terms, "model")["m"]
    assert [math.isnan(t.coefficient) for t in both] == [False, False, True, True, True, True]
    assert logistic.fit(logistic.grouped(frame.limit(0), "y", terms, "model"), terms, "model") == {}


def test_odds_ratio_by_hand():
    ratio, error, lower, upper, p = logistic.odds_ratio(logistic.Term(math.log(2), math.log(2) / 1.959963984540054))
    assert (ratio, lower, upper, p) == pytest.approx((2, 1, 4, 0.05)) and error > 0
    assert logistic.odds_ratio(logistic.Term(math.nan, math.nan)) == (None,) * 5
