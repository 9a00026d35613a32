"""Logistic regression with standard errors, also where some coefficients have no finite value.

The model is fitted by Newton's method. Each step sums the gradient and the information matrix
over the data, a small matrix per task. A term has no finite, unique coefficient if it never
varies, if others determine it, or if it tells the outcome for sure. The likelihood then has a
direction along which it is flat or rises for ever, and the information along it vanishes while
the other coefficients settle. Terms with a part in such a direction are reported without values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Information, in observations, below which a direction counts as flat, and the steps until it is reached at the latest.
FLAT, STEPS = 1e-6, 80


class Term(NamedTuple):
    """A term's coefficient and standard error; NaN without a finite, unique coefficient."""

    coefficient: float
    std_error: float


def grouped(people: DataFrame, outcome: str, terms: list[str], by: str) -> DataFrame:
    """People without a null outcome or term, counted by model and equal terms: ``n`` and those with outcome 1, ``hits``."""
    known = people.dropna(subset=[outcome, *terms])
    return known.groupBy(by, *[F.col(t).cast("double").alias(t) for t in terms]).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(outcome) == 1).alias("hits"),
    )


def fit(counts: DataFrame, terms: list[str], by: str) -> dict[str, tuple[int, list[Term]]]:
    """For each model in ``by``: the number of people, and its terms in order.

    ``counts`` comes from :func:`grouped` and is read once per step for all models together, so
    callers pass a written table.
    """
    size = len(terms) + 1
    stats = counts.groupBy(by).agg(F.sum("n").alias("n"), *[F.max(F.abs(t)).alias(f"_{i}") for i, t in enumerate(terms)]).collect()
    people = {r[by]: r["n"] for r in stats}
    scale = np.array([1.0, *[max((r[f"_{i}"] or 0.0) for r in stats) or 1.0 for i in range(len(terms))]]) if stats else np.ones(size)
    beta = {name: np.zeros(size) for name in people}
    info: dict[str, np.ndarray] = {}
    open_ = set(people)
    for _ in range(STEPS):
        if not open_:
            break
        for name, sums in _sums(counts.filter(F.col(by).isin(*open_)), terms, by, scale, beta).items():
            info[name], gradient = sums[:, :size], sums[:, size]
            values, vectors = np.linalg.eigh(info[name])
            firm = values > _flat(people[name])
            change = vectors[:, firm] @ (vectors[:, firm].T @ gradient / values[firm])
            change *= min(1.0, 8 / max(np.abs(change).max(initial=0), 1e-300))
            beta[name] = beta[name] + change
            if np.abs(change).max(initial=0) < 1e-11 * max(1.0, np.abs(beta[name]).max()):
                open_.discard(name)
    return {name: (n, _terms(beta[name], info[name], scale, n)) for name, n in people.items()}


def _flat(n: int) -> float:
    return max(FLAT, 1e-13 * n)


def _terms(beta: np.ndarray, info: np.ndarray, scale: np.ndarray, n: int) -> list[Term]:
    values, vectors = np.linalg.eigh(info)
    firm = values > _flat(n)
    variance = (np.square(vectors[:, firm]) / values[firm]).sum(axis=1)
    fixed = np.abs(vectors[:, ~firm]).max(axis=1, initial=0) < 1e-4
    return [Term(float(b / s), float(math.sqrt(v) / s)) if ok else Term(math.nan, math.nan) for b, v, s, ok in zip(beta[1:], variance[1:], scale[1:], fixed[1:])]


def _sums(counts: DataFrame, terms: list[str], by: str, scale: np.ndarray, beta: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Information matrix and gradient of each model, side by side."""
    size = len(terms) + 1

    def one(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for part in parts:
            for name, rows in part.groupby(by):
                x = np.column_stack([np.ones(len(rows)), rows[terms].to_numpy(float)]) / scale
                chance = 1 / (1 + np.exp(-np.clip(x @ beta[name], -700, 700)))
                n, hits = rows["n"].to_numpy(float), rows["hits"].to_numpy(float)
                made = np.column_stack([x.T @ (x * (n * chance * (1 - chance))[:, None]), x.T @ (hits - n * chance)])
                total[name] = total.get(name, 0.0) + made
        yield pd.DataFrame({"name": list(total), "sums": [t.tobytes() for t in total.values()]})

    found: dict[str, np.ndarray] = {}
    for r in counts.mapInPandas(one, "name string, sums binary").collect():
        found[r["name"]] = found.get(r["name"], 0.0) + np.frombuffer(r["sums"]).reshape(size, size + 1)
    return found


def odds_ratio(term: Term, confidence: float = 0.95) -> tuple[float | None, ...]:
    """Odds ratio, the coefficient's standard error, the ratio's interval and the two-sided normal p-value; nulls without a coefficient."""
    if math.isnan(term.coefficient):
        return (None,) * 5
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    b, error = term
    bounds = (math.exp(min(700.0, b + side * z * error)) for side in (0, -1, 1))
    ratio, lower, upper = bounds
    return ratio, error, lower, upper, math.erfc(abs(b / error) / math.sqrt(2))
