"""Runs of repeated words against a search over all periods, on texts made up for the test."""

import random
import re

import numpy as np
import pytest

from testtrail.llm import periodic_runs


def plain_runs(items, shortest):
    """For each period, the stretches where items that far apart are equal; the smallest period of each stretch."""
    found = {}
    for period in range(len(items) // 2, 0, -1):
        start = 0
        for i in range(period, len(items) + 1):
            if i == len(items) or items[i] != items[i - period]:
                if i - start >= max(shortest, 2 * period):
                    found[start, i - start] = period
                start = i + 1 - period
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(rng, size, signs):
    items = []
    while len(items) < size:
        if items and rng.random() < 0.4:
            period = rng.randint(1, min(len(items), 12))
            for _ in range(rng.randint(1, 30)):
                items.append(items[-period])
        else:
            items.append(rng.randrange(signs))
    return items


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_runs_equal_those_of_a_plain_search(shortest):
    rng = random.Random(shortest)
    for _ in range(1200):
        items = repetitive(rng, rng.randint(0, 90), rng.choice([1, 2, 3, 5]))
        assert periodic_runs.find_runs(np.array(items, dtype=np.int64), shortest) == plain_runs(items, shortest), items


def test_long_texts():
    assert periodic_runs.find_runs(np.zeros(30_000, dtype=np.int64)) == [(0, 30_000, 1)]
    assert periodic_runs.find_runs(np.arange(50_000) % 9_000) == [(0, 50_000, 9_000)]
    assert periodic_runs.find_runs(np.arange(50_000)) == []


def test_documents(spark):
    rng = random.Random(9)
    texts = ["".join(f"w{x}" + rng.choice([" ", "\n", " \t", "\x0b"]) for x in repetitive(rng, rng.randint(0, 80), 4)) for _ in range(60)]
    texts += [None, "", " \n ", "No repeats here", "É a " * 9, "É a " * 9, "x y " * 12]
    rows = [(i if i else None, t, "runs") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = {r.doc_id or 0: r for r in periodic_runs.with_runs(docs).collect()}
    assert len(found) == len(rows)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words, 12)
        repeats = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in repeats)
    assert periodic_runs.with_runs(docs.limit(0)).count() == 0
