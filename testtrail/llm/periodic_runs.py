"""Runs of words that repeat with a fixed period, found in whole texts, and texts without the repeats.

A run is a stretch of words in which words ``period`` apart are equal, with the smallest such
period, at least two periods and :data:`SHORTEST` words long, and as long as the text allows.
A word is anything between spaces and the characters U+0009 to U+000D.

Two equal stretches whose neighbours differ on both sides are a maximal pair. One whose places
lie no farther apart than it is long is a run as it stands: the distance is its period, and
there is nothing to extend. To find these pairs, a text's suffixes are sorted and the intervals
of their common prefixes are gone through from the longest prefix to the shortest. Each
interval holds its places in order, all together and by the word to their left. When two
intervals meet, each place of the smaller one looks in the other for places near enough, and
passes over those with the same word to the left, where the stretch could still be extended.

Only texts in which six words in a row occur twice can have runs; the others are done with
after this test. A null or empty text has no runs. Documents are read one by one: null ids,
repeated rows and further columns change nothing for the others.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from testtrail.llm.words import combine

SHORTEST = 12
#: Texts handled at once.
ROWS = 256
RUNS = T.ArrayType(T.StructType([T.StructField(c, T.LongType(), False) for c in ("start", "length", "period")]), False)


def sorted_suffixes(items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all suffixes in order, and the common prefix of each with the one before it.

    Suffixes are ranked by their first 1, 2, 4, ... items until no two are equal; the ranks of
    all steps then give the common prefixes.
    """
    n, step = len(items), 1
    ranks = [np.append(items, -1).astype(np.int64)]
    while True:
        rank = ranks[-1]
        ahead = np.full(n, -1, dtype=np.int64)
        ahead[: max(0, n - step)] = rank[step:n]
        key = rank[:n] * (rank.max() + 2) + ahead + 1
        order = np.argsort(key, kind="stable")
        new = np.empty(n + 1, dtype=np.int64)
        new[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        new[n] = -1
        if new[order[-1]] == n - 1:
            break
        ranks.append(new)
        step *= 2
    common, left, right = np.zeros(n, dtype=np.int64), order[:-1].copy(), order[1:].copy()
    for k in range(len(ranks) - 1, -1, -1):
        same = (ranks[k][left] == ranks[k][right]) & (ranks[k][left] >= 0)
        common[1:][same] += 1 << k
        left[same] += 1 << k
        right[same] += 1 << k
    return order, common


class _Places:
    """Places of one interval in order: all of them, and those after each word."""

    __slots__ = ("all", "after")

    def __init__(self, place: int, word: int):
        self.all, self.after = [place], {word: [place]}


def _near(places: list[int], same: list[int], at: int, farthest: int) -> list[int]:
    """The places within ``farthest`` of ``at`` that are not in ``same``, a part of them.

    A stretch that holds as many of ``same`` as of all is passed over as a whole, any other is halved.
    """
    found = []
    stretches = [(
        bisect_left(places, at - farthest), bisect_left(places, at + farthest + 1),
        bisect_left(same, at - farthest), bisect_left(same, at + farthest + 1),
    )]
    while stretches:
        low, high, same_low, same_high = stretches.pop()
        if same_low == same_high:
            found += places[low:high]
        elif high - low > same_high - same_low:
            middle = (low + high) // 2
            same_middle = bisect_left(same, places[middle], same_low, same_high)
            stretches += (low, middle, same_low, same_middle), (middle, high, same_middle, same_high)
    return found


def find_runs(items: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a sequence of numbers from 0 on, by start, then period."""
    least = (shortest + 1) // 2
    if len(items) < shortest or len(np.unique(combine(items.astype(np.uint64), least))) == len(items) - least + 1:
        return []
    order, common = sorted_suffixes(items)
    before = np.concatenate(([-1], items[:-1]))[order].tolist()
    order, common = order.tolist(), common.tolist()
    found: dict[tuple[int, int], int] = {}

    def joined(a: _Places, b: _Places, length: int) -> _Places:
        """Both sets as one; pairs across them have ``length`` items in common."""
        if len(a.all) < len(b.all):
            a, b = b, a
        for word, places in b.after.items():
            same = a.after.get(word, [])
            if len(same) < len(a.all):
                for place in places:
                    for other in _near(a.all, same, place, length):
                        period = abs(place - other)
                        if period + length >= shortest:
                            whole = min(place, other), period + length
                            found[whole] = min(period, found.get(whole, period))
        for word, places in b.after.items():
            mine = a.after.setdefault(word, [])
            for place in places:
                insort(mine, place)
                insort(a.all, place)
        return a

    waiting: list[tuple[int, _Places]] = []
    now = _Places(order[0], before[0])
    for place, word, length in zip(order[1:], before[1:], common[1:]):
        if length >= least or waiting:
            while waiting and waiting[-1][0] >= length:
                longer, places = waiting.pop()
                now = joined(places, now, longer)
            if length >= least:
                waiting.append((length, now))
        now = _Places(place, word)
    while waiting:
        longer, places = waiting.pop()
        now = joined(places, now, longer)
    return sorted((start, length, period) for (start, length), period in found.items())


def numbered(words: Sequence[bytes]) -> np.ndarray:
    """A number for each word, the same for equal words."""
    numbers: dict[bytes, int] = {}
    return np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)


def first_periods(words: Sequence[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run repeats: each run's first period stays, unless another run repeats it."""
    if not runs:
        return list(words)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


def with_runs(
    docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", runs_col: str = "runs", collapsed_col: str = "collapsed", shortest: int = SHORTEST,
) -> DataFrame:
    """One row per document: its id, its runs by start, then period, and its kept words joined by one space."""

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for some in (part.slice(i, ROWS) for i in range(0, len(part), ROWS)):
                runs, texts = [], []
                for text in some.column(1):
                    words = (text.as_py() or "").encode().split()
                    own = find_runs(numbered(words), shortest) if len(words) >= shortest else []
                    runs.append([dict(zip(("start", "length", "period"), r)) for r in own])
                    texts.append(b" ".join(first_periods(words, own)))
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(runs, _ARROW_RUNS), pa.array(texts, pa.binary()).cast(pa.string())], names=["id", "runs", "collapsed"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(read, schema).toDF(id_col, runs_col, collapsed_col)


_ARROW_RUNS = pa.list_(pa.field("element", pa.struct([pa.field(c, pa.int64(), False) for c in ("start", "length", "period")]), False))
