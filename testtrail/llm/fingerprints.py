"""Document fingerprints as sums of wide vectors hashed from paragraphs.

A paragraph (a line with text) has a vector of two parts: ``EXACT`` 64-bit numbers hashed
from the whole paragraph, and ``ALIKE`` 32-bit counters that its runs of ``RUN`` bytes raise
or lower. A document's fingerprint is the sum of its paragraphs' vectors, modulo 2**64 and
2**32. So the order of paragraphs does not matter, and a paragraph is added or taken out by
adding or subtracting its vector (:func:`combined`). Equal numbers in the first part mean the
same paragraphs; the angle between the counters tells how much two documents share.

A null text counts as empty and has the zero vector. Repeated rows get equal fingerprints.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from testtrail.llm import words

EXACT, ALIKE, RUN = 16, 256, 8
_LANES = words.mix(np.arange(1, EXACT + 1, dtype=np.uint64))
_BYTES = words.mix(np.arange(77, 77 + 256, dtype=np.uint64))
_BASE = 0xD1342543DE82EF95


def vectors(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Both parts of the sums, a row for each text."""
    data = [t.encode("utf-8", "replace") for t in texts]
    n, held = len(texts), np.frombuffer(b"\n".join(data) + b"\n", dtype=np.uint8)
    of = np.repeat(np.arange(n), [len(d) + 1 for d in data])
    sums = np.zeros(len(held) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[held] * words._power(_BASE, len(held)), out=sums[1:])
    back = words._power(pow(_BASE, -1, 1 << 64), len(held) + 1)
    ends = np.flatnonzero(held == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    starts, ends = starts[ends > starts], ends[ends > starts]
    lines = words.mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))
    exact = np.zeros((n, EXACT), dtype=np.uint64)
    np.add.at(exact, of[starts], words.mix(lines[:, None] ^ _LANES))
    inside = np.zeros(len(held) + 1, dtype=np.int8)
    inside[starts] = 1
    np.subtract.at(inside, np.maximum(starts, ends - RUN) + 1, 1)
    first = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
    until = first + RUN
    brief = ends - starts < RUN  # a line shorter than a run is one run
    until[np.searchsorted(first, starts[brief])] = ends[brief]
    runs = words.mix((sums[until] - sums[first]) * back[first])
    place = of[first] * ALIKE + (runs % np.uint64(ALIKE)).astype(np.int64)
    signs = ((runs >> np.uint64(40)) & np.uint64(1)).astype(np.float64) * 2 - 1
    alike = np.bincount(place, weights=signs, minlength=n * ALIKE).reshape(n, ALIKE)
    return exact, alike.astype(np.int64).astype(np.uint32)


def combined(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], sign: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The sums once the paragraphs of ``b`` are added (``sign`` 1) or taken out (-1)."""
    return (a[0] + b[0], a[1] + b[1]) if sign > 0 else (a[0] - b[0], a[1] - b[1])


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """From 0 (nothing shared) to 1 (the same paragraphs), row by row."""
    x, y = (v[1].astype(np.int32).astype(np.float64) for v in (a, b))
    size = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    cosine = np.clip((x * y).sum(axis=1) / np.maximum(size, 1e-9), 0, 1)
    return np.where((a[0] == b[0]).all(axis=1), 1.0, np.minimum(cosine, 1 - 1e-6))


def as_text(v: tuple[np.ndarray, np.ndarray]) -> list[str]:
    return [base64.b64encode(e.tobytes() + a.tobytes()).decode() for e, a in zip(*v)]


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents as (range, follows, id, text), sorted within partitions by id.

    Ids are cut into ranges of about equal size, each in one partition. The first document
    of a range is also sent to the range before (``follows`` is 1 there), so every document
    stands before its successor; the very first one follows the last. Only ids, as many as
    ranges, come to the driver.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    cuts = sorted({int(x) for x in rows.approxQuantile("id", [i / n for i in range(1, n)], 0.2 / n)}) if n > 1 else []
    number = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= F.col("id"))) if cuts else F.lit(0)
    firsts = sorted(r[0] for r in rows.where("id is not null").groupBy(number.alias("range")).agg(F.min("id")).select("min(id)").collect())
    before = {x: bisect_right(cuts, firsts[i - 1]) for i, x in enumerate(firsts)}
    target = lambda r, follows: F.struct(r.cast("int").alias("range"), F.lit(follows).alias("follows"))
    # Rows without an id have no successor and are spread over all partitions.
    targets = F.when(F.col("id").isNull(), F.array(target(-1 - F.pmod(F.xxhash64("text"), F.lit(n)), 0)))
    if firsts:
        previous = F.element_at(F.create_map(*(F.lit(y) for x in before.items() for y in x)), F.col("id"))
        targets = targets.when(F.col("id").isin(firsts), F.array(target(number, 0), target(previous, 1)))
    targets = targets.otherwise(F.array(target(number, 0)))
    return (
        rows.select(F.explode(targets).alias("t"), "id", "text").select("t.range", "t.follows", "id", "text")
        .repartition(n, "range").sortWithinPartitions("range", "follows", "id")
    )


def _compared(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def results(rows: list[tuple]) -> pd.DataFrame:
        """Every row but the last, compared with the row after it."""
        texts = [r[3] for r in rows]
        following = [b[3] if a[0] == b[0] and a[2] is not None else "" for a, b in zip(rows, rows[1:])]
        edited = [t[: len(t) - len(t) // 4] + f[: len(t) // 4] for t, f in zip(texts, following)]
        own, changed = vectors(texts), vectors(edited)
        after = tuple(v[1:].copy() for v in own)
        for v in after:
            v[[a[0] != b[0] or a[2] is None for a, b in zip(rows, rows[1:])]] = 0
        own = tuple(v[:-1] for v in own)
        out = pd.DataFrame({
            "id": pd.array([r[2] for r in rows[:-1]], dtype="Int64"), "n_chars": [len(t) for t in texts[:-1]],
            "edited_sha256": [hashlib.sha256(e.encode("utf-8", "replace")).hexdigest() for e in edited],
            "fingerprint": as_text(own), "edited_fingerprint": as_text(changed),
            "near_edited": likeness(own, changed), "near_next": likeness(own, after),
        })
        return out[[not r[1] for r in rows[:-1]]]

    rows, size = [], 0
    for part in parts:
        ids = [None if pd.isna(x) else int(x) for x in part["id"]]
        for row in zip(part["range"].tolist(), part["follows"].tolist(), ids, part["text"].tolist()):
            rows.append(row)
            size += len(row[3])
            if size > words.BATCH_BYTES and len(rows) > 1:
                yield results(rows)
                rows, size = rows[-1:], len(row[3])
    if rows:
        yield results([*rows, (None, 1, None, "")])


def edit_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of its copy with the last quarter replaced from the next document."""
    schema = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(docs, id_col, text_col).mapInPandas(_compared, schema).withColumnRenamed("id", id_col)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited copy and with the next document."""
    return edit_likeness(spark.read.parquet(f"{sf_dir}/documents.parquet"))
