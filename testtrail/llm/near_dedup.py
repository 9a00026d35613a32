"""Near-duplicate groups of documents by MinHash signatures in an inverted index.

Two documents are linked when their sets of five-word shingles overlap by at least
``threshold`` (intersection over union); a group is everything reachable over links.

1. Documents with equal sets form one class, named by its smallest id; from here on only
   classes are compared, so a text copied a million times is one entry.
2. A class is posted under each of its first ``PREFIX`` coordinate-value pairs. Two
   signatures that agree on ``MATCHES`` of the ``COORDINATES`` coordinates must share one of
   these lists.
3. A list is ordered by the coordinates that follow, and each entry meets the next ``REACH``
   entries; the rest of a long list is skipped for now. Lists are dealt out by range of list
   and order, so a long one spreads over tasks.
4. Pairs that agree on ``MATCHES`` coordinates are confirmed on their whole shingle sets, and
   the links found so far are joined into groups.
5. What was skipped is made up for. Entries of lists that were not compared in full are posted
   again, under pairs of coordinates: the coordinates fall into ``MATCHES - 1`` blocks, so
   signatures that agree on ``MATCHES`` of them agree on two within some block. In each of
   these lists all entries outside its largest group meet the whole list, in cells of bounded
   size, and pairs that agree on enough coordinates are confirmed there. Entries of one group
   need no more links among themselves, and one link joins two groups; only links leave a cell.

Rows without words have an empty set and are linked with nothing. Rows with a null id
cannot be named by a link: they stay alone, with a null component. Rows that share an id
share a component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from testtrail.llm import words
from testtrail.session import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.75
COORDINATES = 32
#: A pair at the threshold agrees on 24 of 32 coordinates on average; fewer than 14 come up once in 30,000 such pairs.
MATCHES = 14
PREFIX = COORDINATES - MATCHES + 1
REACH = 6
#: Entries of each side of a cell in which a long list is compared.
CELL = 2000
_BLOCKS = np.array_split(np.arange(COORDINATES), MATCHES - 1)
_COUPLES = [(int(i), int(j)) for block in _BLOCKS for i, j in combinations(block, 2)]

_FACTORS = words.mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the hash functions."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[i : i + 4096, None] * _FACTORS).min(axis=0), out=least)
    return words.mix(least + np.arange(COORDINATES, dtype=np.uint64))


def _signed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        for start, texts in words.batches(part["text"].tolist()):
            rows = []
            for s in words.shingle_sets(texts, SHINGLE_WORDS):
                with np.errstate(over="ignore"):
                    sums = (int(s.sum()), int(np.bitwise_xor.reduce(words.mix(s)))) if len(s) else (0, 0)
                rows.append((len(s), *(x - (1 << 64) if x >> 63 else x for x in sums), signature(s).tobytes() if len(s) else b""))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_sum", "set_xor", "signature"])
            out.insert(0, "id", part["id"].iloc[start : start + len(texts)].to_numpy())
            yield out.astype({"id": "Int64"})


def _binary(rows: np.ndarray) -> pa.Array:
    """Rows of bytes as an Arrow binary column, without a Python object for each."""
    n, width = rows.shape
    offsets = np.arange(n + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _posted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        for start in range(0, part.num_rows, 2000):
            some = part.slice(start, 2000)
            sig = np.frombuffer(b"".join(some.column("signature").to_pylist()), dtype=np.uint64).reshape(-1, COORDINATES)
            ids = some.column("id").to_numpy(zero_copy_only=False)
            brief = (sig & np.uint64(0xFF)).astype(np.uint8)
            short = sig >> np.uint64(49)  # 15 bits of each: four of them fit a non-negative long
            following = np.concatenate([short, short], axis=1)
            order = [sum(following[:, k + j] << np.uint64(15 * (4 - j)) for j in range(1, 5)) for k in range(PREFIX)]
            yield pa.RecordBatch.from_arrays([
                pa.array(sig[:, :PREFIX].T.ravel().view(np.int64)),
                pa.array(np.concatenate(order).view(np.int64)),
                pa.array(np.tile(ids, PREFIX)),
                _binary(np.tile(brief, (PREFIX, 1))),
            ], names=["list", "place", "id", "brief"])


def _pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Distinct pairs, the smaller id first."""
    both = np.unique(np.sort(np.stack([a, b]), axis=0), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], names=["a", "b"])


def _briefs(part: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(part.column("brief").to_pylist()), dtype=np.uint8).reshape(-1, COORDINATES)


def _met(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of entries that lie close in a list and agree on enough coordinates.

    An entry paired with itself has others in its list that it did not meet: they lie
    further off, or perhaps in the neighbouring partition.
    """
    kept: tuple | None = None
    for part in parts:
        if not part.num_rows:
            continue
        now = (*(part.column(c).to_numpy(zero_copy_only=False) for c in ("list", "id")), _briefs(part))
        old = len(kept[0]) if kept else 0
        lists, ids, brief = (np.concatenate(x) for x in zip(kept, now)) if kept else now
        unmet = [] if kept else [ids[: REACH + 1]]
        found = []
        for step in range(1, REACH + 2):
            a = np.flatnonzero(lists[:-step] == lists[step:])
            a = a[a + step >= old]
            if step > REACH:
                unmet += [ids[a], ids[a + step]]
                break
            a = a[(brief[a] == brief[a + step]).sum(axis=1) >= MATCHES]
            found.append(np.stack([ids[a], ids[a + step]]))
        pairs = np.concatenate(found, axis=1)
        pairs = pairs[:, pairs[0] != pairs[1]]
        alone = np.concatenate(unmet)
        kept = tuple(x[-REACH - 1 :] for x in (lists, ids, brief))
        yield _pairs(np.concatenate([pairs[0], alone]), np.concatenate([pairs[1], alone]))
    if kept:
        yield _pairs(kept[1], kept[1])


def _brief(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lower half of each coordinate."""
    for part in parts:
        sig = np.frombuffer(b"".join(part.column("signature").to_pylist()), dtype=np.uint64).reshape(-1, COORDINATES)
        half = np.ascontiguousarray((sig & np.uint64(0xFFFFFFFF)).astype(np.uint32)).view(np.uint8)
        yield pa.RecordBatch.from_arrays([part.column("id"), _binary(half)], names=["id", "brief"])


def _coupled(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each entry under the values of every two coordinates of a block."""
    for part in parts:
        for start in range(0, part.num_rows, 2000):
            some = part.slice(start, 2000)
            sig = np.frombuffer(b"".join(some.column("signature").to_pylist()), dtype=np.uint64).reshape(-1, COORDINATES)
            lists = [words.mix(sig[:, i] * np.uint64(0x9E3779B97F4A7C15) + sig[:, j]) for i, j in _COUPLES]
            ids, groups = (np.tile(some.column(c).to_numpy(zero_copy_only=False), len(_COUPLES)) for c in ("id", "component"))
            couple = np.repeat(np.arange(len(_COUPLES), dtype=np.int32), some.num_rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(lists).view(np.int64)), pa.array(couple), pa.array(ids), pa.array(groups)],
                names=["list", "couple", "id", "component"],
            )


class _Cells:
    """Whole cells, sorted; finds links between entries of different groups.

    One link between two groups is enough: from then on they count as one. A pair is looked
    at only in the list of the first couple of coordinates it agrees on.
    """

    def __init__(self, threshold: float, cells, couples, ids, groups, asks, sets, brief):
        self.threshold, self.cells, self.couples, self.ids, self.groups, self.asks, self.brief = threshold, cells, couples, ids, groups, asks, brief
        self.sets = [np.frombuffer(x, np.uint32) for x in sets]
        self.sizes = np.array([len(x) for x in self.sets])
        self.joined: dict[int, int] = {}
        self.links: list[tuple[int, int]] = []

    def group(self, at: int) -> int:
        name = int(self.groups[at])
        while name in self.joined:
            name = self.joined[name]
        return name

    def compare(self, one: int, others: np.ndarray) -> None:
        """Link ``one`` to each other group that has a near copy of it among ``others``."""
        small, large = np.minimum(self.sizes[others], self.sizes[one]), np.maximum(self.sizes[others], self.sizes[one])
        others = others[small >= self.threshold * large]
        if not len(others):
            return
        equal = self.brief[others] == self.brief[one]
        first = np.ones(len(others), dtype=bool)
        for i, j in _COUPLES[: self.couples[one]]:
            first &= ~(equal[:, i] & equal[:, j])
        likeliest = np.argsort(-equal.sum(axis=1), kind="stable")
        mine = self.sets[one]
        for x in others[likeliest[first[likeliest]]].tolist():
            a, b = self.group(one), self.group(x)
            if a == b:
                continue
            both = np.sort(np.concatenate([mine, self.sets[x]]), kind="stable")
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            if common > 0 and common >= self.threshold * (len(both) - common) - 1e-9:
                self.joined[a] = b
                self.links.append((int(self.ids[one]), int(self.ids[x])))

    def found(self) -> pa.RecordBatch:
        starts = np.flatnonzero(np.diff(self.cells, prepend=~self.cells[:1]))
        sizes = np.diff(starts, append=len(self.cells))
        short = np.repeat(sizes <= REACH + 1, sizes)
        for step in range(1, REACH + 1):
            x = np.flatnonzero((self.cells[:-step] == self.cells[step:]) & (self.groups[:-step] != self.groups[step:]) & short[step:])
            for i in x[(self.brief[x] == self.brief[x + step]).sum(axis=1) >= MATCHES].tolist():
                self.compare(i, np.array([i + step]))
        for start, size in zip(starts[sizes > REACH + 1].tolist(), sizes[sizes > REACH + 1].tolist()):
            across = np.ascontiguousarray(self.brief[start : start + size].T)
            for i in (start + np.flatnonzero(self.asks[start : start + size])).tolist():
                same = np.zeros(size, dtype=np.uint8)
                for k in range(COORDINATES):
                    same += across[k] == self.brief[i, k]
                self.compare(i, start + np.flatnonzero((same >= MATCHES) & (self.groups[start : start + size] != self.groups[i])))
        links = np.array(self.links, dtype=np.int64).reshape(-1, 2)
        return _pairs(links[:, 0], links[:, 1])


def _asked(threshold: float):
    def asked(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: tuple | None = None
        for part in parts:
            if not part.num_rows:
                continue
            brief = np.frombuffer(b"".join(part.column("brief").to_pylist()), dtype=np.uint32).reshape(-1, COORDINATES)
            now = (*(part.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "couple", "id", "component", "asks", "shingles")), brief)
            rows = tuple(np.concatenate(x) for x in zip(kept, now)) if kept else now
            last = int(np.searchsorted(rows[0], rows[0][-1]))  # its cell may go on in the next batch
            kept = tuple(x[last:] for x in rows)
            if last:
                yield _Cells(threshold, *(x[:last] for x in rows)).found()
        if kept:
            yield _Cells(threshold, *kept).found()

    return asked


def _sets(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        for start, texts in words.batches(part["text"].tolist()):
            sets = [np.unique(s.astype(np.uint32)).tobytes() for s in words.shingle_sets(texts, SHINGLE_WORDS)]
            yield pd.DataFrame({"id": part["id"].iloc[start : start + len(texts)].to_numpy(), "shingles": sets})


def _confirmed(threshold: float):
    def confirm(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            held = []
            for left, right in zip(part["left"], part["right"]):
                x, y = np.frombuffer(left, np.uint32), np.frombuffer(right, np.uint32)
                common = 0
                if min(len(x), len(y)) >= threshold * max(len(x), len(y)):
                    both = np.sort(np.concatenate([x, y]), kind="stable")
                    common = int(np.count_nonzero(both[1:] == both[:-1]))
                held.append(common > 0 and common >= threshold * (len(x) + len(y) - common) - 1e-9)
            yield part.loc[held, ["a", "b"]]

    return confirm


def connected_components(links: DataFrame) -> DataFrame:
    """Each node of ``links`` (a, b) with the smallest node it can reach, as (id, component).

    Alternates two steps until nothing changes: every node hands its smallest neighbour to
    its larger neighbours, then to its smaller ones. Paths shorten by about half each time;
    each step is an aggregate and a join, written to the shared folder.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())
    seen = None
    while True:
        around = edges.union(edges.select("v", "u"))
        least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = around.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        edges = materialize(
            larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", "m")).where("u <> v").distinct()
        )
        now = tuple(edges.agg(F.count("*"), F.sum(F.col("v").cast("decimal(38,0)")), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == seen:
            break
        seen = now
    nodes = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return nodes.union(edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())


def _links(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose whole shingle sets overlap enough."""
    named = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    sets = materialize(texts.join(named.hint("shuffle_hash"), "id", "left_semi").mapInPandas(_sets, "id long, shingles binary"))
    return (
        pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
        .mapInPandas(_confirmed(threshold), "a long, b long")
    )


def _skipped_links(entries: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links that join different groups among ``entries`` (id, component, signature)."""
    posts = entries.mapInArrow(_coupled, "list long, couple int, id long, component long")
    sizes = (
        posts.groupBy("list", "component").agg(F.count("*").alias("n"))
        .groupBy("list").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("main"))
        .where("main.n < n")
        .selectExpr("list", "main.component as main", f"ceil(n / {CELL}) as wide", f"ceil((n - main.n) / {CELL}) as high")
    )
    # Row i of a list's cells holds a part of those who ask, column j a part of the whole list.
    row, column = "pmod(xxhash64(id), high)", "pmod(xxhash64(id, 1), wide)"
    placed = materialize(posts.join(sizes, "list").withColumn("asks", F.expr("component <> main")).selectExpr(
        "id", "component", "asks", "couple", "list",
        f"""explode(array_union(
            transform(sequence(0L, high - 1), i -> struct(i as i, {column} as j)),
            if(asks, transform(sequence(0L, wide - 1), j -> struct({row} as i, j as j)), array()))) as at""",
    ).selectExpr("id", "component", "asks", "couple", "xxhash64(list, at.i, at.j) as cell"))
    named = placed.select("id").distinct()
    sets = texts.join(named.hint("shuffle_hash"), "id", "left_semi").mapInPandas(_sets, "id long, shingles binary")
    briefs = entries.select("id", "signature").mapInArrow(_brief, "id long, brief binary")
    return (
        placed.join(materialize(sets.join(briefs, "id")), "id").repartition("cell").sortWithinPartitions("cell")
        .select("cell", "couple", "id", "component", "asks", "shingles", "brief")
        .mapInArrow(_asked(threshold), "a long, b long")
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``id_col``, n_shingles, component_id, kept (the group's smallest id)."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = materialize(texts.mapInPandas(_signed, "id long, n_shingles long, set_sum long, set_xor long, signature binary"))
    same_set = ["n_shingles", "set_sum", "set_xor"]
    classes = materialize(
        signed.where("n_shingles > 0 and id is not null").groupBy(*same_set)
        .agg(F.min("id").alias("id"), F.first("signature").alias("signature"))
    )
    lists = classes.select("id", "signature").mapInArrow(_posted, "list long, place long, id long, brief binary")
    met = materialize(
        lists.repartitionByRange("list", "place").sortWithinPartitions("list", "place")
        .mapInArrow(_met, "a long, b long").distinct()
    )
    pairs = met.where("a <> b")
    groups = materialize(connected_components(_links(pairs, texts, threshold)))
    entries = materialize(
        classes.select("id", "signature").join(met.where("a = b").select(F.col("a").alias("id")), "id")
        .join(groups, "id", "left").select("id", F.coalesce("component", "id").alias("component"), "signature")
    )
    links = groups.toDF("a", "b").union(_skipped_links(entries, texts, threshold))
    grouped = classes.drop("signature").join(connected_components(links), "id", "left")
    component = grouped.select(*same_set, F.coalesce("component", "id").alias("component_id"))
    out = signed.drop("signature").join(component, same_set, "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    )
    return out.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with the one of each group that stays."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
