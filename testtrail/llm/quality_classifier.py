"""Text quality by a vote of the most similar labelled documents.

Texts become latent-semantic vectors: hashed counts of words and of letter shapes (which
tell prose from shouting, tables and symbol noise), weighted by rarity, projected on the
leading singular directions of a labelled sample. The labelled vectors, at most
``MAX_LABELLED`` of them, go to every task, which multiplies them with its documents in
blocks; the ``NEIGHBOURS`` most similar labels vote, weighted by similarity.

A null text counts as empty. A text without words has no direction: it gets the share of
good labels in the sample. Rows are scored one by one, so nulls, repeated rows and further
columns change nothing for the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from testtrail.llm import words

#: The model is learned from a sample of at most so many labelled documents.
MAX_LABELLED = 4000
TERMS = 512
DIRECTIONS = 64
NEIGHBOURS = 15
ACCEPTED = 0.3


def _shape_codes() -> np.ndarray:
    """A small code for each byte: letters by case, digits, white space, and each sign by itself."""
    codes = np.arange(256, dtype=np.uint64)
    codes[128:] = codes[97:123] = 1
    codes[65:91] = 2
    codes[48:58] = 3
    codes[9:14] = 4
    return codes


_SHAPES = _shape_codes()


def term_counts(texts: list[bytes]) -> np.ndarray:
    """A row for each text: words, three-byte shapes, and how often a word follows itself."""
    n = len(texts)
    hashes, bounds = words.hash_words(texts)
    of = np.repeat(np.arange(n), np.diff(bounds))
    by_word = np.bincount(of * TERMS + (hashes % np.uint64(TERMS)).astype(np.int64), minlength=n * TERMS).reshape(n, TERMS)
    codes = _SHAPES[np.frombuffer(b"  ".join(texts) + b"  ", dtype=np.uint8)]
    runs = words.mix(codes[:-2] << np.uint64(16) | codes[1:-1] << np.uint64(8) | codes[2:]) % np.uint64(TERMS)
    place = np.repeat(np.arange(n), [len(t) + 2 for t in texts])[: len(runs)]
    by_shape = np.bincount(place * TERMS + runs.astype(np.int64), minlength=n * TERMS).reshape(n, TERMS)
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])) if len(hashes) else []
    repeated = np.bincount(of[again], minlength=n) / np.maximum(np.diff(bounds), 1)
    by_shape[np.diff(bounds) == 0] = 0
    return np.concatenate([by_word, by_shape, repeated[:, None]], axis=1)


@dataclass
class NeighbourModel:
    """Rarity weights, projection and the labelled vectors with their labels."""

    rarity: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @staticmethod
    def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
        unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
        logs = np.log1p(counts[:, :-1]) * rarity
        repeated = np.sqrt(counts[:, -1:])
        filled = (counts[:, :-1].sum(axis=1, keepdims=True) > 0).astype(float)
        return np.concatenate([0.5 * unit(logs[:, :TERMS]), unit(logs[:, TERMS:]), 2 * repeated, filled * (1 - repeated)], axis=1)

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> NeighbourModel:
        rarity = np.log((1 + len(counts)) / (1 + (counts[:, :-1] > 0).sum(axis=0))) + 0.1
        terms = cls.weighted(counts, rarity)
        _, directions = np.linalg.eigh(terms.T @ terms)
        projection = directions[:, ::-1][:, :DIRECTIONS].astype(np.float32)
        model = cls(rarity, projection, np.empty(0), labels.astype(np.float32))
        model.vectors = model.latent(counts)
        return model

    def latent(self, counts: np.ndarray) -> np.ndarray:
        v = self.weighted(counts, self.rarity).astype(np.float32) @ self.projection
        return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        out = np.full(len(counts), self.labels.mean() if len(self.labels) else 0.5)
        some = np.flatnonzero(counts.sum(axis=1))
        k = min(NEIGHBOURS, len(self.labels))
        for block in np.array_split(some, len(some) // 512 + 1) if k else []:
            cosine = self.latent(counts[block]) @ self.vectors.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 1e-6) ** 8
            out[block] = np.minimum(1.0, (weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1))
        return out


def held_out(id_col: Column) -> Column:
    """One document in five, by a checksum of its id, is never learned from."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit(""))) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> NeighbourModel:
    """Learn from up to ``MAX_LABELLED`` labelled documents outside the held-out fifth.

    The sample is taken by a hash of the id, so it is the same for every run.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("id")))
        .orderBy(F.xxhash64("id"), "id", "label").limit(MAX_LABELLED)
    )

    def counted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for start, texts in words.batches(part["text"].tolist()):
                rows = term_counts(texts).astype(np.float32)
                yield pd.DataFrame({"label": part["label"].iloc[start : start + len(texts)].to_numpy(), "counts": [r.tobytes() for r in rows]})

    sample = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
        .join(F.broadcast(chosen), "id").select("label", "text")
        .mapInPandas(counted, "label double, counts binary").limit(2 * MAX_LABELLED).toPandas()
    )
    counts = np.frombuffer(b"".join(sample["counts"]), dtype=np.float32).reshape(-1, 2 * TERMS + 1).astype(float)
    return NeighbourModel.fit(counts, sample["label"].to_numpy())


def with_quality(docs: DataFrame, model: NeighbourModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1; higher means label 1 is likelier."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            found = [shared.value.score(term_counts(texts)) for _, texts in words.batches(part.tolist())]
            yield pd.Series(np.concatenate(found) if found else np.empty(0))

    return docs.withColumn(score_col, score(F.col(text_col).cast("string")))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score and prediction for every document, learned from the labels table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"),
    )
