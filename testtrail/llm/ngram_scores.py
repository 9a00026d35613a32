"""Log probability of texts under a bigram model held in Elias-Fano tries.

The model never lies in one place. Documents are grouped into chunks; a chunk asks for the
counts of its own distinct word pairs, and the pairs of all chunks are dealt by their first
word to shards. A shard adds up the counts of training texts, builds its trie and answers.

The trie has two levels: contexts (first words), with pointers to their successors, and the
successors, each with a quantised count. Pointers and successors are monotone sequences in
Elias-Fano form, kept in a memory-mapped file. A pair is found by searching for its
successor between the pointers of its context. Successors are told apart by 32 bits of
their hash, which is enough within one context.

Contexts that hold a large share of all tokens are split over all shards by successor, so no
shard grows with one word; there are at most a few per shard, so their totals fit a list.

With P1(w) = (c(w) + 0.5) / (N + 0.5 (V + 1)), a word has probability
(c(u w) + PRIOR P1(w)) / (c(u) + PRIOR) after the word u. Texts are words and one end
token, which also precedes the first word. A null text counts as empty. Repeated rows are
learned from as often as they occur.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from testtrail.llm import words
from testtrail.session import materialize

#: Words of a chunk, and bytes of text hashed at once.
CHUNK_WORDS, HASHED_BYTES = 1 << 19, 1 << 18
#: Shards for each shuffle partition: a shard is held in memory at once.
SHARDS = 8
PRIOR = 50.0
END = np.uint64(0x5851F42D4C957F2D)
_U32 = np.uint64(32)
#: Count held by each 16-bit code: exact below 128, then in steps of about a tenth up to 2**63, so no count is beyond the last.
LEVELS = np.concatenate([np.arange(128), np.floor(128 * 1.1 ** np.arange(408))])

CHUNKS = "chunk long, ids binary, n_tokens binary, tokens binary, words binary"
ASKED = "shard int, chunk long, contexts binary, sizes binary, successors binary, counts binary"
ANSWERED = "shard int, chunk long, codes binary, totals binary, n_tokens long, n_types long"


class Monotone:
    """Increasing 64-bit numbers: low bits as they are, high bits as gaps in a bit vector."""

    def __init__(self, values: np.ndarray, file):
        self.n = len(values)
        top = int(values[-1]) if self.n else 0
        self.low_bits = np.uint64(min(32, max(0, (top // max(self.n, 1)).bit_length() - 1)))
        high = (values >> self.low_bits).astype(np.int64)
        bits = np.zeros(self.n + (top >> int(self.low_bits)) + 2, dtype=np.uint8)
        bits[high + np.arange(self.n)] = 1
        self.size = len(bits)
        self.high = mapped(np.packbits(bits), file)
        self.low = mapped((values & self._mask()).astype(np.uint32), file)

    def _mask(self) -> np.uint64:
        return np.uint64((1 << int(self.low_bits)) - 1)

    def starts(self) -> np.ndarray:
        """For each value of the high bits, the place of its first number; one more at the end."""
        ends = np.flatnonzero(np.unpackbits(self.high, count=self.size) == 0)
        return np.concatenate([[0], ends - np.arange(len(ends))])

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, count=self.size)) - np.arange(self.n)
        return ones.astype(np.uint64) << self.low_bits | self.low

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of the first number that is not below each wanted one, by halving its high-bits range."""
        starts = self.starts()
        high = np.minimum(wanted >> self.low_bits, np.uint64(len(starts) - 2)).astype(np.int64)
        low, past, rest = starts[high], starts[high + 1], (wanted & self._mask()).astype(np.uint32)
        open_ = np.flatnonzero(low < past)
        while len(open_):
            middle = (low[open_] + past[open_]) // 2
            below = self.low[middle] < rest[open_]
            low[open_[below]] = middle[below] + 1
            past[open_[~below]] = middle[~below]
            open_ = open_[low[open_] < past[open_]]
        return low


def mapped(values: np.ndarray, file) -> np.ndarray:
    """``values`` written to the end of ``file`` and mapped into memory from there."""
    if not len(values):
        return values
    at = file.seek(0, 2)
    file.write(values.tobytes())
    file.flush()
    return np.memmap(file, dtype=values.dtype, mode="r", offset=at, shape=values.shape)


class Trie:
    """Counts of (context, successor) pairs; ``pairs`` are context numbers and 32-bit successors, in order."""

    def __init__(self, pairs: np.ndarray, counts: np.ndarray, n_contexts: int):
        self.file = tempfile.TemporaryFile()
        first = np.searchsorted(pairs, np.arange(n_contexts + 1, dtype=np.uint64) << _U32)
        self.pointers = Monotone(first.astype(np.uint64), self.file)
        self.successors = Monotone(pairs, self.file)
        self.codes = mapped((np.searchsorted(LEVELS, counts, side="right") - 1).astype(np.uint16), self.file)

    def find(self, contexts: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """The count's code for each pair; 0 where the context has no such successor."""
        if not len(self.codes):
            return np.zeros(len(contexts), dtype=np.uint16)
        wanted = contexts.astype(np.uint64) << _U32 | successors
        place = self.successors.find(wanted)
        inside = place < self.pointers.values()[contexts + 1].astype(np.int64)
        place = np.minimum(place, self.successors.n - 1)
        same = inside & (self.successors.low[place] == (wanted & self.successors._mask()).astype(np.uint32))
        # the high bits agree where the place lies in the range of the wanted high bits
        starts = self.successors.starts()
        high = np.minimum(wanted >> self.successors.low_bits, np.uint64(len(starts) - 2)).astype(np.int64)
        return np.where(same & (place >= starts[high]) & (place < starts[high + 1]), self.codes[place], 0).astype(np.uint16)

    def close(self) -> None:
        self.pointers = self.successors = self.codes = None
        self.file.close()


def _chunked(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents in groups of about ``CHUNK_WORDS`` words: their tokens as places in the group's sorted words."""
    number, held, rows, size = TaskContext.get().partitionId() << 32, [], [], 0

    def chunk() -> pd.DataFrame:
        found, tokens = np.unique(np.concatenate(held), return_inverse=True)
        ids = np.array([(r[0], r[1], r[2]) for r in rows], dtype=np.int64)
        return pd.DataFrame([(
            number, ids.tobytes(), np.array([r[3] for r in rows], dtype=np.int32).tobytes(), tokens.astype(np.uint32).tobytes(), found.tobytes(),
        )], columns=["chunk", "ids", "n_tokens", "tokens", "words"])

    for part in parts:
        keys = [(0, 0) if pd.isna(x) else (int(x), 1) for x in part["id"]]
        for start, texts in words.batches(part["text"].tolist(), HASHED_BYTES):
            hashes, bounds = words.hash_words(texts)
            held.append(np.insert(hashes, bounds[1:], END))
            learned = part["learned"].iloc[start : start + len(texts)].tolist()
            rows += [(*k, int(t), n + 1) for k, t, n in zip(keys[start:], learned, np.diff(bounds).tolist())]
            size += len(held[-1])
            if size >= CHUNK_WORDS:
                yield chunk()
                number, held, rows, size = number + 1, [], [], 0
    if rows:
        yield chunk()


class Chunk:
    """A chunk's documents, tokens and distinct word pairs."""

    def __init__(self, row: dict):
        self.ids, self.known, learned = np.frombuffer(row["ids"], np.int64).reshape(-1, 3).T
        self.n_tokens = np.frombuffer(row["n_tokens"], np.int32)
        self.words, self.tokens = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["tokens"], np.uint32)
        self.learned = np.repeat(learned, self.n_tokens)
        self.short = (words.mix(self.words) >> _U32).astype(np.uint32)

    def pairs(self, shards: int, hot: np.ndarray) -> None:
        """Distinct pairs in order of shard, context and successor; each token's place among them."""
        before = np.concatenate([[np.searchsorted(self.words, END)], self.tokens[:-1]]).astype(np.uint64)
        pairs, place = np.unique(before << _U32 | self.short[self.tokens], return_inverse=True)
        self.context, self.successor = (pairs >> _U32).astype(np.int64), pairs.astype(np.uint32)
        spread = np.isin(self.words, hot)[self.context]
        shard = ((self.words[self.context] >> np.uint64(20)) + np.where(spread, self.successor, 0).astype(np.uint64)) % np.uint64(shards)
        order = np.argsort(shard, kind="stable")
        self.shard, self.context, self.successor = shard[order].astype(np.int64), self.context[order], self.successor[order]
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        self.place = rank[place]

    def heads(self) -> np.ndarray:
        """Where a new context or shard begins among the pairs."""
        return np.flatnonzero(np.concatenate([[True], (np.diff(self.context) != 0) | (np.diff(self.shard) != 0)]))


def _rows(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows as dictionaries; binary values stay where they are in the batch."""
    for part in parts:
        for i in range(part.num_rows):
            yield {name: _value(part.column(name)[i]) for name in part.schema.names}


def _value(x: pa.Scalar):
    if pa.types.is_binary(x.type):
        return x.as_buffer()
    if pa.types.is_list(x.type):
        return [{name: _value(y[name]) for name in y} for y in x.values]
    return x.as_py()


def _frequent(shards: int):
    """Words with a large share of a chunk's tokens, with how often they occur there."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(parts):
            chunk = Chunk(row)
            n = np.bincount(chunk.tokens, minlength=len(chunk.words))
            often = np.flatnonzero(n * 8 * shards >= len(chunk.tokens))
            yield pa.RecordBatch.from_arrays([pa.array(chunk.words[often].view(np.int64)), pa.array(n[often])], names=["word", "n"])

    return count


def _totals(hot: np.ndarray):
    """How often each of the given words occurs in a chunk's training texts."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(parts):
            chunk = Chunk(row)
            n = np.bincount(chunk.tokens, weights=chunk.learned, minlength=len(chunk.words)).astype(np.int64)
            here = np.flatnonzero(np.isin(chunk.words, hot))
            yield pa.RecordBatch.from_arrays([pa.array(chunk.words[here].view(np.int64)), pa.array(n[here])], names=["word", "n"])

    return count


def _asked(shards: int, hot: np.ndarray):
    def ask(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(parts):
            chunk = Chunk(row)
            chunk.pairs(shards, hot)
            counts = np.bincount(chunk.place, weights=chunk.learned, minlength=len(chunk.context)).astype(np.uint32)
            heads = chunk.heads()
            sizes = np.diff(np.append(heads, len(chunk.context))).astype(np.uint32)
            contexts = chunk.words[chunk.context[heads]]
            numbers, first = np.unique(chunk.shard, return_index=True)
            last = np.append(first[1:], len(chunk.shard))
            of = np.searchsorted(heads, np.append(first, len(chunk.shard)))
            out = [
                (int(s), row["chunk"], contexts[c:d].tobytes(), sizes[c:d].tobytes(), chunk.successor[a:b].tobytes(), counts[a:b].tobytes())
                for s, a, b, c, d in zip(numbers, first, last, of[:-1], of[1:])
            ]
            kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds)], names=[x.split(" ")[0] for x in ASKED.split(", ")])

    return ask


def _answered(rows: pd.DataFrame, hot: np.ndarray) -> pd.DataFrame:
    """One shard: add up all chunks' counts, build the trie, and look up what each chunk asked for.

    Words in ``hot`` lie in several shards, so their number is left to the caller.
    """
    read = lambda name, kind: [np.frombuffer(x, kind) for x in rows[name]]
    contexts, sizes, successors, counts = (read(*x) for x in (("contexts", np.uint64), ("sizes", np.uint32), ("successors", np.uint32), ("counts", np.uint32)))
    names, number = np.unique(np.concatenate(contexts), return_inverse=True)
    of = np.repeat(number, np.concatenate(sizes))
    learned = np.concatenate(counts)
    pairs = of.astype(np.uint64) << _U32 | np.concatenate(successors)
    seen, place = np.unique(pairs[learned > 0], return_inverse=True)
    trie = Trie(seen, np.bincount(place, weights=learned[learned > 0], minlength=len(seen)), len(names))
    totals = np.bincount(of, weights=learned, minlength=len(names)).astype(np.uint64)
    codes = trie.find(of, np.concatenate(successors))
    trie.close()
    out, a, c = [], 0, 0
    for i, (these, asked) in enumerate(zip(contexts, successors)):
        b, d = a + len(these), c + len(asked)
        stats = (int(totals.sum()), int(np.count_nonzero(totals[~np.isin(names, hot)]))) if i == 0 else (0, 0)
        out.append((rows["shard"].iloc[i], rows["chunk"].iloc[i], codes[c:d].tobytes(), totals[number[a:b]].tobytes(), *stats))
        a, c = b, d
    return pd.DataFrame(out, columns=[x.split(" ")[0] for x in ANSWERED.split(", ")])


def _scored(shards: int, hot: np.ndarray, hot_totals: np.ndarray, n: int, types: int):
    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(parts):
            chunk = Chunk(row)
            chunk.pairs(shards, hot)
            answers = sorted(row["answers"], key=lambda x: x["shard"])
            codes = np.concatenate([np.frombuffer(x["codes"], np.uint16) for x in answers])
            totals = np.zeros(len(chunk.words))
            totals[chunk.context[chunk.heads()]] = np.concatenate([np.frombuffer(x["totals"], np.uint64) for x in answers])
            place = np.searchsorted(hot, chunk.words).clip(max=max(len(hot) - 1, 0))
            totals = np.where(np.isin(chunk.words, hot), hot_totals[place] if len(hot) else 0, totals)
            alone = (totals + 0.5) / (n + 0.5 * (types + 1))
            after = totals[chunk.context[chunk.place]]
            likely = (LEVELS[codes[chunk.place]] + PRIOR * alone[chunk.tokens]) / (after + PRIOR)
            starts = np.cumsum(chunk.n_tokens) - chunk.n_tokens
            add = lambda x: np.add.reduceat(x, starts)
            yield pa.RecordBatch.from_arrays([
                pa.array(chunk.ids, mask=chunk.known == 0), pa.array(chunk.learned[starts] == 0), pa.array(chunk.n_tokens.astype(np.int64)),
                pa.array(add((totals[chunk.tokens] > 0).astype(np.int64))), pa.array(np.full(len(starts), n, dtype=np.int64)),
                pa.array(add(np.log10(alone)[chunk.tokens])), pa.array(add(np.log10(likely))),
            ], names=["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return score


def score_texts(docs: DataFrame, learned: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of all texts under the model of those where ``learned`` holds.

    Columns: ``id_col``, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (single words) and score (word pairs), both as log10 probabilities.
    """
    shards = SHARDS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))
    chunks = materialize(texts.mapInPandas(_chunked, CHUNKS))
    all_tokens = chunks.agg(F.sum(F.length("tokens") / 4)).first()[0] or 0
    frequent = chunks.mapInArrow(_frequent(shards), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # At most 8 words per shard can have such a share of all tokens.
    hot = np.array(sorted(r.word % (1 << 64) for r in frequent.where(F.col("n") * 8 * shards >= all_tokens).collect()), dtype=np.uint64)
    found = {r.word % (1 << 64): r.n for r in chunks.mapInArrow(_totals(hot), "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    hot_totals = np.array([found[int(w)] for w in hot], dtype=np.float64)
    answers = materialize(chunks.mapInArrow(_asked(shards, hot), ASKED).groupBy("shard").applyInPandas(lambda rows: _answered(rows, hot), ANSWERED))
    n, types = answers.agg(F.sum("n_tokens"), F.sum("n_types")).first()
    by_chunk = answers.groupBy("chunk").agg(F.collect_list(F.struct("shard", "codes", "totals")).alias("answers"))
    scored = chunks.join(by_chunk, "chunk").mapInArrow(
        _scored(shards, hot, hot_totals, n or 0, (types or 0) + int(np.count_nonzero(hot_totals))),
        "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
    return scored.withColumnRenamed("id", id_col)


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Likelihood of every document; one in five, by a checksum of its id, is not learned from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 != 1)
