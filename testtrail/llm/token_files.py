"""Token ids in compressed files: static range asymmetric numeral coding in interleaved blocks.

Documents are laid out by ascending id. A task writes its range as segments of whole
documents with about ``SEGMENT_IDS`` ids each. A segment holds one frequency table, counted
over all its ids, and blocks of ``BLOCK_IDS`` ids that share the table but are otherwise
independent: each starts from its own coder states (the checkpoint) and carries a checksum,
so blocks can be decoded in any order and in parallel. Within a block ``LANES`` coders take
turns, which lets one array operation advance all of them.

Files are Parquet, one row per segment; Spark's committer makes a lost task harmless.

A null text counts as empty: its document holds the end id alone. Null ids come first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from struct import pack, unpack_from
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from testtrail.llm.word_tokens import default_tokenizer, encoder
from testtrail.session import checkpoint_dir

END_ID = 1
SEGMENT_IDS, BLOCK_IDS, LANES = 1 << 21, 1 << 20, 4096
_LOW = np.uint64(1 << 31)
_U32 = np.uint64(32)
SEGMENT = "part long, first_id long, n_ids long, doc_ids binary, lengths binary, symbols binary, counts binary, blocks array<binary>"


def scaled_counts(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Counts scaled to add up to a power of two (whose exponent is returned), none below 1."""
    bits = max(12, int(len(counts) - 1).bit_length() + 2)
    total = 1 << bits
    scaled = np.maximum(1, counts * (total - len(counts)) // max(1, int(counts.sum())))
    scaled[np.argmax(scaled)] += total - int(scaled.sum())
    return scaled.astype(np.uint64), bits


def encode_block(ranks: np.ndarray, scaled: np.ndarray, bits: int) -> bytes:
    """Ranks in the frequency table as: count, lanes, checksum, coder states, 32-bit words."""
    n, lanes = len(ranks), min(LANES, len(ranks))
    before = np.cumsum(scaled) - scaled
    state = np.full(lanes, _LOW, dtype=np.uint64)
    width, words = np.uint64(bits), []
    for start in reversed(range(0, n, max(lanes, 1))):
        now = ranks[start : start + lanes]
        x, count = state[: len(now)], scaled[now]
        full = x >= count << np.uint64(63 - bits)
        words.append((x[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        x = np.where(full, x >> _U32, x)
        turns = x // count
        state[: len(now)] = (turns << width) + (x - turns * count) + before[now]
    payload = b"".join(w.tobytes() for w in reversed(words))
    return pack("<III", n, lanes, zlib.crc32(ranks.astype("<u4").tobytes())) + state.astype("<u8").tobytes() + payload


def decode_block(block: bytes, scaled: np.ndarray, bits: int) -> np.ndarray:
    """The ranks of one block; raises ValueError if they don't match the checksum."""
    n, lanes, checksum = unpack_from("<III", block)
    state = np.frombuffer(block, "<u8", lanes, 12).astype(np.uint64)
    words = np.frombuffer(block, "<u4", offset=12 + 8 * lanes).astype(np.uint64)
    before = np.cumsum(scaled) - scaled
    owner = np.repeat(np.arange(len(scaled), dtype=np.uint32), scaled.astype(np.int64))
    out, at, width, low = np.empty(n, dtype=np.uint32), 0, np.uint64(bits), np.uint64((1 << bits) - 1)
    for start in range(0, n, max(lanes, 1)):
        x = state[: min(lanes, n - start)]
        slot = x & low
        rank = owner[slot]
        out[start : start + len(x)] = rank
        x = scaled[rank] * (x >> width) + slot - before[rank]
        short = np.flatnonzero(x < _LOW)
        x[short] = x[short] << _U32 | words[at : at + len(short)]
        at += len(short)
        state[: len(x)] = x
    if zlib.crc32(out.astype("<u4").tobytes()) != checksum:
        raise ValueError("a block of token ids does not match its checksum")
    return out


def encode_segment(ids: np.ndarray) -> tuple[bytes, bytes, list[bytes]]:
    """The frequency table (ids and scaled counts) and the blocks."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    scaled, bits = scaled_counts(counts[symbols])
    rank = np.zeros(len(counts), dtype=np.uint32)
    rank[symbols] = np.arange(len(symbols))
    blocks = [encode_block(rank[ids[i : i + BLOCK_IDS]], scaled, bits) for i in range(0, len(ids), BLOCK_IDS)]
    return zlib.compress(np.diff(symbols, prepend=0).astype("<u4").tobytes(), 1), zlib.compress(scaled.astype("<u4").tobytes(), 1), blocks


def decode_segment(symbols: bytes, counts: bytes, blocks: list[bytes]) -> np.ndarray:
    names = np.cumsum(np.frombuffer(zlib.decompress(symbols), "<u4")).astype("<u4")
    scaled = np.frombuffer(zlib.decompress(counts), "<u4").astype(np.uint64)
    bits = int(scaled.sum()).bit_length() - 1
    return np.concatenate([names[decode_block(b, scaled, bits)] for b in blocks])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> None:
    """Tokenize whole texts and write their ids to ``path`` in ascending order of ``id_col``."""

    def written(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all, part_no, before = encoder(tokenizer).encode_all, TaskContext.get().partitionId(), 0
        keys, ids, held = [], [], 0

        def segment() -> pa.RecordBatch:
            symbols, counts, blocks = encode_segment(np.frombuffer(b"".join(ids), "<u4"))
            row = {
                "part": part_no, "first_id": before, "n_ids": held, "doc_ids": pack(f"<{2 * len(keys)}q", *keys, *known),
                "lengths": np.array([len(x) // 4 for x in ids], "<i8").tobytes(), "symbols": symbols, "counts": counts, "blocks": blocks,
            }
            return pa.RecordBatch.from_pylist([row], schema=_schema())

        known = []
        for part in parts:
            texts = (x.as_py() for x in part.column(1))
            for key, found in zip(part.column(0).to_pylist(), encode_all(texts, (end_id,))):
                keys.append(key or 0)
                known.append(key is not None)
                ids.append(found)
                held += len(ids[-1]) // 4
                if held >= SEGMENT_IDS:
                    yield segment()
                    before += held
                    keys, known, ids, held = [], [], [], 0
        if ids:
            yield segment()

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(written, SEGMENT).write.option("compression", "none").parquet(path)


def _schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "array<binary>": pa.list_(pa.binary())}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split(" ") for x in SEGMENT.split(", "))])


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document: ``id_col``, start (ids of all documents before it), n_tokens, ids (binary)."""

    def decoded(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for i in range(part.num_rows):
                row = part.slice(i, 1).to_pylist()[0]
                lengths = np.frombuffer(row["lengths"], "<i8")
                keys, known = np.frombuffer(row["doc_ids"], "<i8").reshape(2, -1)
                ids = decode_segment(row["symbols"], row["counts"], row["blocks"]).tobytes()
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys, mask=known == 0), pa.array(row["start"] + ends - lengths), pa.array(lengths),
                    pa.array([ids[4 * (b - n) : 4 * b] for b, n in zip(ends.tolist(), lengths.tolist())], pa.binary()),
                ], names=["id", "start", "n_tokens", "ids"])

    segments = spark.read.schema(SEGMENT).parquet(path)
    # One row for each task that wrote: as few as the partitions of that job, whatever the size of the data.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = segments.join(F.broadcast(parts.select("part", before.alias("before"))), "part")
    rows = placed.select((F.col("before") + F.col("first_id")).alias("start"), "doc_ids", "lengths", "symbols", "counts", "blocks")
    return rows.mapInArrow(decoded, "id long, start long, n_tokens long, ids binary").withColumnRenamed("id", id_col)


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents written to token files in the shared folder, and what is read back from them."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/token-files/{uuid4().hex}"
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, default_tokenizer())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
