"""Training sequences without padding: documents cut into pieces of power-of-two length.

A document's tokens, closed by the end token, are cut as its length reads in binary: whole
pieces of ``MAX_LENGTH`` first, then one piece for each remaining power of two. A piece is a
sequence of its own, so no sequence crosses documents and none needs padding; batches are
formed of sequences of one length (:func:`write_by_length`).

A null text counts as empty and gives the end token alone. Documents are packed one by one:
null ids, repeated rows and further columns change nothing for the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from testtrail.llm.word_tokens import default_tokenizer, encoder

MAX_LENGTH = 4096
END_ID = 2


def piece_lengths(n: int, longest: int = MAX_LENGTH) -> list[int]:
    """Powers of two up to ``longest`` that add up to ``n``, longest first."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID, longest: int = MAX_LENGTH,
) -> DataFrame:
    """One row per sequence: ``id_col``, start, length, ids (little-endian 32-bit), doc_tokens, sequence_id."""
    if longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = encoder(tokenizer).encode_all
        names = ["id", "start", "length", "ids", "doc_tokens"]
        for part in parts:
            rows, held = [], 0
            texts = (x.as_py() for x in part.column(1))
            for key, ids in zip(part.column(0).to_pylist(), encode_all(texts, (end_id,))):
                start = 0
                for length in piece_lengths(len(ids) // 4, longest):
                    rows.append((key, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4))
                    start += length
                held += len(ids)
                if held > 8 << 20:
                    yield _batch(rows, names)
                    rows, held = [], 0
            if rows:
                yield _batch(rows, names)

    found = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    found = found.mapInArrow(cut, "id long, start long, length long, ids binary, doc_tokens long")
    return found.withColumnRenamed("id", id_col).withColumn("sequence_id", F.monotonically_increasing_id())


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)


def write_by_length(sequences: DataFrame, path: str) -> None:
    """Write sequences into one folder per length, from which batches of equal length are read."""
    sequences.write.partitionBy("length").parquet(path)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed; each piece with its place in the document and in its sequence."""
    pieces = pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"),
    )
