"""Byte-level BPE of whole texts by a rank file, and decoding back to the same bytes.

Long texts are encoded in chunks that overlap. Each chunk is split into pre-tokens on its
own, so chunks can be split in parallel and no call grows with the text. A chunk may start
inside a pre-token, but its boundaries soon fall on those of the chunk before; the text is
cut at the first boundary both agree on, and the pieces are encoded one by one. Cuts follow
a character that is no white space, as only there the split of a piece cannot depend on what
comes after it. Two chunks that never agree (one endless word) are split again as one.

A null text counts as empty and has no ids. Documents are encoded one by one: null ids,
repeated rows and further columns change nothing for the others.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 1 << 14, 1 << 8
_SPLIT = regex.compile(PATTERN)


@cache
def ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def _encoding(path: str):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks(path), special_tokens={})


def boundaries(text: str, start: int, end: int) -> list[int]:
    """Ends of the pre-tokens of ``text[start:end]``, as places in the text."""
    return [start + m.end() for m in _SPLIT.finditer(text[start:end], concurrent=True)]


def pieces(text: str, chunk: int = CHUNK, overlap: int = OVERLAP, pool: ThreadPoolExecutor | None = None) -> list[str]:
    """``text`` cut at pre-token boundaries into pieces of about ``chunk`` characters."""
    if len(text) <= chunk + overlap:
        return [text]
    spans = [(s, min(len(text), s + chunk + overlap)) for s in range(0, len(text), chunk)]
    split = list((pool.map if pool else map)(lambda s: boundaries(text, *s), spans))
    cuts, (_, end), now = [0], spans[0], split[0]
    for (start, following_end), following in zip(spans[1:], split[1:]):
        agreed = set(now).intersection(following[: 4 * overlap])
        cut = min((p for p in agreed if start < p < end and not text[p - 1].isspace()), default=None)
        if cut is None:
            now = boundaries(text, cuts[-1], following_end)
        else:
            cuts.append(cut)
            now = following
        end = following_end
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", threads: int = 2) -> DataFrame:
    """One row per document: ``id_col``, ids (little-endian unsigned 32-bit integers)."""

    def encoded(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(rank_file)
        with ThreadPoolExecutor(threads) as pool:
            for part in parts:
                for start, stop in _slices(part.column(1)):
                    found = []
                    for text in part.column(1).slice(start, stop - start):
                        cut = pieces(text.as_py() or "", pool=pool)
                        found.append(b"".join(np.array(encoding.encode_ordinary(p), dtype="<u4").tobytes() for p in cut))
                    yield pa.RecordBatch.from_arrays([part.column(0).slice(start, stop - start), pa.array(found, pa.binary())], names=["id", "ids"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(encoded, "id long, ids binary").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, rank_file: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document: ``id_col``, n_tokens, ids_sha256 (of the decimal ids, joined by commas), decoded (bytes)."""

    def decoded(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in ranks(rank_file).items()}
        names = {rank: b"%d" % rank for rank in tokens}
        for part in parts:
            for start, stop in _slices(part.column(1)):
                ids = [np.frombuffer(x.as_py() or b"", "<u4").tolist() for x in part.column(1).slice(start, stop - start)]
                digests = [hashlib.sha256(b",".join(map(names.__getitem__, x))).hexdigest() for x in ids]
                yield pa.RecordBatch.from_arrays([
                    part.column(0).slice(start, stop - start), pa.array(map(len, ids), pa.int64()), pa.array(digests, pa.string()),
                    pa.array([b"".join(map(tokens.__getitem__, x)) for x in ids], pa.binary()),
                ], names=["id", "n_tokens", "ids_sha256", "decoded"])

    rows = encoded.select(F.col(id_col).alias("id"), "ids")
    return rows.mapInArrow(decoded, "id long, n_tokens long, ids_sha256 string, decoded binary").withColumnRenamed("id", id_col)


def _slices(column: pa.Array, size: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Runs of rows with about ``size`` bytes, so that what is made of them stays small."""
    start, held = 0, 0
    for i, value in enumerate(column):
        held += len(value.as_buffer()) if value.is_valid else 0
        if held > size:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(column):
        yield start, len(column)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents encoded and decoded again, with digests of the ids and of the decoded bytes."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), rank_file)
    return decode(encoded, rank_file).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
