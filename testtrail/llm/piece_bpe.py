"""SentencePiece BPE of whole texts by a model file, and decoding back to text.

BPE joins the best-scored pair of neighbours over and over. The same tokens are found here
from left to right. An Aho-Corasick automaton over the reversed pieces gives the longest piece
that starts at each character. A piece may follow another only if joining the characters of
both anew ends in just these two; else the next shorter piece is tried. Where none fits, the
last piece is taken back, and a bit for each character remembers that no tokens of the text
meet there. Any two neighbours that fit make the whole text fit, so the result is exact.

No piece of a usual model goes on beyond the end of a word, so texts are cut there and the
tokens of a word are kept for its next occurrences. Characters without a piece become their
bytes. A null text counts as empty and has only the end id. Documents are encoded one by one:
null ids, repeated rows and further columns change nothing for the others.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
#: Rows handled at once.
ROWS = 256
#: Words kept in each of two halves (when the newer is full, the older is dropped), the longest of them, and pairs of pieces kept.
KEPT_WORDS, KEPT_LENGTH, KEPT_PAIRS = 300_000, 40, 300_000

codecs.register_error("replace_each_byte", lambda e: ("�" * (e.end - e.start), e.end))


@cache
def _model(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


class PieceEncoder:
    def __init__(self, path: str):
        from ahocorasick import Automaton

        self.library = model = _model(path)
        own = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in own}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in own}
        self.byte_ids = [_packed(model.piece_to_id(f"<0x{b:02X}>")) for b in range(256)]
        self.packed = {p: _packed(i) for p, i in self.ids.items()}
        self.end = _packed(model.eos_id())
        # Pieces that no joining of their own characters leads to never occur.
        self.found = {p for p in self.ids if self.joined(p) == [p]}
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.found), None) for p in self.found}
        self.automaton = Automaton()
        for piece in self.found:
            self.automaton.add_word(piece[::-1], piece)
        self.automaton.make_automaton()
        across = any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids)
        self.words = re.compile(r"(?s:.+)" if across else f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def joined(self, text: str) -> list[str]:
        """The pieces of a short text by joining the best-scored pair, the first of equal ones, until none is left."""
        parts, score = list(text), self.scores.get
        while len(parts) > 1:
            values = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(values)
            if best == -np.inf:
                break
            at = values.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fit(self, left: str, right: str) -> bool:
        """Whether joining the characters of both pieces ends in just these two."""
        if len(self.pairs) > KEPT_PAIRS:
            self.pairs.clear()
        found = self.pairs[left, right] = self.joined(left + right) == [left, right]
        return found

    def pieces(self, text: str) -> list[str]:
        """The pieces of ``text`` from left to right; a character without a piece stands for itself."""
        if text in self.found:
            return [text]
        longest, last = list(text), len(text) - 1
        seen = -1
        for end, piece in self.automaton.iter(text[::-1]):
            if end != seen:  # the longest of the pieces that start there comes first
                longest[last - end], seen = piece, end
        failed, done, at = bytearray(len(text) + 1), [""], 0
        shorter, checked = self.shorter.get, self.pairs.get
        piece = longest[0]
        while at <= last:
            before = done[-1]
            while piece is not None:
                if not failed[at + len(piece)]:
                    if not before or (fits := checked((before, piece))) or (fits is None and self.fit(before, piece)):
                        break
                piece = shorter(piece)
            if piece is None:
                failed[at] = 1
                piece = done.pop()
                at -= len(piece)
            else:
                done.append(piece)
                at += len(piece)
                piece = longest[at] if at <= last else None
        return done[1:]

    def encode(self, text: str | None) -> bytes:
        """Ids with the end id, as little-endian unsigned 32-bit integers."""
        words = self.words.findall(self.library.normalize(text)) if text else []
        if len(self.known) > KEPT_WORDS:
            self.known, self.older = {}, self.known
        known, older, long = self.known, self.older, {}
        for word in set(words).difference(known):
            ids = older.get(word) or b"".join([self.packed.get(p) or self._bytes(p) for p in self.pieces(word)])
            (known if len(word) <= KEPT_LENGTH else long)[word] = ids
        if long:
            return b"".join([known.get(w) or long[w] for w in words]) + self.end
        return b"".join(map(known.__getitem__, words)) + self.end

    def _bytes(self, piece: str) -> bytes:
        return b"".join(self.byte_ids[b] for b in piece.encode())


def _packed(token: int) -> bytes:
    return token.to_bytes(4, "little")


def text_of(ids: list[int], path: str) -> str:
    """The text that ids stand for, without the space that encoding puts first; a byte outside of UTF-8 becomes U+FFFD."""
    adds, model = surfaces(path), _model(path)
    text = b"".join(map(adds.__getitem__, ids)).decode("utf-8", "replace_each_byte")
    if text.startswith(" ") and model.id_to_piece(next(i for i in ids if adds[i])).startswith(SPACE):
        return text[1:]
    return text


@cache
def encoder(path: str) -> PieceEncoder:
    """One encoder for each model file and Python worker, so that later tasks find its words."""
    return PieceEncoder(path)


@cache
def surfaces(path: str) -> list[bytes]:
    """What each id adds to a decoded text; control pieces add nothing."""
    model = _model(path)
    return [
        b"" if model.is_control(i) else bytes([int(p[3:5], 16)]) if model.is_byte(i) else " ⁇ ".encode() if model.is_unknown(i)
        else p.replace(SPACE, " ").encode()
        for i, p in ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))
    ]


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ids (little-endian unsigned 32-bit integers, the end id last)."""

    def encoded(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encoder(model_file).encode
        for part in parts:
            for some in (part.slice(i, ROWS) for i in range(0, len(part), ROWS)):
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array([ids(t.as_py()) for t in some.column(1)], pa.binary())], names=["id", "ids"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(encoded, "id long, ids binary").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model_file: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document: ``id_col``, n_tokens, ids_sha256 (of the decimal ids, joined by spaces), text."""

    def decoded(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [b"%d" % i for i in range(len(surfaces(model_file)))]
        for part in parts:
            for some in (part.slice(i, ROWS) for i in range(0, len(part), ROWS)):
                ids = [np.frombuffer(x.as_py() or b"", "<u4").tolist() for x in some.column(1)]
                yield pa.RecordBatch.from_arrays([
                    some.column(0), pa.array(map(len, ids), pa.int64()),
                    pa.array([hashlib.sha256(b" ".join(map(names.__getitem__, x))).hexdigest() for x in ids], pa.string()),
                    pa.array([text_of(x, model_file) for x in ids], pa.string()),
                ], names=["id", "n_tokens", "ids_sha256", "text"])

    rows = encoded.select(F.col(id_col).alias("id"), "ids")
    return rows.mapInArrow(decoded, "id long, n_tokens long, ids_sha256 string, text string").withColumnRenamed("id", id_col)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents encoded and decoded again, with digests of the ids and of the decoded text."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), model_file)
    return decode(encoded, model_file).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
