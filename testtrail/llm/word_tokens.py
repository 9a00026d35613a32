"""Token ids of whole texts by a word-level tokenizer file of the tokenizers library.

For a tokenizer that drops white space, no token crosses a space or a line end, so a text's
ids are those of its pieces between them. Each distinct piece goes to the library once and
its ids are kept for later texts, which is several times faster than whole texts. Plain
words go there many at a time, joined by spaces, and are told apart by their word-end
tokens. What is kept is bounded: when the newer half is full, the older half is dropped.

The tokenizer also parts letters from the punctuation after them and ignores case, so a
text is cut there and put in lower case first: a word is then one piece wherever it stands.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from typing import TYPE_CHECKING

import numpy as np

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Pieces kept in each of two halves, and the longest piece that is kept.
STORED_PIECES, STORED_LENGTH = 400_000, 40
TOGETHER = 1 << 20
WORD_END = "</w>"

#: Lower case of each Latin-1 character, with line ends as spaces.
_LOWER = bytes(range(256)).decode("latin-1").lower().replace("\n", " ").encode("latin-1")
_MARK = np.isin(np.arange(256), list(string.punctuation.encode()))
_LATIN_LETTER = np.array([chr(i).isalpha() for i in range(256)])
_ASCII_LETTER = _LATIN_LETTER & (np.arange(256) < 128)


def pieces(text: str) -> list[str]:
    """The text cut at spaces, at line ends and between a letter and a punctuation mark.

    Only Latin-1 texts are put in lower case: elsewhere, letters may combine with the marks
    that follow them, which must happen before. There, words are cut after ASCII letters.
    """
    try:
        data, coding, letter = text.encode("latin-1").translate(_LOWER), "latin-1", _LATIN_LETTER
    except UnicodeEncodeError:
        data, coding, letter = text.replace("\n", " ").encode("utf-8"), "utf-8", _ASCII_LETTER
    codes = np.frombuffer(data, dtype=np.uint8)
    cuts = np.flatnonzero(letter[codes[:-1]] & _MARK[codes[1:]])
    if len(cuts):
        spaced = np.full(len(codes) + len(cuts), 32, dtype=np.uint8)
        old = np.ones(len(spaced), dtype=bool)
        old[cuts + np.arange(1, len(cuts) + 1)] = False
        spaced[old] = codes
        data = spaced.tobytes()
    return data.decode(coding).split(" ")


class PieceEncoder:
    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        #: The same model without preparation of the text, which lower-case ASCII words do not need.
        self.plain = Tokenizer(self.library.model)
        self.plain.pre_tokenizer = WhitespaceSplit()
        vocabulary = self.library.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    def encode(self, text: str | None, end: Sequence[int] = ()) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; ``end`` is appended. A null text counts as empty."""
        return next(self.encode_all([text], end))

    def encode_all(self, texts: Iterable[str | None], end: Sequence[int] = ()) -> Iterator[bytes]:
        """The ids of each text in turn; new pieces of about ``TOGETHER`` characters of text are learned at once."""
        tail, some, size = np.asarray(end, dtype="<u4").tobytes(), [], 0
        for text in texts:
            some.append(pieces(text) if isinstance(text, str) else [])
            size += len(text or "")
            if size > TOGETHER:
                yield from self._encode(some, tail)
                some, size = [], 0
        yield from self._encode(some, tail)

    def _encode(self, texts: list[list[str]], tail: bytes) -> Iterator[bytes]:
        if len(self.known) > STORED_PIECES:
            self.known, self.older = {"": b""}, self.known
        new = set().union(*texts).difference(self.known)
        if new:
            self._learn(new)
        for cut in texts:
            yield b"".join(map(self.known.__getitem__, cut)) + tail
        for piece in new:
            if len(piece) > STORED_LENGTH:
                del self.known[piece]

    def _learn(self, new: Iterable[str]) -> None:
        known, older = self.known, self.older
        words, cut, odd = set(), [], []
        for piece in new:
            if (ids := older.get(piece)) is not None:
                known[piece] = ids
                continue
            if len(piece) <= STORED_LENGTH and piece.isalpha() and piece.islower():
                words.add(piece)
                continue
            word, mark = (piece[:-1], piece[-1]) if piece[-1] in ".,;:!?" else (piece, "")
            # A final Σ has two lower forms, and a lower İ ends in a mark that joins the punctuation after it.
            if not word.lower().isalpha() or "Σ" in word or len(word) > STORED_LENGTH:
                odd.append(piece)
                continue
            cut.append((piece, word := word.lower(), mark))
            if word not in known:
                if (ids := older.get(word)) is None:
                    words.add(word)
                else:
                    known[word] = ids
        known.update(self._words(sorted(words, key=str.isascii)))
        known.update(zip(odd, self._ids(odd)))
        for piece, word, mark in cut:
            if mark and mark not in known:
                known[mark] = self._ids([mark])[0]
            known[piece] = known[word] + known[mark]

    def _words(self, words: list[str]) -> Iterable[tuple[str, bytes]]:
        """Words of letters only, encoded together."""
        for i in range(0, len(words), 1000):
            some = words[i : i + 1000]
            library = self.plain if some[0].isascii() else self.library
            ids = np.array(self._encoded([" ".join(some)], library)[0].ids, dtype="<u4")
            ends = (4 * (np.flatnonzero(self.closes[ids]) + 1)).tolist()
            if len(ends) != len(some):  # a letter that the tokenizer's rules take apart
                yield from zip(some, self._ids(some))
                continue
            data, start = ids.tobytes(), 0
            for word, end in zip(some, ends):
                yield word, data[start:end]
                start = end

    def _encoded(self, texts: list[str], library: Tokenizer | None = None) -> list:
        return (library or self.library).encode_batch_fast(texts, add_special_tokens=False)

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, dtype="<u4").tobytes() for x in self._encoded(texts)]


@cache
def encoder(path: str) -> PieceEncoder:
    """One encoder for each file and Python worker, so that later tasks find its pieces."""
    return PieceEncoder(path)


def default_tokenizer() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
