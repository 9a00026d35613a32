"""Words and word shingles of whole texts as 64-bit hashes, computed on arrays of bytes.

A word is a run of characters other than space and U+0009 to U+000D; A to Z count as
their lower-case letters. A batch of texts is hashed at once: every byte gets a fixed
64-bit value, a word's hash is the polynomial of its bytes (read off prefix sums, modulo
2**64), and a shingle's hash combines the hashes of its words in order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BATCH_BYTES = 1 << 21
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (one-to-one)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _byte_values() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(0x1F83D9ABFB41BD6B))


_VALUES = _byte_values()
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for i below ``n``; kept, and grown when a longer text comes."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(n + n // 4 + 1, base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def batches(texts: Sequence[str | None], most: int = BATCH_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Texts as UTF-8 in runs of about ``most`` bytes, each with the position of its first text."""
    start, run, size = 0, [], 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        if run and size + len(data) > most:
            yield start, run
            start, run, size = i, [], 0
        run.append(data)
        size += len(data) + 1
    if run:
        yield start, run


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All words' hashes in order, and the bounds of each text's words among them (one more than texts)."""
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    apart = _SEPARATOR[data]
    edges = np.flatnonzero(np.diff(apart, prepend=True))
    starts, ends = edges[0::2], edges[1::2]
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(_VALUES[data] * _power(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power(pow(_BASE, -1, 1 << 64), len(data))[starts])
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, offsets)


def combine(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive items; empty if there are fewer items."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total += hashes[i : i + n] * np.uint64(pow(0xA0761D6478BD642F, i + 1, 1 << 64))
    return mix(total)


def shingle_sets(texts: Sequence[bytes], size: int) -> Iterator[np.ndarray]:
    """Each text's distinct ``size``-word shingles as sorted hashes.

    A text with fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    words, bounds = hash_words(texts)
    runs = combine(words, size)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        elif b > a:
            yield combine(words[a:b], b - a) ^ np.uint64(b - a)
        else:
            yield np.empty(0, dtype=np.uint64)
