"""Vectorised hashing of bytes, words and word runs for use inside tasks.

A text's hash is a polynomial over its bytes with coefficients from a random table, taken
modulo 2**64 and mixed. Prefix sums give the hash of any span without reading it again, so
whole batches of documents are hashed with a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
# Lower-cases A-Z and turns the white-space bytes 09-0D into a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
# 0: white space, 1: letters, digits and everything beyond ASCII, 2: marks.
PIECE_KINDS = np.array([0 if b == 32 or 9 <= b <= 13 else 1 if b > 127 or chr(b).isalnum() else 2
                        for b in range(256)], np.uint8)
CHUNK_BYTES = 1 << 18  # a worker holds arrays of over fifty times this size

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, 2 * CHUNK_BYTES)
        for i, base in enumerate((BASE, INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of a byte array, one longer than it."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _power_tables(len(data) + 1)[0][:len(data)], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end), equal for equal contents anywhere."""
    return mix((sums[end] - sums[start]) * _power_tables(len(sums))[1][start])


def utf8(text: str | None) -> bytes:
    return text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""


def chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts holding about ``limit`` bytes; a longer text is alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def word_spans(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Joined folded bytes, start and end of every word, and the number of words per text."""
    data = np.frombuffer(b" ".join(texts).translate(FOLD) + b" ", np.uint8)
    word = np.zeros(len(data) + 1, bool)
    word[1:] = data != 32
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    firsts = np.searchsorted(starts, np.cumsum(lengths) - lengths)
    return data, starts, ends, np.diff(np.append(firsts, len(starts)))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts in order, and the number of words per text."""
    data, starts, ends, counts = word_spans(texts)
    return span_hashes(prefix_sums(data), starts, ends), counts


def piece_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`word_hashes`, but case counts and runs of marks are pieces of their own."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    kind = PIECE_KINDS[data]
    cuts = np.flatnonzero(np.append(True, kind[1:] != kind[:-1]))
    ends = np.append(cuts[1:], len(data))
    piece = kind[cuts] > 0
    starts, ends = cuts[piece], ends[piece]
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    firsts = np.searchsorted(starts, np.cumsum(lengths) - lengths)
    return span_hashes(prefix_sums(data), starts, ends), np.diff(np.append(firsts, len(starts)))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words; empty when there are fewer."""
    n = len(words) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(BASE) + words[i:i + n]
    return mix(out)
