"""Vectorised hashing of UTF-8 text: fixed-length byte windows, words, and runs of words.

All hashes are 64-bit polynomials with an odd base over random byte values, so a hash depends on
the bytes alone and is the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_RANDOM = np.random.default_rng(20240229)
BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
WORD_BASE = 0xC2B2AE3D27D4EB4F
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[32, *range(9, 14)]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of polynomial hashes, whose low bits alone are weak."""
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``; the longest run asked for so far is kept."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 17), base, dtype=np.uint64)
        known[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(known)
    return known[:n]


def window_hashes(values: np.ndarray, width: int, base: int) -> np.ndarray:
    """Hash of every window of ``width`` values, by doubling; as many as there are full windows."""
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out, done, level, size = None, 0, values, 1
    while True:
        if width & size:
            piece = level[done : done + n]
            out = piece if out is None else out * np.uint64(pow(base, size, 1 << 64)) + piece
            done += size
        if done == width:
            return mixed(out)
        level = level[:-size] * np.uint64(pow(base, size, 1 << 64)) + level[size:]
        size *= 2


def pieces(texts: list[bytes], size: int = 1 << 16) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``size`` bytes together (a longer text stands alone)."""
    start = total = 0
    for i, t in enumerate(texts):
        if total and total + len(t) > size:
            yield start, i
            start, total = i, 0
        total += len(t)
    if start < len(texts):
        yield start, len(texts)


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes one after another, each text closed by a line feed; starts and lengths of the texts."""
    lengths = np.fromiter((len(t) for t in texts), dtype=np.int64, count=len(texts))
    starts = np.cumsum(lengths + 1) - lengths - 1
    return np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8), starts, lengths


def word_hashes(texts: list[bytes], fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs of bytes other than ASCII white space), and each text's number of words."""
    data, starts, _ = joined(texts)
    gap = SEPARATOR[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], gap)).astype(np.int8)))
    begin, end = edge[::2], edge[1::2]
    total = np.cumsum((FOLDED_VALUES if fold_case else BYTE_VALUES)[data] * powers(BASE, len(data)))
    total = np.concatenate((np.zeros(1, dtype=np.uint64), total))
    words = mixed((total[end] - total[begin]) * powers(INVERSE, len(data))[begin])
    counts = np.diff(np.append(np.searchsorted(begin, starts), len(begin)))
    return words, counts
