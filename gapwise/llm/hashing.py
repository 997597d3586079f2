"""Vectorised hashes of words and byte strings inside one text.

A text's bytes are summed once as ``table[byte] * BASE**position`` modulo 2**64. The hash of any
substring is then a difference of two sums, shifted back to position 0, so equal strings have
equal hashes wherever they stand.
"""

from __future__ import annotations

import numpy as np

U64 = np.uint64
# Long texts are hashed in blocks of this many bytes to bound memory.
BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1
_TABLE = np.random.default_rng(2026).integers(0, 2**64, 256, dtype=U64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(1 << 12, 1 << (n - 1).bit_length())
        steps = np.full(size, base, U64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


class SubstringHashes:
    """Hashes of any substrings of ``data`` (at most about BLOCK bytes at a time)."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, U64)
        np.cumsum(_TABLE[data] * powers(BASE, len(data)), out=self._sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        back = powers(pow(BASE, -1, 2**64), len(self._sums))
        return mixed((self._sums[end] - self._sums[start]) * back[start])

    def windows(self, size: int) -> np.ndarray:
        """The hash of every substring of ``size`` bytes, by start."""
        back = powers(pow(BASE, -1, 2**64), len(self._sums))
        return mixed((self._sums[size:] - self._sums[:-size]) * back[: len(self._sums) - size])


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word (run of bytes other than ASCII white space), in text order."""
    found, at = [], 0
    while at < len(text):
        end = len(text)
        if end - at > BLOCK:
            cut = max(text.rfind(space, at, at + BLOCK) for space in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f"))
            if cut <= at:  # one word longer than a block
                later = [p for s in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f") if (p := text.find(s, at + BLOCK)) >= 0]
                cut = min(later, default=end)
            end = cut
        data = np.frombuffer(text, np.uint8, end - at, at)
        edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
        if len(edges):
            found.append(SubstringHashes(data).between(edges[::2], edges[1::2]))
        at = end + (end == at)
    return np.concatenate(found) if found else np.zeros(0, U64)


def sequence_hashes(items: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive items, by start."""
    n = len(items) - size + 1
    if n <= 0:
        return np.zeros(0, U64)
    total = items[:n].copy()
    for i in range(1, size):
        total *= U64(BASE)
        total += items[i : i + n]
    return mixed(total)
