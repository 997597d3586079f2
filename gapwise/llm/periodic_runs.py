"""Find stretches of text that repeat a sequence of words over and over.

A run with period q is searched at the dyadic scale that q falls into. The text is cut into blocks
no longer than q, so a run holds a whole block and the copy one period later. Where a block occurs
again is where its squared differences from the following words sum to zero, which a convolution
gives for all distances at once. The convolution is an exact integer one (a number-theoretic
transform modulo a prime), so no copy is missed; each distance found is compared word by word and
extended to both sides. A text of n words takes about n log(n)**2 steps, however repetitive it is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cmp_to_key, lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwise.llm.common import text_or_empty

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# 15 * 2**27 + 1 has roots of unity for all transforms of up to 2**27 items; 31 generates them.
PRIME, GENERATOR = 15 * 2**27 + 1, 31
SMALLEST_BLOCK = 8
# Blocks are transformed together up to this many items.
BATCH_ITEMS = 1 << 20


class Run(NamedTuple):
    start: int
    length: int
    period: int


@lru_cache(maxsize=64)
def _roots(half: int, inverse: bool) -> np.ndarray:
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(half, np.uint64)
    size = 1
    while size < half:
        powers[size : 2 * size] = powers[:size] * np.uint64(pow(root, size, PRIME)) % PRIME
        size *= 2
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(low + high) % PRIME, (low + (PRIME - high)) * _roots(half, False) % PRIME], 2)
        rows = rows.reshape(len(rows), -1)
        half //= 2
    return rows


def _inverse(rows: np.ndarray) -> np.ndarray:
    """Undo ``_transform``."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * _roots(half, True) % PRIME
        rows = np.stack([(low + high) % PRIME, (low + (PRIME - high)) % PRIME], 2).reshape(len(rows), -1)
        half *= 2
    return rows * np.uint64(pow(size, -1, PRIME)) % PRIME


def zero_mismatches(words: np.ndarray, starts: np.ndarray, size: int, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the block of ``size`` words at each start occurs ``shift`` to ``shift + size`` words later.

    Returns block starts and distances. ``size`` is a power of two. Modulo a prime, a sum may be
    zero by chance, so a distance is a candidate; a true one is never left out.
    """
    padded = np.concatenate([words, np.full(shift + 2 * size, -1)])
    found = []
    for at in range(0, len(starts), BATCH_ITEMS // size):
        begins = starts[at : at + BATCH_ITEMS // size, None]
        # Past the end of the text stands a number that is no word.
        block = (padded[begins + np.arange(size)] + 1).astype(np.uint64)
        window = (padded[begins + shift + np.arange(2 * size)] + 1).astype(np.uint64)
        reversed_block = np.zeros_like(window)
        reversed_block[:, :size] = block[:, ::-1]
        products = _inverse(_transform(reversed_block) * _transform(window) % PRIME)[:, size - 1 :]
        squares = np.zeros((len(window), 2 * size + 1), np.uint64)
        np.cumsum(window * window % PRIME, axis=1, out=squares[:, 1:])
        own = (block * block % PRIME).sum(axis=1)[:, None]
        sums = own + squares[:, size:] - squares[:, : size + 1]
        row, distance = np.nonzero(sums % PRIME == 2 * products % PRIME)
        found.append((begins[row, 0], distance + shift))
    blocks, distances = zip(*found) if found else ([np.zeros(0, int)], [np.zeros(0, int)])
    return np.concatenate(blocks), np.concatenate(distances)


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences have in common from their start."""
    at, step, end = 0, 64, min(len(a), len(b))
    while at < end:
        differ = np.flatnonzero(a[at : min(at + step, end)] != b[at : min(at + step, end)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return end


def find_runs(words: np.ndarray, least_length: int = 24, least_periods: int = 3) -> list[Run]:
    """All maximal runs of at least ``least_length`` words and ``least_periods`` periods, by start.

    ``words`` are numbers from 0; equal words have equal numbers. A run's period is its smallest
    one, and no neighbouring word extends it. ``least_length`` is at least 24 and
    ``least_periods`` at least 3, so that each run holds a whole block and its copy.
    """
    if least_length < 3 * SMALLEST_BLOCK or least_periods < 3:
        raise ValueError("Runs need at least 24 words and three periods")
    n = len(words)
    if n < least_length:
        return []
    # Distance from each word to the next equal one.
    order = np.argsort(words, kind="stable")
    following = np.full(n, n)
    same = words[order[1:]] == words[order[:-1]]
    following[order[:-1][same]] = np.diff(order)[same]
    runs: list[Run] = []
    size = SMALLEST_BLOCK
    while least_periods * size <= n or size == SMALLEST_BLOCK:
        starts = np.arange(0, n - size + 1, size)
        # A block can only occur again within its window if each of its words does.
        recurs = np.maximum.reduceat(following, starts)[: len(starts)] if len(starts) else starts
        if len(starts) and starts[-1] + size < n:
            recurs[-1] = following[starts[-1] : starts[-1] + size].max()
        open_blocks = recurs <= 2 * size
        for run in runs:
            # Inside a known run with a shorter period, copies only lie at multiples of that period.
            open_blocks[-(-run.start // size) : max(0, (run.start + run.length) // size - 2)] = False
        starts = starts[open_blocks]
        blocks, distances = zero_mismatches(words, starts, size, size)
        if size == SMALLEST_BLOCK:
            near = zero_mismatches(words, starts, size, 1)
            closer = near[1] < size
            blocks, distances = np.append(near[0][closer], blocks), np.append(near[1][closer], distances)
        runs += _extended(words, blocks, distances, size, runs, least_length, least_periods)
        size *= 2
    return sorted(runs, key=lambda run: (run.start, run.period))


def _extended(
    words: np.ndarray, blocks: np.ndarray, distances: np.ndarray, size: int, known: list[Run], least_length: int,
    least_periods: int,
) -> list[Run]:
    """The new runs that grow from blocks found again at the given distances."""
    by_block = np.lexsort((distances, blocks))
    blocks, distances = blocks[by_block], distances[by_block]
    pending = np.ones(len(blocks), bool)

    def settle(start: int, end: int, period: int) -> None:
        """Matches inside a stretch at multiples of its period say nothing new."""
        part = slice(*np.searchsorted(blocks, [start, end]))
        inside = (distances[part] % period == 0) & (blocks[part] + size + distances[part] <= end)
        pending[part] &= ~inside

    for run in known:
        settle(run.start, run.start + run.length, run.period)
    found = []
    for i in np.lexsort((blocks, distances)):
        if not pending[i]:
            continue
        block, period = int(blocks[i]), int(distances[i])
        after = _equal_words(words[block:], words[block + period :])
        if after < size:  # zero only modulo the prime
            continue
        before = _equal_words(words[:block][::-1], words[: block + period][::-1])
        start, end = block - before, block + after + period
        if end - start >= max(least_length, least_periods * period):
            found.append(Run(start, end - start, period))
        settle(start, end, period)
    return found


def strongest(runs: list[Run]) -> Run | None:
    """The run with the most periods; on a tie the first, then the one with the shorter period."""
    def compare(a: Run, b: Run) -> int:
        return b.length * a.period - a.length * b.period or a.start - b.start or a.period - b.period

    return min(runs, key=cmp_to_key(compare), default=None)


_FOUND = pa.struct([
    ("runs", pa.list_(pa.struct([(name, pa.int64()) for name in Run._fields]))),
    ("strongest", pa.struct([(name, pa.int64()) for name in Run._fields])),
    ("runs_sha256", pa.string()),
    ("collapsed", pa.string()),
])
_RUN = "struct<start: bigint, length: bigint, period: bigint>"


def _runs_of_texts(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        words = WORD.findall(text.as_py())
        runs = find_runs(pd.factorize(np.array(words, object))[0]) if words else []
        if runs:
            # Each run opens after its first period and closes at its end.
            edges = np.zeros(len(words) + 1, int)
            for run in runs:
                edges[run.start + run.period] += 1
                edges[run.start + run.length] -= 1
            words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
        best = strongest(runs)
        listed = "".join(f"{run.start},{run.length},{run.period}\n" for run in runs)
        rows.append({
            "runs": [run._asdict() for run in runs],
            "strongest": best and best._asdict(),
            "runs_sha256": hashlib.sha256(listed.encode()).hexdigest(),
            "collapsed": " ".join(words),
        })
    return pa.array(rows, _FOUND)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as (doc_id, runs, strongest, runs_sha256, collapsed).

    ``runs`` are the runs of at least 24 words and three periods in the whole text, by start and
    period, as (start, length, period) in words. ``collapsed`` is the text with one period left of
    each run and one space between words. A null or empty text has no runs. Rows are independent
    of each other, so repeated ids and rows give repeated results.
    """
    kind = f"struct<runs: array<{_RUN}>, strongest: {_RUN}, runs_sha256: string, collapsed: string>"
    return docs.select("doc_id", F.arrow_udf(_runs_of_texts, kind)(text_or_empty()).alias("found")).select(
        "doc_id", "found.*"
    )
