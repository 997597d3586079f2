"""Periodic runs against trying every period at every place."""

import random

import numpy as np
import pytest

from gapwise.llm import periodic_runs
from gapwise.llm.periodic_runs import Run


def _all_runs(words):
    found = []
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            stretch = words[start : start + length]
            if length >= max(24, 3 * period) and not any(stretch[:-p] == stretch[p:] for p in range(1, period)):
                found.append(Run(start, length, period))
            i += 1
    return sorted(found, key=lambda run: (run.start, run.period))


def test_equals_trying_every_period():
    drawn, total = random.Random(5), 0
    for _ in range(2000):
        n = drawn.choice([0, 1, 23, 24, 25, 70, 230])
        words = [drawn.randrange(drawn.choice([1, 2, 3, 50])) for _ in range(n)]
        for _ in range(drawn.randrange(4) if n else 0):
            start = drawn.randrange(n)
            period = drawn.randint(1, (n - start) // 3 + 1)
            for i in range(start + period, drawn.randint(start, n)):
                words[i] = words[i - period]
        expected = _all_runs(words)
        assert periodic_runs.find_runs(np.array(words, int)) == expected
        total += len(expected)
    assert total > 100


def test_convolution_finds_every_copy_and_undoes_itself():
    words = np.random.default_rng(1).integers(0, 2, 500)
    for size in (8, 16, 64):
        starts = np.arange(0, 500 - size, size)
        found = set(zip(*(x.tolist() for x in periodic_runs.zero_mismatches(words, starts, size, size))))
        expected = {
            (s, d) for s in starts.tolist() for d in range(size, 2 * size + 1)
            if s + d + size <= 500 and (words[s : s + size] == words[s + d : s + d + size]).all()
        }
        assert found == expected
    rows = np.random.default_rng(2).integers(0, periodic_runs.PRIME, (3, 256)).astype(np.uint64)
    assert (periodic_runs._inverse(periodic_runs._transform(rows)) == rows).all()


def test_very_long_and_very_repetitive_texts():
    assert periodic_runs.find_runs(np.zeros(300_000, int)) == [Run(0, 300_000, 1)]
    period = np.random.default_rng(3).integers(0, 9, 40_000)
    assert Run(0, 130_000, 40_000) in periodic_runs.find_runs(np.tile(period, 4)[:130_000])


def test_strongest_run_compares_exactly():
    assert periodic_runs.strongest([]) is None
    runs = [Run(9, 40, 10), Run(5, 24, 6), Run(5, 28, 7), Run(0, 39, 10)]
    assert periodic_runs.strongest(runs) == Run(5, 24, 6)


def test_odd_rows(spark):
    rows = [(1, "x y " * 20, 0), (1, "x y " * 20, 0), (None, "a\u00a0b\n" * 30 + "end", 0), (3, None, 0), (4, " \n", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = periodic_runs.periodic_runs(docs).collect()
    assert sorted((r.collapsed, [tuple(run) for run in r.runs]) for r in found) == [
        ("", []), ("", []), ("a\u00a0b end", [(0, 30, 1)]), ("x y", [(0, 40, 2)]), ("x y", [(0, 40, 2)])
    ]
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.find_runs(np.zeros(30, int), least_length=12)
