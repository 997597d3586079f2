"""Exact quantiles by selection agree with NumPy, also when windows must be narrowed."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from gapwise.operators.quantiles import exact_quantiles, medians_without

PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]


def _frame(spark, cols):
    n = len(next(iter(cols.values())))
    rows = [tuple(None if (v := cols[c][i]) is None else float(v) for c in cols) for i in range(n)]
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))


@pytest.mark.parametrize("direct_limit", [100_000, 40])
def test_matches_numpy(spark, direct_limit):
    rng = np.random.default_rng(11)
    n = 3000
    hot = np.where(rng.random(n) < 0.34, 7.0, rng.integers(0, 500, n).astype(float))  # a third is one value
    wide = rng.normal(0, 1000, n)
    sparse = np.where(rng.random(n) < 0.9, np.nan, rng.random(n))
    cols = {"hot": list(hot), "wide": list(wide), "sparse": [None if np.isnan(x) else x for x in sparse]}
    got = exact_quantiles(_frame(spark, cols), list(cols), PROBS, direct_limit=direct_limit, accuracy=200)
    for c, values in cols.items():
        arr = np.array([x for x in values if x is not None and not np.isnan(x)])
        assert got[c] == pytest.approx(list(np.quantile(arr, PROBS)), rel=1e-12, abs=1e-12)


def test_small_cases(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert exact_quantiles(df, ["x"], [0.25, 0.5, 0.75]) == {"x": [1.75, 2.5, 4.75]}
    empty = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(empty, ["x"], [0.5]) == {"x": [None]}


def test_medians_of_all_rows_but_some_parts(spark):
    rng = np.random.default_rng(5)
    n = 2000
    cols = {
        "part": rng.integers(0, 5, n).astype(float),
        "wide": rng.normal(0, 1000, n),
        "few": rng.integers(0, 3, n).astype(float),
        "sparse": np.where(rng.random(n) < 0.9, np.nan, rng.random(n)),
        "none": np.full(n, np.nan),
    }
    df = _frame(spark, {c: [None if np.isnan(x) else x for x in v] for c, v in cols.items()})
    left_out = {0: {0}, 1: {1, 2}, 2: {0, 1, 2, 3, 4}, 3: set()}
    names = ["wide", "few", "sparse", "none"]
    found = medians_without(df, names, F.col("part").cast("int"), left_out)
    assert set(found) == {(c, key) for c in names for key in left_out}
    for (c, key), median in found.items():
        values = cols[c][~np.isin(cols["part"], list(left_out[key])) & ~np.isnan(cols[c])]
        assert median == (pytest.approx(np.median(values)) if len(values) else None)
