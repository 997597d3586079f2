"""Exact quantiles without holding a column in one task.

Spark's exact ``percentile`` merges every distinct value of a column into one buffer in one
task, which does not survive a high-cardinality column at scale. Here each quantile is found
by exact selection of the values at its two neighbouring ranks:

1. Count the present values of every column (one aggregate pass).
2. While a target rank lies in a window of more than ``direct_limit`` values, narrow the
   window: a bounded ``percentile_approx`` sketch of the window gives values just below and
   above the target, and exact conditional counts confirm that the target lies between them.
   Each round shrinks the window by about ``accuracy / 4``.
3. Rank the few values left in each window with a window function partitioned by (column,
   window), so one task holds at most ``direct_limit`` values, and pick the targets.

Quantiles interpolate linearly between the two ranks around (n - 1) * p, as NumPy, pandas
and Spark's ``percentile`` do. Repeated values and hot values are handled exactly; nothing
but counts, sketch results and the picked values reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwise.config import stored_step
from gapwise.operators.running_totals import running_totals


@dataclass
class _Target:
    column: str
    rank: int
    lo: float = -math.inf
    hi: float = math.inf
    lo_open: bool = False  # the window is (lo, ...] rather than [lo, ...]
    hi_open: bool = False
    below: int = 0  # present values of the column below the window
    size: int = 0  # present values in the window
    spread: float = 2.0  # sketch margin, in units of the sketch's rank error
    value: float | None = None  # set once the rank is known to hold a sketch bound


def _values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, v) for every present value; NaN counts as missing."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns]
    )
    return df.select(F.inline(pairs)).where(F.col("v").isNotNull() & ~F.isnan("v"))


def _in_window(t: _Target) -> F.Column:
    v = F.col("v")
    cond = F.col("column_name") == F.lit(t.column)
    if t.lo != -math.inf:
        cond = cond & ((v > F.lit(t.lo)) if t.lo_open else (v >= F.lit(t.lo)))
    if t.hi != math.inf:
        cond = cond & ((v < F.lit(t.hi)) if t.hi_open else (v <= F.lit(t.hi)))
    return cond


def _narrow(values: DataFrame, targets: list[_Target], accuracy: int) -> None:
    """One round: sketch each open window around its target, then place the target exactly.

    With L and H the sketch values just below and above the target, exact counts tell whether
    the target holds L, holds H (a tie block, however large, resolves at once), or lies
    strictly between them, which becomes the next, much smaller window.
    """
    sketch_aggs = []
    for i, t in enumerate(targets):
        local = (t.rank - t.below + 0.5) / t.size
        margin = t.spread / accuracy
        probs = [max(0.0, local - margin), min(1.0, local + margin)]
        sketch_aggs.append(F.percentile_approx(F.when(_in_window(t), F.col("v")), probs, accuracy).alias(f"s{i}"))
    sketch = values.agg(*sketch_aggs).first()
    bounds = [(float(sketch[f"s{i}"][0]), float(sketch[f"s{i}"][1])) for i in range(len(targets))]
    v = F.col("v")
    count_aggs = []
    for i, (t, (lo, hi)) in enumerate(zip(targets, bounds)):
        inside = _in_window(t)
        count_aggs += [
            F.count_if(inside & (v < F.lit(lo))).alias(f"a{i}"),
            F.count_if(inside & (v <= F.lit(lo))).alias(f"b{i}"),
            F.count_if(inside & (v < F.lit(hi))).alias(f"c{i}"),
            F.count_if(inside & (v <= F.lit(hi))).alias(f"d{i}"),
        ]
    counts = values.agg(*count_aggs).first()
    for i, (t, (lo, hi)) in enumerate(zip(targets, bounds)):
        below_lo, upto_lo, below_hi, upto_hi = (t.below + counts[f"{k}{i}"] for k in "abcd")
        if below_lo <= t.rank < upto_lo:
            t.value = lo
        elif below_hi <= t.rank < upto_hi:
            t.value = hi
        elif upto_lo <= t.rank < below_hi:
            t.lo, t.hi, t.lo_open, t.hi_open = lo, hi, True, True
            t.below, t.size = upto_lo, below_hi - upto_lo
        else:
            # The sketch missed the target: try again with a wider margin.
            t.spread *= 4


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    direct_limit: int = 100_000,
    accuracy: int = 10_000,
) -> dict[str, list[float | None]]:
    """Exact linearly interpolated quantiles of each column's present values.

    Returns {column: [value per prob]}; a column with no present value gives None.
    """
    return quantiles_of(_values(df, columns), list(columns), probs, direct_limit, accuracy)


def quantiles_of(
    values: DataFrame, columns: list[str], probs: Sequence[float], direct_limit: int = 100_000, accuracy: int = 10_000
) -> dict[str, list[float | None]]:
    """Quantiles per ``column_name`` of a long (column_name, v) table of present values."""
    n_of = value_counts(values)
    plan: dict[str, list[tuple[int, int, float]]] = {}
    for c in columns:
        n = n_of.get(c, 0)
        steps = [(n - 1) * p for p in probs] if n else []
        plan[c] = [(math.floor(h), min(math.floor(h) + 1, n - 1), h - math.floor(h)) for h in steps]
    ranks = {c: {r for lo, hi, _ in plan[c] for r in (lo, hi)} for c in columns}
    picked = values_at_ranks(values, ranks, n_of, direct_limit, accuracy)
    return {
        c: [picked[c, lo] + frac * (picked[c, hi] - picked[c, lo]) for lo, hi, frac in plan[c]] or [None] * len(probs)
        for c in columns
    }


def medians_without(
    df: DataFrame, columns: Sequence[str], part: Column, left_out: Mapping[int, Collection[int]]
) -> dict[tuple[str, int], float | None]:
    """For each key of ``left_out``, the median of each column over all rows but the parts named there.

    Returns {(column, key): median}, None without a present value. Every distinct value is counted
    once for all keys; running totals over the sorted values then show which one is in the middle.
    """
    medians: dict[tuple[str, int], float | None] = {(c, key): None for c in columns for key in left_out}
    if not columns:
        return medians
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
    values = df.select(part.alias("part"), F.inline(pairs)).where("v IS NOT NULL AND NOT isnan(v)")
    counted = stored_step(
        values.groupBy("column_name", "v").agg(
            *[F.count_if(~F.col("part").isin(*parts)).alias(f"n{key}") for key, parts in left_out.items()]
        )
    )
    sizes = counted.groupBy("column_name").agg(*[F.sum(f"n{key}").alias(f"size{key}") for key in left_out])
    upto = counted.select("*", *[F.col(f"n{key}").alias(f"upto{key}") for key in left_out])
    upto = running_totals(upto, "column_name", "v", [f"upto{key}" for key in left_out])

    def middle(key: int) -> Column:
        last, first = F.col(f"upto{key}"), F.col(f"upto{key}") - F.col(f"n{key}")
        at = lambda rank: F.max(F.when((first <= rank) & (rank < last), F.col("v")))
        size = F.col(f"size{key}")
        low, high = at(F.floor((size - 1) / 2)), at(F.floor(size / 2))
        return (low + 0.5 * (high - low)).alias(f"median{key}")

    found = upto.join(F.broadcast(sizes), "column_name").groupBy("column_name").agg(*map(middle, left_out))
    for row in found.collect():
        medians |= {(row.column_name, key): row[f"median{key}"] for key in left_out}
    return medians


def value_counts(values: DataFrame) -> dict[str, int]:
    """How many values each ``column_name`` has."""
    return {r["column_name"]: int(r["n"]) for r in values.groupBy("column_name").agg(F.count("v").alias("n")).collect()}


def values_at_ranks(
    values: DataFrame,
    ranks: dict[str, set[int]],
    n_of: dict[str, int],
    direct_limit: int = 100_000,
    accuracy: int = 10_000,
) -> dict[tuple[str, int], float]:
    """The exact value at each 0-based rank of a long (column_name, v) table, by (column_name, rank)."""
    targets = [_Target(c, r, size=n_of[c]) for c in ranks for r in sorted(ranks[c])]

    def still_open():
        return [t for t in targets if t.value is None and t.size > direct_limit]

    rounds = 0
    while still_open():
        rounds += 1
        if rounds > 16:
            raise RuntimeError("Quantile windows did not narrow; the sketch accuracy is too low")
        _narrow(values, still_open(), accuracy)
    picked = {(t.column, t.rank): t.value for t in targets if t.value is not None}
    return picked | _pick(values, [t for t in targets if t.value is None])


def _pick(values: DataFrame, targets: list[_Target]) -> dict[tuple[str, int], float]:
    """The value at each target rank, ranking only the values of each target's window."""
    if not targets:
        return {}
    windows: dict[tuple, list[_Target]] = {}
    for t in targets:
        windows.setdefault((t.column, t.lo, t.hi, t.lo_open, t.hi_open, t.below), []).append(t)
    keys = list(windows)
    below = {w: key[-1] for w, key in enumerate(keys)}
    local = {w: [t.rank - below[w] + 1 for t in windows[key]] for w, key in enumerate(keys)}
    # One scan: each value is tagged with the windows it falls in (usually none or one).
    tags = F.array_compact(F.array(*[F.when(_in_window(windows[key][0]), F.lit(w)) for w, key in enumerate(keys)]))
    tagged = values.select("column_name", "v", F.explode(tags).alias("_w"))
    below_of = F.element_at(F.array(*[F.lit(below[w]) for w in range(len(keys))]), F.col("_w") + 1)
    wanted = F.lit(False)
    for w in range(len(keys)):
        wanted = wanted | ((F.col("_w") == w) & F.col("_rn").isin(*local[w]))
    # Each window holds at most ``direct_limit`` values, so each window partition is bounded.
    order = Window.partitionBy("_w").orderBy("v")
    ranked = tagged.withColumn("_rn", F.row_number().over(order)).where(wanted).withColumn("_below", below_of)
    found = {}
    for r in ranked.select("column_name", "_below", "_rn", "v").collect():
        found[(r["column_name"], int(r["_below"]) + int(r["_rn"]) - 1)] = float(r["v"])
    return found
