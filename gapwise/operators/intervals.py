"""Uncertainty of the buffer what-if: bootstrap intervals with cars as the sample.

Rentals of one car are alike, so whole cars are resampled. Each car counts k times in a resample, k
being drawn from a Poisson distribution with mean 1. The draw is a hash of seed, car and resample,
so a car can be weighted wherever it is, and the intervals do not depend on order or partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwise.config import parts_for
from gapwise.functions.rental_exprs import PRICE, RAW_DELAY, RAW_GAP, SCOPES, is_conflict, is_connect, nan_to_null
from gapwise.operators.rentals import DEFAULT_BUFFERS
from gapwise.operators.scenarios import buffer_scenarios, first_blocking_buffer

METRICS = ("blocked_ratio", "revenue_blocked_ratio", "conflict_ratio", "conflicts_resolved_ratio")
# Prices count in these units, so that sums are exact in any order.
PRICE_UNIT = 1e-4
# Cars weighted at a time: bounds a task's memory.
CARS_AT_ONCE = 500
# Below which 32-bit number a draw is at most 0, 1, 2, ...; larger counts are rarer than 2**-32.
_POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]) * 2**32


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def poisson_weights(cars: np.ndarray, resamples: int, seed: int) -> np.ndarray:
    """How often each car counts in each resample: (resamples, cars)."""
    rows = _mixed(np.arange(resamples, dtype=np.uint64) + np.uint64(seed << 32))
    draws = _mixed(_mixed(cars.astype(np.int64).view(np.uint64)) ^ rows[:, None]) >> np.uint64(32)
    weights = np.zeros(draws.shape, np.float32)
    for bound in _POISSON:
        weights += draws >= bound
    return weights.astype(float)


def scenario_intervals(
    rentals: DataFrame,
    buffers: Sequence[float] = DEFAULT_BUFFERS,
    resamples: int = 2000,
    seed: int = 42,
    coverage: float = 0.95,
) -> DataFrame:
    """Every ratio of the buffer what-if with the interval that holds ``coverage`` of its resamples.

    Returns (buffer_hours, scope, metric, value, low, high). One pass reduces each car to its counts;
    tasks then send one row of sums per resample, and ``resamples`` rows reach the driver.
    """
    ordered = sorted(buffers)
    cells = [(scope, j) for scope in SCOPES for j in range(len(ordered))]
    # Rentals alike in all that the ratios use are counted first, so the wide sums per car, dealt by
    # car into parts of bounded size, never meet a car with very many rentals.
    price = nan_to_null(F.col(PRICE).cast("double")) if PRICE in rentals.columns else F.lit(None).cast("double")
    alike = (
        rentals.select(
            "car_id", is_connect().alias("c"), is_conflict(RAW_DELAY, RAW_GAP).alias("k"),
            first_blocking_buffer(ordered).alias("fb"), F.coalesce(F.round(price / PRICE_UNIT), F.lit(0.0)).alias("units"),
        )
        .groupBy("car_id", "c", "k", "fb")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("units").alias("units"))
    )
    conflict, blocks = F.col("k"), F.col("fb")
    total = lambda column, condition: F.sum(F.when(condition, F.col(column)).otherwise(0))
    sums = []
    for scope, j in cells:
        inside = F.lit(True) if scope == SCOPES[0] else F.col("c")
        blocked = inside & (blocks <= j)
        sums += [
            total("n", inside), total("n", inside & conflict), total("n", blocked), total("n", blocked & conflict),
            total("units", inside), total("units", blocked),
        ]
    names = [f"s{i}" for i in range(len(sums))]
    per_car = (
        alike.repartition(parts_for(rentals), "car_id")
        .groupBy("car_id")
        .agg(*[s.cast("double").alias(n) for s, n in zip(sums, names)])
    )

    def resampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((resamples, len(names)))
        for batch in batches:
            for at in range(0, len(batch), CARS_AT_ONCE):
                part = batch.iloc[at : at + CARS_AT_ONCE]
                total += poisson_weights(part["car_id"].to_numpy(), resamples, seed) @ part[names].to_numpy()
        yield pd.DataFrame(total, columns=names).assign(resample=range(resamples))

    drawn = per_car.mapInPandas(resampled, ", ".join(f"{n} double" for n in names) + ", resample int")
    table = drawn.groupBy("resample").agg(*[F.sum(n).alias(n) for n in names]).drop("resample").toPandas().to_numpy()
    tails = [100 * (1 - coverage) / 2, 100 * (1 + coverage) / 2]
    has_price = PRICE in rentals.columns
    rows = []
    for (scope, j), part in zip(cells, np.split(table, len(cells), axis=1)):
        n, conflicts, blocked, resolved, revenue, revenue_blocked = part.T
        pairs = {
            "blocked_ratio": (blocked, n), "revenue_blocked_ratio": (revenue_blocked, revenue),
            "conflict_ratio": (conflicts, n), "conflicts_resolved_ratio": (resolved, conflicts),
        }
        for metric, (top, bottom) in pairs.items():
            ratios = np.divide(top, bottom, out=np.zeros(resamples), where=bottom != 0)
            known = has_price or metric != "revenue_blocked_ratio"
            rows.append((float(ordered[j]), scope, metric, *(map(float, np.percentile(ratios, tails)) if known else (None, None))))
    intervals = rentals.sparkSession.createDataFrame(
        rows, "buffer_hours double, scope string, metric string, low double, high double"
    )
    values = buffer_scenarios(rentals, ordered).unpivot(["buffer_hours", "scope"], list(METRICS), "metric", "value")
    # One row per buffer, scope and ratio on either side.
    return values.join(F.broadcast(intervals), ["buffer_hours", "scope", "metric"]).select(
        values.buffer_hours, "scope", "metric", "value", "low", "high"
    )
