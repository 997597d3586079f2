"""Least-squares price models from one table of cross-products.

Fitting by the normal equations needs the rows only through the products of their columns. Those
are summed in one pass, separately for each part of the rows (such as a fold), in a raw design that
does not depend on fill values: every number has a slot for its value and one for being missing,
every category its own slot. Any model over any union of parts, with any features left out, then
comes from the same small matrix: filling missing values is a linear step on the raw slots.

Predictions equal those of a separate fit with ``features.price_pipeline`` and
``models.linear_estimator``.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwise.operators.features import KEY, LABEL, FeatureRoles

# The driver holds a square matrix of this many slots for each part.
MOST_SLOTS = 4096


@dataclass(frozen=True)
class RawDesign:
    """The raw slots of a row: 1, (value, is missing) per number, (categories, is missing) per category."""

    numeric: tuple[str, ...]
    categories: dict[str, tuple[str, ...]]

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric + tuple(self.categories)

    def slots(self, feature: str) -> slice:
        """The slots of a feature; the last one marks a missing value."""
        if feature in self.numeric:
            first = 1 + 2 * self.numeric.index(feature)
            return slice(first, first + 2)
        first = 1 + 2 * len(self.numeric)
        for name, values in self.categories.items():
            if name == feature:
                return slice(first, first + len(values) + 1)
            first += len(values) + 1
        raise KeyError(feature)

    @property
    def width(self) -> int:
        return 1 + 2 * len(self.numeric) + sum(len(v) + 1 for v in self.categories.values())

    def columns(self) -> list[Column]:
        return [F.col(c).cast("double").alias(c) for c in self.numeric] + [F.col(c) for c in self.categories]

    def matrix(self, rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """The raw slots of each row, and whether all of its categories have a slot."""
        out = np.zeros((len(rows), self.width))
        known = np.ones(len(rows), bool)
        out[:, 0] = 1
        for c in self.numeric:
            value, missing = range(*self.slots(c).indices(self.width))
            numbers = rows[c].to_numpy(float)
            out[:, missing] = np.isnan(numbers)
            out[:, value] = np.nan_to_num(numbers)
        for c, values in self.categories.items():
            codes = pd.Categorical(rows[c], categories=list(values)).codes.astype(int)
            missing = rows[c].isna().to_numpy()
            known &= missing | (codes >= 0)
            codes[missing] = len(values)
            listed = codes >= 0
            out[np.flatnonzero(listed), self.slots(c).start + codes[listed]] = 1
        return out, known


def raw_design(rows: DataFrame, roles: FeatureRoles) -> RawDesign:
    """The design of all categories that occur in ``rows``; fails if there are more than MOST_SLOTS."""
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in roles.categorical])
    found: dict[str, list[str]] = {c: [] for c in roles.categorical}
    if roles.categorical:
        distinct = rows.select(F.inline(pairs)).where("v IS NOT NULL").distinct().limit(MOST_SLOTS + 1)
        for row in distinct.collect():
            found[row.c].append(row.v)
    design = RawDesign(roles.numeric, {c: tuple(sorted(v)) for c, v in found.items()})
    if design.width > MOST_SLOTS:
        raise ValueError(f"The categorical features have too many values for least squares (more than {MOST_SLOTS})")
    return design


def cross_products(rows: DataFrame, design: RawDesign, part: Column) -> dict[int, np.ndarray]:
    """For each value of ``part``, the products of all raw slots and the label, summed over its rows.

    Each task adds up its own rows; only matrix entries other than zero are shuffled.
    """
    size = design.width + 1

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, group in batch.groupby("part"):
                x = np.column_stack([design.matrix(group)[0], group[LABEL]])
                totals[key] = totals.get(key, 0) + x.T @ x
        for key, total in totals.items():
            i, j = np.nonzero(total)
            yield pd.DataFrame({"part": key, "i": i, "j": j, "total": total[i, j]})

    products = rows.select(part.cast("int").alias("part"), *design.columns(), F.col(LABEL)).mapInPandas(
        summed, "part int, i int, j int, total double"
    )
    out: dict[int, np.ndarray] = {}
    for row in products.groupBy("part", "i", "j").agg(F.sum("total").alias("total")).toLocalIterator():
        out.setdefault(row.part, np.zeros((size, size)))[row.i, row.j] = row.total
    return out


@dataclass(frozen=True)
class RawModel:
    """A weight for each raw slot, and the slots of categories that the fitted rows lack."""

    weights: np.ndarray
    unseen: np.ndarray


def fit(products: np.ndarray, design: RawDesign, medians: dict[str, float], without: Collection[str] = ()) -> RawModel:
    """The least-squares model of the rows behind ``products``, with an intercept and no penalty.

    Missing numbers are filled with ``medians``, missing categories with the commonest one. Features
    in ``without``, and those that have no value at all, are left out.
    """
    counts = np.diag(products)[:-1]
    unseen = np.zeros(design.width, bool)
    columns = [np.eye(1, design.width)[0]]
    for feature in design.features:
        slots = design.slots(feature)
        missing = slots.stop - 1
        if feature in design.numeric:
            if feature not in without and medians.get(feature) is not None:
                column = np.zeros(design.width)
                column[slots] = 1, medians[feature]
                columns.append(column)
            continue
        values = np.arange(slots.start, missing)
        seen = values[counts[values] > 0]
        unseen[values] = counts[values] == 0
        if feature in without or not len(seen):
            continue
        for slot in seen:
            column = np.zeros(design.width)
            column[slot] = 1
            column[missing] = slot == values[np.argmax(counts[values])]
            columns.append(column)
    filled = np.array(columns).T
    matrix = filled.T @ products[:-1, :-1] @ filled
    scale = np.sqrt(np.diag(matrix))
    scale[scale == 0] = 1
    # A full set of categories adds up to the intercept, so the matrix is singular; any solution
    # predicts the same for seen categories.
    solution = np.linalg.lstsq(matrix / np.outer(scale, scale), filled.T @ products[:-1, -1] / scale, rcond=1e-11)[0]
    return RawModel(filled @ (solution / scale), unseen)


def predict(rows: DataFrame, design: RawDesign, models: dict[int, RawModel], part: Column, key: str = KEY) -> DataFrame:
    """(key, part, predicted) from the model of each row's part; null for a category it never saw."""

    def predicted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slots, known = design.matrix(batch)
            prices = np.full(len(batch), np.nan)
            for number, model in models.items():
                chosen = (batch["part"] == number).to_numpy() & known & (slots[:, model.unseen].sum(axis=1) == 0)
                prices[chosen] = slots[chosen] @ model.weights
            yield pd.DataFrame({key: batch[key], "part": batch["part"], "predicted": prices})

    kind = rows.schema[key].dataType.simpleString()
    out = rows.select(key, part.cast("int").alias("part"), *design.columns()).mapInPandas(
        predicted, f"{key} {kind}, part int, predicted double"
    )
    return out.withColumn("predicted", F.when(~F.isnan("predicted"), F.col("predicted")))


def squared_errors(rows: DataFrame, design: RawDesign, models: list[RawModel]) -> tuple[int, np.ndarray]:
    """How many ``rows`` hold only categories known to the first model, and each model's squared error on them."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = np.array([model.weights for model in models]).T
        n, total = 0, np.zeros(len(models))
        for batch in batches:
            slots, known = design.matrix(batch)
            known &= slots[:, models[0].unseen].sum(axis=1) == 0
            errors = slots[known] @ weights - batch[LABEL].to_numpy()[known, None]
            n, total = n + int(known.sum()), total + (errors**2).sum(axis=0)
        yield pd.DataFrame({"model": np.arange(len(models)), "n": n, "total": total})

    sums = rows.select(*design.columns(), LABEL).mapInPandas(summed, "model int, n long, total double")
    found = sums.groupBy("model").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("model").collect()
    return (found[0].n if found else 0), np.array([row.total for row in found])
