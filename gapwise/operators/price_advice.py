"""What drives prices, and what a listing should cost according to models that never saw it."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwise.config import stored_step
from gapwise.operators import features as fe
from gapwise.operators import least_squares as ls
from gapwise.operators.models import fit_price_model
from gapwise.operators.quantiles import exact_quantiles, medians_without, value_counts, values_at_ranks

FOLDS = 5


def price_drivers(cars: DataFrame) -> DataFrame:
    """Per feature, the test error of the linear price model with and without it.

    Returns (feature, rmse_all, rmse_without, error_ratio). All errors are over the same test rows:
    those whose categories occur in the training rows. A feature that is hard to do without has a
    high ratio. Without such test rows the errors are null.
    """
    roles = fe.feature_roles(cars)
    train, test = fe.split_rows(fe.labelled_rows(cars))
    design = ls.raw_design(train, roles)
    products = ls.cross_products(train, design, F.lit(0)).get(0, np.zeros((design.width + 1,) * 2))
    medians = {c: v[0] for c, v in exact_quantiles(train, list(roles.numeric), [0.5]).items()}
    models = [ls.fit(products, design, medians, without) for without in [(), *((c,) for c in roles.columns)]]
    n, errors = ls.squared_errors(test, design, models)
    rmse = [float(e) for e in np.sqrt(errors / n)] if n else [None] * len(models)
    rows = [(c, rmse[0], e, e / rmse[0] if rmse[0] else None) for c, e in zip(roles.columns, rmse[1:])]
    return cars.sparkSession.createDataFrame(
        rows, "feature string, rmse_all double, rmse_without double, error_ratio double"
    )


def _models_without(
    labelled: DataFrame, roles: fe.FeatureRoles, left_out: dict[int, set[int]]
) -> tuple[ls.RawDesign, dict[int, ls.RawModel]]:
    """For each key of ``left_out``, the linear model of all folds but those named there."""
    design = ls.raw_design(labelled, roles)
    products = ls.cross_products(labelled, design, fe.fold_expr())
    medians = medians_without(labelled, list(roles.numeric), fe.fold_expr(), left_out)
    empty = np.zeros((design.width + 1,) * 2)
    return design, {
        m: ls.fit(
            sum((total for fold, total in products.items() if fold not in folds), empty),
            design,
            {c: medians[c, m] for c in roles.numeric},
        )
        for m, folds in left_out.items()
    }


def _advised_by(estimator: Estimator, labelled: DataFrame, listings: DataFrame, roles: fe.FeatureRoles) -> DataFrame:
    """Cross-fitted prices of any price estimator: one fit for each fold."""
    priced = []
    for fold in range(FOLDS):
        fitted = fit_price_model(labelled.where(fe.fold_expr() != fold), roles, estimator.copy(), f"fold_{fold}")
        known = F.lit(True)
        for c, size in fitted.fills.vocabulary.items():
            known &= F.col(f"idx__{c}") < size
        own = fitted.model.transform(listings.where(fe.fold_expr() == fold))
        priced.append(own.select(fe.KEY, F.when(known, F.col("prediction")).alias("predicted")))
    return reduce(DataFrame.unionByName, priced)


def listing_price_advice(cars: DataFrame, estimator: Estimator | None = None) -> DataFrame:
    """Each listing's asked price next to the price that a model of the other folds gives it.

    Returns (car_id, fold, asked_price, advised_price, price_gap). The default is the linear model,
    for which all folds share one pass over the rows; another ``estimator`` is fitted once per fold.
    A listing with a category that its model never saw has no advice.
    """
    roles = fe.feature_roles(cars)
    labelled = fe.labelled_rows(cars)
    listings = cars.dropDuplicates([fe.KEY])
    if estimator is None:
        design, models = _models_without(labelled, roles, {fold: {fold} for fold in range(FOLDS)})
        advised = ls.predict(listings, design, models, fe.fold_expr()).drop("part")
    else:
        advised = _advised_by(estimator, labelled, listings, roles)
    asked = listings.select(fe.KEY, fe.fold_expr().alias("fold"), F.col(fe.TARGET).cast("double").alias("asked_price"))
    return asked.join(advised, fe.KEY).select(
        fe.KEY,
        "fold",
        "asked_price",
        F.col("predicted").alias("advised_price"),
        (F.col("asked_price") - F.col("predicted")).alias("price_gap"),
    )


def listing_price_ranges(cars: DataFrame, tenths: int = 9) -> DataFrame:
    """A daily price range per listing that holds ``tenths`` in ten fair prices.

    Returns (car_id, asked_price, low_price, high_price, is_within). For fold f, a linear model of
    three folds is measured on the cars of fold f + 1, which it never saw, and the error that
    ``tenths`` in ten of them stay within is the margin around its prices for fold f. The bounds
    are null where the model never saw a category, or has too few cars to measure.
    """
    roles = fe.feature_roles(cars)
    design, models = _models_without(
        fe.labelled_rows(cars), roles, {f: {f, (f + 1) % FOLDS} for f in range(FOLDS)}
    )
    listings = cars.dropDuplicates([fe.KEY])
    asked = listings.select(fe.KEY, F.col(fe.TARGET).cast("double").alias("asked_price"))
    measured = ls.predict(listings, design, models, (fe.fold_expr() + FOLDS - 1) % FOLDS).join(asked, fe.KEY)
    errors = stored_step(
        measured.select(
            F.col("part").cast("string").alias("column_name"), F.abs(F.col("asked_price") - F.col("predicted")).alias("v")
        ).where("v IS NOT NULL")
    )
    n_of = value_counts(errors)
    places = {fold: -(-tenths * (n + 1) // 10) - 1 for fold, n in n_of.items()}
    within = {fold: {place} for fold, place in places.items() if place < n_of[fold]}
    margins = values_at_ranks(errors, within, n_of)
    margin = F.lit(None).cast("double")
    for (fold, _), value in margins.items():
        margin = F.when(F.col("part") == int(fold), value).otherwise(margin)
    low, high = F.col("predicted") - margin, F.col("predicted") + margin
    return ls.predict(listings, design, models, fe.fold_expr()).join(asked, fe.KEY).select(
        fe.KEY,
        "asked_price",
        low.alias("low_price"),
        high.alias("high_price"),
        F.col("asked_price").between(low, high).alias("is_within"),
    )
