"""Price drivers, advice and ranges equal separate fits, and drift equals a sort-based calculation."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapwise.operators import drift, price_advice, requests
from gapwise.operators import features as fe
from gapwise.operators import models as mo

# Few features, so that plain Python can follow every fit.
SCHEMA = (
    "car_id bigint, mileage bigint, has_gps boolean, fuel string, paint_color string, rental_price_per_day bigint"
)


def _cars(spark, n=260, seed=2):
    """Made-up listings with missing values, repeats, and a colour so rare that some folds lack it."""
    drawn, rows = random.Random(seed), []
    for i in range(n):
        mileage = drawn.choice([None, *[drawn.randrange(200_000) for _ in range(9)]])
        fuel, color = drawn.choice(["diesel", "petrol", "petrol", None]), "gold" if i == 17 else drawn.choice(["red", "black"])
        price = 90 - (mileage or 90_000) // 4000 + 9 * (fuel == "diesel") + drawn.randrange(-4, 5)
        row = (i, mileage, drawn.choice([True, False, None]), fuel, color, None if i % 31 == 5 else price)
        rows += [row] * drawn.choice([1, 1, 1, 2])
    return spark.createDataFrame(rows, SCHEMA), rows


def _fold(spark, n):
    return {r.car_id: r.fold for r in spark.range(n).select(F.col("id").alias("car_id")).select("car_id", fe.fold_expr().alias("fold")).collect()}


def _plain_model(rows, without=None):
    """Predict by least squares on a dense design; None for a category unseen in ``rows``."""
    numbers, names = {1: None, 2: None}, {3: None, 4: None}
    for c in numbers:
        numbers[c] = float(np.median([r[c] for r in rows if r[c] is not None]))
    values = {c: sorted({r[c] for r in rows if r[c] is not None}) for c in names}
    for c in names:
        names[c] = min(values[c], key=lambda v: (-sum(r[c] == v for r in rows), v))

    def design(r):
        x = [1.0] + [float(fill if r[c] is None else r[c]) for c, fill in numbers.items() if c != without]
        return x + [float((r[c] or names[c]) == v) for c in names if c != without for v in values[c]]

    beta = np.linalg.lstsq(np.array([design(r) for r in rows]), np.array([float(r[5]) for r in rows]), rcond=None)[0]
    return lambda r: float(np.array(design(r)) @ beta) if all((r[c] or names[c]) in values[c] for c in names) else None


def test_drivers_equal_separate_fits(spark):
    cars, rows = _cars(spark)
    fold = _fold(spark, 260)
    priced = [r for r in rows if r[5] is not None]
    train, test = [r for r in priced if fold[r[0]]], [r for r in priced if not fold[r[0]]]
    full = _plain_model(train)
    known = [r for r in test if full(r) is not None]
    rmse = lambda model: math.sqrt(np.mean([(model(r) - r[5]) ** 2 for r in known]))
    found = {r.feature: r for r in price_advice.price_drivers(cars).collect()}
    assert set(found) == {"mileage", "has_gps", "fuel", "paint_color"}
    for column, name in enumerate(SCHEMA.split(", ")[1:5], start=1):
        row = found[name.split()[0]]
        assert (row.rmse_all, row.rmse_without) == pytest.approx((rmse(full), rmse(_plain_model(train, column))))
        assert row.error_ratio == pytest.approx(row.rmse_without / row.rmse_all)


def test_advice_comes_from_the_other_folds(spark):
    cars, rows = _cars(spark)
    fold = _fold(spark, 260)
    models = {f: _plain_model([r for r in rows if fold[r[0]] != f and r[5] is not None]) for f in range(5)}
    found = {r.car_id: r for r in price_advice.listing_price_advice(cars).collect()}
    assert len(found) == 260 and found[17].advised_price is None
    for r in rows:
        row, expected = found[r[0]], models[fold[r[0]]](r)
        assert (row.fold, row.asked_price) == (fold[r[0]], r[5])
        assert row.advised_price == (None if expected is None else pytest.approx(expected))
        assert row.price_gap == (None if None in (expected, r[5]) else pytest.approx(r[5] - expected))
    # Fold 0 is the test side of the linear price model.
    train, test = fe.split_rows(fe.labelled_rows(cars))
    fitted = mo.fit_price_model(train, fe.feature_roles(cars), mo.linear_estimator(), mo.LINEAR)
    for r in mo.test_predictions(fitted, test).collect():
        assert found[r.car_id].advised_price in (None, pytest.approx(r.prediction))
    # A listing's own price does not reach its advice.
    raised = cars.withColumn(fe.TARGET, F.when(F.col("car_id") == 3, 10_000).otherwise(F.col(fe.TARGET)))
    changed = {r.car_id: r.advised_price for r in price_advice.listing_price_advice(raised).collect()}
    assert changed[3] == pytest.approx(found[3].advised_price)
    assert any(abs(changed[i] - found[i].advised_price) > 1 for i in range(20, 60))


def test_advice_of_another_model(spark):
    cars, _ = _cars(spark)
    linear = {r.car_id: r.advised_price for r in price_advice.listing_price_advice(cars).collect()}
    fitted = {r.car_id: r.advised_price for r in price_advice.listing_price_advice(cars, mo.linear_estimator()).collect()}
    assert all(fitted[i] == (None if price is None else pytest.approx(price)) for i, price in linear.items())


def test_ranges_are_calibrated_on_unseen_cars(spark):
    cars, rows = _cars(spark, n=500)
    fold = _fold(spark, 500)
    listings = {r[0]: r for r in rows}
    found = {r.car_id: r for r in price_advice.listing_price_ranges(cars).collect()}
    assert len(found) == 500
    for f in range(5):
        after = (f + 1) % 5
        model = _plain_model([r for r in rows if fold[r[0]] not in (f, after) and r[5] is not None])
        errors = sorted(
            abs(r[5] - model(r)) for i, r in listings.items() if fold[i] == after and r[5] is not None and model(r) is not None
        )
        margin = errors[-(-9 * (len(errors) + 1) // 10) - 1]
        for i in (i for i in listings if fold[i] == f):
            price, row = model(listings[i]), found[i]
            expected = (None, None) if price is None else pytest.approx((price - margin, price + margin))
            assert (row.low_price, row.high_price) == expected
    inside = [r.is_within for r in found.values() if r.is_within is not None]
    assert 0.84 < sum(inside) / len(inside) < 0.96
    few = price_advice.listing_price_ranges(cars.where("car_id < 12")).collect()
    assert {(r.low_price, r.is_within) for r in few} == {(None, None)}


def test_drift_equals_sorted_values(spark, data_root):
    cars = spark.read.parquet(f"{data_root}/odd/car_prices.parquet")
    asked = spark.read.parquet(f"{data_root}/odd/price_requests.parquet")
    checked = requests.validate_requests(asked).where("request_valid").select("request_id", "received_at", "pos").distinct()
    records = requests.parse_requests(asked).join(checked, ["request_id", "received_at", "pos"]).toPandas()
    listed = cars.where("rental_price_per_day IS NOT NULL").toPandas()
    found = {r.feature: r for r in drift.feature_drift(cars, asked).collect()}
    assert len(found) == 12
    for name, row in found.items():
        a, b = listed[name].dropna(), records[name].dropna()
        assert (row.n_cars, row.n_records) == (len(a), len(b))
        if row.role == "numeric":
            a, b = np.sort(a.astype(float)), np.sort(b.astype(float))
            x = np.concatenate([a, b])
            gap = np.abs(np.searchsorted(a, x, "right") / len(a) - np.searchsorted(b, x, "right") / len(b)).max()
            assert (row.distance, row.unseen_ratio) == (pytest.approx(gap), None)
        else:
            shares = a.value_counts(normalize=True).subtract(b.value_counts(normalize=True), fill_value=0)
            assert (row.distance, row.unseen_ratio) == pytest.approx((shares.abs().sum() / 2, (~b.isin(set(a))).mean()))
    nobody = drift.feature_drift(cars, asked.limit(0)).collect()
    assert {(r.n_records, r.distance, r.unseen_ratio) for r in nobody} == {(0, None, None)}
