"""Pricing and profiling jobs over a small stored car table, against the same work in plain Python."""

import hashlib
import statistics
from collections import Counter

import numpy as np
import pytest

from gapwise.operators import features as fe
from gapwise.operators import pricing
from gapwise.plans import pricing_jobs

NUMBERS = ["mileage", "engine_power"]
FLAGS = [
    "private_parking_available", "has_gps", "has_air_conditioning", "automatic_car", "has_connect",
    "has_speed_regulator", "winter_tires",
]
WORDS = ["fuel", "paint_color", "car_type"]
SCHEMA = (
    "car_id bigint, model_key string, mileage bigint, engine_power bigint, fuel string, paint_color string, "
    "car_type string, " + ", ".join(f"{flag} boolean" for flag in FLAGS) + ", rental_price_per_day bigint"
)


def _is_test(car_id):
    return int(hashlib.md5(f"{fe.SPLIT_SEED}:{car_id}".encode()).hexdigest()[:8], 16) % 5 == 0


def _made_up_listings():
    """Listings with missing values, a repeated row, and an unpriced test car with a fuel of its own."""
    rng = np.random.default_rng(11)
    rows = []
    for i in range(240):
        car = {"car_id": i, "model_key": "Brisa", "mileage": int(rng.integers(1000, 300000))}
        car |= {"engine_power": int(rng.integers(60, 250)), "fuel": ["diesel", "petrol"][i % 2]}
        car |= {"paint_color": ["black", "white", "red"][i % 3], "car_type": ["suv", "van"][i // 2 % 2]}
        car |= {flag: bool(rng.integers(0, 2)) for flag in FLAGS}
        car["rental_price_per_day"] = 60 + car["engine_power"] // 3 + 9 * car["has_gps"] + int(rng.integers(-5, 6))
        rows.append(car)
    for i in (4, 17, 18, 60):
        rows[i]["mileage"] = None
    for i in (5, 18, 61):
        rows[i]["fuel"] = None
    unpriced = next(i for i in range(100, 240) if _is_test(i))
    rows[unpriced] |= {"rental_price_per_day": None, "fuel": "hydrogen"}
    return [*rows, rows[9]]


@pytest.fixture(scope="module")
def listings():
    return _made_up_listings()


@pytest.fixture(scope="module")
def tables_dir(spark, listings, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("cars"))
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    cars = spark.createDataFrame([tuple(car[name] for name in names) for car in listings], SCHEMA)
    cars.repartition(3).write.parquet(f"{folder}/car_prices.parquet")
    return folder


@pytest.fixture()
def small_forest(monkeypatch):
    sized = pricing.candidate_models
    monkeypatch.setattr(pricing, "candidate_models", lambda *sizes: sized(5, 4))


def _vectors(listings, learned_from):
    """The feature vector of each listing; fill values and categories come from ``learned_from``."""
    present = lambda name: [car[name] for car in learned_from if car[name] is not None]
    middle = {name: statistics.median(present(name)) for name in NUMBERS + FLAGS}
    usual = {name: min(Counter(present(name)).items(), key=lambda x: (-x[1], x[0]))[0] for name in WORDS}
    vectors = []
    for car in listings:
        vector = [float(middle[name] if car[name] is None else car[name]) for name in NUMBERS + FLAGS]
        for name in WORDS:
            value = usual[name] if car[name] is None else car[name]
            vector += [float(value == known) for known in sorted(set(present(name)))]
        vectors.append(vector)
    return np.array(vectors)


def _least_squares(listings, train):
    with_one = lambda x: np.hstack([x, np.ones((len(x), 1))])
    prices = np.array([car["rental_price_per_day"] for car in train], float)
    weights, *_ = np.linalg.lstsq(with_one(_vectors(train, train)), prices, rcond=None)
    return with_one(_vectors(listings, train)) @ weights


def _sides(listings):
    priced = [car for car in listings if car["rental_price_per_day"] is not None]
    return [c for c in priced if not _is_test(c["car_id"])], [c for c in priced if _is_test(c["car_id"])]


def test_feature_vectors(spark, tables_dir, listings):
    found = {r.car_id: r for r in pricing_jobs.assemble_features(spark, tables_dir).collect()}
    train, _ = _sides(listings)
    assert len(found) == 240
    for car, vector in zip(listings, _vectors(listings, train)):
        assert found[car["car_id"]].features == pytest.approx(vector.tolist())
        assert found[car["car_id"]].label == car["rental_price_per_day"]


def test_linear_model_metrics_and_bounds(spark, tables_dir, listings):
    train, test = _sides(listings)
    actual = np.array([car["rental_price_per_day"] for car in test], float)
    predicted = _least_squares(test, train)
    errors = actual - predicted
    row = pricing_jobs.evaluate_model(spark, tables_dir).first()
    assert (row.n_train, row.n_test) == (len(train), len(test))
    assert row.mae == pytest.approx(np.abs(errors).mean())
    assert row.rmse == pytest.approx(np.sqrt((errors**2).mean()))
    assert row.r2 == pytest.approx(1 - (errors**2).sum() / ((actual - actual.mean()) ** 2).sum())
    bounds = pricing_jobs.prediction_bounds(spark, tables_dir).first()
    both = np.concatenate([actual, predicted])
    assert (bounds.lo, bounds.hi) == pytest.approx((both.min(), both.max()))


def _assert_near_rank(values, value, share, tolerance):
    below, up_to = sum(v < value for v in values), sum(v <= value for v in values)
    assert below < up_to
    assert below - tolerance * len(values) <= share * len(values) <= up_to + tolerance * len(values)


def test_approximate_summary_of_cars(spark, tables_dir, listings):
    found = {r.column_name: r for r in pricing_jobs.approx_describe(spark, tables_dir).collect()}
    assert found.keys() == {"car_id", "rental_price_per_day", *NUMBERS}
    for name, row in found.items():
        values = [car[name] for car in listings if car[name] is not None]
        assert (row["count"], row.min, row.max) == (len(values), min(values), max(values))
        assert (row["mean"], row["std"]) == pytest.approx((statistics.mean(values), statistics.stdev(values)))
        for share, value in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            _assert_near_rank(values, value, share, 0.01)
