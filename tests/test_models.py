"""Feature preparation and price models on small built tables."""

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapwise.operators import features as fe
from gapwise.operators import models as mo
from gapwise.operators import pricing
from gapwise.operators import requests as rq

CAR_SCHEMA = (
    "car_id bigint, model_key string, mileage bigint, engine_power bigint, fuel string, paint_color string, "
    "car_type string, private_parking_available boolean, has_gps boolean, has_air_conditioning boolean, "
    "automatic_car boolean, has_connect boolean, has_speed_regulator boolean, winter_tires boolean, "
    "rental_price_per_day bigint"
)
FUELS = ["diesel", "petrol", "hybrid"]
TYPES = ["sedan", "suv", "van", "coupe"]


def _cars(spark, n=400, noise=False, seed=3):
    """Made-up listings whose price is an exact linear formula of the features."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        mileage = int(rng.integers(1000, 300000))
        power = int(rng.integers(60, 250))
        fuel = FUELS[i % 3]
        car_type = TYPES[(i // 3) % 4]
        gps = bool(i % 2)
        price = 40 + power // 4 - mileage // 20000 + (10 if gps else 0) + {"diesel": 0, "petrol": 5, "hybrid": 12}[fuel]
        price += {"sedan": 0, "suv": 15, "van": 7, "coupe": 20}[car_type]
        if noise:
            price += int(rng.integers(-3, 4))
        rows.append((i, "Brisa", mileage, power, fuel, "black", car_type, False, gps, True, False, True, False, True, price))
    return spark.createDataFrame(rows, CAR_SCHEMA)


def test_roles_and_missing_target(spark):
    cars = _cars(spark, 10)
    roles = fe.feature_roles(cars)
    assert roles.categorical == ("fuel", "paint_color", "car_type")
    assert roles.numeric[:2] == ("mileage", "engine_power") and len(roles.numeric) == 9
    with pytest.raises(ValueError):
        fe.feature_roles(cars.drop("rental_price_per_day"))


def test_median_and_mode_fill_values(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "b"), (10.0, "a"), (None, None), (None, None)],
                               "x double, c string")
    assert fe.impute_median(df, ["x"]).first()["fill_value"] == 2.5
    assert fe.impute_mode(df, ["c"]).first()["fill_value"] == "a"


def test_one_hot_slots_and_unseen_values(spark):
    train = spark.createDataFrame([("a", 1.0), ("c", 2.0), ("b", 3.0)], "cat string, x double")
    roles = fe.FeatureRoles(("x",), ("cat",))
    model, _ = fe.fit_features(train, roles)
    test = spark.createDataFrame([("a", 0.0), ("c", 0.0), ("zz", 0.0)], "cat string, x double")
    vecs = {r["cat"]: r["features"].toArray().tolist()[1:] for r in model.transform(test).collect()}
    assert vecs == {"a": [1.0, 0.0, 0.0], "c": [0.0, 0.0, 1.0], "zz": [0.0, 0.0, 0.0]}


def test_split_is_stable_and_partitions_the_keys(spark):
    cars = _cars(spark, 300)
    a = {r["car_id"]: r["is_test"] for r in fe.train_test_split(cars).collect()}
    b = {r["car_id"]: r["is_test"] for r in fe.train_test_split(cars.repartition(5)).collect()}
    assert a == b and len(a) == 300
    assert 0.1 < sum(a.values()) / len(a) < 0.3


def test_metrics_formulas(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "actual double, prediction double")
    m = mo.regression_metrics(df).first()
    assert m["mae"] == pytest.approx(2 / 3)
    assert m["rmse"] == pytest.approx((4 / 3) ** 0.5)
    assert m["r2"] == pytest.approx(-1.0)
    flat = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "actual double, prediction double")
    assert mo.regression_metrics(flat).first()["r2"] == 1.0
    off = spark.createDataFrame([(2.0, 3.0), (2.0, 2.0)], "actual double, prediction double")
    assert mo.regression_metrics(off).first()["r2"] == 0.0


def test_linear_model_recovers_a_noiseless_formula(spark):
    cars = _cars(spark)
    roles = fe.feature_roles(cars)
    lab = fe.labelled_rows(cars)
    train, test = fe.split_rows(lab)
    fitted = mo.fit_price_model(train, roles, mo.linear_estimator(), mo.LINEAR)
    preds = mo.test_predictions(fitted, test)
    # The formula has integer divisions, so the fit is close but not exact; it must be very close.
    assert mo.regression_metrics(preds).first()["r2"] > 0.99


def test_linear_predictions_equal_exact_least_squares(spark):
    cars = _cars(spark, noise=True)
    roles = fe.feature_roles(cars)
    train, test = fe.split_rows(fe.labelled_rows(cars))
    fitted = mo.fit_price_model(train, roles, mo.linear_estimator(), mo.LINEAR)
    tr = fitted.model.transform(train).select("features", "label").collect()
    x = np.array([r["features"].toArray() for r in tr])
    y = np.array([r["label"] for r in tr])
    beta, *_ = np.linalg.lstsq(np.hstack([x, np.ones((len(x), 1))]), y, rcond=None)
    te = fitted.model.transform(test).select("features", "prediction").collect()
    xt = np.array([r["features"].toArray() for r in te])
    expected = np.hstack([xt, np.ones((len(xt), 1))]) @ beta
    assert np.allclose([r["prediction"] for r in te], expected, atol=1e-6)


def test_forest_laws_and_reproducibility(spark):
    cars = _cars(spark, noise=True)
    roles = fe.feature_roles(cars)
    train, test = fe.split_rows(fe.labelled_rows(cars))
    forest = mo.forest_estimator(num_trees=20, max_depth=10)
    a = mo.test_predictions(mo.fit_price_model(train, roles, forest, mo.FOREST), test)
    b = mo.test_predictions(mo.fit_price_model(train, roles, forest.copy(), mo.FOREST), test)
    pa = sorted((r["car_id"], r["prediction"]) for r in a.collect())
    pb = sorted((r["car_id"], r["prediction"]) for r in b.collect())
    assert pa == pb
    lo, hi = train.agg(F.min("label"), F.max("label")).first()
    assert all(lo <= p <= hi for _, p in pa)
    mean = train.agg(F.avg("label")).first()[0]
    baseline = mo.regression_metrics(test.select(F.col("label").alias("actual"), F.lit(mean).alias("prediction")))
    assert mo.regression_metrics(a).first()["r2"] > baseline.first()["r2"]


def test_forest_does_not_depend_on_how_rows_were_read(spark):
    cars = _cars(spark, noise=True)
    roles = fe.feature_roles(cars)
    train, test = fe.split_rows(fe.labelled_rows(cars))
    predicted = []
    for rows in (train.repartition(3), train.repartition(11).orderBy("mileage")):
        fitted = mo.fit_price_model(rows, roles, mo.forest_estimator(num_trees=5, max_depth=8), mo.FOREST)
        predicted.append(sorted((r["car_id"], r["prediction"]) for r in mo.test_predictions(fitted, test).collect()))
    assert predicted[0] == predicted[1]


def test_training_stores_metrics_choice_and_model(spark, scratch_dir):
    cars = _cars(spark, noise=True)
    store = pricing.PricingStore(scratch_dir)
    table = {r["model"]: r for r in pricing.train_price_models(cars, store, num_trees=3, max_depth=4).collect()}
    assert set(table) == {mo.LINEAR, mo.FOREST}
    for name, row in table.items():
        stored = [(r["actual"], r["prediction"]) for r in spark.read.parquet(store.test_predictions(name)).collect()]
        assert row["n_test"] == len(stored)
        assert row["mae"] == pytest.approx(np.mean([abs(a - b) for a, b in stored]))
    best = max(table.values(), key=lambda r: r["r2"])
    assert [r["model"] for r in table.values() if r["chosen"]] == [best["model"]]
    _, manifest = mo.load_model(spark, store.bundle)
    assert manifest["model_type"] == best["model"]
    with pytest.raises(ValueError):
        pricing.train_price_models(cars.drop(fe.TARGET), pricing.PricingStore(f"{scratch_dir}/none"))


def test_save_load_and_request_path_agree(spark, scratch_dir):
    cars = _cars(spark, noise=True)
    roles = fe.feature_roles(cars)
    lab = fe.labelled_rows(cars)
    fitted = mo.fit_price_model(lab, roles, mo.linear_estimator(), mo.LINEAR)
    path = os.path.join(scratch_dir, "bundle")
    mo.save_model(fitted, roles, path, [c for c in cars.columns if c in roles.columns])
    loaded, manifest = mo.load_model(spark, path)
    assert manifest["model_type"] == mo.LINEAR and manifest["categorical_features"] == list(roles.categorical)
    direct = {r["car_id"]: r["prediction"] for r in fitted.model.transform(lab).collect()}
    reloaded = {r["car_id"]: r["prediction"] for r in loaded.transform(lab).collect()}
    assert direct == pytest.approx(reloaded)
    scored = {r["car_id"]: r["prediction"] for r in rq.score_listings(cars, loaded).collect()}
    assert scored == pytest.approx(direct)
    probes = {r["location"]: r for r in mo.probe_models(spark, [path, os.path.join(scratch_dir, "none")]).collect()}
    assert probes[path]["loaded"] and probes[path]["wrapped"]
    assert not probes[os.path.join(scratch_dir, "none")]["loaded"]


def test_answers_keep_input_order(spark):
    cars = _cars(spark, 60)
    roles = fe.feature_roles(cars)
    model = mo.fit_price_model(fe.labelled_rows(cars), roles, mo.linear_estimator(), mo.LINEAR).model
    payloads = rq.build_requests(cars).collect()
    records = [json.loads(p["payload"])["input"][0] for p in payloads[:5]]
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    reqs = spark.createDataFrame(
        [(1, "dashboard", t, t, json.dumps({"input": records})), (1, "dashboard", t, t, json.dumps({"input": records}))],
        "request_id bigint, channel string, sent_at timestamp, received_at timestamp, payload string",
    )
    answers = rq.answer_requests(reqs, model).collect()
    # Two identical deliveries are answered separately.
    assert len(answers) == 2
    singles = rq.answer_requests(
        spark.createDataFrame(
            [(i, "d", t, t, json.dumps({"input": [r]})) for i, r in enumerate(records)],
            "request_id bigint, channel string, sent_at timestamp, received_at timestamp, payload string",
        ),
        model,
    ).collect()
    by_id = {r["request_id"]: r["prediction"][0] for r in singles}
    assert answers[0]["prediction"] == pytest.approx([by_id[i] for i in range(5)])
    assert json.loads(answers[0]["response"])["prediction"] == pytest.approx(answers[0]["prediction"])


def test_fill_values_come_from_training_rows_only(spark):
    cars = _cars(spark, 200)
    # Give every test row an extreme mileage and a new fuel: neither may reach the fill values.
    side = fe.is_test_expr()
    skewed = cars.withColumn("mileage", F.when(side, F.lit(10**9)).otherwise(F.col("mileage"))).withColumn(
        "fuel", F.when(side, F.lit("zz")).otherwise(F.lit(None))
    )
    train, _ = fe.split_rows(fe.labelled_rows(skewed))
    fills = fe.learn_fill_values(train, fe.feature_roles(skewed))
    assert fills.numeric["mileage"] < 10**6
    assert "fuel" not in fills.categorical


def test_only_the_workbook_decoder_runs_python(spark, small_dir):
    from gapwise.sources.workbooks import decode_workbooks

    cars = spark.read.parquet(f"{small_dir}/car_prices.parquet")
    model = mo.fit_price_model(fe.labelled_rows(cars), fe.feature_roles(cars), mo.linear_estimator(), mo.LINEAR).model
    requests = spark.read.parquet(f"{small_dir}/price_requests.parquet")
    scoring_plan = rq.answer_requests(requests, model)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in scoring_plan and "ArrowEval" not in scoring_plan
    landing = spark.read.parquet(f"{small_dir}/landing_files.parquet")
    assert "MapInArrow" in decode_workbooks(landing)._jdf.queryExecution().executedPlan().toString()


def test_answering_requests_shuffles_once_by_request(spark, small_dir):
    cars = spark.read.parquet(f"{small_dir}/car_prices.parquet")
    model = mo.fit_price_model(fe.labelled_rows(cars), fe.feature_roles(cars), mo.linear_estimator(), mo.LINEAR).model
    requests = spark.read.parquet(f"{small_dir}/price_requests.parquet")
    plan = rq.answer_requests(requests, model)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan
