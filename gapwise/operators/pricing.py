"""The whole pricing job: profile the car table, split it, fit and compare the linear and forest
models on the test rows, choose by R², refit the winner on every labelled row and store it.

Outputs are written under one folder (see ``PricingStore``) so that later jobs - scoring,
plots, reports - read them instead of training again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.config import path_exists
from gapwise.operators import features as fe
from gapwise.operators import models as mo
from gapwise.operators import profiling


@dataclass(frozen=True)
class PricingStore:
    """Locations of everything the pricing job stores under ``root``."""

    root: str

    @property
    def profile(self) -> str:
        return f"{self.root}/profile"

    def test_predictions(self, model_name: str) -> str:
        return f"{self.root}/test_predictions/{model_name}"

    def test_metrics(self, model_name: str) -> str:
        return f"{self.root}/test_metrics/{model_name}"

    @property
    def bundle(self) -> str:
        return f"{self.root}/price_model"

    @property
    def done_marker(self) -> str:
        return f"{self.root}/_COMPLETE"


def candidate_models(num_trees: int = 200, max_depth: int = mo.MAX_TREE_DEPTH) -> dict[str, Estimator]:
    """The models to compare; the first listed wins a tie."""
    return {mo.LINEAR: mo.linear_estimator(), mo.FOREST: mo.forest_estimator(num_trees, max_depth)}


def profile_cars(cars: DataFrame, store: PricingStore) -> None:
    """Shape, summary statistics and missing ratios of the raw car table, stored as Parquet."""
    profiling.table_profile([("car_prices", cars)]).write.mode("overwrite").parquet(f"{store.profile}/shape")
    profiling.describe_all(cars).write.mode("overwrite").parquet(f"{store.profile}/statistics")
    profiling.missing_ratio(cars).write.mode("overwrite").parquet(f"{store.profile}/missing")


def evaluate_model(cars: DataFrame, name: str, estimator: Estimator) -> tuple[DataFrame, mo.FittedModel, DataFrame]:
    """Fit ``estimator`` on the training rows and score the test rows.

    Returns (metrics row, fitted model, test predictions). Rows with a null target are left
    out of both sides; repeats count.
    """
    roles = fe.feature_roles(cars)
    train, test = fe.split_rows(fe.labelled_rows(cars))
    fitted = mo.fit_price_model(train, roles, estimator, name)
    preds = mo.test_predictions(fitted, test)
    return mo.evaluate(fitted, train.count(), preds), fitted, preds


def store_test(cars: DataFrame, store: PricingStore, name: str, estimator: Estimator) -> None:
    """Fit one model on the training rows and store its test predictions, then their metrics."""
    spark = cars.sparkSession
    train, test = fe.split_rows(fe.labelled_rows(cars))
    fitted = mo.fit_price_model(train, fe.feature_roles(cars), estimator, name)
    mo.test_predictions(fitted, test).write.mode("overwrite").parquet(store.test_predictions(name))
    stored = spark.read.parquet(store.test_predictions(name))
    mo.evaluate(fitted, train.count(), stored).write.mode("overwrite").parquet(store.test_metrics(name))


def is_tested(spark: SparkSession, store: PricingStore, name: str) -> bool:
    return path_exists(spark, f"{store.test_metrics(name)}/_SUCCESS")


def store_winner(cars: DataFrame, store: PricingStore, estimators: dict[str, Estimator]) -> None:
    """Refit the model with the best stored test on all labelled rows and store it."""
    spark = cars.sparkSession
    roles = fe.feature_roles(cars)
    name = chosen_model_name(spark, store)
    refit = mo.fit_price_model(fe.labelled_rows(cars), roles, estimators[name].copy(), name)
    mo.save_model(refit, roles, store.bundle, [c for c in cars.columns if c in roles.columns])
    spark.createDataFrame([(name,)], "model string").write.mode("overwrite").parquet(store.done_marker)


def train_price_models(
    cars: DataFrame,
    store: PricingStore,
    num_trees: int = 200,
    max_depth: int = mo.MAX_TREE_DEPTH,
) -> DataFrame:
    """Run the whole job and return the comparison: position, model, n_train, n_test, mae, rmse,
    r2, chosen."""
    fe.require_target(cars)
    profile_cars(cars, store)
    estimators = candidate_models(num_trees, max_depth)
    for name, estimator in estimators.items():
        store_test(cars, store, name, estimator)
    store_winner(cars, store, estimators)
    return comparison_table(cars.sparkSession, store)


def is_trained(spark: SparkSession, store: PricingStore) -> bool:
    return path_exists(spark, f"{store.done_marker}/_SUCCESS")


def comparison_table(spark: SparkSession, store: PricingStore) -> DataFrame:
    """The stored test metrics of all candidates in order, with the best one marked."""
    tests = [
        spark.read.parquet(store.test_metrics(name)).withColumn("position", F.lit(position))
        for position, name in enumerate(candidate_models(), start=1)
    ]
    return mo.choose_best(reduce(DataFrame.unionByName, tests)).select(
        "position", "model", "n_train", "n_test", "mae", "rmse", "r2", "chosen"
    )


def stored_test_predictions(spark: SparkSession, store: PricingStore, model_name: str) -> DataFrame:
    """One row per distinct test car_id: (car_id, actual, prediction); repeats are identical."""
    return spark.read.parquet(store.test_predictions(model_name)).dropDuplicates([fe.KEY])


def chosen_model_name(spark: SparkSession, store: PricingStore) -> str:
    return comparison_table(spark, store).where("chosen").select("model").first()["model"]


def assemble_features(cars: DataFrame) -> DataFrame:
    """Feature vector of every distinct listing as the models see it, with fill values and
    vocabularies learnt from the training rows: (car_id, features array<double>, label)."""
    roles = fe.feature_roles(cars)
    train, _ = fe.split_rows(fe.labelled_rows(cars))
    model, _ = fe.fit_features(train, roles)
    listings = cars.dropDuplicates([fe.KEY])
    out = model.transform(listings)
    return out.select(
        fe.KEY,
        vector_to_array(F.col(fe.FEATURES)).alias("features"),
        F.col(fe.TARGET).cast("double").alias("label"),
    )


def baseline_metrics(cars: DataFrame) -> DataFrame:
    """Test metrics of predicting the training mean for every test row."""
    train, test = fe.split_rows(fe.labelled_rows(cars))
    mean = train.agg(F.avg(fe.LABEL)).first()[0]
    preds = test.select(F.col(fe.LABEL).alias("actual"), F.lit(mean).cast("double").alias("prediction"))
    return mo.regression_metrics(preds)
