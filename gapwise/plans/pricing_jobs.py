"""Pricing and car-profiling jobs over a folder holding the ``car_prices`` table.

``train_price_models`` always trains and stores everything (see ``operators.pricing``). The other
model-dependent jobs read what was stored for the same input files, and first fit just the models
that they need if there is nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.config import dataset_folder, files_version
from gapwise.operators import features as fe
from gapwise.operators import models as mo
from gapwise.operators import price_advice, pricing, profiling
from gapwise.sources.tables import CARS, RENTALS, read_table


def _cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CARS)


def pricing_store(spark: SparkSession, tables_dir: str) -> pricing.PricingStore:
    version = files_version(_cars(spark, tables_dir))
    return pricing.PricingStore(f"{dataset_folder(spark, tables_dir)}/pricing-{version}")


def ensure_tested(spark: SparkSession, tables_dir: str, *names: str) -> pricing.PricingStore:
    """Fit the named models and store their tests, unless those on the same files are stored."""
    store = pricing_store(spark, tables_dir)
    for name in names:
        if not pricing.is_tested(spark, store, name):
            pricing.store_test(_cars(spark, tables_dir), store, name, pricing.candidate_models()[name])
    return store


def ensure_compared(spark: SparkSession, tables_dir: str) -> pricing.PricingStore:
    return ensure_tested(spark, tables_dir, *pricing.candidate_models())


def ensure_trained(spark: SparkSession, tables_dir: str) -> pricing.PricingStore:
    """Make sure that the better model, refitted on all labelled rows, is stored."""
    store = pricing_store(spark, tables_dir)
    if not pricing.is_trained(spark, store):
        ensure_compared(spark, tables_dir)
        pricing.store_winner(_cars(spark, tables_dir), store, pricing.candidate_models())
    return store


# Profiling of the raw tables.


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.table_profile(
        [("rental_delays", read_table(spark, tables_dir, RENTALS)), ("car_prices", _cars(spark, tables_dir))]
    )


def describe_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.describe_all(_cars(spark, tables_dir))


def approx_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_describe(_cars(spark, tables_dir))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_distinct_counts(_cars(spark, tables_dir))


def missing_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.missing_ratio(_cars(spark, tables_dir))


def top_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.top_missing(_cars(spark, tables_dir))


def price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.histogram(_cars(spark, tables_dir), fe.TARGET, 30)


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.preview(_cars(spark, tables_dir), fe.KEY)


# Feature preparation.


def feature_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.feature_roles_table(_cars(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.train_test_split(_cars(spark, tables_dir))


def _training_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, fe.FeatureRoles]:
    cars = _cars(spark, tables_dir)
    train, _ = fe.split_rows(fe.labelled_rows(cars))
    return train, fe.feature_roles(cars)


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, roles = _training_rows(spark, tables_dir)
    return fe.impute_median(train, roles.numeric)


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, roles = _training_rows(spark, tables_dir)
    return fe.impute_mode(train, roles.categorical)


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, roles = _training_rows(spark, tables_dir)
    fills = fe.learn_fill_values(train, roles)
    return fe.one_hot_vocabulary(train, roles.categorical, fills.categorical)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.assemble_features(_cars(spark, tables_dir))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test metrics of the training-mean baseline."""
    return pricing.baseline_metrics(_cars(spark, tables_dir))


# Models.


def train_price_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train both models anew and return their comparison."""
    return pricing.train_price_models(_cars(spark, tables_dir), pricing_store(spark, tables_dir)).drop("position")


def fit_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.stored_test_predictions(spark, ensure_tested(spark, tables_dir, mo.LINEAR), mo.LINEAR)


def fit_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.stored_test_predictions(spark, ensure_tested(spark, tables_dir, mo.FOREST), mo.FOREST)


def evaluate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and evaluate the linear model on its own."""
    metrics, _, _ = pricing.evaluate_model(_cars(spark, tables_dir), mo.LINEAR, mo.linear_estimator())
    return metrics


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = ensure_compared(spark, tables_dir)
    return pricing.comparison_table(spark, store).select(
        F.col("position").cast("int").alias("position"), "model", "mae", "rmse", "r2"
    )


def select_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = ensure_compared(spark, tables_dir)
    return pricing.comparison_table(spark, store).where("chosen").select(
        F.col("position").cast("int").alias("position"), "model", "mae", "rmse", "r2"
    )


def actual_vs_predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = ensure_compared(spark, tables_dir)
    name = pricing.chosen_model_name(spark, store)
    return pricing.stored_test_predictions(spark, store, name).withColumn("model", F.lit(name))


def prediction_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = fit_linear(spark, tables_dir)
    return preds.agg(
        F.least(F.min("actual"), F.min("prediction")).alias("lo"),
        F.greatest(F.max("actual"), F.max("prediction")).alias("hi"),
    )


def refit_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the stored (refitted) model for every distinct labelled listing."""
    store = ensure_trained(spark, tables_dir)
    model, _ = mo.load_model(spark, store.bundle)
    labelled = fe.labelled_rows(_cars(spark, tables_dir)).dropDuplicates([fe.KEY])
    return model.transform(labelled).select(fe.KEY, F.col(fe.LABEL).alias("actual"), "prediction")


def save_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest stored beside the model."""
    store = ensure_trained(spark, tables_dir)
    return spark.read.json(f"{store.bundle}/manifest").select(
        "feature_columns", "numeric_features", "categorical_features", "model_type"
    )


def load_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Try the stored bundle, a bare copy of its pipeline without manifest, and a missing path."""
    store = ensure_trained(spark, tables_dir)
    model, _ = mo.load_model(spark, store.bundle)
    bare = f"{store.root}/price_model_bare"
    model.write().overwrite().save(bare)
    return mo.probe_models(spark, [store.bundle, bare, f"{store.root}/no_model_here"])


# Advice for listings.


def price_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much worse the linear model gets without each feature."""
    return price_advice.price_drivers(_cars(spark, tables_dir))


def listing_price_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A price for every listing from a model that never saw it."""
    return price_advice.listing_price_advice(_cars(spark, tables_dir))


def listing_price_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A price range for every listing that holds nine in ten fair prices."""
    return price_advice.listing_price_ranges(_cars(spark, tables_dir))
