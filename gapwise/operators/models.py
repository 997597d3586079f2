"""Daily-price models: fit, evaluate, compare, choose, refit, store and load.

Models are ML pipelines built by ``features.price_pipeline``; fitting is a series of
distributed jobs, and only fill values, vocabularies, linear coefficients, the top splits of a
forest and metrics reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.config import path_exists
from gapwise.operators.features import (
    FEATURES,
    KEY,
    LABEL,
    FeatureRoles,
    FillValues,
    learn_fill_values,
    prepared_columns,
    price_pipeline,
    reference_slot_slicer,
    vocabulary_sizes,
)
from gapwise.operators.forest import ForestRegressor

LINEAR = "linear_regression"
FOREST = "random_forest"
# Deep enough for leaves of single rows.
MAX_TREE_DEPTH = 30


# Column holding the full-rank design the linear model is fitted on.
LINEAR_DESIGN = "features_design"


def linear_estimator() -> Estimator:
    """Least squares with an intercept and no penalty, solved through the normal equations."""
    return LinearRegression(
        featuresCol=LINEAR_DESIGN,
        labelCol=LABEL,
        predictionCol="prediction",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
        solver="normal",
    )


# Candidate thresholds per numeric feature.
MAX_BINS = 32
# Training rows are dealt into this many partitions, and more when one would hold too many rows.
TRAINING_PARTITIONS = 4
TRAINING_ROWS_A_PART = 50_000


def forest_estimator(num_trees: int = 200, max_depth: int = MAX_TREE_DEPTH, seed: int = 42) -> Estimator:
    """Bootstrapped regression trees trying every feature at each split."""
    return ForestRegressor(labelCol=LABEL, numTrees=num_trees, maxDepth=max_depth, maxBins=MAX_BINS, seed=seed)


def regression_metrics(predictions: DataFrame, actual: str = "actual", predicted: str = "prediction") -> DataFrame:
    """n, MAE, RMSE and R² in one aggregate pass.

    R² = 1 - SSE / SST with SST around the mean of the actual values; when SST is 0 it is
    1.0 for a perfect fit and 0.0 otherwise.
    """
    e = F.col(actual) - F.col(predicted)
    agg = predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.sum(e * e).alias("sse"),
        (F.var_pop(F.col(actual)) * F.count(F.col(actual))).alias("sst"),
    )
    r2 = (
        F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst"))
        .when(F.col("sse") == 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return agg.select("n", "mae", F.sqrt("mse").alias("rmse"), r2.alias("r2"))


@dataclass
class FittedModel:
    name: str
    model: PipelineModel
    fills: FillValues


def dealt_for_training(df: DataFrame) -> DataFrame:
    """Rows dealt by ``car_id`` and sorted in each partition.

    A forest draws its samples partition by partition, so the same rows give the same trees
    however they were read.
    """
    partitions = max(TRAINING_PARTITIONS, -(-df.count() // TRAINING_ROWS_A_PART))
    return df.repartition(partitions, KEY).sortWithinPartitions(*df.columns)


def fit_price_model(train: DataFrame, roles: FeatureRoles, estimator: Estimator, name: str) -> FittedModel:
    """Learn fill values on ``train``, then fit the whole pipeline on it.

    A linear estimator reading ``LINEAR_DESIGN`` gets a slicing stage that removes one
    reference slot per one-hot block (see ``reference_slot_slicer``). A forest reads the filled
    numbers and the category indices themselves.
    """
    rows = dealt_for_training(train).persist()
    fills = learn_fill_values(rows, roles)
    extra = []
    if estimator.hasParam("featuresCol") and estimator.getOrDefault("featuresCol") == LINEAR_DESIGN:
        sizes = vocabulary_sizes(rows, roles, fills)
        extra.append(reference_slot_slicer(roles, fills, sizes, LINEAR_DESIGN))
    if isinstance(estimator, ForestRegressor):
        numeric, categorical = prepared_columns(roles, fills)
        estimator = estimator.copy({estimator.numericCols: numeric, estimator.categoricalCols: categorical})
    pipeline = price_pipeline(roles, fills, estimator, extra)
    model = pipeline.fit(rows)
    rows.unpersist()
    return FittedModel(name, model, fills)


def test_predictions(fitted: FittedModel, test: DataFrame, key: str = KEY) -> DataFrame:
    """(key, actual, prediction) for every test row; repeats kept."""
    return fitted.model.transform(test).select(key, F.col(LABEL).alias("actual"), "prediction")


def evaluate(fitted: FittedModel, n_train: int, test_pred: DataFrame) -> DataFrame:
    """One row: model, n_train, n_test, mae, rmse, r2."""
    m = regression_metrics(test_pred)
    return m.select(
        F.lit(fitted.name).alias("model"),
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.col("n").alias("n_test"),
        "mae",
        "rmse",
        "r2",
    )


def choose_best(comparison: DataFrame) -> DataFrame:
    """Flag the row with the highest r2; the first listed (lowest position) wins a tie."""
    from pyspark.sql import Window

    # One row per model: the ordering runs over a handful of rows.
    order = Window.orderBy(F.col("r2").desc_nulls_last(), F.col("position").asc())
    return comparison.withColumn("chosen", F.row_number().over(order) == 1)


def save_model(fitted: FittedModel, roles: FeatureRoles, path: str, feature_columns: list[str]) -> DataFrame:
    """Store the pipeline (fill values and casts inside it) with a one-row JSON manifest beside it."""
    spark = SparkSession.getActiveSession()
    fitted.model.write().overwrite().save(f"{path}/model")
    manifest = {
        "feature_columns": list(feature_columns),
        "numeric_features": list(roles.numeric),
        "categorical_features": list(roles.categorical),
        "model_type": fitted.name,
    }
    table = spark.createDataFrame(
        [(manifest["feature_columns"], manifest["numeric_features"], manifest["categorical_features"], fitted.name)],
        "feature_columns array<string>, numeric_features array<string>, categorical_features array<string>, "
        "model_type string",
    )
    table.coalesce(1).write.mode("overwrite").json(f"{path}/manifest")
    return table


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, dict | None]:
    """Load a bundle (pipeline plus manifest) or a bare pipeline. Raises when nothing is stored."""
    manifest = None
    if path_exists(spark, f"{path}/manifest"):
        rows = spark.read.json(f"{path}/manifest").collect()
        if rows:
            manifest = rows[0].asDict(recursive=True)
    if path_exists(spark, f"{path}/model"):
        return PipelineModel.load(f"{path}/model"), manifest
    if path_exists(spark, f"{path}/metadata"):
        return PipelineModel.load(path), manifest
    raise FileNotFoundError(f"No price model stored at {path}")


def probe_models(spark: SparkSession, locations: list[str]) -> DataFrame:
    """One row per location tried: loaded, wrapped (manifest present), sorted manifest keys, error."""
    rows = []
    for loc in locations:
        try:
            _, manifest = load_model(spark, loc)
            keys = sorted(manifest.keys()) if manifest else []
            rows.append((loc, True, manifest is not None, keys, None))
        except Exception as exc:  # a failed location is reported, not raised
            rows.append((loc, False, False, [], f"{type(exc).__name__}: {exc}" or "load failed"))
    return spark.createDataFrame(
        rows, "location string, loaded boolean, wrapped boolean, bundle_keys array<string>, error string"
    )


__all__ = [
    "FOREST",
    "LINEAR",
    "FittedModel",
    "choose_best",
    "evaluate",
    "fit_price_model",
    "forest_estimator",
    "linear_estimator",
    "load_model",
    "probe_models",
    "regression_metrics",
    "save_model",
    "test_predictions",
]
