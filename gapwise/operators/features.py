"""Feature preparation for the daily-price models.

Feature roles follow the schema: integer, floating and boolean columns are numeric, string
columns categorical, and the id columns and the target are never features. Fill values
(median for numeric, most frequent value for categorical) and one-hot vocabularies are learnt
from training rows only and baked into the fitted pipeline, so a stored model needs nothing
else at scoring time.

Pipeline stages:

1. ``SQLTransformer``: cast every numeric feature to double and fill it, fill every
   categorical feature. Booleans (training rows) and 0/1 integers (requests) both cast to the
   same double.
2. ``StringIndexer`` per categorical feature, categories sorted by code point; unseen values
   get the extra last index.
3. ``OneHotEncoder`` dropping that last index, so every training category has a slot and an
   unseen value encodes as all zeros.
4. ``VectorAssembler``: numeric block, then the one-hot blocks, unscaled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwise.operators.quantiles import exact_quantiles

TARGET = "rental_price_per_day"
KEY = "car_id"
# Columns that identify a listing rather than describe it; never features.
ID_COLUMNS = ("car_id", "model_key", "_c0", "Unnamed: 0")
SPLIT_SEED = 42
LABEL = "label"
FEATURES = "features"

_NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
    T.BooleanType,
)


@dataclass(frozen=True)
class FeatureRoles:
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return self.numeric + self.categorical


def require_target(df: DataFrame, target: str = TARGET) -> None:
    if target not in df.columns:
        raise ValueError(f"The price table lacks the target column {target!r}")


def feature_roles(df: DataFrame, target: str = TARGET, id_columns: Sequence[str] = ID_COLUMNS) -> FeatureRoles:
    """Numeric and categorical features in table order, from the schema alone."""
    require_target(df, target)
    numeric, categorical = [], []
    for f in df.schema.fields:
        if f.name == target or f.name in id_columns:
            continue
        if isinstance(f.dataType, _NUMERIC_TYPES):
            numeric.append(f.name)
        elif isinstance(f.dataType, T.StringType):
            categorical.append(f.name)
    return FeatureRoles(tuple(numeric), tuple(categorical))


def feature_roles_table(df: DataFrame, target: str = TARGET, id_columns: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """One row per feature: position (1-based, table order), name, Spark type, role."""
    roles = feature_roles(df, target, id_columns)
    rows = []
    for f in df.schema.fields:
        if f.name in roles.numeric or f.name in roles.categorical:
            role = "numeric" if f.name in roles.numeric else "categorical"
            rows.append((len(rows) + 1, f.name, f.dataType.simpleString(), role))
    schema = "position int, column_name string, data_type string, role string"
    return df.sparkSession.createDataFrame(rows, schema)


def fold_expr(key: str = KEY, seed: int = SPLIT_SEED, folds: int = 5) -> F.Column:
    """The fold of a key: the first 8 hex digits of md5('<seed>:<key>'), read as an unsigned
    integer, modulo ``folds``. Depends on the key alone."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % folds).cast("int")


def is_test_expr(key: str = KEY, seed: int = SPLIT_SEED) -> F.Column:
    """Test side of a seeded 80/20 split: the first of five folds."""
    return fold_expr(key, seed) == 0


def train_test_split(df: DataFrame, key: str = KEY, seed: int = SPLIT_SEED) -> DataFrame:
    """One row per distinct key with its side of the split."""
    return df.select(key).distinct().select(key, is_test_expr(key, seed).alias("is_test"))


def labelled_rows(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Rows with a target, with the target as a double ``label`` column."""
    require_target(df, target)
    return df.where(F.col(target).isNotNull()).withColumn(LABEL, F.col(target).cast("double"))


def split_rows(df: DataFrame, key: str = KEY, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """(train, test) rows; repeats of a key fall on the same side."""
    side = is_test_expr(key, seed)
    return df.where(~side), df.where(side)


def impute_median(train: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Median of each numeric feature over the training rows (mean of the two middle values for
    an even count); features with no value are left out."""
    schema = "column_name string, fill_value double"
    if not numeric:
        return train.sparkSession.createDataFrame([], schema)
    # Exact medians by distributed selection, so no task holds a whole column.
    medians = exact_quantiles(train, list(numeric), [0.5])
    rows = [(c, medians[c][0]) for c in numeric if medians[c][0] is not None]
    return train.sparkSession.createDataFrame(rows, schema)


def impute_mode(train: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """Most frequent value of each categorical feature over the training rows, exactly as
    stored; the smallest in code-point order on a tie. Features with no value are left out."""
    return category_summary(train, categorical).select("column_name", "fill_value")


def category_summary(train: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """Per categorical feature: its most frequent training value (see ``impute_mode``) and the
    number of distinct values, which is also the size of its one-hot block (nulls are filled
    with a value already counted)."""
    if not categorical:
        return train.sparkSession.createDataFrame([], "column_name string, fill_value string, n_values bigint")
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in categorical]
    )
    counts = (
        train.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Highest count first, then the smallest value: the minimum of (-count, value).
    return counts.groupBy("column_name").agg(
        F.min_by("value", F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("fill_value"),
        F.count(F.lit(1)).alias("n_values"),
    )


def one_hot_vocabulary(train: DataFrame, categorical: Sequence[str], fills: dict[str, str]) -> DataFrame:
    """(column_name, category, slot): each distinct filled training value, sorted by code point."""
    cols = [c for c in categorical if c in fills]
    if not cols:
        return train.sparkSession.createDataFrame([], "column_name string, category string, slot int")
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(fills[c])).alias("category"))
            for c in cols
        ]
    )
    distinct = train.select(F.inline(pairs)).distinct()
    # Strings order by code point; each window partition is one column's vocabulary.
    order = Window.partitionBy("column_name").orderBy("category")
    return distinct.withColumn("slot", (F.row_number().over(order) - 1).cast("int"))


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class FillValues:
    numeric: dict[str, float]
    categorical: dict[str, str]
    # Distinct training values per categorical feature: the width of its one-hot block.
    vocabulary: dict[str, int] | None = None


def vocabulary_sizes(train: DataFrame, roles: FeatureRoles, fills: FillValues) -> dict[str, int]:
    """Number of distinct filled training categories per categorical feature."""
    if fills.vocabulary is not None:
        return dict(fills.vocabulary)
    cats = [c for c in roles.categorical if c in fills.categorical]
    if not cats:
        return {}
    row = train.agg(
        *[F.count_distinct(F.coalesce(F.col(c), F.lit(fills.categorical[c]))).alias(f"v{i}") for i, c in enumerate(cats)]
    ).first()
    return {c: int(row[f"v{i}"]) for i, c in enumerate(cats)}


def learn_fill_values(train: DataFrame, roles: FeatureRoles) -> FillValues:
    """Fill values from the training rows; one small row reaches the driver per role."""
    num = {r["column_name"]: float(r["fill_value"]) for r in impute_median(train, roles.numeric).collect()}
    summary = category_summary(train, roles.categorical).collect()
    cat = {r["column_name"]: r["fill_value"] for r in summary}
    vocab = {r["column_name"]: int(r["n_values"]) for r in summary}
    return FillValues(num, cat, vocab)


def prepared_columns(roles: FeatureRoles, fills: FillValues) -> tuple[list[str], list[str]]:
    """Columns that the feature stages add: filled numbers, and category indices."""
    return (
        [f"num__{c}" for c in roles.numeric if c in fills.numeric],
        [f"idx__{c}" for c in roles.categorical if c in fills.categorical],
    )


def feature_stages(roles: FeatureRoles, fills: FillValues) -> list:
    """Unfitted stages that turn raw listing or request columns into ``features``."""
    numeric = [c for c in roles.numeric if c in fills.numeric]
    categorical = [c for c in roles.categorical if c in fills.categorical]
    exprs = [
        f"coalesce(CAST({_quote(c)} AS DOUBLE), CAST({fills.numeric[c]!r} AS DOUBLE)) AS {_quote('num__' + c)}"
        for c in numeric
    ] + [
        f"coalesce(CAST({_quote(c)} AS STRING), {_sql_string(fills.categorical[c])}) AS {_quote('cat__' + c)}"
        for c in categorical
    ]
    stages = [SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")]
    onehot_cols = []
    if categorical:
        idx_cols = [f"idx__{c}" for c in categorical]
        onehot_cols = [f"oh__{c}" for c in categorical]
        stages.append(
            StringIndexer(
                inputCols=[f"cat__{c}" for c in categorical],
                outputCols=idx_cols,
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            )
        )
        stages.append(OneHotEncoder(inputCols=idx_cols, outputCols=onehot_cols, dropLast=True, handleInvalid="error"))
    stages.append(VectorAssembler(inputCols=[f"num__{c}" for c in numeric] + onehot_cols, outputCol=FEATURES))
    return stages


def reference_slot_slicer(roles: FeatureRoles, fills: FillValues, vocab_sizes: dict[str, int], output: str):
    """Keep every feature slot except the first slot of each one-hot block.

    With an intercept, a full one-hot block is collinear with the constant column; removing one
    slot per block leaves the same column space, so least-squares predictions on seen
    categories are unchanged while the normal equations become solvable exactly.
    """
    from pyspark.ml.feature import VectorSlicer

    numeric = [c for c in roles.numeric if c in fills.numeric]
    categorical = [c for c in roles.categorical if c in fills.categorical]
    keep = list(range(len(numeric)))
    offset = len(numeric)
    for c in categorical:
        size = vocab_sizes.get(c, 0)
        keep.extend(range(offset + 1, offset + size))
        offset += size
    return VectorSlicer(inputCol=FEATURES, outputCol=output, indices=keep)


def price_pipeline(
    roles: FeatureRoles, fills: FillValues, estimator: Estimator | None = None, extra_stages: list | None = None
) -> Pipeline:
    stages = feature_stages(roles, fills) + list(extra_stages or [])
    if estimator is not None:
        stages.append(estimator)
    return Pipeline(stages=stages)


def fit_features(train: DataFrame, roles: FeatureRoles):
    """Fit only the feature stages on training rows: returns (PipelineModel, FillValues)."""
    fills = learn_fill_values(train, roles)
    return price_pipeline(roles, fills).fit(train), fills
